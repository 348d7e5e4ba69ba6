"""Salary imputation: a regression fitted on rows with pay, applied to rows without.

Spark ML fits the model with distributed aggregates (normal equations over
one-hot encoded categories), so training data never leaves the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORIES = ["job_title", "department", "state"]
NUMBERS = ["tenure_years"]
HASHED_FEATURES = 2048


def _features(df: DataFrame, numbers: Sequence[str]) -> DataFrame:
    """Numeric features as doubles, NULL replaced by 0 plus a missing flag."""
    cols = {}
    for c in numbers:
        cols[f"{c}__v"] = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        cols[f"{c}__missing"] = F.col(c).isNull().cast("double")
    return df.withColumns(cols)


def fit_salary_model(train: DataFrame, categories: Sequence[str] = CATEGORIES,
                     numbers: Sequence[str] = NUMBERS, label: str = "salary",
                     reg: float = 1.0) -> PipelineModel:
    """Fit a ridge regression of ``label`` on one-hot categories and numbers.

    Categories are hashed to HASHED_FEATURES slots, so there may be any
    number of them and any row can be scored; a NULL category has no slot.
    """
    cats = list(categories)
    stages = [FeatureHasher(inputCols=cats, outputCol="__hashed", numFeatures=HASHED_FEATURES),
              VectorAssembler(inputCols=["__hashed"] + [f"{c}__v" for c in numbers] + [f"{c}__missing" for c in numbers],
                              outputCol="__features"),
              LinearRegression(featuresCol="__features", labelCol="__label",
                               predictionCol="__prediction", regParam=reg, elasticNetParam=0.0,
                               solver="normal")]
    prepared = _features(train.where(F.col(label).isNotNull()), numbers) \
        .withColumn("__label", F.col(label).cast("double"))
    return Pipeline(stages=stages).fit(prepared)


def predict_salary(model: PipelineModel, rows: DataFrame, numbers: Sequence[str] = NUMBERS,
                   name: str = "predicted_salary") -> DataFrame:
    scored = model.transform(_features(rows, numbers))
    pred = F.greatest(F.col("__prediction"), F.lit(0.0)).cast("decimal(10,2)")
    drop = [c for c in scored.columns if "__" in c]
    return scored.withColumn(name, pred).drop(*drop)


def impute_missing_salary(df: DataFrame, key: str = "employee_id") -> DataFrame:
    """Predicted pay for every row whose salary is missing."""
    model = fit_salary_model(df)
    missing = df.where(F.col("salary").isNull()).select(key, *CATEGORIES, *NUMBERS)
    return predict_salary(model, missing)
