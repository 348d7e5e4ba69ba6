"""Completing records with values that earlier changes carried."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash import preset
from tablewash.operators.history import applicable_changes

#: Values that the history may fill in; status and manager change too often for that.
FILLED_COLUMNS = ["first_name", "last_name", "email", "hire_date", "job_title", "department", "salary",
                  "address", "city", "state", "zip_code", "birth_date"]


def present(c: str) -> Column:
    """Whether a value is neither NULL nor nothing but spaces."""
    return F.coalesce(F.trim(F.col(c).cast("string")) != "", F.lit(False))


def latest_values(feed: DataFrame, as_of: str, cols: Sequence[str] = FILLED_COLUMNS) -> DataFrame:
    """Per employee and column the newest usable value in the feed, as structs ``changed_at``, ``change_id``, ``value``.

    One aggregate for all columns.  A hire date after ``as_of`` isn't usable.
    """
    changes = applicable_changes(feed, distinct=False).where("kind = 'upsert'")
    usable = {c: present(c) for c in cols} | {"hire_date": F.col("hire_date") <= F.lit(as_of).cast("date")}
    return preset.clean_values(changes).groupBy("eid").agg(*[
        F.max(F.when(usable[c], F.struct("changed_at", "change_id", F.col(c).alias("value")))).alias(f"new_{c}") for c in cols])


def completed(cleaned: DataFrame, latest: DataFrame, cols: Sequence[str] = FILLED_COLUMNS) -> DataFrame:
    """Cleaned rows with missing values filled in, and ``filled``: column, value and change of each."""
    joined = cleaned.join(latest, F.col("employee_id") == F.col("eid"), "left")
    fills = F.array_compact(F.array(*[
        F.when(~present(c) & F.col(f"new_{c}").isNotNull(),
               F.struct(F.lit(c).alias("column_name"), F.col(f"new_{c}.value").cast("string").alias("value"),
                        F.col(f"new_{c}.change_id").alias("change_id"))) for c in cols]))
    return joined.withColumn("filled", fills).withColumns({
        c: F.when(present(c), F.col(c)).otherwise(F.coalesce(F.col(f"new_{c}.value"), F.col(c))) for c in cols}) \
        .select(*cleaned.columns, "filled")
