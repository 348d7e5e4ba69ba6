"""Jobs over the loaded target table (``employees_loaded``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash import DEFAULT_AS_OF, preset
from tablewash.operators import analytics, constraints, dependencies, reports
from tablewash.tables import read_table


def loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees_loaded")


def loaded_row_count(spark, data_dir):
    return reports.row_count(loaded(spark, data_dir))


def uniqueness_counts(spark, data_dir):
    return reports.uniqueness(loaded(spark, data_dir))


def required_null_counts(spark, data_dir):
    return reports.null_counts(loaded(spark, data_dir),
                               ["employee_id", "first_name", "last_name", "full_name",
                                "email", "hire_date"])


def future_hire_count(spark, data_dir, as_of: str = DEFAULT_AS_OF):
    return reports.count_future(loaded(spark, data_dir), "hire_date", as_of)


def salary_band_distribution(spark, data_dir):
    return reports.distribution(loaded(spark, data_dir), "salary_band", null_label="NULL", pct=True)


def department_distribution(spark, data_dir):
    return reports.distribution(loaded(spark, data_dir), "department")


def status_distribution(spark, data_dir):
    return reports.distribution(loaded(spark, data_dir), "status")


def age_range_stats(spark, data_dir):
    return reports.range_stats(loaded(spark, data_dir), "age", ("min_age", "max_age", "avg_age"))


def tenure_range_stats(spark, data_dir):
    return reports.range_stats(loaded(spark, data_dir), "tenure_years",
                               ("min_tenure", "max_tenure", "avg_tenure"))


def preview_rows(spark, data_dir):
    return reports.preview(loaded(spark, data_dir))


def verification_report(spark, data_dir, as_of: str = DEFAULT_AS_OF):
    return reports.verification_report(loaded(spark, data_dir), as_of)


def check_primary_key(spark, data_dir):
    return constraints.check_primary_key(loaded(spark, data_dir), ["employee_id"])


def check_unique_email(spark, data_dir):
    return constraints.check_unique(loaded(spark, data_dir), ["email"])


def check_not_null(spark, data_dir):
    return constraints.check_not_null(loaded(spark, data_dir), preset.NOT_NULL_COLUMNS)


def check_widths(spark, data_dir):
    return constraints.check_widths(loaded(spark, data_dir), preset.WIDTH_LIMITS)


def department_salary_stats(spark, data_dir):
    return analytics.department_salary_stats(loaded(spark, data_dir))


def band_by_department_rollup(spark, data_dir):
    return analytics.band_by_department_rollup(loaded(spark, data_dir))


def hires_by_year_department(spark, data_dir):
    return analytics.hires_by_year_department(loaded(spark, data_dir))


def top_salaries_per_department(spark, data_dir):
    return analytics.top_salaries_per_department(loaded(spark, data_dir))


def headcount_by_month(spark, data_dir):
    return analytics.headcount_by_month(loaded(spark, data_dir))


def direct_report_counts(spark, data_dir):
    return analytics.direct_report_counts(loaded(spark, data_dir))


def orphan_manager_refs(spark, data_dir):
    return analytics.orphan_manager_refs(loaded(spark, data_dir))


def approx_salary_quantiles(spark, data_dir, accuracy: int = 10000):
    """Quartiles of pay per department with ``percentile_approx``.

    Relative rank error is about 1/accuracy; 10,000 keeps every quartile
    well inside one percent of the group size.  Runs as one aggregate with
    mergeable sketches per map task.
    """
    df = loaded(spark, data_dir).where(F.col("salary").isNotNull())
    q = F.percentile_approx("salary", [0.25, 0.5, 0.75], accuracy)
    g = df.groupBy("department").agg(q.alias("q"))
    return g.select("department", *[F.col("q")[i].cast("decimal(10,2)").alias(n)
                                    for i, n in enumerate(["p25", "p50", "p75"])])


def approx_distinct_emails_by_domain(spark, data_dir, lg_k: int = 14):
    """Distinct emails per domain, estimated with HLL sketches."""
    from tablewash.operators.sketches import approx_distinct
    df = loaded(spark, data_dir).where(F.col("email_domain").isNotNull())
    return df.groupBy("email_domain").agg(approx_distinct("email", lg_k).alias("distinct_emails"))


def impute_missing_salary(spark, data_dir):
    """Pay predicted from title, department, tenure and state for rows without it."""
    from tablewash.operators import impute
    return impute.impute_missing_salary(loaded(spark, data_dir))


def discover_keys_and_dependencies(spark, data_dir):
    """What identifies a row of the loaded target, and which columns follow from others."""
    return dependencies.keys_and_dependencies(loaded(spark, data_dir).select(*preset.TARGET_COLUMNS))
