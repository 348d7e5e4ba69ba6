"""Jobs over the raw HR extract (``employees_raw``): rules, filters, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash import DEFAULT_AS_OF, preset
from tablewash import functions as R
from tablewash.operators import cleaning, profile, rows
from tablewash.tables import read_table


def raw_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw extract with the declared 15-column text schema."""
    df = read_table(spark, data_dir, "employees_raw")
    return df.select(*[F.col(c).cast("string") for c in preset.RAW_COLUMNS])


def clean_rows(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return preset.clean_employees(raw_employees(spark, data_dir), as_of)


def _distinct_texts(df: DataFrame, *cols: str) -> DataFrame:
    """Distinct values found in any of ``cols`` (NULL once), as column ``t``.

    One scan: the columns are exploded side by side (NULL elements are
    kept), then deduplicated with map-side combine.
    """
    if len(cols) == 1:
        return df.select(F.col(cols[0]).alias("t")).distinct()
    return df.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("t")).distinct()


# --- per-column rules, one row per distinct raw text ----------------------

def proper_case_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct first or last name text and its proper-cased form."""
    t = _distinct_texts(raw_employees(spark, data_dir), "first_name", "last_name")
    return t.select(F.col("t").alias("name_raw"), R.proper_case("t").alias("name"))


def normalize_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _distinct_texts(raw_employees(spark, data_dir), "email")
    return t.select(F.col("t").alias("email_raw"), R.normalize_email("t").alias("email"))


def email_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _distinct_texts(raw_employees(spark, data_dir), "email")
    return t.select(F.col("t").alias("email_raw"),
                    R.email_domain(R.normalize_email("t")).alias("email_domain"))


def parse_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _distinct_texts(raw_employees(spark, data_dir), "salary")
    return t.select(F.col("t").alias("salary_raw"), R.parse_money("t").alias("salary"))


def salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _distinct_texts(raw_employees(spark, data_dir), "salary")
    s = t.select(F.col("t").alias("salary_raw"), R.parse_money("t").alias("salary"))
    return s.withColumn("salary_band", R.band("salary", preset.SALARY_CUTS, preset.SALARY_LABELS))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _distinct_texts(raw_employees(spark, data_dir), "hire_date", "birth_date")
    return t.select(F.col("t").alias("date_raw"), R.parse_date("t").alias("parsed_date"))


def canonical_status(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _distinct_texts(raw_employees(spark, data_dir), "status")
    return t.select(F.col("t").alias("status_raw"),
                    R.canonicalize("t", preset.STATUS_VALUES, preset.STATUS_DEFAULT).alias("status"))


def standardize_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _distinct_texts(raw_employees(spark, data_dir), "department")
    return t.select(F.col("t").alias("department_raw"),
                    R.title_with_acronyms("t", preset.DEPARTMENT_ACRONYMS).alias("department"))


def employee_age(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = _distinct_texts(raw_employees(spark, data_dir), "birth_date")
    return t.select(F.col("t").alias("birth_date_raw"),
                    R.whole_years(R.parse_date("t"), as_of).alias("age"))


def employee_tenure(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = _distinct_texts(raw_employees(spark, data_dir), "hire_date")
    return t.select(F.col("t").alias("hire_date_raw"),
                    R.fractional_years(R.parse_date("t"), as_of).alias("tenure_years"))


def full_names(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = raw_employees(spark, data_dir).select(
        F.col("first_name").alias("first_name_raw"), F.col("last_name").alias("last_name_raw")
    ).distinct()
    return pairs.withColumn("full_name", R.join_parts(R.proper_case("first_name_raw"),
                                                      R.proper_case("last_name_raw")))


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both id texts of every raw row and their lenient 32-bit integers."""
    raw = raw_employees(spark, data_dir)
    return raw.select(F.col("employee_id").alias("employee_id_text"),
                      R.lenient_int("employee_id").alias("employee_id"),
                      F.col("manager_id").alias("manager_id_text"),
                      R.lenient_int("manager_id").alias("manager_id"))


# --- row filters ------------------------------------------------------------

def dedupe_raw_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return rows.dedupe(raw_employees(spark, data_dir), ["employee_id"])


def drop_future_hires(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return rows.drop_future(raw_employees(spark, data_dir), "hire_date", as_of)


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return rows.require(raw_employees(spark, data_dir), preset.REQUIRED_COLUMNS)


def clean_employees(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The 20 typed, cleaned and enriched columns of the target."""
    return clean_rows(spark, data_dir, as_of)


# --- profiles and counts ----------------------------------------------------

def profile_missing_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_missing(raw_employees(spark, data_dir))


def profile_missing_clean(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return profile.profile_missing(clean_rows(spark, data_dir, as_of))


def count_invalid_emails(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Invalid raw emails after deduplication and the future-hire filter."""
    kept = rows.drop_future(rows.dedupe(raw_employees(spark, data_dir), ["employee_id"]),
                            "hire_date", as_of)
    return profile.count_invalid(kept, "email")


def stage_funnel(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return cleaning.cleaning_funnel(raw_employees(spark, data_dir), as_of)


def defect_census(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return profile.defect_census(raw_employees(spark, data_dir), as_of)


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.conflicting_duplicates(raw_employees(spark, data_dir))


def id_collisions_after_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.id_collisions(raw_employees(spark, data_dir))


def email_domain_distribution(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    clean = clean_rows(spark, data_dir, as_of)
    return clean.groupBy("email_domain").agg(F.count(F.lit(1)).alias("employees"))


def possible_same_person(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return cleaning.possible_same_person(clean_rows(spark, data_dir, as_of))
