"""The employee preset: schemas, rule parameters and the cleaning transform.

Everything here is data about the HR extract and its target table; the
operators it calls are generic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewash import DEFAULT_AS_OF
from tablewash import functions as R

# The 15 columns of the raw HR extract, in file order; all are text.
RAW_COLUMNS = [
    "employee_id", "first_name", "last_name", "email", "hire_date",
    "job_title", "department", "salary", "manager_id", "address",
    "city", "state", "zip_code", "birth_date", "status",
]
RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# The 20 columns the cleaning job emits, in order, with their types.
CLEAN_FIELDS = [
    ("employee_id", "int"), ("first_name", "string"), ("last_name", "string"),
    ("full_name", "string"), ("email", "string"), ("email_domain", "string"),
    ("hire_date", "date"), ("job_title", "string"), ("department", "string"),
    ("salary", "decimal(10,2)"), ("salary_band", "string"), ("manager_id", "int"),
    ("address", "string"), ("city", "string"), ("state", "string"),
    ("zip_code", "string"), ("birth_date", "date"), ("age", "int"),
    ("tenure_years", "decimal(3,1)"), ("status", "string"),
]
CLEAN_COLUMNS = [c for c, _ in CLEAN_FIELDS]

# The target table adds two audit columns to the clean ones.
AUDIT_FIELDS = [("created_at", "timestamp_ntz"), ("updated_at", "timestamp_ntz")]
TARGET_FIELDS = CLEAN_FIELDS + AUDIT_FIELDS
TARGET_COLUMNS = [c for c, _ in TARGET_FIELDS]

# Status spellings (upper-cased) and what they mean; unknown text is Active.
STATUS_VALUES = {"ACTIVE": "Active", "INACTIVE": "Inactive", "TERMINATED": "Terminated"}
STATUS_DEFAULT = "Active"

# Department acronyms kept upper-case when they are the whole value.
DEPARTMENT_ACRONYMS = ("IT", "HR")

# Salary bands: below 50,000 Junior; 50,000 to 80,000 inclusive Mid; above Senior.
SALARY_CUTS = [(50000, False), (80000, True)]
SALARY_LABELS = ["Junior", "Mid", "Senior"]

# Columns that must be present (non-NULL) for a row to be loaded.
REQUIRED_COLUMNS = ["employee_id", "first_name", "last_name", "hire_date", "email"]

# Columns the target declares NOT NULL (the key is checked separately).
NOT_NULL_COLUMNS = ["first_name", "last_name", "full_name", "email", "hire_date"]

# Declared widths (characters) of the target's text columns.
WIDTH_LIMITS = {
    "first_name": 50, "last_name": 50, "full_name": 100, "email": 100,
    "email_domain": 50, "job_title": 100, "department": 50, "salary_band": 20,
    "city": 50, "state": 2, "zip_code": 10, "status": 20,
}

# Column defaults of the target table.
DEFAULT_STATUS = "Active"


def clean_columns(df: DataFrame, as_of: str = DEFAULT_AS_OF, keep=()) -> DataFrame:
    """Apply every column rule to raw text rows; returns the 20 clean columns.

    Columns named in ``keep`` are passed through after them unchanged.
    Rows are neither dropped nor deduplicated here; see ``clean_employees``.
    The two ``withColumns`` steps (clean, then derive) collapse into one
    projection under Catalyst.
    """
    return derive_columns(clean_values(df), as_of, keep)


def clean_values(df: DataFrame) -> DataFrame:
    """Raw text rows with every value cleaned in place, and nothing derived yet."""
    return df.withColumns({
        "first_name": R.proper_case("first_name"),
        "last_name": R.proper_case("last_name"),
        "email": R.normalize_email("email"),
        "salary": R.parse_money("salary"),
        "hire_date": R.parse_date("hire_date"),
        "birth_date": R.parse_date("birth_date"),
        "status": R.canonicalize("status", STATUS_VALUES, STATUS_DEFAULT),
        "department": R.title_with_acronyms("department", DEPARTMENT_ACRONYMS),
        "employee_id": R.lenient_int("employee_id"),
        "manager_id": R.lenient_int("manager_id"),
    })


def derive_columns(cleaned: DataFrame, as_of: str = DEFAULT_AS_OF, keep=()) -> DataFrame:
    """The 20 clean columns from cleaned values, then those of ``keep``."""
    derived = cleaned.withColumns({
        "age": R.whole_years("birth_date", as_of),
        "tenure_years": R.fractional_years("hire_date", as_of),
        "salary_band": R.band("salary", SALARY_CUTS, SALARY_LABELS),
        "full_name": R.join_parts("first_name", "last_name"),
        "email_domain": R.email_domain("email"),
    })
    return derived.select(*[F.col(c).cast(t).alias(c) for c, t in CLEAN_FIELDS], *keep)


def clean_employees(raw: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Raw extract rows to clean target rows.

    Order matters and follows the original job: keep one row per raw id
    text, drop future hires by comparing the raw date text, clean and derive
    every column, then drop rows missing a required field.  One shuffle (the
    deduplication); everything else is a pipelined projection or filter.
    """
    from tablewash.operators.rows import dedupe, drop_future, require

    survivors = drop_future(dedupe(raw, ["employee_id"]), "hire_date", as_of)
    return require(clean_columns(survivors, as_of), REQUIRED_COLUMNS)
