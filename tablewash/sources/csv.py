"""CSV input and output with an explicit all-text schema.

Quote and escape are both ``"`` (a doubled quote inside a quoted field is
one quote); fields bind by position; empty fields are NULL; short records
are padded with NULL and long ones cut; spaces inside fields are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "mode": "PERMISSIVE",
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# Writing: keep outer spaces, quote only when needed, double inner quotes,
# and tell NULL (unquoted empty) from empty text (quoted empty).
CSV_WRITE_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                     "nullValue": "", "emptyValue": '""', "dateFormat": "yyyy-MM-dd"}


def text_schema(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def read_raw_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with a header, applying ``schema`` (never inferred)."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def parse_csv_line(line: Column, schema: T.StructType) -> Column:
    """One CSV record (a line of text) to a struct of ``schema``.

    ``from_csv`` runs in the JVM with the same parser as the file reader.
    """
    opts = {"quote": '"', "escape": '"', "mode": "PERMISSIVE",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    return F.from_csv(line, schema.simpleString(), opts)


def record_lines(lines: DataFrame, file_col: str = "file_name", line_no_col: str = "line_no",
                 line_col: str = "line") -> DataFrame:
    """Lines of a line table that are records: not line 1, not empty."""
    return lines.where((F.col(line_no_col) != 1) & (F.col(line_col) != ""))


def parse_csv_lines(lines: DataFrame, schema: T.StructType, file_col: str = "file_name",
                    line_no_col: str = "line_no", line_col: str = "line") -> DataFrame:
    """Parse a table of CSV lines (one row per physical line) into records.

    Line 1 of every file is its header; empty lines are skipped; a header
    repeated inside a file is an ordinary record.  Output: the file column
    plus the schema's columns, one row per record.  No shuffle.
    """
    recs = record_lines(lines, file_col, line_no_col, line_col)
    parsed = recs.select(F.col(file_col), parse_csv_line(F.col(line_col), schema).alias("__r"))
    return parsed.select(file_col, *[F.col(f"__r.{f.name}").alias(f.name) for f in schema.fields])


def field_count(line: Column) -> Column:
    """Fields in a CSV line: 1 + commas outside quoted fields.

    A quote opens a quoted field only where the field starts; one never
    closed runs to the end of the line.  Quoted fields (with doubled quotes
    inside) are removed first, so only the separating commas remain.
    """
    bare = F.regexp_replace(line, '(^|,)"[^"]*+(?:""[^"]*+)*+(?:"|$)', "$1")
    return (F.length(bare) - F.length(F.regexp_replace(bare, ",", "")) + 1).cast("int")


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write UTF-8 CSV files with a header.

    Values are written as text in their canonical form (dates
    ``yyyy-MM-dd``, decimals with all scale digits); NULL is an empty field
    and empty text a quoted empty field, so both read back as written.
    """
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    as_text.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_written_csv(spark: SparkSession, path: str, columns) -> DataFrame:
    """Read files written by ``write_csv`` back as text columns.

    ``multiLine`` lets quoted fields span lines; each file is then read by
    one task, which the many part files of a write keep parallel.
    """
    opts = dict(CSV_READ_OPTIONS)
    # An unquoted empty field is NULL and a quoted one ("") empty text: the
    # parser hands unquoted empties over as ``nullValue``, so any marker that
    # never occurs as text keeps the two apart.
    opts["nullValue"] = "\u0000"
    opts["emptyValue"] = ""
    opts["multiLine"] = "true"
    return spark.read.schema(text_schema(columns)).options(**opts).csv(path)
