"""Writing and reading whole binary files on any storage Spark can reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def write_files(df: DataFrame, path: str, ending: bytes) -> None:
    """Write every row of the one binary column of ``df`` as a file of its own.

    ``ending`` is the magic number the format ends with; rows come without it.
    Spark's text writer puts a row's bytes into the file unchanged and its
    line separator after them.  With the magic number as separator the file is
    exactly the row and its ending, and Spark's commit protocol keeps files of
    failed or repeated tasks out of ``path``.
    """
    (df.select(F.col(df.columns[0]).cast("string").alias("value")).write
       .option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1")
       .option("lineSep", ending.decode("latin-1")).text(path))


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: ``path`` and ``content``."""
    return spark.read.format("binaryFile").load(path).select("path", "content")
