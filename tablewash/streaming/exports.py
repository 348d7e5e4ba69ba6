"""Streaming load of HR export CSV files as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewash import DEFAULT_AS_OF, preset
from tablewash.operators import rows
from tablewash.sources.csv import CSV_READ_OPTIONS
from tablewash.streaming.buckets import DEFAULT_BUCKETS, apply_batch, read_current, read_progress


def export_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records of CSV export files landing (recursively) under ``landing``.

    The declared 15-column text schema is applied, never inferred; the
    first line of every file is its header.  ``file_name`` is the file's
    path.  The file source's checkpoint records which files were read, so
    each file is processed once even across restarts.
    """
    reader = (spark.readStream.schema(preset.RAW_SCHEMA).options(**CSV_READ_OPTIONS)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.csv(landing)
    return df.select(F.col("_metadata.file_path").alias("file_name"), *preset.RAW_COLUMNS)


def _rules(as_of: str):
    """How logged records merge, and how the target follows from the survivors."""
    def latest(log: DataFrame) -> DataFrame:
        return rows.dedupe(log.select(*preset.RAW_COLUMNS), ["employee_id"])

    def rebuild(_base, best: DataFrame) -> DataFrame:
        cleaned = preset.clean_columns(rows.drop_future(best, "hire_date", as_of), as_of)
        return rows.require(cleaned, preset.REQUIRED_COLUMNS)

    return latest, rebuild


def start_export_load(stream: DataFrame, location: str, done_files: str, checkpoint: str,
                      as_of: str = DEFAULT_AS_OF, buckets: int = DEFAULT_BUCKETS,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep the target at ``location`` equal to a full clean of every file landed so far.

    Each micro-batch records its files in ``done_files`` and logs its records.
    When the log has outgrown the target, the surviving row per raw id text is
    taken from it (the smallest, as deduplication picks it) and the target is
    replaced; ``read_loaded`` adds the records logged since.  Survivors merge by
    taking the minimum again, so the result is exactly what a clean of all files
    would give, deduplication across files included.
    """
    latest, rebuild = _rules(as_of)
    progress = read_progress(stream.sparkSession, location)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select("file_name").distinct().write.mode("overwrite") \
             .parquet(f"{done_files}/batch_id={batch_id}")
        apply_batch(batch.sparkSession, location, batch.select(*preset.RAW_COLUMNS), "employee_id", batch_id,
                    latest, rebuild, buckets, setting=as_of, progress=progress)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_loaded(spark: SparkSession, location: str) -> DataFrame:
    schema = ", ".join(f"{c} {t}" for c, t in preset.CLEAN_FIELDS)
    return read_current(spark, location, schema, _rules).select(
        *[F.col(c).cast(t).alias(c) for c, t in preset.CLEAN_FIELDS])
