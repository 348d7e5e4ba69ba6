"""Streaming jobs over HR change events landing as Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tablewash import DEFAULT_AS_OF, preset
from tablewash.operators import history, merge
from tablewash.streaming.buckets import (
    DEFAULT_BUCKETS,
    apply_batch,
    initialize,
    read_current,
    read_progress,
)

FEED_SCHEMA = T.StructType(
    [T.StructField("change_id", T.LongType()), T.StructField("employee_id", T.StringType()),
     T.StructField("op", T.StringType()), T.StructField("source", T.StringType()),
     T.StructField("changed_at", T.TimestampNTZType()),
     T.StructField("received_at", T.TimestampNTZType())]
    + [T.StructField(c, T.StringType()) for c in history.RECORD_COLUMNS])


def feed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Change events from Parquet files landing in ``landing``."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def start_clean_feed(stream: DataFrame, output: str, checkpoint: str,
                     as_of: str = DEFAULT_AS_OF, trigger: dict | None = None) -> StreamingQuery:
    """Append each change once, cleaned, to the Parquet table ``output``.

    Redeliveries are dropped by ``change_id`` in the state store; there is
    no watermark because every change counts however late it arrives, so
    the state holds one key per change (use the RocksDB state store for
    large feeds).  The file sink's commit log makes the output exactly
    once across restarts.
    """
    cleaned = history.clean_changes(stream.dropDuplicates(["change_id"]), as_of)
    return _start(cleaned.writeStream.format("parquet").outputMode("append")
                  .option("path", output), checkpoint, trigger)


def read_clean_feed(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select(*history.CLEAN_FEED_COLUMNS)


def start_changes_per_hour(stream: DataFrame, output: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Distinct changes per source and hourly event-time window.

    Redeliveries are dropped by ``change_id``, then a windowed count runs
    in update mode with no watermark, so late events still update their
    window.  Each micro-batch's updated counts are written to a partition
    named by the batch id (replacing it if the batch is replayed after a
    restart); the current count of a window is its value in the latest
    batch, see ``read_changes_per_hour``.
    """
    counts = (stream.dropDuplicates(["change_id"])
                    .groupBy("source", F.window("changed_at", "1 hour"))
                    .agg(F.count(F.lit(1)).alias("changes")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("source", F.col("window.start").alias("window_start"),
                            F.col("window.end").alias("window_end"), "changes")
        rows.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return _start(counts.writeStream.outputMode("update").foreachBatch(write_batch),
                  checkpoint, trigger)


def read_changes_per_hour(spark: SparkSession, output: str) -> DataFrame:
    """The latest count of every (source, window) written so far."""
    updates = spark.read.parquet(output)
    latest = updates.groupBy("source", "window_start").agg(
        F.max(F.struct("batch_id", "window_end", "changes")).alias("w"))
    return latest.select("source", F.col("window_start").cast("timestamp_ntz"),
                         F.col("w.window_end").cast("timestamp_ntz").alias("window_end"),
                         F.col("w.changes").cast("long").alias("changes"))


def _rules(as_of: str):
    """How logged changes merge, and how the target follows from the start table and the newest ones."""
    def rebuild(base: DataFrame, best: DataFrame) -> DataFrame:
        return merge.apply_winners(base, best, as_of)

    return history.latest_changes, rebuild


def start_upsert_target(spark: SparkSession, stream: DataFrame, base_target: DataFrame,
                        location: str, checkpoint: str, as_of: str = DEFAULT_AS_OF,
                        buckets: int = DEFAULT_BUCKETS, trigger: dict | None = None) -> StreamingQuery:
    """Keep the target at ``location`` equal to the start table with the feed applied.

    The target starts as ``base_target``.  Each micro-batch logs its changes.
    When the log has outgrown the target, the newest change per employee is
    taken from it and applied to the starting rows, which replaces the target;
    ``read_target`` adds the changes logged since.  A change that arrives after
    a newer one, or a redelivery, therefore has no lasting effect, whatever the
    arrival order.  Work per batch follows its changes, not the table.
    """
    initialize(spark, location, merge.target_columns(base_target), "employee_id", buckets, as_of)
    latest, rebuild = _rules(as_of)
    progress = read_progress(spark, location)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        changes = history.applicable_changes(batch, distinct=False).drop("op", "source", "received_at")
        apply_batch(batch.sparkSession, location, changes, "employee_id", batch_id, latest, rebuild, buckets,
                    setting=as_of, progress=progress)

    return _start(stream.writeStream.foreachBatch(write_batch), checkpoint, trigger)


def read_target(spark: SparkSession, location: str) -> DataFrame:
    schema = ", ".join(f"{c} {t}" for c, t in preset.TARGET_FIELDS)
    return merge.target_columns(read_current(spark, location, schema, _rules))
