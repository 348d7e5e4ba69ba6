"""Merging changes into the target table, as DataFrame operations.

Both merges compute the new table as ``untouched rows + replacement rows``
with joins on the employee id, so they run on any file format and are
idempotent: applying the same input again gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash import preset
from tablewash.operators.history import applicable_changes, latest_changes
from tablewash.operators.rows import missing_any
from tablewash.tables import materialize


def target_columns(df: DataFrame) -> DataFrame:
    """The 22 target columns in order, with their declared types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in preset.TARGET_FIELDS])


def feed_actions(feed: DataFrame, as_of: str) -> DataFrame:
    """The newest change per employee, cleaned, with the action it implies."""
    return winner_actions(latest_changes(applicable_changes(feed, distinct=False)), as_of)


def winner_actions(winners: DataFrame, as_of: str) -> DataFrame:
    """Clean each employee's winning change and decide its action.

    ``__action`` is ``delete`` (remove the id's rows), ``replace`` (one new
    row from the cleaned record) or ``keep`` (an upsert that fails the
    future-hire or required-field filter: leave the id as it is).
    """
    cleaned = preset.clean_columns(
        winners.withColumn("__future", F.col("hire_date") > F.lit(as_of)), as_of,
        keep=["eid", "kind", "change_id", "changed_at", "__future"])
    passes = ~F.coalesce(F.col("__future"), F.lit(False)) & ~missing_any(preset.REQUIRED_COLUMNS)
    return cleaned.withColumn(
        "__action", F.when(F.col("kind") == "delete", "delete")
                     .when(passes, "replace").otherwise("keep"))


def replace_rows(target: DataFrame, updates: DataFrame, changed_at_col: str,
                 created_default) -> DataFrame:
    """Replace every target row of each id in ``updates`` by the update row.

    ``created_at`` becomes the oldest non-NULL ``created_at`` among the
    replaced rows, else ``created_default``; ``updated_at`` the update's
    ``changed_at_col``.  The oldest ``created_at`` per id comes from one
    aggregate with map-side combine.
    """
    ids = updates.select("employee_id")
    untouched = target.join(ids, "employee_id", "left_anti")
    created = (target.join(ids, "employee_id", "left_semi")
                     .groupBy("employee_id").agg(F.min("created_at").alias("__created")))
    repl = updates.join(created, "employee_id", "left").withColumns({
        "created_at": F.coalesce(F.col("__created"), created_default),
        "updated_at": F.col(changed_at_col),
    })
    return target_columns(untouched).unionByName(target_columns(repl))


def apply_feed(target: DataFrame, feed: DataFrame, as_of: str) -> DataFrame:
    """Apply the newest change per employee to the target table."""
    return apply_winners(target, latest_changes(applicable_changes(feed, distinct=False)), as_of)


def apply_winners(target: DataFrame, winners: DataFrame, as_of: str) -> DataFrame:
    """Apply each employee's winning change (from ``latest_changes``).

    The actions (one row per changed employee) feed three branches of the
    plan, so they are materialised once.
    """
    actions = materialize(winner_actions(winners, as_of).withColumn("employee_id", F.col("eid")))
    deletes = actions.where(F.col("__action") == "delete").select("employee_id")
    kept = target.join(deletes, "employee_id", "left_anti")
    updates = actions.where(F.col("__action") == "replace")
    return replace_rows(kept, updates, "changed_at", F.col("changed_at"))


def upsert_extract(target: DataFrame, source: DataFrame, loaded_at: str) -> DataFrame:
    """Merge clean rows into the target by id, keeping creation times.

    Ids carried by several source rows are left out (see
    ``ambiguous_source_ids``); each other source row replaces the id's
    target rows, or is inserted, with ``updated_at = loaded_at``.
    """
    at = F.lit(loaded_at).cast("timestamp_ntz")
    usable = source.join(ambiguous_source_ids(source), "employee_id", "left_anti") \
                   .where(F.col("employee_id").isNotNull())
    updates = usable.withColumn("__loaded_at", at)
    return replace_rows(target, updates, "__loaded_at", at)


def ambiguous_source_ids(source: DataFrame) -> DataFrame:
    """Ids carried by more than one source row, with their row counts."""
    return (source.where(F.col("employee_id").isNotNull())
                  .groupBy("employee_id").agg(F.count(F.lit(1)).alias("rows"))
                  .where(F.col("rows") > 1))
