"""Loading jobs: export files in, target table out, checks before and after."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablewash import DEFAULT_AS_OF, DEFAULT_LOADED_AT, preset
from tablewash import functions as R
from tablewash.operators import cleaning as clean_ops
from tablewash.operators import completion, constraints, drift, merge, rows, spelling
from tablewash.plans.cleaning import clean_rows, raw_employees
from tablewash.sources import csv as csv_io
from tablewash.sources import target as target_io
from tablewash.tables import materialize, output_location, read_table


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employee_csv")


def read_employee_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every export file, parsed with the declared text schema."""
    return csv_io.parse_csv_lines(export_lines(spark, data_dir), preset.RAW_SCHEMA)


def csv_field_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record lines whose field count is not the declared fifteen."""
    recs = csv_io.record_lines(export_lines(spark, data_dir))
    counted = recs.select("file_name", "line_no", csv_io.field_count(F.col("line")).alias("fields"))
    return counted.where(F.col("fields") != len(preset.RAW_COLUMNS))


def replace_target_table(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                         location: str | None = None) -> DataFrame:
    """Write the clean rows over the target and read the target back."""
    loc = location or output_location(spark, "employees_target", data_dir)
    target_io.replace_table(clean_rows(spark, data_dir, as_of), loc)
    return target_io.read_back(spark, loc, preset.CLEAN_FIELDS)


def verify_load(expected: DataFrame, loaded: DataFrame) -> DataFrame:
    """Rows written against rows read back, and whether they match.

    Both counts come from one aggregate over the two frames tagged by side.
    """
    sides = (expected.select(F.lit(1).alias("e"), F.lit(0).alias("l"))
             .unionByName(loaded.select(F.lit(0).alias("e"), F.lit(1).alias("l"))))
    counts = sides.agg(F.coalesce(F.sum("e"), F.lit(0)).cast("long").alias("expected"),
                       F.coalesce(F.sum("l"), F.lit(0)).cast("long").alias("loaded"))
    return counts.withColumn("matches", F.col("expected") == F.col("loaded"))


def verify_load_count(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                      location: str | None = None) -> DataFrame:
    """Load the clean rows, then compare the written count with the read-back count.

    The written count is observed during the write itself, so the clean
    rows are computed once.
    """
    loc = location or output_location(spark, "employees_target_verified", data_dir)
    clean = clean_rows(spark, data_dir, as_of)
    obs = Observation("written")
    target_io.replace_table(clean.observe(obs, F.count(F.lit(1)).alias("rows")), loc)
    written = obs.get["rows"]
    back = target_io.read_back(spark, loc, preset.CLEAN_FIELDS)
    return back.agg(F.count(F.lit(1)).alias("loaded")).select(
        F.lit(written).cast("long").alias("expected"), "loaded",
        (F.lit(written).cast("long") == F.col("loaded")).alias("matches"))


def write_employee_csv(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                       location: str | None = None) -> DataFrame:
    """Export the clean rows as CSV with a header and read the files back as text."""
    loc = location or output_location(spark, "employees_csv_export", data_dir)
    csv_io.write_csv(clean_rows(spark, data_dir, as_of), loc)
    return csv_io.read_written_csv(spark, loc, preset.CLEAN_COLUMNS)


def apply_defaults(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                   loaded_at: str = DEFAULT_LOADED_AT) -> DataFrame:
    """Clean rows with the target's defaults for the columns they lack."""
    defaults = {"status": preset.DEFAULT_STATUS, "created_at": "now", "updated_at": "now"}
    out = constraints.apply_defaults(clean_rows(spark, data_dir, as_of), defaults, loaded_at,
                                     dict(preset.TARGET_FIELDS))
    return out.select(*preset.TARGET_COLUMNS)


def ensure_target_table(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                        loaded_at: str = DEFAULT_LOADED_AT, table: str | None = None,
                        location: str | None = None) -> DataFrame:
    """Create the typed 22-column target if missing, then insert the clean rows.

    Without ``table`` a new, empty target is made for this run, so the
    result is the table after one load.
    """
    token = uuid.uuid4().hex[:10]
    name = table or f"employees_target_{token}"
    loc = location or output_location(spark, f"ensure_{token}", data_dir)
    target_io.ensure_table(spark, name, loc, preset.TARGET_FIELDS)
    rows_in = apply_defaults(spark, data_dir, as_of, loaded_at)
    target_io.insert_rows(spark, name, rows_in)
    return spark.table(name)


def preload_constraint_gate(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                            location: str | None = None) -> DataFrame:
    """Check the clean rows against the target's rules before loading.

    Writes the offending rows, tagged with the rule and column they break,
    next to the target and returns the report; no row is dropped.  The
    clean rows are computed once, since both outputs read them.
    """
    clean = materialize(clean_rows(spark, data_dir, as_of))
    loc = location or output_location(spark, "employees_rejected_by_rules", data_dir)
    report, offenders = constraints.constraint_gate(
        clean, ["employee_id"], ["email"], preset.NOT_NULL_COLUMNS, preset.WIDTH_LIMITS)
    target_io.replace_table(offenders, loc)
    return report


def quarantine_rejected_rows(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                             location: str | None = None) -> DataFrame:
    """Write every rejected raw row, with its reason, to a quarantine table."""
    loc = location or output_location(spark, "employees_raw_quarantine", data_dir)
    target_io.replace_table(clean_ops.rejected_rows(raw_employees(spark, data_dir), as_of), loc)
    return target_io.read_back(spark, loc, [(c, "string") for c in preset.RAW_COLUMNS]
                               + [("reason", "string")])


def upsert_clean_into_target(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                             loaded_at: str = DEFAULT_LOADED_AT,
                             location: str | None = None) -> DataFrame:
    """Merge a fresh clean extract into the loaded target by id.

    Ids several source rows carry are reported to a side table and left
    out.  The merged table is written and read back.
    """
    loc = location or output_location(spark, "employees_target_upserted", data_dir)
    source = materialize(clean_rows(spark, data_dir, as_of))
    target = read_table(spark, data_dir, "employees_loaded")
    target_io.replace_table(merge.ambiguous_source_ids(source), loc + "_ambiguous_ids")
    target_io.replace_table(merge.upsert_extract(target, source, loaded_at), loc)
    return target_io.read_back(spark, loc, preset.TARGET_FIELDS)


def target_change_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    compare = [c for c in preset.CLEAN_COLUMNS if c not in ("age", "tenure_years")]
    return clean_ops.change_summary(clean_rows(spark, data_dir, as_of),
                                    read_table(spark, data_dir, "employees_loaded"),
                                    "employee_id", compare)


def read_target_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded target with its 22 declared columns.

    A Parquet target is split into parallel file ranges by Spark itself;
    for a database target use ``sources.jdbc.read_jdbc`` with a range
    column, whose predicates cover NULL and out-of-bounds ids.
    """
    return target_io.typed(read_table(spark, data_dir, "employees_loaded"), preset.TARGET_FIELDS)


def clean_and_load(spark: SparkSession, records: DataFrame, location: str,
                   as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Clean raw text records, replace the target at ``location``, confirm the load.

    ``records`` holds the 15 raw text columns from any source.  Raw rows
    are shuffled once, by id: the survivors with their per-group counts
    are materialised, one aggregate over them gives every side report
    (raw and clean missing-value profiles, stage funnel, invalid-email
    count), and the clean rows are a filter of the same frame.  Reports
    are written next to the target, as is the load check (rows written,
    observed in the write's final stage, against rows read back).
    Returns the target as read back.  Rerunning replaces everything, so a
    run stopped part-way is repaired by running it again.
    """
    staged = materialize(clean_ops.stage_for_load(records.select(*preset.RAW_COLUMNS), as_of))
    clean = staged.where(F.col("__kept")).select(*preset.CLEAN_COLUMNS)
    # one row; computed once, then split into the report tables
    reports = materialize(clean_ops.load_report_row(staged))
    for name, table in clean_ops.reports_from_row(reports, preset.RAW_COLUMNS).items():
        target_io.replace_table(table, f"{location}_report_{name}")
    obs = Observation("loaded_rows")
    target_io.replace_table(clean.observe(obs, F.count(F.lit(1)).alias("rows")), location)
    back = target_io.read_back(spark, location, preset.CLEAN_FIELDS)
    written = obs.get["rows"]
    check = back.agg(F.count(F.lit(1)).alias("loaded")).select(
        F.lit(written).cast("long").alias("expected"), "loaded",
        (F.lit(written).cast("long") == F.col("loaded")).alias("matches"))
    target_io.replace_table(check, location + "_report_load_check")
    return back


def clean_and_load_employees(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                             location: str | None = None) -> DataFrame:
    """The whole job over the export files: parse, clean, replace the target, confirm."""
    loc = location or output_location(spark, "employees_target_from_csv", data_dir)
    return clean_and_load(spark, read_employee_csv(spark, data_dir), loc, as_of)


def clean_and_load_csv_files(spark: SparkSession, path: str, location: str,
                             as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The same job over CSV files on storage, read with the declared schema."""
    return clean_and_load(spark, csv_io.read_raw_csv(spark, path, preset.RAW_SCHEMA), location,
                          as_of)


def employee_snapshot_diff(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """For ids in both the fresh clean extract and the loaded target: what changed.

    Compares the 18 shared columns (age and tenure excluded, as they move
    with the run date), for change review before an upsert.
    """
    compare = [c for c in preset.CLEAN_COLUMNS if c not in ("age", "tenure_years")]
    return clean_ops.change_details(clean_rows(spark, data_dir, as_of),
                                    read_table(spark, data_dir, "employees_loaded"),
                                    "employee_id", compare)


def refresh_derived_columns(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                            run_at: str = "2026-01-01 00:00:00", location: str | None = None) -> DataFrame:
    """Recompute what the loaded target derives from its own values, and write the table anew.

    Full name, email domain, salary band, age and tenure go stale or disagree
    with their source columns.  ``updated_at`` moves to ``run_at`` only where
    one of them changes, so a second run changes nothing.  The input is
    another table than the output, so a run that stopped can be repeated.
    """
    loaded = target_io.typed(read_table(spark, data_dir, "employees_loaded"), preset.TARGET_FIELDS)
    derived = {
        "full_name": F.concat("first_name", F.lit(" "), "last_name"),
        "email_domain": F.when(F.col("email").contains("@"), F.split_part("email", F.lit("@"), F.lit(2))),
        "salary_band": R.band("salary", preset.SALARY_CUTS, preset.SALARY_LABELS),
        "age": R.whole_years("birth_date", as_of),
        "tenure_years": R.fractional_years("hire_date", as_of),
    }
    same = F.lit(True)
    for name, value in derived.items():
        same &= value.eqNullSafe(F.col(name))
    updated = F.when(same, F.col("updated_at")).otherwise(F.lit(run_at).cast("timestamp_ntz"))
    loc = location or output_location(spark, "employees_refreshed", data_dir)
    target_io.replace_table(loaded.withColumns({**derived, "updated_at": updated}), loc)
    return target_io.read_back(spark, loc, preset.TARGET_FIELDS)


def load_enforcing_constraints(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                               loaded_at: str = DEFAULT_LOADED_AT, table: str | None = None,
                               location: str | None = None) -> DataFrame:
    """Load the clean rows with the target's key, unique and width rules in force.

    The accepted rows replace those of ``table``, which keeps its definition
    and is declared first if it doesn't exist.  Every rejected row is written
    with the rule it breaks to ``location`` + ``_rejected``.  A run that stopped
    can be repeated.  Returns the target as read back.
    """
    loc = location or output_location(spark, "employees_enforced", data_dir)
    name = table or f"employees_enforced_{hashlib.md5(loc.encode()).hexdigest()[:12]}"
    target_io.ensure_table(spark, name, loc, preset.TARGET_FIELDS)
    judged = materialize(constraints.enforce(clean_rows(spark, data_dir, as_of), preset.WIDTH_LIMITS, "employee_id", "email"))
    target_io.replace_table(judged.where("rule is not null"), loc + "_rejected")
    at = F.lit(loaded_at).cast("timestamp_ntz")
    accepted = judged.where("rule is null").drop("rule").withColumns({"created_at": at, "updated_at": at})
    target_io.replace_rows(spark, name, accepted)
    return spark.table(name)


DRIFT_COLUMNS = ["department", "job_title", "state", "email_domain", "salary_band", "status"]


def extract_drift_gate(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                       location: str | None = None) -> DataFrame:
    """Replace the target with the clean extract unless its make-up has moved too far.

    The extract is compared with the loaded target on DRIFT_COLUMNS.  If any of
    them says ``stop``, the table at ``location`` is left as it is.  Returns the
    comparison.
    """
    clean = materialize(clean_rows(spark, data_dir, as_of))
    report = materialize(drift.column_drift(clean, read_table(spark, data_dir, "employees_loaded"), DRIFT_COLUMNS))
    if report.where("verdict = 'stop'").isEmpty():
        target_io.replace_table(clean, location or output_location(spark, "employees_target_gated", data_dir))
    return report


CATEGORY_COLUMNS = ["department", "state", "status"]


def repair_category_spellings(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """The value that every department, state and status text of the extract means.

    Writes the extract with the clear cases repaired to ``location`` and the
    texts left as they are to ``location`` + ``_unrepaired``.
    """
    loc = location or output_location(spark, "employees_raw_repaired", data_dir)
    raw = raw_employees(spark, data_dir)
    nearest = materialize(spelling.nearest_values(raw, read_table(spark, data_dir, "employees_loaded"), CATEGORY_COLUMNS))
    target_io.replace_table(spelling.repaired(raw, nearest, CATEGORY_COLUMNS), loc)
    target_io.replace_table(nearest.where("nearest is null or tied"), loc + "_unrepaired")
    return nearest


def clean_employees_with_history(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                                 location: str | None = None) -> DataFrame:
    """Clean the extract, but fill missing or unusable values from the change feed first.

    Employees with a broken address or date are kept if the feed knows a good
    one.  ``location`` + ``_fills`` has every value filled in and the change it
    came from, ``location`` + ``_rescued`` the number of rows kept only by that.
    """
    loc = location or output_location(spark, "employees_completed", data_dir)
    survivors = rows.drop_future(rows.dedupe(raw_employees(spark, data_dir), ["employee_id"]), "hire_date", as_of)
    cleaned = preset.clean_values(survivors)
    complete = rows.missing_any(preset.REQUIRED_COLUMNS)
    latest = completion.latest_values(read_table(spark, data_dir, "employee_feed"), as_of)
    filled = materialize(completion.completed(cleaned.withColumn("was_complete", ~complete), latest))
    kept = rows.require(filled, preset.REQUIRED_COLUMNS)
    target_io.replace_table(filled.select("employee_id", F.inline("filled")), loc + "_fills")
    target_io.replace_table(kept.agg(F.count_if(~F.col("was_complete")).alias("rows")), loc + "_rescued")
    return preset.derive_columns(kept, as_of)
