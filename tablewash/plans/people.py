"""Jobs about the persons behind the employee records."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablewash import DEFAULT_AS_OF, preset
from tablewash.functions import lenient_int
from tablewash.operators import erasure, history, identity, masking
from tablewash.plans.cleaning import clean_rows
from tablewash.plans.loading import read_employee_csv
from tablewash.sources import csv as csv_io
from tablewash.sources import target as target_io
from tablewash.tables import materialize, output_location, read_table


def person_values() -> list:
    """What tells that two clean records are of one person: an address, or names and birth date together."""
    named = (F.col("first_name") != "") & (F.col("last_name") != "") & F.col("birth_date").isNotNull()
    return [F.when(F.col("email").isNotNull(), F.array(F.lit("email"), "email")),
            F.when(named, F.array(F.lit("name"), "first_name", "last_name", F.col("birth_date").cast("string")))]


def resolve_employee_identities(spark, data_dir, as_of: str = DEFAULT_AS_OF):
    """Person id of every employee id in the extract and the export files.

    Rehires come back under a new id; their address, or their names and birth
    date, connect the ids.
    """
    extract = clean_rows(spark, data_dir, as_of)
    exports = preset.clean_employees(read_employee_csv(spark, data_dir).select(*preset.RAW_COLUMNS), as_of)
    people = identity.resolve_identities(extract.unionByName(exports), "employee_id", person_values())
    return people.withColumnRenamed("person", "person_id")


#: What tells groups of people apart in a masked copy, finest first.
MASK_LEVELS = [["birth_decade", "state", "department"], ["birth_decade", "department"], ["department"]]


def release_masked_employees(spark, data_dir, secret: str = "demo", k: int = 5, location: str | None = None):
    """A copy of the loaded target for analysts and testers, written as a table of its own.

    Ids become tokens, and birth decade and state are given up where fewer than
    ``k`` people share them with the department.  ``location`` + ``_counts`` has
    the number of rows per level of coarsening, NULL for those withheld.
    """
    loc = location or output_location(spark, "employees_masked", data_dir)
    decade = (F.floor(F.year("birth_date") / 10) * 10).cast("int")
    known = read_table(spark, data_dir, "employees_loaded").select(
        "employee_id", "manager_id", decade.alias("birth_decade"), "state", "department", "salary_band", "status")
    coarse = materialize(masking.coarsen(known, "employee_id", MASK_LEVELS, k))
    target_io.replace_table(coarse.groupBy("level").agg(F.count("*").alias("rows")), loc + "_counts")
    target_io.replace_table(coarse.where("level is not null").select(
        masking.token(secret, "employee_id").alias("person"), masking.token(secret, "manager_id").alias("manager"),
        "birth_decade", "state", "department", "salary_band", "status"), loc)
    return spark.read.parquet(loc)


def erase_departed_employees(spark, data_dir, location: str | None = None):
    """Write all four employee tables without the people whose latest change is a delete.

    The feed keeps the deletes themselves, so that a late change brings nobody
    back.  Export lines of others stay as they are, but for erased managers.
    Tables are written below ``location``, the input stays, and a second run over
    the written tables changes nothing.  Returns the number of rows per table.
    """
    loc = location or output_location(spark, "employees_erased", data_dir)
    feed = read_table(spark, data_dir, "employee_feed")
    latest = history.latest_changes(history.applicable_changes(feed, distinct=False).select("eid", "kind", "changed_at", "change_id"))
    erased = materialize(latest.where("kind = 'delete'").select("eid"))

    line_fields = csv_io.parse_csv_line(F.when((F.col("line_no") != 1) & (F.col("line") != ""), F.col("line")), preset.RAW_SCHEMA)
    of_line = {c: lenient_int(line_fields[c]) for c in ("employee_id", "manager_id")}
    line_without_manager = erasure.without_csv_field(F.col("line"), preset.RAW_COLUMNS.index("manager_id"))
    empty = {"manager_id": F.lit(None)}
    by_text = lenient_int("employee_id"), lenient_int("manager_id"), empty
    tables = {
        "employees_raw": by_text,
        "employee_csv": (*of_line.values(), {"line": line_without_manager}),
        "employee_feed": (*by_text, history.op_kind() == "delete"),
        "employees_loaded": (F.col("employee_id"), F.col("manager_id"), empty),
    }
    counts = []
    for name, how in tables.items():
        left, observed = erasure.erase(read_table(spark, data_dir, name), erased, *how)
        target_io.replace_table(left, f"{loc}/{name}.parquet")
        n = observed.get
        counts.append((name, n["rows_before"], n["removed"], n["cleared"], n["rows_before"] - n["removed"]))
    return spark.createDataFrame(counts, "table_name string, rows_before long, removed long, cleared long, rows_after long")
