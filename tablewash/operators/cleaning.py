"""Operators that explain what the cleaning job keeps, rejects and merges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash import preset
from tablewash.functions import lenient_int, normalize_email, parse_date
from tablewash.operators.lookup import lookup
from tablewash.operators.profile import funnel_rows
from tablewash.operators.rows import ordering_struct
from tablewash.tables import materialize

COPIES_AT_ONCE = 1000


def _survivor_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    """Ordering struct plus payload of the non-key columns, for ``min``."""
    others = [c for c in df.columns if c not in keys]
    return F.struct(ordering_struct(others).alias("o"),
                    F.struct(*[F.col(c) for c in others]).alias("p"))


def _required_missing_after_cleaning() -> Column:
    """True when a raw row, once cleaned, lacks a required field."""
    cleaned = {
        "employee_id": lenient_int("employee_id"),
        # proper-casing keeps every non-NULL name non-NULL
        "first_name": F.col("first_name"),
        "last_name": F.col("last_name"),
        "hire_date": parse_date("hire_date"),
        "email": normalize_email("email"),
    }
    cond = F.lit(False)
    for c in preset.REQUIRED_COLUMNS:
        cond = cond | cleaned[c].isNull()
    return cond


def cleaning_funnel(raw: DataFrame, as_of: str, key: str = "employee_id") -> DataFrame:
    """Rows removed by, and left after, each stage of ``clean_employees``.

    One shuffle: rows are grouped by raw id once (with map-side combine),
    each group's survivor is classified, and one global aggregate adds up
    the stages.  Output ``step, stage, removed, remaining``.
    """
    groups = raw.groupBy(key).agg(F.count(F.lit(1)).alias("n"),
                                  F.min(_survivor_struct(raw, [key])).alias("w"))
    others = [c for c in raw.columns if c != key]
    surv = groups.select("n", key, *[F.col(f"w.p.{c}").alias(c) for c in others])
    future = F.col("hire_date") > F.lit(as_of)
    counts = surv.agg(
        F.sum("n").alias("raw_rows"),
        F.count(F.lit(1)).alias("groups"),
        F.count_if(future).alias("future"),
        F.count_if(~F.coalesce(future, F.lit(False))
                   & _required_missing_after_cleaning()).alias("missing"))
    total = F.coalesce(F.col("raw_rows"), F.lit(0))
    rows = funnel_rows(total, [("dedupe", total - F.col("groups")),
                                ("future_hire", F.col("future")),
                                ("required", F.col("missing"))])
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def classify_raw_rows(raw: DataFrame, as_of: str, key: str = "employee_id") -> DataFrame:
    """Every raw row with the reason the cleaning job rejects it (NULL if kept).

    Exact copies are counted first (one row per distinct row, map-side
    combined); a second aggregate finds each id's survivor, which all its rows
    look up, those without an id too.  A distinct row then stands for its copies:
    the survivor keeps one (rejected later only as a future hire or for a
    missing field) and every other copy is a ``duplicate``.  Copies are
    expanded back from their counts at the end, so neither a hot id nor a
    heavily copied row is ever gathered in one task.
    """
    cols = raw.columns
    others = [c for c in cols if c != key]
    copies = materialize(raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies")))
    best = materialize(copies.groupBy(key).agg(F.min(ordering_struct(others)).alias("__best"),
                                               F.count(F.lit(1)).alias("__rows")))
    tagged = lookup(copies, best, [key], "__rows")
    tagged = tagged.select(*cols, "__copies",
                           ordering_struct(others).eqNullSafe(F.col("__best")).alias("__survivor"))
    kept = F.col("__survivor").cast("int")
    fate = (F.when(F.col("hire_date") > F.lit(as_of), "future_hire")
             .when(_required_missing_after_cleaning(), "missing_required"))
    groups = F.array(
        F.struct(kept.alias("n"), fate.alias("reason")),
        F.struct((F.col("__copies") - kept).alias("n"), F.lit("duplicate").alias("reason")))
    counted = tagged.select(*cols, F.inline(groups)).where(F.col("n") > 0)
    # Copies unfold in two steps, so a row with any number of them never becomes one long array.
    chunk = F.explode(F.sequence(F.lit(0).cast("long"), F.call_function("div", F.col("n") - 1, F.lit(COPIES_AT_ONCE))))
    chunks = counted.select(*cols, "reason", "n", chunk.alias("__chunk"))
    last = F.least(F.col("n") - F.col("__chunk") * COPIES_AT_ONCE, F.lit(COPIES_AT_ONCE))
    return chunks.select(*cols, "reason", F.explode(F.sequence(F.lit(1).cast("long"), last)).alias("__copy")).drop("__copy")


def rejected_rows(raw: DataFrame, as_of: str) -> DataFrame:
    """Raw rows the cleaning job does not keep, unchanged, with their reason."""
    return classify_raw_rows(raw, as_of).where(F.col("reason").isNotNull())


def conflicting_duplicates(raw: DataFrame, key: str = "employee_id") -> DataFrame:
    """Ids whose repeated rows disagree, with the columns that differ.

    Distinct rows are counted first; a column differs in a group when it
    has two values, or a value and a NULL.  Groups of exact copies only are
    absent.
    """
    cols = raw.columns
    others = [c for c in cols if c != key]
    distinct = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    aggs = [F.sum("__n").alias("row_count"), F.count(F.lit(1)).alias("versions")]
    for i, c in enumerate(others):
        aggs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}"), F.count(c).alias(f"nn{i}")]
    g = distinct.groupBy(key).agg(*aggs).where(F.col("versions") > 1)
    differs = [F.when((F.col(f"lo{i}") != F.col(f"hi{i}"))
                      | ((F.col(f"nn{i}") > 0) & (F.col(f"nn{i}") < F.col("versions"))), F.lit(c))
               for i, c in enumerate(others)]
    return g.select(key, F.col("row_count").cast("long"), F.col("versions").cast("long"),
                    F.array_compact(F.array(*differs)).alias("differing_columns"))


def id_collisions(raw: DataFrame, key: str = "employee_id") -> DataFrame:
    """Integers reached by two or more distinct id texts after the lenient cast."""
    texts = raw.where(F.col(key).isNotNull()).select(F.col(key).alias("t")).distinct()
    conv = texts.select("t", lenient_int("t").alias(key)).where(F.col(key).isNotNull())
    g = conv.groupBy(key).agg(F.array_sort(F.collect_list("t")).alias("id_texts"))
    return g.select(key, "id_texts", F.size("id_texts").alias("n_texts")) \
        .where(F.col("n_texts") >= 2)


def possible_same_person(clean: DataFrame) -> DataFrame:
    """Groups of two or more distinct ids sharing cleaned names and birth date."""
    keys = ["first_name", "last_name", "birth_date"]
    ids = (clean.where(F.col("birth_date").isNotNull() & F.col("employee_id").isNotNull())
                .select(*keys, "employee_id").distinct())
    g = ids.groupBy(*keys).agg(F.array_sort(F.collect_list("employee_id")).alias("employee_ids"))
    return g.select(*keys, "employee_ids", F.size("employee_ids").alias("n_ids")) \
        .where(F.col("n_ids") >= 2)


def change_summary(source: DataFrame, target: DataFrame, key: str,
                   compare: Sequence[str]) -> DataFrame:
    """Ids new, gone, changed or unchanged between two tables.

    Each id's set of distinct rows over ``compare`` is compared, NULL equal
    to NULL: rows are tagged by side, grouped by their full value (so sets
    are compared by a shuffle on the row, not by collecting per id), then
    per id.
    """
    cols = [key, *[c for c in compare if c != key]]
    tagged = (source.select(*cols).where(F.col(key).isNotNull()).withColumn("__side", F.lit(1))
              .unionByName(target.select(*cols).where(F.col(key).isNotNull())
                           .withColumn("__side", F.lit(2))))
    rows = tagged.groupBy(*cols).agg(F.bit_or("__side").alias("__mask"))
    ids = rows.groupBy(key).agg(F.bit_or("__mask").alias("sides"),
                                F.count_if(F.col("__mask") != 3).alias("one_sided"))
    return ids.agg(
        F.count_if(F.col("sides") == 1).alias("new_ids"),
        F.count_if(F.col("sides") == 2).alias("gone_ids"),
        F.count_if((F.col("sides") == 3) & (F.col("one_sided") > 0)).alias("changed_ids"),
        F.count_if((F.col("sides") == 3) & (F.col("one_sided") == 0)).alias("same_ids"))


def change_details(source: DataFrame, target: DataFrame, key: str,
                   compare: Sequence[str]) -> DataFrame:
    """Per id on both sides, the compared columns whose values differ.

    Each side is reduced to its distinct rows per id (one aggregate each,
    map-side combined) and the two meet in one join on the id.  An id with
    several distinct rows on a side is reported as ``ambiguous`` with no
    column list, since there is no single pair of rows to compare.  Ids
    whose rows are equal (NULL equal to NULL) are absent.
    """
    cols = [c for c in compare if c != key]

    def one_side(df: DataFrame, tag: str) -> DataFrame:
        d = df.where(F.col(key).isNotNull()).select(key, *cols).distinct()
        return d.groupBy(key).agg(F.count(F.lit(1)).alias(f"{tag}_versions"),
                                  F.min(F.struct(*[F.col(c) for c in cols])).alias(tag))

    both = one_side(source, "src").join(one_side(target, "tgt"), key)
    single = (F.col("src_versions") == 1) & (F.col("tgt_versions") == 1)
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"src.{c}").eqNullSafe(F.col(f"tgt.{c}")), F.lit(c)) for c in cols]))
    out = both.select(key, (~single).alias("ambiguous"),
                      F.when(single, differing).alias("changed_columns"),
                      F.col("src_versions").cast("long").alias("source_versions"),
                      F.col("tgt_versions").cast("long").alias("target_versions"))
    return out.where(F.col("ambiguous") | (F.size("changed_columns") > 0))


def stage_for_load(raw: DataFrame, as_of: str, key: str = "employee_id") -> DataFrame:
    """Survivors of the cleaning job, cleaned, with what every report needs.

    Raw rows are grouped by id once (map-side combined): each group keeps
    its survivor, its row count (``__n``) and its count of missing values
    per raw column (``__m<i>``).  The survivors are cleaned and carry their
    stage flags: ``__future`` (removed as a future hire), ``__bad_email``
    (raw email fails the pattern) and ``__kept`` (loaded).  Clean rows are
    ``__kept`` rows; ``load_report_row`` turns the frame into all side
    reports in one aggregate.  Materialise it when both are used.
    """
    from tablewash.functions.text import EMAIL_PATTERN
    from tablewash.operators.profile import is_missing

    cols = raw.columns
    others = [c for c in cols if c != key]
    missing_counts = [F.count_if(is_missing(raw, c)).alias(f"__m{i}") for i, c in enumerate(cols)]
    groups = raw.groupBy(key).agg(F.count(F.lit(1)).alias("__n"),
                                  F.min(_survivor_struct(raw, [key])).alias("__w"),
                                  *missing_counts)
    survivors = groups.select(key, *[F.col(f"__w.p.{c}").alias(c) for c in others],
                              "__n", *[f"__m{i}" for i in range(len(cols))])
    survivors = survivors.withColumns({
        "__future": F.coalesce(F.col("hire_date") > F.lit(as_of), F.lit(False)),
        "__bad_email": ~F.coalesce(F.col("email").rlike(EMAIL_PATTERN), F.lit(False)),
    })
    extra = ["__n", "__future", "__bad_email"] + [f"__m{i}" for i in range(len(cols))]
    staged = preset.clean_columns(survivors, as_of, keep=extra)
    return staged.withColumn("__kept", ~F.col("__future")
                             & ~missing_any_of(preset.REQUIRED_COLUMNS))


def load_report_row(staged: DataFrame, raw_width: int = len(preset.RAW_COLUMNS)) -> DataFrame:
    """One row holding the counts behind every side report of a load."""
    from tablewash.operators.profile import is_missing

    kept = F.col("__kept")
    return staged.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).alias("raw_rows"),
        F.count(F.lit(1)).alias("groups"),
        F.count_if(F.col("__future")).alias("future"),
        F.count_if(~F.col("__future") & ~kept).alias("missing"),
        F.count_if(~F.col("__future") & F.col("__bad_email")).alias("invalid_emails"),
        *[F.coalesce(F.sum(f"__m{i}"), F.lit(0)).alias(f"raw_m{i}") for i in range(raw_width)],
        *[F.count_if(kept & is_missing(staged, c)).alias(f"clean_m{i}")
          for i, c in enumerate(preset.CLEAN_COLUMNS)])


def missing_any_of(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def reports_from_row(reports: DataFrame, raw_cols: Sequence[str]) -> dict[str, DataFrame]:
    """Split the one-row report aggregate into the job's report tables."""
    from tablewash.operators.profile import pct_half_up

    total = F.col("raw_rows")
    funnel = reports.select(F.explode(F.array(*funnel_rows(
        total, [("dedupe", total - F.col("groups")), ("future_hire", F.col("future")),
                ("required", F.col("missing"))]))).alias("r")).select("r.*")
    clean_total = total - (total - F.col("groups")) - F.col("future") - F.col("missing")

    def profile(prefix: str, names: Sequence[str], whole) -> DataFrame:
        long = reports.select(whole.alias("total"), F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"{prefix}{i}").alias("missing"))
            for i, c in enumerate(names)])).alias("x"))
        return long.select("x.column_name", "x.missing", F.col("total").cast("long"),
                           pct_half_up(F.col("x.missing"), F.col("total")).alias("pct")) \
                   .where(F.col("missing") > 0)

    return {
        "funnel": funnel,
        "invalid_emails": reports.select(F.col("invalid_emails")),
        "profile_raw": profile("raw_m", raw_cols, total),
        "profile_clean": profile("clean_m", preset.CLEAN_COLUMNS, clean_total),
    }
