"""Removing lines that many documents share.

Lines are exploded, normalised and hashed, the documents that hold each hash
are counted, and lines over the threshold go from all documents but the first.
What stays of a document is put together again by line number.  Only hashes
and line numbers are exchanged, never lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tablewash.tables import materialize

#: Blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"
MIN_CHARS = 10
MIN_DOCUMENTS = 2
#: Keys with over 1/HOT of all repeated lines are joined apart, by a broadcast of HOT rows at most.
HOT = 10_000


def line_key(line: Column) -> Column:
    """A line without outer blanks, A to Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def drop_shared_lines(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS,
                      min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Drop lines found in ``min_documents`` documents or more from all but the one with the smallest id.

    Lines count as equal if their keys are (``line_key``), and keys of fewer
    than ``min_chars`` characters always stay.  Returns for every row of ``df``,
    which becomes the struct column ``row``: ``kept``, the lines that stay,
    joined by line feeds, ``n_lines`` before dropping and ``n_dropped``.

    A null or empty text is one empty line.  Every row is a document, and rows
    that share the smallest id all keep the line; null ids come after all others.
    """
    text = F.coalesce(df[text_col].cast("string"), F.lit(""))
    rows = df.select(F.struct("*").alias("row"), df[id_col].alias("id"), text.alias("text"))
    texts = rows.select("id", F.md5("text").alias("digest"), F.split("text", "\n").alias("lines"))
    lines = texts.select("id", "digest", F.posexplode("lines").alias("at", "line")) \
        .select("id", "digest", "at", line_key(F.col("line")).alias("key")) \
        .where(F.length("key") >= min_chars).withColumn("key", F.unhex(F.md5("key")))

    keys = F.array_distinct(F.transform(F.filter(F.transform("lines", line_key), lambda k: F.length(k) >= min_chars),
                                        lambda k: F.unhex(F.md5(k))))
    shared = materialize(texts.select("id", F.explode(keys).alias("key")).groupBy("key")
                         .agg(F.min("id").alias("first"), F.count("*").alias("n")).where(F.col("n") >= min_documents))
    total = shared.agg(F.sum("n")).first()[0] or 0
    hot = F.broadcast(shared.where(F.col("n") * HOT > total).select("key", F.struct("first").alias("hot")))
    rare = shared.where(F.col("n") * HOT <= total).select(F.col("key").alias("to"), F.struct("first").alias("rare"))

    # A line whose key was hot looks for a key that no line has, so that all tasks get a share of these.
    found = lines.join(hot, "key", "left") \
        .withColumn("to", F.when(F.col("hot").isNull(), F.col("key")).otherwise(F.unhex("digest"))) \
        .join(rare, "to", "left").withColumn("found", F.coalesce("hot", "rare"))
    dropped = found.where(F.col("found").isNotNull() & ~F.col("id").eqNullSafe(F.col("found.first"))) \
        .groupBy(F.col("id").alias("of"), F.col("digest").alias("of_digest")).agg(F.collect_set("at").alias("dropped"))

    split = F.split("text", "\n")
    marked = rows.join(dropped, F.col("id").eqNullSafe(F.col("of")) & (F.md5("text") == F.col("of_digest")), "left") \
        .select("row", "text", "dropped", F.size(split).cast("long").alias("n_lines"))
    staying = F.array_except(F.sequence(F.lit(0), (F.col("n_lines") - 1).cast("int")), F.col("dropped"))
    kept = marked.withColumn("lines", split).select(
        "row", "n_lines", F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text"))
        .otherwise(F.array_join(F.transform(staying, lambda at: F.get("lines", at)), "\n")).alias("kept"))
    return kept
