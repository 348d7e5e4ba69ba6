"""From raw documents to training tokens, stage by stage.

Every stage takes the session, the documents the stage before it kept and the
data folder, and returns a DataFrame.  ``run`` writes each result as Parquet to
shared storage and hands it to the next stage.  All stages but the last return
the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from tablewash.llm import byte_bpe, jobs, language_id, mixing, near_duplicates
from tablewash.tables import read_table


def _filtered(docs, verdict):
    """Rows of ``docs`` for which ``verdict``, a condition on columns of ``docs``, holds."""
    rows = docs.select(F.struct("*").alias("row"), verdict.alias("kept"))
    return rows.where("kept").select("row.*")


def keep_known_languages(spark, docs, data_dir):
    """Drop documents without a letter and those whose language stays ambiguous."""
    model = language_id.fit_languages(docs)
    found = language_id.predicted_language(model, docs["text"])
    return _filtered(docs, (found["lang"] != language_id.UNKNOWN) & ~found["ambiguous"])


def keep_good_quality(spark, docs, data_dir):
    """Drop documents that the quality rules reject."""
    return jobs.quality_verdicts(spark, docs, data_dir).where("kept").select("row.*")


def keep_one_of_near_duplicates(spark, docs, data_dir):
    """Keep the document with the smallest id of every class of near-duplicates."""
    first = near_duplicates.near_duplicate_classes(docs).where("first") \
        .select(F.col("id").alias("_id"), F.col("digest").alias("_digest")).distinct()
    rows = docs.select(F.struct("*").alias("row"), docs["doc_id"].alias("id"),
                       F.unhex(F.md5(docs["text"].cast("string"))).alias("digest"))
    kept = rows.join(first, F.col("id").eqNullSafe(F.col("_id")) & F.col("digest").eqNullSafe(F.col("_digest")),
                     "left_semi")
    return kept.dropDuplicates(["id", "digest"]).select("row.*")


def mix_sources(spark, docs, data_dir):
    """Repeat or leave out whole documents until the sources meet their target weights."""
    sizes = jobs.document_sizes(docs)
    draws = mixing.mix_sources(sizes, mixing.source_shares(sizes, jobs.SOURCE_WEIGHTS), whole=True)
    rows = docs.select(F.struct("*").alias("row"), docs["doc_id"].alias("_id"), docs["source"].alias("_source"))
    return rows.join(draws, F.col("_id").eqNullSafe(F.col("id")) & F.col("_source").eqNullSafe(F.col("source"))) \
        .select("row.*")


def encode_tokens(spark, docs, data_dir):
    """Token ids of every document, packed as little-endian 32-bit integers, with byte offsets for decoding."""
    encoded = byte_bpe.encode_texts(docs, jobs.vocabulary("byte_bpe_multi_50k.tiktoken"))
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark, data_dir):
    """Apply all stages to the documents of ``data_dir`` and return the tokens."""
    docs = read_table(spark, data_dir, "documents")
    folder = jobs.new_location(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
