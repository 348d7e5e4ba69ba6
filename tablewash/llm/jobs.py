"""The operators applied to whole tables of a data folder."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import functions as F

from tablewash.llm import byte_bpe, collocations, html_text, language_id, line_dedup, mixing, near_duplicates, neighbours, \
    periodic_runs, quality, token_counts, token_files, warc
from tablewash.tables import materialize, output_location, read_table

CONTEXT_TOKENS = 4096
TOP_COLLOCATIONS = 2000
SOURCE_WEIGHTS = [5, 2, 1]


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file (a few MB) in ``folder``, by default TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def new_location(spark, name: str) -> str:
    """A folder of its own in shared storage for the files of one run."""
    return f"{output_location(spark, name)}/{uuid.uuid4().hex}"


def encode_and_decode_documents(spark, data_dir):
    """Encode every document with the multilingual byte-level vocabulary and decode it again.

    Both digests serve as a check: equal ids on every platform, and the exact
    bytes of the text back.
    """
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, data_dir, "documents")
    decoded = byte_bpe.decode_tokens(byte_bpe.encode_texts(docs, ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def count_document_tokens(spark, data_dir):
    """Token count of every document, and whether it exceeds a context of 4,096 tokens."""
    counts = token_counts.count_tokens(read_table(spark, data_dir, "documents"), vocabulary("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def identify_document_languages(spark, data_dir):
    """Language of every document, learnt from those whose id hash keeps them out of the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_id.fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"),
                        language_id.predicted_language(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def archive_pages(spark, data_dir):
    """Write every page to web archives, equal payloads once, and list the records read back from them."""
    path = new_location(spark, "archives")
    warc.write_archives(warc.mark_revisits(read_table(spark, data_dir, "pages")), path)
    return warc.read_archives(spark, path).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "url")


def write_document_tokens(spark, data_dir):
    """Write the lower-case word vocabulary's ids of all documents to token files and check them by reading back."""
    path = new_location(spark, "tokens")
    definition = vocabulary("word_bpe_49k.json").decode()
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path,
                                  lambda: token_files.word_tokenizer(definition).encode, end_id=1)
    return token_files.read_token_files(spark, path).withColumnRenamed("id", "doc_id")


def quality_verdicts(spark, docs, data_dir):
    """Quality verdict on every row of ``docs``; texts labelled good are the trusted ones."""
    good = read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    return quality.judge_quality(docs, quality.likelihood_ratios(docs, good))


def judge_document_quality(spark, data_dir):
    """Counts and verdict of the quality rules for every document."""
    judged = quality_verdicts(spark, read_table(spark, data_dir, "documents"), data_dir)
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "ratio")


def document_sizes(docs):
    """Id, source and number of words of every document."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit("[^ \\t-\\r]+"))
    return materialize(docs.select("doc_id", "source", words.cast("long").alias("size")))


def mix_document_sources(spark, data_dir):
    """Words a mix by source weights takes from every document, with its source's size and target."""
    sizes = document_sizes(read_table(spark, data_dir, "documents"))
    shares = mixing.source_shares(sizes, SOURCE_WEIGHTS)
    taken = mixing.mix_sources(sizes, shares).groupBy("id", "source").agg(F.sum("words").alias("taken"))
    table = spark.createDataFrame(shares, "of string, source_size long, target double")
    return sizes.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("of"))) \
        .join(taken.withColumnRenamed("source", "from"),
              F.col("doc_id").eqNullSafe(F.col("id")) & F.col("source").eqNullSafe(F.col("from")), "left") \
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source")


def extract_page_texts(spark, data_dir):
    """Main text of every page and its length in characters."""
    pages = read_table(spark, data_dir, "pages")
    text = html_text.extracted_text(html_text.fit_weights(pages), F.col("html"))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_documents(spark, data_dir):
    """Class of near-duplicates of every document."""
    classes = near_duplicates.near_duplicate_classes(read_table(spark, data_dir, "documents"))
    return classes.select(F.col("id").alias("doc_id"), "class_id", F.col("first").alias("is_first"))


def nearest_embeddings(spark, data_dir):
    """The 20 embeddings with the largest inner product with every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def drop_repeated_lines(spark, data_dir):
    """Documents without the lines that an earlier document holds: line counts and a digest of what stays."""
    kept = line_dedup.drop_shared_lines(read_table(spark, data_dir, "documents"))
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def summarize_runs(docs):
    """Word-for-word repetitions in every document: how many, the one with the most repeats, and digests.

    Of runs that repeat equally often the first counts, then the one with the
    shortest period.  ``runs_sha256`` covers a line ``start,length,period`` for
    every run, ``collapsed_sha256`` the text without repeats.
    """
    found = docs.select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return found.select("*", most.alias("most")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def rank_collocations(spark, data_dir):
    """The 2,000 phrases of every language whose words belong together most."""
    return collocations.find_collocations(read_table(spark, data_dir, "documents"), TOP_COLLOCATIONS)
