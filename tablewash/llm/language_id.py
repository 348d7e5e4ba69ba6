"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  One binary classifier per bit weighs
hashed letter trigrams by how much likelier they are in the languages whose
codeword has a one there.  A text gets the language whose codeword the
weighted votes of all classifiers contradict least, so a few wrong bits are
corrected by the others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tablewash.llm.byte_bpe import LETTER, code_classes

BUCKETS = 1 << 15
UNKNOWN = "und"
#: Mean vote of a bit that counts as certain.
CERTAIN = 0.25
#: Below this share of the evidence for the best language, a text is ambiguous.
AMBIGUOUS_BELOW = 0.5


def trigrams(text: str | None) -> np.ndarray:
    """Hash bucket of the trigram around every letter; anything but letters counts as a blank."""
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = code_classes()[codes] == LETTER
    codes = np.where(letters, codes, np.uint32(32))
    mixed = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA6B) \
        ^ codes[2:] * np.uint32(0xC2B2AE35)
    return ((mixed ^ mixed >> np.uint32(15)) & np.uint32(BUCKETS - 1))[letters[1:-1]]


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language, far apart from each other.

    Up to seven languages get every way to part them in two; more get the
    widest-spaced of several fixed random codes.
    """
    if languages <= 7:
        bits = np.arange(1, 1 << max(languages - 1, 0))
        return np.array([[1 if b >> i & 1 else -1 for b in bits] for i in range(languages)],
                        np.float32).reshape(languages, len(bits))
    draws = np.random.default_rng(7).choice(np.array([-1, 1], np.float32),
                                            (50, languages, 10 * int(np.ceil(np.log2(languages)))))
    closeness = [(d @ d.T - np.diag(np.full(languages, np.inf))).max() for d in draws]
    return draws[int(np.argmin(closeness))]


@dataclass
class LanguageModel:
    """Learned languages, their codewords and the trigram weights of every bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its share of the evidence, from 0 to 1; ``und`` without letters."""
        grams = trigrams(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        votes = sum(self.weights[grams[i:i + 100_000]].sum(0, dtype=np.float64)
                    for i in range(0, len(grams), 100_000)) / len(grams) / CERTAIN
        loss = np.abs(votes) @ np.logaddexp(0, -2 * self.codes * votes).T if len(votes) else np.zeros(1)
        odds = np.exp(loss.min() - loss)
        best = int(np.argmin(loss))
        return self.languages[best], float(odds[best] / odds.sum())


def fit_languages(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  per_language: int = 2000) -> LanguageModel:
    """Learn the languages named in ``lang_col``.

    Trigram statistics come from about ``per_language`` documents of each
    language, drawn by a hash of their id; rows without text or language are
    left out.  Only the summed counts, one row per language and bucket, reach
    the driver.
    """
    rows = df.select(df[id_col].alias("id"), df[text_col].alias("text"), df[lang_col].alias("lang")) \
        .where("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], codewords(0), np.zeros((BUCKETS, 0), np.float32))
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, per_language / sizes[k])]),
                         F.col("lang"))
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000).select("lang", "text")

    def count(batches):
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held = seen.setdefault(lang, np.zeros(BUCKETS, np.int64))
                held += np.bincount(trigrams(text), minlength=BUCKETS)
        for lang, held in seen.items():
            at = np.flatnonzero(held)
            yield pa.record_batch([pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()),
                                   pa.array(held[at], pa.int64())], ["lang", "bucket", "n"])

    counted = sample.mapInArrow(count, "lang string, bucket int, n long") \
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full((len(languages), BUCKETS), 0.5)
    row = counted["lang"].map({k: i for i, k in enumerate(languages)}).to_numpy(int)
    counts[row, counted["bucket"].to_numpy(int)] += counted["n"].to_numpy(float)
    likely = counts / counts.sum(1, keepdims=True)
    codes = codewords(len(languages))
    weights = np.stack([np.log(likely[bit > 0].mean(0) / likely[bit < 0].mean(0)) for bit in codes.T], 1) \
        if codes.size else np.zeros((BUCKETS, 0))
    return LanguageModel(languages, codes, weights.astype(np.float32))


def predicted_language(model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang``, ``score`` and ``ambiguous`` for every text.

    A null text, or one without a letter, is ``und`` with score 0.
    """
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])
        found["ambiguous"] = found["score"] < AMBIGUOUS_BELOW
        return found

    return F.pandas_udf(predict, "lang string, score double, ambiguous boolean")(text)
