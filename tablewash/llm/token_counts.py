"""Token counts of texts for a BPE vocabulary of text pieces, without making tokens."""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, functions as F
from sentencepiece import sentencepiece_model_pb2

from tablewash.llm.pair_merge import BoundedCache, merge_pairs

# A unit is a stretch that no piece of the vocabulary reaches beyond: a word
# with the blanks before it.  The fine cut also parts Latin letters from the
# rest and line breaks from both; it is used where no piece crosses its cuts.
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
FINE_UNITS = re.compile(rf" *[{LATIN}]+| *[^{LATIN} \n]+| +|\n")
COARSE_UNITS = re.compile(r" *[^ ]+| +")
BLANK = "▁"


class PieceCounter:
    """Counts the tokens of texts as the vocabulary's own library would make them."""

    def __init__(self, model_file: bytes):
        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(model_file)
        rules = model.normalizer_spec
        if model.trainer_spec.model_type != model.trainer_spec.BPE or rules.precompiled_charsmap \
                or rules.remove_extra_whitespaces or not rules.escape_whitespaces \
                or not model.trainer_spec.byte_fallback \
                or any(p.type not in (p.NORMAL, p.CONTROL, p.UNKNOWN, p.BYTE) for p in model.pieces):
            raise ValueError("only plain BPE models with byte fallback and identity normalisation are supported")
        self.lead = " " if rules.add_dummy_prefix else ""
        self.order = {p.piece.replace(BLANK, " "): -p.score for p in model.pieces if p.type == p.NORMAL}
        fine = all(len(FINE_UNITS.findall(p)) == 1 for p in self.order)
        self.units = (FINE_UNITS if fine else COARSE_UNITS).findall
        self.cache = BoundedCache(self._count)

    def _count(self, unit: str) -> int:
        """Initial symbols minus merges; a character without a piece counts its bytes."""
        symbols = sum(1 if c in self.order else len(c.encode("utf-8", "surrogatepass")) for c in unit)
        return symbols - (len(unit) - len(merge_pairs(unit, self.order.get)))

    def count(self, text: str) -> int:
        if not text:
            return 0
        text = self.lead + text.replace(BLANK, " ")
        return sum(map(self.cache.__getitem__, self.units(text)))


@lru_cache(4)
def load_counter(model_file: bytes) -> PieceCounter:
    return PieceCounter(model_file)


def count_tokens(df: DataFrame, model_file: bytes, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Number of tokens of every text of ``df``.

    Returns one row per input row: the id column, ``n_bytes`` (UTF-8) and
    ``n_tokens``.  A null or empty text has none of either.  Null and repeated
    ids are carried along; other columns are not read.
    """
    def count(texts: pd.Series) -> pd.Series:
        counter = load_counter(model_file)
        return pd.Series([counter.count(t) for t in texts], dtype="int64")

    text = F.coalesce(df[text_col].cast("string"), F.lit(""))
    return df.select(df[id_col], F.octet_length(text).cast("long").alias("n_bytes"),
                     F.pandas_udf(count, "long")(text).alias("n_tokens"))
