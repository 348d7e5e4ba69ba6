"""Approximate distinct counts with mergeable HLL sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def approx_distinct(col: str, lg_k: int = 14) -> Column:
    """Estimated number of distinct non-NULL values, as bigint.

    Uses the built-in DataSketches HLL aggregate: small groups are kept as
    a list of 26-bit coupons and counted almost exactly, large ones switch
    to 2**lg_k registers (relative standard error about 1.04 / 2**(lg_k/2),
    0.8% at the default).  Sketches merge across map tasks, so a hot group
    costs one sketch per task in the shuffle.  ``hll_sketch_agg`` can also
    be stored per group and merged later with ``hll_union_agg``.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("long")
