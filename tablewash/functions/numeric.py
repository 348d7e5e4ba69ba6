"""Numeric rules: lenient integer ids, money text, banding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewash.functions._util import as_col

# An optional sign, digits, and optionally a point followed by digits, with
# white space around it.  Group 1 is the integer part.
_INTEGER_TEXT = r"^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$"


def lenient_int(c) -> Column:
    """Text to a 32-bit integer the way a non-ANSI cast does it.

    ``" 007 "`` -> 7, ``"12.7"`` -> 12 (fraction dropped toward zero);
    ``"E-1234"``, ``"n/a"``, ``"1e3"``, empty text and values outside the
    32-bit range give NULL.  Safe under ANSI mode.
    """
    whole = F.regexp_extract(as_col(c), _INTEGER_TEXT, 1)
    return F.when(whole != "", whole).try_cast("int")


def parse_money(c, strip: str = '$,"', precision: int = 10, scale: int = 2) -> Column:
    """Money text to ``decimal(precision, scale)``.

    Deletes every character of ``strip`` (by default ``$``, ``,`` and ``"``),
    then casts what is left: outer white space is ignored, a sign, fraction
    and exponent are allowed, extra digits round half up.  Blank text, other
    symbols (``(500)``, ``EUR``), and values too wide for the type give NULL.
    """
    stripped = F.translate(as_col(c), strip, "")
    return stripped.try_cast(f"decimal({precision},{scale})")


def band(c, cuts: Sequence[tuple[float, bool]], labels: Sequence[str]) -> Column:
    """Label a number by ordered upper limits.

    ``cuts`` holds ``(limit, inclusive)`` pairs; the value gets the label of
    the first limit it is below (or equal to, when inclusive); values above
    every limit get the last label.  NULL stays NULL.  The employee preset is
    ``[(50000, False), (80000, True)]`` with Junior, Mid, Senior: Mid includes
    both 50,000 and 80,000.
    """
    if len(labels) != len(cuts) + 1:
        raise ValueError("need one more label than cuts")
    v = as_col(c)
    expr = None
    for (limit, inclusive), label in zip(cuts, labels):
        cond = (v <= F.lit(limit)) if inclusive else (v < F.lit(limit))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(
        expr.otherwise(labels[-1]))
