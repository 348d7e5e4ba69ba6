"""Date rules: strict parsing and day-count based years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewash.functions._util import as_col

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_date(c, fmt: str = "yyyy-MM-dd") -> Column:
    """Strict ``yyyy-MM-dd`` text to a date; anything else gives NULL.

    ``2020-02-29`` parses; ``2021-02-30``, ``2020-1-5``, ``01/05/2020`` and
    ``" 2020-01-01"`` do not.
    """
    text = as_col(c)
    if fmt == "yyyy-MM-dd":
        return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, fmt))
    return F.try_to_date(text, fmt)


def _days(c, as_of) -> Column:
    return F.datediff(F.lit(as_of).cast("date"), as_col(c))


def whole_years(c, as_of) -> Column:
    """Days from the date to ``as_of`` over 365.25, rounded down, as int.

    Exact: 4*d/1461 in double precision is never within rounding distance
    of an integer it does not equal.  Not calendar age: 2001-01-01 is 24 on
    2026-01-01.  NULL stays NULL.
    """
    d = _days(c, as_of)
    return F.floor(d * F.lit(4) / F.lit(1461.0)).cast("int")


def fractional_years(c, as_of, scale: int = 1, precision: int = 3) -> Column:
    """Days to ``as_of`` over 365.25, rounded half away from zero to ``scale``.

    Computed in integers: with 10**scale units per year the rounded count is
    ``(2*4*units*|d| + 1461) div (2*1461)``, signed like ``d``.  Results that
    do not fit ``decimal(precision, scale)`` give NULL.
    """
    d = _days(c, as_of)
    units = 10 ** scale
    mag = (F.abs(d).cast("long") * F.lit(8 * units) + F.lit(1461)) / F.lit(2922)
    mag = F.floor(mag).cast("long")
    signed = F.when(d < 0, -mag).otherwise(mag)
    limit = 10 ** precision
    value = (signed.cast("decimal(38,0)") / F.lit(units)).cast(f"decimal({precision},{scale})")
    return F.when(F.abs(signed) < F.lit(limit), value)
