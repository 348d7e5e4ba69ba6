"""Text rules for names, emails, categories."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewash.functions._util import as_col

# Work-email address pattern: local part of ASCII letters, digits and ._%+-,
# one '@', a host of letters, digits, dots or hyphens, a dot, and a top-level
# domain of two or more ASCII letters.  Anchored on both ends (\A ... \z) so a
# trailing line break cannot slip through as Java's '$' would allow.
EMAIL_PATTERN = r"\A[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z"


def proper_case(c) -> Column:
    """Trim spaces (U+0020 only) and capitalise every space-separated word.

    Everything is lower-cased first, then the first character and each
    character after a space is upper-cased: ``" aNNa "`` -> ``"Anna"``,
    ``"o'neil"`` -> ``"O'neil"``, ``"ann-marie"`` -> ``"Ann-marie"``.  A text of
    spaces becomes ``""``; NULL stays NULL.  Idempotent.
    """
    return F.initcap(F.trim(as_col(c)))


def title_with_acronyms(c, acronyms: Iterable[str] = ("IT", "HR")) -> Column:
    """Proper-case a category, but keep whole-value acronyms upper-case.

    ``" it "`` -> ``"IT"``, ``"hr"`` -> ``"HR"``, ``"it support"`` ->
    ``"It Support"``, ``"R&D"`` -> ``"R&d"``.
    """
    trimmed = F.trim(as_col(c))
    upper = F.upper(trimmed)
    return F.when(upper.isin(list(acronyms)), upper).otherwise(F.initcap(trimmed))


def email_pattern_matches(c, pattern: str = EMAIL_PATTERN) -> Column:
    """True when the whole text matches the address pattern (NULL for NULL)."""
    return as_col(c).rlike(pattern)


def normalize_email(c, pattern: str = EMAIL_PATTERN) -> Column:
    """Trim spaces and lower-case; NULL unless the result is a valid address."""
    e = F.lower(F.trim(as_col(c)))
    return F.when(e.rlike(pattern), e)


def email_domain(c) -> Column:
    """Text after the last '@' of an already cleaned address; NULL stays NULL."""
    e = as_col(c)
    return F.when(e.contains("@"), F.substring_index(e, "@", -1))


def join_parts(*cols, sep: str = " ") -> Column:
    """Join the non-NULL parts with ``sep``; never NULL (two NULLs give '')."""
    return F.concat_ws(sep, *[as_col(c) for c in cols])


def canonicalize(c, values: Mapping[str, str], default: str | None = None,
                 trim: bool = False) -> Column:
    """Map a text, ignoring case, through ``values`` (keys upper-case).

    Texts not in the map, and NULL, give ``default``.  Spaces matter unless
    ``trim`` is set: with the employee preset ``" terminated"`` is unknown.
    """
    key = F.upper(F.trim(as_col(c)) if trim else as_col(c))
    mapping = F.create_map(*[F.lit(x) for kv in values.items() for x in kv])
    looked_up = F.try_element_at(mapping, key)
    return looked_up if default is None else F.coalesce(looked_up, F.lit(default))
