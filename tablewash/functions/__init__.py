"""Column rules: each takes and returns a ``pyspark.sql.Column``."""

from tablewash.functions.dates import fractional_years, parse_date, whole_years
from tablewash.functions.numeric import band, lenient_int, parse_money
from tablewash.functions.text import (
    canonicalize,
    email_domain,
    email_pattern_matches,
    join_parts,
    normalize_email,
    proper_case,
    title_with_acronyms,
)

__all__ = [
    "band",
    "canonicalize",
    "email_domain",
    "email_pattern_matches",
    "fractional_years",
    "join_parts",
    "lenient_int",
    "normalize_email",
    "parse_date",
    "parse_money",
    "proper_case",
    "title_with_acronyms",
    "whole_years",
]
