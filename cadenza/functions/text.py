"""Text cleaning expressions for the catalogue and chart exports.

All of these are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Cell values that mean "no value" in the exports (the usual CSV missing-value markers).
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None", "<NA>", "#N/A"]

#: A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

#: Surrounding white space in the Unicode sense (tabs, no-break spaces and the like included).
_OUTER_SPACE = r"(?U)^\s+|\s+$"

#: Characters removed from both ends of a primary artist credit.
CREDIT_WRAPPERS = "'\"[]"

#: Separators between credited artists.
CREDIT_HEAD = r"^[^;,]*"


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c) -> Column:
    """NULL when the value is one of the missing-value markers, else the text unchanged."""
    c = as_col(c)
    return F.when(c.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def strip_space(c) -> Column:
    """Remove surrounding white space (Unicode aware, unlike ``trim``)."""
    return F.regexp_replace(as_col(c), _OUTER_SPACE, "")


def match_key(c) -> Column:
    """Join key for names: lower case, surrounding white space removed."""
    return strip_space(F.lower(as_col(c)))


def parse_number(c) -> Column:
    """Double value of a plain decimal number (after trimming), else NULL.

    Spark's own cast accepts forms such as ``1d``, ``NaN`` or ``Infinity``; the pattern rejects them.
    """
    t = strip_space(as_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_whole_number(c, to: str = "bigint") -> Column:
    """A plain decimal number truncated toward zero, as an integer type; NULL otherwise."""
    t = strip_space(as_col(c))
    # Without an exponent the digits before the point are the result; a decimal would round long fractions.
    whole = F.when(t.rlike("[eE]"), t.try_cast("decimal(38,18)").cast("string")).otherwise(t)
    return F.when(t.rlike(NUMBER_PATTERN), F.regexp_extract(whole, r"^[+-]?[0-9]+", 0).try_cast("decimal(38,0)").try_cast(to))


def parse_flag(c, missing: bool = True) -> Column:
    """``true``/``false`` in any case; anything else, missing included, becomes ``missing``."""
    low = F.lower(as_col(c))
    return (
        F.when(low == "true", F.lit(True))
        .when(low == "false", F.lit(False))
        .otherwise(F.lit(missing))
    )


def primary_artist(c) -> Column:
    """First credited artist: text before the first ``;`` or ``,``, white space trimmed, then
    quote and bracket characters removed from both ends."""
    head = F.regexp_extract(as_col(c), CREDIT_HEAD, 0)
    return F.btrim(strip_space(head), F.lit(CREDIT_WRAPPERS))


def credited_artists(c) -> Column:
    """All credited artists, cleaned like the primary one, each once and in character order."""
    names = F.transform(F.split(as_col(c), "[;,]"), lambda name: F.btrim(strip_space(name), F.lit(CREDIT_WRAPPERS)))
    return F.array_sort(F.array_distinct(F.filter(names, lambda name: name != "")))


def normalize_header(name: str) -> str:
    """Column-name normalisation of the exports: lower case, spaces as underscores."""
    return name.lower().replace(" ", "_")
