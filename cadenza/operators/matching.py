"""Matching names against a selection list of terms.

A term matches a name when the lower-cased name contains the lower-cased term (a substring
test, so a short term also hits longer names). An empty term is contained in every name, and a
missing name contains nothing. A list of at most ``MAX_INLINE_TERMS`` terms becomes one boolean
expression; a longer one is joined to the substrings of each distinct name, so that it never has
to fit in memory. Both ways give the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.text import as_col

#: Largest term list turned into an inline expression.
MAX_INLINE_TERMS = 2000


def terms_of_kind(watch_terms: DataFrame, kind: str) -> DataFrame:
    """Terms of one kind (``artist`` or ``genre``), lower-cased, distinct."""
    return (
        watch_terms.where(F.col("kind") == kind)
        .select(F.col("term"), F.lower("term").alias("term_lower"))
        .where(F.col("term").isNotNull())
        .dropDuplicates(["term"])
    )


def small_term_list(terms: DataFrame, column: str = "term_lower") -> list[str] | None:
    """The distinct values of ``column`` when there are at most ``MAX_INLINE_TERMS``; else None."""
    rows = terms.select(column).distinct().limit(MAX_INLINE_TERMS + 1).collect()
    if len(rows) > MAX_INLINE_TERMS:
        return None
    return sorted({r[0] for r in rows if r[0] is not None})


def contains_any(text, needles: list[str]) -> Column:
    """True when the lower-cased text contains any of ``needles`` (already lower case)."""
    low = F.lower(as_col(text))
    if not needles:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [low.contains(F.lit(t)) for t in needles])


def name_terms(names: DataFrame, terms: DataFrame) -> DataFrame:
    """(name, term) for every distinct lower-cased ``name`` and each term that it contains."""
    # Distinct lengths are bounded by the longest term.
    lengths = sorted(r[0] for r in terms.select(F.length("term_lower")).distinct().collect())
    if not lengths:
        return names.limit(0).crossJoin(terms.select("term"))
    pieces = (
        names.where("name IS NOT NULL").distinct()
        .select("name", F.explode(F.array(*map(F.lit, lengths))).alias("n")).where("n <= length(name)")
        .select("name", F.explode(F.expr("transform(sequence(1, length(name) - n + 1), i -> substring(name, i, n))")).alias("term_lower"))
    )
    return pieces.distinct().join(terms, "term_lower").select("name", "term")


def rows_naming(df: DataFrame, text: str, terms: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``text`` contains one of ``terms``, as given by ``terms_of_kind``."""
    short = small_term_list(terms)
    if short is not None:
        return df.where(F.coalesce(contains_any(text, short), F.lit(False)))
    named = name_terms(df.select(F.lower(text).alias("name")), terms).select("name").distinct()
    return df.join(named, F.lower(df[text]) == named["name"], "left_semi")
