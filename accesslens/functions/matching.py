"""Literal, case-insensitive term matching over log lines.

A line matches a list of terms when, with both lower-cased, it contains
every non-null term as a literal substring.  Terms are not trimmed, an empty
term matches everything, and an empty or all-null list matches every line.
The test is a higher-order ``forall`` over the term array, evaluated in the
JVM, so one expression serves any number of terms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_terms(terms: Column) -> Column:
    """Distinct non-null terms, lower-cased."""
    return F.array_distinct(F.transform(F.filter(terms, lambda t: t.isNotNull()), F.lower))


def matches_all(line: Column, terms: Column) -> Column:
    """True when lower(line) contains every non-null lower-cased term."""
    low = F.lower(line)
    return F.forall(terms, lambda t: t.isNull() | F.contains(low, F.lower(t)))


def terms_literal(terms: list[str]) -> Column:
    """A Python list of terms as an array<string> column."""
    return F.array(*[F.lit(t) for t in terms]).cast("array<string>")
