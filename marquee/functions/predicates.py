"""Row predicates of the catalogue reports. A NULL predicate drops the row in ``where``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.text import DURATION_PATTERN

# First genre: optional leading white space, then an ASCII capital letter.
CAPITALIZED_PATTERN = r"^\s*[A-Z]"


def valid_duration_format(c: Column) -> Column:
    """Duration text is digits, exactly one space, then ``min``."""
    return c.rlike(DURATION_PATTERN)


def has_prefix(c: Column, prefix: str) -> Column:
    """Case-sensitive prefix test (title ids ``tt``, person ids ``nm``)."""
    return c.startswith(prefix)


def first_genre_capitalized(genre: Column) -> Column:
    """The first genre element starts with A-Z after optional white space; later ones are unchecked."""
    return F.get(genre, 0).rlike(CAPITALIZED_PATTERN)


def no_excluded_genre(genre: Column, excluded: Iterable[str]) -> Column:
    """No element of ``genre`` equals one of ``excluded`` (exact, any position)."""
    return ~F.arrays_overlap(genre, F.array(*[F.lit(g) for g in excluded]))


def in_allowed(c: Column, allowed: Iterable[str]) -> Column:
    """Exact membership; Catalyst turns long lists into a hash set."""
    return c.isin(list(allowed))
