"""Parsing of the scraped catalogue's text fields.

All parsers return NULL for text they do not accept instead of raising, so they behave the
same whether or not the session runs with ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends of every landed catalogue value.
OUTER_WHITESPACE = " \t\r\n"

# Patterns end with \z (end of input), not $: in Java regexes $ also matches before a final
# line terminator, which would accept "90 min\n" or "90 min\u2028".

# "142 min": digits, exactly one space, then "min".
DURATION_PATTERN = r"^([0-9]+) min\z"

# A plain decimal number: optional sign, digits with an optional fraction. No exponent, NaN or
# Infinity, no separators.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

DIGITS_PATTERN = r"^[0-9]+\z"


def trim_outer(c: Column) -> Column:
    """Remove spaces, tabs, carriage returns and line feeds from both ends; empty becomes NULL."""
    return F.nullif(F.btrim(c, F.lit(OUTER_WHITESPACE)), F.lit(""))


def parse_duration(c: Column) -> Column:
    """``"142 min"`` -> 142. Any other shape, or a number beyond the int range, gives NULL."""
    return F.when(c.rlike(DURATION_PATTERN), F.regexp_extract(c, DURATION_PATTERN, 1).try_cast("int"))


def parse_plain_number(c: Column) -> Column:
    """Text that is a plain decimal number as a double; anything else gives NULL."""
    return F.when(c.rlike(PLAIN_NUMBER_PATTERN), c.try_cast("double"))


def parse_money(c: Column) -> Column:
    """``"28,341,469"`` -> 28341469.0: every comma is deleted first. ``"$1.2M"`` gives NULL."""
    return parse_plain_number(F.replace(c, F.lit(","), F.lit("")))


def parse_digits_int(c: Column, thousands_separators: bool = False) -> Column:
    """Digits-only text as an int; NULL outside the int range or for any other character.

    With ``thousands_separators`` every comma is deleted first, so ``"1,234"`` reads as 1234.
    """
    text = F.replace(c, F.lit(","), F.lit("")) if thousands_separators else c
    return F.when(text.rlike(DIGITS_PATTERN), text.try_cast("int"))


def split_list_stripped(c: Column) -> Column:
    """Split a comma list and delete every space inside each element.

    ``"Crime, Film Noir"`` -> ``["Crime", "FilmNoir"]``; a trailing comma keeps an empty element.
    Deleting spaces before splitting gives the same elements and needs no per-element lambda.
    """
    return F.split(F.replace(c, F.lit(" "), F.lit("")), ",", -1)


def split_list_trimmed(c: Column) -> Column:
    """Split a comma list and trim spaces from both ends of each element, keeping inner spaces.

    ``" Crime, Film Noir "`` -> ``["Crime", "Film Noir"]``.
    """
    return F.split(F.btrim(c, F.lit(" ")), " *, *", -1)
