"""Validate and type the scraped catalogue.

The catalogue arrives as text. Landing trims white space from both ends of every value
(empty becomes NULL). Cleaning keeps rows with a ``tt`` title id and a duration written as
``"<digits> min"`` whose number is a positive int, then types the numeric fields and splits
the comma lists. Rows that cleaning drops are kept, with their reason, by ``catalog_rejects``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marquee.functions.predicates import first_genre_capitalized, has_prefix, no_excluded_genre
from marquee.functions.text import (
    parse_digits_int,
    parse_duration,
    parse_money,
    parse_plain_number,
    split_list_stripped,
    split_list_trimmed,
    trim_outer,
)
from marquee.schemas import CATALOG_COLUMNS, EXCLUDED_GENRES

LIST_COLUMNS = ["genre", "directors_id", "directors_name"]

# How list elements are cleaned: "strip" deletes every space inside an element (so
# "Film Noir" becomes "FilmNoir"); "trim" only removes spaces at the ends of each element.
LIST_STYLES = {"strip": split_list_stripped, "trim": split_list_trimmed}


def trim_catalog(rows: DataFrame) -> DataFrame:
    """The 14 catalogue columns as landed: outer white space removed, empty as NULL."""
    return rows.select(
        *[
            (trim_outer(F.col(c)) if isinstance(rows.schema[c].dataType, StringType) else F.col(c)).alias(c)
            for c in CATALOG_COLUMNS
        ]
    )


def cleaning_candidates(rows: DataFrame) -> DataFrame:
    """Raw catalogue rows that can pass cleaning: id and duration present.

    A NULL raw value stays NULL after trimming and fails the checks anyway; stated on the raw
    columns, the test reaches the Parquet scan as pushed ``IsNotNull`` filters.
    """
    return rows.where(F.col("id").isNotNull() & F.col("duration").isNotNull())


def _number(df: DataFrame, name: str, parse) -> Column:
    """Parse a text column, or keep a column the reader already typed."""
    c = F.col(name)
    return parse(c) if isinstance(df.schema[name].dataType, StringType) else c


def _kept(df: DataFrame) -> Column:
    minutes = parse_duration(F.col("duration"))
    return F.coalesce((minutes > 0) & has_prefix(F.col("id"), "tt"), F.lit(False))


def clean_movies(landed: DataFrame, list_style: str = "strip", votes_separators: bool = False) -> DataFrame:
    """Typed catalogue rows that pass the title-id and duration checks, repeats kept.

    ``landed`` holds the 14 catalogue columns after landing (see ``trim_catalog``); ``rating``
    and ``votes`` may be text or already typed by a positional CSV read.
    """
    split = LIST_STYLES[list_style]
    typed = landed.where(_kept(landed)).withColumns(
        {
            "rating": _number(landed, "rating", parse_plain_number),
            "duration": parse_duration(F.col("duration")),
            "votes": _number(landed, "votes", lambda c: parse_digits_int(c, thousands_separators=votes_separators)),
            "gross_income": parse_money(F.col("gross_income")),
            **{c: split(F.col(c)) for c in LIST_COLUMNS},
        }
    )
    return typed.select(*CATALOG_COLUMNS)


def reject_reason(duration: Column) -> Column:
    """Why cleaning drops a row (only meaningful for dropped rows).

    A bad duration is reported before a bad title id: a row with a valid duration was
    dropped for its id.
    """
    valid_duration = F.coalesce(parse_duration(duration) > 0, F.lit(False))
    return F.when(valid_duration, "bad_id").otherwise("bad_duration")


def catalog_rejects(landed: DataFrame) -> DataFrame:
    """Landed rows that ``clean_movies`` drops, as text, each with its ``reason``."""
    return landed.where(~_kept(landed)).select(
        *CATALOG_COLUMNS, reject_reason(F.col("duration")).alias("reason")
    )


def eligible_movies(clean: DataFrame, excluded=EXCLUDED_GENRES) -> DataFrame:
    """Movies eligible for the top-rated report.

    No genre element may be one of ``excluded`` (exact, any position), and the first element
    must start with a capital letter after optional white space.
    """
    genre = F.col("genre")
    return clean.where(no_excluded_genre(genre, excluded) & first_genre_capitalized(genre))


def with_valid_first_genre(clean: DataFrame) -> DataFrame:
    """Rows whose first genre element starts with a capital letter (excluded genres stay)."""
    return clean.where(first_genre_capitalized(F.col("genre")))
