"""Catalogue titles and movies of the API feed in one table. They share no ids, only names and years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import materialize


def name_key(name: Column) -> Column:
    """The letters, marks and numbers of a name in lower case; NULL if it has none."""
    key = F.lower(F.regexp_replace(name, r"[^\p{L}\p{M}\p{N}]", ""))
    return F.when(key != "", key)


def year_of(text: Column) -> Column:
    """The first four digits in a row, NULL without any."""
    return F.regexp_extract(text, "[0-9]{4}", 0).try_cast("int")


def only_partner(rows: DataFrame, others: DataFrame) -> DataFrame:
    """``id`` and ``partner`` of the rows that agree with exactly one of the others.

    Both have ``id``, ``name_key`` and ``year``; an id may have several names. They agree if a name is
    equal and the years differ by one at most. The others are counted for each name and year before
    the join, so a name that very many share makes no pairs.
    """
    cells = others.groupBy("name_key", "year").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("partner"))
    near = cells.withColumn("year", F.explode(F.sequence(F.col("year") - 1, F.col("year") + 1)))
    near = near.groupBy("name_key", "year").agg(F.sum("n").alias("n"), F.min("partner").alias("partner"))
    found = rows.join(near, ["name_key", "year"]).groupBy("id").agg(F.sum("n").alias("n"), F.min("partner").alias("partner"))
    return found.where("n = 1").drop("n")


def unified_movies(titles: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per title and movie; the two share a row if they agree with each other and nothing else.

    ``titles`` is the current catalogue, ``movies`` has each movie's latest record.
    """
    named = titles.select("id", name_key(F.col("name")).alias("name_key"), year_of(F.col("year")).alias("year"))
    keys = F.array_distinct(F.array(name_key(F.col("title")), name_key(F.col("original_title"))))
    listed = movies.select(F.col("movie_id").alias("id"), F.explode(keys).alias("name_key"), year_of(F.col("release_date")).alias("year"))
    named, listed = (x.where("name_key is not null and year is not null") for x in (named, listed))
    ours = only_partner(named, listed).toDF("title_id", "movie_id")
    theirs = only_partner(listed, named).toDF("movie_id", "title_id")
    links = materialize(ours.join(theirs, ["title_id", "movie_id"]), "title-links")

    left = titles.select(F.col("id").alias("title_id"), "name", "certificate", "gross_income")
    right = movies.select("movie_id", "title", "release_date", "vote_average", "vote_count")
    rows = links.join(left, "title_id").join(right, "movie_id")
    for single in (left.join(links, "title_id", "left_anti"), right.join(links, "movie_id", "left_anti")):
        rows = rows.unionByName(single, allowMissingColumns=True)
    return rows.select("title_id", "movie_id", *left.columns[1:], *right.columns[1:])
