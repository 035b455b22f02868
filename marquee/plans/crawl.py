"""The one-shot crawl: every page of a list, then the credits of every movie on it, landed as they come.

A failed page or movie is landed too and never stops the crawl. Requests are answered by the API or,
to repeat an earlier crawl or try out a change without the API, by recorded responses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.json import decode_fields, json_list_field
from marquee.plans.enrichment import ID_ONLY, object_items
from marquee.sources.rest import CREDIT_ATTEMPTS, fetch_credits, fetch_listed_pages, land


def recorded_pages(movie_pages: DataFrame, endpoint: str) -> DataFrame:
    """Every recorded ``page`` of ``endpoint`` with its earliest response as the only one of its ``answers``."""
    first = F.min_by(F.struct("status", "body"), F.struct("fetched_at", "fetch_id"))
    return movie_pages.where(F.col("endpoint") == endpoint).groupBy("page").agg(F.array(first).alias("answers"))


def recorded_credits(credit_responses: DataFrame, attempts: int = CREDIT_ATTEMPTS) -> DataFrame:
    """Every ``movie_id`` with the recorded ``answers`` to its first attempts, earliest first.

    Landed copies of a response count once. No request makes more than ``attempts`` attempts, so no
    more answers are kept; that bounds each row however often a movie was requested.
    """
    order = Window.partitionBy("movie_id").orderBy("fetched_at", "fetch_id")
    once = credit_responses.dropDuplicates(["fetch_id"]).withColumn("place", F.row_number().over(order))
    answers = F.sort_array(F.collect_list(F.struct("place", "status", "body")))
    kept = once.where(F.col("place") <= attempts).groupBy("movie_id").agg(answers.alias("answers"))
    return kept.withColumn("answers", F.transform("answers", lambda a: F.struct(a["status"].alias("status"), a["body"].alias("body"))))


def listed_movies(landed_pages: DataFrame) -> DataFrame:
    """The distinct ids of the movies on the pages that were fetched."""
    good = landed_pages.where(F.col("status") == 200).select(json_list_field(F.col("body"), "results").alias("items"))
    ids = decode_fields(object_items(good, keep=[]), F.col("item"), ID_ONLY)
    return ids.where(F.col("id").isNotNull()).select(F.col("id").alias("movie_id")).distinct()


def crawl(pages: DataFrame, endpoint: str, raw_zone: str, transport=None, credits: DataFrame | None = None) -> DataFrame:
    """Request every ``page`` of ``endpoint`` once and then the credits of each listed movie.

    All responses are landed under ``raw_zone``. With a ``transport`` the API answers; without one,
    the ``answers`` of ``pages`` and ``credits`` do. Only failed connections to the credits are
    retried. Returns one row per request: ``kind`` (page or credits), ``request_key``, ``attempts``,
    and ``status`` and ``body`` of the last attempt, which are NULL when it failed to connect.
    """
    spark = pages.sparkSession
    pages_path, credits_path = (os.path.join(raw_zone, name) for name in ("list_pages", "credits"))
    land(fetch_listed_pages(pages, endpoint, transport, attempts=1), pages_path)
    landed = spark.read.parquet(pages_path)

    movies = listed_movies(landed)
    if credits is not None:
        movies = movies.join(credits, "movie_id", "left")
    land(fetch_credits(movies, transport), credits_path)

    last = F.max_by(F.struct("status", "body"), "attempt").alias("last")
    requested = spark.read.parquet(credits_path).groupBy("movie_id").agg(F.max("attempt").alias("attempts"), last)
    return landed.select(F.lit("page").alias("kind"), F.col("page").alias("request_key"), F.lit(1).alias("attempts"), "status", "body").union(
        requested.select(F.lit("credits"), "movie_id", "attempts", "last.status", "last.body")
    )
