"""Enrichment from landed REST responses: genre lookup, top-rated movies by genre, cast.

Responses are landed before they are parsed (see ``marquee.sources.rest``), so parsing
never repeats a request and every job here is a pure function of the landed tables.
For each page, movie or genre list the latest good response wins: status 200 and a body
that is a JSON object holding the expected list, latest ``fetched_at`` first, then the
larger ``fetch_id``. Identical landed copies share a ``fetch_id`` and so count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from marquee.functions.json import decode_fields, json_list_field
from marquee.operators.relational import keep_keys, latest_per_key, left_join_lookup, percent_of_total
from marquee.schemas import (
    CAST_MEMBER_SCHEMA,
    GENRE_SCHEMA,
    MOVIE_GENRE_COLUMNS,
    MOVIE_RECORD_SCHEMA,
)

TOP_RATED = "movie/top_rated"
NOW_PLAYING = "movie/now_playing"

ID_ONLY = StructType([StructField("id", IntegerType())])


def latest_good_response(responses: DataFrame, keys: Sequence[str], list_field: str) -> DataFrame:
    """Per key, the latest status-200 response whose body holds the ``list_field`` list.

    Output: ``keys``, ``fetch_id`` and ``items`` (the list, each item as JSON text). With no
    keys the result is one row at most. A ``max_by`` aggregate keeps one candidate per key in
    each task before the shuffle.
    """
    # a generator keeps the optimizer from parsing once for the test below and again for the result
    items = F.explode(F.array(json_list_field(F.col("body"), list_field))).alias("items")
    good = responses.where(F.col("status") == 200).select("*", items)
    good = good.where(F.col("items").isNotNull())
    return latest_per_key(good, list(keys), ["fetched_at", "fetch_id"], ["fetch_id", "items"])


def object_items(latest: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per list item that is a JSON object, with its 0-based ``position``.

    Items come as JSON text, in which only an object starts with ``{``.
    """
    exploded = latest.select(*keep, F.posexplode("items").alias("position", "item"))
    item = F.col("item")
    return exploded.where(item.startswith("{")).withColumn(
        "position", F.col("position").cast("int")
    )


def genre_dimension(genre_responses: DataFrame, language: str = "en-US") -> DataFrame:
    """The genre lookup table (id, name) from the latest good genre list in ``language``.

    Entries whose id is not a JSON integer are skipped; a repeated id keeps its first entry.
    Empty when no good response exists.
    """
    latest = latest_good_response(genre_responses.where(F.col("language") == language), [], "genres")
    entries = decode_fields(object_items(latest, keep=[]), F.col("item"), GENRE_SCHEMA, "position")
    return entries.where(F.col("id").isNotNull()).groupBy("id").agg(F.min_by("name", "position").alias("name"))


def page_movie_records(movie_pages: DataFrame, endpoint: str = TOP_RATED) -> DataFrame:
    """Typed movie records of the latest good response of every page of ``endpoint``."""
    pages = movie_pages.where(F.col("endpoint") == endpoint)
    latest = latest_good_response(pages, ["page"], "results")
    items = object_items(latest, keep=["page", "fetch_id"])
    return decode_fields(items, F.col("item"), MOVIE_RECORD_SCHEMA, "page", "fetch_id", "position")


def top_rated_page_drift(movie_pages: DataFrame, endpoint: str = TOP_RATED) -> DataFrame:
    """Movies whose position on a list page changed between consecutive good fetches.

    Good fetches of each page (status 200, body an object with a ``results`` list; landed
    copies once) are ordered by ``fetched_at`` then ``fetch_id``; each is compared with the
    one before it. One row per movie id found in both at different positions (a movie listed
    twice on one page counts at its first position). Only fetch metadata (page, id, time) is
    ordered per page; the lists are exploded and matched by fetch id.
    """
    pages = movie_pages.where((F.col("endpoint") == endpoint) & (F.col("status") == 200))
    good = pages.select("page", "fetch_id", "fetched_at", json_list_field(F.col("body"), "results").alias("items"))
    good = good.where(F.col("items").isNotNull()).dropDuplicates(["fetch_id"])
    order = Window.partitionBy("page").orderBy("fetched_at", "fetch_id")
    pairs = good.select("page", "fetch_id", F.lag("fetch_id").over(order).alias("previous_fetch_id")).where(
        F.col("previous_fetch_id").isNotNull()
    )
    items = decode_fields(object_items(good, keep=["fetch_id"]), F.col("item"), ID_ONLY, "fetch_id", "position")
    items = items.withColumnRenamed("id", "movie_id")
    positions = items.where(F.col("movie_id").isNotNull()).groupBy("fetch_id", "movie_id").agg(
        F.min("position").alias("position")
    )
    before = positions.select(
        F.col("fetch_id").alias("previous_fetch_id"), "movie_id", F.col("position").alias("previous_position")
    )
    moved = pairs.join(positions, "fetch_id").join(before, ["previous_fetch_id", "movie_id"])
    moved = moved.where(F.col("position") != F.col("previous_position"))
    return moved.select(
        "page", "fetch_id", "previous_fetch_id", "movie_id", "previous_position", "position",
        (F.col("position") - F.col("previous_position")).alias("shift"),
    )


def movies_and_genres(records: DataFrame, genres: DataFrame) -> DataFrame:
    """One row per movie record and element of its ``genre_ids``, with the genre's name.

    Records with NULL or empty ``genre_ids`` give no row; unknown or NULL ids get a NULL name.
    ``genres`` is the output of ``genre_dimension``: unpacked from one landed response, so it
    is broadcast as it is.
    """
    exploded = records.select("*", F.explode("genre_ids").alias("genre_id"))
    lookup = genres.select(F.col("id").alias("lookup_id"), F.col("name").alias("genre_name"))
    joined = left_join_lookup(exploded, lookup, "genre_id", "lookup_id", bounded_by_one_row=True)
    return joined.select(F.col("id").alias("movie_id"), *[c for c in MOVIE_GENRE_COLUMNS if c != "movie_id"])


def movie_cast(credit_responses: DataFrame, movie_ids: DataFrame) -> DataFrame:
    """One row per cast credit of each movie in ``movie_ids`` (a ``movie_id`` column).

    Uses each movie's latest good credits response; ``movie_id`` comes from the request, not
    the body. Movies without a good response give no rows.
    """
    requested = keep_keys(credit_responses, movie_ids, "movie_id")
    latest = latest_good_response(requested, ["movie_id"], "cast")
    members = decode_fields(object_items(latest, keep=["movie_id"]), F.col("item"), CAST_MEMBER_SCHEMA, "movie_id")
    return members.select(
        "movie_id",
        *[
            (F.col(f.name).cast("float") if f.name == "popularity" else F.col(f.name)).alias(f.name)
            for f in CAST_MEMBER_SCHEMA.fields
        ],
    )


def cast_size_by_genre(credit_responses: DataFrame, movies_by_genre: DataFrame) -> DataFrame:
    """Per genre name of ``movies_by_genre`` (the movies_and_genres rows): distinct movies with
    a good credits response, and their mean and largest cast size.

    The cast size is the number of object members in the movie's latest good credits
    response, so an empty cast counts as 0; movies without a good response are left out.
    """
    latest = latest_good_response(keep_keys(credit_responses, movies_by_genre, "movie_id"), ["movie_id"], "cast")
    members = latest.select("movie_id", F.explode_outer("items").alias("item"))
    is_member = F.col("item").startswith("{")
    sizes = members.groupBy("movie_id").agg(F.count(F.when(is_member, 1)).alias("cast_size"))
    pairs = movies_by_genre.select("movie_id", "genre_name").where(F.col("movie_id").isNotNull()).distinct()
    joined = pairs.join(sizes, "movie_id")
    return joined.groupBy("genre_name").agg(
        F.count(F.lit(1)).alias("movies"),
        F.avg("cast_size").alias("avg_cast_size"),
        F.max("cast_size").alias("max_cast_size"),
    )


def credit_fetch_outcomes(credit_responses: DataFrame) -> DataFrame:
    """Per credits request: attempts made, last status and outcome.

    ``outcome`` is ``fetched`` if any attempt got status 200, else ``failed_status`` if the
    last attempt got a response, else ``failed_connection``. Identical landed copies do not
    change any of these, so no de-duplication shuffle is needed; the distinct attempt numbers
    of one request are few (the fetcher makes at most three), so a set per request replaces a
    second shuffle for a distinct count.
    """
    attempt = F.col("attempt")
    status = F.col("status")
    per_request = credit_responses.groupBy("request_id").agg(
        F.min("movie_id").alias("movie_id"),
        F.size(F.collect_set(attempt)).alias("attempts"),
        F.max_by(status, attempt).alias("last_status"),
        F.max_by(status.isNotNull(), attempt).alias("_responded"),
        F.max(F.coalesce(status == 200, F.lit(False))).alias("_fetched"),
    )
    outcome = (
        F.when(F.col("_fetched"), "fetched").when(F.col("_responded"), "failed_status").otherwise("failed_connection")
    )
    return per_request.select("request_id", "movie_id", "attempts", "last_status", outcome.alias("outcome"))


def credit_fetch_retry_budget(outcomes: DataFrame) -> DataFrame:
    """Requests per (outcome, attempts) with their share of all requests, in percent.

    ``outcomes`` is the output of ``credit_fetch_outcomes``. Shows how many requests needed
    retries and how many still failed, to size the fetcher's retry budget.
    """
    counts = outcomes.groupBy("outcome", "attempts").agg(F.count(F.lit(1)).alias("requests"))
    return percent_of_total(counts, "requests", "share", 2)


def credit_rate_limits_by_hour(credit_responses: DataFrame) -> DataFrame:
    """Credits attempts per UTC hour: all, rate-limited (status 429), connection failures.

    Identical landed copies count once. ``share_rate_limited`` is the percent of the hour's
    attempts that got a 429, rounded half up to two places. Hours come from epoch seconds,
    so they do not depend on the session's time zone.
    """
    attempts = credit_responses.select("fetch_id", "fetched_at", "status").dropDuplicates(["fetch_id"])
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("fetched_at")) / 3600) * 3600).alias("hour")
    per_hour = attempts.groupBy(hour).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("status") == 429, 1)).alias("rate_limited"),
        F.count(F.when(F.col("status").isNull(), 1)).alias("connection_failures"),
    )
    share = F.expr("(rate_limited * 20000 + attempts) div (2 * attempts)").cast("double") / F.lit(100.0)
    return per_hour.withColumn("share_rate_limited", share)


def catalog_genre_join(clean: DataFrame, genres: DataFrame) -> DataFrame:
    """Catalogue movies by genre element, with the API genre id and name where one matches.

    Catalogue genre names and API genre names are matched case-insensitively with spaces
    and hyphens ignored, so "FilmNoir", "Film Noir" and "film-noir" meet. Unmatched genres
    keep NULL id and name. ``genres`` is the output of ``genre_dimension`` (one response).
    """
    def norm(c):
        return F.lower(F.regexp_replace(c, "[ -]", ""))

    rows = clean.select("id", "name", "year", "rating", "votes", "gross_income", F.explode("genre").alias("genre"))
    rows = rows.withColumn("_genre_key", norm(F.col("genre")))
    lookup = genres.select(
        norm(F.col("name")).alias("_lookup_key"), F.col("id").alias("genre_id"), F.col("name").alias("genre_name")
    ).dropDuplicates(["_lookup_key"])
    joined = left_join_lookup(rows, lookup, "_genre_key", "_lookup_key", bounded_by_one_row=True)
    return joined.select("id", "name", "year", "rating", "votes", "gross_income", "genre", "genre_id", "genre_name")
