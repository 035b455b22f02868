"""Movie detail pages: a movie's current record with genres and cast, and the movies related to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from marquee.functions.json import decode_fields
from marquee.operators.relational import left_join_lookup
from marquee.plans.enrichment import ID_ONLY, latest_good_response, object_items
from marquee.session import materialize
from marquee.streaming.jobs import latest_movie_state

PAIRS_IN_A_TASK = 1_000_000  # of related movies; they take about 100 bytes each
CREDITED = StructType([StructField("name", StringType()), StructField("order", IntegerType())])


def cast_ids(credit_responses: DataFrame) -> DataFrame:
    """The distinct people (``person_id``) in the latest good credits of every ``movie_id``."""
    latest = latest_good_response(credit_responses, ["movie_id"], "cast")
    people = decode_fields(object_items(latest, keep=["movie_id"]), F.col("item"), ID_ONLY, "movie_id")
    return people.where(F.col("id").isNotNull()).select("movie_id", F.col("id").alias("person_id")).distinct()


def related_movies(cast: DataFrame, k: int = 10, tolerance: float = 0.049) -> DataFrame:
    """For each movie, up to ``k`` others by the summed weight of the people both have.

    ``cast`` has distinct ``movie_id`` and ``person_id``. A person in n movies weighs 1/n. A movie with
    a cast of c leaves out those who weigh no more than ``tolerance`` / c, which takes at most
    ``tolerance`` from any of its scores. So only people in fewer than c / ``tolerance`` movies lead
    to other movies, and the number of pairs grows with the number of credits, not with its square.
    """
    sizes = cast.groupBy("movie_id").agg(F.count("*").alias("size"))
    sized = cast.join(sizes, "movie_id")
    people = sized.groupBy("person_id").agg(F.count("*").alias("movies"), F.max("size").alias("largest"))
    people = people.where((F.col("movies") > 1) & (F.col("movies") * tolerance < F.col("largest"))).drop("largest")
    credits = materialize(sized.join(people, "person_id"), "related-credits")

    # One row leads to all movies of a person, so rows are dealt out by how many pairs come of them.
    own = credits.where(F.col("movies") * tolerance < F.col("size"))
    pairs = own.agg(F.sum("movies")).first()[0] or 0
    others = credits.groupBy("person_id").agg(F.collect_list("movie_id").alias("related"))
    linked = own.join(others, "person_id").select("movie_id", (1 / F.col("movies")).alias("weight"), "related")
    linked = linked.repartition(1 + pairs // PAIRS_IN_A_TASK, "movie_id")
    shared = linked.select("movie_id", "weight", F.explode("related").alias("related_id")).where("movie_id != related_id")
    scores = shared.groupBy("movie_id", "related_id").agg(F.sum("weight").alias("score"))
    # rounded, as the order in which weights are added must not decide between equal scores
    rank = F.row_number().over(Window.partitionBy("movie_id").orderBy(F.desc(F.round("score", 12)), "related_id"))
    return scores.withColumn("rank", rank).where(F.col("rank") <= k)


def genre_names(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """``movie_id`` and the names of its ``genre_ids`` in their order; movies without a named genre are absent."""
    ids = movies.select("movie_id", F.posexplode("genre_ids").alias("position", "genre_id"))
    lookup = genres.where(F.col("name").isNotNull()).select(F.col("id").alias("lookup_id"), "name")
    named = left_join_lookup(ids, lookup, "genre_id", "lookup_id", bounded_by_one_row=True).where(F.col("name").isNotNull())
    listed = named.groupBy("movie_id").agg(F.sort_array(F.collect_list(F.struct("position", "name"))).alias("genres"))
    return listed.select("movie_id", F.col("genres.name").alias("genres"))


def cast_names(credit_responses: DataFrame) -> DataFrame:
    """``movie_id`` and the names in its latest good credits, by billing order and then place in the list.

    Members without a text as name are left out, those without a whole number as order come last.
    """
    latest = materialize(latest_good_response(credit_responses, ["movie_id"], "cast"), "latest-credits")
    members = decode_fields(object_items(latest, keep=["movie_id"]), F.col("item"), CREDITED, "movie_id", "position")
    place = F.struct(F.col("order").isNull().alias("unordered"), "order", "position", "name")
    listed = members.where(F.col("name").isNotNull()).groupBy("movie_id").agg(F.sort_array(F.collect_list(place)).alias("members"))
    empty = F.array().cast("array<string>")
    return latest.select("movie_id").join(listed, "movie_id", "left").select(
        "movie_id", F.coalesce(F.col("members.name"), empty).alias("cast_names")
    )


def movie_profiles(movie_messages: DataFrame, genres: DataFrame, credit_responses: DataFrame) -> DataFrame:
    """One row per movie on the message log: its latest record, its genre names and its cast.

    ``genres`` is an empty list when no genre has a name; ``cast_names`` is NULL when the movie has no
    good credits response.
    """
    movies = materialize(latest_movie_state(movie_messages, "genre_ids"), "latest-movies")
    profiles = movies.join(genre_names(movies, genres), "movie_id", "left").join(cast_names(credit_responses), "movie_id", "left")
    return profiles.select(
        "movie_id", "title", "original_language", "release_date", "popularity", "vote_average", "vote_count", "seen_at",
        F.coalesce("genres", F.array().cast("array<string>")).alias("genres"), "cast_names",
    )
