"""The catalogue reports published to the serving database.

Each report is a ``DataFrame -> DataFrame`` function over the cleaned catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.predicates import has_prefix, in_allowed
from marquee.functions.scoring import duration_bucket, weighted_rating
from marquee.operators.relational import extreme_rows, percent_of_total, top_k, zip_pairs
from marquee.plans.cleaning import eligible_movies, with_valid_first_genre
from marquee.schemas import CERTIFICATES, TOP_K, TOP_MOVIE_COLUMNS, WEIGHTED_RATING_MIN_VOTES, WEIGHTED_RATING_PRIOR


def top_rated_movies(eligible: DataFrame, k: int = TOP_K, min_votes: float = WEIGHTED_RATING_MIN_VOTES,
                     prior: float = WEIGHTED_RATING_PRIOR) -> DataFrame:
    """The ``k`` movies with the highest weighted rating; NULL scores rank last, ties by id.

    Repeated catalogue rows each take a place. Plans as a top-k (``TakeOrderedAndProject``).
    """
    scored = eligible.withColumn("weighted_rating", weighted_rating(F.col("votes"), F.col("rating"), min_votes, prior))
    order = [F.col("weighted_rating").desc_nulls_last(), F.col("id").asc_nulls_last(), F.col("name").asc_nulls_last()]
    return top_k(scored, order, k).select(*TOP_MOVIE_COLUMNS)


def top_100_movies_report(clean: DataFrame) -> DataFrame:
    """Top-rated report over the cleaned catalogue (eligibility applied here)."""
    return top_rated_movies(eligible_movies(clean))


def genre_rows(clean: DataFrame, columns=("id", "name", "year")) -> DataFrame:
    """One row per movie and element of its genre list, for movies with a valid first genre."""
    valid = with_valid_first_genre(clean)
    return valid.select(*columns, F.explode("genre").alias("genre"), "gross_income")


def income_by_genre(clean: DataFrame) -> DataFrame:
    """Mean gross income per genre element; a movie counts fully for every genre it lists."""
    rows = genre_rows(clean, columns=())
    return rows.groupBy("genre").agg(F.avg("gross_income").alias("avg_gross_income")).orderBy(
        F.col("avg_gross_income").desc_nulls_last()
    )


def directors_income(clean: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` (director id, name) pairs with the highest mean gross; the id is not output.

    Ids and names are paired by position (the shorter list padded with NULL); only ids that
    start with ``nm`` count. Ties are cut by id, then name.
    """
    pairs = zip_pairs(clean, "directors_id", "directors_name", keep=["gross_income"]).where(
        has_prefix(F.col("directors_id"), "nm")
    )
    groups = pairs.groupBy("directors_id", "directors_name").agg(F.avg("gross_income").alias("avg_gross_income"))
    order = [
        F.col("avg_gross_income").desc_nulls_last(),
        F.col("directors_id").asc_nulls_last(),
        F.col("directors_name").asc_nulls_last(),
    ]
    return top_k(groups, order, k).select(
        F.col("directors_name").alias("director_name"), "avg_gross_income"
    )


def director_filmography(clean: DataFrame) -> DataFrame:
    """Every director (id and name paired as in ``directors_income``) with film count, mean
    rating and total gross. Repeated catalogue rows count again; NULL ratings and grosses are
    left out of the mean and the total (the total is NULL when no film has a gross)."""
    pairs = zip_pairs(clean, "directors_id", "directors_name", keep=["rating", "gross_income"]).where(
        has_prefix(F.col("directors_id"), "nm")
    )
    return pairs.groupBy(F.col("directors_id").alias("director_id"), F.col("directors_name").alias("director_name")).agg(
        F.count(F.lit(1)).alias("films"),
        F.avg("rating").alias("avg_rating"),
        F.sum("gross_income").alias("total_gross"),
    )


def movies_in_certificate_category(clean: DataFrame, allowed=CERTIFICATES) -> DataFrame:
    """Number of movies per recognised certificate (exact match), most common first."""
    kept = clean.where(in_allowed(F.col("certificate"), allowed))
    return kept.groupBy("certificate").agg(F.count(F.lit(1)).alias("count")).orderBy(F.col("count").desc())


def _grossing_rows(clean: DataFrame) -> DataFrame:
    gross = F.col("gross_income")
    return genre_rows(clean).where(gross.isNotNull() & (gross != 0))


def highest_grossing_movies(clean: DataFrame) -> DataFrame:
    """Per genre, every movie whose gross equals the genre's highest non-zero gross."""
    top = extreme_rows(_grossing_rows(clean), "genre", "gross_income", largest=True)
    return top.select("id", "name", "year", "genre", "gross_income", F.col("gross_income").alias("max_gross_income"))


def lowest_grossing_movies(clean: DataFrame) -> DataFrame:
    """Per genre, every movie whose gross equals the genre's lowest non-zero gross."""
    low = extreme_rows(_grossing_rows(clean), "genre", "gross_income", largest=False)
    return low.select("id", "name", "year", "genre", "gross_income", F.col("gross_income").alias("min_gross_income"))


def movie_duration_percentage(clean: DataFrame) -> DataFrame:
    """Share of movies per running-time bucket, in percent rounded half away from zero."""
    counts = clean.select(duration_bucket(F.col("duration")).alias("duration")).groupBy("duration").agg(
        F.count(F.lit(1)).alias("count")
    )
    return percent_of_total(counts, "count", "percentage", 2).select("duration", "percentage")


def approx_gross_quantiles_by_genre(clean: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Approximate median and 90th percentile of non-zero gross per genre, with exact counts.

    ``percentile_approx`` keeps a bounded quantile sketch per genre and merges partial sketches
    across tasks, so no genre's values are gathered in one place. Its rank error is at most
    ``n / accuracy`` (0.05% by default, a twentieth of a 1% rank tolerance), so genres with
    fewer than ``accuracy`` values come out exact; the sketch size grows with ``accuracy``.
    """
    rows = _grossing_rows(clean)
    q = F.percentile_approx("gross_income", [0.5, 0.9], accuracy)
    return rows.groupBy("genre").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "genre", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


# Report name -> function of the cleaned catalogue, as published by the batch job.
REPORTS = {
    "top_100_movies": top_100_movies_report,
    "income_by_genre": income_by_genre,
    "directors_income": directors_income,
    "movies_in_certificate_category": movies_in_certificate_category,
    "highest_grossing_movies": highest_grossing_movies,
    "lowest_grossing_movies": lowest_grossing_movies,
    "movie_duration_percentage": movie_duration_percentage,
}
