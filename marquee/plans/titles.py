"""One row per title of the cleaned catalogue, and what can be told once no title counts twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.predicates import first_genre_capitalized, in_allowed
from marquee.functions.scoring import duration_bucket
from marquee.functions.text import trim_outer
from marquee.schemas import CATALOG_COLUMNS, CERTIFICATES

PERSON_PREFIX = "nm"


def current_catalog(clean: DataFrame) -> DataFrame:
    """The current row of every title and ``scraped_rows``, how many rows the catalogue has of it.

    Votes only grow from one scrape to the next, so the row with the most votes is current, then
    the one with the highest rating, then the one with the greatest other values in column order.
    Each task keeps one candidate per title before the shuffle.
    """
    order = ["votes", "rating", *[c for c in CATALOG_COLUMNS if c not in ("id", "votes", "rating")]]
    titles = clean.groupBy("id").agg(F.max(F.struct(*order)).alias("row"), F.count(F.lit(1)).alias("scraped_rows"))
    return titles.select("id", "row.*", "scraped_rows").select(*CATALOG_COLUMNS, "scraped_rows")


def _credited(ids: Column, names: Column) -> Column:
    """The people of two parallel lists as structs of ``id`` and ``name``."""
    people = F.arrays_zip(ids, F.coalesce(names, F.array().cast("array<string>"))).cast("array<struct<id: string, name: string>>")
    return F.filter(people, lambda p: p["id"].startswith(PERSON_PREFIX))


def director_star_teams(titles: DataFrame, min_movies: int = 2) -> DataFrame:
    """Directors and stars who share at least ``min_movies`` titles, and the mean gross of these.

    ``titles`` has one row per title (see ``current_catalog``). Pairs are made within a title's own
    lists and counted in each task before the shuffle. Titles without a gross are left out of the
    mean. If a person's name is spelled in several ways, the last one in text order is given.
    """
    def listed(column: str) -> Column:
        return F.transform(F.split(column, ",", -1), trim_outer)

    credits = titles.select(
        "gross_income",
        _credited(F.col("directors_id"), F.col("directors_name")).alias("directors"),
        _credited(listed("stars_id"), listed("stars_name")).alias("stars"),
    )
    pairs = credits.select("gross_income", F.explode(F.array_distinct("directors.id")).alias("director_id"), "stars")
    pairs = pairs.select("gross_income", "director_id", F.explode(F.array_distinct("stars.id")).alias("star_id"))
    teams = (
        pairs.where("director_id != star_id")
        .groupBy("director_id", "star_id")
        .agg(F.count(F.lit(1)).alias("movies"), F.avg("gross_income").alias("avg_gross_income"))
        .where(F.col("movies") >= min_movies)
    )
    for role in ("director", "star"):
        people = credits.select(F.inline(f"{role}s")).groupBy(F.col("id").alias(f"{role}_id")).agg(F.max("name").alias(f"{role}_name"))
        teams = teams.join(people, f"{role}_id")
    return teams.select("director_id", "star_id", "director_name", "star_name", "movies", "avg_gross_income")


def catalog_cube(titles: DataFrame) -> DataFrame:
    """Titles, mean gross and mean rating for every combination of genre, certificate and running time.

    NULL in one of the three stands for all titles, also those without a value there. A title counts
    for each of its different genres if the first one is valid, and for its certificate if that is a
    recognised one. Each task adds up its titles before the shuffle.
    """
    def all_and(values: Column) -> Column:
        return F.explode(F.concat(F.array(F.lit(None).cast("string")), F.coalesce(values, F.array().cast("array<string>"))))

    genres = F.when(first_genre_capitalized(F.col("genre")), F.array_distinct("genre"))
    certificate = F.when(in_allowed(F.col("certificate"), CERTIFICATES), F.array("certificate"))
    cells = (
        titles.select(all_and(genres).alias("genre"), certificate.alias("certificate"), "duration", "gross_income", "rating")
        .withColumn("certificate", all_and(F.col("certificate")))
        .withColumn("duration", all_and(F.array(duration_bucket(F.col("duration")))))
    )
    return cells.groupBy("genre", "certificate", "duration").agg(
        F.count(F.lit(1)).alias("movies"), F.avg("gross_income").alias("avg_gross_income"), F.avg("rating").alias("avg_rating")
    )
