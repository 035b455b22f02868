"""Each building block run on its own over the landed tables.

Every function here applies one operator of the library to whole landed tables, so it can
be inspected, timed and checked in isolation: scans and sinks, filters, joins, aggregates,
windows, sorts, column functions and the streaming pieces. The end-to-end jobs in
``marquee.plans.jobs`` compose the same operators.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import (
    duration_bucket as duration_bucket_expr,
    first_genre_capitalized,
    has_prefix,
    in_allowed,
    no_excluded_genre,
    parse_duration as parse_duration_expr,
    parse_money as parse_money_expr,
    split_list_stripped,
    valid_duration_format,
    valid_json,
    weighted_rating as weighted_rating_expr,
)
from marquee.functions.json import as_text, decode_json, movie_record
from marquee.operators import (
    distinct_rows as distinct_rows_op,
    explode_array as explode_array_op,
    extreme_rows,
    flatten_struct as flatten_struct_op,
    global_sort as global_sort_op,
    group_avg as group_avg_op,
    group_count as group_count_op,
    percent_of_total as percent_of_total_op,
    project_columns as project_columns_op,
    rename_and_drop as rename_and_drop_op,
    top_k as top_k_op,
    window_count as window_count_op,
    zip_pairs,
)
from marquee.plans import enrichment, jobs, publishing, reports
from marquee.schemas import CATALOG_RAW_SCHEMA, CERTIFICATES, EXCLUDED_GENRES, MOVIE_RECORD_SCHEMA
from marquee.session import run_folder
from marquee.sources import tables
from marquee.sources.jdbc import read_table, write_table
from marquee.sources.messages import Topic, publish, read_batch
from marquee.sources.raw_zone import read_csv_positional, read_csv_text, read_json_records, write_csv
from marquee.streaming.decode import VOTES
from marquee.streaming import jobs as stream_jobs
from marquee.streaming.decode import counted_votes, decoded_messages


def _landed_csv(spark: SparkSession, source_dir: str) -> str:
    path = os.path.join(run_folder(spark, "blocks"), "movies")
    publishing.land_catalog(tables.load(spark, source_dir, tables.CATALOG_ROWS), path)
    return path


def _grossing(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = reports.genre_rows(jobs.cleaned_catalog(spark, source_dir))
    return rows.where(F.col("gross_income").isNotNull() & (F.col("gross_income") != 0))


# Scans and sinks


def csv_scan_untyped(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed catalogue CSV read back with every column as text, named by its header."""
    return read_csv_text(spark, _landed_csv(spark, source_dir))


def csv_scan_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed catalogue CSV read by position with rating as double and votes as int."""
    return read_csv_positional(spark, _landed_csv(spark, source_dir), CATALOG_RAW_SCHEMA)


def csv_sink_overwrite(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned catalogue (lists as text) written twice to one CSV folder; the second
    write replaces the first, so the folder holds each row once."""
    path = os.path.join(run_folder(spark, "blocks"), "clean_csv")
    clean = jobs.cleaned_catalog(spark, source_dir).select(
        "id", "name", "duration", F.array_join("genre", ",").alias("genre"), "gross_income"
    )
    write_csv(clean, path)
    write_csv(clean, path)
    return read_csv_positional(spark, path, clean.schema)


def jdbc_sink_overwrite(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned catalogue written to the serving database (arrays as text) and read back."""
    target = jobs.serving_target(spark)
    write_table(jobs.cleaned_catalog(spark, source_dir), target, "clean_movies")
    return read_table(spark, target, "clean_movies")


def records_to_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Message values landed as JSON lines, read back as typed movie records by field name."""
    path = os.path.join(run_folder(spark, "blocks"), "records_json")
    values = tables.load(spark, source_dir, tables.MOVIE_MESSAGES).select(as_text(F.col("value")).alias("value"))
    # A raw line break in JSON can only be white space between tokens (inside strings it is
    # escaped), so replacing it keeps each value on one line without changing its meaning.
    one_line = F.regexp_replace(F.col("value"), "[\r\n]", " ").alias("value")
    values.where(F.col("value").isNotNull()).select(one_line).write.text(path)
    return read_json_records(spark, path, MOVIE_RECORD_SCHEMA)


# Projections and filters


def project_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three columns of the cleaned catalogue, in the given order."""
    return project_columns_op(jobs.cleaned_catalog(spark, source_dir), ["year", "id", "name"])


def rename_and_drop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-rated page records with ``id`` renamed to ``movie_id`` and the genre ids dropped."""
    return rename_and_drop_op(jobs.page_movie_records(spark, source_dir), {"id": "movie_id"}, ["genre_ids"])


def flatten_struct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded messages with the record's fields lifted to top-level columns."""
    decoded = decoded_messages(tables.load(spark, source_dir, tables.MOVIE_MESSAGES)).where("is_object")
    return flatten_struct_op(decoded.withColumn("record", F.col("record").dropFields("_corrupt_record")), "record",
                             keep=["topic", "partition", "offset"])


def filter_duration_format(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed catalogue rows whose duration is digits, one space, then ``min``."""
    return jobs.landed_catalog(spark, source_dir).where(valid_duration_format(F.col("duration")))


def filter_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned movies with a positive duration and a non-zero gross (negatives stay)."""
    clean = jobs.cleaned_catalog(spark, source_dir)
    return clean.where((F.col("duration") > 0) & (F.col("gross_income") != 0))


def filter_id_prefix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed catalogue rows whose title id starts with ``tt`` (case-sensitive)."""
    return jobs.landed_catalog(spark, source_dir).where(has_prefix(F.col("id"), "tt"))


def filter_valid_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned movies whose first genre starts with a capital letter."""
    return jobs.cleaned_catalog(spark, source_dir).where(first_genre_capitalized(F.col("genre")))


def filter_excluded_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned movies listing none of the excluded genres."""
    return jobs.cleaned_catalog(spark, source_dir).where(no_excluded_genre(F.col("genre"), EXCLUDED_GENRES))


def filter_certificates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned movies with a recognised certificate."""
    return jobs.cleaned_catalog(spark, source_dir).where(in_allowed(F.col("certificate"), CERTIFICATES))


# Joins, aggregates, windows, sorts


def left_join_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-rated records by genre id, left-joined to the genre lookup."""
    records = jobs.page_movie_records(spark, source_dir)
    return enrichment.movies_and_genres(records, jobs.genre_dimension(spark, source_dir))


def group_avg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean gross per (genre, certificate) of cleaned movies."""
    rows = jobs.cleaned_catalog(spark, source_dir).select(F.explode("genre").alias("genre"), "certificate", "gross_income")
    return group_avg_op(rows, ["genre", "certificate"], "gross_income", "avg_gross_income")


def group_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned movies per year text."""
    return group_count_op(jobs.cleaned_catalog(spark, source_dir), "year")


def percent_of_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of cleaned movies per certificate (NULL certificate included), in percent."""
    counts = group_count_op(jobs.cleaned_catalog(spark, source_dir), "certificate")
    return percent_of_total_op(counts)


def distinct_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (certificate, year) pairs of cleaned movies."""
    return distinct_rows_op(jobs.cleaned_catalog(spark, source_dir), ["certificate", "year"])


def window_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cleaned movie with the number of movies sharing its certificate."""
    clean = jobs.cleaned_catalog(spark, source_dir).select("id", "certificate")
    return window_count_op(clean, "certificate")


def window_max_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per genre, the rows at the genre's highest non-zero gross (ties kept)."""
    return extreme_rows(_grossing(spark, source_dir), "genre", "gross_income", largest=True)


def window_min_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per genre, the rows at the genre's lowest non-zero gross (ties kept)."""
    return extreme_rows(_grossing(spark, source_dir), "genre", "gross_income", largest=False)


def global_sort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned movies by rating, highest first (NULLs last), then by id."""
    clean = jobs.cleaned_catalog(spark, source_dir).select("id", "name", "rating")
    return global_sort_op(clean, F.col("rating").desc(), F.col("id"))


def top_k(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 cleaned movies with the most votes (ties by id)."""
    clean = jobs.cleaned_catalog(spark, source_dir).select("id", "name", "votes")
    return top_k_op(clean, [F.col("votes").desc_nulls_last(), F.col("id")], 100)


# Column functions


def parse_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed duration text with its parsed minutes (NULL when not ``"<n> min"``)."""
    landed = jobs.landed_catalog(spark, source_dir)
    return landed.select("id", "duration", parse_duration_expr(F.col("duration")).alias("minutes"))


def parse_money(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed gross text with its parsed amount."""
    landed = jobs.landed_catalog(spark, source_dir)
    return landed.select("id", "gross_income", parse_money_expr(F.col("gross_income")).alias("amount"))


def split_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed genre text split on commas, elements kept as written."""
    landed = jobs.landed_catalog(spark, source_dir)
    return landed.select("id", "genre", F.split(F.col("genre"), ",", -1).alias("genres"))


def strip_element_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed genre and director text split, with every space removed from elements."""
    landed = jobs.landed_catalog(spark, source_dir)
    return landed.select(
        "id", split_list_stripped(F.col("genre")).alias("genre"), split_list_stripped(F.col("directors_name")).alias("directors_name")
    )


def weighted_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cleaned movie with its Bayesian weighted rating."""
    clean = jobs.cleaned_catalog(spark, source_dir)
    return clean.select("id", "votes", "rating", weighted_rating_expr(F.col("votes"), F.col("rating")).alias("weighted_rating"))


def duration_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cleaned movie with its running-time label."""
    clean = jobs.cleaned_catalog(spark, source_dir)
    return clean.select("id", "duration", duration_bucket_expr(F.col("duration")).alias("bucket"))


def zip_arrays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Director ids and names of cleaned movies paired by position, one row per pair."""
    return zip_pairs(jobs.cleaned_catalog(spark, source_dir), "directors_id", "directors_name", keep=["id"])


def explode_array(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per cleaned movie and genre element, with the element's position."""
    clean = jobs.cleaned_catalog(spark, source_dir).select("id", "genre")
    return explode_array_op(clean, "genre", position="position")


def json_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every message value decoded into the movie-record struct."""
    messages = tables.load(spark, source_dir, tables.MOVIE_MESSAGES)
    return messages.select("topic", "partition", "offset", movie_record(as_text(F.col("value"))).alias("record"))


def coerce_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Message keys and values as UTF-8 text, and vote counts widened to double."""
    messages = tables.load(spark, source_dir, tables.MOVIE_MESSAGES)
    counted = decode_json(as_text(F.col("value")), VOTES)["vote_count"]
    return messages.select(
        "offset", as_text(F.col("key")).alias("key"), as_text(F.col("value")).alias("value"),
        counted.cast("double").alias("vote_count"),
    )


def unnest_envelope(spark: SparkSession, source_dir: str) -> DataFrame:
    """The object items of each top-rated page's latest good response, one row per item."""
    latest = enrichment.latest_good_response(
        tables.load(spark, source_dir, tables.MOVIE_PAGES).where(F.col("endpoint") == enrichment.TOP_RATED),
        ["page"], "results",
    )
    return enrichment.object_items(latest, keep=["page", "fetch_id"])


def encode_message(spark: SparkSession, source_dir: str) -> DataFrame:
    """Now-playing page items encoded as message key and value bytes."""
    return publishing.page_messages(tables.load(spark, source_dir, tables.MOVIE_PAGES))


def validate_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every message with whether its value parses as JSON."""
    messages = tables.load(spark, source_dir, tables.MOVIE_MESSAGES)
    return messages.select("topic", "partition", "offset", valid_json(as_text(F.col("value"))).alias("valid"))


# Streaming


def stream_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """The message log subscribed from its first message and appended, as read, to a table."""
    run = run_folder(spark, "stream_source")
    return stream_jobs.run_append_job(spark, jobs.message_log(spark, source_dir), lambda s: s,
                                      os.path.join(run, "table"), os.path.join(run, "checkpoint"))


def stream_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Now-playing messages published to a file topic, read back from the topic."""
    topic = Topic("now-playing", path=os.path.join(run_folder(spark, "stream_publish"), "topic"))
    publish(publishing.page_messages(tables.load(spark, source_dir, tables.MOVIE_PAGES)), topic)
    return read_batch(spark, topic)


def stream_vote_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key and vote count of every streamed message that counts towards totals."""
    run = run_folder(spark, "stream_vote_filter")
    return stream_jobs.run_append_job(spark, jobs.message_log(spark, source_dir), counted_votes,
                                      os.path.join(run, "table"), os.path.join(run, "checkpoint"))
