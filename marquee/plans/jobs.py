"""Runnable jobs: each takes a session and the folder holding the landed tables.

These are the entry points a scheduler calls. Every job reads the landed tables named in its
docstring, writes what it must (raw-zone folders, serving tables, checkpoints) under the
session's shared folder (see ``marquee.session``) and returns its result as a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import cleaning, crawl, enrichment, profiles, publishing, reports, titles, unified
from marquee.schemas import CAST_OUTPUT_SCHEMA
from marquee.session import materialize, run_folder, shared_root
from marquee.sources import tables
from marquee.sources.jdbc import JdbcTarget
from marquee.sources.messages import Topic, publish, read_stream
from marquee.sources.raw_zone import read_csv_text, read_csv_typed, write_csv
from marquee.streaming import feed, history, jobs as stream_jobs
from marquee.streaming.decode import decoded_messages, records
from marquee.streaming.sinks import BatchAppendTable, ChangeLog, GroupChangeLog, JdbcSnapshot, JdbcUpsert

# ---------------------------------------------------------------------------------------
# Catalogue


def landed_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """catalog_rows as landed in the raw zone: trimmed text, empty as NULL."""
    return cleaning.trim_catalog(tables.load(spark, source_dir, tables.CATALOG_ROWS))


def cleaned_catalog(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """catalog_rows cleaned and typed; ``options`` go to ``cleaning.clean_movies``."""
    rows = cleaning.cleaning_candidates(tables.load(spark, source_dir, tables.CATALOG_ROWS))
    return cleaning.clean_movies(cleaning.trim_catalog(rows), **options)


def ingest_raw_movies(spark: SparkSession, source_dir: str, raw_path: str | None = None) -> DataFrame:
    """Land catalog_rows in the raw zone as a header CSV folder and return what was landed."""
    path = raw_path or os.path.join(run_folder(spark, "raw"), "movies")
    publishing.land_catalog(tables.load(spark, source_dir, tables.CATALOG_ROWS), path)
    return read_csv_text(spark, path)


def clean_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated, typed catalogue rows (reads catalog_rows)."""
    return cleaned_catalog(spark, source_dir)


def clean_movies_trim_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaning that keeps inner spaces of list elements, trimming only their ends."""
    return cleaned_catalog(spark, source_dir, list_style="trim")


def catalog_rejects(spark: SparkSession, source_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Catalogue rows dropped by cleaning, with the reason, written to a quarantine folder."""
    path = quarantine_path or os.path.join(run_folder(spark, "quarantine"), "catalog_rejects")
    cleaning.catalog_rejects(landed_catalog(spark, source_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def eligible_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned movies eligible for the top-rated ranking."""
    return cleaning.eligible_movies(cleaned_catalog(spark, source_dir))


def top_100_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 eligible movies with the highest weighted rating."""
    return reports.top_100_movies_report(cleaned_catalog(spark, source_dir))


def top_100_movies_vote_separators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-rated ranking reading vote counts written with thousands separators."""
    return reports.top_100_movies_report(cleaned_catalog(spark, source_dir, votes_separators=True))


def income_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean gross income per genre."""
    return reports.income_by_genre(cleaned_catalog(spark, source_dir))


def directors_income(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 directors with the highest mean gross income."""
    return reports.directors_income(cleaned_catalog(spark, source_dir))


def director_filmography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every director with film count, mean rating and total gross (reads catalog_rows)."""
    return reports.director_filmography(cleaned_catalog(spark, source_dir))


def current_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current row of every title, with how often it was scraped (reads catalog_rows)."""
    return titles.current_catalog(cleaned_catalog(spark, source_dir))


def director_star_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Directors and stars who share at least two titles (reads catalog_rows)."""
    return titles.director_star_teams(materialize(current_catalog(spark, source_dir), "current_catalog"))


def catalog_cube(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """The drill-down table by genre, certificate and running time, replaced whole (reads catalog_rows)."""
    path = path or os.path.join(run_folder(spark, "catalog_cube"), "serving", "catalog_cube")
    titles.catalog_cube(current_catalog(spark, source_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def movies_in_certificate_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movies per recognised certificate."""
    return reports.movies_in_certificate_category(cleaned_catalog(spark, source_dir))


def highest_grossing_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per genre, the movies with the highest non-zero gross, ties kept."""
    return reports.highest_grossing_movies(cleaned_catalog(spark, source_dir))


def lowest_grossing_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per genre, the movies with the lowest non-zero gross, ties kept."""
    return reports.lowest_grossing_movies(cleaned_catalog(spark, source_dir))


def movie_duration_percentage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of movies per running-time bucket."""
    return reports.movie_duration_percentage(cleaned_catalog(spark, source_dir))


def approx_gross_quantiles_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of non-zero gross per genre."""
    return reports.approx_gross_quantiles_by_genre(cleaned_catalog(spark, source_dir))


def serving_target(spark: SparkSession) -> JdbcTarget:
    """The serving database named by the session, or an in-process Derby database.

    ``spark.marquee.serving.url`` names the database; user and password come from the
    ``MARQUEE_SERVING_USER`` and ``MARQUEE_SERVING_PASSWORD`` environment variables. Without
    a URL an in-memory Derby database inside the Spark JVM is used (visible to this process
    only), which suits local runs and tests.
    """
    url = spark.conf.get("spark.marquee.serving.url", None)
    if url:
        props = {k: v for k, v in {
            "user": os.environ.get("MARQUEE_SERVING_USER"),
            "password": os.environ.get("MARQUEE_SERVING_PASSWORD"),
            "driver": spark.conf.get("spark.marquee.serving.driver", None),
        }.items() if v}
        return JdbcTarget(url, props)
    folder = run_folder(spark, "serving")
    spark.sparkContext._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", os.path.join(shared_root(spark), "derby.log")
    )
    return JdbcTarget(f"jdbc:derby:memory:{os.path.basename(folder)};create=true",
                      {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})


def serving_configured(spark: SparkSession) -> bool:
    return spark.conf.get("spark.marquee.serving.url", None) is not None


def run_totals(spark: SparkSession, topic: Topic, build, run: str, table: str, key: str) -> DataFrame:
    """Catch up with ``topic`` and return the serving table of a running aggregate keyed by ``key``.

    A configured serving database gets the whole table after each micro-batch. Otherwise the table
    is a change log in the shared folder, to which each batch appends the keys it changed.
    """
    checkpoint = os.path.join(run, "checkpoint")
    if serving_configured(spark):
        return stream_jobs.run_snapshot_job(spark, topic, build, JdbcSnapshot(serving_target(spark), table), checkpoint)
    return stream_jobs.run_merge_job(spark, topic, build, ChangeLog(os.path.join(run, "serving", table), key), checkpoint)


def publish_reports(spark: SparkSession, source_dir: str, target: JdbcTarget | None = None) -> DataFrame:
    """Batch entry point: land the catalogue, clean it and publish the seven report tables."""
    run = run_folder(spark, "publish_reports")
    raw_path = os.path.join(run, "raw", "movies")
    publishing.land_catalog(tables.load(spark, source_dir, tables.CATALOG_ROWS), raw_path)
    return publishing.publish_reports(spark, raw_path, target or serving_target(spark), os.path.join(run, "staging"))


def catalog_genre_join_draft(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed catalogue movies by genre, matched to the API genre list (ids and names)."""
    genres = enrichment.genre_dimension(tables.load(spark, source_dir, tables.GENRE_RESPONSES))
    return enrichment.catalog_genre_join(cleaned_catalog(spark, source_dir, list_style="trim"), genres)


# ---------------------------------------------------------------------------------------
# Enrichment


def genre_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Genre lookup table from the latest good English genre list (reads genre_responses)."""
    return enrichment.genre_dimension(tables.load(spark, source_dir, tables.GENRE_RESPONSES))


def page_movie_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed records of the top-rated list pages (reads movie_pages)."""
    return enrichment.page_movie_records(tables.load(spark, source_dir, tables.MOVIE_PAGES))


def top_rated_page_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movies that moved between consecutive fetches of a top-rated page (reads movie_pages)."""
    return enrichment.top_rated_page_drift(tables.load(spark, source_dir, tables.MOVIE_PAGES))


def _movies_and_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    records = enrichment.page_movie_records(tables.load(spark, source_dir, tables.MOVIE_PAGES))
    genres = enrichment.genre_dimension(tables.load(spark, source_dir, tables.GENRE_RESPONSES))
    return enrichment.movies_and_genres(records, genres)


def movies_and_genres(spark: SparkSession, source_dir: str, raw_path: str | None = None) -> DataFrame:
    """Top-rated movies by genre id with genre names, landed as a header CSV folder."""
    path = raw_path or os.path.join(run_folder(spark, "raw"), "movies_and_genres")
    result = _movies_and_genres(spark, source_dir)
    write_csv(result, path)
    return read_csv_typed(spark, path, result.schema)


def movie_cast(spark: SparkSession, source_dir: str, raw_path: str | None = None) -> DataFrame:
    """Cast credits of every distinct top-rated movie, landed as a header CSV folder."""
    path = raw_path or os.path.join(run_folder(spark, "raw"), "cast")
    ids = _movies_and_genres(spark, source_dir).select("movie_id")
    result = enrichment.movie_cast(tables.load(spark, source_dir, tables.CREDIT_RESPONSES), ids)
    write_csv(result, path)
    return read_csv_typed(spark, path, result.schema)


def cast_size_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and largest cast size per genre of the top-rated movies (reads all three
    response tables)."""
    credits = tables.load(spark, source_dir, tables.CREDIT_RESPONSES)
    return enrichment.cast_size_by_genre(credits, _movies_and_genres(spark, source_dir))


def credit_fetch_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attempts and outcome of every credits request (reads credit_responses)."""
    return enrichment.credit_fetch_outcomes(tables.load(spark, source_dir, tables.CREDIT_RESPONSES))


def credit_fetch_retry_budget(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credits requests per outcome and attempt count, with their share (reads credit_responses)."""
    outcomes = enrichment.credit_fetch_outcomes(tables.load(spark, source_dir, tables.CREDIT_RESPONSES))
    return enrichment.credit_fetch_retry_budget(outcomes)


def credit_rate_limits_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credits attempts, rate-limited responses and connection failures per UTC hour."""
    return enrichment.credit_rate_limits_by_hour(tables.load(spark, source_dir, tables.CREDIT_RESPONSES))


def enrich_movies(spark: SparkSession, source_dir: str, raw_zone: str | None = None) -> DataFrame:
    """Enrichment run: land movies_and_genres, then the cast of the movies in that folder."""
    zone = raw_zone or os.path.join(run_folder(spark, "enrich"), "raw")
    genres_path = os.path.join(zone, "movies_and_genres")
    cast_path = os.path.join(zone, "cast")
    movies = _movies_and_genres(spark, source_dir)
    write_csv(movies, genres_path)
    landed = read_csv_typed(spark, genres_path, movies.schema)
    cast = enrichment.movie_cast(tables.load(spark, source_dir, tables.CREDIT_RESPONSES), landed.select("movie_id"))
    write_csv(cast, cast_path)
    counts = [
        ("movies_and_genres", landed.count()),
        ("cast", read_csv_typed(spark, cast_path, CAST_OUTPUT_SCHEMA).count()),
    ]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def crawl_top_rated_movies(spark: SparkSession, source_dir: str, raw_zone: str | None = None) -> DataFrame:
    """Crawl of the top-rated list and its movies' credits, landed in the raw zone; one row per request.

    Recorded responses (movie_pages and credit_responses) answer in place of the API.
    """
    pages = crawl.recorded_pages(tables.load(spark, source_dir, tables.MOVIE_PAGES), enrichment.TOP_RATED)
    credits = crawl.recorded_credits(tables.load(spark, source_dir, tables.CREDIT_RESPONSES))
    return crawl.crawl(pages, enrichment.TOP_RATED, raw_zone or os.path.join(run_folder(spark, "crawl"), "raw"), credits=credits)


def related_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten movies most closely related to each by shared cast (reads credit_responses)."""
    cast = profiles.cast_ids(tables.load(spark, source_dir, tables.CREDIT_RESPONSES))
    return profiles.related_movies(materialize(cast, "cast-ids"))


def movie_profiles(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """The detail table: each movie's latest record with its genre names and cast, replaced whole."""
    path = path or os.path.join(run_folder(spark, "movie_profiles"), "serving", "movie_profiles")
    profiles.movie_profiles(
        tables.load(spark, source_dir, tables.MOVIE_MESSAGES),
        enrichment.genre_dimension(tables.load(spark, source_dir, tables.GENRE_RESPONSES)),
        tables.load(spark, source_dir, tables.CREDIT_RESPONSES),
    ).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def unified_movies(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Catalogue titles and movies of the feed side by side, replaced whole (reads catalog_rows and movie_messages)."""
    path = path or os.path.join(run_folder(spark, "unified_movies"), "serving", "unified_movies")
    movies = stream_jobs.latest_movie_state(tables.load(spark, source_dir, tables.MOVIE_MESSAGES))
    unified.unified_movies(
        materialize(current_catalog(spark, source_dir), "current-catalog"), materialize(movies, "latest-movies")
    ).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------------------
# Messages and streams


def message_log(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> Topic:
    """The landed message log read as a file topic.

    The log may be one Parquet file or a folder of part files; a single file is picked out of
    the source folder by name.
    """
    path = tables.table_path(source_dir, tables.MOVIE_MESSAGES)
    if tables.is_directory(spark, path):
        return Topic("movie-feed", path=path, files_per_batch=files_per_batch)
    return Topic("movie-feed", path=source_dir, file_pattern=os.path.basename(path), files_per_batch=files_per_batch)


def publish_page_messages(spark: SparkSession, source_dir: str, topic: Topic | None = None) -> DataFrame:
    """Split now-playing pages into keyed movie messages and publish them to the topic."""
    messages = publishing.page_messages(tables.load(spark, source_dir, tables.MOVIE_PAGES))
    topic = topic or Topic("now-playing", path=os.path.join(run_folder(spark, "topic"), "now-playing"))
    publish(messages, topic)
    return messages


def page_vote_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish now-playing pages as messages, then total their low vote counts per key."""
    run = run_folder(spark, "page_vote_totals")
    topic = Topic("now-playing", path=os.path.join(run, "topic"))
    publish(publishing.page_messages(tables.load(spark, source_dir, tables.MOVIE_PAGES)), topic)
    return run_totals(spark, topic, stream_jobs.vote_totals, run, "movies_total_ratings", "key")


def _totals_job(spark: SparkSession, source_dir: str, name: str, key: str, build, topic: Topic | None, location: str | None) -> DataFrame:
    """Catch up with a topic, by default the landed log, and return the serving table.

    Table and checkpoint lie in ``location``; a later call with the same one goes on where the last
    stopped. Without it, each call starts afresh in a folder of its own.
    """
    return run_totals(spark, topic or message_log(spark, source_dir), build, location or run_folder(spark, name), name, key)


def vote_count_growth_by_movie(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and latest vote count of each movie on the message log (reads movie_messages)."""
    return stream_jobs.vote_count_growth(tables.load(spark, source_dir, tables.MOVIE_MESSAGES))


def genre_popularity_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly mean popularity and vote average per genre on the message log (reads
    movie_messages and genre_responses)."""
    genres = enrichment.genre_dimension(tables.load(spark, source_dir, tables.GENRE_RESPONSES))
    return stream_jobs.genre_popularity_by_week(tables.load(spark, source_dir, tables.MOVIE_MESSAGES), genres)


def late_messages_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages, late arrivals and the largest delay per UTC hour (reads movie_messages)."""
    return stream_jobs.late_messages_by_hour(tables.load(spark, source_dir, tables.MOVIE_MESSAGES))


def movies_total_ratings(spark: SparkSession, source_dir: str, topic: Topic | None = None,
                         location: str | None = None) -> DataFrame:
    """Streaming entry point: running vote totals per message key (reads movie_messages)."""
    return _totals_job(spark, source_dir, "movies_total_ratings", "key", stream_jobs.vote_totals, topic, location)


def movies_total_ratings_with_restarts(spark: SparkSession, topic: Topic, run: str,
                                       stop_after_batches=(1, 2)) -> DataFrame:
    """Vote totals over ``topic`` with the query stopped and resumed from its checkpoint."""
    totals = stream_jobs.vote_totals(read_stream(stream_jobs.streaming_session(spark), topic))
    sink = ChangeLog(os.path.join(run, "serving", "movies_total_ratings"), "key")

    def start():
        return stream_jobs.start_merge_query(totals, sink, os.path.join(run, "checkpoint"))

    stream_jobs.run_with_restarts(start, stop_after_batches)
    return sink.read(spark, totals.schema)


# Rows of the message log in each file of a republished topic.
ROWS_PER_TOPIC_FILE = 1_000_000


def movies_total_ratings_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vote totals over the log, with the stream stopped and resumed from its checkpoint on the way.

    The log is republished as a topic of several files, three at least, and each micro-batch reads
    a third of them, so that there are batches to stop between.
    """
    run = run_folder(spark, "movies_total_ratings_restart")
    log = tables.load(spark, source_dir, tables.MOVIE_MESSAGES)
    files = max(3, -(-log.count() // ROWS_PER_TOPIC_FILE))
    topic = Topic("movie-feed", path=os.path.join(run, "topic"), files_per_batch=-(-files // 3))
    log.repartitionByRange(files, "partition", "offset").write.parquet(topic.path)
    return movies_total_ratings_with_restarts(spark, topic, run, stop_after_batches=(1, 1))


def movie_vote_totals_by_movie(spark: SparkSession, source_dir: str, topic: Topic | None = None,
                               location: str | None = None) -> DataFrame:
    """Running vote totals keyed by the movie id inside each record."""
    return _totals_job(spark, source_dir, "movie_vote_totals_by_movie", "movie_id", stream_jobs.vote_totals_by_movie, topic, location)


def approx_distinct_movies_by_key(spark: SparkSession, source_dir: str, topic: Topic | None = None,
                                  location: str | None = None) -> DataFrame:
    """Per message key, counted messages and an estimate of distinct movies."""
    return _totals_job(spark, source_dir, "approx_distinct_movies_by_key", "key", stream_jobs.distinct_movies_by_key, topic, location)


def latest_movie_snapshot(spark: SparkSession, source_dir: str, target: JdbcTarget | None = None,
                          topic: Topic | None = None, location: str | None = None) -> DataFrame:
    """Current-state table of each movie's latest record, merged after every micro-batch.

    The stream keeps each movie's latest record as state and emits only the movies a batch
    changed; those rows are merged into the table keyed by ``movie_id``: with SQL ``MERGE``
    in the serving database when one is configured (or ``target`` is given), else by appending
    them to a change log in the shared folder.
    """
    run = location or run_folder(spark, "latest_movie_snapshot")
    if target is not None or serving_configured(spark):
        sink = JdbcUpsert(target or serving_target(spark), "latest_movie_snapshot", "movie_id",
                          ("seen_at", "partition", "offset"))
    else:
        sink = ChangeLog(os.path.join(run, "serving", "latest_movie_snapshot"), "movie_id")
    return stream_jobs.run_merge_job(spark, topic or message_log(spark, source_dir), stream_jobs.latest_movie_state, sink,
                                     os.path.join(run, "checkpoint"))


def land_movie_messages(spark: SparkSession, source_dir: str, topic: Topic | None = None,
                        location: str | None = None) -> DataFrame:
    """Decode the message log into a records table, quarantining undecodable messages."""
    run = location or run_folder(spark, "land_movie_messages")
    records_table = BatchAppendTable(os.path.join(run, "tables", "movie_records"))
    quarantine = BatchAppendTable(os.path.join(run, "tables", "message_quarantine"))
    query = stream_jobs.land_messages(spark, topic or message_log(spark, source_dir), records_table, quarantine,
                                      os.path.join(run, "checkpoint"))
    query.awaitTermination()
    empty_schema = records(decoded_messages(tables.load(spark, source_dir, tables.MOVIE_MESSAGES))).schema
    return records_table.read(spark, empty_schema)


def movie_rating_history(spark: SparkSession, source_dir: str, topic: Topic | None = None,
                         location: str | None = None) -> DataFrame:
    """Each movie's average rating as dated periods, corrected when late messages arrive (reads movie_messages)."""
    run = location or run_folder(spark, "movie_rating_history")
    periods = GroupChangeLog(os.path.join(run, "serving", "movie_rating_history"), "movie_id")
    sightings = BatchAppendTable(os.path.join(run, "tables", "rating_sightings"))
    history.keep_rating_periods(spark, topic or message_log(spark, source_dir), sightings, periods,
                                os.path.join(run, "checkpoint")).awaitTermination()
    return periods.read(spark, history.PERIODS)


def trending_movies_by_week(spark: SparkSession, source_dir: str, topic: Topic | None = None,
                            location: str | None = None) -> DataFrame:
    """The 20 movies that gained the most votes in each week (reads movie_messages)."""
    run = location or run_folder(spark, "trending_movies_by_week")
    standings = ChangeLog(os.path.join(run, "tables", "weekly_standings"), "movie_id", "week_start")
    return history.trending_movies(stream_jobs.run_merge_job(
        spark, topic or message_log(spark, source_dir), history.weekly_standings, standings, os.path.join(run, "checkpoint")))


def message_schema_drift(spark: SparkSession, source_dir: str, topic: Topic | None = None,
                         location: str | None = None) -> DataFrame:
    """Fields of the message records with the JSON types they arrive with and since when (reads movie_messages)."""
    run = location or run_folder(spark, "message_schema_drift")
    seen = ChangeLog(os.path.join(run, "serving", "message_schema_drift"), "field", "json_type")
    return stream_jobs.run_merge_job(spark, topic or message_log(spark, source_dir), history.field_types, seen,
                                     os.path.join(run, "checkpoint"))


def deduplicate_movie_feed(spark: SparkSession, source_dir: str, topic: Topic | None = None,
                           location: str | None = None) -> DataFrame:
    """The message log without messages that the poller sent again (reads movie_messages)."""
    run = location or run_folder(spark, "deduplicate_movie_feed")
    kept = feed.SendingsTable(os.path.join(run, "tables", "movie_feed"))
    stream = read_stream(stream_jobs.streaming_session(spark), topic or message_log(spark, source_dir))
    stream.writeStream.option("checkpointLocation", os.path.join(run, "checkpoint")).foreachBatch(kept.append).trigger(
        availableNow=True).start().awaitTermination()
    return kept.read(spark, tables.load(spark, source_dir, tables.MOVIE_MESSAGES))


def now_playing_runs(spark: SparkSession, source_dir: str, topic: Topic | None = None,
                     location: str | None = None) -> DataFrame:
    """Each movie's unbroken runs in the feed and the votes it gained in them (reads movie_messages)."""
    run = location or run_folder(spark, "now_playing_runs")
    table = feed.RunsTable(ChangeLog(os.path.join(run, "tables", "movie_days"), "movie_id", "day"),
                           GroupChangeLog(os.path.join(run, "serving", "now_playing_runs"), "movie_id"))
    return stream_jobs.run_merge_job(spark, topic or message_log(spark, source_dir), feed.movie_days, table,
                                     os.path.join(run, "checkpoint"))
