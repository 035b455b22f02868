"""Every job that has reference SQL returns the same rows as DuckDB running that SQL."""

import os

import duckdb
import pytest

from marquee.oracle_sql import ORACLE_SQL
from marquee.plans import jobs
from tests.conftest import TABLES, data_root, rows_of
from tests.test_schemas import EXPECTED, schema_string

JOBS = {
    "ingest_raw_movies": jobs.ingest_raw_movies,
    "clean_movies": jobs.clean_movies,
    "clean_movies_trim_only": jobs.clean_movies_trim_only,
    "catalog_rejects": jobs.catalog_rejects,
    "eligible_movies": jobs.eligible_movies,
    "top_100_movies": jobs.top_100_movies,
    "top_100_movies_vote_separators": jobs.top_100_movies_vote_separators,
    "income_by_genre": jobs.income_by_genre,
    "directors_income": jobs.directors_income,
    "movies_in_certificate_category": jobs.movies_in_certificate_category,
    "highest_grossing_movies": jobs.highest_grossing_movies,
    "lowest_grossing_movies": jobs.lowest_grossing_movies,
    "movie_duration_percentage": jobs.movie_duration_percentage,
    "genre_dimension": jobs.genre_dimension,
    "page_movie_records": jobs.page_movie_records,
    "movies_and_genres": jobs.movies_and_genres,
    "credit_fetch_outcomes": jobs.credit_fetch_outcomes,
    "movie_cast": jobs.movie_cast,
    "movies_total_ratings": jobs.movies_total_ratings,
    "movie_vote_totals_by_movie": jobs.movie_vote_totals_by_movie,
    "land_movie_messages": jobs.land_movie_messages,
    "page_vote_totals": jobs.page_vote_totals,
    "publish_reports": jobs.publish_reports,
    "enrich_movies": jobs.enrich_movies,
    "credit_fetch_retry_budget": jobs.credit_fetch_retry_budget,
    "vote_count_growth_by_movie": jobs.vote_count_growth_by_movie,
    "top_rated_page_drift": jobs.top_rated_page_drift,
    "credit_rate_limits_by_hour": jobs.credit_rate_limits_by_hour,
    "director_filmography": jobs.director_filmography,
    "genre_popularity_by_week": jobs.genre_popularity_by_week,
    "cast_size_by_genre": jobs.cast_size_by_genre,
    "late_messages_by_hour": jobs.late_messages_by_hour,
    "latest_movie_snapshot": jobs.latest_movie_snapshot,
}

SCALES = os.environ.get("MARQUEE_TEST_SCALES", "sf0.01,odd").split(",")


def duckdb_rows(source_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con.sql(sql).fetchall()


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, name, scale):
    source_dir = os.path.join(data_root(), scale)
    result = JOBS[name](spark, source_dir)
    assert schema_string(result) == EXPECTED[name]
    expected = rows_of(duckdb_rows(source_dir, ORACLE_SQL[name]))
    actual = rows_of(result.collect())
    assert len(actual) == len(expected)
    assert actual == expected
