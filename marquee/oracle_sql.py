"""Query name -> DuckDB SQL stating its result, for the jobs that have one."""

from marquee.plans import reference_sql as plans_sql
from marquee.streaming import reference_sql as stream_sql

ORACLE_SQL = {
    "ingest_raw_movies": plans_sql.INGEST_RAW_MOVIES_SQL,
    "clean_movies": plans_sql.CLEAN_MOVIES_SQL,
    "clean_movies_trim_only": plans_sql.CLEAN_MOVIES_TRIM_ONLY_SQL,
    "catalog_rejects": plans_sql.CATALOG_REJECTS_SQL,
    "eligible_movies": plans_sql.ELIGIBLE_MOVIES_SQL,
    "top_100_movies": plans_sql.TOP_100_MOVIES_SQL,
    "top_100_movies_vote_separators": plans_sql.TOP_100_MOVIES_VOTE_SEPARATORS_SQL,
    "income_by_genre": plans_sql.INCOME_BY_GENRE_SQL,
    "directors_income": plans_sql.DIRECTORS_INCOME_SQL,
    "movies_in_certificate_category": plans_sql.MOVIES_IN_CERTIFICATE_CATEGORY_SQL,
    "highest_grossing_movies": plans_sql.HIGHEST_GROSSING_MOVIES_SQL,
    "lowest_grossing_movies": plans_sql.LOWEST_GROSSING_MOVIES_SQL,
    "movie_duration_percentage": plans_sql.MOVIE_DURATION_PERCENTAGE_SQL,
    "genre_dimension": plans_sql.GENRE_DIMENSION_SQL,
    "page_movie_records": plans_sql.PAGE_MOVIE_RECORDS_SQL,
    "movies_and_genres": plans_sql.MOVIES_AND_GENRES_SQL,
    "credit_fetch_outcomes": plans_sql.CREDIT_FETCH_OUTCOMES_SQL,
    "movie_cast": plans_sql.MOVIE_CAST_SQL,
    "movies_total_ratings": stream_sql.MOVIES_TOTAL_RATINGS_SQL,
    "movies_total_ratings_restart": stream_sql.MOVIES_TOTAL_RATINGS_SQL,
    "page_vote_totals": plans_sql.PAGE_VOTE_TOTALS_SQL,
    "publish_reports": plans_sql.PUBLISH_REPORTS_SQL,
    "enrich_movies": plans_sql.ENRICH_MOVIES_SQL,
    "movie_vote_totals_by_movie": stream_sql.MOVIE_VOTE_TOTALS_BY_MOVIE_SQL,
    "land_movie_messages": stream_sql.LAND_MOVIE_MESSAGES_SQL,
    "latest_movie_snapshot": stream_sql.LATEST_MOVIE_SNAPSHOT_SQL,
}
ORACLE_SQL["credit_fetch_retry_budget"] = plans_sql.CREDIT_FETCH_RETRY_BUDGET_SQL
ORACLE_SQL["vote_count_growth_by_movie"] = stream_sql.VOTE_COUNT_GROWTH_BY_MOVIE_SQL
ORACLE_SQL["top_rated_page_drift"] = plans_sql.TOP_RATED_PAGE_DRIFT_SQL
ORACLE_SQL["credit_rate_limits_by_hour"] = plans_sql.CREDIT_RATE_LIMITS_BY_HOUR_SQL
ORACLE_SQL["director_filmography"] = plans_sql.DIRECTOR_FILMOGRAPHY_SQL
ORACLE_SQL["genre_popularity_by_week"] = stream_sql.GENRE_POPULARITY_BY_WEEK_SQL
ORACLE_SQL["cast_size_by_genre"] = plans_sql.CAST_SIZE_BY_GENRE_SQL
ORACLE_SQL["late_messages_by_hour"] = stream_sql.LATE_MESSAGES_BY_HOUR_SQL
ORACLE_SQL = {k: v for k, v in ORACLE_SQL.items() if v}
