"""DuckDB SQL that states what the catalogue and enrichment jobs return.

Each constant is a standalone query over the landed tables registered as views under their
table names (``catalog_rows``, ``movie_pages``, ``credit_responses``, ``genre_responses``).
The tests run them next to the Spark jobs and compare the rows.
"""

from __future__ import annotations

_WS = "' ' || chr(9) || chr(13) || chr(10)"
_COLS = [
    "id", "name", "year", "rating", "certificate", "duration", "genre", "votes", "gross_income",
    "directors_id", "directors_name", "stars_id", "stars_name", "description",
]
_PLAIN_NUMBER = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"

# Catalogue rows as landed: each value trimmed of white space at both ends, empty as NULL.
LANDED_CATALOG_SQL = "SELECT " + ", ".join(f"nullif(trim({c}, {_WS}), '') AS {c}" for c in _COLS) + " FROM catalog_rows"

INGEST_RAW_MOVIES_SQL = LANDED_CATALOG_SQL


def _clean_sql(list_expr: str, votes_expr: str) -> str:
    return f"""
WITH landed AS ({LANDED_CATALOG_SQL})
SELECT id, name, year,
       CASE WHEN regexp_matches(rating, {_PLAIN_NUMBER}) THEN TRY_CAST(rating AS DOUBLE) END AS rating,
       certificate,
       TRY_CAST(regexp_extract(duration, '^([0-9]+) min$', 1) AS INTEGER) AS duration,
       {list_expr.format(c='genre')} AS genre,
       {votes_expr} AS votes,
       CASE WHEN regexp_matches(replace(gross_income, ',', ''), {_PLAIN_NUMBER})
            THEN TRY_CAST(replace(gross_income, ',', '') AS DOUBLE) END AS gross_income,
       {list_expr.format(c='directors_id')} AS directors_id,
       {list_expr.format(c='directors_name')} AS directors_name,
       stars_id, stars_name, description
FROM landed
WHERE regexp_matches(duration, '^[0-9]+ min$')
  AND TRY_CAST(regexp_extract(duration, '^([0-9]+) min$', 1) AS INTEGER) > 0
  AND starts_with(id, 'tt')
"""


_STRIPPED = "string_split(replace({c}, ' ', ''), ',')"
_TRIMMED = "list_transform(string_split({c}, ','), lambda x: trim(x, ' '))"
_VOTES = "CASE WHEN regexp_matches(votes, '^[0-9]+$') THEN TRY_CAST(votes AS INTEGER) END"
_VOTES_SEPARATED = (
    "CASE WHEN regexp_matches(replace(votes, ',', ''), '^[0-9]+$') THEN TRY_CAST(replace(votes, ',', '') AS INTEGER) END"
)

# Cleaned catalogue (every space removed inside list elements).
CLEAN_MOVIES_SQL = _clean_sql(_STRIPPED, _VOTES)
# Cleaned catalogue keeping inner spaces of list elements.
CLEAN_MOVIES_TRIM_ONLY_SQL = _clean_sql(_TRIMMED, _VOTES)

CATALOG_REJECTS_SQL = f"""
WITH landed AS ({LANDED_CATALOG_SQL})
SELECT *, CASE WHEN coalesce(TRY_CAST(regexp_extract(duration, '^([0-9]+) min$', 1) AS INTEGER) > 0
                             AND regexp_matches(duration, '^[0-9]+ min$'), false)
               THEN 'bad_id' ELSE 'bad_duration' END AS reason
FROM landed
WHERE NOT coalesce(regexp_matches(duration, '^[0-9]+ min$')
                   AND TRY_CAST(regexp_extract(duration, '^([0-9]+) min$', 1) AS INTEGER) > 0
                   AND starts_with(id, 'tt'), false)
"""

_ELIGIBLE_WHERE = (
    "NOT list_has_any(genre, ['Adult', 'Game-Show', 'Animation']) AND regexp_matches(genre[1], '^\\s*[A-Z]')"
)

ELIGIBLE_MOVIES_SQL = f"SELECT * FROM ({CLEAN_MOVIES_SQL}) WHERE {_ELIGIBLE_WHERE}"


def _top_sql(clean_sql: str) -> str:
    return f"""
SELECT id, name, year, genre, rating, votes,
       votes::DOUBLE / (votes::DOUBLE + 250) * rating + 250 / (votes::DOUBLE + 250) * 7.0 AS weighted_rating,
       directors_id, directors_name
FROM ({clean_sql}) WHERE {_ELIGIBLE_WHERE}
ORDER BY weighted_rating DESC NULLS LAST, id ASC NULLS LAST, name ASC NULLS LAST
LIMIT 100
"""


TOP_100_MOVIES_SQL = _top_sql(CLEAN_MOVIES_SQL)
TOP_100_MOVIES_VOTE_SEPARATORS_SQL = _top_sql(_clean_sql(_STRIPPED, _VOTES_SEPARATED))

_GENRE_ROWS = f"""
SELECT id, name, year, unnest(genre) AS genre, gross_income
FROM ({CLEAN_MOVIES_SQL}) WHERE regexp_matches(genre[1], '^\\s*[A-Z]')
"""

INCOME_BY_GENRE_SQL = f"SELECT genre, avg(gross_income) AS avg_gross_income FROM ({_GENRE_ROWS}) GROUP BY genre"

DIRECTORS_INCOME_SQL = f"""
WITH clean AS ({CLEAN_MOVIES_SQL}),
pairs AS (
  SELECT directors_id[i + 1] AS director_id, directors_name[i + 1] AS director_name, gross_income
  FROM clean, range(greatest(len(directors_id), len(directors_name))) AS t(i)
  WHERE directors_id IS NOT NULL AND directors_name IS NOT NULL
)
SELECT director_name, avg(gross_income) AS avg_gross_income
FROM pairs WHERE starts_with(director_id, 'nm')
GROUP BY director_id, director_name
ORDER BY avg_gross_income DESC NULLS LAST, director_id ASC NULLS LAST, director_name ASC NULLS LAST
LIMIT 100
"""

MOVIES_IN_CERTIFICATE_CATEGORY_SQL = f"""
SELECT certificate, count(*)::BIGINT AS count FROM ({CLEAN_MOVIES_SQL})
WHERE certificate IN ('12', 'AO', 'Approved', 'Banned', 'CE', 'E', 'E10+', 'EC', 'G', 'GA', 'GP', 'K-A', 'M',
  'M/PG', 'MA-13', 'MA-17', 'NC-17', 'Not Rated', 'Open', 'PG', 'PG-12', 'PG-13', 'Passed', 'R', 'R-12', 'R-15',
  'R-18', 'T', 'TV-13', 'TV-14', 'TV-G', 'TV-MA', 'TV-PG', 'TV-Y', 'TV-Y7', 'TV-Y7-FV', 'Unrated', 'X')
GROUP BY certificate
"""

HIGHEST_GROSSING_MOVIES_SQL = f"""
SELECT id, name, year, genre, gross_income, max(gross_income) OVER (PARTITION BY genre) AS max_gross_income
FROM ({_GENRE_ROWS}) WHERE gross_income IS NOT NULL AND gross_income <> 0
QUALIFY gross_income = max(gross_income) OVER (PARTITION BY genre)
"""

LOWEST_GROSSING_MOVIES_SQL = f"""
SELECT id, name, year, genre, gross_income, min(gross_income) OVER (PARTITION BY genre) AS min_gross_income
FROM ({_GENRE_ROWS}) WHERE gross_income IS NOT NULL AND gross_income <> 0
QUALIFY gross_income = min(gross_income) OVER (PARTITION BY genre)
"""

MOVIE_DURATION_PERCENTAGE_SQL = f"""
WITH labelled AS (
  SELECT CASE WHEN duration <= 60 THEN 'Less than 1 hour' WHEN duration <= 120 THEN '1-2 hours'
              WHEN duration <= 180 THEN '2-3 hours' ELSE 'More than 3 hours' END AS duration
  FROM ({CLEAN_MOVIES_SQL})
), counted AS (SELECT duration, count(*) AS n FROM labelled GROUP BY duration)
SELECT duration, ((n * 20000 + sum(n) OVER ()) // (2 * sum(n) OVER ()))::DOUBLE / 100 AS percentage FROM counted
"""


# Typed extraction of one JSON field, NULL when missing, NULL or of another JSON type.
def _json_field(doc: str, field: str, kind: str) -> str:
    path = f"'$.\"{field}\"'"
    t = f"json_type({doc}, {path})"
    raw = f"json_extract({doc}, {path})::VARCHAR"
    if kind == "string":
        return f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string({doc}, {path}) END"
    if kind == "boolean":
        return f"CASE WHEN {t} = 'BOOLEAN' THEN {raw}::BOOLEAN END"
    if kind == "int":
        return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') AND TRY_CAST({raw} AS HUGEINT) BETWEEN -2147483648 "
                f"AND 2147483647 THEN CAST({raw} AS INTEGER) END")
    if kind == "double":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST({raw} AS DOUBLE) END"
    if kind == "int_list":
        items = f"json_extract({doc}, '$.\"{field}\"[*]')"
        ok = (f"len(list_filter({items}, lambda e: NOT (json_type(e) IN ('BIGINT', 'UBIGINT', 'NULL') "
              f"AND coalesce(TRY_CAST(e::VARCHAR AS HUGEINT) BETWEEN -2147483648 AND 2147483647, true)))) = 0")
        conv = f"list_transform({items}, lambda e: CASE WHEN json_type(e) <> 'NULL' THEN CAST(e::VARCHAR AS INTEGER) END)"
        return f"CASE WHEN {t} = 'ARRAY' AND {ok} THEN {conv} END"
    raise ValueError(kind)


_RECORD_FIELDS = [
    ("adult", "boolean"), ("backdrop_path", "string"), ("genre_ids", "int_list"), ("id", "int"),
    ("original_language", "string"), ("original_title", "string"), ("overview", "string"),
    ("popularity", "double"), ("poster_path", "string"), ("release_date", "string"), ("title", "string"),
    ("video", "boolean"), ("vote_average", "double"), ("vote_count", "int"),
]


def record_fields_sql(doc: str) -> str:
    """Select list decoding the 14 movie-record fields from JSON text ``doc``."""
    return ", ".join(f"{_json_field(doc, f, k)} AS {f}" for f, k in _RECORD_FIELDS)


def _latest_good(table: str, keys: str, list_field: str, where: str) -> str:
    partition = f"PARTITION BY {keys}" if keys else ""
    return f"""
SELECT *, json_extract(body, '$.{list_field}[*]') AS items FROM {table}
WHERE {where} AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
  AND json_type(body, '$.{list_field}') = 'ARRAY'
QUALIFY row_number() OVER ({partition} ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""


GENRE_DIMENSION_SQL = f"""
WITH latest AS ({_latest_good('genre_responses', '', 'genres', "language = 'en-US'")}),
entries AS (
  SELECT i AS position, items[i + 1] AS e FROM latest, range(len(items)) AS t(i)
)
SELECT {_json_field('e', 'id', 'int')} AS id, arg_min({_json_field('e', 'name', 'string')}, position) AS name
FROM entries WHERE json_type(e) = 'OBJECT' AND {_json_field('e', 'id', 'int')} IS NOT NULL
GROUP BY 1
"""

PAGE_MOVIE_RECORDS_SQL = f"""
WITH latest AS ({_latest_good('movie_pages', 'page', 'results', "endpoint = 'movie/top_rated'")}),
items AS (SELECT page, fetch_id, i AS position, items[i + 1] AS item FROM latest, range(len(items)) AS t(i))
SELECT page, fetch_id, position::INTEGER AS position, {record_fields_sql('item')}
FROM items WHERE json_type(item) = 'OBJECT'
"""

_GENRE_DIMENSION = GENRE_DIMENSION_SQL

MOVIES_AND_GENRES_SQL = f"""
WITH records AS ({PAGE_MOVIE_RECORDS_SQL}),
dim AS ({_GENRE_DIMENSION}),
exploded AS (SELECT *, unnest(genre_ids) AS genre_id FROM records)
SELECT x.id AS movie_id, overview, popularity, vote_average, vote_count, video, original_title, release_date,
       adult, original_language, backdrop_path, title, poster_path, d.name AS genre_name
FROM exploded x LEFT JOIN dim d ON x.genre_id = d.id
"""

CREDIT_FETCH_OUTCOMES_SQL = """
WITH r AS (SELECT DISTINCT * FROM credit_responses)
SELECT request_id, min(movie_id) AS movie_id, count(DISTINCT attempt)::INTEGER AS attempts,
       arg_max(status, attempt) AS last_status,
       CASE WHEN bool_or(coalesce(status = 200, false)) THEN 'fetched'
            WHEN arg_max(status IS NOT NULL, attempt) THEN 'failed_status'
            ELSE 'failed_connection' END AS outcome
FROM r GROUP BY request_id
"""

_CAST_FIELDS = [
    ("adult", "boolean"), ("gender", "int"), ("known_for_department", "string"), ("name", "string"),
    ("original_name", "string"), ("popularity", "double"), ("profile_path", "string"), ("cast_id", "int"),
    ("character", "string"), ("credit_id", "string"), ("order", "int"),
]

MOVIE_CAST_SQL = f"""
WITH movies AS (SELECT DISTINCT movie_id FROM ({MOVIES_AND_GENRES_SQL}) WHERE movie_id IS NOT NULL),
latest AS ({_latest_good('credit_responses', 'movie_id', 'cast', 'movie_id IN (SELECT movie_id FROM movies)')}),
items AS (SELECT movie_id, items[i + 1] AS item FROM latest, range(len(items)) AS t(i))
SELECT movie_id, {", ".join(
    (f"CAST({_json_field('item', f, k)} AS FLOAT)" if f == "popularity" else _json_field('item', f, k)) + f' AS "{f}"'
    for f, k in _CAST_FIELDS)}
FROM items WHERE json_type(item) = 'OBJECT'
"""

# Rows of each published report table.
PUBLISH_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS row_count FROM ({sql})"
    for name, sql in [
        ("top_100_movies", TOP_100_MOVIES_SQL),
        ("income_by_genre", INCOME_BY_GENRE_SQL),
        ("directors_income", DIRECTORS_INCOME_SQL),
        ("movies_in_certificate_category", MOVIES_IN_CERTIFICATE_CATEGORY_SQL),
        ("highest_grossing_movies", HIGHEST_GROSSING_MOVIES_SQL),
        ("lowest_grossing_movies", LOWEST_GROSSING_MOVIES_SQL),
        ("movie_duration_percentage", MOVIE_DURATION_PERCENTAGE_SQL),
    ]
)

# Rows of the two folders the enrichment run lands.
ENRICH_MOVIES_SQL = f"""
SELECT 'movies_and_genres' AS table_name, count(*)::BIGINT AS row_count FROM ({MOVIES_AND_GENRES_SQL})
UNION ALL
SELECT 'cast' AS table_name, count(*)::BIGINT AS row_count FROM ({MOVIE_CAST_SQL})
"""

# Vote totals of the messages split from polled now-playing pages, per envelope id.
PAGE_VOTE_TOTALS_SQL = f"""
WITH pages AS (
  SELECT DISTINCT fetch_id, body FROM movie_pages
  WHERE endpoint = 'movie/now_playing' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.results') = 'ARRAY'
),
items AS (
  SELECT CASE WHEN json_type(body, '$.id') IS NULL OR json_type(body, '$.id') = 'NULL' THEN ''
              WHEN json_type(body, '$.id') = 'VARCHAR' THEN json_extract_string(body, '$.id')
              ELSE json_extract(body, '$.id')::VARCHAR END AS key,
         unnest(json_extract(body, '$.results[*]')) AS item
  FROM pages
),
counted AS (SELECT key, {_json_field('item', 'vote_count', 'int')} AS vc FROM items WHERE json_type(item) = 'OBJECT')
SELECT key, sum(vc)::DOUBLE AS total_vote_count FROM counted WHERE vc < 1000 GROUP BY key
"""

# Credits requests per outcome and attempt count, with their share in percent.
CREDIT_FETCH_RETRY_BUDGET_SQL = f"""
WITH counted AS (SELECT outcome, attempts, count(*) AS requests FROM ({CREDIT_FETCH_OUTCOMES_SQL}) GROUP BY ALL)
SELECT outcome, attempts, requests::BIGINT AS requests,
       ((requests * 20000 + sum(requests) OVER ()) // (2 * sum(requests) OVER ()))::DOUBLE / 100 AS share
FROM counted
"""

# Position changes of movies between consecutive good fetches of each top-rated page.
TOP_RATED_PAGE_DRIFT_SQL = f"""
WITH good AS (
  SELECT DISTINCT page, fetch_id, fetched_at, body FROM movie_pages
  WHERE endpoint = 'movie/top_rated' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.results') = 'ARRAY'
), pairs AS (
  SELECT page, fetch_id, lag(fetch_id) OVER (PARTITION BY page ORDER BY fetched_at, fetch_id) AS previous_fetch_id
  FROM good
), items AS (
  SELECT fetch_id, i AS position, items[i + 1] AS item
  FROM (SELECT fetch_id, json_extract(body, '$.results[*]') AS items FROM good), range(len(items)) AS t(i)
), positions AS (
  SELECT fetch_id, {_json_field('item', 'id', 'int')} AS movie_id, min(position)::INTEGER AS position
  FROM items WHERE json_type(item) = 'OBJECT' AND {_json_field('item', 'id', 'int')} IS NOT NULL
  GROUP BY 1, 2
)
SELECT p.page, p.fetch_id, p.previous_fetch_id, c.movie_id, b.position AS previous_position, c.position,
       c.position - b.position AS shift
FROM pairs p
JOIN positions c ON c.fetch_id = p.fetch_id
JOIN positions b ON b.fetch_id = p.previous_fetch_id AND b.movie_id = c.movie_id
WHERE p.previous_fetch_id IS NOT NULL AND c.position <> b.position
"""

# Credits attempts per UTC hour, with 429 responses, connection failures and the 429 share.
CREDIT_RATE_LIMITS_BY_HOUR_SQL = """
WITH attempts AS (SELECT DISTINCT fetch_id, fetched_at, status FROM credit_responses),
per_hour AS (
  SELECT make_timestamp(epoch_us(fetched_at) // 3600000000 * 3600000000) AS hour, count(*) AS attempts,
         count(*) FILTER (WHERE status = 429) AS rate_limited,
         count(*) FILTER (WHERE status IS NULL) AS connection_failures
  FROM attempts GROUP BY 1
)
SELECT hour, attempts::BIGINT AS attempts, rate_limited::BIGINT AS rate_limited,
       connection_failures::BIGINT AS connection_failures,
       ((rate_limited * 20000 + attempts) // (2 * attempts))::DOUBLE / 100 AS share_rate_limited
FROM per_hour
"""

# Every director pair with films, mean rating and total gross.
DIRECTOR_FILMOGRAPHY_SQL = f"""
WITH clean AS ({CLEAN_MOVIES_SQL}),
pairs AS (
  SELECT directors_id[i + 1] AS director_id, directors_name[i + 1] AS director_name, rating, gross_income
  FROM clean, range(greatest(len(directors_id), len(directors_name))) AS t(i)
  WHERE directors_id IS NOT NULL AND directors_name IS NOT NULL
)
SELECT director_id, director_name, count(*)::BIGINT AS films, avg(rating) AS avg_rating,
       sum(gross_income) AS total_gross
FROM pairs WHERE starts_with(director_id, 'nm')
GROUP BY director_id, director_name
"""

# Per genre name of the top-rated movies: movies with good credits, mean and largest cast size.
CAST_SIZE_BY_GENRE_SQL = f"""
WITH pairs AS (SELECT DISTINCT movie_id, genre_name FROM ({MOVIES_AND_GENRES_SQL}) WHERE movie_id IS NOT NULL),
latest AS ({_latest_good('credit_responses', 'movie_id', 'cast', 'movie_id IN (SELECT movie_id FROM pairs)')}),
sizes AS (
  SELECT movie_id, len(list_filter(items, lambda e: json_type(e) = 'OBJECT')) AS cast_size FROM latest
)
SELECT p.genre_name, count(*)::BIGINT AS movies, avg(s.cast_size) AS avg_cast_size, max(s.cast_size)::BIGINT AS max_cast_size
FROM pairs p JOIN sizes s ON p.movie_id = s.movie_id
GROUP BY p.genre_name
"""
