"""DuckDB SQL that states the final results of the streaming jobs over the whole message log.

``movie_messages`` is registered as a view. A message counts only when its value is a JSON
object; field types are checked exactly as the streaming decoder does.
"""

from __future__ import annotations

from marquee.plans.reference_sql import GENRE_DIMENSION_SQL, _json_field, record_fields_sql

_OBJECTS = """
SELECT decode(key) AS key, topic, "partition", "offset", "timestamp", decode(value) AS v
FROM movie_messages WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
"""

MOVIES_TOTAL_RATINGS_SQL = f"""
SELECT key, sum(vc)::DOUBLE AS total_vote_count
FROM (SELECT key, {_json_field('v', 'vote_count', 'int')} AS vc FROM ({_OBJECTS}))
WHERE vc < 1000 GROUP BY key
"""

MOVIE_VOTE_TOTALS_BY_MOVIE_SQL = f"""
SELECT movie_id, sum(vc)::DOUBLE AS total_vote_count, count(*)::BIGINT AS messages
FROM (SELECT {_json_field('v', 'id', 'int')} AS movie_id, {_json_field('v', 'vote_count', 'int')} AS vc
      FROM ({_OBJECTS}))
WHERE movie_id IS NOT NULL AND vc < 1000 GROUP BY movie_id
"""

LAND_MOVIE_MESSAGES_SQL = f"""
SELECT key, topic, "partition", "offset", "timestamp", {record_fields_sql('v')} FROM ({_OBJECTS})
"""

LATEST_MOVIE_SNAPSHOT_SQL = f"""
WITH recs AS ({LAND_MOVIE_MESSAGES_SQL})
SELECT id AS movie_id, title, original_title, original_language, release_date, popularity, vote_average,
       vote_count, "timestamp" AS seen_at, "partition", "offset"
FROM recs WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
"""

VOTE_COUNT_GROWTH_BY_MOVIE_SQL = f"""
WITH sightings AS (
  SELECT {_json_field('v', 'id', 'int')} AS movie_id, {_json_field('v', 'vote_count', 'int')} AS vc,
         "timestamp", "partition", "offset"
  FROM ({_OBJECTS})
), kept AS (SELECT * FROM sightings WHERE movie_id IS NOT NULL AND vc IS NOT NULL)
SELECT movie_id,
       first(vc ORDER BY "timestamp", "partition", "offset") AS first_vote_count,
       first(vc ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS latest_vote_count,
       (first(vc ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC)::BIGINT
        - first(vc ORDER BY "timestamp", "partition", "offset")::BIGINT) AS growth,
       count(*)::BIGINT AS sightings, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM kept GROUP BY movie_id
"""

GENRE_POPULARITY_BY_WEEK_SQL = f"""
WITH recs AS (
  SELECT make_timestamp((epoch_us("timestamp") - 345600000000) // 604800000000 * 604800000000 + 345600000000) AS week,
         {_json_field('v', 'genre_ids', 'int_list')} AS genre_ids,
         {_json_field('v', 'popularity', 'double')} AS popularity,
         {_json_field('v', 'vote_average', 'double')} AS vote_average
  FROM ({_OBJECTS})
), rows AS (SELECT week, unnest(genre_ids) AS genre_id, popularity, vote_average FROM recs),
dim AS ({GENRE_DIMENSION_SQL})
SELECT r.week, r.genre_id, d.name AS genre_name, count(*)::BIGINT AS messages,
       avg(r.popularity) AS avg_popularity, avg(r.vote_average) AS avg_vote_average
FROM rows r LEFT JOIN dim d ON r.genre_id = d.id
GROUP BY r.week, r.genre_id, d.name
"""

LATE_MESSAGES_BY_HOUR_SQL = """
WITH seen AS (
  SELECT "timestamp", max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_seen
  FROM movie_messages
), per_hour AS (
  SELECT make_timestamp(epoch_us("timestamp") // 3600000000 * 3600000000) AS hour, count(*) AS messages,
         count(*) FILTER (WHERE "timestamp" < latest_seen) AS late,
         max(epoch_us(latest_seen) - epoch_us("timestamp")) FILTER (WHERE "timestamp" < latest_seen) / 1000000.0
           AS max_delay_seconds
  FROM seen GROUP BY 1
)
SELECT hour, messages::BIGINT AS messages, late::BIGINT AS late,
       ((late * 20000 + messages) // (2 * messages))::DOUBLE / 100 AS share_late, max_delay_seconds::DOUBLE AS max_delay_seconds
FROM per_hour
"""
