"""What the message log tells over time: rating periods, weekly vote gains and changes of the record format.

Results depend on the messages alone, not on how they fall into micro-batches or how late they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, StringType, StructField, StructType

from marquee.functions.json import json_field_types
from marquee.schemas import MOVIE_RECORD_SCHEMA
from marquee.sources.messages import Topic, read_stream
from marquee.streaming.decode import counted_fields
from marquee.streaming.sinks import BatchAppendTable, GroupChangeLog

LOG_ORDER = ["partition", "offset", "topic"]
RATING = StructType([StructField("id", IntegerType()), StructField("vote_average", DoubleType())])
STANDING = StructType([StructField("id", IntegerType()), StructField("title", StringType()), StructField("vote_count", IntegerType())])
PERIODS = "movie_id int, vote_average double, valid_from timestamp, valid_to timestamp"

DAY = 86400
FIRST_MONDAY = 4  # days after 1970-01-01


def with_neighbour(rows: DataFrame, key: str, at: str, value: str, name: str, later: bool = False) -> DataFrame:
    """``rows`` with the ``value`` of the row of the same ``key`` just before it in time (or after it) as ``name``.

    A key has one row for each time. Neighbours are found within a day first and then between days,
    so no task holds the whole history of a key.
    """
    day = F.floor(F.unix_seconds(F.col(at)) / DAY)
    order = (lambda c: F.col(c).desc()) if later else F.col
    near_end = F.min_by if later else F.max_by
    rows = rows.withColumn("__day", day)
    within = F.lag(F.struct(value)).over(Window.partitionBy(key, "__day").orderBy(order(at))).alias("__within")
    days = rows.groupBy(key, "__day").agg(near_end(F.struct(value), at).alias("__end"))
    across = F.lag("__end").over(Window.partitionBy(key).orderBy(order("__day"))).alias("__across")
    joined = rows.select("*", within).join(days.select(key, "__day", across), [key, "__day"])
    return joined.withColumn(name, F.coalesce("__within", "__across")[value]).drop("__day", "__within", "__across")


def rating_sightings(messages: DataFrame) -> DataFrame:
    """The average rating that each message tells, with the message's place in the log."""
    seen = counted_fields(messages, RATING, "timestamp", *LOG_ORDER)
    return seen.where(F.col("id").isNotNull() & F.col("vote_average").isNotNull()).withColumnRenamed("id", "movie_id")


def rating_periods(sightings: DataFrame) -> DataFrame:
    """Each movie's ratings as periods without gaps; the last one is open (``valid_to`` is NULL).

    Of the sightings with equal time, the last one in the log counts.
    """
    last = F.max_by("vote_average", F.struct(*LOG_ORDER)).alias("vote_average")
    seen = with_neighbour(sightings.groupBy("movie_id", "timestamp").agg(last), "movie_id", "timestamp", "vote_average", "before")
    starts = seen.where(~F.col("vote_average").eqNullSafe(F.col("before")))
    starts = starts.select("movie_id", "vote_average", F.col("timestamp").alias("valid_from"))
    return with_neighbour(starts, "movie_id", "valid_from", "valid_from", "valid_to", later=True).select(
        "movie_id", "vote_average", "valid_from", "valid_to"
    )


def keep_rating_periods(spark: SparkSession, topic: Topic, sightings: BatchAppendTable, periods: GroupChangeLog,
                        checkpoint: str) -> StreamingQuery:
    """Keep every movie's rating periods up to date with ``topic``.

    Each batch is added to ``sightings``. Then the periods of the movies it names are derived from all
    their sightings, so a late message splits or moves periods that were written before.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sightings.append(rating_sightings(batch), batch_id)
        session = batch.sparkSession
        known = sightings.read(session, rating_sightings(batch).schema)
        changed = sightings.read_batch(session, batch_id, known.schema).select("movie_id").distinct()
        periods.merge(rating_periods(known.join(changed, "movie_id", "left_semi")), batch_id)

    return (
        read_stream(spark, topic)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )


def weekly_standings(messages: DataFrame) -> DataFrame:
    """The latest ``title`` and ``vote_count`` of each movie in each UTC week (``week_start``, a Monday)."""
    monday = F.floor((F.unix_seconds(F.col("timestamp")) / DAY - FIRST_MONDAY) / 7) * 7 + FIRST_MONDAY
    week = F.date_add(F.lit("1970-01-01").cast("date"), monday.cast("int"))
    seen = counted_fields(messages, STANDING, week.alias("week_start"), "timestamp", *LOG_ORDER)
    seen = seen.where(F.col("id").isNotNull() & F.col("vote_count").isNotNull())
    last = F.max(F.struct("timestamp", *LOG_ORDER, "title", "vote_count")).alias("last")
    return seen.groupBy(F.col("id").alias("movie_id"), "week_start").agg(last).select("movie_id", "week_start", "last.title", "last.vote_count")


def trending_movies(standings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` movies with the largest gain in votes since their last earlier week, for each week.

    A movie has one standing a week, so its window stays small.
    """
    before = F.lag("vote_count").over(Window.partitionBy("movie_id").orderBy("week_start"))
    gained = standings.withColumn("votes_gained", F.col("vote_count").cast("long") - before).where(F.col("votes_gained") > 0)
    rank = F.row_number().over(Window.partitionBy("week_start").orderBy(F.desc("votes_gained"), "movie_id"))
    return gained.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "week_start", "rank", "movie_id", "title", "vote_count", "votes_gained"
    )


def field_types(messages: DataFrame) -> DataFrame:
    """Every field name and JSON type in the message records: messages, first and last time, and whether it is expected."""
    types = {BooleanType: ["boolean"], StringType: ["string"], ArrayType: ["array"], IntegerType: ["integer"], DoubleType: ["integer", "decimal"]}
    known = [f"{f.name}:{t}" for f in MOVIE_RECORD_SCHEMA.fields for t in ["null", *types[type(f.dataType)]]]
    fields = messages.select("timestamp", F.inline(json_field_types(F.col("value").cast("string"))))
    return fields.groupBy("field", "json_type").agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    ).withColumn("expected", F.concat_ws(":", "field", "json_type").isin(known))
