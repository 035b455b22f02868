"""Streaming jobs over the movie message topic.

Each job is a streaming query with a durable checkpoint. Aggregations keep their state in
the state store (use RocksDB at scale, see ``marquee.session``); Spark pre-aggregates each
micro-batch per task before the state shuffle, so a hot key (the empty key carries a large
share of messages) is reduced before it moves.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from marquee.sources.messages import Topic, read_stream
from marquee.operators.relational import left_join_lookup
from marquee.streaming.decode import counted_fields, counted_votes, decoded_messages, records, undecodable
from marquee.streaming.sinks import BatchAppendTable
from marquee.schemas import MOVIE_RECORD_SCHEMA, STREAM_VOTE_LIMIT

# Setting with the number of state partitions a stateful query starts with.
STATE_PARTITIONS = "spark.marquee.state.partitions"
DEFAULT_STATE_PARTITIONS = "32"

# Size parameter of the distinct-movie sketch: 2^14 buckets give about 0.8% relative standard
# error and cap each key's state near 16 KB; small counts are kept exactly.
DISTINCT_LG_K = 14


# What counting movies needs of a record.
SIGHTING = StructType([StructField("id", IntegerType()), StructField("vote_count", IntegerType())])


def vote_totals(messages: DataFrame, limit: int = STREAM_VOTE_LIMIT) -> DataFrame:
    """Running total of counted vote counts per message key (NULL key is its own group)."""
    counted = counted_votes(messages, limit)
    return counted.groupBy("key").agg(F.sum(F.col("vote_count").cast("double")).alias("total_vote_count"))


def vote_totals_by_movie(messages: DataFrame, limit: int = STREAM_VOTE_LIMIT) -> DataFrame:
    """Running vote-count total and counted messages per movie id inside the record."""
    counted = counted_fields(messages, SIGHTING).withColumnRenamed("id", "movie_id")
    counted = counted.where(F.col("movie_id").isNotNull() & (F.col("vote_count") < limit))
    return counted.groupBy("movie_id").agg(
        F.sum(F.col("vote_count").cast("double")).alias("total_vote_count"), F.count(F.lit(1)).alias("messages")
    )


def distinct_movies_by_key(messages: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Per message key: counted messages (exact) and an estimate of distinct movie ids.

    The estimate comes from a DataSketches HLL sketch per key. The sketch stays exact while a
    key has few distinct ids and switches to a fixed-size HLL array as they grow, so state per
    key is bounded; sketches from different tasks and batches merge. The estimate is capped by
    the exact message count.
    """
    counted = counted_fields(messages, SIGHTING, F.col("key").cast("string").alias("key"))
    counted = counted.select("key", F.col("id").alias("movie_id")).where(F.col("movie_id").isNotNull())
    agg = counted.groupBy("key").agg(
        F.count(F.lit(1)).alias("messages"), F.hll_sketch_agg("movie_id", lg_k).alias("_sketch")
    )
    estimate = F.hll_sketch_estimate("_sketch")
    return agg.select("key", "messages", F.least(estimate, F.col("messages")).alias("distinct_movies"))


def latest_movie_state(messages: DataFrame, *more: str) -> DataFrame:
    """Per movie id, the record of its latest message (timestamp, then partition, then offset).

    The ordering tuple leads the struct, so ``max`` picks the latest message; the state holds
    one struct per movie and a late message with an older timestamp never replaces it. A
    record with an id is necessarily a JSON object, so no separate object test is needed.
    ``more`` names further fields of the record to keep.
    """
    recs = counted_fields(messages, MOVIE_RECORD_SCHEMA, "timestamp", "partition", "offset").where(F.col("id").isNotNull())
    latest = F.max(
        F.struct(
            F.col("timestamp").alias("seen_at"),
            "partition",
            "offset",
            "title",
            "original_title",
            "original_language",
            "release_date",
            "popularity",
            "vote_average",
            "vote_count",
            *more,
        )
    ).alias("s")
    return recs.groupBy(F.col("id").alias("movie_id")).agg(latest).select(
        "movie_id",
        "s.title",
        "s.original_title",
        "s.original_language",
        "s.release_date",
        "s.popularity",
        "s.vote_average",
        "s.vote_count",
        "s.seen_at",
        "s.partition",
        "s.offset",
        *[f"s.{name}" for name in more],
    )


def vote_count_growth(messages: DataFrame) -> DataFrame:
    """Per movie id: the first and latest vote count seen on the log, and the growth between.

    Counts messages whose value is a JSON object with an integer ``id`` and an integer
    ``vote_count`` (any value). First and latest follow the log order used everywhere: message
    timestamp, then partition, then offset. ``min_by``/``max_by`` keep one candidate per movie
    in each task before the shuffle.
    """
    sightings = counted_fields(messages, SIGHTING, "timestamp", "partition", "offset").withColumnRenamed("id", "movie_id")
    sightings = sightings.where(F.col("movie_id").isNotNull() & F.col("vote_count").isNotNull())
    order = F.struct("timestamp", "partition", "offset")
    per_movie = sightings.groupBy("movie_id").agg(
        F.min_by("vote_count", order).alias("first_vote_count"),
        F.max_by("vote_count", order).alias("latest_vote_count"),
        F.count(F.lit(1)).alias("sightings"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    growth = F.col("latest_vote_count").cast("long") - F.col("first_vote_count").cast("long")
    return per_movie.select(
        "movie_id", "first_vote_count", "latest_vote_count", growth.alias("growth"), "sightings", "first_seen", "last_seen"
    )


def streaming_session(spark: SparkSession) -> SparkSession:
    """A session for stateful queries, which keep the number of state partitions of their first start.

    That number is the setting ``spark.marquee.state.partitions``, 32 if unset. Choose it for the
    state a stream will grow to; what the topic holds today does not matter. Other sessions keep
    their settings.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") and spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get(STATE_PARTITIONS, DEFAULT_STATE_PARTITIONS))
    return session


# Epoch seconds of the first Monday after 1970-01-01 (a Thursday): weeks start on Mondays.
_MONDAY = 4 * 86400
_WEEK = 7 * 86400


def genre_popularity_by_week(messages: DataFrame, genres: DataFrame) -> DataFrame:
    """Per UTC week (from Monday) and genre id of the message records: messages, mean
    popularity and mean vote average, with the genre's name from ``genres`` (NULL if unknown).

    A record counts once for every element of its ``genre_ids``; records without genre ids
    count for none. ``genres`` comes from one landed genre list, so it is broadcast as is.
    """
    seconds = F.unix_seconds(F.col("timestamp"))
    week = F.timestamp_seconds(F.floor((seconds - _MONDAY) / _WEEK) * _WEEK + _MONDAY)
    parsed = counted_fields(messages, MOVIE_RECORD_SCHEMA, week.alias("week"))
    rows = parsed.select("week", F.explode("genre_ids").alias("genre_id"), "popularity", "vote_average")
    per_week = rows.groupBy("week", "genre_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg("popularity").alias("avg_popularity"),
        F.avg("vote_average").alias("avg_vote_average"),
    )
    names = genres.select(F.col("id").alias("lookup_id"), F.col("name").alias("genre_name"))
    joined = left_join_lookup(per_week, names, "genre_id", "lookup_id", bounded_by_one_row=True)
    return joined.select("week", "genre_id", "genre_name", "messages", "avg_popularity", "avg_vote_average")


# Offsets per segment when finding late messages: bounds the rows any window holds.
LATE_SEGMENT_OFFSETS = 100_000


def late_messages_by_hour(messages: DataFrame, segment: int = LATE_SEGMENT_OFFSETS) -> DataFrame:
    """Per UTC hour of message time: messages, how many arrived late, and the largest delay.

    A message is late when its timestamp is older than that of a message logged before it in
    the same topic partition (lower offset); its delay is the gap to the latest such
    timestamp. This is what a watermark must absorb. The running maximum is computed in two
    levels so that no window holds a partition's whole history: inside segments of
    ``segment`` offsets, then over the segments' maxima (one row per segment).
    """
    recs = messages.select("topic", "partition", "offset", "timestamp",
                           F.floor(F.col("offset") / segment).alias("segment"))
    group = ["topic", "partition"]
    before = Window.unboundedPreceding
    inside = Window.partitionBy(*group, "segment").orderBy("offset").rowsBetween(before, -1)
    recs = recs.withColumn("latest_inside", F.max("timestamp").over(inside))
    segments = recs.groupBy(*group, "segment").agg(F.max("timestamp").alias("segment_latest"))
    earlier = Window.partitionBy(*group).orderBy("segment").rowsBetween(before, -1)
    segments = segments.select(*group, "segment", F.max("segment_latest").over(earlier).alias("latest_before"))
    joined = recs.join(segments, [*group, "segment"])
    latest_seen = F.greatest("latest_inside", "latest_before")
    delay = F.unix_micros(latest_seen) - F.unix_micros(F.col("timestamp"))
    late_delay = F.when(delay > 0, delay)
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("timestamp")) / 3600) * 3600).alias("hour")
    per_hour = joined.groupBy(hour).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(late_delay).alias("late"),
        (F.max(late_delay) / F.lit(1_000_000.0)).alias("max_delay_seconds"),
    )
    share = F.expr("(late * 20000 + messages) div (2 * messages)").cast("double") / F.lit(100.0)
    return per_hour.withColumn("share_late", share).select(
        "hour", "messages", "late", "share_late", "max_delay_seconds"
    )


def start_snapshot_query(aggregate: DataFrame, sink, checkpoint: str, name: str | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Run an aggregate in complete mode, replacing the serving table after every batch.

    Sink errors are not caught: they fail the query, and the batch is retried on restart.
    """
    writer = (
        aggregate.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink.replace)
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_merge_query(aggregate: DataFrame, sink, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run an aggregate in update mode: only keys changed by a batch reach ``sink.merge``."""
    writer = (
        aggregate.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink.merge)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_snapshot_job(spark: SparkSession, topic: Topic, build: Callable[[DataFrame], DataFrame], sink,
                     checkpoint: str) -> DataFrame:
    """Process everything available on ``topic`` and return the serving table."""
    query = start_snapshot_query(build(read_stream(streaming_session(spark), topic)), sink, checkpoint)
    query.awaitTermination()
    return sink.read(spark)


def run_append_job(spark: SparkSession, topic: Topic, build: Callable[[DataFrame], DataFrame], path: str,
                   checkpoint: str) -> DataFrame:
    """Append the rows ``build`` makes from everything available on ``topic`` to a Parquet
    table (Spark's file sink: exactly once across restarts) and return the table."""
    query = (
        build(read_stream(spark, topic)).writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(path)


def run_merge_job(spark: SparkSession, topic: Topic, build: Callable[[DataFrame], DataFrame], sink,
                  checkpoint: str) -> DataFrame:
    """Process everything available on ``topic``, merging changed keys; return the table."""
    changes = build(read_stream(streaming_session(spark), topic))
    start_merge_query(changes, sink, checkpoint).awaitTermination()
    return sink.read(spark, changes.schema)


def run_with_restarts(start: Callable[[], StreamingQuery], stop_after_batches: Sequence[int],
                      poll_seconds: float = 0.2) -> None:
    """Stop and restart a query from its checkpoint, then let it finish.

    ``start`` must start the query on the same checkpoint each time. The query is stopped
    once it has completed ``n`` more batches for each ``n`` in ``stop_after_batches`` (a stop
    may land in the middle of a batch), then run until everything available is processed.
    """
    for n in stop_after_batches:
        query = start()
        while query.isActive and len(query.recentProgress) < n:
            time.sleep(poll_seconds)
        query.stop()
    final = start()
    final.awaitTermination()


def land_messages(spark: SparkSession, topic: Topic, records_table: BatchAppendTable,
                  quarantine_table: BatchAppendTable, checkpoint: str) -> StreamingQuery:
    """Append decoded records to one table and undecodable messages to a quarantine table.

    Both tables are written per micro-batch id, so a batch replayed after a restart replaces
    its own slice and no row is duplicated or lost.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = decoded_messages(batch)  # decoded for either table, so no batch is held in memory
        records_table.append(records(decoded), batch_id)
        quarantine_table.append(undecodable(decoded), batch_id)

    return (
        read_stream(spark, topic)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
