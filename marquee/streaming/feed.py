"""The message feed itself: its clean copy without re-sent messages, and when it showed each movie.

Results depend on the messages alone, not on how they fall into micro-batches or how late they come.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.streaming.decode import counted_fields
from marquee.streaming.history import DAY, LOG_ORDER
from marquee.streaming.jobs import SIGHTING
from marquee.streaming.sinks import BatchAppendTable, ChangeLog, GroupChangeLog

POLL_SECONDS = 20  # the poller's pause; an equal message sent sooner is a copy
RUN_GAP_DAYS = 7
RUNS = "movie_id int, first_seen timestamp, last_seen timestamp, messages bigint, votes_gained bigint"


def same_content(*columns: str) -> Column:
    """A digest that is equal only if all columns are, byte for byte; NULL equals only NULL."""
    def part(name: str) -> Column:
        size = F.octet_length(name).cast("string").cast("binary")
        return F.coalesce(F.concat(size, F.lit(b":"), F.col(name).cast("binary")), F.lit(b"-"))

    return F.unhex(F.sha2(F.concat(*map(part, columns)), 256))


def first_sendings(messages: DataFrame, seconds: int = POLL_SECONDS) -> DataFrame:
    """The first of the equal messages in each slot of ``seconds``, and when the last one was sent.

    Any later message in the slot is a copy, so only these can be new sightings.
    """
    slot = F.floor(F.unix_micros("timestamp") / (seconds * 1_000_000)).alias("slot")
    first = F.min(F.struct("timestamp", "partition", "offset", "topic", "key", "value")).alias("first")
    cells = messages.groupBy(same_content("topic", "key", "value").alias("content"), slot)
    return cells.agg(first, F.max("timestamp").alias("last_sent")).select("content", "slot", "first.*", "last_sent")


def without_copies(sendings: DataFrame, seconds: int = POLL_SECONDS) -> DataFrame:
    """The messages that no equal one precedes by less than ``seconds``.

    ``sendings`` holds the ``first_sendings`` of any number of batches. An equal message that close
    lies in the same slot or at the end of the one before, so no task goes through a message's history.
    """
    first = F.min(F.struct("timestamp", "partition", "offset", "topic", "key", "value")).alias("first")
    slots = sendings.groupBy("content", "slot").agg(first)
    before = sendings.groupBy("content", (F.col("slot") + 1).alias("slot")).agg(F.max("last_sent").alias("before"))
    pause = F.unix_micros("first.timestamp") - F.unix_micros("before")
    kept = slots.join(before, ["content", "slot"], "left").where(F.coalesce(pause >= seconds * 1_000_000, F.lit(True)))
    return kept.select("first.*").select("topic", "partition", "offset", "timestamp", "key", "value")


@dataclass(frozen=True)
class SendingsTable:
    """The feed without copies. A batch appends its first sendings; readers leave out those that late messages made copies."""

    path: str

    def append(self, batch: DataFrame, batch_id: int) -> None:
        BatchAppendTable(self.path).append(first_sendings(batch), batch_id)

    def read(self, spark, messages: DataFrame) -> DataFrame:
        return without_copies(BatchAppendTable(self.path).read(spark, first_sendings(messages).schema))


def movie_days(messages: DataFrame) -> DataFrame:
    """What the feed told of each movie on each UTC day (``day``, counted from 1970)."""
    seen = counted_fields(messages, SIGHTING, "timestamp", *LOG_ORDER).where(F.col("id").isNotNull())
    counted = F.when(F.col("vote_count").isNotNull(), F.struct("timestamp", *LOG_ORDER))
    day = F.floor(F.unix_seconds("timestamp") / DAY).alias("day")
    return seen.groupBy(F.col("id").alias("movie_id"), day).agg(
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"), F.count(F.lit(1)).alias("messages"),
        F.min_by("vote_count", counted).alias("first_votes"), F.max_by("vote_count", counted).alias("last_votes"),
    )


def playing_runs(days: DataFrame, gap_days: int = RUN_GAP_DAYS) -> DataFrame:
    """Each movie's runs: days whose messages follow one another within ``gap_days``, a day at least.

    A movie has one row a day, so its window stays small.
    """
    in_order = Window.partitionBy("movie_id").orderBy("day")
    pause = F.unix_micros("first_seen") - F.unix_micros(F.lag("last_seen").over(in_order))
    starts = days.withColumn("starts", (pause > gap_days * DAY * 1_000_000).cast("int"))
    runs = starts.withColumn("run", F.sum(F.coalesce("starts", F.lit(0))).over(in_order))

    def votes(name: str, pick) -> Column:
        return pick(name, F.when(F.col(name).isNotNull(), F.col("day"))).cast("long")

    return runs.groupBy("movie_id", "run").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum("messages").alias("messages"),
        (votes("last_votes", F.max_by) - votes("first_votes", F.min_by)).alias("votes_gained"),
    ).drop("run")


@dataclass(frozen=True)
class RunsTable:
    """Each movie's runs, written anew for the movies whose days a batch changed."""

    days: ChangeLog
    runs: GroupChangeLog

    def merge(self, changed: DataFrame, batch_id: int) -> None:
        self.days.merge(changed, batch_id)
        spark = changed.sparkSession
        movies = BatchAppendTable(self.days.path).read_batch(spark, batch_id, changed.schema).select("movie_id").distinct()
        self.runs.merge(playing_runs(self.days.read(spark, changed.schema).join(movies, "movie_id", "left_semi")), batch_id)

    def read(self, spark, schema=None) -> DataFrame:
        return self.runs.read(spark, RUNS)
