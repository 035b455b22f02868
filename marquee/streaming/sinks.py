"""Serving-table sinks for ``foreachBatch``.

Snapshot sinks replace the whole table on each micro-batch, which is safe to replay: a
batch re-run after a failure writes the same snapshot again. Keyed sinks merge the rows a
batch changed. Append sinks write each batch under its own batch id and overwrite only that
batch's slice, so a replayed batch never duplicates rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.jdbc import JdbcTarget, read_table, replace_table, upsert


@dataclass(frozen=True)
class JdbcSnapshot:
    """A serving table in a database, replaced whole after each batch (see ``replace_table``)."""

    target: JdbcTarget
    table: str

    def replace(self, df: DataFrame, batch_id: int) -> None:
        replace_table(df, self.target, self.table)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.target, self.table)


@dataclass(frozen=True)
class BatchAppendTable:
    """An append-only Parquet table partitioned by micro-batch id; replays overwrite their slice."""

    path: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        (
            df.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.path)
        )

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        """The table's rows; with a ``schema``, a table that nothing was written to is empty."""
        try:
            return spark.read.parquet(self.path).drop("batch_id")
        except AnalysisException as error:
            if schema is None or error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return spark.createDataFrame([], schema)


    def read_batch(self, spark: SparkSession, batch_id: int, schema) -> DataFrame:
        """The rows that one batch wrote."""
        try:
            return spark.read.parquet(self.path).where(F.col("batch_id") == batch_id).drop("batch_id")
        except AnalysisException:
            return self.read(spark, schema)  # empty, or a fault that is raised


@dataclass(frozen=True)
class JdbcUpsert:
    """A serving table keyed by ``key``: each batch's changed rows are merged in.

    A stored row is replaced only by a newer one (by ``recency``), so replays and late
    batches never move a row backwards.
    """

    target: JdbcTarget
    table: str
    key: str
    recency: tuple

    def merge(self, df: DataFrame, batch_id: int) -> None:
        upsert(df, self.target, self.table, self.key, list(self.recency))

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        return read_table(spark, self.target, self.table)


class ChangeLog:
    """A keyed table on a shared file system, kept as the rows that each micro-batch changed.

    A batch only appends its changed rows, so its cost follows from the batch and not from the table;
    a replayed batch overwrites its own slice. Readers take the newest row of each key.
    """

    def __init__(self, path: str, *keys: str):
        self.path, self.keys = path.rstrip("/"), keys

    def merge(self, changed: DataFrame, batch_id: int) -> None:
        BatchAppendTable(self.path).append(changed, batch_id)

    def _log(self, spark: SparkSession, schema) -> DataFrame:
        BatchAppendTable(self.path).read(spark, schema)  # tells a missing table from a broken one
        try:
            return spark.read.parquet(self.path)
        except AnalysisException:
            return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0))

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        """The current rows; with a ``schema``, a table that nothing was written to is empty."""
        log = self._log(spark, schema)
        values = [c for c in log.columns if c not in (*self.keys, "batch_id")]
        newest = F.max_by(F.struct(*values), "batch_id").alias("newest")
        columns = [c for c in log.columns if c != "batch_id"]
        return log.groupBy(*self.keys).agg(newest).select(*self.keys, "newest.*").select(*columns)

    def compacted(self, spark: SparkSession, path: str) -> ChangeLog:
        """A new log at ``path`` that holds only the current rows, for the stream to go on with.

        They form a slice before all batches, so a batch that is replayed later still replaces them.
        Run it while the stream is stopped.
        """
        target = type(self)(path, *self.keys)
        target.merge(self.read(spark), -1)
        return target


class GroupChangeLog(ChangeLog):
    """A change log whose keys have several rows each; a batch writes all rows of the keys it changed."""

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        log = self._log(spark, schema)
        newest = log.groupBy(*self.keys).agg(F.max("batch_id").alias("batch_id"))
        return log.join(newest, [*self.keys, "batch_id"], "left_semi").drop("batch_id")
