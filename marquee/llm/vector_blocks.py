"""Vectors packed into blocks of bounded size, and the meeting of all blocks with all queries."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F


def is_finite(vector: Column) -> Column:
    """Whether an array is neither NULL nor empty and holds only finite numbers."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & sound, F.lit(False))


def quantised(vector: Column, steps: int = 256) -> Column:
    """The components as whole numbers of ``1 / steps``, rounded down; NULL for a vector that is not finite."""
    return F.when(is_finite(vector), F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def packed(vectors: DataFrame, longs: list[str], rows: int, most: int) -> DataFrame:
    """Blocks of about ``most`` of the ``rows`` vectors, all of one width and in ascending order of ``vec_id``.

    ``vector`` becomes a packed array of float64, and the columns ``longs`` of int64. They hold whole
    numbers or arrays of equal length, no NULL, and include ``vec_id``.
    """
    columns = [*longs, "vector"]

    def pack(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("vec_id", kind="stable")
        parts = [np.array(block[c].to_list(), np.int64).tobytes() for c in longs]
        matrix = np.stack(block["vector"].to_list()).astype(np.float64)
        return pd.DataFrame([(matrix.shape[1], *parts, matrix.tobytes())], columns=["width", *columns])

    block = F.pmod(F.xxhash64(*longs, F.lit("block")), F.lit(-(-rows // most) or 1)).alias("block")
    dealt = vectors.select(*columns, F.size("vector").alias("width"), block)
    schema = "width int, " + ", ".join(f"`{c}` binary" for c in columns)
    return dealt.groupBy("width", "block").applyInPandas(pack, schema)


def unpacked(row, *longs: str) -> list[np.ndarray]:
    """The ``longs`` of a block and, last, its matrix."""
    return [np.frombuffer(getattr(row, c), np.int64) for c in longs] + [np.frombuffer(row.vector).reshape(-1, row.width)]


def met(blocks: DataFrame, queries: DataFrame, block_groups: int, query_groups: int) -> DataFrame:
    """Every block beside every block of queries of its width, whose columns get the prefix ``query_``.

    Both are dealt to groups. Two groups meet in one task, so no task reads more than two groups.
    """

    def dealt(frame: DataFrame, own: str, groups: int, other: str, others: int) -> DataFrame:
        columns = [F.col(c) for c in frame.columns]
        placed = frame.select(*columns, F.pmod(F.xxhash64(*columns), F.lit(groups).cast("long")).alias(own))
        return placed.withColumn(other, F.explode(F.expr(f"sequence(0L, {others - 1}L)")))

    named = queries.toDF(*[f"query_{c}" for c in queries.columns])
    left = dealt(blocks, "of_blocks", block_groups, "of_queries", query_groups)
    right = dealt(named, "of_queries", query_groups, "of_blocks", block_groups)
    together = left.join(right, ["of_blocks", "of_queries"])
    return together.where("width = query_width").drop("of_blocks", "of_queries")
