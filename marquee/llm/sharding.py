"""Shards of nearly equal size, cut at sampled quantiles of a key.

Records are laid out along a 64-bit key. A size-weighted sample of the keys gives quantile
boundaries, which cut the key line into many small ranges. The ranges are then measured exactly,
and any that came out overfull is sampled again and subdivided. Whole ranges are dealt to shards,
largest first, so shard sizes differ by less than one small range.

Only sampled keys and one row per range reach the driver; their number follows from the number of
shards and the data size, never from how keys are distributed. Records with equal keys stay
together in one range unless they outgrow it, in which case they are cut by record number.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.functions import pandas_udf

from marquee.session import materialize

FIRST_RECORD = -1  # sorts before every record number: a boundary that keeps equal keys whole


class Boundaries:
    """Sorted (key, record number) cuts; range i holds what lies from cut i-1 up to before cut i."""

    def __init__(self, cuts: set[tuple[int, int]]):
        ordered = sorted(cuts)
        self.keys = np.array([k for k, _ in ordered], dtype=np.int64)
        self.numbers = np.array([n for _, n in ordered], dtype=np.int64)
        self.cuts = set(cuts)

    def ranges_of(self, keys: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        low = np.searchsorted(self.keys, keys, "left")
        high = np.searchsorted(self.keys, keys, "right")
        found = high.copy()
        for start in np.unique(low[high > low]):  # keys that a cut names; few, as cuts are
            same = (low == start) & (high > low)
            stop = high[same][0]
            found[same] = start + np.searchsorted(self.numbers[start:stop], numbers[same], "right")
        return found


def quantile_cuts(sample: pd.DataFrame, unit: float, step: float) -> set[tuple[int, int]]:
    """Cuts after every ``step`` bytes of a sample whose rows stand for ``unit`` bytes or their own size.

    A key that takes several cuts is larger than a range and is cut by record number; any other
    cut moves to the start of its key.
    """
    if sample.empty:
        return set()
    sample = sample.sort_values(["key", "number"])
    mass = np.maximum(sample["size"].to_numpy(dtype=float), unit).cumsum()
    at = np.searchsorted(mass, np.arange(step, mass[-1], step))
    chosen = sample.iloc[np.unique(at)]
    hot = chosen["key"].value_counts()
    hot = set(hot[hot > 1].index)
    return {(int(k), int(n) if k in hot else FIRST_RECORD) for k, n in zip(chosen["key"], chosen["number"])}


def deal(measured: pd.DataFrame, shards: int) -> pd.DataFrame:
    """Give each range a shard (largest first, always to the emptiest) and its first slot there."""
    filled = [(0, shard) for shard in range(shards)]
    taken = [0] * shards
    rows = []
    for r in measured.sort_values(["bytes", "range"], ascending=[False, True]).itertuples():
        size, shard = heapq.heappop(filled)
        rows.append((int(r.range), shard, taken[shard]))
        taken[shard] += int(r.records)
        heapq.heappush(filled, (size + int(r.bytes), shard))
    return pd.DataFrame(rows, columns=["range", "shard", "first_slot"])


def range_shards(
    records: DataFrame,
    key: Column,
    size: Column,
    shards: int,
    *,
    ranges_per_shard: int = 16,
    range_bytes: int = 256 << 20,
    samples_per_range: int = 16,
) -> DataFrame:
    """``records`` with the columns ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    ``key`` is a bigint expression that orders the records (a NULL key counts as the smallest
    value), ``size`` their size in bytes (NULL or less than 1 counts as 1). Every record lands in exactly one
    shard, repeated rows included. Existing columns named ``shard`` or ``slot`` are replaced. An
    empty input gives an empty result.

    There are ``ranges_per_shard`` ranges per shard, or more where they would exceed
    ``range_bytes``; a range is what one task sorts.
    """
    spark = records.sparkSession
    kept = [F.col(f"`{c}`") for c in records.columns if c not in ("shard", "slot")]
    table = materialize(
        records.select(
            F.struct(*kept).alias("record"),
            F.coalesce(key, F.lit(-(2**63))).cast("long").alias("key"),
            F.greatest(F.coalesce(size, F.lit(1)), F.lit(1)).cast("long").alias("size"),
            F.monotonically_increasing_id().alias("number"),
        ),
        "shard-records",
    )
    total = table.agg(F.sum("size")).first()[0] or 0
    step = max(1.0, min(total / (shards * ranges_per_shard), range_bytes))
    unit = step / samples_per_range

    def sampled(rows: DataFrame, unit: float, seed: int) -> pd.DataFrame:
        draw = F.pmod(F.xxhash64("number", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
        return rows.where(draw * unit < F.col("size")).select("key", "number", "size").toPandas()

    cuts = quantile_cuts(sampled(table, unit, 0), unit, step)
    seed = 0
    while True:
        boundaries = Boundaries(cuts)

        @pandas_udf("long")
        def range_of(keys: pd.Series, numbers: pd.Series) -> pd.Series:
            return pd.Series(boundaries.ranges_of(keys.to_numpy(), numbers.to_numpy()))

        ranged = table.withColumn("range", range_of("key", "number"))
        measured = (
            ranged.groupBy("range")
            .agg(F.sum("size").alias("bytes"), F.count("*").alias("records"), F.max("size").alias("largest"))
            .toPandas()
        )
        overfull = measured[(measured["bytes"] > 2 * step + measured["largest"])]
        if overfull.empty:
            break
        seed += 1
        again = ranged.where(F.col("range").isin([int(r) for r in overfull["range"]]))
        fresh = sampled(again, unit / 4, seed)
        of = boundaries.ranges_of(fresh["key"].to_numpy(), fresh["number"].to_numpy())
        for _, part in fresh.groupby(of):
            cuts = cuts | quantile_cuts(part, unit / 4, step)

    places = F.broadcast(spark.createDataFrame(deal(measured, shards), "range long, shard int, first_slot long"))
    in_range = F.row_number().over(Window.partitionBy("range").orderBy("key", "number"))
    return (
        ranged.withColumn("in_range", in_range)
        .join(places, "range")
        .select("record.*", "shard", (F.col("first_slot") + F.col("in_range") - 1).alias("slot"))
    )


