"""Relational building blocks, written so that each scales with skewed keys.

* Aggregates rely on Spark's partial (map-side) aggregation, so a hot key is pre-reduced in
  every task before the shuffle.
* Per-group extremes use ``rank() == 1``; Spark inserts a partial ``WindowGroupLimit`` before
  the shuffle, so only each task's local extreme rows (with their ties) move.
* Top-k keeps ``orderBy`` and ``limit`` together, which plans as ``TakeOrderedAndProject``:
  each task keeps k rows and one task merges them; there is no full sort. Very wide inputs
  reduce in two levels first.
* Lookup joins broadcast the dimension only after counting it against a bound.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import materialize

log = logging.getLogger(__name__)

# Largest dimension (in rows) that a lookup join broadcasts.
BROADCAST_ROW_LIMIT = 1_000_000


def _shuffled(side: DataFrame) -> DataFrame:
    """A join side too large to broadcast: the join shuffles both sides on the key, and a hot
    key is split by adaptive execution's skew handling, which should be on."""
    if side.sparkSession.conf.get("spark.sql.adaptive.enabled", "true") != "true":
        log.warning("shuffled join without adaptive execution: a hot key will not be split")
    return side


def project_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the named columns, in the given order."""
    return df.select(*names)


def rename_and_drop(df: DataFrame, renames: dict[str, str] | None = None, drops: Iterable[str] = ()) -> DataFrame:
    """Rename columns (old -> new) and drop helper columns."""
    out = df.withColumnsRenamed(renames) if renames else df
    drops = list(drops)
    return out.drop(*drops) if drops else out


def flatten_struct(df: DataFrame, struct_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Lift the fields of a struct column to top-level columns, keeping ``keep`` in front."""
    return df.select(*keep, f"{struct_col}.*")


def explode_array(df: DataFrame, array_col: str, alias: str | None = None, keep: Sequence[str] | None = None,
                  position: str | None = None) -> DataFrame:
    """One row per array element; NULL and empty arrays emit nothing.

    ``position`` names an optional 0-based element index column.
    """
    others = [c for c in (keep if keep is not None else df.columns) if c != array_col]
    alias = alias or array_col
    if position:
        return df.select(*others, F.posexplode(array_col).alias(position, alias))
    return df.select(*others, F.explode(array_col).alias(alias))


def zip_pairs(df: DataFrame, left: str, right: str, keep: Sequence[str] = ()) -> DataFrame:
    """Pair two parallel arrays by position, one row per pair.

    The shorter array is padded with NULL; a row where either array is NULL gives no pairs.
    Output columns are ``keep`` followed by ``left`` and ``right`` holding single elements.
    """
    return df.select(*keep, F.inline(F.arrays_zip(F.col(left), F.col(right))))


def group_avg(df: DataFrame, keys: Sequence[str], value: str, alias: str) -> DataFrame:
    """Mean of the non-NULL values per group; an all-NULL group gives NULL."""
    return df.groupBy(*keys).agg(F.avg(value).alias(alias))


def group_count(df: DataFrame, key: str, alias: str = "count") -> DataFrame:
    """Row count per key value."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(alias))


def window_count(df: DataFrame, key: str, alias: str = "count") -> DataFrame:
    """Every row with the number of rows that share its ``key``; 0 where the key is NULL.

    Keys are counted with partial aggregation and the counts joined back, so rows of a frequent
    key need not meet in one task. When only one row per key is wanted, use ``group_count``.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_count"))
    counted = df.join(counts, F.col(key) == F.col("_key"), "left")
    return counted.withColumn(alias, F.coalesce("_count", F.lit(0))).drop("_key", "_count")


def percent_of_total(counts: DataFrame, count_col: str = "count", alias: str = "percentage",
                     decimals: int = 2) -> DataFrame:
    """Each group's share of the total, ``100 * n / total``, rounded half away from zero.

    ``counts`` holds one row per group. The total is a scalar subquery (a partial sum in every
    task, one value back), so no task has to gather all groups, however many there are. The
    rounding is done in exact integer arithmetic, so no binary floating-point tie can round
    the wrong way.
    """
    scale = 10 ** decimals
    total = counts.select(F.sum(F.col(count_col).cast("long"))).scalar()
    with_total = counts.withColumn("_total", total)
    units = F.expr(f"(cast(`{count_col}` as bigint) * {2 * 100 * scale} + _total) div (_total * 2)")
    return with_total.withColumn(alias, units.cast("double") / F.lit(float(scale))).drop("_total")


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values of a projection."""
    return df.select(*cols).distinct()


def global_sort(df: DataFrame, *order: Column) -> DataFrame:
    """Total order, e.g. ``F.col("x").desc()`` (NULLs last) or ``F.col("x")`` (NULLs first)."""
    return df.orderBy(*order)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; include a tie-breaking key for a stable cut.

    Plans as ``TakeOrderedAndProject``: every task keeps its own best ``k`` rows and one task
    merges them.
    """
    return df.orderBy(*order).limit(k)


def extreme_rows(df: DataFrame, group: str, value: str, largest: bool = True) -> DataFrame:
    """Rows whose ``value`` equals their group's largest (or smallest) value, all ties kept.

    NULL values never qualify. Uses ``rank() == 1`` so Spark can drop non-extreme rows in each
    task before the shuffle; a hot group therefore sends only its local extremes.
    """
    v = F.col(value)
    order = v.desc() if largest else v.asc()
    ranked = df.where(v.isNotNull()).withColumn("_rank", F.rank().over(Window.partitionBy(group).orderBy(order)))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def latest_per_key(df: DataFrame, keys: Sequence[str], recency: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """For each key, the payload of the row with the greatest ``recency`` tuple.

    Implemented as a ``max_by`` aggregate, so each task keeps one candidate per key before the
    shuffle; no window has to gather all of a key's rows.
    """
    order = F.struct(*[F.col(c) for c in recency])
    picked = F.max_by(F.struct(*[F.col(c) for c in payload]), order).alias("_latest")
    return df.groupBy(*keys).agg(picked).select(*keys, "_latest.*")


def left_join_lookup(df: DataFrame, dim: DataFrame, left_key: Column | str, right_key: str,
                     max_broadcast_rows: int = BROADCAST_ROW_LIMIT, bounded_by_one_row: bool = False) -> DataFrame:
    """Left outer equi-join of ``df`` to a lookup dimension; unmatched rows get NULLs.

    The dimension is written once to the shared folder and broadcast only after counting it
    against ``max_broadcast_rows``; a larger one falls back to a shuffled join (which adaptive
    execution may still re-plan). ``bounded_by_one_row`` states that the dimension is unpacked
    from a single input row (one landed response), so it is no larger than that row, which
    one task already holds; it is then broadcast without the count.
    """
    left = F.col(left_key) if isinstance(left_key, str) else left_key
    if bounded_by_one_row:
        side = F.broadcast(dim)
    else:
        dim = materialize(dim, "lookup")
        side = F.broadcast(dim) if dim.count() <= max_broadcast_rows else _shuffled(dim)
    return df.join(side, left == side[right_key], "left")


def keep_keys(df: DataFrame, keys: DataFrame, key: str, max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs in ``keys`` (a semi-join; ``keys`` may repeat).

    The distinct keys are written once to the shared folder and counted; they are broadcast only below
    ``max_broadcast_rows``, otherwise both sides shuffle on the key.
    """
    wanted = materialize(keys.select(key).where(F.col(key).isNotNull()).distinct(), "keys")
    side = F.broadcast(wanted) if wanted.count() <= max_broadcast_rows else _shuffled(wanted)
    return df.join(side, key, "left_semi")
