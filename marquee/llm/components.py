"""Connected components of a large graph, as repeated joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marquee.session import materialize


def _hooked(edges: DataFrame, upward: bool) -> DataFrame:
    """Link neighbours of every node to the smallest of them: those above it, or those below it and itself."""
    ends = edges.select(F.col("a").alias("node"), F.col("b").alias("near"))
    if upward:
        ends = ends.union(edges.select(F.col("b").alias("node"), F.col("a").alias("near")))
        least = ends.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
        linked = ends.where("near > node").join(least, "node").select(F.col("near").alias("a"), F.col("least").alias("b"))
    else:
        least = ends.groupBy("node").agg(F.min("near").alias("least"))
        linked = (
            ends.join(least, "node")
            .select(F.col("near").alias("a"), F.col("least").alias("b"))
            .union(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
        )
    return linked.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node but the roots.

    ``edges`` has the bigint columns ``a`` and ``b``. Nodes hook onto their smallest neighbours
    from above and below in turn until every node hangs on its root; that takes a number of passes
    that grows with the logarithm of the graph. No neighbourhood is gathered in one place.
    """
    current = materialize(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "edges"
    )
    state = None
    while True:
        mark = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == state or not mark[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = mark
        current = materialize(_hooked(_hooked(current, upward=True), upward=False), "edges")
