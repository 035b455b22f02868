"""Hard negatives for contrastive training, mined from labelled vectors.

Each anchor is paired with its nearest rows of the same label, its positives. Each positive asks for
the nearest rows of other labels whose score lies in a window below its own. The windows of one
anchor overlap, so their upper limits split the scores into disjoint slots. One pass over all rows
keeps the best few of each slot, first in every task and then overall. The best rows below a limit
are among those of the slots below it, so these few answer all windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from marquee.llm.vector_blocks import is_finite, met, packed, unpacked
from marquee.session import materialize

AT_ONCE = 64  # anchors that are compared with a block together
NONE = np.iinfo(np.int64).min


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of up to ``k`` highest allowed whole scores of each row; ties go to the first columns."""
    n = scores.shape[1]
    keys = np.where(allowed, scores.astype(np.int64) * n - np.arange(n), NONE)
    top = np.argpartition(keys, n - k, axis=1)[:, n - k :] if n > k else np.broadcast_to(np.arange(n), scores.shape)
    row, place = np.nonzero(np.take_along_axis(keys, top, 1) != NONE)
    return row, top[row, place]


def slots(scores: np.ndarray, same_label: np.ndarray, limits: np.ndarray) -> Iterator[np.ndarray]:
    """Which scores fall between each two neighbouring ``limits``, in percent of a score, and have another label.

    Without limits there is one slot, for all of the same label.
    """
    if not limits.shape[1]:
        yield same_label
    percent = 100 * scores
    for j in range(limits.shape[1] - 1):
        yield ~same_label & (percent <= limits[:, j, None]) & (percent > limits[:, j + 1, None])


def best_of_slots(blocks: DataFrame, anchors: DataFrame, groups: tuple[int, int], k: int) -> DataFrame:
    """The ``k`` best rows of each slot of each anchor: its ``member``, ``slot``, ``vec_id``, ``score`` and ``place`` from 1."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, members, labels, matrix = unpacked(row, "vec_id", "member", "label")
                own, own_labels = (np.frombuffer(x, np.int64) for x in (row.query_member, row.query_label))
                limits = np.frombuffer(row.query_limits, np.int64).reshape(len(own), -1)
                vectors = np.frombuffer(row.query_vector).reshape(-1, row.query_width)
                for at in range(0, len(own), AT_ONCE):
                    part = slice(at, at + AT_ONCE)
                    scores = vectors[part] @ matrix.T
                    others = own[part, None] != members
                    for slot, inside in enumerate(slots(scores, own_labels[part, None] == labels, limits[part])):
                        a, b = best(scores, inside & others, k)
                        found = {"member": own[part][a], "slot": slot, "vec_id": ids[b], "score": scores[a, b].astype(np.int64)}
                        yield pd.DataFrame(found)

    found = met(blocks, anchors, *groups).mapInPandas(scan, "member long, slot int, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("member", "slot").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("place", place).where(F.col("place") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    block_rows: int = 1 << 13,
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels in the positive's window.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``, an array of whole numbers; inner products
    must stay below 2**49. Positives are the ``positives`` other rows with the anchor's label and the
    highest inner product. A negative's product is from ``least_percent`` to ``most_percent`` of the
    positive's; a window below a negative product is empty. Ties go to the smaller ``vec_id``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Positives without a negative give no row. Repeated rows count each on their
    own. Rows with a NULL id or label and NULL or empty vectors take no part; vectors are compared
    only with those of the same width.
    """
    table = materialize(
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("vector"))).select(
            F.col("vec_id").cast("long").alias("vec_id"),
            F.col("label").cast("long").alias("label"),
            "vector",
            F.coalesce(is_anchor, F.lit(False)).alias("asks"),
            F.monotonically_increasing_id().alias("member"),
        ),
        "labelled-vectors",
    )
    rows, asking = table.count(), table.where("asks").count()
    columns = ["vec_id", "member", "label"]
    blocks = materialize(packed(table, columns, rows, block_rows), "vector-blocks")
    anchors = table.where("asks").drop("asks")
    groups = -(-rows // block_rows) or 1, -(-asking // (4 * block_rows)) or 1

    def packed_anchors(limits: DataFrame) -> DataFrame:
        return packed(limits, [*columns, "limits"], asking, block_rows)

    unlimited = anchors.withColumn("limits", F.array().cast("array<long>"))
    found = materialize(best_of_slots(blocks, packed_anchors(unlimited), groups, positives).drop("slot"), "positives")
    wanted = found.select(
        "member",
        "place",
        F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score"),
        (F.col("score") * most_percent).alias("upper"),
        (F.col("score") * least_percent).alias("lower"),
    ).where("lower <= upper")

    # upper limits in descending order, then a value below all windows as often as there is room
    cuts = wanted.groupBy("member").agg(F.sort_array(F.collect_list("upper"), asc=False).alias("uppers"), F.min("lower").alias("lowest"))
    floor = F.array_repeat(F.col("lowest") - 1, positives + 1)
    cuts = cuts.select("member", F.slice(F.concat("uppers", floor), 1, positives + 1).alias("limits"))
    slotted = best_of_slots(blocks, packed_anchors(anchors.join(cuts, "member")), groups, negatives).drop("place")

    first_slot = F.array_position("limits", F.col("upper")) - 1
    windows = wanted.join(cuts, "member").select("member", "place", "positive_id", "positive_score", "lower", first_slot.alias("first_slot"))
    rank = F.row_number().over(Window.partitionBy("member", "place").orderBy(F.desc("negative_score"), "negative_id"))
    return (
        slotted.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
        .join(windows, "member")
        .where((F.col("slot") >= F.col("first_slot")) & (100 * F.col("negative_score") >= F.col("lower")))
        .withColumn("rank", rank)
        .where(F.col("rank") <= negatives)
        .join(anchors.select("member", F.col("vec_id").alias("anchor_id")), "member")
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
