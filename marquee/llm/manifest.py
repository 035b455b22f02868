"""A hash-tree manifest of a dataset, with proofs that tell whether a copy of a row is unchanged.

Rows are the leaves of one tree per source, in the order of their ids, and the roots of these trees
are the leaves of the tree of all sources. Up to 16 neighbouring nodes are hashed into the next one.

Trees are built by many tasks. Each takes an aligned run of leaves and appends the digests of its
subtree to a log in the order in which nodes are completed: a node follows the last of its children.
Where a node lies in such a log follows from the sizes of the subtrees before it, so the siblings that
prove a leaf are read from the log directly, without links or searches. The roots of the runs are the
leaves of the next tier of runs, until one node is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from marquee.session import materialize

FANOUT = 16
RUN_LEVELS = 2
RUN = FANOUT**RUN_LEVELS  # leaves of a run
DIGEST = 64  # characters of a digest


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns in lowercase hex; each counts as its length in bytes, ``:`` and its text, or as ``-`` if NULL."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def log_position(level: int, index: np.ndarray, leaves: int, height: int) -> np.ndarray:
    """Where node ``index`` of a level lies in the log of a tree with so many leaves and levels above them."""
    covered = np.minimum((index + 1) * FANOUT**level, leaves)  # leaves up to the node's last one
    complete = sum(-(-covered // FANOUT**j) for j in range(level + 1))
    return complete + sum((covered - 1) // FANOUT**j for j in range(level + 1, height + 1)) - 1


def run_height(total: int) -> int:
    """Levels above the leaves in each run of a tree with ``total`` leaves."""
    return next((h for h in range(RUN_LEVELS) if FANOUT**h >= total), RUN_LEVELS)


def subtree_log(leaves: list[str], height: int) -> list[str]:
    """The digests of a subtree in the order of their completion."""
    log = np.empty(sum(-(-len(leaves) // FANOUT**j) for j in range(height + 1)), object)
    nodes = leaves
    for level in range(height + 1):
        log[log_position(level, np.arange(len(nodes)), len(leaves), height)] = nodes
        nodes = [digest("".join(nodes[i : i + FANOUT])) for i in range(0, len(nodes), FANOUT)]
    return log.tolist()


class Siblings:
    """Finds the siblings of leaves in the log of their subtree."""

    def __init__(self, log: str, leaves: int, height: int):
        self.levels = []
        for level in range(height):
            at = log_position(level, np.arange(-(-leaves // FANOUT**level)), leaves, height) * DIGEST
            self.levels.append("".join([log[i : i + DIGEST] for i in at.tolist()]))

    def path(self, leaf: int) -> list[str]:
        """Level by level, the siblings before and those after the leaf or its ancestor."""
        path = []
        for nodes in self.levels:
            own, first = leaf * DIGEST, leaf // FANOUT * FANOUT * DIGEST
            path += [nodes[first:own], nodes[own + DIGEST : first + FANOUT * DIGEST]]
            leaf //= FANOUT
        return path


def folded(leaf: str, path: list[str]) -> str:
    """The root that a leaf and the siblings on its path lead to."""
    for before, after in zip(path[::2], path[1::2]):
        leaf = digest(before + leaf + after)
    return leaf


# --- Spark jobs ------------------------------------------------------------------------------


def placed(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """``rows`` with ``tree_id``, ascending like ``tree``, their ``position`` in it from 0 and its ``total`` of rows."""
    sorted_rows = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    numbered = materialize(
        sorted_rows.withColumns({"part": F.spark_partition_id(), "number": F.monotonically_increasing_id()}), "ordered-leaves"
    )
    # a part holds neighbouring rows, so one row for each part and tree tells all positions
    pieces = numbered.groupBy("part", tree).agg(F.count("*").alias("n"), F.min("number").alias("first"))
    whole = Window.partitionBy(tree)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(
        F.col("part").alias("__part"),
        F.col(tree).alias("__tree"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(whole).alias("total"),
        F.min("first").over(whole).alias("tree_id"),
    )
    joined = numbered.join(pieces, (F.col("part") == F.col("__part")) & F.col(tree).eqNullSafe(F.col("__tree")))
    return joined.withColumn("position", F.col("number") + F.col("shift")).drop("__part", "__tree", "part", "number", "shift")


def run_of(position: Column) -> Column:
    return F.floor(position / RUN).alias("run")


def tree_logs(leaves: DataFrame) -> list[DataFrame]:
    """The logs of all trees, one table per tier of runs; ``root`` is the digest that a run leads to.

    ``leaves`` has ``tree_id``, ``position``, ``total`` and ``digest``.
    """

    def append(key: tuple, run: pd.DataFrame) -> pd.DataFrame:
        total = int(run["total"].iloc[0])
        log = subtree_log(run.sort_values("position")["digest"].to_list(), run_height(total))
        return pd.DataFrame([(*key, total, len(run), "".join(log), log[-1])], columns=["tree_id", "run", "total", "leaves", "log", "root"])

    tiers = []
    while True:
        runs = leaves.select("tree_id", run_of(F.col("position")), "position", "total", "digest").groupBy("tree_id", "run")
        tiers.append(materialize(runs.applyInPandas(append, "tree_id long, run long, total long, leaves int, log string, root string"), "manifest-log"))
        unfinished = tiers[-1].where(F.col("total") > RUN)
        if unfinished.isEmpty():
            return tiers
        leaves = unfinished.select(
            "tree_id", F.col("run").alias("position"), F.ceil(F.col("total") / RUN).alias("total"), F.col("root").alias("digest")
        )


def tree_roots(tiers: list[DataFrame]) -> DataFrame:
    """``tree_id`` and ``digest`` of the root of every tree."""
    ended = [log.where(F.col("total") <= RUN).select("tree_id", F.col("root").alias("digest")) for log in tiers]
    roots = ended[0]
    for more in ended[1:]:
        roots = roots.union(more)
    return roots


def with_paths(tiers: list[DataFrame], above: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lowest tier with the ``path`` from each run up to the root of all, and the path of each leaf (``run``).

    ``above`` has ``tree_id`` and the ``path`` of the root of each tree.
    """

    def below(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for run in batch.itertuples():
                siblings = Siblings(run.log, run.leaves, run_height(run.total))
                paths = [siblings.path(i) + list(run.path) for i in range(run.leaves)]
                yield pd.DataFrame({"tree_id": run.tree_id, "run": run.run * RUN + np.arange(run.leaves), "path": paths})

    paths = None
    for log in reversed(tiers):
        known = log.where(F.col("total") <= RUN).join(above, "tree_id")
        if paths is not None:
            known = known.unionByName(log.where(F.col("total") > RUN).join(paths, ["tree_id", "run"]))
        paths = known.mapInPandas(below, "tree_id long, run long, path array<string>")
    return known, paths


def audited(rows: DataFrame, source: str, row_id: str, recorded: Column, received: Column) -> DataFrame:
    """Builds the manifest of all rows as ``recorded`` and checks each row as ``received`` against it.

    ``recorded`` and ``received`` are digests of a row (see ``row_digest``). Trees follow ``source``,
    NULL first and then by its bytes; leaves follow ``row_id``, a whole number, NULL first and rows that
    repeat an id by their digests. Returns per row its ``row_id``, ``leaf``, the ``subroot`` of its
    source and the ``root`` of all; ``proof_sha256``, the digest of all siblings on its path;
    ``folded_root``, to which the received row and these siblings lead; and ``verified``, whether that
    is the root. An empty table gives an empty result.
    """
    # ids pass through pandas as text, as whole numbers would lose digits beside a NULL
    leaves = rows.select(
        F.col(source).alias("source"), F.col(row_id).cast("long").alias("id"), recorded.alias("digest"), received.alias("received")
    )
    leaves = materialize(placed(leaves, "source", "id", "digest", "received").withColumn("id", F.col("id").cast("string")), "leaves")
    tiers = tree_logs(leaves)
    subroots = tree_roots(tiers).select(F.lit(0).alias("all"), F.col("tree_id").alias("source_id"), "digest")
    subroots = materialize(placed(subroots, "all", "source_id"), "subroots")
    top_tiers = tree_logs(subroots)
    root = tree_roots(top_tiers)
    _, top_paths = with_paths(top_tiers, root.select("tree_id", F.array().cast("array<string>").alias("path")))

    tops = subroots.select(F.col("source_id").alias("tree_id"), F.col("position").alias("run"), F.col("digest").alias("subroot"))
    tops = materialize(tops.join(top_paths.drop("tree_id"), "run").drop("run"), "subroot-paths")
    runs, _ = with_paths(tiers, tops.drop("subroot"))
    runs = runs.join(tops.drop("path"), "tree_id")

    def check(copies: pd.DataFrame, runs: pd.DataFrame) -> pd.DataFrame:
        run = runs.iloc[0]
        siblings, above = Siblings(run["log"], run["leaves"], run_height(run["total"])), list(run["path"])
        paths = [siblings.path(place) + above for place in (copies["position"] % RUN).tolist()]
        return pd.DataFrame(
            {
                "id": copies["id"],
                "leaf": copies["digest"],
                "subroot": run["subroot"],
                "proof_sha256": [digest("".join(path)) for path in paths],
                "folded_root": [folded(copy, path) for copy, path in zip(copies["received"], paths)],
            }
        )

    in_runs = leaves.select("tree_id", run_of(F.col("position")), "position", "id", "digest", "received").groupBy("tree_id", "run")
    checked = in_runs.cogroup(runs.groupBy("tree_id", "run")).applyInPandas(
        check, "id string, leaf string, subroot string, proof_sha256 string, folded_root string"
    )
    of_all = root.first()
    return checked.select(
        F.col("id").cast("long").alias(row_id),
        "leaf",
        "subroot",
        F.lit(of_all["digest"] if of_all else None).cast("string").alias("root"),
        "proof_sha256",
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
