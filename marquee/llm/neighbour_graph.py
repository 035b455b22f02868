"""Approximate nearest neighbours by inner product over robust-pruned graphs.

Vectors are dealt to shards, and each shard gets a directed graph of its own. Greedy searches of the
graph built so far propose neighbours for a vector; of these, it keeps the nearest one, drops all that
are much nearer to that one than to the vector itself, and goes on with the rest. The edges that stay
lead in many directions, so a beam search from one start reaches any region in few steps. Queries
search every shard, and their results are merged.

An added component gives all vectors of a shard the same length, which turns the largest inner
product into the smallest distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from marquee.llm.vector_blocks import is_finite, met, packed, unpacked
from marquee.session import materialize

DEGREE = 32
BUILDING_BEAM = 32
RELAXATION = 1.2  # how much nearer to a kept neighbour a vector must be to be dropped for it
AT_ONCE = 512  # vectors that search together


class NeighbourGraph:
    """A navigable graph over the rows of ``vectors``, which are distinct; built unless ``edges`` are given."""

    def __init__(self, vectors: np.ndarray, edges: np.ndarray | None = None):
        lengths = np.einsum("ij,ij->i", vectors, vectors)
        self.square = max(float(lengths.max(initial=0)), 1e-30)  # squared length of every point
        added = np.sqrt(np.maximum(self.square - lengths, 0))
        self.n = len(vectors)
        # the last point stands for no neighbour
        self.points = np.vstack([np.column_stack([vectors, added]), np.zeros(vectors.shape[1] + 1)]).astype(np.float32)
        self.start = int(np.argmax(self.points[:-1] @ self.points[:-1].mean(axis=0)))
        self.edges = edges
        if edges is None:
            self.edges = np.full((self.n + 1, DEGREE), self.n, np.int32)
            self._build()

    def _build(self) -> None:
        rest = np.random.default_rng(0).permutation(np.delete(np.arange(self.n), self.start))
        at = 0
        while at < len(rest):
            some = rest[at : at + min(AT_ONCE, at + 1)]  # as many as there are in the graph
            self._link(some)
            at += len(some)
        for at in range(0, len(rest), AT_ONCE):  # again, now that each can find all others
            self._link(rest[at : at + AT_ONCE])

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Points and inner products of the ``beam`` best found for each query, best first; point ``n`` fills gaps."""
        rows = np.arange(len(queries))
        found = np.full((len(queries), beam), self.n, np.int32)
        scores = np.full((len(queries), beam), -np.inf, np.float32)
        done = np.ones((len(queries), beam), bool)
        seen = np.zeros((len(queries), self.n + 1), bool)
        seen[:, [self.start, self.n]] = True
        found[:, 0], scores[:, 0], done[:, 0] = self.start, queries @ self.points[self.start], False
        while len(rows):
            nearest = np.argmin(done[rows], axis=1)  # the beam is in order
            open_ = ~done[rows, nearest]
            rows, nearest = rows[open_], nearest[open_]
            done[rows, nearest] = True
            near = self.edges[found[rows, nearest]]
            fresh = ~seen[rows[:, None], near]
            seen[rows[:, None], near] = True
            near_scores = np.einsum("qrd,qd->qr", self.points[near], queries[rows])
            near_scores[~fresh] = -np.inf
            some = near_scores.max(axis=1, initial=-np.inf) > scores[rows, -1]
            at, near, near_scores = rows[some], near[some], near_scores[some]
            all_scores = np.concatenate([scores[at], near_scores], axis=1)
            order = np.argsort(-all_scores, axis=1, kind="stable")[:, :beam]
            scores[at] = np.take_along_axis(all_scores, order, 1)
            found[at] = np.take_along_axis(np.concatenate([found[at], near], axis=1), order, 1)
            done[at] = np.take_along_axis(np.concatenate([done[at], near_scores == -np.inf], axis=1), order, 1)
        return np.where(scores > -np.inf, found, self.n), scores

    def _pruned(self, of: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Up to DEGREE diverse neighbours of each point among its candidates."""
        points = self.points[candidates]
        gaps = self.square - np.einsum("qrd,qd->qr", points, self.points[of])  # half the squared distances
        between = (self.square - np.matmul(points, points.transpose(0, 2, 1))) * RELAXATION**2
        gaps[(candidates == self.n) | (candidates == of[:, None])] = np.inf
        kept = np.full((len(of), DEGREE), self.n, np.int32)
        rows = np.arange(len(of))
        for place in range(DEGREE):
            best = np.argmin(gaps, axis=1)
            some = np.isfinite(gaps[rows, best])
            if not some.any():
                break
            kept[some, place] = candidates[rows, best][some]
            gaps[between[rows, best] <= gaps] = np.inf
            gaps[rows, best] = np.inf
        return kept

    def _link(self, some: np.ndarray) -> None:
        """Give points new neighbours, and these an edge back."""
        found, _ = self.search(self.points[some], BUILDING_BEAM)
        self.edges[some] = self._pruned(some, np.concatenate([found, self.edges[some]], axis=1))
        back = np.stack([self.edges[some].ravel(), np.repeat(some, DEGREE)])
        back = back[:, back[0] < self.n]
        nearness = np.einsum("ij,ij->i", self.points[back[0]], self.points[back[1]])
        back = back[:, np.lexsort((-nearness, back[0]))]
        to, first, times = np.unique(back[0], return_index=True, return_counts=True)
        place = np.arange(back.shape[1]) - np.repeat(first, times)
        near = place < DEGREE  # further ones would hardly be kept
        added = np.full((len(to), DEGREE), self.n, np.int32)
        added[np.repeat(np.arange(len(to)), times)[near], place[near]] = back[1, near]
        added[(added[:, :, None] == self.edges[to][:, None, :]).any(axis=2)] = self.n
        self.edges[to] = self._pruned(to, np.concatenate([self.edges[to], added], axis=1))


def distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows, and the positions of the rows equal to each: all of them in order, and where each one's begin."""
    rows, of = np.unique(matrix, axis=0, return_inverse=True)
    return rows, np.argsort(of, kind="stable"), np.searchsorted(np.sort(of), np.arange(len(rows) + 1))


def neighbour_graphs(vectors: DataFrame, rows: int, shard_rows: int) -> DataFrame:
    """A row per shard with its vectors and the edges of its graph."""
    blocks = packed(vectors, ["vec_id", "member"], rows, shard_rows)

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            edges = [NeighbourGraph(distinct_rows(unpacked(row)[0])[0]).edges.tobytes() for row in batch.itertuples()]
            yield batch.assign(edges=edges)

    return materialize(blocks.mapInPandas(linked, "width int, vec_id binary, member binary, vector binary, edges binary"), "neighbour-graphs")


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 20, *, beam: int = 128, shard_rows: int = 1 << 12, query_rows: int = 1 << 11
) -> DataFrame:
    """For each row of ``vectors`` where ``is_query`` holds, about the ``k`` other rows with the largest inner product.

    ``vectors`` has ``vec_id`` and ``vector``, an array of numbers. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``, the exact inner product in double precision; ties go to the
    smaller ``vec_id``. A wider ``beam`` finds more of the true neighbours and takes longer. A row
    never finds itself, but finds rows that repeat it. Vectors are compared only with those of the
    same width. Rows with a NULL id take no part, nor do vectors that are NULL, empty, all zero or
    hold a NULL or a value that is not finite. A query with fewer than ``k`` others returns them all,
    as long as ``beam`` is not below ``k``.
    """
    table = materialize(
        vectors.where(F.col("vec_id").isNotNull() & is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0)).select(
            F.col("vec_id").cast("long").alias("vec_id"),
            F.col("vector").cast("array<double>").alias("vector"),
            F.coalesce(is_query, F.lit(False)).alias("asks"),
            F.monotonically_increasing_id().alias("member"),
        ),
        "vectors",
    )
    rows, asking = table.count(), table.where("asks").count()
    graphs = neighbour_graphs(table, rows, shard_rows)
    queries = packed(table.where("asks"), ["vec_id", "member"], asking, query_rows)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, members, matrix = unpacked(row, "vec_id", "member")
                query_ids, query_members = (np.frombuffer(x, np.int64) for x in (row.query_vec_id, row.query_member))
                questions = np.frombuffer(row.query_vector).reshape(-1, row.width)
                distinct, equal, begins = distinct_rows(matrix)
                graph = NeighbourGraph(distinct, np.frombuffer(row.edges, np.int32).reshape(-1, DEGREE))
                out = []
                for at in range(0, len(questions), AT_ONCE):
                    part = slice(at, at + AT_ONCE)
                    found, _ = graph.search(np.pad(questions[part], ((0, 0), (0, 1))).astype(np.float32), beam)
                    for query_id, member, query, nodes in zip(query_ids[part], query_members[part], questions[part], found):
                        nodes = nodes[nodes < graph.n]
                        # of equal rows only the first can be among the best, and one may be the query itself
                        times = np.minimum(np.diff(begins)[nodes], k + 1)
                        starts = np.repeat(begins[nodes] - (np.cumsum(times) - times), times)
                        places = equal[starts + np.arange(times.sum())]
                        scores = np.repeat(distinct[nodes] @ query, times)
                        others = members[places] != member
                        places, scores = places[others], scores[others]
                        best = np.lexsort((ids[places], -scores))[:k]
                        out.append(pd.DataFrame({"member": member, "query_id": query_id, "vec_id": ids[places[best]], "score": scores[best]}))
                yield pd.concat(out)

    pairs = met(graphs, queries, -(-rows // shard_rows) or 1, -(-asking // (8 * query_rows)) or 1)
    found = pairs.mapInPandas(search, "member long, query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("member").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
