"""Exact top-k search by inner product over an impact-ordered index.

Vectors are kept in blocks. The postings of a block, its components with their dimension, are
quantised and put into segments by impact, their absolute size. Queries take the segments by
descending impact and add them to the scores of all vectors. After each segment, the length of
what is left of every vector bounds how far its score can still move; a query stops only when
that proves that few vectors can be among its best. These are scored again exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from marquee.session import materialize

QUANTA = 64  # steps between zero and the largest component of a block
IMPACTS = (1 / 4, 1 / 8, 0.0)  # least impact of each segment, relative to the largest component
QUERIES_AT_ONCE = 128
BLOCK = "width int, members binary, ids binary, vectors binary"


class ImpactIndex:
    """The postings of one block by descending impact.

    Every vector has a posting in every dimension, so a segment is stored as a matrix that is zero
    where a component belongs to another segment.
    """

    def __init__(self, vectors: np.ndarray):
        largest = np.abs(vectors).max(initial=1)
        quantised = np.rint(vectors * (QUANTA / largest)) * (largest / QUANTA)
        self.segments, self.left = [], []
        taken = np.zeros(vectors.shape, bool)
        for least in IMPACTS:
            segment = (np.abs(quantised) >= least * largest) & ~taken
            taken |= segment
            self.segments.append(np.where(segment, quantised, 0).T.copy())
            self.left.append(np.linalg.norm(vectors - np.where(taken, quantised, 0), axis=1) * (1 + 1e-9) + 1e-9)

    def possible(self, queries: np.ndarray, k: int, own: np.ndarray) -> list[np.ndarray]:
        """For each query, the positions that may be among its ``k`` best, ties included.

        ``own`` is true where a position must not be found by a query.
        """
        n = own.shape[1]
        found = [np.empty(0, np.int64)] * len(queries)
        asking = np.arange(len(queries))
        scores = np.where(own, -np.inf, 0.0)
        norms = np.linalg.norm(queries, axis=1)
        for segment, left in zip(self.segments, self.left):
            scores = scores + queries[asking] @ segment
            slack = norms[asking, None] * left
            known = np.partition(scores - slack, n - k, axis=1)[:, n - k] if n > k else np.full(len(asking), -np.inf)
            is_open = (scores + slack >= known[:, None]) & (scores > -np.inf)
            proven = is_open.sum(axis=1) <= 8 * k
            if segment is self.segments[-1]:
                proven[:] = True
            for i in np.flatnonzero(proven):
                found[asking[i]] = np.flatnonzero(is_open[i])
            asking, scores = asking[~proven], scores[~proven]
            if not len(asking):
                break
        return found


def packed_blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Vectors of equal width in blocks of up to ``rows``."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, list] = {}

        def block(width: int) -> pd.DataFrame:
            members, ids, vectors = zip(*held.pop(width))
            parts = [np.array(x, np.int64).tobytes() for x in (members, ids)] + [np.stack(vectors).astype(np.int64).tobytes()]
            return pd.DataFrame([(width, *parts)], columns=["width", "members", "ids", "vectors"])

        for batch in batches:
            for row in batch.itertuples():
                held.setdefault(len(row.vector), []).append((row.member, row.vec_id, row.vector))
                if len(held[len(row.vector)]) == rows:
                    yield block(len(row.vector))
        for width in list(held):
            yield block(width)

    return vectors.mapInPandas(pack, BLOCK)


def unpacked(width: int, members: bytes, ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.frombuffer(members, np.int64), np.frombuffer(ids, np.int64), np.frombuffer(vectors, np.int64).reshape(-1, width)


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 5, *, block_rows: int = 1 << 14, query_rows: int = 1 << 12
) -> DataFrame:
    """For each row of ``vectors`` where ``is_query`` holds, the ``k`` other rows with the highest inner product.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; products must stay below
    2**53. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller ``vec_id``. A row never finds itself, but finds repeated rows. Vectors are compared
    only with those of the same width. NULL ids or vectors, and empty ones, take no part; a query
    with fewer than ``k`` others returns them all.
    """
    table = materialize(
        vectors.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0)).select(
            F.col("vec_id").cast("long").alias("vec_id"),
            "vector",
            F.coalesce(is_query, F.lit(False)).alias("asks"),
            F.monotonically_increasing_id().alias("member"),
        ),
        "vectors",
    )
    blocks = packed_blocks(table, block_rows)
    # every group of blocks meets every block of queries; groups follow from the number of rows
    groups = table.count() // (4 * block_rows) + 1
    grouped = blocks.withColumn("group", F.pmod(F.xxhash64("members"), F.lit(groups)))
    queries = packed_blocks(table.where("asks").repartition(max(1, groups // 16)), query_rows).select(
        F.col("width").alias("query_width"),
        *[F.col(c).alias(f"query_{c}") for c in ("members", "ids", "vectors")],
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group"),
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        indexed: tuple[bytes, ImpactIndex] | None = None
        for batch in batches:
            for row in batch.itertuples():
                members, ids, matrix = unpacked(row.width, row.members, row.ids, row.vectors)
                asking, query_ids, questions = unpacked(row.width, row.query_members, row.query_ids, row.query_vectors)
                if indexed is None or indexed[0] != row.members:
                    indexed = row.members, ImpactIndex(matrix.astype(np.float64))
                out = []
                for a in range(0, len(asking), QUERIES_AT_ONCE):
                    part = slice(a, a + QUERIES_AT_ONCE)
                    own = members[None, :] == asking[part, None]
                    possible = indexed[1].possible(questions[part].astype(np.float64), k, own)
                    for member, query_id, query, at in zip(asking[part], query_ids[part], questions[part], possible):
                        scores = matrix[at] @ query
                        best = np.lexsort((ids[at], -scores))[:k]
                        out += [(member, query_id, i, s) for i, s in zip(ids[at[best]], scores[best])]
                yield pd.DataFrame(out, columns=["member", "query_id", "vec_id", "score"])

    pairs = grouped.join(queries, (grouped["group"] == queries["group"]) & (F.col("width") == F.col("query_width")))
    found = pairs.drop("group").mapInPandas(search, "member long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("member").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
