"""Finds benchmark passages in documents, also slightly edited ones.

By the q-gram lemma, a stretch of text within ``k`` edits of a passage of ``m`` characters shares
at least ``m - q + 1 - k * q`` q-grams with it, and these lie within ``k`` diagonals of each other.
So shared q-grams are counted in overlapping bands of diagonals, only bands that reach the bound
are kept, and a banded alignment verifies those. Case, spaces and punctuation are ignored.

Documents stream past the passages, which are broadcast in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from marquee.llm.characters import code_points, folded, in_groups

Q = 8
SHORT_Q = 4  # for short passages, which edits could leave without a longer q-gram
FILTER_BITS = 22
GROUP_CHARS = 1 << 20


def plain(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Letters and digits of a text in lower case, and where each stands in it."""
    chars = folded()[code_points(text)]
    at = np.flatnonzero(chars)
    return chars[at], at


def least_shared(length, edits, q: int):
    """How many q-grams a passage shares at least with a stretch of text within so many edits."""
    return length - q + 1 - edits * q


def qgrams(chars: np.ndarray, q: int) -> np.ndarray:
    """A 64-bit hash of the ``q`` characters, a power of two, from each position on."""
    if len(chars) < q:
        return np.empty(0, np.uint64)
    h, width = chars.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 1
    h ^= h >> np.uint64(29)
    while width < q:
        h = h[:-width] * np.uint64(0xBF58476D1CE4E5B9 + 2 * width) + h[width:]
        h ^= h >> np.uint64(31)
        width *= 2
    return h


class PassageIndex:
    """The q-grams of a block of passages, sorted, with the passage and position of each."""

    def __init__(self, ids: list, texts: list[str], edit_rate: float, q: int = Q):
        self.ids, self.q = ids, q
        self.chars = [plain(t)[0] for t in texts]
        self.lengths = np.array([len(c) for c in self.chars], np.int64)
        self.budgets = (self.lengths * edit_rate).astype(np.int64)
        self.least = np.maximum(1, least_shared(self.lengths, self.budgets, q))
        grams = [qgrams(c, q) for c in self.chars]
        hashes = np.concatenate(grams) if grams else np.empty(0, np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.passage = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.position = np.concatenate([np.arange(len(g)) for g in grams])[order] if grams else order
        self.known = np.zeros(1 << FILTER_BITS, bool)
        self.known[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def candidates(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(passage, first diagonal) of every band of ``chars`` that reaches its passage's bound.

        A band spans twice as many diagonals as edits allow plus two, and starts half a band after the last.
        """
        hashes = qgrams(chars, self.q)
        at = np.flatnonzero(self.known[hashes >> np.uint64(64 - FILTER_BITS)])
        low = np.searchsorted(self.hashes, hashes[at], "left")
        times = np.searchsorted(self.hashes, hashes[at], "right") - low
        entry = np.repeat(low - (np.cumsum(times) - times), times) + np.arange(times.sum())
        passage = self.passage[entry]
        diagonal = np.repeat(at, times) - self.position[entry] + self.lengths.max(initial=0)
        step = self.budgets[passage] + 1
        band = diagonal // step
        span = len(chars) + self.lengths.max(initial=0) + 2
        keys, counts = np.unique(np.concatenate([passage * span + band, passage * span + band - 1]), return_counts=True)
        passage, band = keys // span, keys % span
        kept = counts >= self.least[passage]
        passage = passage[kept]
        return passage, band[kept] * (self.budgets[passage] + 1) - self.lengths.max(initial=0)


def align(chars: np.ndarray, passages: list[np.ndarray], firsts: np.ndarray, widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least edits between each passage and a stretch of ``chars`` on its band, and where that ends.

    Passage ``i`` is aligned within diagonals ``firsts[i]`` to ``firsts[i] + widths[i]``
    (exclusive); all alignments advance together, one passage character at a time.
    """
    lengths = np.array([len(p) for p in passages])
    width, rows = int(widths.max()), int(lengths.max())
    table = np.zeros((len(passages), rows), np.uint32)
    for i, p in enumerate(passages):
        table[i, : len(p)] = p
    lane = np.arange(width)
    far = 1 << 20
    # cell (i, b) after r characters: the stretch ends before position firsts[i] + b + r
    column = firsts[:, None] + lane
    outside = lane[None, :] >= widths[:, None]
    cost = np.where(outside | (column < 0) | (column > len(chars)), far, 0)
    best, end = np.full(len(passages), far), np.zeros(len(passages), np.int64)
    padded = np.concatenate([chars, [0]])
    for r in range(rows):
        here = column + r
        text = padded[np.clip(here, 0, len(chars))]
        replaced = cost + (text != table[:, r : r + 1])
        skipped = np.concatenate([cost[:, 1:], np.full((len(cost), 1), far)], axis=1) + 1
        cost = np.minimum(replaced, skipped)
        cost[outside | (here + 1 < 0) | (here + 1 > len(chars))] = far
        cost = np.minimum.accumulate(cost - lane, axis=1) + lane  # extra characters of the text
        done = np.flatnonzero(lengths == r + 1)
        if len(done):
            where = cost[done].argmin(axis=1)
            best[done], end[done] = cost[done, where], firsts[done] + where + r + 1
    return best, end


def find_passages(text: str, index: PassageIndex) -> list[tuple[int, int, int, int]]:
    """(passage, start, end, edits) of the best match of each passage in a text; offsets in characters.

    ``start`` is exact for a match without edits and else off by no more than the edits.
    """
    chars, at = plain(text)
    passages, firsts = index.candidates(chars)
    found: dict[int, tuple[int, int, int, int]] = {}
    for part in np.array_split(np.arange(len(passages)), len(passages) // 512 + 1):
        if not len(part):
            continue
        which = passages[part]
        edits, ends = align(chars, [index.chars[p] for p in which], firsts[part], 2 * (index.budgets[which] + 1))
        for p, k, end in zip(which.tolist(), edits.tolist(), ends.tolist()):
            if k <= index.budgets[p] and (p not in found or k < found[p][3]) and end:
                start = max(0, end - int(index.lengths[p]))
                found[p] = (p, int(at[start]), int(at[end - 1]) + 1, k)
    return list(found.values())


def passage_indexes(passages: list[tuple[object, str]], edit_rate: float) -> list[PassageIndex]:
    """An index of the passages that must share a q-gram of length Q with a match, and one with shorter q-grams of the rest."""
    long, short = [], []
    for item_id, text in passages:
        length = len(plain(text)[0])
        if length >= Q:
            (long if least_shared(length, int(length * edit_rate), Q) > 0 else short).append((item_id, text))
    return [PassageIndex(*map(list, zip(*some)), edit_rate, q) for some, q in ((long, Q), (short, SHORT_Q)) if some]


def contaminated(
    documents: DataFrame,
    text: Column,
    passages: DataFrame,
    *,
    edit_rate: float = 0.1,
    block_chars: int = 20_000_000,
) -> DataFrame:
    """The rows of ``documents`` that hold a passage, one output row for each passage found.

    ``passages`` has ``item_id`` and ``text``. Added columns: ``item_id``, ``match_start``,
    ``match_end`` (characters of ``text``) and ``edits``; columns of ``documents`` with these names
    are replaced. A passage matches within ``edit_rate`` edits per letter or digit. NULL or empty
    texts match nothing, and neither do passages with fewer than Q letters and digits. Repeated
    documents and passages are each reported.
    """
    added = ["item_id", "match_start", "match_end", "edits"]
    kept = [c for c in documents.columns if c not in added]
    source = documents.select(*[F.col(f"`{c}`") for c in kept], text.alias("__text"))
    schema = source.select(*[F.col(f"`{c}`") for c in kept]).schema
    schema = schema.add("item_id", passages.schema["item_id"].dataType)
    for name in added[1:]:
        schema = schema.add(name, "long")
    usable = passages.where("text is not null").select("item_id", "text")
    size = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // block_chars + 1
    spark = documents.sparkSession
    out = None
    for b in range(blocks):
        rows = usable.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)) == b).collect()  # about block_chars
        shared = spark.sparkContext.broadcast(passage_indexes([(r["item_id"], r["text"]) for r in rows], edit_rate))

        def scan(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                hits = []
                texts = batch.pop("__text").fillna("").tolist()
                for group in in_groups(texts, GROUP_CHARS):
                    for index in shared.value:
                        for i in likely([texts[k] for k in group], index):
                            hits += [(group[i], index.ids[p], a, z, k) for p, a, z, k in find_passages(texts[group[i]], index)]
                if hits:
                    rows = batch.iloc[[h[0] for h in hits]].reset_index(drop=True)
                    for n, name in enumerate(added, 1):
                        rows[name] = [h[n] for h in hits]
                    yield rows

        part = source.mapInPandas(scan, schema)
        out = part if out is None else out.unionByName(part)
    return out


def likely(texts: list[str], index: PassageIndex) -> np.ndarray:
    """Which of the texts have a band that reaches a bound; all are searched together."""
    if not len(index.ids):
        return np.empty(0, np.int64)
    parts = [plain(t)[0] for t in texts]
    between = np.zeros(1, np.uint32)  # no passage has this character
    chars = np.concatenate([a for p in parts for a in (p, between)])
    ends = np.cumsum([len(p) + 1 for p in parts])
    passages, firsts = index.candidates(chars)
    first = np.searchsorted(ends, np.maximum(firsts, 0), "right")
    last = np.searchsorted(ends, firsts + 2 * index.budgets[passages] + 2 + index.lengths[passages], "right")
    spans = [np.arange(a, min(b + 1, len(texts))) for a, b in zip(first, last)]
    return np.unique(np.concatenate(spans)) if spans else np.empty(0, np.int64)
