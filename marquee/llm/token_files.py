"""Token-id files compressed by a grammar, with random access.

Documents are tokenized in ascending id order and their ids concatenated into blocks. Each block
is compressed on its own by Re-Pair: the most frequent pairs of neighbouring ids are replaced by
new symbols, again and again, until no pair is frequent enough to pay for its rule. A block keeps
its rules, the number of ids each new symbol stands for, and the shortened sequence, so any span
of ids is decoded by expanding only the symbols that cover it.

The files are an ordinary Parquet table with one row per block, so Spark's commit protocol covers
lost executors and speculative tasks.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from marquee.llm.bpe import byte_characters, merger
from marquee.llm.pieces import PieceTable

END_OF_DOCUMENT = 0
BLOCK_SCHEMA = (
    "part int, part_start long, n_tokens long, doc_ids array<long>, ends array<long>, "
    "first_symbol int, rules binary, lengths binary, sequence binary"
)
KNOWN_PIECES = 1_000_000  # in a worker's lookup tables
PAIR_BUCKETS = 18  # bits of the hashed pair counts that pick candidates


# --- grammar ---------------------------------------------------------------------------------


def frequent_pairs(sequence: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs to replace in one pass: (packed pairs, sorted; packed pairs where they may be; these positions).

    Takes all pairs at least a quarter as frequent as the most frequent one, ``least`` times or more.
    """
    bucket = (sequence[:-1] * np.int32(40503) + sequence[1:]) & ((1 << PAIR_BUCKETS) - 1)
    counts = np.bincount(bucket, minlength=1 << PAIR_BUCKETS)
    level = max(least, counts.max() // 4)
    while True:
        # a bucket counts at least as often as any pair in it, so no pair at this level is missed
        at = np.flatnonzero((counts >= level)[bucket])
        pairs = (sequence[at].astype(np.int64) << 32) | sequence[at + 1]
        found, times = np.unique(pairs, return_counts=True)
        best = times.max(initial=0)
        if best >= level or level == least:
            return found[times >= max(least, best // 4)], pairs, at
        level = max(least, level // 4)


def compress(ids: np.ndarray, first_symbol: int, least: int = 64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: (rules as rows of two symbols, ids each rule stands for, shortened sequence).

    Rule ``i`` defines symbol ``first_symbol + i``, which must be above every id.
    """
    sequence = ids.astype(np.int32)
    rules: list[np.ndarray] = []
    made = 0
    while len(sequence) > 1:
        chosen, pairs, at = frequent_pairs(sequence, least)
        if not len(chosen):
            break
        rank = np.searchsorted(chosen, pairs)
        rank[rank == len(chosen)] = 0
        match = chosen[rank] == pairs
        at, rank = at[match], rank[match]
        # of matches that overlap, keep every other one from the left
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, np.arange(len(at)), 0))
        keep = (np.arange(len(at)) - run) % 2 == 0
        at, rank = at[keep], rank[keep]
        sequence[at] = first_symbol + made + rank
        left = np.ones(len(sequence), dtype=bool)
        left[at + 1] = False
        sequence = sequence[left]
        rules.append(np.stack([chosen >> 32, chosen & 0xFFFFFFFF], axis=1).astype(np.int32))
        made += len(chosen)
    table = np.concatenate(rules) if rules else np.empty((0, 2), np.int32)
    lengths = np.ones(len(table), dtype=np.int64)
    for i, (a, b) in enumerate(table.tolist()):
        lengths[i] = sum(lengths[s - first_symbol] if s >= first_symbol else 1 for s in (a, b))
    return table, lengths, sequence


def expand(rules: np.ndarray, lengths: np.ndarray, sequence: np.ndarray, first_symbol: int) -> np.ndarray:
    """The ids that ``sequence`` stands for."""
    starts = np.concatenate([[0], np.cumsum(lengths)])
    full = np.empty(starts[-1], dtype=np.int32)  # expansions of all rules, one after another
    for i, pair in enumerate(rules.tolist()):
        at = starts[i]
        for symbol in pair:
            if symbol < first_symbol:
                full[at] = symbol
                at += 1
            else:
                inner = symbol - first_symbol
                full[at : at + lengths[inner]] = full[starts[inner] : starts[inner + 1]]
                at += lengths[inner]
    is_rule = sequence >= first_symbol
    rule = np.where(is_rule, sequence - first_symbol, 0)
    times = np.where(is_rule, lengths[rule] if len(lengths) else 1, 1)
    ends = np.cumsum(times)
    out = np.repeat(sequence, times)
    inside = np.repeat(is_rule, times)
    if inside.any():
        offset = np.arange(len(out)) - np.repeat(ends - times, times)
        out[inside] = full[(np.repeat(starts[rule], times) + offset)[inside]]
    return out


def read_span(block, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` (exclusive) of a block, expanding only the symbols that cover them."""
    rules = np.frombuffer(block.rules, np.int32).reshape(-1, 2)
    lengths = np.frombuffer(block.lengths, np.int64)
    sequence = np.frombuffer(block.sequence, np.int32)
    if stop <= start:
        return np.empty(0, np.int32)
    is_rule = sequence >= block.first_symbol
    times = np.ones(len(sequence), np.int64)
    times[is_rule] = lengths[sequence[is_rule] - block.first_symbol]
    ends = np.cumsum(times)
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left")
    skipped = ends[first] - times[first]
    return expand(rules, lengths, sequence[first : last + 1], block.first_symbol)[start - skipped : stop - skipped]


# --- tokenizing ------------------------------------------------------------------------------


#: A space before more white space or the end, where a text is not simply cut at spaces.
UNEVEN_SPACE = r" (?:[\s\pZ\x0b\x1c-\x1f\x{85}]|$)"
WORD_BREAK = re.compile(r" (?=\S)")
#: The words of byte-level tokenizers.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+").findall


class TextTokenizer:
    """Encodes many texts as a byte-level tokenizer encodes each of them whole.

    Such a tokenizer begins a token at a space before a visible character, whatever stands around
    it, so texts are cut there and the pieces looked up. New pieces are cut into words, which recur
    more, and only new words are merged.
    """

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        model = json.loads(tokenizer.to_str())["model"]
        self.merge = merger(model["vocab"], [tuple(m) for m in model["merges"]], None)
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.to_characters = byte_characters() | {0xFF: " "}  # no byte of UTF-8
        self.words = PieceTable(self._encode_words, KNOWN_PIECES)
        self.pieces = PieceTable(self._encode_pieces, KNOWN_PIECES)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        held = b"\xff".join(map(str.encode, words)).decode("latin-1")
        return self.merge(held.translate(self.to_characters).split(" "))

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        # pieces of a space and a visible character may stand together; the others, few, are left to the tokenizer
        text = "".join(pieces)
        apart = [p for p in pieces if p[:1] != " " or not p[1:2].strip()]
        for special in self.special:
            if special in text:
                apart += [p for p in pieces if special in p]
        whole = {p: np.array(e.ids, np.int32).tobytes() for p, e in zip(apart, self.tokenizer.encode_batch_fast(apart, add_special_tokens=False))}
        joined = [p for p in pieces if p not in whole]
        if not joined:
            return list(map(whole.get, pieces))
        words = WORDS("".join(joined))
        sizes = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        ends = 1 + np.searchsorted(sizes, np.cumsum(np.fromiter(map(len, joined), np.int64, len(joined))))
        ids, ends = self.words.join(pa.LargeListArray.from_arrays(np.concatenate([[0], ends]), pa.array(words, pa.large_string())))
        rest = (ids[a:b] for a, b in zip([0, *ends], ends))
        return [whole[p] if p in whole else next(rest) for p in pieces]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed int32."""
        out: list[bytes] = [b""] * len(texts)
        column = pa.array(texts, pa.large_string())
        uneven = pc.match_substring_regex(column, UNEVEN_SPACE).to_numpy(zero_copy_only=False)
        for at, lists in (
            (np.flatnonzero(~uneven), lambda i: pc.split_pattern(column.take(i), " ")),
            (np.flatnonzero(uneven), lambda i: pa.array([WORD_BREAK.split(texts[k]) for k in i], pa.large_list(pa.large_string()))),
        ):
            for part in np.array_split(at, len(at) // 2000 + 1):
                if len(part):
                    ids, ends = self.pieces.join(lists(part), firsts=True)
                    for k, a, b in zip(part.tolist(), [0, *ends], ends):
                        out[k] = ids[a:b]
        return out


_tokenizers: dict[str, TextTokenizer] = {}


def _tokenizer(tokenizer_json: str) -> TextTokenizer:
    """One tokenizer and cache per worker process."""
    if tokenizer_json not in _tokenizers:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core already
        from tokenizers import Tokenizer

        _tokenizers.clear()
        _tokenizers[tokenizer_json] = TextTokenizer(Tokenizer.from_file(tokenizer_json))
    return _tokenizers[tokenizer_json]


# --- Spark jobs ------------------------------------------------------------------------------


def write_token_files(documents: DataFrame, path: str, tokenizer_json: str, *, block_tokens: int = 1 << 20) -> None:
    """Tokenize ``doc_id`` and ``text`` of every document and write the blocks to ``path``.

    Documents are in ascending ``doc_id`` order (NULL first; repeated ids in an order fixed when
    written) and each ends with id 0. A NULL text counts as empty. Parts of the table are in
    order too: part 0 comes first. Other columns are ignored.
    """

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(tokenizer_json)
        first_symbol = tokenizer.tokenizer.get_vocab_size()
        end = np.array([END_OF_DOCUMENT], np.int32).tobytes()
        part, start = TaskContext.get().partitionId(), 0
        doc_ids: list = []
        ends: list[int] = []
        held: list[bytes] = []
        tokens = 0

        def block() -> pd.DataFrame:
            rules, lengths, sequence = compress(np.frombuffer(b"".join(held), np.int32), first_symbol)
            row = (part, start, tokens, doc_ids, ends, first_symbol, rules.tobytes(), lengths.tobytes(), sequence.tobytes())
            return pd.DataFrame([row], columns=[c.split()[0] for c in BLOCK_SCHEMA.split(", ")])

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].astype(object), tokenizer.encode(batch["text"].fillna("").tolist())):
                held.append(ids + end)
                tokens += len(held[-1]) // 4
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                ends.append(tokens)
                if tokens >= block_tokens:
                    yield block()
                    start, tokens, doc_ids, ends, held = start + tokens, 0, [], [], []
        if held:
            yield block()

    # the record number only spreads ids that repeat very often over several parts
    numbered = documents.select("doc_id", "text", F.monotonically_increasing_id().alias("number"))
    ordered = numbered.repartitionByRange("doc_id", "number").sortWithinPartitions("doc_id", "number")
    ordered.select("doc_id", "text").mapInPandas(blocks, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (ids of all documents before it) and its ``ids``, end id included.

    The ids are packed little-endian 32-bit integers.
    """
    table = spark.read.parquet(path)
    sizes = table.groupBy("part").agg(F.sum("n_tokens").alias("tokens")).orderBy("part").collect()  # one row per task
    before = np.concatenate([[0], np.cumsum([r["tokens"] for r in sizes])]).astype(int).tolist()
    starts = {r["part"]: b for r, b in zip(sizes, before)}

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples():
                rules = np.frombuffer(block.rules, np.int32).reshape(-1, 2)
                lengths, sequence = np.frombuffer(block.lengths, np.int64), np.frombuffer(block.sequence, np.int32)
                ids = expand(rules, lengths, sequence, block.first_symbol).tobytes()
                ends = np.asarray(block.ends)
                begins = np.concatenate([[0], ends[:-1]])
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array([None if pd.isna(d) else int(d) for d in block.doc_ids], "Int64"),
                        "start": starts[block.part] + block.part_start + begins,
                        "ids": [ids[4 * a : 4 * b] for a, b in zip(begins.tolist(), ends.tolist())],
                    }
                )

    return table.mapInPandas(documents, "doc_id long, start long, ids binary")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
