"""Byte-pair encoding with word ends, and its decoding, in batches.

Some pairs of bytes stand next to each other in no token of the vocabulary, so no merge can ever
join them: a word may be cut between them, its fragments encoded on their own and the ids put
together. Fragments are short and recur, so most are looked up rather than merged.

The tokenizer file is one whose normalizer is NFC, white space to one space, lower case, and whose
words are contractions, runs of letters, single digits and runs of other visible characters.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache
from itertools import compress, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from tokenizers import Tokenizer, models, pre_tokenizers

from marquee.llm.characters import in_groups
from marquee.llm.pieces import PieceTable

WORD_END = "</w>"
BREAK = "\n"  # between pieces and between words that are worked on together; none holds it
GROUP_CHARS = 1 << 22  # the more at once, the fewer lookups
JOINED = 200  # fragments merged in one call, which costs more than most of them do
KNOWN_PIECES = 250_000
KNOWN_FRAGMENTS = 50_000  # most are only met in words that are known themselves


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordBpe:
    """A tokenizer read from its JSON file.

    It works on texts of about ``group_chars`` characters at once and remembers about ``known_pieces``
    pieces and as many words. More of either is faster and takes more memory.
    """

    def __init__(self, path: str, group_chars: int = GROUP_CHARS, known_pieces: int = KNOWN_PIECES):
        self.group_chars = group_chars
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core already
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in merges]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        tokens = [" "] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in (vocab | self.special).items():
            tokens[i] = token + " "
        self.spaced_tokens = pa.array(tokens, pa.large_string())
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words_in = regex.compile(f"{pattern}|{BREAK}").findall
        self.to_characters = byte_characters()
        byte_of = {c: b for b, c in self.to_characters.items()}
        self.to_characters[ord(BREAK)] = BREAK
        self.joined = np.zeros((256, 256), bool)  # pairs of bytes that stand next to each other in a token
        for token in vocab:
            held = [byte_of[c] for c in token.removesuffix(WORD_END)]
            self.joined[held[:-1], held[1:]] = True
        self.pieces = PieceTable(self._encode_pieces, known_pieces)
        self.words = PieceTable(self._encode_words, known_pieces)
        self.inner = PieceTable(merger(vocab, merges, None), KNOWN_FRAGMENTS)
        self.final = PieceTable(merger(vocab, merges, WORD_END), KNOWN_FRAGMENTS)

    def fragments(self, words: list[str]) -> tuple[list[str], np.ndarray]:
        """The words as byte characters, cut wherever no token of the vocabulary joins two bytes, and how many parts each has."""
        held = np.frombuffer(BREAK.join(words).encode("utf-8"), np.uint8)
        breaks = held == ord(BREAK)
        cuts = np.flatnonzero(~self.joined[held[:-1], held[1:]] & ~breaks[:-1] & ~breaks[1:]) + 1
        parts = 1 + np.bincount(np.searchsorted(np.flatnonzero(breaks), cuts), minlength=len(words))
        text = np.insert(held, cuts, ord(BREAK)).tobytes().decode("latin-1")
        return text.translate(self.to_characters).split(BREAK), parts

    def _encode_words(self, words: list[str]) -> list[bytes]:
        # no ordinary word is spelled like a special token
        special = {w: np.int32(self.special[w]).tobytes() for w in words if w in self.special}
        if BREAK in words:
            special[BREAK] = b""
        if special:
            rest = iter(self._encode_words([w for w in words if w not in special]))
            return [special[w] if w in special else next(rest) for w in words]
        if not words:
            return []
        fragments, parts = self.fragments(words)
        ends = np.zeros(len(fragments), bool)
        ends[np.cumsum(parts) - 1] = True
        inner = iter(self.inner.packed(list(compress(fragments, ~ends))))
        final = self.final.packed(list(compress(fragments, ends)))
        return [end if n == 1 else b"".join([*islice(inner, n - 1), end]) for n, end in zip(parts.tolist(), final)]

    def _words_of(self, text: str) -> list[str]:
        """The words of a text and the line breaks between them."""
        words: list[str] = []
        for i, part in enumerate(self.special_cut.split(text) if self.special_cut else [text]):
            if i % 2:  # a special token
                words.append(part)
                continue
            plain = part if part.isascii() else unicodedata.normalize("NFC", part)
            words += self.words_in(plain.replace("Σ", "σ").lower())  # a final sigma is not special here
        return words

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        if not pieces:
            return []
        words = pa.array(self._words_of(BREAK.join([*pieces, ""])), pa.large_string())
        ends = 1 + np.flatnonzero(pc.equal(words, BREAK).to_numpy(zero_copy_only=False))
        ids, ends = self.words.join(pa.LargeListArray.from_arrays(np.concatenate([[0], ends]), words))
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as packed int32. White space always separates words, so texts are cut at spaces and line breaks."""
        out: list[bytes] = []
        for group in in_groups(texts, self.group_chars):
            column = pa.array(texts[group.start : group.stop], pa.large_string())
            ids, ends = self.pieces.join(pc.split_pattern(pc.replace_substring(column, "\n", " "), " "))
            out += [ids[a:b] for a, b in zip([0, *ends], ends)]
        return out

    def decode(self, packed: list[bytes]) -> list[str]:
        """Tokens with a space between them, special tokens included, as the file has no decoder."""
        ids = np.frombuffer(b"".join(packed), np.int32)
        text = self.spaced_tokens.take(pa.array(ids))
        at = np.cumsum([0, *map(len, packed)]) // 4
        ends = np.frombuffer(text.buffers()[1], np.int64)[text.offset + at].tolist()
        held = memoryview(text.buffers()[2] or b"")
        return [str(held[a : max(a, b - 1)], "utf-8") for a, b in zip(ends, ends[1:])]


def merger(vocab: dict[str, int], merges: list[tuple[str, str]], suffix: str | None):
    """Applies the merges to fragments given as byte characters; ``suffix`` marks their last one."""
    tokenizer = Tokenizer(models.BPE(vocab=vocab, merges=merges, **({"end_of_word_suffix": suffix} if suffix else {})))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()  # byte characters are never white space
    lengths = np.zeros(1 + max(vocab.values()), np.int64)
    for token, i in vocab.items():
        lengths[i] = len(token.removesuffix(suffix or ""))

    def merge(fragments: list[str]) -> list[bytes]:
        if not fragments:
            return []
        texts = [" ".join(fragments[i : i + JOINED]) for i in range(0, len(fragments), JOINED)]
        encoded = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, np.int32) for e in encoded])
        sizes = np.fromiter(map(len, fragments), np.int64, len(fragments))
        ends = (4 * np.searchsorted(np.cumsum(lengths[ids]), np.cumsum(sizes), "right")).tolist()
        packed = ids.tobytes()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    return merge


@lru_cache(maxsize=1)
def load(path: str, group_chars: int = GROUP_CHARS, known_pieces: int = KNOWN_PIECES) -> WordBpe:
    """One tokenizer per worker process."""
    return WordBpe(path, group_chars, known_pieces)


def encoded(text: Column, path: str, *sizes: int) -> Column:
    """The ids of each text as packed little-endian 32-bit integers; NULL counts as empty.

    ``sizes`` are the ``group_chars`` and ``known_pieces`` of ``WordBpe``.
    """

    @pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(load(path, *sizes).encode(texts.fillna("").tolist()), dtype=object)

    return encode(text)


def decoded(ids: Column, path: str) -> Column:
    """The text of packed ids; NULL counts as no ids."""

    @pandas_udf("string")
    def decode(packed: pd.Series) -> pd.Series:
        bpe, rows = load(path), [p or b"" for p in packed]
        texts = [t for group in in_groups(rows, GROUP_CHARS) for t in bpe.decode(rows[group.start : group.stop])]
        return pd.Series(texts, dtype=object)

    return decode(ids)
