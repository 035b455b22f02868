"""Token ids of whole texts from a table of their pieces.

Texts repeat their words, so a text that may be cut into pieces with independent tokens is
encoded by looking pieces up; only pieces not seen before go to an encoder, a batch at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import compress
from operator import is_

import numpy as np
import pyarrow as pa

NOT_KNOWN = partial(is_, None)


class PieceTable:
    """Token ids of pieces, packed as int32 bytes; ``encode`` resolves new ones.

    At most about ``most`` pieces are held; the table starts afresh when it is full.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], most: int = 250_000):
        self.encode, self.most, self.known = encode, most, {}

    def packed(self, pieces: list[str]) -> list[bytes]:
        distinct = list(dict.fromkeys(pieces))
        found = self._packed_distinct(distinct)
        return found if len(distinct) == len(pieces) else list(map(dict(zip(distinct, found)).__getitem__, pieces))

    def _packed_distinct(self, pieces: list[str]) -> list[bytes]:
        """Resolves a new piece as often as it comes."""
        found = list(map(self.known.get, pieces))
        new = list(compress(pieces, map(NOT_KNOWN, found)))
        if new:
            made = self.encode(new)
            if len(self.known) + len(new) > self.most:
                self.known = {}
            if len(new) <= self.most:
                self.known.update(zip(new, made))
            rest = iter(made)
            found = [next(rest) if f is None else f for f in found]
        return found

    def join(self, texts: pa.ListArray, firsts: bool = False) -> tuple[bytes, list[int]]:
        """Packed ids of all texts, each given as its list of pieces, and the byte at which each text ends in them.

        With ``firsts``, the first piece of a text is taken as it is and every other one with a
        space before it. Lists are not empty.
        """
        offsets = texts.offsets.to_numpy() - texts.offsets[0].as_py()
        coded = texts.flatten().dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.int64)
        pieces = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        if firsts:
            starting = [pieces[c] for c in codes[offsets[:-1]]]
            codes[offsets[:-1]] = np.arange(len(pieces), len(pieces) + len(starting))
            pieces = [" " + p for p in pieces] + starting
        packed = pa.array(self._packed_distinct(pieces), pa.large_binary()).take(pa.array(codes))
        ends = np.frombuffer(packed.buffers()[1], np.int64)[packed.offset + offsets[1:]]
        return packed.buffers()[2].to_pybytes() if ends[-1] else b"", ends.tolist()

