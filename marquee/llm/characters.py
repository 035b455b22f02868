"""Texts as arrays of code points, with lookups for letters and lower case."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

CODE_POINTS = 0x110000


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(CODE_POINTS)), bool, CODE_POINTS)


@cache
def folded() -> np.ndarray:
    """The lower-case code point of each letter or digit, 0 for every other character."""
    out = np.zeros(CODE_POINTS, np.uint32)
    for c in range(CODE_POINTS):
        char = chr(c)
        if char.isalnum():
            lower = char.lower()
            out[c] = ord(lower) if len(lower) == 1 else c
    return out


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def in_groups(texts: list[str], most: int) -> Iterator[range]:
    """Consecutive texts with at most ``most`` characters together; a longer text comes alone.

    After the last group, memory that was freed goes back to the system: worker processes are kept
    for later stages, and several of them share a machine.
    """
    first, size = 0, 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > most:
            yield range(first, i)
            first, size = i, 0
        size += len(text)
    if texts:
        yield range(first, len(texts))
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)
