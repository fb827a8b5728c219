"""The words of many texts as arrays, so that counting them needs no loop over words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

SPACE = ord(" ")


@dataclass(frozen=True)
class Words:
    """Words of texts that stand one after the other in ``joined``.

    Word ``i`` is ``joined[starts[i]:ends[i]]`` and equals ``distinct[ids[i]]``;
    text ``t`` holds the words from ``first[t]`` up to ``first[t + 1]``.
    """

    joined: bytes
    starts: np.ndarray
    ends: np.ndarray
    ids: np.ndarray
    distinct: pa.Array
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, the same in every task."""
        own = np.fromiter(map(xxhash.xxh64_intdigest, self.distinct.to_pylist()), "u8", len(self.distinct))
        return own[self.ids]

    def slices(self, begin: np.ndarray, end: np.ndarray) -> list[bytes]:
        """The text from the start of each word ``begin`` to the end of the word before ``end``."""
        return [self.joined[a:b] for a, b in zip(self.starts[begin].tolist(), self.ends[end - 1].tolist(), strict=True)]


def split(texts: list[bytes]) -> Words:
    """Words of texts, parted by spaces alone."""
    joined = b" ".join(texts)
    codes = np.frombuffer(joined, np.uint8)
    solid = codes != SPACE
    edges = np.flatnonzero(np.diff(solid.view(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(codes[solid])])
    coded = words.dictionary_encode()
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return Words(joined, starts, ends, np.asarray(coded.indices), coded.dictionary, np.searchsorted(starts, bounds))


def fold(hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A hash of every run of ``length`` neighbouring words, from the hashes of the words."""
    runs = max(len(hashes) - length + 1, 0)
    out = np.full(runs, seed, np.uint64)
    for j in range(length):
        out = (out ^ hashes[j:j + runs]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def by_size(sizes: list[int], limit: int = 16_000_000) -> Iterator[slice]:
    """Consecutive slices of about ``limit`` in total, to bound what is in memory at once."""
    begin = total = 0
    for i, size in enumerate(sizes, 1):
        total += size
        if total >= limit or i == len(sizes):
            yield slice(begin, i)
            begin, total = i, 0
