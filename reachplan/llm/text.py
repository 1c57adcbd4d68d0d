"""Whole texts as arrays: the words of many documents at once, with hashes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
# Bytes hashed at a time; an odd factor and its inverse modulo 2 ** 64, for hashes of byte strings.
SLICE = 2 << 20
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


@dataclass
class Words:
    """The words of a few whole documents in one byte array.

    ``first`` is the row of the first document in its batch, ``edges`` are the
    documents' borders in ``data``; word i covers ``data[start[i]:end[i]]`` of
    document ``doc[i]`` (counted from ``first``); document d holds the words
    ``bounds[d]`` up to ``bounds[d + 1]``.
    """

    first: int
    data: np.ndarray
    edges: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    bounds: np.ndarray

    @property
    def n_docs(self) -> int:
        return len(self.edges) - 1

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word; equal words have equal hashes.

        Computed slice by slice, as it needs many times the bytes it reads.
        """
        found = np.empty(len(self.start), np.uint64)
        cuts = np.searchsorted(self.start, np.arange(0, len(self.data) + SLICE, SLICE))
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a < b:
                first, start = self.start[a], self.start[a:b] - self.start[a]
                data = self.data[first : self.end[b - 1]].astype(np.uint64) + np.uint64(1)
                sums = np.zeros(len(data) + 1, np.uint64)
                np.cumsum(data * powers(FACTOR, len(data)), out=sums[1:])
                sums = sums[self.end[a:b] - first] - sums[start]
                found[a:b] = mixed(sums * powers(INVERSE, len(data) + 1)[start])
        return found


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base ** 2 and so on modulo 2 ** 64, kept for the next call."""
    known = _POWERS.get(base, np.ones(1, np.uint64))
    while len(known) < n:
        known = np.r_[known, known * np.uint64(pow(base, len(known), 1 << 64))]
    if len(known) <= 1 << 23:
        _POWERS[base] = known
    return known[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_blocks(
    texts: pa.Array, lower: bool = False, apart: np.ndarray = SPACE, limit: int = 2 << 20
) -> Iterator[Words]:
    """The words of a column of texts (bytes or strings), in blocks of whole documents.

    A block has about ``limit`` bytes, or one longer document. Null is an
    empty text. ``apart`` marks the bytes between words: ASCII white space, or
    ``PUNCTUATION`` for all that is no letter or digit in ASCII.
    """
    texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) else "")
    width = np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    ends = np.frombuffer(texts.buffers()[1], width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        edges = ends[first : last + 1] - ends[first]
        data = raw[ends[first] : ends[last]]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~apart[data]
        border = np.zeros(len(data) + 1, bool)
        border[edges] = True
        start = np.flatnonzero(inside[1:] & (border | ~inside[:-1]))
        end = np.flatnonzero(inside[:-1] & (border | ~inside[1:]))
        bounds = np.searchsorted(start, edges)
        doc = np.repeat(np.arange(last - first), np.diff(bounds))
        yield Words(first, LOWER[data] if lower else data, edges, start, end, doc, bounds)
        first = last
