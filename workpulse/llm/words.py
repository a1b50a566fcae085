"""Words of UTF-8 text as arrays: spans and 64-bit hashes without a Python object per word.

A word is a maximal run of bytes other than space and 0x09-0x0D.  Those bytes
never occur inside a longer UTF-8 character, so byte runs are character runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = (0x20, *range(0x09, 0x0E))
BLOCK_BYTES = 1 << 20

IS_WORD = np.ones(256, dtype=bool)
IS_WORD[list(SPACES)] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# An odd base has an inverse modulo 2^64, so a span's hash does not depend on
# where the span stands.
BASE = 0x9E3779B97F4A7C55
INVERSE = pow(BASE, -1, 1 << 64)

_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo 2^64 for ``i < count``; grown as longer spans appear."""
    held = _powers.get(base)
    if held is None or len(held) < count:
        factors = np.full(max(count, BLOCK_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        held = np.cumprod(factors, dtype=np.uint64)
        if count <= BLOCK_BYTES + 1:
            _powers[base] = held
    return held[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end and the offsets between them; nulls are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    if texts.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def blocks(texts: pa.Array, most_bytes: int = 4 * BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts together stay near ``most_bytes``; a longer text stands alone."""
    _, offsets = text_bytes(texts)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + most_bytes, "right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield start, end
        start = end


def spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each text (one more at the end)."""
    inside = IS_WORD[data]
    return runs(inside, offsets)


def runs(kinds: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of one non-zero kind that do not cross a text's border."""
    if not len(kinds):
        nothing = np.zeros(0, dtype=np.int64)
        return nothing, nothing, np.zeros(len(offsets), dtype=np.int64)
    cut = np.ones(len(kinds) + 1, dtype=bool)
    np.not_equal(kinds[1:], kinds[:-1], out=cut[1:-1])
    cut[offsets] = True
    edges = np.flatnonzero(cut)
    used = kinds[edges[:-1]] != 0
    starts, ends = edges[:-1][used], edges[1:][used]
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are ascending and do not overlap."""
    hashes = np.zeros(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = max(int(np.searchsorted(ends, origin + BLOCK_BYTES, "right")), first + 1)
        end = ends[last - 1]
        length = int(end - origin)
        sums = np.zeros(length + 1, dtype=np.uint64)
        np.cumsum((data[origin:end].astype(np.uint64) + np.uint64(1)) * powers(BASE, length), out=sums[1:])
        at = starts[first:last] - origin
        hashes[first:last] = (sums[ends[first:last] - origin] - sums[at]) * powers(INVERSE, length)[at]
        first = last
    return mix(hashes)


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with A-Z lower-cased, and the number of words before each text."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, before = spans(data, offsets)
    return hash_spans(data, starts, ends), before


def sums_between(values: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between each border and the next."""
    totals = np.zeros(len(values) + 1, dtype=np.result_type(values, np.float64 if values.dtype.kind == "f" else np.int64))
    np.cumsum(values, out=totals[1:])
    return totals[borders[1:]] - totals[borders[:-1]]
