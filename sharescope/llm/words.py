"""Vectorised word hashing of Arrow text columns.

A word is a run of bytes other than space and the controls 0x09 to 0x0D; the
letters A to Z count as a to z unless told otherwise. All of these are single bytes in
UTF-8, so whole columns are cut and hashed as byte arrays without making a string per
word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Texts are hashed in slices of about this many bytes; a longer text is a slice of its own and hashed in pieces.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit result (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(2)
def _letters(fold: bool) -> np.ndarray:
    codes = np.arange(256)
    codes[65:91] += 32 * fold
    return mixed((codes + 1).astype(np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@lru_cache(1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    n = SLICE_BYTES + 1
    return _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its rows; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    cuts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[cuts[0] : cuts[-1]], cuts - cuts[0]


def _pieces(data: np.ndarray) -> Iterator[np.ndarray]:
    """A long text in pieces of about ``SLICE_BYTES``, cut at white space."""
    start, at = 0, SLICE_BYTES
    while at < len(data):
        white = SPACE[data[at : at + SLICE_BYTES]]
        if white.any():
            at += int(white.argmax())
            yield data[start:at]
            start = at
        at += SLICE_BYTES
    yield data[start:]


def _hashed(data: np.ndarray, own: np.ndarray, fold: bool) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the words of texts that begin and end at ``own``, and the bounds of each text's words."""
    n = len(data)
    solid = ~SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[own] = True
    before, after = np.ones(n, bool), np.ones(n, bool)
    before[1:] = ~solid[:-1]
    after[:-1] = ~solid[1:]
    starts = np.flatnonzero(solid & (before | edge[:-1]))
    ends = np.flatnonzero(solid & (after | edge[1:])) + 1
    up, down = _tables() if n < SLICE_BYTES + 1 else (_powers(_BASE, n + 1), _powers(pow(_BASE, -1, 1 << 64), n + 1))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_letters(fold)[data] * up[:n], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)), np.searchsorted(starts, own)


def hashed_words(texts: pa.Array, fold: bool = True) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yields (first row, end row, word hashes, bounds) for slices of the column.

    Words of row ``first + i`` are ``hashes[bounds[i]:bounds[i + 1]]``, in text order.
    With ``fold``, A to Z count as a to z.
    """
    if not len(texts):
        return
    raw, cuts = text_bytes(texts)
    first = 0
    while first < len(cuts) - 1:
        end = max(first + 1, int(np.searchsorted(cuts, cuts[first] + SLICE_BYTES, "right")) - 1)
        data = raw[cuts[first] : cuts[end]]
        if len(data) > SLICE_BYTES:
            hashes = np.concatenate([_hashed(p, np.array([0, len(p)]), fold)[0] for p in _pieces(data)])
            yield first, end, hashes, np.array([0, len(hashes)])
        else:
            yield first, end, *_hashed(data, cuts[first : end + 1] - cuts[first], fold)
        first = end
