"""Sets of word n-grams as sorted arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from .words import hashed_words, mixed


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's n-grams of ``width`` words.

    A text with fewer words has their whole sequence as its only n-gram; one
    without words has none.
    """
    for first, end, words, bounds in hashed_words(texts):
        grams = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            grams = mixed(grams + words[k : k + len(grams)])
        for row in range(end - first):
            a, b = bounds[row], bounds[row + 1]
            if b - a >= width:
                yield np.unique(grams[a : b - width + 1])
            elif b > a:
                short = np.full(1, b - a, np.uint64)
                for w in words[a:b]:
                    short = mixed(short + w)
                yield short
            else:
                yield np.zeros(0, np.uint64)


def as_lists(arrays: list[np.ndarray]) -> pa.Array:
    """Arrays of hashes as one Arrow column of lists."""
    bounds = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(bounds, np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64))
