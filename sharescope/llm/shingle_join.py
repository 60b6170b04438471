"""Documents linked by the Jaccard similarity of their word n-grams, as a sparse matrix product.

The similarity of all documents is a product of the sparse matrix of documents
by n-grams with its transpose. It is computed only where the sizes of two sets
allow a link. The n-grams are dealt into blocks of columns by their hash. Sets of
given sizes can link only if they differ in at most d n-grams, so a known share of
their blocks agrees wholly. Documents that agree on a block form families, and each
family's rows are multiplied block by block. Each product reports only enough links
to connect what is linked: a family of n near copies gives about n links, not n
squared.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from .near_sets import similar_sets
from .words import mixed

# Columns that are multiplied at a time, and rows of the product that are judged at a time.
COLUMNS, ROWS = 2048, 256
# Sizes of one level differ by less than this factor.
LEVEL = 1.25
# Blocks that a set signs for each level. Where there are more, these are dealt at SPREAD
# blocks for each differing n-gram, and linked sets agree on none of them with a chance of about 1e-10.
SIGNED_BLOCKS = 48
SPREAD = 1.2

_ONE = np.uint64(1)

@lru_cache(4096)
def _blocks(level: int, percent: int) -> int:
    """The number of column blocks for sets whose larger one has a size in ``level``."""
    most = LEVEL ** (level + 1)
    apart = int(2 * most * (100 - percent) / (100 + percent))
    spare = 2
    while True:
        # Blocks that stay empty agree without meaning anything, so there must be more agreements than those.
        empty = (apart + spare) * np.exp(-(LEVEL**level) * percent / 100 / (apart + spare))
        if spare >= 2 + empty + 3 * np.sqrt(empty) or spare > most:
            return apart + spare
        spare += 1


def _level(size: float) -> int:
    level = int(np.log(size) / np.log(LEVEL))
    return level + (LEVEL ** (level + 1) <= size) - (LEVEL**level > size)


def block_signatures(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the set's blocks; two sets that can link share at least one."""
    n = len(grams)
    if int((n + n * 100 / percent) * (100 - percent) / (100 + percent)) < 1:
        return np.zeros(0, np.uint64)  # only an equal set is similar enough
    own, out = _level(n), []
    for level in range(own, _level(n * 100 / percent + 1e-6) + 1):
        blocks = _blocks(level, percent)
        apart = int(2 * LEVEL ** (level + 1) * (100 - percent) / (100 + percent))
        some = blocks > SIGNED_BLOCKS
        if some:
            blocks = max(SIGNED_BLOCKS, int(SPREAD * apart))
        # The sorted hashes of a block stand together, those of the first blocks in front.
        used = grams[: np.searchsorted(grams, np.uint64((SIGNED_BLOCKS << 64) // blocks))] if some and blocks > SIGNED_BLOCKS else grams
        block = ((used >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(block, prepend=np.uint64(blocks)))
        if len(starts):
            key = (block[starts] + _ONE) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(level)
            out.append(mixed(np.add.reduceat(mixed(used), starts) + mixed(key)))
        if not some and blocks - len(starts) >= blocks - apart:  # so many empty blocks that they could be all it shares
            empty = np.setdiff1d(np.arange(blocks, dtype=np.uint64), block[starts])
            out.append(mixed(mixed((empty + _ONE) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(level))))
    return np.concatenate([np.zeros(0, np.uint64), *out])


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of the first set that links lead to."""
    sizes = np.array([len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[column] > 1
    number = np.cumsum(counts > 1) - 1
    row, column = row[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [low, low + COLUMNS])
        part = np.zeros((len(sets), COLUMNS), np.float32)
        part[row[a:b], column[a:b] - low] = 1
        overlap += part @ part.T
    link = np.empty(overlap.shape, bool)
    for low in range(0, len(sets), ROWS):
        shared = overlap[low : low + ROWS].astype(np.int64)
        link[low : low + ROWS] = 100 * shared >= percent * (sizes[low : low + ROWS, None] + sizes - shared)
    del overlap
    root = np.full(len(sets), -1)
    for i in range(len(sets)):
        edge = np.array([i]) if root[i] < 0 else np.zeros(0, int)
        while len(edge):
            root[edge] = i
            edge = np.flatnonzero(link[edge].any(0) & (root < 0))
    return root


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, percent: int = 90) -> DataFrame:
    """One row per row of ``docs``: the size of its set of n-grams and its component.

    Words are cut at white space, with A to Z as a to z. Two documents link when
    their sets' intersection is at least ``percent`` % of the union; the component
    is the smallest id that links lead to. Texts without words, null ones included,
    link with nothing. Ids are whole numbers; a row with a null id keeps a null
    component and links nothing. Rows that repeat an id count as one document with
    all their links. No rows give no rows.
    """

    def signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        made = [block_signatures(s, percent) if len(s) else s for s in sets]
        return np.concatenate([np.zeros(0, np.uint64), *made]), np.array([len(m) for m in made], np.int64)

    return similar_sets(docs, id_col, text_col, width, percent, signatures, linked)
