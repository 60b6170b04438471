"""Near-duplicate documents by min-max hashing.

Each permutation of the n-grams gives two values of a signature, the smallest and
the largest hash of a set, so that half as many permutations are evaluated as with
minima alone. Both values agree with the chance of the sets' Jaccard similarity, and
as they can't be the same n-gram unless it is the only one, their average varies
less. Values are joined to bands, sets that share a band are candidates, and
candidates are confirmed on their full sets.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .near_sets import similar_sets
from .shingle_join import linked
from .words import mixed

# Values in a band, half of them minima. At a similarity of 85 %, a band agrees with a chance of about
# 0.52, so that all 30 differ with a chance of about 3e-10.
BAND_VALUES = 4
BANDS = 30


def minmax_values(sets: list[np.ndarray], permutations: int, seed: int = 11) -> np.ndarray:
    """For each non-empty set its smallest and largest hash under each permutation: sets x permutations x 2."""
    factors = np.random.default_rng(seed).integers(1 << 62, 1 << 63, permutations, dtype=np.uint64) | np.uint64(1)
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), permutations, 2), np.uint64)
    for i, factor in enumerate(factors):
        # The hashes of n-grams are spread evenly already, so an odd factor gives them a new order.
        order = flat * factor
        out[:, i, 0] = np.minimum.reduceat(order, starts)
        out[:, i, 1] = np.maximum.reduceat(order, starts)
    return out


def band_signatures(sets: list[np.ndarray], bands: int = BANDS) -> tuple[np.ndarray, np.ndarray]:
    """One hash for each band of each non-empty set, set by set, and how many each set has."""
    some = [s for s in sets if len(s)]
    each = np.array([bands if len(s) else 0 for s in sets], np.int64)
    if not some:
        return np.zeros(0, np.uint64), each
    values = minmax_values(some, bands * BAND_VALUES // 2).reshape(len(some), bands, BAND_VALUES)
    key = np.broadcast_to(mixed(np.arange(1, bands + 1, dtype=np.uint64)), values.shape[:2])
    for k in range(BAND_VALUES):
        key = mixed(key + values[:, :, k])
    return key.ravel(), each


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, percent: int = 85, bands: int = BANDS) -> DataFrame:
    """One row per row of ``docs``: the size of its set of n-grams, its component and whether it is kept.

    Words are cut at white space, with A to Z as a to z; a text of fewer than
    ``width`` words has their sequence as its only n-gram. Two documents link when
    their sets' intersection is at least ``percent`` % of the union; of each
    component the document with the smallest id is kept. Texts without words, null
    ones included, link with nothing and are kept. Ids are whole numbers; a row with
    a null id links with nothing, has a null component and is kept. Rows that repeat
    an id count as one document with all their links. No rows give no rows. For a
    lower ``percent`` more ``bands`` are needed.
    """
    found = similar_sets(docs, id_col, text_col, width, percent, lambda sets: band_signatures(sets, bands), linked)
    return found.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
