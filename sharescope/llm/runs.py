"""Periodic runs of words, found once for each rule of a grammar.

A run is a stretch of words that repeats its first ``period`` words. Texts are cut to
the passages in which every four words in a row occur again, as no run reaches out of
these. Re-Pair turns the passages into a grammar: the most frequent pairs of
neighbours become new symbols, round by round, until each passage is one symbol. A run
crosses the boundary of the smallest rule that holds it, so it is enough to look for
runs there, once for each rule, and to carry them over to all places that derive from
it. Of the intervals that come together, those inside another of the same period are
parts of its run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import hashed_words, mixed, text_bytes

# A run repeats its period four times or more and has six words or more.
REPEATS = 4
LEAST_WORDS = 6
# Words in a row that a run always repeats.
WINDOW = 4
# Periods that are tried at a time.
TRIED = 2_000_000

_BASE = np.uint64(0xD6E8FEB86659FD93)


def _grouped(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of given sizes each member's group and its place in it."""
    group = np.repeat(np.arange(len(sizes)), sizes)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def passages(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the passages stand in which each window of words occurs again in the same text: starts and sizes."""
    n = len(words) - WINDOW + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    key = mixed(text[:n].astype(np.uint64))
    for k in range(WINDOW):
        key = mixed(key + words[k : k + n])
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    again = np.zeros(n + 2, bool)
    again[order[1:][same] + 1] = True
    again[order[:-1][same] + 1] = True
    again[1:-1] &= text[:n] == text[WINDOW - 1 :]
    starts = np.flatnonzero(again[1:] & ~again[:-1])
    ends = np.flatnonzero(again[:-1] & ~again[1:])
    sizes = ends - starts + WINDOW - 1
    return starts[sizes >= LEAST_WORDS], sizes[sizes >= LEAST_WORDS]


def repaired(symbols: np.ndarray, passage: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rules of the passages' grammar that can hold a run, and all places that derive from them.

    Rules are rows of start, boundary and end of one such place; places are rows of
    rule and start. Pairs that occur once are joined when no pair occurs twice any more.
    """
    start, end, rules, places, made = np.arange(len(symbols)), np.arange(1, len(symbols) + 1), [], [], 0
    while len(at := np.flatnonzero(passage[1:] == passage[:-1])):
        width = int(symbols.max()) + 1
        _, kind, count = np.unique(symbols[at] * width + symbols[at + 1], return_inverse=True, return_counts=True)
        # Frequent kinds go first; equally frequent ones in an order that mixes them, so that many are joined in one round.
        rank = np.empty(len(count), np.int64)
        rank[np.lexsort((mixed(np.arange(len(count), dtype=np.uint64)), count))] = np.arange(len(count))
        often = count[kind] > 1
        if not often.any():
            often[:] = True
        turn = np.full(len(symbols) + 1, -1)
        turn[at[often] + 1] = rank[kind[often]]
        here, before, after = turn[1:-1], turn[:-2], turn[2:]
        # In a row of one repeated symbol, every other pair is joined.
        alone = here != before
        place = np.arange(len(here)) - np.maximum.accumulate(np.where(alone, np.arange(len(here)), 0))
        joined = np.flatnonzero((here >= 0) & (here >= before) & (here >= after) & (place % 2 == 0))
        own = np.full(len(symbols), -1)
        own[at] = kind
        first, which = np.unique(own[joined], return_index=True)
        which = joined[which]
        rules.append(np.stack([start[which], start[which + 1], end[which + 1]], 1))
        places.append(np.stack([made + np.searchsorted(first, own[joined]), start[joined]], 1))
        made += len(first)
        symbols = symbols.copy()
        symbols[joined] = width + own[joined]
        end[joined] = end[joined + 1]
        left = np.ones(len(symbols), bool)
        left[joined + 1] = False
        symbols, passage, start, end = symbols[left], passage[left], start[left], end[left]
        symbols = np.unique(symbols, return_inverse=True)[1]
    if not rules:
        return np.zeros((0, 3), np.int64), np.zeros((0, 2), np.int64)
    rules, places = np.concatenate(rules), np.concatenate(places)
    return rules, places[(rules[:, 2] - rules[:, 0])[places[:, 0]] >= LEAST_WORDS]


class _Alike:
    """How far two places of a text stay alike, by hashes of all its beginnings."""

    def __init__(self, symbols: np.ndarray):
        self.powers = np.full(len(symbols) + 1, _BASE, np.uint64)
        self.powers[0] = 1
        np.multiply.accumulate(self.powers, out=self.powers)
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(mixed(symbols.astype(np.uint64)) * self.powers[:-1], out=self.sums[1:])

    def _same(self, a: np.ndarray, b: np.ndarray, apart: np.ndarray) -> np.ndarray:
        return (self.sums[b] - self.sums[a]) * self.powers[apart] == self.sums[b + apart] - self.sums[a + apart]

    def reach(self, at: np.ndarray, apart: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """How many words from ``at`` on (or back) equal those ``apart`` further, ``most`` at most."""
        low, high = np.zeros(len(at), np.int64), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self._same(at, at + middle, apart) if step > 0 else self._same(at - middle, at, apart)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def crossing_runs(symbols: np.ndarray, rules: np.ndarray) -> np.ndarray:
    """Rows of rule, start, end and smallest period of the runs that cross each rule's boundary."""
    alike, out = _Alike(symbols), []
    periods = np.where(rules[:, 2] - rules[:, 0] >= LEAST_WORDS, (rules[:, 2] - rules[:, 0]) // REPEATS, 0)
    total = np.cumsum(periods)
    low = 0
    while low < len(rules):
        high = max(low + 1, int(np.searchsorted(total, (total[low - 1] if low else 0) + TRIED, "right")))
        rule, period = _grouped(periods[low:high])
        rule, period, low = rule + low, period + 1, high
        start, middle, end = rules[rule].T
        # A run across the boundary goes on from the last word before it or up to the first one after it.
        for at in (middle - 1, middle - period):
            fits = (at >= start) & (at + period < end)
            fits[fits] = symbols[at[fits]] == symbols[(at + period)[fits]]
            r, q, a, s, m, e = (x[fits] for x in (rule, period, at, start, middle, end))
            first = a - alike.reach(a, q, a - s, -1)
            last = a + q + alike.reach(a, q, e - a - q, 1)
            runs = (last - first >= np.maximum(LEAST_WORDS, REPEATS * q)) & (first < m) & (m < last)
            out.append(np.stack([r[runs], first[runs], last[runs], q[runs]], 1))
    runs = np.concatenate([np.zeros((0, 4), np.int64), *out])
    # Multiples of a period give the same stretch; the smallest comes first.
    runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.append(True, (runs[1:, :3] != runs[:-1, :3]).any(1))[: len(runs)]]


def word_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rows of text, start, length and period of all runs, in this order, for texts whose words end at ``bounds``."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    starts, sizes = passages(words, text)
    passage, place = _grouped(sizes)
    if not len(passage):
        return np.zeros((0, 4), np.int64)
    at = starts[passage] + place
    symbols = np.unique(words[at], return_inverse=True)[1]
    rules, places = repaired(symbols, passage)
    found = crossing_runs(symbols, rules)
    # Every run is carried over to all places of its rule.
    places = places[np.argsort(places[:, 0], kind="stable")]
    first, last = np.searchsorted(places[:, 0], found[:, 0]), np.searchsorted(places[:, 0], found[:, 0], "right")
    run, nth = _grouped(last - first)
    moved = places[first[run] + nth, 1] - rules[found[run, 0], 0]
    start, end, period = found[run, 1] + moved, found[run, 2] + moved, found[run, 3]
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    # Ends so far of the same period: periods are set apart by more than any end.
    reached = np.maximum.accumulate(end + period * (len(at) + 1))
    new = np.ones(len(end), bool)
    new[1:] = end[1:] + period[1:] * (len(at) + 1) > reached[:-1]
    start, end, period = start[new], end[new], period[new]
    own = text[at[start]]
    runs = np.stack([own, at[start] - bounds[own], end - start, period], 1)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _text_row(text: bytes, runs: np.ndarray) -> tuple:
    """A text's number of runs, its longest run and digests of its runs and of its words without repeats."""
    words = text.split()
    if not len(runs):
        return 0, None, None, None, None, hashlib.sha256().hexdigest(), hashlib.sha256(b" ".join(words)).hexdigest()
    start, length, period = runs[:, 1:].T
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    dropped = np.cumsum(change[:-1]) > 0
    left = b" ".join([w for w, d in zip(words, dropped.tolist(), strict=True) if not d])
    listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs[:, 1:].tolist())
    best = np.lexsort((period, start, -length))[0]
    longest = int(start[best]), int(length[best]), int(period[best]), int(1000 * length[best] // period[best])
    return len(runs), *longest, hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(left).hexdigest()


_NUMBERS = ["n_runs", "start", "length", "period", "exponent_milli"]
_DIGESTS = ["runs_sha256", "collapsed_sha256"]


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its periodic runs of words and the text without their repeats.

    A run is a stretch of at least six words in which words ``period`` apart are
    identical, at least four periods long, that no neighbouring word extends; the
    smallest such period counts. ``n_runs`` counts them, ``start``, ``length``,
    ``period`` and ``exponent_milli`` (1000 * length / period) are those of the longest
    one, the first of equally long ones, and null without runs. ``runs_sha256`` is the
    digest of all runs, ``collapsed_sha256`` that of the words that stand in no run
    after its first period, joined by spaces. Null and empty texts have no words. Whole
    texts are searched row by row, without a shuffle; repeated rows each give their own.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, cuts = text_bytes(batch.column(1))
            rows = []
            for first, end, words, bounds in hashed_words(batch.column(1), fold=False):
                runs = word_runs(words, bounds)
                of = np.searchsorted(runs[:, 0], np.arange(end - first + 1))
                rows += [_text_row(raw[cuts[first + i] : cuts[first + i + 1]].tobytes(), runs[of[i] : of[i + 1]]) for i in range(end - first)]
            columns = list(zip(*rows, strict=True)) if rows else [[]] * 7
            kinds = [pa.int64()] * len(_NUMBERS) + [pa.string()] * len(_DIGESTS)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], ["id", *_NUMBERS, *_DIGESTS])

    schema = ", ".join([f"id {kind}", *(f"{c} long" for c in _NUMBERS), *(f"{c} string" for c in _DIGESTS)])
    return docs.select(id_col, text_col).mapInArrow(run, schema).withColumnRenamed("id", id_col)
