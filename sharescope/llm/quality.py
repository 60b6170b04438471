"""A quality classifier over statistics of a text's characters, words and lines.

The statistics are mapped to random Fourier features, whose products approximate
a Gaussian kernel. Every partition sums its part of the normal equations, and one
small ridge system gives the weights. Isotonic calibration turns the ridge scores
into probabilities, fitted to the score that each labelled text would get had it
not been learnt from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import settled
from .words import SLICE_BYTES, SPACE, text_bytes

# Character classes whose shares of a text are statistics.
CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t\r\x0b\x0c", b"\n", b".,;:?'\"-()",
    b"!", b"|", b"#*$%&", b"<>{}[]=\\/_+~^`@", bytes(range(128, 256)),
)
STATISTICS = len(CLASSES) + 5
FEATURES = 256
RIDGE = 1e-3
# Scores are calibrated in steps of 1 / BINS.
BINS = 400


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each text; null and empty texts have zeros."""
    member = np.zeros((256, len(CLASSES)))
    for i, chars in enumerate(CLASSES):
        member[list(chars), i] = 1
    raw, cuts = text_bytes(texts)
    out, first, rows = np.zeros((len(texts), STATISTICS)), 0, len(texts)
    while first < rows:
        end = max(first + 1, int(np.searchsorted(cuts, cuts[first] + SLICE_BYTES, "right")) - 1)
        own, data = cuts[first : end + 1] - cuts[first], raw[cuts[first] : cuts[end]]
        size = np.diff(own)
        row = np.repeat(np.arange(end - first), size)
        found = np.bincount(row * 256 + data, minlength=256 * (end - first)).reshape(-1, 256)
        solid = ~SPACE[data]
        starts = solid.copy()
        starts[1:] &= ~solid[:-1] | (row[1:] != row[:-1])
        words = np.bincount(row[starts], minlength=end - first)
        letters = np.bincount(row[solid], minlength=end - first)
        some = np.maximum(size, 1)
        share = found / some[:, None]
        entropy = -(share * np.log(np.maximum(share, 1e-12))).sum(1)
        out[first:end] = np.column_stack([
            found @ member / some[:, None], np.log1p(size), np.log1p(words), np.log1p(letters / np.maximum(words, 1)),
            entropy, np.log1p(words / np.maximum(found[:, 10] + 1, 1)) * (size > 0),
        ])
        first = end
    return out


def _measured(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = statistics(batch.column(1)).ravel()
            bounds = np.arange(batch.num_rows + 1, dtype=np.int32) * STATISTICS
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(bounds, flat)], ["id", "stats"])

    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, stats array<double>")


def rising(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` by weighted squares (pooled adjacent violators)."""
    pools: list[list[float]] = []
    for v, w in zip(values, weights, strict=True):
        pools.append([v, w, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v2, w2, n2 = pools.pop()
            v1, w1, n1 = pools.pop()
            pools.append([(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2])
    return np.concatenate([np.full(int(n), v) for v, _, n in pools]) if pools else np.zeros(0)


def inverted(a: np.ndarray) -> np.ndarray:
    """The inverse of a small positive definite matrix, by elimination.

    BLAS is left out: its threads can stall in a process that has started a JVM.
    """
    n = len(a)
    rows = np.hstack([a, np.eye(n)])
    for i in range(n):
        rows[i] /= rows[i, i]
        others = rows[:, i].copy()
        others[i] = 0
        rows -= others[:, None] * rows[i]
    return rows[:, n:]


class Kernel:
    """Random Fourier features of standardised statistics, with a constant one."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, seed: int):
        rng = np.random.default_rng(seed)
        self.mean, self.spread = mean, np.where(spread > 1e-9, spread, 1.0)
        self.waves = rng.normal(0, 1 / np.sqrt(STATISTICS), (STATISTICS, FEATURES))
        self.phase = rng.uniform(0, 2 * np.pi, FEATURES)

    def __call__(self, stats: pd.Series) -> np.ndarray:
        x = np.vstack(stats.to_numpy()) if len(stats) else np.zeros((0, STATISTICS))
        x = np.clip((x - self.mean) / self.spread, -8, 8)
        return np.column_stack([np.cos(x @ self.waves + self.phase) * np.sqrt(2 / FEATURES), np.ones(len(x))])


def _sums(kernel: Kernel):
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for p in parts:
            z = kernel(p["stats"])
            total += z.T @ np.column_stack([z, p["label"].to_numpy(float)])
        yield pd.DataFrame({"line": range(len(total)), "sums": list(total)})

    return run


def _added(lines: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"line": lines["line"].iloc[:1], "sums": [np.sum(lines["sums"].to_list(), axis=0)]})


def score_quality(
    docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", seed: int = 5
) -> DataFrame:
    """One row per row of ``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5).

    ``labels`` has the id and a label of 0 or 1; rows for which ``learn``, an
    expression over the id, is false or null are never learnt from, nor are null
    labels. A null or empty text has a score like any other, from statistics of
    zero. If all labels learnt are equal, every score is that label; without any,
    every score is 0.5. An id with several labels is learnt with each.
    """
    stats = settled(_measured(docs, id_col, text_col), "text-statistics")
    known = labels.where(learn & F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    train = settled(stats.join(known, "id").select("stats", "label"), "labelled-statistics")
    each = [F.get("stats", F.lit(i)) for i in range(STATISTICS)]
    moments = train.agg(F.count("*"), F.avg("label"), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    n, rate = moments[0], moments[1]
    if not n or rate in (0.0, 1.0):
        level = float(rate) if n else 0.5
        return stats.select(F.col("id").alias(id_col), F.lit(level).alias("score"), F.lit(int(level >= 0.5)).alias("predicted"))

    kernel = Kernel(np.array(moments[2 : 2 + STATISTICS]), np.array(moments[2 + STATISTICS :]), seed)
    schema = "line int, sums array<double>"
    lines = train.mapInPandas(_sums(kernel), schema).groupBy("line").applyInPandas(_added, schema).collect()
    sums = np.array([r.sums for r in sorted(lines)])
    inverse = inverted(sums[:, :-1] + RIDGE * n * np.diag([*np.ones(FEATURES), 0]) / FEATURES + 1e-9 * np.eye(FEATURES + 1))
    weights = (inverse * sums[:, -1]).sum(1)

    def left_out(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for p in parts:
            z, y = kernel(p["stats"]), p["label"].to_numpy()
            pull = np.minimum(np.einsum("ij,jk,ik->i", z, inverse, z, optimize=True), 0.99)
            yield pd.DataFrame({"bin": _bins(y - (y - z @ weights) / (1 - pull)), "label": y})

    binned = train.mapInPandas(left_out, "bin int, label double").groupBy("bin").agg(F.count("*").alias("n"), F.sum("label").alias("good"))
    counts = np.array(sorted(tuple(r) for r in binned.collect()), float)
    # Half a text of either label in each bin's pool keeps the ends off 0 and 1.
    level = rising(counts[:, 2] / counts[:, 1], counts[:, 1])
    level = (level * n + 0.5) / (n + 1)
    centres = counts[:, 0]

    def scored(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for p in parts:
            raw = kernel(p["stats"]) @ weights
            yield pd.DataFrame({"id": p["id"], "score": np.interp(np.clip(raw, -1, 2) * BINS, centres, level)})

    kind = stats.schema["id"].dataType.simpleString()
    found = stats.mapInPandas(scored, f"id {kind}, score double")
    return found.select(F.col("id").alias(id_col), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _bins(scores: np.ndarray) -> np.ndarray:
    return np.round(np.clip(scores, -1, 2) * BINS).astype(np.int32)
