"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import settled

# Edges that a task holds at a time.
HELD_EDGES = 1_000_000


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect what (a, b) connect: from each node to the smallest one that it reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, further := root[root]):
            root = further
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    apart = root != np.arange(len(nodes))
    return nodes[apart], nodes[root[apart]]


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A partition's edges as stars, made from a bounded number of edges at a time."""
    held, count = [], 0

    def made() -> pa.RecordBatch:
        ends = (np.concatenate([x.column(i).to_numpy() for x in held]) for i in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in stars(*ends)], ["a", "b"])

    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= HELD_EDGES:
            yield made()
            held, count = [], 0
    if count:
        yield made()


def _finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every node of a task's edges with the smallest node that it reaches."""
    held = list(batches)
    if not sum(x.num_rows for x in held):
        return
    a, b = stars(*(np.concatenate([x.column(i).to_numpy() for x in held]) for i in (0, 1)))
    roots = np.unique(b)
    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([a, roots])), pa.array(np.concatenate([b, roots]))], ["node", "to"])


def _reduced(edges: DataFrame, instead_of: DataFrame | None = None) -> DataFrame:
    return settled(edges.where("a != b").distinct().mapInArrow(_stars, "a long, b long"), "edges", instead_of)


def components(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b; long) as (node, component), the component's smallest node.

    Every partition first replaces its edges by stars that connect the same nodes,
    as an aggregation combines rows before a shuffle. Every round then joins each
    node to its lowest neighbour and keeps only the edges between what was joined.
    Lowest is by number in one round, which folds stars at once, and by a hash
    drawn anew in the next, which shortens chains by a constant share. All rounds
    are joins and aggregations over written tables. Once no more edges are left than
    a task may hold, one task joins the rest.
    """
    edges = _reduced(edges.select("a", "b"))
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        if edges.count() <= HELD_EDGES:
            steps.append(settled(edges.coalesce(1).mapInArrow(_finished, "node long, to long"), "joined-nodes"))
            break
        turn = len(steps)
        rank = (lambda c: F.col(c)) if turn % 2 == 0 else (lambda c, turn=turn: F.xxhash64(c, F.lit(turn)))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min(F.struct(rank("b").alias("rank"), F.col("b").alias("to"))).alias("low"))
        step = least.select(F.col("a").alias("node"), F.when(F.col("low.rank") < rank("a"), F.col("low.to")).otherwise(F.col("a")).alias("to"))
        step = settled(step, "joined-nodes")
        steps.append(step)
        moved = edges.join(step.toDF("a", "a2"), "a").join(step.toDF("b", "b2"), "b")
        edges = _reduced(moved.select(F.col("a2").alias("a"), F.col("b2").alias("b")), edges)
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps[0]
    for step in steps[1:]:
        found = found.join(step.toDF("to", "next"), "to", "left").select("node", F.coalesce("next", "to").alias("to"))
    found = settled(found, "components")
    named = found.groupBy("to").agg(F.min("node").alias("component"))
    return found.join(named, "to").select("node", "component")
