"""Components of documents whose n-gram sets are similar, from signatures that similar sets share.

Sets that share a signature are candidates, and candidates form families, so that
every link lies inside a family. A family is small as a rule, and its sets are
compared in one task. Many near copies of one text make a large family. There, each
set is written as its difference to the family's centre, the n-grams that most
members hold. Differences are short, and they alone tell how far two sets are apart:

* sets near enough to the centre all link to the one nearest to it;
* any other link needs a share of common n-grams in both differences, and so a
  common one among the rarest n-grams of each.

The work so grows with the number of members and not with its square.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .graph import components
from .shingles import as_lists, shingle_sets
from .tables import released, settled
from .words import mixed

# Limits of the sets that are compared in one task.
PART_SETS = 500
PART_SHINGLES = 500_000
# Members that a family's centre is taken from, about.
CENTRE_SETS = 64
# Texts or sets that a Python worker gets, and works on, at a time.
BATCH, ROWS = 1024, 256
# Signatures that a task combines at a time.
HELD_SIGNATURES = 300_000

_COLUMNS = ["id", "n_shingles", "key_a", "key_b", "signature", "hub"]
_SIGNED = ", ".join(f"{c} long" for c in _COLUMNS)


def _batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    as_long = lambda x: x if isinstance(x, pa.Array) else pa.array(x.view(np.int64))
    return pa.RecordBatch.from_arrays([as_long(columns[c]) if c in columns else pa.nulls(n, pa.int64()) for c in _COLUMNS], _COLUMNS)


def _combined(signatures: np.ndarray, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each distinct signature, and an edge from every other holder to the one in that row."""
    order = np.argsort(signatures, kind="stable")
    signatures, ids = signatures[order], ids[order]
    first = np.ones(len(ids), bool)
    first[1:] = signatures[1:] != signatures[:-1]
    hubs = ids[np.maximum.accumulate(np.where(first, np.arange(len(ids)), 0))]
    yield _batch(id=ids[first], signature=signatures[first])
    apart = ids != hubs
    edges = np.unique(np.column_stack([ids[apart], hubs[apart]]), axis=0)
    yield _batch(id=np.ascontiguousarray(edges[:, 0]), hub=np.ascontiguousarray(edges[:, 1]))


def _signed(width: int, signatures: Callable[[list[np.ndarray]], tuple[np.ndarray, np.ndarray]]):
    """Rows of three kinds: each set's size and keys, a partition's distinct signatures, and its edges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                sets = list(shingle_sets(part.column(1), width))
                keys = [np.array([mixed(s ^ np.uint64(k)).sum(dtype=np.uint64) for s in sets], np.uint64) for k in (0, 0x5BD1E9955BD1E995)]
                yield _batch(id=part.column(0), n_shingles=np.array([len(s) for s in sets]), key_a=keys[0], key_b=keys[1])
                named = part.column(0).is_valid().to_numpy(zero_copy_only=False)
                made, each = signatures([s if n else s[:0] for s, n in zip(sets, named, strict=True)])
                held.append((made, np.repeat(part.column(0).fill_null(0).to_numpy(), each)))
                count += len(made)
                if count >= HELD_SIGNATURES:
                    yield from _combined(*map(np.concatenate, zip(*held, strict=True)))
                    held, count = [], 0
        if count:
            yield from _combined(*map(np.concatenate, zip(*held, strict=True)))

    return run


def _hubs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by signature and id, an edge from each id to the first of its signature."""
    last, hub = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        signature, node = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        start = np.ones(len(signature), bool)
        start[1:] = signature[1:] != signature[:-1]
        first = node[np.maximum.accumulate(np.where(start, np.arange(len(node)), 0))]
        if last is not None and signature[0] == last:
            first[: np.argmax(start[1:]) + 1 if start[1:].any() else len(node)] = hub
        last, hub = signature[-1], first[-1]
        edges = np.unique(np.column_stack([node, first])[node != first], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(edges[:, 0]), pa.array(edges[:, 1])], ["a", "b"])


def _in_parts(families: DataFrame, sizes: DataFrame) -> DataFrame:
    """``families`` (node, component) of two sets or more, with their number of sets and of parts to compare them in."""
    sized = sizes.join(families, "node")
    parts = F.greatest(F.ceil(F.count("*") / PART_SETS), F.ceil(F.sum("n_shingles") / PART_SHINGLES))
    counts = sized.groupBy("component").agg(F.count("*").alias("members"), parts.alias("parts")).where("members > 1")
    return settled(sized.join(counts, "component").select("node", "component", "members", "parts"), "family-parts")


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set's size and its difference to the centre, from (node, component, grams, centre)."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            node, component, sets, centres = batch.slice(start, ROWS).columns
            apart = [np.setxor1d(s.values.to_numpy(), c.values.to_numpy() if c.is_valid else np.zeros(0, np.int64)) for s, c in zip(sets, centres, strict=True)]
            n = pa.array([len(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([node, component, n, as_lists([a.view(np.uint64) for a in apart])], ["node", "component", "n", "apart"])


def split_families(large: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Proven links (a, b) and candidate edges (a, b) that together connect all that links in large families.

    ``large`` has node, component, members and grams. With D as a set's difference to
    the centre and n as its size, two sets link exactly if
    (100 + percent) * |D1 xor D2| <= (100 - percent) * (n1 + n2).
    """
    drawn = F.pmod(F.xxhash64("node", F.lit(1)), F.ceil(F.col("members") / CENTRE_SETS)) == 0
    common = large.where(drawn).select("component", F.explode("grams").alias("gram")).groupBy("component", "gram").count()
    centres = common.where(F.col("count") >= CENTRE_SETS // 2).groupBy("component").agg(F.collect_list("gram").alias("centre"))
    rows = large.join(centres, "component", "left").select("node", "component", "grams", "centre")
    rows = rows.mapInArrow(released(_differences), "node long, component long, n long, apart array<long>")
    both = 2 * (100 + percent)
    rows = settled(rows.withColumn("key", F.xxhash64("apart")).withColumn("far", F.size("apart") * (100 + percent) - F.col("n") * (100 - percent)), "differences", batch_rows=BATCH)
    # Two sets link for sure if the sum of their ``far`` isn't positive; else they need sum / both common n-grams in their differences.
    nearest = rows.groupBy("component").agg(F.min(F.struct("far", "node")).alias("nearest"))
    placed = rows.join(nearest, "component").withColumn("core", F.col("far") + F.col("nearest.far") <= 0)
    others = placed.where("not core").groupBy("component").agg(F.min("far").alias("other_far"))
    placed = placed.join(others, "component").select("node", "key", "component", "apart", "far", "core", "other_far", F.col("nearest.far").alias("core_far"))
    links = rows.join(nearest, "component").where("far + nearest.far <= 0").select(F.col("node").alias("a"), F.col("nearest.node").alias("b"))

    # The rarest n-grams first; those of a single difference take up places without making a candidate.
    cells = placed.select("component", "node", "key", F.explode("apart").alias("gram"))
    held = settled(cells.groupBy("component", "gram").agg(F.count("*").alias("held")).where("held > 1"), "shared-differences")
    shared = cells.join(held, ["component", "gram"]).groupBy("node", "key").agg(F.sort_array(F.collect_list(F.struct("held", "gram"))).alias("shared"))
    placed = placed.drop("apart").join(shared, ["node", "key"])

    def first(far: str):
        """The n-grams of which a partner at least as far as ``far`` must hold one."""
        places = F.size("shared") - F.ceil((F.col("far") + F.col(far)) / both) + 1
        return F.explode(F.slice("shared", F.lit(1), F.greatest(F.lit(0), places).cast("int"))).alias("s")

    side = lambda rows, far, kind: rows.select("component", "node", "core", F.lit(kind).alias("kind"), first(far))
    # Kind 0 holds candidates of which neither is core, kind 1 those of which one is.
    sides = side(placed.where("core"), "other_far", 1).union(side(placed.where("not core"), "core_far", 1)).union(side(placed.where("not core"), "other_far", 0))
    sides = settled(sides.select("component", "node", "core", "kind", F.col("s.gram").alias("gram")), "rare-differences")
    keys = ["component", "kind", "gram"]
    hubs = sides.groupBy(*keys).agg(F.min("node").alias("hub"), F.count("*").alias("sets"), F.max("core").alias("some_core"), F.min("core").alias("all_core"))
    hubs = hubs.where("sets > 1 and (kind = 0 or some_core and not all_core)").select(*keys, "hub")
    return links, sides.join(hubs, keys).where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))


def similar_sets(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    width: int,
    percent: int,
    signatures: Callable[[list[np.ndarray]], tuple[np.ndarray, np.ndarray]],
    compared: Callable[[list[np.ndarray], int], np.ndarray],
) -> DataFrame:
    """One row per row of ``docs``: the id, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    ``signatures`` gives the signatures of a list of sets and how many each set has;
    ``compared`` gives for each set of a list the number of the first set that links
    lead to. Sets without n-grams link with nothing.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = settled(rows.mapInArrow(released(_signed(width, signatures)), _SIGNED), "signed-sets", batch_rows=BATCH)
    keys = ["key_a", "key_b", "n_shingles"]
    sets = settled(signed.where("n_shingles is not null").select("id", *keys), "set-keys")
    classes = settled(sets.where("n_shingles > 0 and id is not null").groupBy(*keys).agg(F.min("id").alias("first")), "equal-sets")
    shared = signed.where("signature is not null").select("signature", "id")
    edges = shared.repartition("signature").sortWithinPartitions("signature", "id").mapInArrow(released(_hubs), "a long, b long")
    local = signed.where("hub is not null").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    families = settled(components(edges.union(local)), "families", instead_of=signed)
    # Of equal sets only the first is compared.
    sizes = classes.groupBy(F.col("first").alias("node")).agg(F.max("n_shingles").alias("n_shingles"))
    members = _in_parts(families, sizes)

    def incidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                yield pa.RecordBatch.from_arrays([*part.columns[1:], as_lists(list(shingle_sets(part.column(0), width)))], ["node", "component", "members", "parts", "grams"])

    texts = rows.join(members, F.col("id") == F.col("node")).select("text", "node", "component", "members", "parts")
    family_sets = matrix = settled(texts.mapInArrow(released(incidence), "node long, component long, members long, parts long, grams array<long>"), "family-sets", batch_rows=BATCH)
    large, proven = matrix.where("parts > 1"), None
    if not large.isEmpty():
        proven, candidates = split_families(large, percent)
        nearer = _in_parts(components(candidates), sizes)
        matrix = matrix.where("parts = 1").unionByName(large.select("node", "grams").join(nearer, "node"))
    # What is still large is compared part by part.
    own = F.pmod(F.xxhash64("node"), "parts")
    matrix = matrix.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    matrix = matrix.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        nodes = part["node"].to_numpy()
        roots = compared([g.view(np.uint64) for g in part["grams"]], percent)
        apart = roots != np.arange(len(nodes))
        return pd.DataFrame({"a": nodes[apart], "b": nodes[roots[apart]]})

    links = matrix.groupBy("component", "low", "high").applyInPandas(compare, "a long, b long")
    found = settled(components(links if proven is None else links.union(proven)), "linked-sets", instead_of=family_sets)
    named = classes.join(found, F.col("first") == F.col("node"), "left").select(*keys, F.coalesce("component", "first").alias("component_id"))
    out = sets.join(settled(named, "set-components"), keys, "left")
    return out.select(F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
