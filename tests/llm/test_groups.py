"""Near copies in large groups, clusters of vectors and periodic runs, against brute force.

All texts and vectors here are made up for the tests.
"""

import hashlib
import random

import numpy as np
import pytest

from sharescope.llm import centroids, minmax, near_sets, runs, shingle_join

ODD = [None, "", " \n ", "one", "ONE", "one", "two words", "x " * 500]


def _sets(texts, width):
    out = {}
    for i, t in texts.items():
        words = (t or "").lower().split()
        out[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    return out


def _linked(texts, width, percent):
    sets, root = _sets(texts, width), {}
    for i in sorted(sets):
        if i in root:
            continue
        root[i], todo = i, [i]
        while todo:
            a = sets[todo.pop()]
            for j, b in sets.items():
                if j not in root and a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[j] = i
                    todo.append(j)
    return {i: (len(sets[i]), root[i]) for i in sets}


def _edited_copies():
    """Two texts with 150 copies each, from none to twelve words changed, and unlike texts that quote one of them."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    texts = []
    for _ in range(2):
        base = [word() for _ in range(90)]
        for _ in range(150):
            copy = base[: rng.choice([90, 90, 80])]
            for at in rng.sample(range(80), rng.randint(0, 12)):
                copy[at] = rng.choice([word(), "same"])
            texts.append(" ".join(copy))
        texts += [" ".join([*base[:60], *(word() for _ in range(60))]) for _ in range(10)]
    rng.shuffle(texts)
    return dict(enumerate([*texts, *ODD]))


@pytest.mark.parametrize(("find", "width", "percent"), [
    (shingle_join.similar_documents, 3, 90), (shingle_join.similar_documents, 5, 80), (minmax.near_duplicates, 3, 85),
])
def test_large_groups_of_near_copies(spark, monkeypatch, find, width, percent):
    monkeypatch.setattr(near_sets, "PART_SETS", 25)
    texts = _edited_copies()
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in texts.items()], "doc_id long, text string, component string, node long").repartition(4)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in find(docs, width=width, percent=percent).collect()}
    assert found == _linked(texts, width, percent)


def test_near_duplicates_with_odd_ids(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(None, text), (None, text), (3, text), (3, "another text altogether"), (5, text + " more"), (7, None)]
    found = minmax.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in found if r.doc_id is not None) == [(3, 3, True), (3, 3, True), (5, 3, False), (7, 7, True)]
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)] * 2
    assert minmax.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_minmax_values_estimate_similarity():
    rng = np.random.default_rng(2)
    both, rest = rng.integers(0, 1 << 63, 300, dtype=np.uint64), rng.integers(0, 1 << 63, 200, dtype=np.uint64)
    values = minmax.minmax_values([np.concatenate([both, rest[:100]]), np.concatenate([both, rest[100:]])], 2000)
    assert abs((values[0] == values[1]).mean() - 0.6) < 0.04


def _clusters(rows, width, clusters, iterations, seed):
    """The contract of the operator in plain Python integers."""
    kept = [(i, [int(np.floor(1024 * x)) for x in v]) for i, v in rows if v is not None and len(v) == width and all(x is not None and np.isfinite(x) for x in v)]
    drawn = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    middle = [v for _, v in drawn[:clusters]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    assign = lambda: [min((distance(v, c), k) for k, c in enumerate(middle)) for _, v in kept]
    for _ in range(iterations):
        of = [k for _, k in assign()]
        for k in range(len(middle)):
            own = [v for (_, v), c in zip(kept, of, strict=True) if c == k]
            if own:
                middle[k] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    found = assign()
    total = lambda k: sum(d for d, c in found if k in (None, c))
    digest = lambda c: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
    return sorted((i, k, d, total(k), total(None), digest(middle[k])) for (i, _), (d, k) in zip(kept, found, strict=True))


@pytest.mark.parametrize("count", [0, 1, 5, 300])
def test_clusters_of_vectors(spark, count):
    rng = random.Random(count)
    middles = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in rng.choice(middles)]) for i in range(count)]
    # Repeated and nearly flat vectors give pivots in the space of others.
    rows += [(1000 + i, rows[i % 3][1]) for i in range(min(count, 40))]
    odd = [(2000, None), (2001, []), (2002, [1.0] * 5), (2003, [1.0] * 5 + [None]), (2004, [1.0] * 5 + [float("nan")]), (2005, [float("-inf")] * 6)]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows + odd], "vec_id long, embedding array<double>, cluster int").repartition(3)
    found = centroids.cluster_vectors(df, width=6, clusters=4, iterations=5)
    assert sorted(map(tuple, found.collect())) == _clusters(rows + odd, 6, 4, 5, 3)


def test_bounds_hold_the_distance_and_leave_out_centroids():
    rng = np.random.default_rng(5)
    middles = rng.normal(0, 500, (8, 32))
    x = np.concatenate([rng.normal(m, 40, (50, 32)) for m in middles]).astype(np.int64)
    simplex = centroids.Simplex(np.vstack([x[::37], x[:2]]))
    a = simplex.apexes(x)
    exact = ((x[:, None] - x[None]) ** 2).sum(-1)
    low = ((a[:, None] - a[None]) ** 2).sum(-1)
    assert (low <= exact + 1).all() and (low + 4 * a[:, None, -1] * a[None, :, -1] >= exact - 1).all()
    assert centroids.nearest(x, a, x[::50], a[::50])[2] < 0.5 * len(x) * 8


def _runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:], strict=False)]
        start = 0
        while start < len(same):
            end = start
            while end < len(same) and same[end]:
                end += 1
            if end + period - start >= max(6, 4 * period) and end > start:
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_periodic_runs(spark):
    rng = random.Random(9)
    texts = dict(enumerate(ODD))
    for i in range(len(ODD), 400):
        words = [rng.choice("aAbcdé"[: rng.choice([2, 3, 6])]) for _ in range(rng.randint(0, 30))]
        for _ in range(rng.randint(0, 3)):
            words += (words[rng.randint(0, len(words)) :][:9] or ["z"]) * rng.randint(1, 7) + ["end"] * rng.randint(0, 2)
        texts[i] = rng.choice([" ", "\n", " \t"]).join(words)
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, start int").repartition(3)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in runs.periodic_runs(docs).collect():
        words = (texts[r.doc_id] or "").split()
        want = _runs(words)
        best = min(want, key=lambda x: (-x[1], x[0], x[2]), default=None)
        dropped = {k for s, n, p in want for k in range(s + p, s + n)}
        assert tuple(r)[1:] == (
            len(want), *((*best, 1000 * best[1] // best[2]) if best else [None] * 4), digest("".join(f"{s},{n},{p}\n" for s, n, p in want)),
            digest(" ".join(w for k, w in enumerate(words) if k not in dropped)),
        )
    assert runs.periodic_runs(docs.limit(0)).collect() == []


def test_words_of_long_texts(monkeypatch):
    import pyarrow as pa

    from sharescope.llm import words

    text = " ".join(f"word{i}" for i in range(3000)) + " " + "y" * 5000 + " end"
    want = next(words.hashed_words(pa.array([text])))[2]
    monkeypatch.setattr(words, "SLICE_BYTES", 1000)
    words._tables.cache_clear()
    found = next(words.hashed_words(pa.array([text])))
    words._tables.cache_clear()
    assert (found[2] == want).all() and found[3].tolist() == [0, 3002]
