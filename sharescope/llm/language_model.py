"""Log probability of texts under a hierarchical Pitman-Yor language model.

Every word is drawn from the restaurant of its context, the word before it; a text's
first word has the end of a text as context. All contexts share one parent restaurant
over words, whose own base is uniform. The customers are the words of the training
texts; how they share tables is sampled by Gibbs sweeps, each of which seats the
customers of a dish anew given all others. The tables of a context are the parent's
customers.

Texts are packed once into chunks of token numbers with a vocabulary of hashes. The
counts of all pairs of context and word form a matrix that is cut into blocks by
ranges of both hashes, so that the pairs of a very frequent word are spread over many
blocks. Before that, words get numbers that keep the order and range of their hashes
but follow one another, as these take far less room in the messages that follow.
What concerns a single word, its tables as a context and its customers in the
parent restaurant, is summed up by ranges of hashes between the sweeps. Neither the
vocabulary nor the counts ever meet in one place; only overall totals pass the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from math import ceil, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import released, settled as settled_rows
from .words import hashed_words

# Tokens of a chunk and of a block: a task holds several numbers for each.
CHUNK_TOKENS = 2_000_000
OWNER_TOKENS = 2_000_000
# Discount and strength of the contexts' restaurants and of their parent.
DISCOUNT, STRENGTH = 0.7, 20.0
PARENT_DISCOUNT, PARENT_STRENGTH = 0.75, 100.0
BURN_IN, SAMPLES = 2, 3
END = np.uint64(0xE4D0_0E4D_0E4D_0E4D)
_STATE = "block long, words binary, contexts binary, word binary, context binary, customers binary, tables binary, sums binary"
# Chunks and blocks are rows of many megabytes.
settled = partial(settled_rows, large_rows=True)
_KINDS = (np.uint64, np.uint64, np.int32, np.int32, np.int32, np.int32, np.int32)


def _packed(x: np.ndarray) -> bytes:
    """The array's bytes by their place in a number, so that those that hardly vary stand together and compress well."""
    return np.ascontiguousarray(x).view(np.uint8).reshape(len(x), x.itemsize).T.tobytes()


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(size, len(packed) // size).T).view(kind).reshape(-1)


def _pack(id_type: pa.DataType):
    def row(chunk: int, ids: list, held: list, sizes: list, words: list) -> pa.RecordBatch:
        vocabulary, tokens = np.unique(np.concatenate(words), return_inverse=True)
        one = lambda x, kind: pa.array([x], kind)
        return pa.RecordBatch.from_arrays(
            [one(chunk, pa.int64()), one(ids, pa.list_(id_type)), one(held, pa.list_(pa.bool_())), one(_packed(np.concatenate(sizes).astype(np.int64)), pa.binary()),
             one(_packed(vocabulary), pa.binary()), one(_packed(tokens.astype(np.int32)), pa.binary()),
             one(int(np.concatenate(sizes)[~np.array(held, bool)].sum()), pa.int64())],
            ["chunk", "ids", "held", "sizes", "words", "tokens", "learnt"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, total = TaskContext.get().partitionId() << 24, 0
        ids, held, sizes, words = [], [], [], []
        for batch in batches:
            for first, end, hashes, bounds in hashed_words(batch.column(2)):
                ids += batch.column(0).slice(first, end - first).to_pylist()
                held += batch.column(1).slice(first, end - first).to_pylist()
                words.append(np.insert(hashes, bounds[1:], END))
                sizes.append(np.diff(bounds) + 1)
                total += len(words[-1])
                if total >= CHUNK_TOKENS:
                    yield row(chunk, ids, held, sizes, words)
                    chunk, total, ids, held, sizes, words = chunk + 1, 0, [], [], [], []
        if ids:
            yield row(chunk, ids, held, sizes, words)

    return run


def _read(r) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A chunk's sizes, words, tokens and, for each token, whether it is learnt from."""
    sizes = _unpacked(r.sizes, np.int64)
    return sizes, _joined(r.words, np.uint64), _unpacked(r.tokens, np.int32), np.repeat(~np.asarray(r.held, bool), sizes)


def _pairs(words: np.ndarray, tokens: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A chunk's distinct pairs in order of their blocks: context, word and block of each, and each token's pair."""
    # Every text ends with the end token, which so stands before the next text's first word, and the last one before the chunk's first.
    before = np.roll(tokens, 1).astype(np.int64)
    part = _range(words, side * side) // side
    # With the block in front of a pair's number, one sort puts the pairs in order of their blocks.
    pairs, which = np.unique(((part * side)[tokens] + part[before]) * len(words) ** 2 + before * len(words) + tokens, return_inverse=True)
    block, pairs = np.divmod(pairs, len(words) ** 2)
    context, word = np.divmod(pairs, len(words))
    return context, word, block, which


def _range(words: np.ndarray, ranges: int) -> np.ndarray:
    """The range of hashes that each word is in; it never falls from one word to a larger one."""
    return (((words >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)).astype(np.int64)


def _cut(keys: np.ndarray) -> list[tuple[int, slice]]:
    """The distinct values of a sorted array and where each stands."""
    found, starts = np.unique(keys, return_index=True)
    return [(int(k), slice(a, b)) for k, a, b in zip(found, starts, [*starts[1:], len(keys)], strict=True)]


def _found(known: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each asked value in the sorted known ones, and whether it is there."""
    if not len(known):
        return np.zeros(len(asked), np.int64), np.zeros(len(asked), bool)
    place = np.minimum(np.searchsorted(known, asked), len(known) - 1)
    return place, known[place] == asked


def _joined(column, kind) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(_unpacked(b, kind) for b in column)])


def _vocabularies(ranges: int):
    """Each chunk's words by range."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for p in parts:
            for r in p.itertuples():
                words = _unpacked(r.words, np.uint64)
                yield pd.DataFrame([(r.chunk, k, _packed(words[at])) for k, at in _cut(_range(words, ranges))], columns=["chunk", "range", "words"])

    return run


def _numbered(ranges: int):
    """The numbers of a range's words: the range's first hash and those after it, in order of the words' hashes."""

    def run(sent: pd.DataFrame) -> pd.DataFrame:
        k, words = int(sent["range"].iloc[0]), np.unique(_joined(sent["words"], np.uint64))
        first = np.uint64(-(-(k << 32) // ranges) << 32)
        numbers = [_packed(first + np.searchsorted(words, _unpacked(w, np.uint64)).astype(np.uint64)) for w in sent["words"]]
        return sent.assign(words=numbers)

    return run


def _pair_counts(side: int):
    def counted(r) -> pd.DataFrame:
        _, words, tokens, learn = _read(r)
        context, word, block, which = _pairs(words, tokens, side)
        counts = np.bincount(which[learn], minlength=len(block)).astype(np.int32)
        del tokens, learn, which
        rows = []
        for b, at in _cut(block):
            own, place = np.unique(word[at], return_inverse=True)
            before, each = np.unique(context[at], return_counts=True)
            arrays = (words[own], words[before], place.astype(np.int32), each.astype(np.int32), counts[at])
            rows.append((r.chunk, b, *map(_packed, arrays)))
        return pd.DataFrame(rows, columns=["chunk", "block", "words", "contexts", "places", "each", "counts"])

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for p in parts:
            # A chunk's arrays are freed before the next chunk's are made.
            yield from map(counted, p.itertuples())

    return run


def _word_counts(side: int):
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for p in parts:
            for r in p.itertuples():
                _, words, tokens, learn = _read(r)
                counts = np.bincount(tokens[learn], minlength=len(words))
                yield pd.DataFrame([(r.chunk, k, _packed(words[at]), _packed(counts[at])) for k, at in _cut(_range(words, side * side))], columns=["chunk", "range", "words", "counts"])

    return run


def _opened_pairs(m) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A message's words and contexts, and for each pair the places of its word and context."""
    contexts = _unpacked(m.contexts, np.uint64)
    return _unpacked(m.words, np.uint64), contexts, _unpacked(m.places, np.int32), np.repeat(np.arange(len(contexts)), _unpacked(m.each, np.int32))


def _used(values: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values that ``at`` points to, and where it points among these."""
    used = np.zeros(len(values), bool)
    used[at] = True
    return values[used], (np.cumsum(used) - 1)[at]


def _gathered(messages: pd.DataFrame) -> pd.DataFrame:
    """A block's counts of all chunks, with one table for each pair to begin with."""
    words, contexts = (np.unique(_joined(messages[c], np.uint64)) for c in ("words", "contexts"))
    keys = []
    for m in messages.itertuples():
        own, before, w, u = _opened_pairs(m)
        keys.append(np.searchsorted(words, own)[w] * len(contexts) + np.searchsorted(contexts, before)[u])
    counts, keys = _joined(messages["counts"], np.int32), np.concatenate(keys)
    pairs, which = np.unique(keys[counts > 0], return_inverse=True)
    customers = np.bincount(which, counts[counts > 0], minlength=len(pairs))
    word, context = np.divmod(pairs, len(contexts))
    (words, word), (contexts, context) = _used(words, word), _used(contexts, context)
    return _row(messages["block"].iloc[0], words, contexts, word, context, customers, np.ones(len(pairs)), np.zeros(len(pairs)))


def _row(block: int, *arrays: np.ndarray) -> pd.DataFrame:
    row = (block, *(_packed(x.astype(k)) for x, k in zip(arrays, _KINDS, strict=True)))
    return pd.DataFrame([row], columns=[c.split()[0] for c in _STATE.split(", ")])


def seated(customers: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables taken by each dish's customers, who sit down one after another.

    ``opening`` is the weight of a new table. From the 64th customer on they come in
    groups of a sixteenth of those seated, within which the odds hardly change.
    """
    order = np.argsort(-customers, kind="stable")
    many, weight = customers[order], opening[order]
    tables, i = np.minimum(many, 1).astype(float), 1
    while (n := int(np.searchsorted(-many, -i, "left"))) > 0:
        step = max(1, i // 16) if i >= 64 else 1
        group = np.minimum(many[:n] - i, step)
        chance = weight[:n] / (np.maximum(i - discount * tables[:n], 0) + weight[:n])
        tables[:n] += rng.binomial(group, chance)
        i += step
    out = np.empty(len(customers), np.int64)
    out[order] = tables
    return out


def _opened_state(s) -> tuple[np.ndarray, ...]:
    return tuple(_unpacked(b, k) for b, k in zip(s[1:], _KINDS, strict=True))


def _tables(side: int):
    """Each block's tables by word and by context, sent to the ranges of these."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for p in parts:
            for s in p.itertuples(index=False):
                words, contexts, word, context, _, tables, _ = _opened_state(s)
                rows = []
                for as_word, hashes, at in ((True, words, word), (False, contexts, context)):
                    n = np.bincount(at, tables, minlength=len(hashes)).astype(np.int32)
                    rows += [(k, s.block, as_word, _packed(hashes[cut]), _packed(n[cut])) for k, cut in _cut(_range(hashes, side * side))]
                yield pd.DataFrame(rows, columns=["range", "block", "as_word", "words", "tables"])

    return run


_BOOK = "range long, block long, as_word boolean, words binary, shares binary, tables binary, guests long, own long, known long"


def _booked(totals: dict | None, turn: int):
    """Sums up a range's words and seats the parent's customers, at one table a word to begin with.

    A row without a block holds the range's words, with their share of the parent and
    their tables as contexts; the others bring each block what it needs of these.
    """

    def run(sent: pd.DataFrame) -> pd.DataFrame:
        k = int(sent["range"].iloc[0])
        words = np.unique(_joined(sent["words"], np.uint64))
        n = {True: np.zeros(len(words), np.int64), False: np.zeros(len(words), np.int64)}
        places = []
        for m in sent.itertuples():
            places.append(np.searchsorted(words, _unpacked(m.words, np.uint64)))
            n[bool(m.as_word)][places[-1]] += _unpacked(m.tables, np.int32)
        guests, opened = n[True], n[False]
        own = np.minimum(guests, 1)
        if totals:
            own = seated(guests, np.full(len(words), _fresh(totals)), PARENT_DISCOUNT, np.random.default_rng([turn, k, 1]))
        shares = guests - PARENT_DISCOUNT * own
        rows = [(k, None, None, _packed(words), _packed(shares), _packed(opened), guests.sum(), own.sum(), len(words))]
        for m, at in zip(sent.itertuples(), places, strict=True):
            rows.append((k, m.block, m.as_word, None, _packed(shares[at]) if m.as_word else None, None if m.as_word else _packed(opened[at]), 0, 0, 0))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in _BOOK.split(", ")]).astype({"block": "Int64", "as_word": "boolean"})

    return run


def _fresh(totals: dict) -> float:
    """The weight of a word's new table in the parent restaurant."""
    return (PARENT_STRENGTH + PARENT_DISCOUNT * totals["own"]) * totals["base"]


def _totals(book: DataFrame) -> dict:
    """The parent's customers and tables, and the known words."""
    n = book.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("guests", "own", "known"))).first()
    return {"guests": n.guests, "own": n.own, "known": n.known, "base": 1 / (n.known + 1)}


def _sweep(totals: dict, turn: int):
    def run(state: pd.DataFrame, book: pd.DataFrame) -> pd.DataFrame:
        s = next(state.itertuples(index=False))
        words, contexts, word, context, customers, _, sums = _opened_state(s)
        book = book.sort_values("range")
        as_word = book["as_word"].astype(bool)
        likely = (_joined(book["shares"][as_word], np.float64) + _fresh(totals)) / (PARENT_STRENGTH + totals["guests"])
        opened = _joined(book["tables"][~as_word], np.int64)
        tables = seated(customers, (STRENGTH + DISCOUNT * opened[context]) * likely[word], DISCOUNT, np.random.default_rng([turn, int(s.block)]))
        return _row(s.block, words, contexts, word, context, customers, tables, sums + tables if turn >= BURN_IN else sums)

    return run


def _seen(messages: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
    """What the customers of each asked pair weigh, averaged over the samples."""
    words, contexts, word, context, customers, _, sums = _opened_state(next(state.itertuples(index=False)))
    pairs, weight = word.astype(np.int64) * len(contexts) + context, customers - DISCOUNT * sums / SAMPLES
    out = []
    for m in messages.itertuples():
        own, before, w, u = _opened_pairs(m)
        (own, is_word), (before, is_context) = _found(words, own), _found(contexts, before)
        place, there = _found(pairs, own[w] * len(contexts) + before[u])
        there &= is_word[w] & is_context[u]
        seen = np.zeros(len(there), np.float32)
        seen[there] = weight[place[there]]
        out.append((m.chunk, m.block, _packed(seen)))
    return pd.DataFrame(out, columns=["chunk", "part", "seen"])


def _known(fresh: list[float], guests: list[int]):
    """Each asked word's count, and for each sample its chance in the parent restaurant and its tables as a context."""

    def run(asked: pd.DataFrame, books: pd.DataFrame) -> pd.DataFrame:
        words = _unpacked(books["words"].iloc[0], np.uint64) if len(books) else np.zeros(0, np.uint64)
        # The last place stands for all words that aren't known.
        counts, shares, tables = np.zeros(len(words) + 1, np.int64), np.zeros((len(words) + 1, SAMPLES)), np.zeros((len(words) + 1, SAMPLES), np.float32)
        for b in books.itertuples():
            shares[:-1, b.sample] = _unpacked(b.shares, np.float64)
            tables[:-1, b.sample] = _unpacked(b.tables, np.int64)
        places = []
        for m in asked.itertuples():
            place, there = _found(words, _unpacked(m.words, np.uint64))
            places.append(np.where(there, place, len(words)))
            np.add.at(counts, places[-1], _unpacked(m.counts, np.int64))
        likely = ((shares + fresh) / (PARENT_STRENGTH + np.array(guests))).astype(np.float32)
        out = [(m.chunk, m.range, _packed(counts[at]), _packed(likely[at].ravel()), _packed(tables[at].ravel())) for m, at in zip(asked.itertuples(), places, strict=True)]
        return pd.DataFrame(out, columns=["chunk", "part", "counts", "likely", "tables"])

    return run


def _scores(side: int, total: int, known: int):
    def run(chunks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        r = next(chunks.itertuples())
        sizes, words, tokens, _ = _read(r)
        context, word, _, which = _pairs(words, tokens, side)
        answers = answers.sort_values("part")
        of_pairs, of_words = answers[answers["seen"].notna()], answers[answers["seen"].isna()]
        counts, likely, tables = (_joined(of_words[c], k) for c, k in (("counts", np.int64), ("likely", np.float32), ("tables", np.float32)))
        likely, tables = likely.reshape(-1, SAMPLES), tables.reshape(-1, SAMPLES)
        # Each sample has a probability of its own for the word; ``seen`` is that part's average already.
        backed = sum((STRENGTH + DISCOUNT * tables[context, k]) * likely[word, k] for k in range(SAMPLES)) / SAMPLES
        # Every training word is followed by another or the end, so a context has as many customers as it has occurrences.
        chances = np.log10((_joined(of_pairs["seen"], np.float32) + backed) / (STRENGTH + counts[context]))
        starts = np.cumsum(sizes) - sizes
        add = lambda x: np.add.reduceat(x, starts)
        base = np.log10((counts + 1) / (total + known + 1))
        return pd.DataFrame({
            "id": list(r.ids), "held_out": list(r.held), "n_tokens": sizes, "n_known": add((counts > 0)[tokens].astype(np.int64)),
            "train_tokens": total, "base_score": add(base[tokens]), "score": add(chances[which]),
        })

    return run


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the log10 probability of its text.

    Words are cut at white space, with A to Z as a to z; each text ends with one more
    token, the only one of a null or empty text. Rows where ``held_out`` is true or
    null are scored but not learnt from. ``base_score`` is that of single words with
    one added to each count, ``score`` that of the model, ``n_known`` the tokens found
    in training texts. Perplexity is 10 ** (-score / n_tokens). With nothing to learn
    from, all words are equally likely. No rows give no rows.
    """
    kind = docs.schema[id_col].dataType
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(True)).alias("held"), F.col(text_col).alias("text"))
    id_type = rows.select("id").limit(0).toArrow().schema.field(0).type
    chunks = settled(rows.mapInArrow(released(_pack(id_type)), f"chunk long, ids array<{kind.simpleString()}>, held array<boolean>, sizes binary, words binary, tokens binary, learnt long"), "token-chunks")
    total = chunks.agg(F.sum("learnt")).first()[0] or 0
    # As many ranges of words as blocks, and as many blocks to a side as ranges to a block.
    side = ceil(sqrt(1 + total // OWNER_TOKENS))
    message = "chunk long, range long, words binary"
    numbers = chunks.select("chunk", "words").mapInPandas(released(_vocabularies(side * side)), message).groupBy("range").applyInPandas(_numbered(side * side), message)
    numbers = numbers.groupBy("chunk").agg(F.array_sort(F.collect_list(F.struct("range", "words"))).alias("words"))
    chunks = settled(chunks.drop("words").join(numbers.select("chunk", F.col("words.words")), "chunk"), "token-chunks", chunks)

    pairs = settled(chunks.mapInPandas(released(_pair_counts(side)), "chunk long, block long, words binary, contexts binary, places binary, each binary, counts binary"), "pair-counts")
    state = settled(pairs.groupBy("block").applyInPandas(_gathered, _STATE), "seating")
    tables = "range long, block long, as_word boolean, words binary, tables binary"
    summed = lambda totals, turn: state.mapInPandas(released(_tables(side)), tables).groupBy("range").applyInPandas(_booked(totals, turn), _BOOK)
    book = settled(summed(None, 0), "word-tables")
    totals, samples, fresh, guests = _totals(book), [], [], []
    for turn in range(BURN_IN + SAMPLES):
        seating = state.groupBy("block").cogroup(book.where("block is not null").groupBy("block")).applyInPandas(_sweep(totals, turn), _STATE)
        state = settled(seating, "seating", state)
        book = settled(summed(totals, turn), "word-tables", None if samples else book)
        totals = _totals(book)
        if turn >= BURN_IN:
            samples.append(book.where("block is null").select("range", "words", "shares", "tables", F.lit(turn - BURN_IN).alias("sample")))
            fresh.append(_fresh(totals))
            guests.append(totals["guests"])
    seen = pairs.groupBy("block").cogroup(state.groupBy("block")).applyInPandas(_seen, "chunk long, part long, seen binary")
    seen = settled(seen, "pair-answers", pairs)
    asked = chunks.mapInPandas(released(_word_counts(side)), "chunk long, range long, words binary, counts binary")
    known = asked.groupBy("range").cogroup(reduce(DataFrame.unionByName, samples).groupBy("range"))
    known = known.applyInPandas(_known(fresh, guests), "chunk long, part long, counts binary, likely binary, tables binary")
    known = settled(known, "word-answers", state)
    answers = known.unionByName(seen, allowMissingColumns=True)
    result = f"id {kind.simpleString()}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scores = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(_scores(side, total, totals["known"]), result)
    return settled(scores, "text-scores").withColumnRenamed("id", id_col)
