"""Credentials in texts, by fixed patterns and by formats learnt from what they find.

Three patterns find passwords and keys by the name before them, access key ids and
long hexadecimal strings. What they find is labelled by pattern, and from a bounded
sample of it one probabilistic automaton is inferred for each label: the strings
form a prefix tree whose states are merged while their continuations are
statistically compatible. Every other token that is long enough is then scored by how
likely an automaton is to write a string of its form, and compared with one inferred in
the same way from a sample of these tokens, which are ordinary words as a rule.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import settled

KINDS = ("assign", "access", "hex", "format")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
# Tokens that the automata judge are as long as the shortest labelled strings.
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{12,}")
# A text without a match of this has neither a pattern's match nor a token to judge.
_WORTH = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|[A-Za-z0-9+/_=-]{12}"""
# Labelled strings of each kind that the automata are inferred from, at most.
LEARNT = 1000
# States differ when a share differs by more than chance allows at this level.
ALPHA = 0.01
# Visits that each state is taken to have had besides those seen, so that few strings aren't taken for a rule.
UNSEEN = 8
# The share of labelled strings that may score below the limit for others.
MISSED = 0.02


def base_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, end, kind, value) of each pattern's matches that are long enough."""
    out = [(m.start(), m.end(), 0, m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    out += [(m.start(), m.end(), 1, m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    out += [(m.start(), m.end(), 2, m[0]) for m in _HEX.finditer(text)]
    return sorted(out)


_FORMS = str.maketrans(
    string.digits + string.ascii_letters, "0" * 10 + "a" * 6 + "z" * 20 + "A" * 6 + "Z" * 20
)


def form(value: str) -> str:
    """A string's characters as classes: digits, letters up to f, other letters, by case; others as they are."""
    return value.translate(_FORMS)


class Automaton:
    """A deterministic probabilistic automaton inferred from strings by state merging.

    Every visit to a state ends there or uses one of its arcs, so the chances out of
    a state add up to 1.
    """

    def __init__(self, strings: list[str], alpha: float = ALPHA):
        self.count, self.stop, self.next, self.uses = [0], [0], [{}], [{}]
        self.slack = math.sqrt(0.5 * math.log(2 / alpha))
        for s in strings:
            state = 0
            self.count[0] += 1
            for c in s:
                if c not in self.next[state]:
                    self.next[state][c] = len(self.count)
                    self.count.append(0)
                    self.stop.append(0)
                    self.next.append({})
                    self.uses.append({})
                self.uses[state][c] = self.uses[state].get(c, 0) + 1
                state = self.next[state][c]
                self.count[state] += 1
            self.stop[state] += 1
        self._merge_states()
        self.limit = math.inf
        scores = sorted(self.score(s) for s in strings)
        if scores:
            self.limit = scores[int(len(scores) * MISSED)]

    def _merge_states(self) -> None:
        kept, known = [0], {0}
        while True:
            # Of the states next to those kept, the most visited one is merged or kept.
            open_arcs = [(s, c) for s in kept for c in sorted(self.next[s]) if self.next[s][c] not in known]
            if not open_arcs:
                return
            source, symbol = max(open_arcs, key=lambda a: self.count[self.next[a[0]][a[1]]])
            state = self.next[source][symbol]
            match = next((s for s in kept if self._compatible(s, state)), None)
            if match is None:
                kept.append(state)
                known.add(state)
            else:
                self.next[source][symbol] = match
                self._fold(match, state)

    def _compatible(self, a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self.count[a], self.count[b]
            most = self.slack * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.stop[a] / n - self.stop[b] / m) > most:
                return False
            for c in self.next[a].keys() | self.next[b].keys():
                if abs(self.uses[a].get(c, 0) / n - self.uses[b].get(c, 0) / m) > most:
                    return False
                x, y = self.next[a].get(c), self.next[b].get(c)
                if x is not None and y is not None and y != x:
                    todo.append((x, y))
        return True

    def _fold(self, into: int, tree: int) -> None:
        todo = [(into, tree)]
        while todo:
            a, b = todo.pop()
            self.count[a] += self.count[b]
            self.stop[a] += self.stop[b]
            for c, y in self.next[b].items():
                self.uses[a][c] = self.uses[a].get(c, 0) + self.uses[b][c]
                if c in self.next[a]:
                    todo.append((self.next[a][c], y))
                else:
                    self.next[a][c] = y

    def score(self, written: str) -> float:
        """The mean log likelihood of the string's characters and its end; minus infinity if it can't be written."""
        state, total = 0, 0.0
        for c in written:
            used = self.uses[state].get(c)
            if used is None:
                return -math.inf
            total += math.log(used / (self.count[state] + UNSEEN))
            state = self.next[state][c]
        return (total + math.log(self.stop[state] / (self.count[state] + UNSEEN))) / (len(written) + 1) if self.stop[state] else -math.inf


def looks_secret(token: str, automata: list[Automaton], ordinary: Automaton) -> bool:
    """Whether an automaton of credentials writes the token's form as readily as its own, and more so than that of other tokens."""
    written = form(token)
    best = max((s for a in automata if (s := a.score(written)) >= a.limit), default=-math.inf)
    return best > ordinary.score(written)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        worth = pc.fill_null(pc.match_substring_regex(batch.column(1), _WORTH), False).to_numpy(zero_copy_only=False)
        texts, found, tokens = batch.column(1), [[] for _ in worth], [[] for _ in worth]
        for i in worth.nonzero()[0]:
            text = texts[int(i)].as_py()
            spans = base_spans(text)
            found[i] = [{"start": a, "end": b, "kind": k, "value": v} for a, b, k, v in spans]
            for m in _TOKEN.finditer(text):
                if not any(a < m.end() and m.start() < b for a, b, _, _ in spans):
                    tokens[i].append({"start": m.start(), "end": m.end(), "kind": 3, "value": m[0]})
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32()), ("value", pa.string())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind), pa.array(tokens, kind)], ["id", "found", "tokens"])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", learnt: int = LEARNT) -> DataFrame:
    """One row per row of ``docs``: the id and ``spans``, an array of (start, end, kind).

    Positions count code points, the end is exclusive and spans are ordered by start
    and kind (0 assign, 1 access, 2 hex, 3 format). Every pattern's matches are
    listed, overlapping ones of different kinds too; ``format`` spans overlap none of
    them. Null and empty texts have none. The automata learn from at most ``learnt``
    distinct strings of each kind, drawn by hash, and as many other tokens; without any
    string of a kind, that kind has no automaton. Whole texts of any length are scanned once.
    """
    span = "array<struct<start:int,end:int,kind:int,value:string>>"
    kind = docs.schema[id_col].dataType.simpleString()
    found = settled(docs.select(id_col, text_col).mapInArrow(_scan, f"id {kind}, found {span}, tokens {span}"), "secret-candidates")
    labelled = found.select(F.explode("found").alias("s")).select("s.kind", "s.value").distinct()
    automata = []
    for k in range(3):
        drawn = labelled.where(F.col("kind") == k).orderBy(F.xxhash64("value"), "value").limit(learnt).collect()
        if drawn:
            automata.append(Automaton([form(r.value) for r in drawn]))
    others = found.select(F.explode("tokens.value").alias("value")).distinct() if automata else None
    drawn = others.orderBy(F.xxhash64("value"), "value").limit(learnt).collect() if automata else []
    ordinary = Automaton([form(r.value) for r in drawn])

    def judged(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for p in parts:
            spans = []
            for known, tokens in zip(p["found"], p["tokens"], strict=True):
                more = [t for t in tokens if looks_secret(t["value"], automata, ordinary)] if automata else []
                spans.append([{k: s[k] for k in ("start", "end", "kind")} for s in sorted([*known, *more], key=lambda s: (s["start"], s["kind"]))])
            yield pd.DataFrame({"id": p["id"], "spans": spans})

    # Only rows with tokens need Python again.
    plain = found.where(F.size("tokens") == 0).select("id", F.transform("found", lambda s: F.struct(s["start"], s["end"], s["kind"])).alias("spans"))
    scored = found.where(F.size("tokens") > 0).mapInPandas(judged, f"id {kind}, spans array<struct<start:int,end:int,kind:int>>")
    return plain.union(scored).withColumnRenamed("id", id_col)


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``find_secrets`` as counts per pattern and spans written as ``kind:start:end``."""
    names = F.array(*map(F.lit, KINDS))
    written = lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    base = F.array_join(F.transform(F.filter("spans", lambda s: s["kind"] < 3), written), ",")
    return find_secrets(docs, id_col, text_col).select(
        id_col, count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(base, 256).alias("base_sha256"), F.array_join(F.transform("spans", written), ",").alias("spans"),
    )
