"""Byte-level BPE encoding and decoding with an automaton over tokens.

The states of the automaton are tokens, and its paths are exactly the token sequences
that BPE produces. Its transitions are worked out when they are first asked for: a
token may follow another unless a merge would have joined them across their border.
That depends only on the tokens that made up the one's right edge and the other's left
edge, and on the merges between these; a table keeps the answers.

A word is encoded left to right by the longest arc that the table allows. Where no
arc leads on, the last one is taken back and the position closed, so that each
position is left at most once: the time is in proportion to the word's length,
however long it is. Decoding emits the bytes that the arcs carry.

Texts are cut into words as whole columns, by the kinds of neighbouring characters,
and each distinct word of a column is encoded once.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from .words import text_bytes

# White space is written out, as libraries differ on it.
_WHITE = r"\t-\r \x85\xa0  -     　"
OTHER, WHITE, LETTER, NUMBER = range(4)
# Distinct words whose encodings a process keeps, and the longest such word; others are encoded at each occurrence.
KEPT_WORDS = 500_000
KEPT_BYTES = 40
# Answers that the table of arcs keeps.
KEPT_PAIRS = 2_000_000


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level tokenizers write printable bytes as themselves and the others as code points from 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(2)
def arc_labels(path: str) -> list[bytes]:
    """The bytes that each token id of a tokenizer file stands for."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    symbols, added = _byte_of_symbol(), {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    labels = {i: bytes(map(symbols.__getitem__, t)) for t, i in spec["model"]["vocab"].items() if t not in added}
    labels |= {i: t.encode() for t, i in added.items()}
    return [labels.get(i, b"") for i in range(max(labels) + 1)]


@lru_cache(1)
def character_kinds() -> np.ndarray:
    """The kind of each code point. Byte-level tokenizers make words of characters of one kind."""
    kinds = np.zeros(0x110000, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, members in ((WHITE, f"[{_WHITE}]+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        kinds[np.frombuffer("".join(regex.findall(members, every)).encode("utf-32-le"), np.uint32)] = kind
    return kinds


@lru_cache(2)
def _arc_bytes(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The labels of all arcs one after another, and where each starts and its size."""
    labels = arc_labels(path)
    sizes = np.fromiter(map(len, labels), np.int64, len(labels))
    return np.frombuffer(b"".join(labels), np.uint8), np.cumsum(sizes) - sizes, sizes


def decode(path: str, ids: pa.Array) -> pa.Array:
    """The texts whose bytes the arcs carry; bytes that aren't UTF-8 become U+FFFD. Null ids give ''."""
    rows = np.append(0, np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False)))
    data, bounds = taken(*_arc_bytes(path), ids.flatten().to_numpy())
    parts = [None, pa.py_buffer(bounds[rows].astype(np.int64)), pa.py_buffer(data)]
    texts = pa.Array.from_buffers(pa.large_string(), len(ids), parts)
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array([t.decode("utf-8", "replace") for t in pa.Array.from_buffers(pa.large_binary(), len(ids), parts).to_pylist()], pa.string())
    return texts.cast(pa.string())


class TokenAutomaton:
    """The automaton of one tokenizer file, which encodes whole texts."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, labels = spec["model"]["vocab"], arc_labels(path)
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.gadget: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for k, merge in enumerate(spec["model"]["merges"]):
            u, v = merge if isinstance(merge, list) else merge.split(" ")
            whole = vocab[u + v]
            self.gadget[vocab[u], vocab[v]] = k
            self.parts.setdefault(whole, (k, vocab[u], vocab[v]))
        # Bytes are arcs from the start, and every merge adds one.
        special = set(added.values())
        self.arc = {b: i for i, b in enumerate(labels) if i not in special and (len(b) == 1 or i in self.parts)}
        # The longest arc that begins with three given bytes.
        self.reach: dict[bytes, int] = {}
        for label in self.arc:
            self.reach[label[:3]] = max(len(label), self.reach.get(label[:3], 0))
        self.added = {t.encode(): i for t, i in added.items()}
        self.specials = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None
        self.follows: dict[int, bool] = {}
        self.kept: dict[bytes, bytes] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens on one edge of a token's merge tree, each with the merge that ends it there."""
        out: list[tuple[int, float]] = [(token, float("inf"))]
        while (parts := self.parts.get(out[-1][0])) is not None:
            out.append((parts[side], parts[0]))
        return out

    def may_follow(self, left: int, right: int) -> bool:
        """Whether the state after ``left`` has an arc ``right``: no gadget closed it."""
        known, starts = True, self._edge(right, 1)
        for u, u_ends in self._edge(left, 2):
            for v, v_ends in starts:
                k = self.gadget.get((u, v))
                # Of equal merges the one further left comes first: it wins over v's own and yields to u's own.
                if k is not None and k < u_ends and k <= v_ends:
                    known = False
        if len(self.follows) < KEPT_PAIRS:
            self.follows[left << 32 | right] = known
        return known

    def word(self, data: bytes) -> bytes:
        """The token ids of one pre-split word, as the bytes of 32-bit integers."""
        arc, follows, reach, n = self.arc, self.follows, self.reach, len(data)
        if (whole := arc.get(data)) is not None:
            return array("i", [whole]).tobytes()
        out, starts, closed = [], [], set()
        start, end = 0, min(n, reach.get(data[:3], 2))
        while start < n:
            while end > start:
                token = arc.get(data[start:end])
                if token is not None and end not in closed:
                    if not out:
                        break
                    known = follows.get(out[-1] << 32 | token)
                    if self.may_follow(out[-1], token) if known is None else known:
                        break
                end -= 1
            else:  # no arc leads on from here, so the arc that led here was too long
                closed.add(start)
                out.pop()
                start, end = starts.pop(), start - 1
                continue
            out.append(token)
            starts.append(start)
            start, end = end, min(n, end + reach.get(data[end : end + 3], 2))
        return array("i", out).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of whole texts one after another, and the bounds of each text's ids."""
        raw, own = text_bytes(texts)
        starts, first = self._starts(raw, own)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(own), np.int64)
        cuts = np.append(starts, len(raw))
        # Equal words are encoded once.
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(cuts), pa.py_buffer(raw)]).dictionary_encode()
        kept, distinct = self.kept, words.dictionary.to_pylist()
        coded = list(map(kept.get, distinct))
        for i, ids in enumerate(coded):
            if ids is None:
                w = distinct[i]
                coded[i] = ids = array("i", [self.added[w]]).tobytes() if w in self.added else self.word(w)
                if len(kept) < KEPT_WORDS and len(w) <= KEPT_BYTES:
                    kept[w] = ids
        ids, bounds = gathered(coded, 4, words.indices.to_numpy())
        return ids.view(np.int32), bounds[first] // 4

    def _starts(self, raw: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the words of UTF-8 texts begin that are cut at ``own``, and the bounds of each text's words."""
        if not len(raw):
            return np.zeros(0, np.int64), np.zeros(len(own), np.int64)
        whole, lead = raw.tobytes().decode(), np.flatnonzero((raw & 0xC0) != 0x80)
        points = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        n, own = len(points), np.searchsorted(lead, own)
        # One more place stands for the end, and two after it let a look ahead pass it.
        kind, edge = np.append(character_kinds()[points], np.zeros(3, np.uint8)), np.zeros(n + 3, bool)
        edge[own], edge[n:] = True, True
        inside = []
        if self.specials and self.specials.search(whole):
            for a, b in zip(own[:-1].tolist(), own[1:].tolist(), strict=True):
                inside += [m.span() for m in self.specials.finditer(whole, a, b)]
            edge[[x for span in inside for x in span]] = True
        start, white = edge[:n].copy(), kind == WHITE
        # A space belongs to the word after it. Of white space before a word, all but the last character is a word too.
        start[1:] |= (kind[1:n] != kind[: n - 1]) & (points[:-1] != 0x20)
        start |= white[:n] & ~white[1 : n + 1] & ~edge[1 : n + 1]
        # English endings are words if they follow an apostrophe that begins a word.
        for i in np.flatnonzero((points == 0x27) & start & (kind[1 : n + 1] == LETTER) & ~edge[1 : n + 1]).tolist():
            size = 1 if whole[i + 1] in "stmd" else 2 if whole[i + 1 : i + 3] in ("re", "ve", "ll") and not edge[i + 2] else 0
            if size:
                start[i + 1] = False
                if i + 1 + size < n:
                    start[i + 1 + size] = True
        for a, b in inside:
            start[a + 1 : b] = False
        found = np.flatnonzero(start)
        return lead[found], np.searchsorted(found, own)


def gathered(items: list[bytes], width: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the items that ``at`` points to one after another, and their bounds; each has a multiple of ``width`` bytes."""
    sizes = np.fromiter(map(len, items), np.int64, len(items)) // width
    data = np.frombuffer(b"".join(items), f"V{width}")
    return taken(data, np.cumsum(sizes) - sizes, sizes, at, width)


def taken(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, at: np.ndarray, width: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of ``data`` that ``at`` points to one after another, and their bounds in bytes."""
    each = sizes[at]
    bounds = np.append(0, np.cumsum(each))
    places = np.repeat(starts[at] - bounds[:-1], each) + np.arange(bounds[-1])
    return data[places].view(np.uint8), bounds * width


@lru_cache(2)
def automaton(path: str) -> TokenAutomaton:
    """The automaton of a tokenizer file, compiled once per process."""
    return TokenAutomaton(path)


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
