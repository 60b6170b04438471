"""Exact duplicates of texts, found by exchanging compressed fingerprints.

Two texts are equal when they are the same bytes after each run of white space
(space and the controls 0x09 to 0x0D) is replaced by one space; null counts as
empty. Only 64-bit fingerprints are exchanged between all partitions: each
sender gives the owner of a fingerprint range its sorted values in Golomb-Rice
code and gets back one bit per value, set when another sender has it too. The
whole texts of the rows so marked, and of no others, are then grouped by their
bytes, which Spark pre-aggregates on each side of the shuffle: a group of copies
of any size meets as one row per task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import settled

# Fingerprints that one owner compares, on average.
OWNER_FINGERPRINTS = 1_000_000


def rice_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Sorted uint64 values as (remainder bits, unary quotients, remainders) of their gaps."""
    gaps = np.diff(values, prepend=np.uint64(0))
    width = int(np.log2(max(1, int(values[-1]) // len(values)))) if len(values) else 0
    ends = np.cumsum((gaps >> np.uint64(width)).astype(np.int64) + 1)
    unary = np.zeros(int(ends[-1]) if len(ends) else 0, bool)
    unary[ends - 1] = True
    rest = np.zeros((len(gaps), width), bool)
    for bit in range(width):
        rest[:, bit] = (gaps >> np.uint64(bit)) & np.uint64(1)
    return width, np.packbits(unary).tobytes(), np.packbits(rest).tobytes()


def rice_decode(n: int, width: int, unary: bytes, rest: bytes) -> np.ndarray:
    """The values that ``rice_encode`` was given."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))[:n]
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(width)
    bits = np.unpackbits(np.frombuffer(rest, np.uint8))[: n * width].reshape(n, width)
    for bit in range(width):
        gaps |= bits[:, bit].astype(np.uint64) << np.uint64(bit)
    return np.cumsum(gaps, dtype=np.uint64)


def _owners_of(fingerprints: np.ndarray, owners: int) -> np.ndarray:
    return ((fingerprints >> np.uint64(32)) * np.uint64(owners)) >> np.uint64(32)


def _messages(owners: int):
    def send(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.unique(rows["fingerprint"].to_numpy().astype(np.uint64))
        cuts = np.searchsorted(_owners_of(values, owners), np.arange(owners + 1))
        out = []
        for owner in np.flatnonzero(np.diff(cuts)):
            own = values[cuts[owner] : cuts[owner + 1]]
            base = own[0]
            out.append((rows["sender"].iloc[0], owner, len(own), base.astype(np.int64), *rice_encode(own - base)))
        return pd.DataFrame(out, columns=["sender", "owner", "n", "base", "width", "unary", "rest"])

    return send


def _answers(messages: pd.DataFrame) -> pd.DataFrame:
    lists = [
        rice_decode(m.n, m.width, m.unary, m.rest) + np.int64(m.base).astype(np.uint64) for m in messages.itertuples()
    ]
    values, counts = np.unique(np.concatenate(lists), return_counts=True)
    shared = values[counts > 1]
    bitmaps = [np.packbits(np.isin(own, shared, assume_unique=True)).tobytes() for own in lists]
    return messages[["sender", "owner"]].assign(bitmap=bitmaps)


def _marked(owners: int):
    def mark(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        own = rows["fingerprint"].to_numpy().astype(np.uint64)
        values, where, counts = np.unique(own, return_inverse=True, return_counts=True)
        found = counts > 1
        cuts = np.searchsorted(_owners_of(values, owners), np.arange(owners + 1))
        for a in answers.itertuples():
            start, end = cuts[a.owner], cuts[a.owner + 1]
            found[start:end] |= np.unpackbits(np.frombuffer(a.bitmap, np.uint8))[: end - start].astype(bool)
        return rows.loc[found[where], ["key"]]

    return mark


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_fingerprints: int = OWNER_FINGERPRINTS
) -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Returns ``doc_id`` (named as ``id_col``), ``keep_id`` (the group's smallest
    id), ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text in
    UTF-8). Other columns of ``docs`` are not read. Rows that repeat an id are
    counted one by one, and all rows of a group that carry the smallest id are
    marked as kept; a null id is larger than any other. No rows give no rows.
    """
    key = F.col(id_col).alias("key")
    plain = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    read = docs.select(key, plain.alias("plain"))
    prints = settled(
        read.select("key", F.xxhash64("plain").alias("fingerprint"), F.sha2("plain", 256).alias("sha"))
        .withColumn("sender", F.spark_partition_id()),
        "fingerprints",
    )
    owners = 1 + prints.count() // owner_fingerprints
    lean = prints.select("key", "fingerprint", "sender")
    kind = docs.schema[id_col].dataType.simpleString()
    messages = lean.groupBy("sender").applyInPandas(
        _messages(owners), "sender int, owner int, n int, base long, width int, unary binary, rest binary"
    )
    answers = messages.groupBy("owner").applyInPandas(_answers, "sender int, owner int, bitmap binary")
    suspects = settled(
        lean.groupBy("sender").cogroup(answers.groupBy("sender")).applyInPandas(_marked(owners), f"key {kind}").distinct(),
        "suspects",
    ).withColumnRenamed("key", "suspect")
    groups = (
        read.join(suspects, F.col("key").eqNullSafe(F.col("suspect")), "left_semi")
        .groupBy("plain")
        .agg(F.min("key").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select(F.sha2("plain", 256).alias("sha"), "keep_id", "group_size")
    )
    return prints.join(settled(groups, "copies"), "sha", "left").select(
        F.col("key").alias(id_col),
        F.when(F.col("group_size").isNull(), F.col("key")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | F.col("key").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )
