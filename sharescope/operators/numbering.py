"""Numbering rows in a global order without moving them to one task.

A window with no partition would send every row to one task. Instead the rows
are range-partitioned and sorted by the order, the sorted result is
checkpointed so its partition bounds cannot change between the two passes
below, and each row's number is its index within its partition plus the number
of rows in earlier partitions. Only one count per partition reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharescope.runtime import shared_dir

_INDEX_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` sorted by ``order`` with ``name`` numbering rows from 1 in that order.

    Rows tied on every order column take consecutive numbers in any order.
    """
    shared_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_mid"), _INDEX_BITS)
    counts = sorted(
        (r.p, r.n) for r in tagged.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    # One offset per partition, empty ones included, so that a row finds its own by place.
    rows, offsets, running = dict(counts), [], 0
    for p in range(max(rows, default=-1) + 1):
        offsets.append(running)
        running += rows.get(p, 0)
    if not offsets:
        return tagged.drop("_mid").withColumn(name, F.lit(None).cast("long"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    number = F.get(F.lit(offsets).cast("array<long>"), part) + local + F.lit(1)
    return tagged.withColumn(name, number.cast("long")).drop("_mid")


def number_within(df: DataFrame, keys: list[str], order: list[Column], name: str) -> DataFrame:
    """Number rows from 1 within each group of ``keys``, in ``order``.

    A window partitioned by the keys would put each group in one task, so one
    group holding a large share of the rows would be numbered by a single
    task. Instead rows are numbered globally by (keys, order), which range
    partitioning spreads over many tasks even inside one group, and each row's
    number within its group is its global number minus the group's first one.
    The first numbers come from a partial-then-final ``min`` per group.
    """
    numbered = number_rows(df, [F.col(k) for k in keys] + order, "_global")
    firsts = numbered.groupBy(*keys).agg(F.min("_global").alias("_first"))
    return numbered.join(firsts, keys, "inner").withColumn(
        name, F.col("_global") - F.col("_first") + F.lit(1)
    ).drop("_global", "_first")
