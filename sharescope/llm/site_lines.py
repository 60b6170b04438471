"""Removal of lines that many sites share.

A line is boilerplate when it stands on many distinct sites, however often each
repeats it. Every line that stands on more than one site gets a HyperLogLog sketch of
its sites, merged by aggregation. Only lines whose estimate is near the threshold are
counted exactly. No text is shuffled: what is found is brought to the texts as a table
of hashes of bounded size, or in several such tables one after another.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import settled

MIN_SITES = 5
# Estimates within this share of the threshold are counted exactly: several times the error of a sketch.
NEAR = 0.2
SKETCH_BITS = 10
# Hashes of lines that are brought to all texts at a time: a few megabytes.
TABLE_LINES = 250_000


def _hashed(line: Column) -> Column:
    return F.xxhash64(F.trim(F.regexp_replace(line, r"[\x20\x09-\x0D]+", " ")))


def widespread_lines(docs: DataFrame, text_col: str = "text", site_col: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of the lines found on at least ``min_sites`` distinct sites, with the number of sites.

    Lines are compared without white space at their ends and with single spaces
    inside; empty lines never count. Rows without a site form one site.
    """
    site = F.xxhash64(F.coalesce(F.col(site_col).cast("string"), F.lit("")), F.col(site_col).isNull())
    own = F.array_distinct(F.transform(F.split(F.col(text_col), "\n"), _hashed))
    hashes = settled(docs.select(site.alias("site"), F.array_remove(own, F.xxhash64(F.lit(""))).alias("lines")), "line-hashes")
    seen = hashes.select("site", F.explode("lines").alias("line"))
    several = seen.groupBy("line").agg(F.min("site").alias("a"), F.max("site").alias("b")).where("a != b").select("line")
    spread = seen.join(settled(several, "lines-of-several-sites"), "line").groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"))
    spread = settled(spread.where(F.col("sites") >= min_sites * (1 - NEAR)), "line-spread")
    near = settled(spread.where(F.col("sites") <= min_sites * (1 + NEAR)).select("line"), "lines-near-the-threshold")
    exact = seen.join(near, "line").distinct().groupBy("line").agg(F.count("*").alias("sites")).where(F.col("sites") >= min_sites)
    return spread.where(F.col("sites") > min_sites * (1 + NEAR)).unionByName(exact)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _tables(lines: DataFrame) -> list[tuple[DataFrame, int]]:
    """The hashes in tables of one row each, as an array of slots, with the number of slots."""
    count = lines.count()
    parts = 1 + count // TABLE_LINES
    slots = 1 + count // parts
    slot = F.pmod(F.shiftright("line", 20), F.lit(slots))
    placed = lines.groupBy(F.pmod("line", F.lit(parts)).alias("part"), slot.alias("slot")).agg(F.collect_list("line").alias("held"))
    placed = settled(placed, "widespread-slots")
    out = []
    for part in range(parts):
        every = lines.sparkSession.range(slots).withColumnRenamed("id", "slot").join(placed.where(F.col("part") == part), "slot", "left")
        row = every.agg(F.transform(F.sort_array(F.collect_list(F.struct("slot", F.coalesce("held", F.array().cast("array<long>")).alias("held")))), lambda x: x["held"]).alias("_slots"))
        out.append((row.withColumn("_table", F.lit(0)), slots))
    return out


def _unlisted(slots: int) -> Column:
    """The ``lines`` whose hashes aren't in ``_slots``."""
    listed = lambda h: F.array_contains(F.get("_slots", F.pmod(F.shiftright(h, 20), F.lit(slots)).cast("int")), h)
    return F.filter("lines", lambda x: ~_let(_hashed(x), listed))


def without_widespread_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source", min_sites: int = MIN_SITES
) -> DataFrame:
    """Each text without the lines that stand on ``min_sites`` sites or more.

    Returns one row per row of ``docs``: the id, ``text`` with the other lines as
    they were, ``n_lines`` and ``n_removed``. A null text is returned as ''. Rows
    that repeat an id are each treated by their own text. No rows give no rows.
    """
    lines = settled(widespread_lines(docs, text_col, site_col, min_sites).select("line"), "widespread-lines")
    rows = docs.select(F.col(id_col).alias("id"), F.split(F.coalesce(F.col(text_col), F.lit("")), "\n").alias("lines"))
    rows = rows.withColumn("n_lines", F.size("lines").cast("long"))
    for table, slots in _tables(lines):
        # One row of bounded size goes to every task.
        rows = rows.withColumn("_table", F.lit(0)).join(F.broadcast(table), "_table")
        rows = rows.select("id", _unlisted(slots).alias("lines"), "n_lines")
    return rows.select(
        F.col("id").alias(id_col), F.array_join("lines", "\n").alias("text"), "n_lines", (F.col("n_lines") - F.size("lines")).cast("long").alias("n_removed")
    )
