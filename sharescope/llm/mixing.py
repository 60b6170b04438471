"""Mixing text sources to target weights, in blocks of equal length.

The words of every source are laid out in shards of bounded length, in an order
drawn from a seed, and each shard is cut into blocks of equal length. The mix has
a fixed number of blocks. Sainte-Laguë apportionment deals them out: a cell's
k-th block has the quotient target / (2k - 1), and the highest quotients win,
first among the sources, then among the shards of each. A shard with more seats than
blocks gives all blocks once before it gives any a second time; the blocks it
gives once more are neighbours on the circle of its blocks, from a seeded start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import settled

WEIGHTS = (5, 2, 1)
TOTAL_PERCENT = 150
MAX_REPEATS = 2
BLOCK_WORDS = 16
SHARD_WORDS = 2_000_000


def source_targets(sources: DataFrame, weights: tuple[int, ...], total_percent: int, max_repeats: int) -> DataFrame:
    """``sources`` (source, source_size) with the words each should give: ``target``.

    Sources take the weights in turn, by code point, null last. A source can give
    ``max_repeats`` times its size; what it can't give is shared again by weight.
    The source at which this stops is found in order of size for weight: with all
    before it at their limit, the rest share what is left and none is above.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    listed = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn))
    listed = listed.withColumn("limit", F.col("source_size") * max_repeats)
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everyone = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everyone) * F.lit(total_percent) / 100 - F.coalesce(F.sum("limit").over(before), F.lit(0))
    weight_left = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    listed = listed.withColumn("share", left / weight_left)
    listed = listed.withColumn("full", F.col("limit") < F.col("share") * F.col("weight"))
    # The shares grow while sources are full, so the first that isn't has the share of all that aren't.
    share = F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), "share"))).over(everyone)["share"]
    target = F.when(F.col("full"), F.col("limit")).otherwise(share * F.col("weight"))
    return listed.withColumn("target", target.cast("double")).drop("weight", "limit", "share", "full")


def apportioned(cells: DataFrame, group: list[str], name: str, target: str, seats: str) -> DataFrame:
    """``cells`` with their ``quota`` of the group's ``seats`` by Sainte-Laguë.

    Seats that no order of quotients could deny a cell are given at once, and only
    those near its exact share are ranked: n cells can move a share p of the seats
    by n * p at most, so about four candidates per cell and two more are compared.
    """
    whole = Window.partitionBy(*group)
    ideal = F.col(seats) * F.col(target) / F.sum(target).over(whole)
    slack = F.count("*").over(whole) * F.col(target) / F.sum(target).over(whole) + 2
    cells = cells.withColumn("_sure", F.greatest(F.lit(0), F.floor(ideal - slack))).withColumn("_most", F.ceil(ideal + slack))
    cells = cells.withColumn("_open", F.col(seats) - F.sum("_sure").over(whole))
    seat = cells.where(f"{target} > 0").select(*group, name, target, "_open", F.explode(F.sequence(F.col("_sure") + 1, F.col("_most"))).alias("k"))
    ranked = Window.partitionBy(*group).orderBy((F.col(target) / (2 * F.col("k") - 1)).desc(), F.col(name).asc_nulls_last())
    won = seat.withColumn("_place", F.row_number().over(ranked)).where("_place <= _open")
    won = won.groupBy(*group, name).agg(F.count("*").alias("_won"))
    keys = [*group, name]
    won = won.select(*(F.col(k).alias(f"_{k}") for k in keys), "_won")
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    quota = F.when(F.col(target) > 0, F.col("_sure") + F.coalesce("_won", F.lit(0))).otherwise(0)
    return cells.join(won, same, "left").withColumn("quota", quota.cast("long")).drop("_sure", "_most", "_open", "_won", *(f"_{k}" for k in keys))


def _overlap(start: Column, end: Column, a: Column, b: Column) -> Column:
    return F.greatest(F.lit(0), F.least(end, b) - F.greatest(start, a))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    total_percent: int = TOTAL_PERCENT,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    seed: int = 17,
) -> DataFrame:
    """One row per row of ``docs`` with the words that the mix takes from it.

    ``size`` counts the text's words (null: 0), ``source_size`` those of its source
    and ``target`` the words the source should give. ``taken`` is at most
    ``max_repeats`` times ``size``: all words ``copies`` times, and ``part`` words
    more from word ``part_from`` on (from 0), which go on at the text's beginning
    where they pass its end. The same rows and seed give the same
    mix. Rows without a source form a source of their own. Rows that repeat an id
    and a size are told apart only by their place in the order. Without any words,
    all is 0.
    """
    words = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sized = settled(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), words.alias("size")), "text-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, total_percent, max_repeats)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    given = apportioned(targets.withColumn("blocks", blocks), [], "source", "target", "blocks")
    shards = F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words))
    given = settled(given.select(F.col("source").alias("of"), "source_size", "target", F.col("quota").alias("source_quota"), shards.alias("shards")), "source-quotas")

    draw = F.xxhash64("id", F.lit(seed))
    placed = sized.join(given, F.col("source").eqNullSafe(F.col("of")), "left").withColumn("shard", F.pmod(draw, "shards"))
    cells = placed.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"), F.first("source_quota").alias("source_quota"))
    cells = apportioned(cells, ["source"], "shard", "shard_size", "source_quota")
    cells = settled(cells.select(F.col("source").alias("in_source"), F.col("shard").alias("in_shard"), "shard_size", "quota"), "shard-quotas")
    laid = placed.join(cells, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("shard") == F.col("in_shard")), "left")

    line = Window.partitionBy("source", "shard").orderBy(F.xxhash64("id", F.lit(seed + 1)), "id", "size")
    end = F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0))
    laid = laid.withColumn("end", end).withColumn("start", F.col("end") - F.col("size"))
    # The circle has the shard's length; the seats are words on it from the seeded block on.
    seats = F.least(F.col("quota") * block_words, F.col("shard_size") * max_repeats)
    laid = laid.withColumn("copies", F.when(F.col("shard_size") > 0, F.floor(seats / F.col("shard_size"))).otherwise(0))
    laid = laid.withColumn("more", seats - F.col("copies") * F.col("shard_size"))
    n_blocks = F.greatest(F.lit(1), F.ceil(F.col("shard_size") / block_words))
    laid = laid.withColumn("from", F.pmod(F.xxhash64("source", "shard", F.lit(seed + 2)), n_blocks) * block_words)
    laid = laid.withColumn("to", F.col("from") + F.col("more"))
    ahead = _overlap(F.col("start"), F.col("end"), F.col("from"), F.least("to", "shard_size"))
    around = _overlap(F.col("start"), F.col("end"), F.lit(0), F.col("to") - F.col("shard_size"))
    part = (ahead + around).cast("long")
    part_from = F.when(ahead > 0, F.greatest(F.lit(0), F.col("from") - F.col("start"))).otherwise(0)
    return laid.select(
        F.col("id").alias(id_col), "size", "source_size", "target", (F.col("copies") * F.col("size") + part).cast("long").alias("taken"),
        F.col("copies").cast("int").alias("copies"), part.alias("part"), part_from.cast("long").alias("part_from"),
    )
