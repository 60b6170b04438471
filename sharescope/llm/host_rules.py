"""Quality rules for texts, with a verdict on the host that they come from.

Each text is measured and judged by itself. The failures are then counted per
host; a host's failure rate is drawn towards the rate of all hosts by a beta
prior fitted to them, so that a host with few texts isn't condemned by one of
them. Texts of a host whose shrunk rate is too high are dropped as well. All of
it is DataFrame expressions: a text is measured in its row, and only counts are
shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import settled

WHITE = r"[\x20\x09-\x0D]+"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# A host whose shrunk failure rate is above this loses all its texts.
MAX_HOST_RATE = 0.5


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _covered(starts: Column) -> Column:
    """Words covered by windows that start at the given ascending positions."""
    steps = F.transform(starts, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW))))
    return F.aggregate(steps, F.lit(0), lambda a, b: a + b)


def _repeats(windows: Column) -> Column:
    """Words in windows whose hash occurs twice or more."""

    def found(order: Column) -> Column:
        same = lambda x, i: (F.get(order, i - 1)["h"] == x["h"]) | (F.get(order, i + 1)["h"] == x["h"])
        return _let(F.sort_array(F.transform(F.filter(order, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["i"])), _covered)

    order = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_let(order, found))


def _repeated_words(words: Column) -> Column:
    def windows(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(hashes) - WINDOW), lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW)))
        )

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) < WINDOW, 0).otherwise(_let(hashed, lambda h: _let(windows(h), _repeats)))


def text_measures(text: Column) -> Column:
    """A struct of counts of one text; null has no words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words"),
    )
    words = _let(F.filter(F.split(text, WHITE), lambda w: w != ""), counts)
    return F.struct(
        words.alias("words"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )


def host_rules(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", max_host_rate: float = MAX_HOST_RATE
) -> DataFrame:
    """One row per row of ``docs`` with its counts, its own verdict and whether it is kept.

    ``base_failed``: fewer than 20 words, or more than 30 % of the words lie in
    8-word windows that occur twice or more in the text. ``host_rate`` is the
    shrunk share of failed texts of the host; texts without a host form one host
    of their own. ``kept`` is false for failed texts and for all texts of a host
    with a rate above ``max_host_rate``. With a single host, or hosts that all
    have the same rate, the prior counts as one text. Other columns of ``docs``
    are not read; no rows give no rows.
    """
    measured = docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"), text_measures(F.col(text_col)).alias("m"))
    rows = settled(
        measured.select("doc_id", "host", "m.words.*", "m.n_symbols", "m.n_dup_lines").withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
        ),
        "text-measures",
    )
    hosts = rows.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    rate = F.col("failed") / F.col("n")
    # Moments of the rates over all hosts: mean, and variance beyond what chance gives hosts of these sizes.
    prior = hosts.agg(
        (F.sum("failed") / F.sum("n")).alias("mean"), F.var_pop(rate).alias("spread"), F.avg(1 / F.col("n")).alias("inverse_n")
    )
    chance = F.col("mean") * (1 - F.col("mean"))
    beyond = F.greatest(F.col("spread") - chance * F.col("inverse_n"), F.lit(0.0))
    weight = F.greatest(F.lit(1.0), F.least(F.lit(1e6), F.when(beyond > 0, chance / beyond - 1).otherwise(1.0)))
    # The prior is one row, so joining it to the hosts pairs nothing.
    verdicts = hosts.join(F.broadcast(prior.withColumn("weight", weight))).select(
        F.col("host").alias("judged"),
        ((F.col("failed") + F.col("weight") * F.col("mean")) / (F.col("n") + F.col("weight"))).alias("host_rate"),
    )
    judged = rows.join(settled(verdicts, "host-verdicts"), F.col("host").eqNullSafe(F.col("judged")), "left")
    return judged.select(
        F.col("doc_id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("host_rate") <= max_host_rate)).alias("kept"), "host_rate",
    )
