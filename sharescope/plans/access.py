"""Access edges over time, and edges to accounts that were probably misspelt."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GRANT = ["source", "arn", "account_id", "class"]
_COMMIT = "taken timestamp, folder string"


def _commits(spark: SparkSession, path: str) -> list:
    """The snapshots that the history holds, in order of time."""
    try:
        return spark.read.schema(_COMMIT).parquet(f"{path}/snapshots").orderBy("taken").collect()
    except AnalysisException:
        return []


def add_snapshot(spark: SparkSession, path: str, edges: DataFrame, taken: str) -> None:
    """Add the access edges of a snapshot taken at ``taken`` to the history in the folder ``path``.

    Grants that go on are carried over, others begin or end. What has ended is written
    once and never rewritten; only the grants that still hold are written anew. A
    snapshot counts once its last step, an entry in ``snapshots``, is written, so a run
    that stops earlier can be repeated. One that the history holds already changes
    nothing; one older than the latest is an error.
    """
    path = path.rstrip("/")
    held, time = _commits(spark, path), F.lit(taken).cast("timestamp")
    micros = spark.range(1).select(F.unix_micros(time)).first()[0]
    times = [r.t for r in spark.createDataFrame(held, _COMMIT).select(F.unix_micros("taken").alias("t")).collect()] if held else []
    if micros in times:
        return
    if times and micros < max(times):
        raise ValueError(f"the history already holds a later snapshot than {taken}")
    folder = f"{path}/parts/{micros}-{uuid.uuid4().hex}"
    now = edges.select(*GRANT).distinct().withColumn("_now", F.lit(True))
    if held:
        before = spark.read.parquet(f"{held[-1].folder}/open")
        both = before.join(now, GRANT, "full")
        both = both.withColumns({"until": F.when(F.col("_now").isNull(), time), "since": F.coalesce("since", time)})
    else:
        both = now.withColumns({"since": time, "until": F.lit(None).cast("timestamp")})
    both.select(*GRANT, "since", "until").withColumn("_state", F.when(F.col("until").isNull(), "open").otherwise("ended")).write.parquet(f"{folder}/all")
    rows = spark.read.parquet(f"{folder}/all")
    for state in ("open", "ended"):
        own = rows.where(F.col("_state") == state)
        own.drop("_state", "until" if state == "open" else "").write.parquet(f"{folder}/{state}")
    spark.range(1).select(time.alias("taken"), F.lit(folder).alias("folder")).write.mode("append").parquet(f"{path}/snapshots")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """source, arn, account_id, class, since, until: one row per unbroken time that a grant held."""
    held = _commits(spark, path.rstrip("/"))
    if not held:
        raise FileNotFoundError(f"no snapshot has been added under {path}")
    current = spark.read.parquet(f"{held[-1].folder}/open").withColumn("until", F.lit(None).cast("timestamp"))
    ended = spark.read.parquet(*(f"{r.folder}/ended" for r in held))
    return current.unionByName(ended).select(*GRANT, "since", "until")


def misspelt_accounts(edges: DataFrame, own: DataFrame) -> DataFrame:
    """account_id, own_account, findings: outside accounts one slip away from an account in ``own``.

    A slip is a character inserted, left out or replaced, or two neighbours swapped.
    Texts that differ by one slip are equal once a character is left out of one or both,
    so they meet on such shortened texts and only those that meet are compared.
    """
    outside = edges.where(F.col("class") == "external").select("source", "arn", "account_id").distinct().groupBy("account_id").agg(F.count("*").alias("findings"))

    def shortened(column: str):
        text, n = F.col(column), F.length(column)
        less = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, n)))
        return F.explode(F.array_distinct(F.concat(F.array(text), less)))

    named = own.select("own_account").where("own_account is not null").distinct()
    pairs = outside.withColumn("_key", shortened("account_id")).join(named.withColumn("_key", shortened("own_account")), "_key").drop("_key").distinct()
    a, b, n = F.col("account_id"), F.col("own_account"), F.length("account_id")
    swapped = lambda i: F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, n)) == b
    near = (F.levenshtein(a, b) == 1) | ((a != b) & (n == F.length(b)) & (n > 1) & F.exists(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))), swapped))
    return pairs.where(near).select("account_id", "own_account", "findings")
