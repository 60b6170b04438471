"""Where roles lead: findings that outsiders reach indirectly, and accounts that reach one another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharescope.runtime import written


def indirect_exposure(edges: DataFrame, chains: DataFrame) -> DataFrame:
    """source, arn, via, hops: items shared only internally, with accounts that role chains lead into.

    ``via`` lists those accounts, ``hops`` is the length of the shortest chain into one of them.
    """
    reached = chains.groupBy(F.col("holder").alias("account_id")).agg(F.min("hops").alias("hops"))
    marked = edges.select("source", "arn", "account_id", "class").join(reached, "account_id", "left")
    inside = F.col("class").isin("inorg", "owner")
    items = marked.groupBy("source", "arn").agg(
        F.bool_or(~inside).alias("open"),
        F.sort_array(F.collect_set(F.when(F.col("hops").isNotNull(), F.col("account_id")))).alias("via"),
        F.min("hops").alias("hops"))
    return items.where(~F.col("open") & (F.size("via") > 0)).drop("open")


def _into_outside(links: DataFrame, outside: DataFrame) -> DataFrame:
    """For each account of ``outside`` that holds roles, the links that chains from other outsiders can take to it.

    They are followed back through accounts that aren't outside themselves.
    """
    last = written(links.join(outside, "b", "left_semi").withColumn("target", F.col("b")), "links-back")
    found, done = last, last.select("target", "b").distinct()
    while not last.isEmpty():
        onward = last.where("not outside").select("target", F.col("a").alias("b")).distinct().join(done, ["target", "b"], "left_anti")
        onward = written(onward, "accounts-back")
        last = written(links.join(onward, "b").where("a != target").select(*found.columns), "links-back")
        found, done = found.unionByName(last), done.unionByName(onward)
    return found


def choke_roles(links: DataFrame, chains: DataFrame) -> DataFrame:
    """holder, arn, outsiders: roles that every chain from an outside account into ``holder`` passes.

    ``links`` are role links, ``chains`` the chains that start outside. An account's
    choke roles are on its shortest chain, so these are where it starts. A role is then
    struck off while some link into the account neither uses it nor comes from an
    account that has it as a choke role. Chains into an account that is outside itself
    start at the others, so for each of these the links that lead to it are judged apart.
    """
    links = links.select(F.col("account_id").alias("a"), F.col("holder").alias("b"), "arn", (F.col("class") == "external").alias("outside"))
    links = written(links.distinct(), "role-links")
    outside = links.where("outside").select(F.col("a").alias("b")).distinct()
    inside = links.join(outside, "b", "left_anti").withColumn("target", F.lit(""))
    links = written(inside.unionByName(_into_outside(links, outside)), "judged-links")
    key = ["target", "b"]

    last = links.where("outside").groupBy(*key).agg(F.min("arn").alias("role"))
    found = last = written(last, "shortest-chains")
    while not last.isEmpty():
        reached = found.select(*key).distinct()
        ends = last.select("target", F.col("b").alias("a")).distinct()
        step = links.where("not outside").join(ends, ["target", "a"]).join(reached, key, "left_anti")
        step = written(step.groupBy(*key).agg(F.min(F.struct("a", "arn")).alias("by")).select(*key, "by.a", "by.arn"), "next-links")
        before = found.select("target", F.col("b").alias("a"), "role")
        last = step.join(before, ["target", "a"]).select(*key, "role").unionByName(step.select(*key, F.col("arn").alias("role"))).distinct()
        last = written(last, "shortest-chains")
        found = found.unionByName(last)

    # Links from accounts that nobody outside gets into are on no chain.
    reached = found.select("target", F.col("b").alias("a")).distinct()
    live = written(links.where("outside").unionByName(links.where("not outside").join(reached, ["target", "a"], "left_semi").select(*links.columns)), "links-on-chains")
    found = written(found, "choke-candidates")
    count, before = found.count(), -1
    while count != before:
        has = found.select("target", F.col("b").alias("a"), "role", F.lit(True).alias("has"))
        passed = found.join(live, key).join(has, ["target", "a", "role"], "left")
        ok = (F.col("arn") == F.col("role")) | (~F.col("outside") & F.coalesce("has", F.lit(False)))
        found = written(passed.groupBy(*key, "role").agg(F.bool_and(ok).alias("ok")).where("ok").drop("ok"), "choke-candidates")
        before, count = count, found.count()
    outsiders = chains.groupBy("holder").agg(F.count("*").alias("outsiders"))
    choke = found.where("target = '' or target = b").select(F.col("b").alias("holder"), F.col("role").alias("arn"))
    return choke.join(outsiders, "holder").select("holder", "arn", "outsiders")


def _in_cycles(links: DataFrame) -> DataFrame:
    """``links`` without those that lead from or to an account that no cycle can hold."""
    count = links.count()
    while count:
        onward = links.join(links.select(F.col("a").alias("b")).distinct(), "b", "left_semi")
        links = written(onward.join(links.select(F.col("b").alias("a")).distinct(), "a", "left_semi").select("a", "b"), "cycle-links")
        before, count = count, links.count()
        if count == before:
            break
    return links


def _spread(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` (node, low) with ``low`` lowered to the lowest of all nodes that lead to each."""
    while True:
        led = nodes.join(links, F.col("node") == F.col("a")).groupBy("b").agg(F.min("low").alias("led"))
        lower = F.coalesce(F.col("led") < F.col("low"), F.lit(False))
        moved = nodes.join(led, F.col("node") == F.col("b"), "left")
        moved = written(moved.select("node", F.when(lower, F.col("led")).otherwise(F.col("low")).alias("low"), lower.alias("moved")), "lowest-accounts")
        nodes = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return nodes


def _leading_back(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """The nodes that lead to the node named in their ``low``, itself included."""
    last = nodes.where("node = low")
    # Only links between nodes of the same ``low`` can be in one circle.
    start, end = nodes.toDF("a", "low"), nodes.toDF("b", "low")
    inner = written(links.join(start, "a").join(end, ["b", "low"]).select("a", "b", "low"), "circle-links")
    found = last
    while not last.isEmpty():
        back = inner.join(last.withColumnRenamed("node", "b"), ["b", "low"]).select(F.col("a").alias("node"), "low").distinct()
        last = written(back.join(found, ["node", "low"], "left_anti"), "circle-members")
        found = found.unionByName(last)
    return written(found, "circles-found")


def account_circles(links: DataFrame) -> DataFrame:
    """account_id, circle, accounts: accounts that role links (account_id, holder) connect both ways.

    Each round marks every account with the lowest one that leads to it. An account
    marked with itself is the lowest of its circle, whose members are the accounts
    with its mark that lead back to it. Links of circles found are left out of the
    next round. All rounds are joins over written tables.
    """
    links = _in_cycles(written(links.select(F.col("account_id").alias("a"), F.col("holder").alias("b")).distinct(), "account-links"))
    circles = None
    while not links.isEmpty():
        nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
        found = _leading_back(_spread(nodes.withColumn("low", F.col("node")), links), links)
        circles = found if circles is None else circles.unionByName(found)
        done = found.select("node")
        links = links.join(done.toDF("a"), "a", "left_anti").join(done.toDF("b"), "b", "left_anti").select("a", "b")
        links = _in_cycles(written(links, "account-links"))
    if circles is None:
        return links.select(F.col("a").alias("account_id"), F.col("b").alias("circle"), F.lit(0).cast("long").alias("accounts"))
    sizes = circles.groupBy("low").agg(F.count("*").alias("accounts")).where("accounts > 1")
    return circles.join(sizes, "low").select(F.col("node").alias("account_id"), F.col("low").alias("circle"), "accounts")
