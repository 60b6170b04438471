"""What ``Deny`` statements take back from the accounts that policies let in.

A statement blocks an account only where it surely applies: it has no condition and
none of the negated elements. Whether it covers what another statement allows is a
question about patterns: every text that the allowed one matches must match its own.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sharescope.functions import policy_json as pj
from sharescope.functions.identifiers import STAR
from sharescope.functions.labels import access_label, access_rank
from sharescope.operators.grants import policy_lists
from sharescope.operators.policies import only_allow, policy_rows, statement_rows
from sharescope.runtime import written

NEGATED = ("NotPrincipal", "NotAction", "NotResource")
ROOT_ARN = r"^arn:aws:iam::([^:]*):root\z"


@lru_cache(100_000)
def covers(wide: str, narrow: str) -> bool:
    """Whether ``wide`` matches every text that ``narrow`` matches.

    In both, ``*`` is any text, even none, and ``?`` one character. The places reached
    in ``wide`` are followed along ``narrow``. A wildcard there may stand for a
    character that ``wide`` names nowhere, which leaves the fewest places; for ``*`` all
    numbers of these are followed, and every case must reach the end.
    """
    def opened(places: set[int]) -> frozenset[int]:
        out = set(places)
        for p in sorted(places):
            while p < len(wide) and wide[p] == "*":
                p += 1
                out.add(p)
        return frozenset(out)

    def after(places: frozenset[int], char: str | None) -> frozenset[int]:
        stay = {p for p in places if p < len(wide) and wide[p] == "*"}
        return opened(stay | {p + 1 for p in places if p < len(wide) and wide[p] != "*" and (wide[p] == "?" or wide[p] == char)})

    cases = {opened({0})}
    for char in narrow:
        if char == "*":
            new = cases
            while new := {after(c, None) for c in new} - cases:
                cases = cases | new
        else:
            cases = {after(c, None if char == "?" else char) for c in cases}
        cases = {c for c in cases if not any(d < c for d in cases)}
    return all(len(wide) in c for c in cases)


@F.pandas_udf(T.BooleanType())
def _covers(wide: pd.Series, narrow: pd.Series) -> pd.Series:
    return pd.Series([covers(w, n) for w, n in zip(wide, narrow, strict=True)], dtype=bool)


def _entries(key: str) -> Column:
    """The text entries under a statement's key; empty if there are none."""
    node = F.try_variant_get("stmt", f"$.{key}", "variant")
    texts = F.filter(pj.as_list(node), lambda e: F.schema_of_variant(e) == "STRING")
    return F.coalesce(F.transform(texts, pj.as_text), pj.empty_strings())


def _blocking(statements: DataFrame) -> DataFrame:
    """resource_id, account, action and target of everything that blocking statements cover."""
    at = lambda key: F.try_variant_get("stmt", f"$.{key}", "variant")
    negated = F.lit(False)
    for key in NEGATED:
        negated = negated | pj.present(at(key))
    denied = statements.where((F.col("effect") == F.lit("Deny")) & ~F.col("has_condition") & ~negated)
    accounts = F.transform("principals", lambda p: F.when(p == STAR, STAR).when(p.rlike(ROOT_ARN), F.regexp_extract(p, ROOT_ARN, 1)))
    targets = F.when(at("Resource").isNull(), F.array(F.lit(STAR))).otherwise(_entries("Resource"))
    rows = denied.select("resource_id", F.array_compact(accounts).alias("accounts"), _entries("Action").alias("actions"), targets.alias("targets"))
    rows = rows.withColumn("denied", F.explode("accounts")).withColumn("wide_action", F.explode("actions"))
    return rows.select("resource_id", "denied", F.lower("wide_action").alias("wide_action"), F.explode("targets").alias("wide_target")).distinct()


def blocked_accounts(resource_attribute: DataFrame) -> DataFrame:
    """(resource_id, account_id) of accounts that are blocked wherever a statement of the resource grants them."""
    statements = statement_rows(policy_rows(resource_attribute), "attr_value", ["resource_id"])
    blocking = written(_blocking(statements), "blocking-statements")
    entries = pj.narrowing_entries_of(F.col("_cond"))
    granted = pj.combine_grants(pj.principal_accounts(F.col("principals")), pj.condition_accounts(entries))
    allowed = only_allow(statements).join(blocking.select("resource_id").distinct(), "resource_id", "left_semi").select(
        "resource_id", F.sort_array(F.array_compact(granted)).alias("accounts"),
        F.array_distinct(F.transform(pj.unless_empty(_entries("Action")), F.lower)).alias("actions"),
        F.array_distinct(pj.unless_empty(_entries("Resource"))).alias("targets"))
    # Equal statements are judged once, and each pair of action and target once for a resource.
    allowed = written(allowed.distinct().withColumn("statement", F.xxhash64("accounts", "actions", "targets")), "allowed-access")
    pairs = allowed.select("resource_id", "statement", "accounts", F.explode("actions").alias("action"), "targets")
    pairs = pairs.select("resource_id", "statement", "accounts", "action", F.explode("targets").alias("target"))
    asked = pairs.select("resource_id", "action", "target").distinct().join(blocking, "resource_id")
    covered = asked.where(_covers("wide_action", "action") & _covers("wide_target", "target"))
    covered = covered.groupBy("resource_id", "action", "target").agg(F.collect_set("denied").alias("denied"))
    judged = pairs.join(covered, ["resource_id", "action", "target"], "left").select("resource_id", F.explode("accounts").alias("account_id"), "denied")
    blocked = F.coalesce(F.array_contains("denied", STAR) | F.array_contains("denied", F.col("account_id")), F.lit(False))
    return judged.groupBy("resource_id", "account_id").agg(F.bool_and(blocked).alias("blocked")).where("blocked").drop("blocked")


def deny_effect(resource_attribute: DataFrame, sets: DataFrame, resource: DataFrame, owner: str) -> DataFrame:
    """Each policy finding's access label before and after ``Deny`` statements, with the accounts they block.

    ``sets`` has the grants of each resource. ``access_after`` is NULL where no grant is left.
    """
    blocked = blocked_accounts(resource_attribute).groupBy("resource_id").agg(F.sort_array(F.collect_list("account_id")).alias("blocked"))
    rows = sets.join(resource.select(F.col("id").alias("resource_id"), F.col("uri").alias("arn")), "resource_id")
    rows = rows.join(blocked, "resource_id", "left").withColumn("blocked", F.coalesce("blocked", pj.empty_strings()))
    left = F.filter("grants", lambda g: g["account_id"].isNull() | ~F.array_contains("blocked", g["account_id"]))
    rows = rows.withColumn("left", left)

    def label(grants: str) -> Column:
        public = F.exists(grants, lambda g: g["account_id"].eqNullSafe(F.lit(STAR)))
        return access_label(access_rank(public, *policy_lists(F.col(grants), F.lit(owner))))

    return rows.select(
        "resource_id", "arn", label("grants").alias("access"), F.when(F.size("left") > 0, label("left")).alias("access_after"),
        F.col("blocked").alias("blocked_accounts"))
