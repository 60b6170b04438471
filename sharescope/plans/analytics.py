"""Analyses over the findings: who can reach what, how widely, and where.

Each takes the findings with their access labels (numbered only where the
output carries the report position) and aggregates with Spark's partial
aggregation; lists are unnested before grouping so no group's accounts are
ever gathered into one array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharescope.functions.identifiers import STAR
from sharescope.operators.acls import ACL_SOURCES

UNRESOLVED = ""
TOP_EXTERNAL = 20
WIDE_LIST = 8


def _not_special(col, owner: str | None = None):
    cond = (col != F.lit(STAR)) & (col != F.lit(UNRESOLVED))
    if owner is not None:
        cond = cond & (col != F.lit(owner))
    return cond


def exposure_summary(report: DataFrame) -> DataFrame:
    """Findings and distinct named accounts per (service, provider_type, access)."""
    keys = ["service", "provider_type", "access"]
    findings = report.groupBy(*keys).agg(F.count(F.lit(1)).alias("findings"))
    accounts = (
        report.select(*keys, F.explode(F.concat("inorg_accounts", "external_accounts")).alias("a"))
        .where(_not_special(F.col("a")))
        .distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("accounts"))
    )
    return findings.join(accounts, keys, "left").select(
        *keys, "findings", F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts"))


def external_account_reach(report: DataFrame, owner: str) -> DataFrame:
    """Per outside account: rows listing it, by path, and the services involved."""
    listed = report.select("source", "service", F.explode("external_accounts").alias("account_id")).where(
        _not_special(F.col("account_id"), owner))
    return listed.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("findings"),
        F.count(F.when(F.col("source") == 0, F.lit(1))).alias("policy_findings"),
        F.count(F.when(F.col("source") != 0, F.lit(1))).alias("acl_findings"),
        F.array_sort(F.collect_set("service")).alias("services"),
    )


def top_external_accounts(reach: DataFrame, n: int = TOP_EXTERNAL) -> DataFrame:
    """The ``n`` outside accounts reaching the most findings (ties: lower id first)."""
    top = reach.orderBy(F.col("findings").desc(), F.col("account_id").asc()).limit(n)
    order = Window.orderBy(F.col("findings").desc(), F.col("account_id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "account_id", "findings")


def inorg_account_reach(report: DataFrame, organizations: DataFrame) -> DataFrame:
    """Per member account listed in-org: rows listing it, with its name and status."""
    listed = report.select(F.explode("inorg_accounts").alias("account_id")).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("findings"))
    names = organizations.groupBy("id").agg(
        F.first("name", ignorenulls=True).alias("account_name"),
        F.first("status", ignorenulls=True).alias("status"),
    )
    return listed.join(names, listed.account_id == names.id, "left").select(
        "account_id", "account_name", "status", "findings")


def wide_findings(report: DataFrame, limit: int = WIDE_LIST) -> DataFrame:
    """Findings listing more than ``limit`` accounts on either list."""
    return report.where(
        (F.size("inorg_accounts") > limit) | (F.size("external_accounts") > limit)
    ).select(
        "position", "source", "arn", "access",
        F.size("inorg_accounts").alias("inorg_count"),
        F.size("external_accounts").alias("external_count"),
    )


def unresolved_grants(report: DataFrame) -> DataFrame:
    """Findings naming an account that could not be resolved (``''``)."""
    return report.where(F.array_contains("external_accounts", F.lit(UNRESOLVED))).select(
        "arn", "source", "access", "external_accounts")


def public_resources(report: DataFrame) -> DataFrame:
    """Findings open to anyone, with what else they are shared with."""
    return report.where(F.col("access") == F.lit("Public")).select(
        "source", "arn", "service", "provider_type", "external_accounts")


def exposure_by_member_account(report: DataFrame) -> DataFrame:
    """Findings per holding account (from the ARN) and access level."""
    return report.groupBy(
        F.split_part(F.col("arn"), F.lit(":"), F.lit(5)).alias("account_id"), "access"
    ).agg(F.count(F.lit(1)).alias("findings"))


def approx_external_accounts_by_service(report: DataFrame, owner: str, rsd: float = 0.01) -> DataFrame:
    """Per service: exact findings and an estimate of distinct outside accounts.

    One aggregation: each finding unnests its outside accounts (or yields one
    empty row), findings are counted on their first row, and accounts feed a
    HyperLogLog++ sketch merged across partitions.
    """
    outside = F.filter("external_accounts", lambda a: _not_special(a, owner))
    rows = report.select("service", F.posexplode_outer(outside).alias("pos", "account_id"))
    return rows.groupBy("service").agg(
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), F.lit(1))).alias("findings"),
        F.approx_count_distinct("account_id", rsd=rsd).cast("long").alias("accounts_estimate"),
    )


def approx_list_size_quantiles(report: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per access level: quantiles (p50, p90, p99) and maximum of accounts per finding."""
    n = (F.size("inorg_accounts") + F.size("external_accounts")).alias("n")
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return report.select("access", n).groupBy("access").agg(
        F.count(F.lit(1)).alias("findings"), q.alias("q"), F.max("n").alias("max_accounts")
    ).select(
        "access", "findings",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
        F.col("max_accounts").cast("int").alias("max_accounts"),
    )


def edge_class(account, owner: str):
    return (
        F.when(account == F.lit(STAR), F.lit("public"))
        .when(account == F.lit(UNRESOLVED), F.lit("unresolved"))
        .when(account == F.lit(owner), F.lit("owner"))
        .when(F.col("is_member"), F.lit("inorg"))
        .otherwise(F.lit("external"))
    )


def access_edges(policy_grants: DataFrame, resource: DataFrame, acl_marked: DataFrame,
                 members: DataFrame, owner: str) -> DataFrame:
    """Every (source, arn, account_id) access edge of the report, classified.

    ``policy_grants`` are distinct policy grants, ``acl_marked`` the distinct
    sharing-list grants with ``source`` names, both already marked ``is_member``.
    """
    res = resource.select(F.col("id").alias("_rid"), F.col("uri").alias("arn"))
    policy = policy_grants.where(F.col("account_id").isNotNull()).join(
        res, policy_grants.resource_id == res._rid, "inner"
    ).select(F.lit(0).alias("source"), "arn", "account_id", "is_member")
    source_no = F.create_map(*[x for s in ACL_SOURCES.values() for x in (F.lit(s.name), F.lit(s.report_source))])
    acl = acl_marked.select(
        F.element_at(source_no, F.col("source")).alias("source"), F.col("uri").alias("arn"),
        "account_id", "is_member")
    edges = policy.unionByName(acl).distinct()
    return edges.select("source", "arn", "account_id", edge_class(F.col("account_id"), owner).alias("class"))


def account_trust_matrix(edges: DataFrame) -> DataFrame:
    """Resources per (holding account from the ARN, granted account, class)."""
    return edges.groupBy(
        F.split_part(F.col("arn"), F.lit(":"), F.lit(5)).alias("holder"), "account_id", "class"
    ).agg(F.count(F.lit(1)).alias("resources"))


def exposure_by_region(report: DataFrame) -> DataFrame:
    """Findings per region (the ARN's fourth field, ``''`` for global services) and access level."""
    return report.groupBy(
        F.split_part(F.col("arn"), F.lit(":"), F.lit(4)).alias("region"), "access"
    ).agg(F.count(F.lit(1)).alias("findings"))


def item_details(snapshot_tables: dict[str, DataFrame]) -> DataFrame:
    """source, uri, created, size_gib of every sharing-list item (one row per uri and source).

    Items listed on several rows take their earliest creation time and largest
    size. Images carry no size.
    """
    columns = {
        "image": ("creationdate", None),
        "snapshot": ("starttime", "volumesize"),
        "dbsnapshot": ("snapshotcreatetime", "allocatedstorage"),
        "dbclustersnapshot": ("snapshotcreatetime", "allocatedstorage"),
    }
    parts = []
    for name, (created, size) in columns.items():
        df = snapshot_tables[name]
        parts.append(df.select(
            F.lit(name).alias("source"), "uri", F.col(created).alias("created"),
            (F.col(size) if size else F.lit(None)).cast("long").alias("size_gib"),
        ))
    items = parts[0]
    for p in parts[1:]:
        items = items.unionByName(p)
    return items.groupBy("source", "uri").agg(
        F.min("created").alias("created"), F.max("size_gib").alias("size_gib"))


def public_item_age(acl_findings: DataFrame, items: DataFrame, imported) -> DataFrame:
    """Publicly shared images and snapshots with their creation time and age in days at import."""
    public = acl_findings.where(F.col("access") == F.lit("Public")).select("source", "arn")
    joined = public.join(items, (public.source == items.source) & (public.arn == items.uri), "left")
    return joined.select(
        public.source, "arn", "created",
        F.floor((F.unix_seconds(imported) - F.unix_seconds(F.col("created"))) / F.lit(86400)).cast("long")
        .alias("age_days"),
    )


def exposed_storage(acl_findings: DataFrame, items: DataFrame) -> DataFrame:
    """Per access level: shared snapshot items, and their total and largest size in GiB."""
    joined = acl_findings.join(items, (acl_findings.source == items.source) & (acl_findings.arn == items.uri), "left")
    sized = joined.where(acl_findings.source != F.lit("image"))
    return sized.groupBy("access").agg(
        F.count(F.lit(1)).alias("items"),
        F.coalesce(F.sum("size_gib"), F.lit(0)).cast("long").alias("total_gib"),
        F.max("size_gib").cast("long").alias("largest_gib"),
    )
