"""The sharing-list path: EC2 launch/volume permissions and RDS restore lists.

Each item table holds its list as JSON text. One parameterised analysis serves
all four tables; :data:`ACL_SOURCES` says where each list lives and how the
findings are tagged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharescope.functions import policy_json as pj
from sharescope.functions.identifiers import ec2_entry_account, rds_entry_account
from sharescope.operators.grants import acl_lists, grant_sets


@dataclass(frozen=True)
class AclSource:
    name: str           # short name used in per-table outputs
    table: str          # inventory table
    column: str         # column holding the JSON list
    kind: str           # 'ec2' (objects) or 'rds' (strings)
    service: str        # service and type the findings carry
    provider_type: str
    report_source: int  # position in the report's union


ACL_SOURCES: dict[str, AclSource] = {
    s.name: s
    for s in (
        AclSource("snapshot", "aws_ec2_snapshot", "createvolumepermissions", "ec2", "ec2", "Snapshot", 1),
        AclSource("image", "aws_ec2_image", "launchpermissions", "ec2", "ec2", "Image", 2),
        AclSource("dbsnapshot", "aws_rds_dbsnapshot", "restore", "rds", "rds", "DBSnapshot", 3),
        AclSource("dbclustersnapshot", "aws_rds_dbclustersnapshot", "restore", "rds", "rds",
                  "DBClusterSnapshot", 4),
    )
}
EC2_SOURCES = ("image", "snapshot")
RDS_SOURCES = ("dbsnapshot", "dbclustersnapshot")


def _list_array(text: Column) -> Column:
    """The list as ``array<variant>``; NULL when NULL, malformed or not an array."""
    return pj.parse(text).try_cast("array<variant>")


def acl_entries(items: DataFrame, source: AclSource) -> DataFrame:
    """source, uri, account_id: one row per list entry, repeats kept.

    Only text names an account in an RDS list; other entries there grant nothing.
    """
    resolve = ec2_entry_account if source.kind == "ec2" else rds_entry_account
    entries = _list_array(F.col(source.column))
    if source.kind == "rds":
        entries = F.filter(entries, lambda e: F.schema_of_variant(e) == F.lit("STRING"))
    return items.select(
        F.lit(source.name).alias("source"),
        "uri",
        F.explode(entries).alias("_e"),
    ).select("source", "uri", resolve(F.col("_e")).alias("account_id"))


def acl_rejects(items: DataFrame, source: AclSource) -> DataFrame:
    """Rows whose list is present but is not a readable JSON array."""
    text = F.col(source.column)
    return items.where(text.isNotNull() & _list_array(text).isNull()).select(
        F.lit(source.name).alias("source"), "uri", text.alias("value"))


def acl_membership(entries: DataFrame, members: DataFrame, owner: str) -> DataFrame:
    """Distinct (source, uri, account_id) marked ``is_inorg``: a member other than the owner."""
    distinct = entries.select("source", "uri", "account_id").distinct()
    joined = distinct.join(members, distinct.account_id == members.member_id, "left")
    return joined.select(
        "source", "uri", "account_id",
        (F.col("member_id").isNotNull() & (F.col("account_id") != F.lit(owner))).alias("is_inorg"),
    )


def acl_findings(entries: DataFrame, members: DataFrame, owner: str, source: AclSource) -> DataFrame:
    """One finding per uri with at least one entry; rows sharing a uri merge."""
    sets = grant_sets(entries, members, key="uri")
    inorg, external = acl_lists(F.col("grants"), F.lit(owner))
    return sets.select(
        F.col("uri").alias("arn"),
        F.lit(source.service).alias("service"),
        F.lit(source.provider_type).alias("provider_type"),
        inorg.alias("inorg_accounts"),
        external.alias("external_accounts"),
        F.coalesce(F.col("is_public"), F.lit(False)).alias("is_public"),
    )


def entry_counts(entries: DataFrame) -> DataFrame:
    """How many entries resolve to each account, per source."""
    return entries.groupBy("source", "account_id").agg(F.count(F.lit(1)).alias("entries"))

