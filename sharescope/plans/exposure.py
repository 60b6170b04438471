"""The access report: policy findings, sharing-list findings, labels and order.

Everything here is lazy except the report header, whose single row decides the
owner every finding is judged against.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharescope.functions.labels import access_color, access_label, access_rank, list_label, yes_no
from sharescope.operators.acls import ACL_SOURCES, acl_entries, acl_findings
from sharescope.operators.grants import (
    grant_sets, member_ids, policy_findings_by_holder, resource_findings,
)
from sharescope.operators.imports import ReportHeader, report_header
from sharescope.operators.numbering import number_rows
from sharescope.operators.policies import resource_grants
from sharescope.schemas import REPORT_COLUMNS
from sharescope.sources.snapshot import Snapshot

POLICY_SOURCE = 0
# Order of the sharing-list sources in the report union.
ACL_REPORT_ORDER = ("snapshot", "image", "dbsnapshot", "dbclustersnapshot")


@dataclass
class Exposure:
    """A snapshot together with the owner and organisation it is judged against."""

    snapshot: Snapshot
    header: ReportHeader
    members: DataFrame
    # (resource_id, account_id) grants of all policies, where they have been read already.
    grants: DataFrame | None = None

    @classmethod
    def of(cls, snapshot: Snapshot) -> "Exposure":
        header = report_header(snapshot.import_job, snapshot.provider_account)
        return cls(snapshot, header, member_ids(snapshot.organizations))

    @property
    def owner(self) -> str:
        return self.header.account

    def policy_grant_sets(self) -> DataFrame:
        grants = self.grants if self.grants is not None else resource_grants(self.snapshot.resource_attribute)
        return grant_sets(grants, self.members)

    def policy_exposure(self, resource: DataFrame | None = None) -> DataFrame:
        """Findings of every resource whose policies grant access to some account."""
        res = self.snapshot.resource if resource is None else resource
        return resource_findings(self.policy_grant_sets(), res, F.lit(self.owner))

    def policy_exposure_by_holder(self) -> DataFrame:
        """Policy findings with each resource judged against the account holding it."""
        return policy_findings_by_holder(self.policy_grant_sets(), self.snapshot.resource, self.owner)

    def acl_entries(self, name: str) -> DataFrame:
        src = ACL_SOURCES[name]
        return acl_entries(self.snapshot.table(src.table), src)

    def acl_exposure_of(self, name: str) -> DataFrame:
        """Findings of one sharing-list table."""
        return acl_findings(self.acl_entries(name), self.members, self.owner, ACL_SOURCES[name])

    def acl_exposure(self) -> DataFrame:
        """Findings of all four sharing-list tables, with their access label."""
        parts = [self.acl_exposure_of(n) for n in ACL_REPORT_ORDER]
        return with_access(union_all(parts)).drop("access_rank")

    def report_rows(self, resource: DataFrame | None = None) -> DataFrame:
        """All findings tagged with source and access, not yet numbered."""
        parts = [self.policy_exposure(resource).drop("resource_id").withColumn("source", F.lit(POLICY_SOURCE))]
        for name in ACL_REPORT_ORDER:
            parts.append(self.acl_exposure_of(name).withColumn(
                "source", F.lit(ACL_SOURCES[name].report_source)))
        return with_access(union_all(parts))

    def exposure_report(self, resource: DataFrame | None = None) -> DataFrame:
        """The sorted, numbered report (see :func:`sorted_report`)."""
        return sorted_report(self.report_rows(resource))


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_access(findings: DataFrame) -> DataFrame:
    rank = access_rank(F.col("is_public"), F.col("inorg_accounts"), F.col("external_accounts"))
    return findings.withColumn("access_rank", rank).withColumn("access", access_label(F.col("access_rank")))


REPORT_ORDER = ("access_rank", "arn", "source")


def sorted_report(rows: DataFrame) -> DataFrame:
    """Number findings from 1 by severity, then ARN bytewise, then source."""
    numbered = number_rows(rows, [F.col(c) for c in REPORT_ORDER], "position")
    return numbered.select(*REPORT_COLUMNS)


def report_display(report: DataFrame) -> DataFrame:
    """The report as people read it: numbered rows, colours and short list labels."""
    return report.select(
        F.col("position").alias("row_no"),
        "arn", "service", "provider_type", "access",
        access_color(F.col("access_rank")).alias("color"),
        list_label(F.col("inorg_accounts")).alias("inorg_label"),
        list_label(F.col("external_accounts")).alias("external_label"),
        yes_no(F.col("is_public")).alias("public_label"),
    )

