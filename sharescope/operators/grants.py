"""From grants to findings: organisation membership, account lists, public flag.

A grant is a ``(key, account_id)`` pair, where ``*`` means anyone and ``''`` an
account that could not be resolved. The owner is excluded from both lists on the
policy path; the organisation table decides in-org against external.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharescope.functions.identifiers import STAR, arn_account

GRANT_ENTRY = "struct<account_id:string,is_member:boolean>"


def member_ids(organizations: DataFrame) -> DataFrame:
    """Distinct member account ids (``member_id``).

    Repeated organisation rows collapse here, so they never multiply a join.
    """
    return organizations.select(F.col("id").alias("member_id")).where(
        F.col("member_id").isNotNull()).distinct()


def mark_members(grants: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``is_member``: the account id equals a member id, as exact text."""
    return grants.join(members, grants.account_id == members.member_id, "left").select(
        *[c for c in grants.columns], F.col("member_id").isNotNull().alias("is_member"))


def grant_sets(grants: DataFrame, members: DataFrame, key: str | list[str] = "resource_id") -> DataFrame:
    """One row per key: its distinct grants with membership, and whether any is ``*``.

    ``collect_set`` aggregates partially before the shuffle, so repeated grants
    of a hot key are merged map-side. NULL grants are kept as entries.
    """
    keys = [key] if isinstance(key, str) else list(key)
    marked = mark_members(grants.select(*keys, "account_id"), members)
    return marked.groupBy(*keys).agg(
        F.collect_set(F.struct("account_id", "is_member")).alias("grants"),
        F.bool_or(F.coalesce(F.col("account_id") == F.lit(STAR), F.lit(False))).alias("is_public"),
    )


def _accounts(grants: Column, keep) -> Column:
    return F.array_sort(F.transform(F.filter(grants, keep), lambda g: g["account_id"]))


def policy_lists(grants: Column, owner: Column) -> tuple[Column, Column]:
    """In-org and external lists on the policy path: owner and ``*`` excluded from both.

    In-org: member ids. External: every other non-NULL account, ``''`` included.
    """
    def counted(g):
        a = g["account_id"]
        return a.isNotNull() & (a != owner) & (a != F.lit(STAR))

    inorg = _accounts(grants, lambda g: counted(g) & g["is_member"])
    external = _accounts(grants, lambda g: counted(g) & ~g["is_member"])
    return inorg, external


def acl_lists(grants: Column, owner: Column) -> tuple[Column, Column]:
    """In-org and external lists on the sharing path.

    In-org: member ids other than the owner. External: everything else,
    ``*``, ``''`` and the owner included, so no shared item is private.
    """
    inorg = _accounts(grants, lambda g: g["is_member"] & (g["account_id"] != owner))
    external = _accounts(
        grants,
        lambda g: g["account_id"].isNotNull() & ~(g["is_member"] & (g["account_id"] != owner)),
    )
    return inorg, external


def account_lists(sets: DataFrame, owner: Column) -> DataFrame:
    """resource_id, inorg_accounts, external_accounts for every granted resource."""
    inorg, external = policy_lists(F.col("grants"), owner)
    return sets.select("resource_id", inorg.alias("inorg_accounts"), external.alias("external_accounts"))


def _attach(sets: DataFrame, resource: DataFrame) -> DataFrame:
    res = resource.select(
        F.col("id").alias("_rid"), F.col("uri").alias("arn"), "service", "provider_type")
    return sets.join(res, sets.resource_id == res._rid, "inner")


def _finding_columns(joined: DataFrame, owner: Column) -> DataFrame:
    inorg, external = policy_lists(F.col("grants"), owner)
    return joined.select(
        "resource_id", "arn", "service", "provider_type",
        inorg.alias("inorg_accounts"), external.alias("external_accounts"), "is_public",
    )


def resource_findings(sets: DataFrame, resource: DataFrame, owner: Column) -> DataFrame:
    """Attach granted resources to ``resource`` (inner match on id) and split their lists.

    Grants of ids absent from ``resource`` drop out, as do resources with no
    grant. ``owner`` is excluded from both lists.
    """
    return _finding_columns(_attach(sets, resource), owner)


def holder_owner(arn: Column, fallback_owner: str) -> Column:
    """The account holding a resource: its ARN's account, or the report owner when it has none."""
    acct = arn_account(arn)
    return F.when(acct == F.lit(""), F.lit(fallback_owner)).otherwise(acct)


def policy_findings_by_holder(sets: DataFrame, resource: DataFrame, fallback_owner: str) -> DataFrame:
    """As :func:`resource_findings`, each resource judged against the account holding it.

    For a many-account inventory: the owner excluded from a resource's lists is
    the account in its ARN, or ``fallback_owner`` when the ARN has none (S3).
    """
    joined = _attach(sets, resource).withColumn("_owner", holder_owner(F.col("arn"), fallback_owner))
    return _finding_columns(joined, F.col("_owner"))


def granted_resources(grants: DataFrame) -> DataFrame:
    """Distinct resource ids with at least one grant (a NULL grant counts)."""
    return grants.select("resource_id").distinct()


def public_flag(grants: DataFrame) -> DataFrame:
    """resource_id, is_public: some grant of the resource is ``*``; never NULL."""
    return grants.groupBy("resource_id").agg(
        F.bool_or(F.coalesce(F.col("account_id") == F.lit(STAR), F.lit(False))).alias("is_public"))


def _classified(grants: DataFrame, members: DataFrame, owner: str) -> DataFrame:
    distinct = grants.select("resource_id", "account_id").distinct()
    return mark_members(distinct, members).where(
        F.col("account_id").isNotNull()
        & (F.col("account_id") != F.lit(owner))
        & (F.col("account_id") != F.lit(STAR))
    )


def inorg_grants(grants: DataFrame, members: DataFrame, owner: str) -> DataFrame:
    """Distinct grants to organisation members other than the owner."""
    return _classified(grants, members, owner).where("is_member").select("resource_id", "account_id")


def external_grants(grants: DataFrame, members: DataFrame, owner: str) -> DataFrame:
    """Distinct grants to accounts outside the organisation (``''`` included)."""
    return _classified(grants, members, owner).where(~F.col("is_member")).select(
        "resource_id", "account_id")
