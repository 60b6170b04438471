"""Runnable analyses: each takes a session and a snapshot folder and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each reads the nine
inventory tables (``<table>.parquet`` or ``<table>/`` under the folder) with
declared schemas and composes the operators; nothing is collected except the
one-row report header. Jobs that write (the full run, quarantines, streams)
write below the session's ``spark.checkpoint.dir`` unless given a folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharescope.functions import policy_json as pj
from sharescope.functions import sql as sql_functions_module
from sharescope.functions.identifiers import arn_account, arn_region
from sharescope.functions.labels import list_label, rfc1123, yes_no
from sharescope.operators import acls, denies, grants, imports, policies, templates
from sharescope.operators.numbering import number_rows
from sharescope.operators.scope import scope_filter as keep_in_scope
from sharescope.plans import access, analytics, followup, roles, run
from sharescope.plans.exposure import ACL_REPORT_ORDER, Exposure, REPORT_ORDER, union_all, with_access
from sharescope.plans.exposure import report_display as display_rows
from sharescope.runtime import new_run_dir, written
from sharescope.schemas import TABLE_NAMES
from sharescope.sources import quality
from sharescope.sources.snapshot import load_snapshot, open_later, open_snapshot
from sharescope.streaming import streams


def _exposure(spark: SparkSession, path: str) -> Exposure:
    return Exposure.of(open_snapshot(spark, path))


def _attrs(spark: SparkSession, path: str) -> DataFrame:
    return open_snapshot(spark, path).resource_attribute


# --- findings ---------------------------------------------------------------

def policy_exposure(spark: SparkSession, path: str) -> DataFrame:
    """Findings of every resource whose policies grant access to some account."""
    return _exposure(spark, path).policy_exposure()


def policy_exposure_by_owner(spark: SparkSession, path: str) -> DataFrame:
    """Policy findings with each resource judged against the account holding it."""
    return _exposure(spark, path).policy_exposure_by_holder()


def ec2_snapshot_exposure(spark: SparkSession, path: str) -> DataFrame:
    """Findings of EC2 snapshots from their volume permission lists."""
    return _exposure(spark, path).acl_exposure_of("snapshot")


def ec2_image_exposure(spark: SparkSession, path: str) -> DataFrame:
    """Findings of EC2 images from their launch permission lists."""
    return _exposure(spark, path).acl_exposure_of("image")


def rds_snapshot_exposure(spark: SparkSession, path: str) -> DataFrame:
    """Findings of RDS snapshots from their restore lists."""
    return _exposure(spark, path).acl_exposure_of("dbsnapshot")


def rds_cluster_snapshot_exposure(spark: SparkSession, path: str) -> DataFrame:
    """Findings of RDS cluster snapshots from their restore lists."""
    return _exposure(spark, path).acl_exposure_of("dbclustersnapshot")


def acl_exposure(spark: SparkSession, path: str) -> DataFrame:
    """All sharing-list findings with their access label."""
    return _exposure(spark, path).acl_exposure()


def exposure_report(spark: SparkSession, path: str, output: str | None = None, generated_at: Column | None = None) -> DataFrame:
    """The whole report, labelled and numbered by severity.

    Its CSV, its header row with the report time and the unreadable policies are
    written to ``output``, by default a new folder below the working folder.
    """
    return run.write_run(_exposure(spark, path), output or new_run_dir(spark, "report"), generated_at=generated_at).report


def findings_union(spark: SparkSession, path: str) -> DataFrame:
    """All five finding sources in one table with their source number, unsorted."""
    return _exposure(spark, path).report_rows().drop("access", "access_rank")


def access_level(spark: SparkSession, path: str) -> DataFrame:
    """Every finding with its access label and rank (0 most severe)."""
    return _exposure(spark, path).report_rows()


def report_sorted(spark: SparkSession, path: str) -> DataFrame:
    """Findings in report order: access rank, then ARN bytewise, then source."""
    return _exposure(spark, path).exposure_report()


def report_row_number(spark: SparkSession, path: str) -> DataFrame:
    """Findings numbered from 1 in report order, without moving them to one task."""
    rows = _exposure(spark, path).report_rows()
    return number_rows(rows, [F.col(c) for c in REPORT_ORDER], "row_no").select(
        "row_no", "arn", "source", "access_rank")


def report_display(spark: SparkSession, path: str) -> DataFrame:
    """The report as people read it: numbered rows, colours and short list labels."""
    return display_rows(_exposure(spark, path).exposure_report())


def account_list_labels(spark: SparkSession, path: str) -> DataFrame:
    """Each finding's account lists and public flag as display labels."""
    rows = _exposure(spark, path).report_rows()
    return rows.select(
        "source", "arn",
        list_label(F.col("inorg_accounts")).alias("inorg_label"),
        list_label(F.col("external_accounts")).alias("external_label"),
        yes_no(F.col("is_public")).alias("public_label"),
    )


def policy_statement_findings(spark: SparkSession, path: str) -> DataFrame:
    """Per allowing statement, the accounts it grants and those that it alone grants."""
    snap = open_snapshot(spark, path)
    return policies.statement_findings(snap.resource_attribute, snap.resource)


def report_metadata(spark: SparkSession, path: str, generated_at: Column | None = None) -> DataFrame:
    """Header of the report: import time, report time (by default now), owner, organisation."""
    snap = open_snapshot(spark, path)
    return imports.report_metadata(snap.import_job, snap.provider_account, generated_at)


def metadata_labels(spark: SparkSession, path: str, zone: str = "UTC", generated_at: Column | None = None) -> DataFrame:
    """The report header as text: RFC 1123 times in ``zone`` and the organisation label."""
    meta = report_metadata(spark, path, generated_at)
    times = meta.select(F.unix_micros("imported").alias("imported"), F.unix_micros("generated").alias("generated")).first()
    return meta.select(
        F.lit(rfc1123(spark, times.imported, zone)).alias("imported_text"),
        F.lit(rfc1123(spark, times.generated, zone)).alias("generated_text"),
        "account", "organization",
    )


def latest_import(spark: SparkSession, path: str) -> DataFrame:
    """The latest finished import run, as one row."""
    snap = open_snapshot(spark, path)
    return imports.latest_import(snap.import_job, snap.provider_account)


def import_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Every finished import run with its organisation and caller account."""
    snap = open_snapshot(spark, path)
    return imports.import_accounts(snap.import_job, snap.provider_account)


def latest_import_per_provider(spark: SparkSession, path: str) -> DataFrame:
    """Per provider account: its latest finished import and how many runs never finished."""
    snap = open_snapshot(spark, path)
    return imports.latest_import_per_provider(snap.import_job, snap.provider_account)


def import_coverage(spark: SparkSession, path: str) -> DataFrame:
    """Which audited services each provider account's imports covered, and when last."""
    snap = open_snapshot(spark, path)
    return imports.import_coverage(snap.import_job, snap.provider_account, snap.resource)


# --- policy path, statement by statement -----------------------------------

def policy_documents(spark: SparkSession, path: str) -> DataFrame:
    """Distinct policy texts per resource, numbered from 1 in bytewise order."""
    return policies.policy_documents(_attrs(spark, path))


def policy_normalize(spark: SparkSession, path: str, quarantine_path: str | None = None) -> DataFrame:
    """Normalised policies; rejected rows are also written to a quarantine table."""
    normalized = policies.normalize_policies(_attrs(spark, path))
    target = quarantine_path or f"{new_run_dir(spark, 'policy-quarantine')}/quarantine"
    normalized.where(~F.col("ok")).write.mode("errorifexists").parquet(target)
    return normalized


def policy_statements(spark: SparkSession, path: str) -> DataFrame:
    """One row per statement of every readable policy, principals normalised."""
    return policies.policy_statements(_attrs(spark, path))


def allow_statements(spark: SparkSession, path: str) -> DataFrame:
    """Statements whose effect is exactly Allow, the only ones that grant anything."""
    return policies.allow_statements(_attrs(spark, path))


def statement_principals(spark: SparkSession, path: str) -> DataFrame:
    """The account each AWS principal of an allowing statement stands for."""
    return policies.statement_principals(_attrs(spark, path))


def condition_keys(spark: SparkSession, path: str) -> DataFrame:
    """Condition entries of allowing statements that can narrow access to named accounts."""
    return policies.condition_keys(_attrs(spark, path))


def condition_union(spark: SparkSession, path: str) -> DataFrame:
    """Distinct account-naming condition values per statement, across both operators."""
    return policies.condition_union(_attrs(spark, path))


def identifier_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Every distinct account-naming condition value with the account it names."""
    return policies.identifier_accounts(_attrs(spark, path))


def condition_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Accounts each allowing statement's conditions narrow it to, or '*'."""
    return policies.condition_accounts(_attrs(spark, path))


def effective_grants(spark: SparkSession, path: str) -> DataFrame:
    """Accounts each allowing statement grants once principals and conditions combine."""
    return policies.effective_grants(_attrs(spark, path))


def distinct_grants(spark: SparkSession, path: str) -> DataFrame:
    """Each resource's distinct granted accounts over all its policies."""
    return policies.distinct_grants(_attrs(spark, path))


def granted_resources(spark: SparkSession, path: str) -> DataFrame:
    """Resource ids that grant access to at least one account."""
    return grants.granted_resources(policies.resource_grants(_attrs(spark, path)))


def public_flag(spark: SparkSession, path: str) -> DataFrame:
    """Whether each granted resource is open to anyone."""
    return grants.public_flag(policies.resource_grants(_attrs(spark, path)))


def inorg_grants(spark: SparkSession, path: str) -> DataFrame:
    """Grants to member accounts other than the owner."""
    ex = _exposure(spark, path)
    return grants.inorg_grants(policies.resource_grants(ex.snapshot.resource_attribute), ex.members, ex.owner)


def external_grants(spark: SparkSession, path: str) -> DataFrame:
    """Grants to accounts outside the organisation, unresolved ones included."""
    ex = _exposure(spark, path)
    return grants.external_grants(policies.resource_grants(ex.snapshot.resource_attribute), ex.members, ex.owner)


def account_lists(spark: SparkSession, path: str) -> DataFrame:
    """Each granted resource with its sorted in-org and external lists."""
    ex = _exposure(spark, path)
    return grants.account_lists(ex.policy_grant_sets(), F.lit(ex.owner))


def resource_attach(spark: SparkSession, path: str) -> DataFrame:
    """Granted resources attached to the inventory (inner): the policy findings."""
    return policy_exposure(spark, path)


def policy_statement_profile(spark: SparkSession, path: str) -> DataFrame:
    """Per resource with policies: documents, unreadable ones, statements, effects, principals."""
    snap = open_snapshot(spark, path)
    # Distinct texts are told apart by a SHA-256 digest, so the shuffle carries
    # 32 bytes per document instead of the document; the statistics of a text
    # are computed where it is read and travel with its digest.
    parsed = policies.policy_rows(snap.resource_attribute).select(
        "resource_id",
        F.coalesce(F.sha2(F.col("attr_value"), 256), F.lit("")).alias("_digest"),
        F.col("attr_value").isNull().alias("_null"),
        F.col("attr_value"),
        pj.parse(F.col("attr_value")).alias("_doc"),
    )
    rows = parsed.select(
        "resource_id", "_digest", "_null",
        pj.reject_reason(F.col("attr_value"), F.col("_doc")).isNull().alias("_readable"),
        pj.statement_list(F.col("_doc")).alias("_stmts"),
    )
    readable, stmts = F.col("_readable"), F.col("_stmts")
    per_row = rows.select(
        "resource_id", "_digest", "_null",
        (~readable).cast("int").alias("bad"),
        F.when(readable, F.size(stmts)).otherwise(0).alias("n"),
        F.when(readable, F.size(F.filter(stmts, lambda s: pj.effect(s) == F.lit("Allow")))).otherwise(0).alias("allow"),
        F.when(readable, F.size(F.filter(stmts, lambda s: pj.effect(s) == F.lit("Deny")))).otherwise(0).alias("deny"),
        F.when(readable, F.array_max(F.transform(stmts, lambda s: F.size(pj.aws_principals(s))))).alias("maxp"),
    )
    per_doc = per_row.dropDuplicates(["resource_id", "_digest", "_null"])
    per_resource = per_doc.groupBy("resource_id").agg(
        F.count(F.lit(1)).cast("int").alias("policies"),
        F.sum("bad").cast("int").alias("unreadable"),
        F.sum("n").cast("int").alias("statements"),
        F.sum("allow").cast("int").alias("allows"),
        F.sum("deny").cast("int").alias("denies"),
        F.coalesce(F.max("maxp"), F.lit(0)).cast("int").alias("max_principals"),
    )
    ids = snap.resource.select(F.col("id").alias("_rid")).distinct()
    return per_resource.join(ids, per_resource.resource_id == ids._rid, "left").select(
        "resource_id", "policies", "unreadable", "statements", "allows", "denies", "max_principals",
        F.col("_rid").isNotNull().alias("in_inventory"))


def public_statements(spark: SparkSession, path: str) -> DataFrame:
    """The statements that make a resource public, so owners can fix them."""
    snap = open_snapshot(spark, path)
    allowed = policies.only_allow(policies.numbered_statements(snap.resource_attribute))
    entries = pj.narrowing_entries_of(F.col("_cond"))
    granted = allowed.select(
        *policies.STATEMENT_KEYS,
        F.try_variant_get(F.col("stmt"), "$.Sid", "string").alias("sid"),
        (F.size(entries) > 0).alias("restricted"),
        pj.combine_grants(pj.principal_accounts(F.col("principals")), pj.condition_accounts(entries)).alias("_g"),
    ).where(F.array_contains("_g", F.lit("*")))
    res = snap.resource.select(F.col("id").alias("_rid"), F.col("uri").alias("arn"))
    return granted.join(res, granted.resource_id == res._rid, "inner").select(
        "resource_id", "arn", "policy_no", "stmt_pos", "sid", "restricted")


def ignored_conditions(spark: SparkSession, path: str) -> DataFrame:
    """Allowing statements open to anyone whose conditions do not narrow the grant."""
    snap = open_snapshot(spark, path)
    allowed = policies.only_allow(policies.numbered_statements(snap.resource_attribute))
    picked = allowed.where(
        F.array_contains("principals", F.lit("*"))
        & F.col("has_condition")
        & (F.size(pj.narrowing_entries_of(F.col("_cond"))) == 0)
    ).select(
        *policies.STATEMENT_KEYS,
        F.array_sort(F.coalesce(
            F.map_keys(F.col("_cond").try_cast("map<string,variant>")),
            pj.empty_strings(),
        )).alias("operators"),
    )
    res = snap.resource.select(F.col("id").alias("_rid"), F.col("uri").alias("arn"))
    return picked.join(res, picked.resource_id == res._rid, "inner").select(
        "resource_id", "arn", "policy_no", "stmt_pos", "operators")


# --- sharing-list path ------------------------------------------------------

def _entries(snap, names) -> DataFrame:
    return union_all([acls.acl_entries(snap.table(acls.ACL_SOURCES[n].table), acls.ACL_SOURCES[n]) for n in names])


def ec2_acl_grants(spark: SparkSession, path: str) -> DataFrame:
    """One grant per entry of every EC2 image and snapshot sharing list."""
    return _entries(open_snapshot(spark, path), acls.EC2_SOURCES)


def rds_acl_grants(spark: SparkSession, path: str) -> DataFrame:
    """One grant per entry of every RDS snapshot and cluster snapshot restore list."""
    return _entries(open_snapshot(spark, path), acls.RDS_SOURCES)


def acl_entry_accounts(spark: SparkSession, path: str) -> DataFrame:
    """How sharing-list entries resolve to accounts, counted per table."""
    return acls.entry_counts(_entries(open_snapshot(spark, path), ACL_REPORT_ORDER))


def acl_membership(spark: SparkSession, path: str) -> DataFrame:
    """Each distinct sharing-list grant marked inside or outside the organisation."""
    ex = _exposure(spark, path)
    return acls.acl_membership(_entries(ex.snapshot, ACL_REPORT_ORDER), ex.members, ex.owner)


def acl_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Sharing-list grants rolled up per item: public flag and both lists."""
    return acl_exposure(spark, path).drop("access")


def acl_rejects(spark: SparkSession, path: str, quarantine_path: str | None = None) -> DataFrame:
    """Sharing-list rows whose list cannot be read; also written to a quarantine table."""
    snap = open_snapshot(spark, path)
    rejects = union_all([acls.acl_rejects(snap.table(s.table), s) for s in acls.ACL_SOURCES.values()])
    target = quarantine_path or f"{new_run_dir(spark, 'acl-quarantine')}/quarantine"
    rejects.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


# --- inventory ----------------------------------------------------------------

def arn_fields(spark: SparkSession, path: str) -> DataFrame:
    """Account and region of every resource, read from its ARN."""
    res = open_snapshot(spark, path).resource
    return res.select("id", "uri", arn_account(F.col("uri")).alias("account_id"), arn_region(F.col("uri")).alias("region"))


def scope_filter(spark: SparkSession, path: str) -> DataFrame:
    """Resources of the service and type pairs the audit covers."""
    return keep_in_scope(open_snapshot(spark, path).resource)


def snapshot_load(spark: SparkSession, path: str) -> DataFrame:
    """Load and check the nine tables, register them as views; per-table load summary."""
    _, summary = load_snapshot(spark, path)
    return summary


def snapshot_quality(
    spark: SparkSession, path: str, limits: dict[tuple[str, str], int] | None = None, action: str = "fail"
) -> DataFrame:
    """Validation counts for every inventory table; fails or warns above the ``limits`` per (table, check)."""
    return quality.enforce_limits(quality.snapshot_quality(open_snapshot(spark, path)), limits or {}, action)


def inventory_orphans(spark: SparkSession, path: str) -> DataFrame:
    """Cross-table consistency counts of the snapshot."""
    return quality.inventory_orphans(open_snapshot(spark, path))


# --- report analytics ---------------------------------------------------------

def exposure_summary(spark: SparkSession, path: str) -> DataFrame:
    """Findings and distinct named accounts per service, type and access level."""
    return analytics.exposure_summary(_exposure(spark, path).report_rows())


def external_account_reach(spark: SparkSession, path: str) -> DataFrame:
    """Per outside account: how many findings list it, by path, and which services."""
    ex = _exposure(spark, path)
    return analytics.external_account_reach(ex.report_rows(), ex.owner)


def top_external_accounts(spark: SparkSession, path: str) -> DataFrame:
    """The twenty outside accounts listed by the most findings."""
    ex = _exposure(spark, path)
    return analytics.top_external_accounts(analytics.external_account_reach(ex.report_rows(), ex.owner))


def inorg_account_reach(spark: SparkSession, path: str) -> DataFrame:
    """Per member account: how many findings list it, with its name and status."""
    ex = _exposure(spark, path)
    return analytics.inorg_account_reach(ex.report_rows(), ex.snapshot.organizations)


def wide_findings(spark: SparkSession, path: str) -> DataFrame:
    """Findings listing more than eight accounts, whose display is cut short."""
    return analytics.wide_findings(_exposure(spark, path).exposure_report())


def unresolved_grants(spark: SparkSession, path: str) -> DataFrame:
    """Findings naming an account that could not be resolved."""
    return analytics.unresolved_grants(_exposure(spark, path).report_rows())


def public_resources(spark: SparkSession, path: str) -> DataFrame:
    """Findings open to anyone, with what else they are shared with."""
    return analytics.public_resources(_exposure(spark, path).report_rows())


def exposure_by_member_account(spark: SparkSession, path: str) -> DataFrame:
    """Findings per holding account (from the ARN) and access level."""
    return analytics.exposure_by_member_account(_exposure(spark, path).report_rows())


def approx_external_accounts_by_service(spark: SparkSession, path: str) -> DataFrame:
    """Per service: findings, and an estimate of distinct outside accounts."""
    ex = _exposure(spark, path)
    return analytics.approx_external_accounts_by_service(ex.report_rows(), ex.owner)


def approx_list_size_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Per access level: approximate quantiles of accounts per finding."""
    return analytics.approx_list_size_quantiles(_exposure(spark, path).report_rows())


def access_edges(spark: SparkSession, path: str) -> DataFrame:
    """Every resource-to-account access edge of the report, classified."""
    return _edges(_exposure(spark, path))


def _edges(ex: Exposure) -> DataFrame:
    policy = grants.mark_members(policies.distinct_grants(ex.snapshot.resource_attribute), ex.members)
    acl = acls.acl_membership(_entries(ex.snapshot, ACL_REPORT_ORDER), ex.members, ex.owner)
    return analytics.access_edges(
        policy, ex.snapshot.resource, acl.withColumnRenamed("is_inorg", "is_member"), ex.members, ex.owner)


def account_trust_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Resources per holding account, granted account and edge class."""
    return analytics.account_trust_matrix(access_edges(spark, path))


def exposure_by_region(spark: SparkSession, path: str) -> DataFrame:
    """Findings per region of the ARN and access level."""
    return analytics.exposure_by_region(_exposure(spark, path).report_rows())


def _acl_findings_with_source(ex: Exposure) -> DataFrame:
    parts = [ex.acl_exposure_of(n).withColumn("source", F.lit(n)) for n in ACL_REPORT_ORDER]
    return union_all(parts).select("source", "arn", "is_public", "inorg_accounts", "external_accounts")


def _item_details(ex: Exposure) -> DataFrame:
    return analytics.item_details({n: ex.snapshot.table(acls.ACL_SOURCES[n].table) for n in ACL_REPORT_ORDER})


def _acl_with_access(ex: Exposure) -> DataFrame:
    return with_access(_acl_findings_with_source(ex))


def public_item_age(spark: SparkSession, path: str) -> DataFrame:
    """Publicly shared images and snapshots, with their age in days when the import ended."""
    ex = _exposure(spark, path)
    latest = imports.latest_import(ex.snapshot.import_job, ex.snapshot.provider_account)
    end_micros = latest.select(F.unix_micros("end_date").alias("t")).first().t
    imported = F.timestamp_micros(F.lit(end_micros))
    return analytics.public_item_age(_acl_with_access(ex), _item_details(ex), imported)


def exposed_storage(spark: SparkSession, path: str) -> DataFrame:
    """Per access level: how many snapshot items are shared and how many GiB they hold."""
    ex = _exposure(spark, path)
    return analytics.exposed_storage(_acl_with_access(ex), _item_details(ex))


# --- following up findings ------------------------------------------------------

def exposure_delta(spark: SparkSession, path: str) -> DataFrame:
    """Findings that appeared, disappeared or changed between the folder's two snapshots."""
    ex = _exposure(spark, path)
    return followup.exposure_delta(ex.report_rows(), Exposure.of(open_later(ex.snapshot)).report_rows())


def findings_by_team(spark: SparkSession, path: str, tag: str = "team", output: str | None = None) -> DataFrame:
    """Every finding with the team that its resource is tagged with; also written as one list per team."""
    ex = _exposure(spark, path)
    rows = followup.findings_by_team(ex.report_rows(), ex.snapshot.resource_attribute, ex.snapshot.resource, tag)
    return followup.write_team_lists(rows, output or f"{new_run_dir(spark, 'teams')}/lists")


def role_chains(spark: SparkSession, path: str) -> DataFrame:
    """Which outside accounts get into which accounts through roles, and in how few steps."""
    return followup.role_chains(access_edges(spark, path), open_snapshot(spark, path).resource)


def granted_actions(spark: SparkSession, path: str) -> DataFrame:
    """Each action that policies grant to outsiders, and on how many resources."""
    ex = _exposure(spark, path)
    return policies.granted_actions(ex.snapshot.resource_attribute, ex.snapshot.resource, ex.members, ex.owner)


def access_history(
    spark: SparkSession, path: str, history: str | None = None, taken: tuple[str, str] = ("2026-08-01T00:00:00Z", "2026-09-01T00:00:00Z")
) -> DataFrame:
    """Who could reach what, and from when until when, over the folder's two snapshots.

    The history is a lasting table in ``history``, by default a new folder below the
    working folder; each snapshot is added to what it holds already.
    """
    ex, folder = _exposure(spark, path), history or new_run_dir(spark, "access-history")
    for exposure, time in zip((ex, Exposure.of(open_later(ex.snapshot))), taken, strict=True):
        access.add_snapshot(spark, folder, _edges(exposure), time)
    return access.read_history(spark, folder)


def deny_effect(spark: SparkSession, path: str) -> DataFrame:
    """What each policy finding comes to once ``Deny`` statements count."""
    ex = _exposure(spark, path)
    return denies.deny_effect(ex.snapshot.resource_attribute, ex.policy_grant_sets(), ex.snapshot.resource, ex.owner)


def unreported_principals(spark: SparkSession, path: str) -> DataFrame:
    """Services, identity providers and canonical users that policies let in."""
    snap = open_snapshot(spark, path)
    return policies.unreported_principals(snap.resource_attribute, snap.resource)


def indirect_exposure(spark: SparkSession, path: str) -> DataFrame:
    """Internal findings shared with accounts that outsiders can get into through roles."""
    edges = written(access_edges(spark, path), "access-edges")
    return roles.indirect_exposure(edges, followup.role_chains(edges, open_snapshot(spark, path).resource))


def account_circles(spark: SparkSession, path: str) -> DataFrame:
    """Accounts that can all get into one another through roles."""
    return roles.account_circles(followup.role_links(access_edges(spark, path), open_snapshot(spark, path).resource))


def choke_roles(spark: SparkSession, path: str) -> DataFrame:
    """Roles that every chain from outside into an account passes."""
    edges, resource = written(access_edges(spark, path), "access-edges"), open_snapshot(spark, path).resource
    return roles.choke_roles(followup.role_links(edges, resource), followup.role_chains(edges, resource))


def policy_templates(spark: SparkSession, path: str) -> DataFrame:
    """Policies that are alike apart from the accounts and the resource they name."""
    snap = open_snapshot(spark, path)
    return templates.policy_templates(snap.resource_attribute, snap.resource)


def misspelt_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Outside accounts whose id is one slip away from an own account's."""
    ex = _exposure(spark, path)
    own = ex.members.select(F.col("member_id").alias("own_account")).union(spark.range(1).select(F.lit(ex.owner)))
    return access.misspelt_accounts(_edges(ex), own)


# --- runs and outputs -----------------------------------------------------------

def checkup_full_run(spark: SparkSession, path: str) -> DataFrame:
    """The full run: load, scope, normalise, report, write CSV, metadata and quarantine."""
    return run.checkup_run(spark, path).report


def report_on_tables(spark: SparkSession, path: str, generated_at: str = "2026-09-01T00:00:00Z") -> DataFrame:
    """The whole report on tables as the caller reads them, here plain Parquet, at a set report time."""
    tables = {n: spark.read.parquet(f"{path.rstrip('/')}/{n}.parquet") for n in TABLE_NAMES}
    return run.report_on_frames(spark, tables, F.lit(generated_at).cast("timestamp")).report


def report_rerun(spark: SparkSession, path: str) -> DataFrame:
    """A report run again into the folder of an earlier one: readers see one committed report."""
    output = new_run_dir(spark, "rerun")
    run.checkup_run(spark, path, output)
    return run.rerun(spark, path, output).report


def report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Write the report CSV of a full run and read it back as written."""
    output = new_run_dir(spark, "csv")
    run.checkup_run(spark, path, output)
    return run.read_committed_report(spark, output)


def sql_functions(spark: SparkSession, path: str) -> DataFrame:
    """Register the resolution rules as SQL functions and apply them to the snapshot.

    Returns function, subject (resource id or item uri), value (the JSON fed in)
    and account_id for every sharing entry of images and RDS snapshots and every
    account that a policy statement lets in.
    """
    snap = open_snapshot(spark, path)
    sql_functions_module.register(spark)
    lists = {"images": snap.ec2_image.select("uri", F.col("launchpermissions").alias("list")),
             "databases": snap.rds_snapshot.select("uri", F.col("restore").alias("list"))}
    attributes = policies.policy_rows(snap.resource_attribute)
    # Before a plain explode, Spark works out the accounts a second time to leave out empty lists; before an outer one it doesn't.
    return spark.sql("""
        SELECT 'sharing_account' AS function, uri AS subject, to_json(e) AS value, sharing_account(to_json(e)) AS account_id
        FROM (SELECT * FROM {images} UNION ALL SELECT * FROM {databases})
        LATERAL VIEW explode(try_cast(try_parse_json(list) AS array<variant>)) x AS e
        UNION ALL
        SELECT 'granted_accounts', CAST(resource_id AS STRING), statement, granted.account_id
        FROM (SELECT resource_id, statement, granted_accounts(statement) AS accounts
              FROM (SELECT resource_id, to_json(s) AS statement FROM {statements}))
        LATERAL VIEW OUTER explode(transform(accounts, a -> named_struct('account_id', a))) y AS granted
        WHERE granted IS NOT NULL
    """, **lists, statements=attributes.select("resource_id", F.explode(pj.statement_list(pj.parse(F.col("attr_value")))).alias("s")))


# --- streams ------------------------------------------------------------------

def acl_exposure_stream(spark: SparkSession, path: str, state_dir: str | None = None) -> DataFrame:
    """Sharing-list findings kept current as the four item tables arrive as streams."""
    ex = _exposure(spark, path)
    state = state_dir or new_run_dir(spark, "acl-stream")
    streams.run_acl_stream(spark, path, state)
    return streams.acl_stream_findings(spark, state, ex.members, ex.owner)


def policy_exposure_stream(spark: SparkSession, path: str, state_dir: str | None = None) -> DataFrame:
    """Policy findings kept current as resource attributes arrive as a stream."""
    ex = _exposure(spark, path)
    state = state_dir or new_run_dir(spark, "policy-stream")
    streams.run_policy_stream(spark, path, state)
    return streams.policy_stream_findings(spark, state, ex.snapshot, ex.owner)


def latest_import_stream(spark: SparkSession, path: str, state_dir: str | None = None) -> DataFrame:
    """The latest finished import, tracked as import runs arrive as a stream."""
    snap = open_snapshot(spark, path)
    state = state_dir or new_run_dir(spark, "import-stream")
    streams.run_import_stream(spark, path, snap.provider_account, state)
    return streams.latest_import_view(spark, state)
