"""Structured Streaming versions of the analyses.

Each stream writes what it derives to a folder of its own (``state_dir``) with
Spark's checkpointed, exactly-once sinks, and the current findings are a batch
view over that folder:

* sharing lists: entries are de-duplicated in the stream's state store and
  appended to ``grants/``; the view rolls them up per item, so an item whose
  rows arrive in different batches merges all its entries;
* policies: what each statement grants is appended to ``grants/`` without any
  state, and the view takes repeated grants once; unreadable policies are
  appended to ``quarantine/`` as they arrive;
* changed policies: the state store keeps the latest event of each policy, so that
  its grants are taken back when it is detached;
* imports: a stateful aggregation keeps the latest finished import; each
  trigger writes the current row under ``latest/batch=<id>/attempt=<uuid>``;
  a batch replayed after a restart writes the same row again in a new attempt
  folder, and the view reads the newest batch.

Restarting with the same ``state_dir`` resumes from the checkpoints without
loss or double counting. By default runs use ``availableNow`` triggers: they
process what has arrived, in as many micro-batches as
``max_files_per_trigger`` asks, then stop. With ``processing_time`` they keep
running on that interval and the running queries are returned.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharescope.functions.identifiers import arn_account
from sharescope.functions.labels import organization_label
from sharescope.operators.acls import ACL_SOURCES, acl_entries
from sharescope.operators.grants import acl_lists, grant_sets, member_ids, resource_findings
from sharescope.operators.imports import caller_arn
from sharescope.operators.policies import document_accounts, normalize_policies, policy_rows
from sharescope.plans.exposure import ACL_REPORT_ORDER, union_all, with_access
from sharescope.schemas import INVENTORY_SCHEMAS
from sharescope.sources.snapshot import Snapshot


def _stream_path(spark: SparkSession, path: str, name: str) -> str:
    """A path a file stream can watch: the table's folder, or a glob matching its single file."""
    folder = f"{path}/{name}"
    try:
        spark.read.parquet(folder)
        return folder
    except AnalysisException:
        return f"{path}/{name}.parque[t]"


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """An inventory table read as a stream of appended Parquet files, declared schema."""
    reader = spark.readStream.schema(INVENTORY_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(spark, path.rstrip("/"), name))


def _trigger(writer, processing_time: str | None):
    """``availableNow`` (process what has arrived, then stop) unless an interval is given."""
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer.trigger(availableNow=True)


def _append(df: DataFrame, state_dir: str, name: str, processing_time: str | None = None):
    writer = (
        df.writeStream.format("parquet")
        .option("checkpointLocation", f"{state_dir}/checkpoints/{name}")
        .option("path", f"{state_dir}/{name}")
        .outputMode("append")
    )
    return _trigger(writer, processing_time).start()


def _finish(queries: list, processing_time: str | None) -> list:
    """Wait for ``availableNow`` runs to end; continuous runs are returned running."""
    if not processing_time:
        for q in queries:
            q.awaitTermination()
    return queries


# --- sharing lists -----------------------------------------------------------

def run_acl_stream(
    spark: SparkSession, stream_path: str, state_dir: str, max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> list:
    """Process the four item tables arriving under ``stream_path``.

    With ``processing_time`` (e.g. ``"1 minute"``) the query keeps running and
    is returned; otherwise it processes what has arrived and stops.
    """
    parts = []
    for name in ACL_REPORT_ORDER:
        src = ACL_SOURCES[name]
        items = stream_table(spark, stream_path, src.table, max_files_per_trigger)
        parts.append(acl_entries(items, src))
    grants = union_all(parts).dropDuplicates(["source", "uri", "account_id"])
    return _finish([_append(grants, state_dir, "grants", processing_time)], processing_time)


def acl_stream_findings(spark: SparkSession, state_dir: str, members: DataFrame, owner: str) -> DataFrame:
    """Current sharing-list findings from a stream's state folder, with access labels."""
    grants = spark.read.parquet(f"{state_dir}/grants")
    sets = grant_sets(grants, members, key=["source", "uri"])
    inorg, external = acl_lists(F.col("grants"), F.lit(owner))
    service = F.create_map(*[x for s in ACL_SOURCES.values() for x in (F.lit(s.name), F.lit(s.service))])
    ptype = F.create_map(*[x for s in ACL_SOURCES.values() for x in (F.lit(s.name), F.lit(s.provider_type))])
    findings = sets.select(
        F.col("uri").alias("arn"),
        F.element_at(service, F.col("source")).alias("service"),
        F.element_at(ptype, F.col("source")).alias("provider_type"),
        inorg.alias("inorg_accounts"),
        external.alias("external_accounts"),
        F.coalesce("is_public", F.lit(False)).alias("is_public"),
    )
    return with_access(findings).drop("access_rank")


# --- policies ----------------------------------------------------------------

def run_policy_stream(
    spark: SparkSession, stream_path: str, state_dir: str, max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> list:
    """Process the resource attributes arriving under ``stream_path`` (see :func:`run_acl_stream`)."""
    attrs = stream_table(spark, stream_path, "resource_attribute", max_files_per_trigger)
    grants = document_accounts(policy_rows(attrs), "attr_value", ["resource_id"])
    rejects = normalize_policies(attrs).where(~F.col("ok"))
    queries = [
        _append(grants, state_dir, "grants", processing_time),
        _append(rejects, state_dir, "quarantine", processing_time),
    ]
    return _finish(queries, processing_time)


def policy_stream_findings(spark: SparkSession, state_dir: str, snapshot: Snapshot, owner: str) -> DataFrame:
    """Current policy findings from a stream's state folder."""
    grants = spark.read.parquet(f"{state_dir}/grants").select("resource_id", F.explode("accounts").alias("account_id"))
    members = member_ids(snapshot.organizations)
    return resource_findings(grant_sets(grants, members), snapshot.resource, F.lit(owner))


# --- policies that change ------------------------------------------------------

CHANGES = "resource_id long, policy string, version long, attached boolean"


def run_policy_changes(
    spark: SparkSession, stream_path: str, state_dir: str, max_files_per_trigger: int | None = None, processing_time: str | None = None
) -> list:
    """Process events that attach and detach policies, arriving as files under ``stream_path``.

    The event with the highest version decides whether a policy is attached to its
    resource; of equal versions, one that attaches it. The state store keeps that event
    for each policy, and each batch writes those that it changed. What a policy grants is
    written with each event that attaches it and needs no state: the findings take a
    repeated grant once, and only while its policy is attached.
    """
    reader = spark.readStream.schema(CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    text = F.coalesce(F.sha2("policy", 256), F.lit(""))
    events = reader.parquet(stream_path).withColumn("digest", text)
    grants = document_accounts(events.where("attached"), "policy", ["resource_id", "digest"])
    latest = events.groupBy("resource_id", "digest").agg(F.max(F.struct("version", "attached")).alias("latest"))

    def write_changed(batch: DataFrame, batch_id: int) -> None:
        # A batch replayed after a restart writes the same events again, which changes nothing.
        batch.write.mode("errorifexists").parquet(f"{state_dir}/changed/batch={batch_id}/attempt=a{uuid.uuid4().hex}")

    writer = latest.writeStream.outputMode("update").option("checkpointLocation", f"{state_dir}/checkpoints/changed").foreachBatch(write_changed)
    return _finish([_append(grants, state_dir, "grants", processing_time), _trigger(writer, processing_time).start()], processing_time)


def policy_change_findings(spark: SparkSession, state_dir: str, snapshot: Snapshot, owner: str) -> DataFrame:
    """Findings of the policies that are attached after all events so far."""
    latest = spark.read.parquet(f"{state_dir}/changed").groupBy("resource_id", "digest").agg(F.max("latest").alias("latest"))
    attached = spark.read.parquet(f"{state_dir}/grants").join(latest.where("latest.attached"), ["resource_id", "digest"], "left_semi")
    grants = attached.select("resource_id", F.explode("accounts").alias("account_id"))
    return resource_findings(grant_sets(grants, member_ids(snapshot.organizations)), snapshot.resource, F.lit(owner))


# --- imports -------------------------------------------------------------------

def run_import_stream(
    spark: SparkSession, stream_path: str, provider_account: DataFrame, state_dir: str,
    max_files_per_trigger: int | None = None, processing_time: str | None = None,
) -> list:
    """Track the latest finished import over the import runs that have arrived."""
    jobs = stream_table(spark, stream_path, "import_job", max_files_per_trigger)
    providers = provider_account.select(F.col("id").alias("_pid"), F.col("name").alias("organization"))
    finished = jobs.where(F.col("end_date").isNotNull()).join(
        providers, jobs.provider_account_id == providers._pid, "inner"
    ).select("end_date", "organization", caller_arn(F.col("configuration")).alias("caller_arn"))
    # The smallest struct is the latest end date, then the lower organisation,
    # then the lower caller ARN with NULLs last.
    best = finished.groupBy().agg(F.min(F.struct(
        (-F.unix_micros("end_date")).alias("k"),
        F.col("organization"),
        F.col("caller_arn").isNull().alias("arn_null"),
        F.col("caller_arn"),
        F.col("end_date"),
    )).alias("best"))

    def write_current(batch: DataFrame, batch_id: int) -> None:
        # Write-once: a batch replayed after a restart lands in a new attempt
        # folder with the same content; nothing earlier is replaced.
        batch.write.mode("errorifexists").parquet(
            f"{state_dir}/latest/batch={batch_id}/attempt=a{uuid.uuid4().hex}")

    writer = (
        best.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{state_dir}/checkpoints/latest")
        .foreachBatch(write_current)
    )
    return _finish([_trigger(writer, processing_time).start()], processing_time)


def latest_import_view(spark: SparkSession, state_dir: str) -> DataFrame:
    """imported, account, organization of the latest finished import seen so far."""
    latest = spark.read.parquet(f"{state_dir}/latest")
    top = latest.where(F.col("best").isNotNull()).orderBy(
        F.col("batch").desc(), F.col("attempt").desc()).limit(1)
    return top.select(
        F.col("best.end_date").alias("imported"),
        arn_account(F.col("best.caller_arn")).alias("account"),
        organization_label(F.col("best.organization")).alias("organization"),
    )

