"""Import runs: which finished import the report describes, and so who the owner is."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharescope.functions.identifiers import arn_account
from sharescope.functions.labels import organization_label
from sharescope.functions.policy_json import parse
from sharescope.operators.scope import AUDIT_SCOPE, scope_filter


class NoFinishedImport(RuntimeError):
    """No import run has finished, so there is nothing to report on."""


def caller_arn(configuration: Column) -> Column:
    """``configuration.principal.provider_uri`` as text; NULL when absent or not JSON."""
    return F.try_variant_get(parse(configuration), "$.principal.provider_uri", "string")


def import_accounts(import_job: DataFrame, provider_account: DataFrame) -> DataFrame:
    """Finished import runs with their organisation and the account that ran them.

    Columns: job_id, end_date, organization, caller_arn, account. Runs with no
    end date or an unknown provider account are dropped.
    """
    providers = provider_account.select(F.col("id").alias("_pid"), F.col("name").alias("organization"))
    jobs = import_job.where(F.col("end_date").isNotNull())
    arn = caller_arn(F.col("configuration"))
    return (
        jobs.join(providers, jobs.provider_account_id == providers._pid, "inner")
        .select(
            F.col("id").alias("job_id"),
            "end_date",
            "organization",
            arn.alias("caller_arn"),
        )
        .withColumn("account", arn_account(F.col("caller_arn")))
    )


def latest_import(import_job: DataFrame, provider_account: DataFrame) -> DataFrame:
    """The latest finished import as a one-row frame (empty when none finished).

    Ties on ``end_date`` go to the lower organisation name, then the lower caller
    ARN with NULLs last.
    """
    return (
        import_accounts(import_job, provider_account)
        .orderBy(
            F.col("end_date").desc(),
            F.col("organization").asc_nulls_last(),
            F.col("caller_arn").asc_nulls_last(),
        )
        .limit(1)
    )


@dataclass(frozen=True)
class ReportHeader:
    """The owner and organisation the report is judged against."""

    account: str
    organization: str | None
    caller_arn: str
    imported_micros: int

    def row(self, spark: SparkSession, generated_at: Column | None = None) -> DataFrame:
        """The header as shown: imported, generated (by default now), account, organization."""
        generated = generated_at if generated_at is not None else F.current_timestamp()
        return spark.range(1).select(
            F.timestamp_micros(F.lit(self.imported_micros)).alias("imported"),
            generated.cast("timestamp").alias("generated"),
            F.lit(self.account).alias("account"),
            organization_label(F.lit(self.organization)).alias("organization"),
        )


def report_header(import_job: DataFrame, provider_account: DataFrame) -> ReportHeader:
    """Resolve the latest finished import; an error when there is none or it has no caller."""
    rows = latest_import(import_job, provider_account).select(
        "caller_arn", "account", "organization", F.unix_micros("end_date").alias("imported")).collect()
    if not rows:
        raise NoFinishedImport("no finished import run joins a provider account")
    row = rows[0]
    if row.caller_arn is None:
        raise NoFinishedImport("the latest finished import has no caller ARN")
    return ReportHeader(account=row.account, organization=row.organization, caller_arn=row.caller_arn, imported_micros=row.imported)


def report_metadata(
    import_job: DataFrame,
    provider_account: DataFrame,
    generated_at: Column | None = None,
) -> DataFrame:
    """The report header row: imported, generated, account, organization.

    ``generated_at`` is the report time (default: the current timestamp). The
    organisation is shown as ``<NONE>`` for placeholder organisations. Raises
    :class:`NoFinishedImport` when no import has finished.
    """
    return report_header(import_job, provider_account).row(import_job.sparkSession, generated_at)


def latest_import_per_provider(import_job: DataFrame, provider_account: DataFrame) -> DataFrame:
    """Per provider account with runs: its latest finished run and how many never finished."""
    arn = caller_arn(F.col("configuration"))
    finished = F.col("end_date").isNotNull()
    # Smallest struct = latest end date, then lower caller ARN, NULL ARNs last.
    best = F.min(F.when(finished, F.struct(
        (-F.unix_micros(F.col("end_date"))).alias("k"),
        F.col("_arn").isNull().alias("arn_null"),
        F.col("_arn").alias("arn"),
    )))
    per = (
        import_job.withColumn("_arn", arn)
        .groupBy("provider_account_id")
        .agg(
            F.max("end_date").alias("imported"),
            best.alias("_best"),
            F.count(F.lit(1)).alias("jobs"),
            F.count(F.when(~finished, F.lit(1))).alias("unfinished"),
        )
    )
    providers = provider_account.select(F.col("id").alias("_pid"), F.col("name").alias("organization"))
    return per.join(providers, per.provider_account_id == providers._pid, "inner").select(
        "provider_account_id",
        "organization",
        "imported",
        F.col("_best.arn").alias("caller_arn"),
        arn_account(F.col("_best.arn")).alias("account"),
        "jobs",
        "unfinished",
    )


def import_coverage(import_job: DataFrame, provider_account: DataFrame, resource: DataFrame) -> DataFrame:
    """Per provider account and audited service, when an import last covered it.

    Every provider account has a row for every audited service, also when nothing
    was imported, so that missing data does not pass for missing exposure.
    ``stale`` marks services that the account's latest finished import left out.
    """
    done = import_job.where(F.col("end_date").isNotNull())
    listed = F.try_variant_get(parse(F.col("configuration")), "$.services", "variant")
    services = F.when(F.schema_of_variant(listed) == "STRING", F.try_variant_get(listed, "$", "string"))
    entries = done.select("provider_account_id", "end_date", F.explode(F.split(services, ";")).alias("entry"))
    covered = entries.groupBy("provider_account_id", F.substring_index("entry", "=", 1).alias("service")).agg(F.max("end_date").alias("last_imported"))
    latest = done.groupBy("provider_account_id").agg(F.max("end_date").alias("latest"))
    held = scope_filter(resource).groupBy("provider_account_id", "service").agg(F.count("*").alias("resources"))
    audited = F.explode(F.array(*map(F.lit, AUDIT_SCOPE))).alias("service")
    rows = provider_account.select(F.col("id").alias("provider_account_id"), audited)
    rows = rows.join(covered, ["provider_account_id", "service"], "left").join(latest, "provider_account_id", "left")
    return rows.join(held, ["provider_account_id", "service"], "left").select(
        "provider_account_id",
        "service",
        "last_imported",
        (F.col("last_imported").isNull() | F.coalesce(F.col("last_imported") < F.col("latest"), F.lit(False))).alias("stale"),
        F.coalesce("resources", F.lit(0)).cast("long").alias("resources"),
    )
