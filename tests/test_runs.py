"""The full run, its outputs, reruns, and loading snapshots from exported files."""

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sharescope import jobs
from sharescope.sources import snapshot
from sharescope.sources.snapshot import load_snapshot
from sharescope.schemas import TABLE_NAMES


def test_scope_filter_limits_policy_findings_only(spark, sf001):
    full = jobs.checkup_full_run(spark, sf001)
    assert full.where("source = 0 and service = 'dynamodb'").count() == 0
    assert full.where("source > 0").count() == jobs.acl_exposure(spark, sf001).count()


def test_load_json_lines_with_missing_extra_and_bad_values(spark, sf001, scratch):
    for name in TABLE_NAMES:
        df = spark.read.parquet(f"{sf001}/{name}.parquet")
        if name == "resource":
            # Made up for the test: one column dropped, one added, ids turned to text with one bad value.
            df = (df.drop("region").withColumn("extra", F.lit("x"))
                  .withColumn("id", F.when(F.col("id") == 1, F.lit("not-a-number")).otherwise(F.col("id").cast("string"))))
        df.write.json(f"{scratch}/{name}")
    snapshot, summary = load_snapshot(spark, scratch, fmt="json")
    rows = {r.table_name: r for r in summary.collect()}
    assert rows["resource"].missing_columns == ["region"]
    assert rows["resource"].bad_values == 1
    assert rows["resource"].rows == spark.read.parquet(f"{sf001}/resource.parquet").count()
    assert rows["import_job"].bad_values == 0 and rows["import_job"].missing_columns == []
    assert snapshot.resource.schema["id"].dataType.typeName() == "long"
    attrs = snapshot.resource_attribute.where("attr_value is not null").select("attr_value").first()[0]
    json.loads(attrs)


@pytest.fixture()
def single_files(spark, scratch):
    """A snapshot with one finding, where every table is a single file and not a folder."""
    from tests.builders import allow, build_snapshot, policy, policy_rows, resources, root

    snap = build_snapshot(
        spark,
        resource=resources((1, "arn:aws:sqs:us-east-1:100:one", "sqs", "Queue")),
        resource_attribute=policy_rows((1, policy(allow({"AWS": root("900")})))),
    )
    os.mkdir(f"{scratch}/single")
    for name in TABLE_NAMES:
        pq.write_table(snap.table(name).toArrow(), f"{scratch}/single/{name}.parquet")
    return f"{scratch}/single"


def test_tables_in_single_files_are_loaded(spark, single_files):
    rows = {r.table_name: r for r in jobs.snapshot_load(spark, single_files).collect()}
    assert set(rows) == set(TABLE_NAMES)
    assert (rows["resource"].rows, rows["resource"].missing_columns, rows["resource"].bad_values) == (1, [], 0)


def test_full_run_over_single_files(spark, single_files):
    assert [(r.arn, r.external_accounts) for r in jobs.checkup_full_run(spark, single_files).collect()] == [("arn:aws:sqs:us-east-1:100:one", ["900"])]


def test_rerun_over_single_files(spark, single_files):
    assert [(r.arn, r.external_accounts) for r in jobs.report_rerun(spark, single_files).collect()] == [("arn:aws:sqs:us-east-1:100:one", ["900"])]


def test_csv_over_single_files(spark, single_files):
    assert [(r.ARN, r["External Accounts"]) for r in jobs.report_csv(spark, single_files).collect()] == [("arn:aws:sqs:us-east-1:100:one", "900")]


def test_load_fails_on_missing_table(spark, scratch):
    spark.range(1).write.parquet(f"{scratch}/resource.parquet")
    with pytest.raises(FileNotFoundError):
        load_snapshot(spark, scratch)


def test_snapshot_from_other_sources(spark, sf001):
    from sharescope.plans.exposure import Exposure
    from sharescope.sources.snapshot import snapshot_from_frames

    frames = {name: spark.read.parquet(f"{sf001}/{name}.parquet") for name in TABLE_NAMES}
    # Made up for the test: a source that returns ids as text and an extra column.
    frames["resource"] = frames["resource"].withColumn("id", F.col("id").cast("string")).withColumn("x", F.lit(1))
    snap = snapshot_from_frames(spark, frames)
    assert snap.resource.columns == ["id", "uri", "service", "provider_type", "region", "provider_account_id"]
    got = Exposure.of(snap).policy_exposure().count()
    assert got == jobs.policy_exposure(spark, sf001).count()
    with pytest.raises(ValueError):
        snapshot_from_frames(spark, {"resource": frames["resource"]})


def test_curated_copy_prunes_attribute_partitions(spark, sf001, scratch):
    import contextlib
    import io

    snapshot, _ = load_snapshot(spark, sf001, curated_path=f"{scratch}/curated", register=False)
    df = jobs.policy_exposure(spark, f"{scratch}/curated")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    assert "PartitionFilters: [isnotnull(attr_name" in out.getvalue()
    assert df.count() == jobs.policy_exposure(spark, sf001).count()
    assert snapshot.resource_attribute.count() == spark.read.parquet(f"{sf001}/resource_attribute.parquet").count()


def test_json_lines_with_nested_policy_objects(spark, sf001, scratch):
    from sharescope.plans.exposure import Exposure

    for name in TABLE_NAMES:
        df = spark.read.parquet(f"{sf001}/{name}.parquet")
        if name == "resource_attribute":
            # Policies exported as nested JSON objects rather than as strings.
            df = df.withColumn("attr_value", F.when(
                F.try_parse_json("attr_value").isNotNull(), F.parse_json("attr_value")
            ).otherwise(F.lit(None).cast("variant")))
        df.write.json(f"{scratch}/{name}")
    snapshot, _ = load_snapshot(spark, scratch, fmt="json")
    got = Exposure.of(snapshot).policy_exposure().select("resource_id", "inorg_accounts", "external_accounts")
    want = jobs.policy_exposure(spark, sf001).select("resource_id", "inorg_accounts", "external_accounts")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_metadata_labels_in_a_zone(spark, sf001):
    meta = jobs.report_metadata(spark, sf001).first()
    labels = jobs.metadata_labels(spark, sf001, zone="America/Los_Angeles").first()
    assert (labels.account, labels.organization) == (meta.account, meta.organization)
    assert labels.imported_text[-3:] in ("PDT", "PST")
    assert labels.imported_text[:3] in ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def test_parquet_files_that_differ_in_columns_and_types_keep_their_values(spark, sf001, scratch):
    for name in TABLE_NAMES:
        df = spark.read.parquet(f"{sf001}/{name}.parquet")
        if name != "resource":
            df.write.parquet(f"{scratch}/{name}.parquet")
            continue
        odd = F.col("id") % 2 == 1
        df.where(~odd).drop("uri").write.parquet(f"{scratch}/{name}.parquet")
        # Made up for the test: ids as text, one of which is no number.
        text = F.when(F.col("id") == 1, F.lit("x")).otherwise(F.col("id").cast("string"))
        df.where(odd).withColumn("id", text).write.mode("append").parquet(f"{scratch}/{name}.parquet")
    loaded_tables, summary = load_snapshot(spark, scratch)
    loaded = {r.table_name: r for r in summary.collect()}["resource"]
    before = spark.read.parquet(f"{sf001}/resource.parquet")
    assert (loaded.rows, loaded.missing_columns) == (before.count(), [])
    assert loaded.bad_values == before.where("id = 1").count()
    assert loaded_tables.resource.where("uri is not null").count() == before.where("id % 2 = 1").count()

def test_files_whose_type_changed_midway_are_grouped_in_few_passes(spark, scratch, monkeypatch):
    for i in range(32):
        # Made up for the test: from the eleventh file on, ids are text; the last file has one more column.
        columns = ["id", "more"][: 1 + (i == 31)]
        kind = "long" if i < 10 else "string"
        rows = spark.range(1).select(*(F.lit(i).cast(kind).alias(c) for c in columns))
        rows.coalesce(1).write.parquet(f"{scratch}/table.parquet/day={i:02}")
    files = sorted(spark.read.parquet(f"{scratch}/table.parquet/*").inputFiles())
    passes, merged = [], snapshot._merged
    monkeypatch.setattr(snapshot, "_merged", lambda *a: passes.append(a) or merged(*a))
    forms = snapshot._forms(spark, f"{scratch}/table.parquet", files)
    assert [(form["id"].dataType.simpleString(), "more" in form.names, agreeing) for form, agreeing in forms] == [
        ("bigint", False, files[:10]), ("string", True, files[10:])]
    assert len(passes) <= 11
