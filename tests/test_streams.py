"""Streams: findings after all rows arrive, in several batches and across a restart, equal the batch results."""

import os

from sharescope import jobs
from sharescope.operators.acls import ACL_SOURCES
from sharescope.plans.exposure import Exposure
from sharescope.sources.snapshot import open_snapshot
from sharescope.streaming import streams
from tests.builders import allow, build_snapshot, policy, policy_rows, resources, root
from tests.support import spark_rows


def _split_into(spark, src_dir, name, dest, seed):
    df = spark.read.parquet(f"{src_dir}/{name}.parquet")
    first, second = df.randomSplit([0.5, 0.5], seed=seed)
    return first, second, f"{dest}/{name}"


def _batches(state_dir, query):
    offsets = f"{state_dir}/checkpoints/{query}/offsets"
    return len([f for f in os.listdir(offsets) if not f.startswith(".")])


def _same(a, b):
    cols = a.columns
    assert sorted(spark_rows(a, cols), key=repr) == sorted(spark_rows(b, cols), key=repr)


def test_policy_stream_matches_batch_after_restart(spark, sf01, scratch):
    first, second, target = _split_into(spark, sf01, "resource_attribute", f"{scratch}/in", 11)
    first.repartition(3).write.parquet(target)
    state = f"{scratch}/state"
    streams.run_policy_stream(spark, f"{scratch}/in", state, max_files_per_trigger=1)
    second.repartition(3).write.mode("append").parquet(target)
    # Rows already seen arrive again in a later file.
    first.repartition(1).write.mode("append").parquet(target)
    streams.run_policy_stream(spark, f"{scratch}/in", state, max_files_per_trigger=2)
    assert _batches(state, "grants") >= 4
    ex = Exposure.of(open_snapshot(spark, sf01))
    _same(streams.policy_stream_findings(spark, state, ex.snapshot, ex.owner), jobs.policy_exposure(spark, sf01))
    # Every unreadable policy row that arrived is quarantined, repeats included.
    arrived = spark.read.parquet(target)
    want = jobs.policy_normalize(spark, f"{scratch}/in", f"{scratch}/q").where("not ok")
    got = spark.read.parquet(f"{state}/quarantine")
    assert want.count() == got.count() > 0
    assert arrived.count() > 0


def test_acl_stream_matches_batch_after_restart(spark, sf01, scratch):
    seconds = []
    for i, src in enumerate(ACL_SOURCES.values()):
        first, second, target = _split_into(spark, sf01, src.table, f"{scratch}/in", 20 + i)
        first.repartition(2).write.parquet(target)
        seconds.append((second, target))
    state = f"{scratch}/state"
    streams.run_acl_stream(spark, f"{scratch}/in", state, max_files_per_trigger=1)
    for second, target in seconds:
        second.repartition(2).write.mode("append").parquet(target)
    streams.run_acl_stream(spark, f"{scratch}/in", state, max_files_per_trigger=1)
    assert _batches(state, "grants") >= 3
    ex = Exposure.of(open_snapshot(spark, sf01))
    _same(streams.acl_stream_findings(spark, state, ex.members, ex.owner), jobs.acl_exposure(spark, sf01))


def test_import_stream_tracks_latest_import(spark, sf01, scratch):
    first, second, target = _split_into(spark, sf01, "import_job", f"{scratch}/in", 5)
    first.repartition(2).write.parquet(target)
    state = f"{scratch}/state"
    snap = open_snapshot(spark, sf01)
    streams.run_import_stream(spark, f"{scratch}/in", snap.provider_account, state, max_files_per_trigger=1)
    second.repartition(2).write.mode("append").parquet(target)
    streams.run_import_stream(spark, f"{scratch}/in", snap.provider_account, state, max_files_per_trigger=1)
    got = streams.latest_import_view(spark, state).first()
    want = jobs.report_metadata(spark, sf01).first()
    assert (got.imported, got.account, got.organization) == (want.imported, want.account, want.organization)


def test_continuous_acl_stream_picks_up_new_files(spark, sf01, scratch):
    import time

    src = ACL_SOURCES["dbsnapshot"]
    first, second, target = _split_into(spark, sf01, src.table, f"{scratch}/in", 31)
    for other in ACL_SOURCES.values():
        rows = first if other is src else spark.read.parquet(f"{sf01}/{other.table}.parquet")
        rows.repartition(1).write.parquet(f"{scratch}/in/{other.table}")
    state = f"{scratch}/state"
    queries = streams.run_acl_stream(spark, f"{scratch}/in", state, processing_time="1 second")
    try:
        for q in queries:
            q.processAllAvailable()
        second.repartition(1).write.mode("append").parquet(target)
        time.sleep(2)
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    ex = Exposure.of(open_snapshot(spark, sf01))
    _same(streams.acl_stream_findings(spark, state, ex.members, ex.owner), jobs.acl_exposure(spark, sf01))


def test_state_of_changed_policies_grows_with_policies_not_grants(spark, scratch):
    wide, gone = policy(allow({"AWS": [root(str(10**11 + i)) for i in range(50)]})), policy(allow({"AWS": root("900000000000")}))
    events = [(1, wide, 1, True), (1, gone, 1, True), (1, wide, 1, True), (1, gone, 2, False)]
    spark.createDataFrame(events, streams.CHANGES).write.parquet(f"{scratch}/feed")
    queries = streams.run_policy_changes(spark, f"{scratch}/feed", f"{scratch}/state")
    assert sum(o.numRowsTotal for q in queries for o in q.lastProgress.stateOperators) == 2
    snap = build_snapshot(spark, resource=resources((1, "arn:aws:sqs:us-east-1:100:one", "sqs", "Queue")))
    (found,) = streams.policy_change_findings(spark, f"{scratch}/state", snap, "100").collect()
    assert found.external_accounts == [str(10**11 + i) for i in range(50)]


def test_policy_stream_needs_no_state(spark, scratch):
    shared = policy(allow({"AWS": [root("900"), root("901")]}))
    snap = build_snapshot(
        spark, resource=resources((1, "arn:aws:sqs:us-east-1:100:one", "sqs", "Queue")), resource_attribute=policy_rows((1, shared), (1, shared)))
    for _ in range(2):
        snap.resource_attribute.write.mode("append").parquet(f"{scratch}/in/resource_attribute")
        queries = streams.run_policy_stream(spark, f"{scratch}/in", f"{scratch}/state")
        assert [q.lastProgress.stateOperators for q in queries] == [[], []]
    (found,) = streams.policy_stream_findings(spark, f"{scratch}/state", snap, "100").collect()
    assert found.external_accounts == ["900", "901"]
