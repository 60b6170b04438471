"""The report header, ordering, numbering and display labels."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from sharescope.functions.labels import list_label, rfc1123
from sharescope.operators.imports import NoFinishedImport, report_header, report_metadata
from sharescope.plans.exposure import Exposure, report_display
from tests.builders import T0, allow, build_snapshot, policy, policy_rows, resources, root


def _job(i, provider, end, arn):
    conf = None if arn is None else json.dumps({"principal": {"provider_uri": arn, "provider": "aws"}})
    return (i, provider, T0, end, conf)


PROVIDERS = [(1, "o-b", "aws", T0), (2, "o-a", "aws", T0), (3, "OrgDummy:100", "aws", T0)]


def test_latest_finished_import_wins(spark):
    jobs = [
        _job(1, 1, T0 + dt.timedelta(days=1), "arn:aws:iam::111:user/a"),
        _job(2, 1, None, "arn:aws:iam::222:user/b"),
        _job(3, 9, T0 + dt.timedelta(days=9), "arn:aws:iam::333:user/c"),
    ]
    snap = build_snapshot(spark, provider_account=PROVIDERS, import_job=jobs)
    assert report_header(snap.import_job, snap.provider_account).account == "111"


def test_ties_go_to_lower_organisation_then_arn(spark):
    end = T0 + dt.timedelta(days=2)
    jobs = [
        _job(1, 1, end, "arn:aws:iam::111:user/a"),
        _job(2, 2, end, "arn:aws:iam::333:user/z"),
        _job(3, 2, end, "arn:aws:iam::222:user/y"),
    ]
    snap = build_snapshot(spark, provider_account=PROVIDERS, import_job=jobs)
    header = report_header(snap.import_job, snap.provider_account)
    assert (header.account, header.organization) == ("222", "o-a")


def test_no_finished_import_is_an_error(spark):
    snap = build_snapshot(spark, provider_account=PROVIDERS, import_job=[_job(1, 1, None, "arn:aws:iam::1:user/a")])
    with pytest.raises(NoFinishedImport):
        report_header(snap.import_job, snap.provider_account)


def test_missing_caller_is_an_error(spark):
    snap = build_snapshot(spark, provider_account=PROVIDERS, import_job=[_job(1, 1, T0, None)])
    with pytest.raises(NoFinishedImport):
        report_header(snap.import_job, snap.provider_account)


def test_placeholder_organisation_label(spark):
    snap = build_snapshot(spark, provider_account=PROVIDERS,
                          import_job=[_job(1, 3, T0, "arn:aws:iam::100:user/a")])
    row = report_metadata(snap.import_job, snap.provider_account, F.lit(T0)).collect()[0]
    assert (row.account, row.organization, row.imported) == ("100", "<NONE>", T0)


@pytest.mark.parametrize("n,label", [
    (0, "<NONE>"),
    (2, "a, b (2)"),
    (8, "a, b, c, d, e, f, g, h (8)"),
    (10, "a, b, c, d, e, f, g, h...(+2)"),
])
def test_list_labels(spark, n, label):
    letters = [chr(ord("a") + i) for i in range(n)]
    df = spark.createDataFrame([(letters,)], "l array<string>")
    assert df.select(list_label(F.col("l"))).first()[0] == label


def test_rfc1123_in_a_chosen_zone(spark):
    summer, winter = 1_785_740_709_000_000, 1_768_460_709_000_000  # 2026-08-03 and 2026-01-15, 07:05:09 UTC
    names = {zone: [rfc1123(spark, t, zone).rpartition(" ")[2] for t in (summer, winter)]
             for zone in ("Europe/Lisbon", "Asia/Dubai", "America/Los_Angeles")}
    assert names == {"Europe/Lisbon": ["WEST", "WET"], "Asia/Dubai": ["GST", "GST"], "America/Los_Angeles": ["PDT", "PST"]}
    assert rfc1123(spark, summer) == "Mon, 03 Aug 2026 07:05:09 UTC"
    assert rfc1123(spark, None) is None



def test_report_order_numbering_and_display(spark):
    snap = build_snapshot(
        spark,
        resource=resources(
            (1, "arn:aws:sqs:us-east-1:100:b", "sqs", "Queue"),
            (2, "arn:aws:sqs:us-east-1:100:a", "sqs", "Queue"),
            (3, "arn:aws:sqs:us-east-1:100:c", "sqs", "Queue"),
            (4, "arn:aws:sqs:us-east-1:100:d", "sqs", "Queue"),
        ),
        resource_attribute=policy_rows(
            (1, policy(allow({"AWS": [root("900")]}))),
            (2, policy(allow({"AWS": [root("900")]}))),
            (3, policy(allow("*"))),
            (4, policy(allow({"AWS": [root("200")]}))),
        ),
        aws_rds_dbsnapshot=[("arn:aws:sqs:us-east-1:100:a", '["900"]', "s", T0, 1)],
    )
    report = Exposure.of(snap).exposure_report()
    rows = report.orderBy("position").collect()
    assert [(r.position, r.arn[-1], r.access_rank, r.source) for r in rows] == [
        (1, "c", 0, 0), (2, "a", 1, 0), (3, "a", 1, 3), (4, "b", 1, 0), (5, "d", 2, 0)]
    shown = report_display(report).orderBy("row_no").collect()
    assert [r.color for r in shown] == ["red", "orange", "orange", "orange", "yellow"]
    assert shown[0].public_label == "yes" and shown[1].external_label == "900 (1)"
