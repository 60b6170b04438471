"""Quality counts on hand-built tables, and caller-set limits."""

import datetime as dt
import warnings

import pytest

from sharescope import jobs
from sharescope.sources.quality import QualityError, enforce_limits, inventory_orphans, snapshot_quality
from tests.builders import T0, build_snapshot, policy_rows, resources


@pytest.fixture(scope="module")
def snap(spark):
    rows = policy_rows((1, '{"a": 1}'), (1, '{"a": 1}'), (2, "{bad"), (3, None), (4, '{"k": 1, "k": 2}'))
    return build_snapshot(
        spark,
        resource=resources((1, "arn:aws:ec2:us-east-1:100:image/ami-1", "ec2", "Image"),
                           (2, "arn:aws:ec2:us-east-1:100:snapshot/snap-1", "ec2", "Snapshot")),
        resource_attribute=rows,
        aws_ec2_image=[("arn:aws:ec2:us-east-1:100:image/ami-1", "[]", "ami-1", T0, "n"),
                       ("arn:aws:ec2:us-east-1:100:image/ami-9", None, "ami-9", dt.datetime(2026, 5, 1), "n")],
    )


def test_quality_counts(snap):
    got = {(r.table_name, r.check): r["count"] for r in snapshot_quality(snap).collect()}
    assert got[("resource_attribute", "rows")] == 5
    assert got[("resource_attribute", "repeated_rows")] == 1
    assert got[("resource_attribute", "repeated_keys")] == 1
    assert got[("resource_attribute", "null_json")] == 1
    assert got[("resource_attribute", "bad_json")] == 2
    assert got[("aws_ec2_image", "null_json")] == 1
    assert ("resource", "null_json") not in got


def test_rows_that_differ_by_microseconds_are_not_repeated(spark):
    items = [("arn:aws:ec2:us-east-1:100:image/ami-1", "[]", "ami-1", T0 + dt.timedelta(microseconds=m), "n") for m in (0, 0, 800)]
    got = {(r.table_name, r.check): r["count"] for r in snapshot_quality(build_snapshot(spark, aws_ec2_image=items)).collect()}
    assert got["aws_ec2_image", "repeated_rows"] == 1


def test_orphans(snap):
    got = {r.check: r.rows for r in inventory_orphans(snap).collect()}
    assert got == {"attribute_without_resource": 2, "item_without_resource": 1, "resource_without_item": 1}


def test_limits_fail_or_warn(snap):
    quality = snapshot_quality(snap)
    enforce_limits(quality, {("resource_attribute", "bad_json"): 2})
    with pytest.raises(QualityError):
        enforce_limits(quality, {("resource_attribute", "bad_json"): 1})
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        enforce_limits(quality, {("resource_attribute", "repeated_rows"): 0}, action="warn")
    assert any("repeated_rows" in str(w.message) for w in caught)


def test_job_takes_limits(spark, sf001):
    with pytest.raises(QualityError, match="resource.rows"):
        jobs.snapshot_quality(spark, sf001, {("resource", "rows"): 0})
