"""The analyses on one small inventory, against rows worked out by hand."""

import datetime as dt
import json

import pytest

from sharescope import jobs
from sharescope.schemas import TABLE_NAMES
from tests.builders import T0, allow, build_snapshot, policy, policy_rows, resources, root

BUCKET, TOPIC, QUEUE = "arn:aws:s3:eu-west-1:100:bucket", "arn:aws:sns:eu-west-1:200:topic", "arn:aws:sqs:eu-west-1:100:queue"
OPEN, GIVEN, IMAGE = "arn:aws:ec2:eu-west-1:100:snapshot/open", "arn:aws:ec2:eu-west-1:100:snapshot/given", "arn:aws:ec2:eu-west-1:100:image/open"
HOUR = dt.timedelta(hours=1)


def _run(i: int, provider: int, end: dt.datetime | None, caller: str | None) -> tuple:
    return (i, provider, T0, end, caller and json.dumps({"principal": {"provider_uri": f"arn:aws:iam::{caller}"}}))


@pytest.fixture(scope="module")
def found(spark, tmp_path_factory):
    """Each job's rows as a set of tuples, over the inventory written as files."""
    open_bucket = policy(
        allow("*", Sid="Open"),
        allow("*", {"StringEquals": {"aws:SourceVpc": "v"}, "Bool": {"aws:SecureTransport": "true"}}),
        allow({"AWS": "*"}, {"StringEquals": {"aws:SourceAccount": "200"}}),
        allow({"AWS": root("300")}, effect="Deny"),
    )
    snap = build_snapshot(
        spark,
        provider_account=[(1, "o-1", "aws", T0), (2, "o-2", "aws", T0), (3, "o-3", "aws", T0)],
        import_job=[_run(1, 1, T0 + HOUR, "100:user/audit"), _run(2, 1, None, "999:user/late"), _run(3, 2, T0, "555:user/b"),
                    _run(4, 2, T0, "444:user/a"), _run(5, 9, T0 + 5 * HOUR, "1:user/lost"), _run(6, 3, None, None)],
        resource=resources((1, BUCKET, "s3", "Bucket"), (2, TOPIC, "sns", "Topic"), (3, QUEUE, "sqs", "Queue")),
        resource_attribute=policy_rows(
            (1, open_bucket), (1, open_bucket), (2, policy(allow({"AWS": [root("200"), root("999"), root("100")]}))), (2, policy(allow({"AWS": root("999")}))),
            (3, "{bad"), (9, policy(allow({"AWS": root("999")})))),
        aws_ec2_snapshot=[(OPEN, '[{"Group": "all"}]', "open", T0 - dt.timedelta(days=3), 50), (GIVEN, '[{"UserId": "999"}, {"UserId": "201"}]', "given", T0, 20)],
        aws_ec2_image=[(IMAGE, '[{"Group": "all"}]', "ami", T0 + 2 * HOUR, "n")],
    )
    folder = str(tmp_path_factory.mktemp("inventory"))
    for name in TABLE_NAMES:
        snap.table(name).write.parquet(f"{folder}/{name}.parquet")

    def rows(job) -> set[tuple]:
        out = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in job(spark, folder).collect()]
        assert len(set(out)) == len(out)
        return set(out)

    return rows


def test_edges_name_each_account_once_with_its_class(found):
    assert found(jobs.access_edges) == {
        (0, BUCKET, "*", "public"), (0, BUCKET, "200", "inorg"),
        (0, TOPIC, "200", "inorg"), (0, TOPIC, "999", "external"), (0, TOPIC, "100", "owner"),
        (1, OPEN, "*", "public"), (1, GIVEN, "999", "external"), (1, GIVEN, "201", "inorg"), (2, IMAGE, "*", "public"),
    }


def test_trust_counts_resources_by_holder(found):
    assert found(jobs.account_trust_matrix) == {
        ("100", "*", "public", 3), ("100", "200", "inorg", 1), ("100", "999", "external", 1), ("100", "201", "inorg", 1),
        ("200", "200", "inorg", 1), ("200", "999", "external", 1), ("200", "100", "owner", 1),
    }


def test_summary_counts_findings_and_named_accounts(found):
    assert found(jobs.exposure_summary) == {
        ("s3", "Bucket", "Public", 1, 1), ("sns", "Topic", "External Accounts", 1, 2),
        ("ec2", "Snapshot", "Public", 1, 0), ("ec2", "Snapshot", "External Accounts", 1, 2), ("ec2", "Image", "Public", 1, 0),
    }


def test_reach_of_outside_accounts(found):
    assert found(jobs.external_account_reach) == {("999", 2, 1, 1, ("ec2", "sns"))}


def test_statements_that_open_a_resource(found):
    assert found(jobs.public_statements) == {(1, BUCKET, 1, 0, "Open", False), (1, BUCKET, 1, 1, None, False)}


def test_conditions_that_do_not_narrow(found):
    assert found(jobs.ignored_conditions) == {(1, BUCKET, 1, 1, ("Bool", "StringEquals"))}


def test_profile_counts_distinct_documents(found):
    assert found(jobs.policy_statement_profile) == {
        (1, 1, 0, 4, 3, 1, 1, True), (2, 2, 0, 2, 2, 0, 3, True), (3, 1, 1, 0, 0, 0, 0, True), (9, 1, 0, 1, 1, 0, 1, False),
    }


def test_latest_import_of_each_provider(found):
    assert found(jobs.latest_import_per_provider) == {
        (1, "o-1", T0 + HOUR, "arn:aws:iam::100:user/audit", "100", 2, 1),
        (2, "o-2", T0, "arn:aws:iam::444:user/a", "444", 2, 0), (3, "o-3", None, None, None, 1, 1),
    }


def test_age_of_public_items_when_the_import_ended(found):
    # An item made after the import counts as less than no day old.
    assert found(jobs.public_item_age) == {("snapshot", OPEN, T0 - dt.timedelta(days=3), 3), ("image", IMAGE, T0 + 2 * HOUR, -1)}


def test_storage_by_access(found):
    assert found(jobs.exposed_storage) == {("Public", 1, 50, 50), ("External Accounts", 1, 20, 20)}
