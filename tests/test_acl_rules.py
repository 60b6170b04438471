"""Hand-written sharing-list cases for both list shapes."""

import datetime as dt

import pytest

from sharescope.plans.exposure import Exposure, with_access
from tests.builders import build_snapshot

T = dt.datetime(2026, 4, 1)

EC2_CASES = [
    ('[{"Group": "all"}]', "Public", [], ["*"]),
    ('[{"UserId": "200"}]', "In-Org Accounts", ["200"], []),
    ('[{"UserId": "100"}]', "External Accounts", [], ["100"]),
    ('[{"UserId": "900"}, {"UserId": "900"}]', "External Accounts", [], ["900"]),
    ('[{"Group": "all", "UserId": "200"}]', "Public", [], ["*"]),
    ('[{"Other": "x"}]', "External Accounts", [], [""]),
    ('[{"Group": null, "UserId": "201"}]', "In-Org Accounts", ["201"], []),
    ("[]", None, [], []),
    (None, None, [], []),
    ('[{"UserId": "200"}', None, [], []),
    ('{"UserId": "200"}', None, [], []),
]

RDS_CASES = [
    ('["all"]', "Public", [], ["*"]),
    ('["ALL", "200"]', "Public", ["200"], ["*"]),
    ('["100"]', "External Accounts", [], ["100"]),
    ('["900", "900", "200"]', "External Accounts", ["200"], ["900"]),
    ('["201"]', "In-Org Accounts", ["201"], []),
    ("[]", None, [], []),
    (None, None, [], []),
    ('"all"', None, [], []),
    ('["200"', None, [], []),
]

from sharescope.operators import acls


def _uri(kind: str, i: int) -> str:
    return f"arn:aws:ec2:us-east-1:100:{kind}/x-{i}"


@pytest.fixture(scope="module")
def findings(spark):
    snap = build_snapshot(
        spark,
        aws_ec2_image=[(_uri("image", i), c[0], f"ami-{i}", T, "n") for i, c in enumerate(EC2_CASES)],
        aws_ec2_snapshot=[(_uri("snapshot", i), c[0], f"snap-{i}", T, 8) for i, c in enumerate(EC2_CASES)],
        aws_rds_dbsnapshot=[(_uri("db", i), c[0], f"db-{i}", T, 5) for i, c in enumerate(RDS_CASES)],
        aws_rds_dbclustersnapshot=[(_uri("cl", i), c[0], f"cl-{i}", T, 5) for i, c in enumerate(RDS_CASES)],
    )
    ex = Exposure.of(snap)
    return {(r.provider_type, r.arn): r for r in ex.acl_exposure().collect()}


@pytest.mark.parametrize("ptype,kind", [("Image", "image"), ("Snapshot", "snapshot")])
@pytest.mark.parametrize("i", range(len(EC2_CASES)))
def test_ec2_case(findings, ptype, kind, i):
    _, access, inorg, external = EC2_CASES[i]
    row = findings.get((ptype, _uri(kind, i)))
    if access is None:
        assert row is None
    else:
        assert (row.service, row.access, row.inorg_accounts, row.external_accounts) == ("ec2", access, inorg, external)


@pytest.mark.parametrize("ptype,kind", [("DBSnapshot", "db"), ("DBClusterSnapshot", "cl")])
@pytest.mark.parametrize("i", range(len(RDS_CASES)))
def test_rds_case(findings, ptype, kind, i):
    _, access, inorg, external = RDS_CASES[i]
    row = findings.get((ptype, _uri(kind, i)))
    if access is None:
        assert row is None
    else:
        assert (row.service, row.access, row.inorg_accounts, row.external_accounts) == ("rds", access, inorg, external)


def test_no_sharing_finding_is_private(findings):
    assert all(r.access != "Private" for r in findings.values())


def test_rows_sharing_a_uri_merge(spark):
    uri = "arn:aws:rds:us-east-1:100:snapshot:s"
    snap = build_snapshot(spark, aws_rds_dbsnapshot=[(uri, '["200"]', "a", T, 1), (uri, '["900"]', "b", T, 1)])
    rows = with_access(Exposure.of(snap).acl_exposure_of("dbsnapshot")).collect()
    assert [(r.inorg_accounts, r.external_accounts) for r in rows] == [(["200"], ["900"])]


def test_restore_entries_other_than_text_grant_nothing(spark):
    source = acls.ACL_SOURCES["dbsnapshot"]
    items = spark.createDataFrame([("a", '[null]'), ("b", '[5, {"x": 1}]'), ("c", '["ALL", "42"]')], f"uri string, {source.column} string")
    got = sorted((r.uri, r.account_id) for r in acls.acl_entries(items, source).collect())
    assert got == [("c", "*"), ("c", "42")]
