"""Hand-written policy cases: each resource holds one policy with a known expected access."""

import pytest

from sharescope.plans.exposure import Exposure, with_access
from sharescope.operators import policies
from tests.builders import allow, build_snapshot, policy, policy_rows, resources, root

STAR = "*"

# (policy text, expected access or None when there is no finding, in-org, external)
CASES = [
    (policy(allow({"AWS": "*"})), "Public", [], []),
    (policy(allow({"AWS": [root("100")]})), "Private", [], []),
    (policy(allow({"AWS": [root("200")]})), "In-Org Accounts", ["200"], []),
    (policy(allow({"AWS": [root("900")]}), allow({"AWS": [root("900")]})), "External Accounts", [], ["900"]),
    (policy(allow({"AWS": ["*", root("900")]})), "Public", [], ["900"]),
    (policy(allow({"AWS": [root("200"), root("201"), root("900"), root("901")]})),
     "External Accounts", ["200", "201"], ["900", "901"]),
    (policy(allow({"AWS": "*"}, {"StringEquals": {"AWS:SourceOwner": "100"}})), "Private", [], []),
    (policy(allow({"AWS": "*"}, {"ArnEquals": {"aws:SourceArn": [root("200")]}})), "In-Org Accounts", ["200"], []),
    (policy(allow({"AWS": [root("200"), root("900")]}, {"StringEquals": {"aws:PrincipalAccount": "200"}})),
     "In-Org Accounts", ["200"], []),
    (policy(allow({"AWS": [root("900")]}, {"StringEquals": {"aws:PrincipalAccount": "200"}})), None, [], []),
    (policy(allow({"AWS": "*"}, {"StringEquals": {"aws:PrincipalArn": root("900")},
                                  "ArnEquals": {"aws:PrincipalArn": root("900")}})),
     "External Accounts", [], ["900"]),
    (policy(allow({"AWS": "*"}, {"StringEquals": {"kms:CallerAccount": ["200", "900"]}})),
     "External Accounts", ["200"], ["900"]),
    (policy(allow({"AWS": "*"}, {"StringEquals": {"aws:SourceAccount": []}})), "Public", [], []),
    (policy(allow({"AWS": "*"}, {"ArnEquals": {"aws:SourceArn": "arn:aws:s3:::b"}})), "External Accounts", [], [""]),
    (policy(allow({"AWS": "200"})), "In-Org Accounts", ["200"], []),
    (policy(allow({"AWS": "*"}, {"StringEquals": {"aws:PrincipalOrgID": "o-1"}})), "Public", [], []),
    (policy(allow({"AWS": "*"}, {"ArnLike": {"aws:SourceArn": root("200")}})), "Public", [], []),
    (policy(allow({"AWS": "*"}), allow({"AWS": "*"}, effect="Deny")), "Public", [], []),
    (policy(allow({"AWS": "*"}, effect="Deny")), None, [], []),
    (policy(allow({"Service": "lambda.services.example"})), None, [], []),
    (policy(allow({"AWS": [None]})), "Private", [], []),
    (policy(allow({"AWS": root("900")})), "External Accounts", [], ["900"]),
    (policy(allow("*")), "Public", [], []),
    # An effect spelled in lower case grants nothing.
    (policy(allow({"AWS": "*"}, effect="allow")), None, [], []),
    # A Statement given as one object rather than an array.
    ('{"Statement": {"Effect": "Allow", "Principal": {"AWS": "arn:aws:iam::900:root"}}}',
     "External Accounts", [], ["900"]),
    # Condition keys differ in case but both name accounts; values of both are unioned.
    (policy(allow({"AWS": "*"}, {"StringEquals": {"aws:SourceAccount": "200", "AWS:SourceAccount": "900"}})),
     "External Accounts", ["200"], ["900"]),
    # An ARN whose account field is a wildcard grants everyone.
    (policy(allow({"AWS": "arn:aws:iam::*:root"})), "Public", [], []),
]

# Unreadable documents give no finding.
UNREADABLE = [None, "", "   ", "null", '{"Version": "2012-10-17"}', '{"Statement": [', "[1, 2]",
              '{"Statement": [{"Effect": "Allow", "Principal": {"AWS": "*"}}], "Statement": []}']


@pytest.fixture(scope="module")
def findings(spark):
    n = len(CASES) + len(UNREADABLE)
    res = resources(*[(i, f"arn:aws:sqs:us-east-1:100:q{i}", "sqs", "Queue") for i in range(n)])
    texts = [c[0] for c in CASES] + UNREADABLE
    snap = build_snapshot(spark, resource=res, resource_attribute=policy_rows(*enumerate(texts)))
    ex = Exposure.of(snap)
    rows = with_access(ex.policy_exposure()).collect()
    return {r.resource_id: r for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_policy_case(findings, i):
    _, access, inorg, external = CASES[i]
    row = findings.get(i)
    if access is None:
        assert row is None
        return
    assert row is not None
    assert (row.access, row.inorg_accounts, row.external_accounts) == (access, inorg, external)
    assert row.is_public == (access == "Public")


def test_unreadable_policies_give_no_finding(findings):
    assert not [i for i in findings if i >= len(CASES)]


def test_lists_are_disjoint_and_sorted(findings):
    for r in findings.values():
        assert not set(r.inorg_accounts) & set(r.external_accounts)
        assert r.inorg_accounts == sorted(r.inorg_accounts)
        assert r.external_accounts == sorted(r.external_accounts)


def test_repeated_rows_and_orphans(spark):
    text = policy(allow({"AWS": [root("900")]}))
    snap = build_snapshot(
        spark,
        resource=resources((1, "arn:aws:sqs:us-east-1:100:q", "sqs", "Queue")),
        resource_attribute=policy_rows((1, text), (1, text), (1, text), (2, text))
        + [(1, "Metadata", "Tags", policy(allow("*"))), (1, "Other", "Policy", policy(allow("*")))],
    )
    rows = Exposure.of(snap).policy_exposure().collect()
    assert [(r.resource_id, r.external_accounts, r.is_public) for r in rows] == [(1, ["900"], False)]


def test_empty_organisation_makes_every_other_account_external(spark):
    snap = build_snapshot(
        spark,
        aws_organizations_account=[],
        resource=resources((1, "arn:aws:sqs:us-east-1:100:q", "sqs", "Queue")),
        resource_attribute=policy_rows((1, policy(allow({"AWS": [root("200"), root("100")]})))),
    )
    row = Exposure.of(snap).policy_exposure().collect()[0]
    assert (row.inorg_accounts, row.external_accounts) == ([], ["200"])


def test_policy_findings_by_holder(spark):
    snap = build_snapshot(
        spark,
        resource=resources(
            (1, "arn:aws:sqs:us-east-1:200:q", "sqs", "Queue"),
            (2, "arn:aws:s3:::bucket", "s3", "Bucket"),
        ),
        resource_attribute=policy_rows(
            (1, policy(allow({"AWS": [root("200"), root("100")]}))),
            (2, policy(allow({"AWS": [root("200"), root("100")]}))),
        ),
    )
    rows = {r.resource_id: r for r in Exposure.of(snap).policy_exposure_by_holder().collect()}
    assert rows[1].inorg_accounts == ["100"]
    assert rows[2].inorg_accounts == ["200"]


def test_what_each_statement_alone_grants(spark):
    # Made-up policies: 200 is granted twice, 900 once in each of two texts, 901 and everyone once.
    first = policy(allow({"AWS": [root("200"), root("900")]}, Sid="a"), allow({"AWS": [root("200"), root("901")]}), allow("*", effect="Deny"))
    second = policy(allow({"AWS": root("900")}), allow({"Service": "x"}), allow("*"))
    snap = build_snapshot(spark, resource=resources((1, "arn:aws:s3:::b", "s3", "Bucket")),
                          resource_attribute=policy_rows((1, first), (1, first), (1, second), (2, second)))
    rows = policies.statement_findings(snap.resource_attribute, snap.resource).collect()
    got = {(r.resource_id, tuple(r.accounts), tuple(r.sole_accounts), r.sid) for r in rows}
    assert len(rows) == 5 and got == {
        (1, ("200", "900"), (), "a"), (1, ("200", "901"), ("901",), None),
        (1, ("900",), (), None), (1, (), (), None), (1, ("*",), ("*",), None),
    }
