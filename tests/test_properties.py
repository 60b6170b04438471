"""Properties of the policy findings over generated policies.

Each property draws a batch of random policies (one resource each) and checks
them in one Spark job. Accounts and ARNs are made up for the tests.
"""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sharescope.functions.labels import access_rank
from sharescope.plans.exposure import Exposure
from tests.builders import build_snapshot, policy_rows, resources

ACCOUNTS = ["100", "200", "201", "900", "901"]
principal_entry = st.sampled_from(
    ["*"] + [f"arn:aws:iam::{a}:root" for a in ACCOUNTS] + ACCOUNTS + ["arn:aws:iam::*:root", None])
condition = st.one_of(
    st.none(),
    st.fixed_dictionaries({"StringEquals": st.dictionaries(
        st.sampled_from(["aws:SourceAccount", "AWS:SourceOwner", "kms:CallerAccount", "aws:PrincipalOrgID"]),
        st.one_of(st.sampled_from(ACCOUNTS), st.lists(st.sampled_from(ACCOUNTS + ["*"]), max_size=3)),
        max_size=2)}),
    st.fixed_dictionaries({"ArnEquals": st.dictionaries(
        st.sampled_from(["aws:SourceArn", "aws:PrincipalArn"]),
        st.sampled_from([f"arn:aws:sns:us-east-1:{a}:t" for a in ACCOUNTS]), max_size=1)}),
)
statement = st.builds(
    lambda effect, principals, cond: {
        k: v for k, v in {
            "Effect": effect,
            "Principal": "*" if principals == ["*"] else {"AWS": principals},
            "Condition": cond,
        }.items() if v is not None
    },
    st.sampled_from(["Allow", "Allow", "Deny", "allow"]),
    st.lists(principal_entry, min_size=1, max_size=4),
    condition,
)
policies = st.lists(st.lists(statement, min_size=1, max_size=4), min_size=1, max_size=12)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _findings(spark, statement_lists):
    n = len(statement_lists)
    res = resources(*[(i, f"arn:aws:sqs:us-east-1:100:q{i}", "sqs", "Queue") for i in range(n)])
    texts = [json.dumps({"Statement": s}) for s in statement_lists]
    snap = build_snapshot(spark, resource=res, resource_attribute=policy_rows(*enumerate(texts)))
    df = Exposure.of(snap).policy_exposure()
    df = df.withColumn("rank", access_rank(df.is_public, df.inorg_accounts, df.external_accounts))
    return {r.resource_id: r for r in df.collect()}


def _key(r):
    return (r.is_public, tuple(r.inorg_accounts), tuple(r.external_accounts))


@SETTINGS
@given(policies)
def test_statement_order_does_not_matter(spark, statement_lists):
    forward = _findings(spark, statement_lists)
    backward = _findings(spark, [list(reversed(s)) for s in statement_lists])
    assert {k: _key(v) for k, v in forward.items()} == {k: _key(v) for k, v in backward.items()}


@SETTINGS
@given(policies, statement)
def test_adding_an_allowing_statement_never_reduces_exposure(spark, statement_lists, extra):
    extra = {**extra, "Effect": "Allow"}
    before = _findings(spark, statement_lists)
    after = _findings(spark, [s + [extra] for s in statement_lists])
    for rid, r in before.items():
        a = after[rid]
        assert a.rank <= r.rank
        assert set(r.inorg_accounts) <= set(a.inorg_accounts)
        assert set(r.external_accounts) <= set(a.external_accounts)
        assert a.is_public or not r.is_public


@SETTINGS
@given(policies)
def test_lists_are_disjoint_sorted_and_exclude_owner(spark, statement_lists):
    for r in _findings(spark, statement_lists).values():
        assert not set(r.inorg_accounts) & set(r.external_accounts)
        assert r.inorg_accounts == sorted(r.inorg_accounts) and r.external_accounts == sorted(r.external_accounts)
        assert "100" not in r.inorg_accounts + r.external_accounts
        assert "*" not in r.inorg_accounts + r.external_accounts
