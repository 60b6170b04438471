"""Role graphs, access history, misspelt accounts, denied access and policy templates, against hand-worked rows or brute force.

Accounts and policies here are made up for the tests.
"""

import itertools
import json
import random
import re

import pytest

from sharescope.operators.denies import blocked_accounts, covers, deny_effect
from sharescope.operators.policies import unreported_principals
from sharescope.plans import access, roles
from sharescope.plans.exposure import Exposure
from tests.builders import allow, build_snapshot, policy, policy_rows, resources, root

EDGE = "source int, arn string, account_id string, class string"


def _attributes(spark, *pairs):
    return build_snapshot(spark, resource_attribute=policy_rows(*pairs)).resource_attribute


def _role_graph(seed):
    """Random links between ten accounts, three of which are outside; some of these hold roles too."""
    rng = random.Random(seed)
    accounts = [f"a{i}" for i in range(10)]
    kind = {a: "external" if a in ("a0", "a1", "a2") else "inorg" for a in accounts}
    links = set()
    for n in range(rng.randint(6, 16)):
        holder = rng.choice(accounts)
        arn = f"arn:aws:iam::{holder}:role/r{n}"
        links |= {(a, holder, kind[a], arn) for a in rng.sample(accounts, rng.randint(1, 2)) if a != holder}
    return links


def _outsiders(links, holder):
    """Outside accounts from which links lead to ``holder``."""
    found, todo = set(), [holder]
    while todo:
        at = todo.pop()
        new = {a for a, b, *_ in links if b == at} - found
        found |= new
        todo += new
    return {a for a, _, kind, _ in links if kind == "external" and a in found and a != holder}


def test_indirect_exposure(spark):
    edges = [(0, "open", "1", "inorg"), (0, "open", "9", "external"), (0, "shut", "1", "inorg"), (0, "shut", "2", "owner"), (1, "shut", "3", "inorg"), (0, "far", "2", "owner")]
    chains = spark.createDataFrame([("9", "1", 2), ("8", "1", 3), ("9", "2", 4)], "account_id string, holder string, hops int")
    found = roles.indirect_exposure(spark.createDataFrame(edges, EDGE), chains)
    assert sorted(map(tuple, found.collect())) == [(0, "far", ["2"], 4), (0, "shut", ["1", "2"], 2)]


def test_access_history(spark, scratch):
    at = lambda rows: spark.createDataFrame([(0, *r) for r in rows], EDGE)
    days = [f"2026-0{m}-01T00:00:00Z" for m in range(1, 5)]
    states = [[("a", "1", "external"), ("b", "*", "public")], [("a", "1", "inorg"), ("b", "*", "public")], [("a", "1", "inorg")], [("b", "*", "public"), ("b", "*", "public")]]
    for day, rows in zip(days, states, strict=True):
        access.add_snapshot(spark, scratch, at(rows), day)
        access.add_snapshot(spark, scratch, at([("other", "5", "external")]), days[0])
    found = access.read_history(spark, scratch)
    month = lambda t: t and t.month
    assert sorted((r.arn, r["class"], r.since.month, month(r.until) or 0) for r in found.collect()) == [
        ("a", "external", 1, 2), ("a", "inorg", 2, 4), ("b", "public", 1, 3), ("b", "public", 4, 0)]
    with pytest.raises(ValueError, match="later snapshot"):
        access.add_snapshot(spark, scratch, at([]), "2026-02-15T00:00:00Z")


def test_misspelt_accounts(spark):
    own = ["1234", "é12", "1"]
    outside = ["1243", "134", "12345", "1334", "1234 ", "4321", "é21", "é1", "1", "", "12", "2134", "3412"]
    edges = [(0, f"arn{i % 2}", a, "external") for a in outside for i in range(3)] + [(0, "x", "1235", "inorg")]
    found = access.misspelt_accounts(spark.createDataFrame(edges, EDGE), spark.createDataFrame([(a,) for a in own * 2], "own_account string"))

    def slips(text):
        letters, n = {c for a in own + outside for c in a}, len(text)
        yield from (text[:i] + text[i + 1 :] for i in range(n))
        yield from (text[:i] + text[i + 1 : i + 2] + text[i] + text[i + 2 :] for i in range(n - 1))
        yield from (text[:i] + c + text[i + k :] for i in range(n + 1) for c in letters for k in (0, 1))

    want = {(a, b, 2) for a in outside for b in own if a != b and b in set(slips(a))}
    assert {tuple(r) for r in found.collect()} == want and len(want) > 6


def test_patterns_that_cover_others():
    texts = ["".join(t) for n in range(5) for t in itertools.product("abc", repeat=n)]
    matches = lambda p: {t for t in texts if re.fullmatch(p.replace("*", ".*").replace("?", "."), t)}
    patterns = ["".join(p) for n in range(4) for p in itertools.product("ab*?", repeat=n)]
    found = {p: matches(p) for p in patterns}
    # Texts of up to four letters, one of which no pattern names, tell all these patterns apart.
    for wide, narrow in itertools.product(patterns, patterns):
        assert covers(wide, narrow) == (found[narrow] <= found[wide]), (wide, narrow)


def test_deny_effect(spark):
    deny = lambda who, action="s3:*", **more: allow(who, effect="Deny", **{"Action": action, **more})
    accounts = {"AWS": [root("900"), root("200")]}
    snap = build_snapshot(
        spark,
        resource=resources(*((i, f"arn:aws:s3:::b{i}", "s3", "Bucket") for i in range(1, 9))),
        resource_attribute=policy_rows(
            (1, policy(allow(accounts), deny({"AWS": root("900")}))),
            (2, policy(allow("*"), deny({"AWS": root("900")}))),
            (3, policy(allow(accounts), deny("*", condition={"Bool": {"x": "true"}}), deny("*", NotAction="x"))),
            (4, policy(allow(accounts), deny("*", "S3:GETOBJECT"))),
            (5, policy(allow(accounts, Action=["s3:GetObject", "s3:Put"]), deny("*", "s3:Get*"), deny({"AWS": root("200")}, "s3:P?t"))),
            (6, policy(allow(accounts), allow({"AWS": root("900")}, Action="sqs:Send"))),
            (6, policy(deny({"AWS": root("900")}))),
            (7, policy(allow(accounts, Resource=["x/*", "y"]), deny("*", Resource="x/*"), deny("*", Resource=["?"]))),
            (8, policy(allow({"AWS": root("100")}), allow(accounts), deny(accounts))),
        ),
    )
    ex = Exposure.of(snap)
    found = {r.resource_id: (r.access, r.access_after, r.blocked_accounts) for r in deny_effect(snap.resource_attribute, ex.policy_grant_sets(), snap.resource, ex.owner).collect()}
    external, inorg = "External Accounts", "In-Org Accounts"
    assert found == {
        1: (external, inorg, ["900"]), 2: ("Public", "Public", []), 3: (external, external, []), 4: (external, None, ["200", "900"]),
        5: (external, external, ["200"]), 6: (external, external, []), 7: (external, None, ["200", "900"]), 8: (external, "Private", ["200", "900"]),
    }
    assert blocked_accounts(snap.resource_attribute).where("resource_id = 2").isEmpty()


def test_unreported_principals(spark):
    service = {"Service": ["ec2", "ec2", 5], "AWS": root("1"), "Federated": "idp ", "service": "no"}
    attributes = _attributes(
        spark,
        (1, policy(allow(service, condition={"Bool": {"x": "true"}}), allow({"Service": "ec2"}, condition={}))),
        (1, policy(allow(service, condition={"Bool": {"x": "true"}}), allow({"Service": "ec2"}, condition={}))),
        (2, json.dumps({"Statement": {"Effect": "Allow", "NotPrincipal": {"AWS": "1"}}})), (2, policy(allow({"Service": "x"}, effect="Deny"))),
        (3, policy(allow({"CanonicalUser": "c"}))),
    )
    named = spark.createDataFrame([(1, "one"), (2, "two")], "id long, uri string")
    assert sorted(map(tuple, unreported_principals(attributes, named).collect())) == [
        (1, "Federated", "idp ", "one", 1, False), (1, "Service", "ec2", "one", 2, True), (2, "NotPrincipal", "*", "two", 1, True)]
