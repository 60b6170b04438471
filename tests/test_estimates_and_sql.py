"""Estimates against exact answers; SQL functions against the column rules; the sample report layout."""

import pytest
from pyspark.sql import functions as F

from sharescope import jobs
from sharescope.functions import policy_json as pj
from sharescope.functions.sql import register
from sharescope.operators import policies
from sharescope.plans.exposure import Exposure, report_display
from tests.builders import T0, allow, build_snapshot, policy, policy_rows, resources, root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_external_accounts_estimate_within_five_percent(spark, data_root, scale):
    path = f"{data_root}/{scale}"
    ex = Exposure.of(jobs.open_snapshot(spark, path))
    report = ex.exposure_report()
    exact = {
        r.service: (r.findings, r.accounts)
        for r in report.select("service", F.explode_outer(F.filter(
            "external_accounts", lambda a: ~a.isin("*", "", ex.owner))).alias("a"), "position")
        .groupBy("service").agg(F.countDistinct("position").alias("findings"), F.countDistinct("a").alias("accounts"))
        .collect()
    }
    got = {r.service: r for r in jobs.approx_external_accounts_by_service(spark, path).collect()}
    assert set(got) == set(exact)
    for service, (findings, accounts) in exact.items():
        assert got[service].findings == findings
        if accounts == 0:
            assert got[service].accounts_estimate == 0
        else:
            assert abs(got[service].accounts_estimate - accounts) <= 0.05 * accounts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_list_size_quantiles_within_one_percent_of_rank(spark, data_root, scale):
    path = f"{data_root}/{scale}"
    report = jobs.exposure_report(spark, path)
    sizes = {}
    for r in report.select("access", (F.size("inorg_accounts") + F.size("external_accounts")).alias("n")).collect():
        sizes.setdefault(r.access, []).append(r.n)
    for row in jobs.approx_list_size_quantiles(spark, path).collect():
        values = sorted(sizes[row.access])
        count = len(values)
        assert row.findings == count and row.max_accounts == values[-1]
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = q * count
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * count + 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sql_functions_agree_with_column_rules(spark, data_root, scale):
    """Each function gives for every statement and sharing entry what the column rule gives."""
    snap = jobs.open_snapshot(spark, f"{data_root}/{scale}")
    register(spark)
    stmts = policies.statement_rows(policies.policy_rows(snap.resource_attribute), "attr_value", ["resource_id"])
    entries = pj.narrowing_entries_of(F.col("_cond"))
    p, c = pj.principal_accounts(F.col("principals")), pj.condition_accounts(entries)
    both = stmts.select(
        "stmt", p.alias("p"), c.alias("c"), F.when(F.col("effect") == "Allow", pj.combine_grants(p, c)).otherwise(pj.empty_strings()).alias("g"))
    own = F.to_json("stmt")
    called = both.select("p", "c", "g", *(F.call_function(f, own).alias(f) for f in ("principal_accounts", "condition_accounts", "granted_accounts")))
    rows = called.collect()
    assert len(rows) > 100
    for r in rows:
        assert (r.p, sorted(r.c), sorted(r.g, key=str)) == (r.principal_accounts, sorted(r.condition_accounts), sorted(r.granted_accounts, key=str))
    shared = jobs.sql_functions(spark, f"{data_root}/{scale}").where("function = 'sharing_account' and value not like '[%'")
    want = jobs.ec2_acl_grants(spark, f"{data_root}/{scale}").where("source = 'image'").unionByName(
        jobs.rds_acl_grants(spark, f"{data_root}/{scale}").where("source = 'dbsnapshot'")).select("uri", "account_id")
    assert sorted(map(tuple, shared.select("subject", "account_id").collect())) == sorted(map(tuple, want.collect()))


def test_sql_functions_by_hand(spark):
    register(spark)
    texts = spark.sql("""
        SELECT named_account('arn:aws:iam::12:root') a, named_account('*') b, named_account('o-1') c, sharing_account('{"Group": "all", "UserId": "5"}') d,
               sharing_account('{"UserId": "5"}') e, sharing_account('"ALL"') f, sharing_account('{"x": 1}') g, sharing_account(NULL) h
    """).first()
    assert tuple(texts) == ("12", "*", "o-1", "*", "5", "*", "", None)
    statement = """{"Effect": "Allow", "Principal": {"AWS": ["arn:aws:iam::7:root", "123", "*"]}, "Condition": {"StringEquals": {"AWS:SourceAccount": ["123", "9"]}}}"""
    lists = spark.createDataFrame([(statement,)], "s string").selectExpr("principal_accounts(s)", "condition_accounts(s)", "granted_accounts(s)", "granted_accounts(replace(s, 'Allow', 'Deny'))").first()
    assert [sorted(x) for x in lists] == [["*", "123", "7"], ["123", "9"], ["123", "9"], []]


def test_sample_report_layout(spark):
    """A deliberately exposed test account: every finding names one outside account; one names two."""
    outside, second = "111111", "222222"
    kinds = [("ecr", "Repository"), ("efs", "FileSystem"), ("glacier", "Vault"), ("lambda", "Function"),
             ("ses", "Identity"), ("sns", "Topic"), ("sqs", "Queue"), ("s3", "Bucket"), ("s3", "Bucket"),
             ("iam", "Role"), ("iam", "Role"), ("iam", "Role")]
    res = resources(*[(i, f"arn:aws:{svc}:us-east-1:100:r{i:02d}" if svc != "s3" else f"arn:aws:s3:::b{i:02d}",
                       svc, typ) for i, (svc, typ) in enumerate(kinds)])
    attrs = policy_rows(*[(i, policy(allow({"AWS": [root(outside)] + ([root(second)] if i == 6 else [])})))
                          for i in range(len(kinds))])
    snap = build_snapshot(
        spark, resource=res, resource_attribute=attrs,
        aws_ec2_image=[("arn:aws:ec2:us-east-1:100:image/ami-1", f'[{{"UserId": "{outside}"}}]', "ami-1", T0, "n")],
        aws_ec2_snapshot=[(f"arn:aws:ec2:us-east-1:100:snapshot/snap-{i}", f'[{{"UserId": "{outside}"}}]',
                           f"snap-{i}", T0, 8) for i in (1, 2)],
        aws_rds_dbsnapshot=[("arn:aws:rds:us-east-1:100:snapshot:db-1", f'["{outside}"]', "db-1", T0, 5)],
    )
    shown = report_display(Exposure.of(snap).exposure_report()).orderBy("row_no").collect()
    assert len(shown) == 16
    assert [r.row_no for r in shown] == list(range(1, 17))
    assert [r.arn for r in shown] == sorted(r.arn for r in shown)
    assert {r.access for r in shown} == {"External Accounts"}
    assert {r.inorg_label for r in shown} == {"<NONE>"}
    labels = [r.external_label for r in shown]
    assert labels.count(f"{outside}, {second} (2)") == 1 and labels.count(f"{outside} (1)") == 15


def test_sql_functions_parse_a_statement_once_for_each_part(spark, capsys):
    register(spark)
    rows = spark.createDataFrame([('{"Effect":"Allow","Principal":"*"}',)], "statement string")
    granted = rows.selectExpr("granted_accounts(statement) AS accounts")
    assert granted.first().accounts == ["*"]
    capsys.readouterr()
    granted.explain()
    # Its effect, its principals and its conditions.
    assert capsys.readouterr().out.count("parseJson") == 3
