"""Policy normalisation: reasons, shapes, idempotence and agreement with the raw reading."""

import json

from pyspark.sql import functions as F

from sharescope.operators import policies
from sharescope.schemas import INVENTORY_SCHEMAS


def _attrs(spark, texts):
    rows = [(i, "Metadata", "Policy", t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, INVENTORY_SCHEMAS["resource_attribute"])


def test_reasons(spark):
    texts = [None, "", "  \n", "null", "{bad", '{"a": 1, "a": 2}', "[1]", '{"Version": "1"}',
             '{"Statement": "x"}', '{"Statement": []}', '{"Statement": {"Effect": "Allow"}}']
    got = [(r.reason, r.statements) for r in policies.normalize_policies(_attrs(spark, texts)).orderBy("resource_id").collect()]
    assert got == [
        ("missing", None), ("missing", None), ("missing", None), ("missing", None),
        ("malformed", None), ("malformed", None), ("no_statements", None), ("no_statements", None),
        ("no_statements", None), (None, 0), (None, 1),
    ]


def test_shapes_are_normalised(spark):
    raw = json.dumps({"Id": "keep", "Statement": {"Sid": "s", "Effect": "Allow", "Principal": "*"}})
    raw2 = json.dumps({"Statement": [{"Effect": "Allow", "Principal": {"AWS": "123456789012", "Service": "x"}}]})
    rows = policies.normalize_policies(_attrs(spark, [raw, raw2])).orderBy("resource_id").collect()
    one, two = (json.loads(r.policy) for r in rows)
    assert one == {"Id": "keep", "Statement": [{"Sid": "s", "Effect": "Allow", "Principal": {"AWS": ["*"]}}]}
    assert two["Statement"][0]["Principal"] == {"AWS": ["arn:aws:iam::123456789012:root"], "Service": "x"}


def test_normalising_twice_equals_once(spark, odd):
    attrs = spark.read.parquet(f"{odd}/resource_attribute.parquet")
    once = policies.normalize_policies(attrs).where("ok")
    again_input = once.select("resource_id", F.lit("Metadata").alias("type"), F.lit("Policy").alias("attr_name"),
                              F.col("policy").alias("attr_value"))
    twice = policies.normalize_policies(again_input)
    a = sorted((r.resource_id, r.statements, json.dumps(json.loads(r.policy), sort_keys=True)) for r in once.collect())
    b = sorted((r.resource_id, r.statements, json.dumps(json.loads(r.policy), sort_keys=True)) for r in twice.collect())
    assert a == b


def test_normalised_text_grants_what_the_raw_text_grants(spark, odd):
    attrs = spark.read.parquet(f"{odd}/resource_attribute.parquet")
    normalized = policies.normalize_policies(attrs).where("ok").select(
        "resource_id", F.lit("Metadata").alias("type"), F.lit("Policy").alias("attr_name"),
        F.col("policy").alias("attr_value"))
    raw = {tuple(r) for r in policies.distinct_grants(attrs).collect()}
    again = {tuple(r) for r in policies.distinct_grants(normalized).collect()}
    assert raw == again


def test_only_text_of_digits_is_an_account(spark):
    values = ["123456789012", "123456789012\n", "12 ", 5]
    attributes = _attrs(spark, [json.dumps({"Statement": [{"Effect": "Allow", "Principal": {"AWS": v}}]}) for v in values])
    rows = policies.normalize_policies(attributes).orderBy("resource_id").collect()
    assert [json.loads(r.policy)["Statement"][0]["Principal"]["AWS"] for r in rows] == [["arn:aws:iam::123456789012:root"], ["123456789012\n"], ["12 "], 5]
    read = policies.statement_principals(attributes).orderBy("resource_id").collect()
    assert [(r.principal, r.account_id) for r in read] == [
        ("arn:aws:iam::123456789012:root", "123456789012"), ("123456789012\n", ""), ("12 ", ""), ("5", "")]


def test_effect_is_text_only(spark):
    texts = ['{"Statement": [{"Effect": 1, "Principal": "*"}, {"Effect": "Deny"}, {"Principal": "*"}]}']
    rows = policies.policy_statements(_attrs(spark, texts)).orderBy("stmt_pos").collect()
    assert [r.effect for r in rows] == [None, "Deny", None]


def test_principals_other_than_text_are_kept(spark):
    values = [None, True, {"a": 1}, ["123456789012", None, 5], [], "*"]
    texts = [json.dumps({"Statement": [{"Principal": {"AWS": v}}]}) for v in values]
    rows = policies.normalize_policies(_attrs(spark, texts)).orderBy("resource_id").collect()
    got = [json.loads(r.policy)["Statement"][0]["Principal"]["AWS"] for r in rows]
    assert got == [None, True, {"a": 1}, ["arn:aws:iam::123456789012:root", None, 5], [], ["*"]]
