"""Changes, teams, role chains and granted actions, against rows worked out by hand."""

import pytest
from pyspark.sql import functions as F
from sharescope.operators.policies import granted_actions

FINDING = "source int, arn string, access_rank int, access string, inorg_accounts array<string>, external_accounts array<string>"


def test_granted_actions(spark):
    statement = lambda who, action: f'{{"Statement": {{"Effect": "Allow", "Principal": {{"AWS": {who}}} {action}}}}}'
    rows = [(1, statement('["*", "111"]', ', "Action": ["S3:Get", "s3:get", 5]')), (2, statement('"999"', ', "NotAction": "s3:Put"')),
            (3, statement('"*"', ', "Action": "s3:get"')), (3, statement('"222"', ', "Action": "s3:get"')), (4, statement('"*"', ', "Action": "lost"'))]
    attributes = spark.createDataFrame(rows, "resource_id long, attr_value string").withColumns({"type": F.lit("Metadata"), "attr_name": F.lit("Policy")})
    found = granted_actions(attributes, spark.range(1, 4), spark.createDataFrame([("111",)], "member_id string"), "222")
    assert {tuple(r) for r in found.collect()} == {("*", "s3:get", 2), ("999", "*", 1)}
