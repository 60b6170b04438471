"""Build small in-memory snapshots for rule tests.

Account ids, ARNs and organisation ids here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

from sharescope.schemas import INVENTORY_SCHEMAS, TABLE_NAMES
from sharescope.sources.snapshot import Snapshot

OWNER = "100"
MEMBERS = ("100", "200", "201")
T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def root(account: str) -> str:
    return f"arn:aws:iam::{account}:root"


def policy(*statements: dict) -> str:
    return json.dumps({"Version": "2012-10-17", "Statement": list(statements)})


def allow(principal, condition: dict | None = None, effect: str = "Allow", **extra) -> dict:
    stmt = {"Effect": effect, "Principal": principal, "Action": "s3:GetObject", "Resource": "*", **extra}
    if condition is not None:
        stmt["Condition"] = condition
    return stmt


def build_snapshot(spark: SparkSession, **tables: list[tuple]) -> Snapshot:
    """A snapshot whose tables are the given rows (missing tables get defaults or stay empty)."""
    defaults = {
        "provider_account": [(1, "o-1", "aws", T0)],
        "aws_organizations_account": [(m, f"acct-{m}", None, "ACTIVE", T0) for m in MEMBERS],
        "import_job": [(1, 1, T0, T0 + dt.timedelta(hours=1),
                        json.dumps({"principal": {"provider_uri": f"arn:aws:iam::{OWNER}:user/audit"}}))],
    }
    frames = {}
    for name in TABLE_NAMES:
        rows = tables.get(name, defaults.get(name, []))
        frames[name] = spark.createDataFrame(rows, INVENTORY_SCHEMAS[name])
    return Snapshot(spark, "memory", "parquet", frames)


def resources(*uris_and_types: tuple[int, str, str, str]) -> list[tuple]:
    return [(i, uri, svc, typ, "us-east-1", 1) for i, uri, svc, typ in uris_and_types]


def policy_rows(*pairs: tuple[int, str | None]) -> list[tuple]:
    return [(rid, "Metadata", "Policy", text) for rid, text in pairs]
