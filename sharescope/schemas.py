"""Declared schemas of the inventory tables and of the findings.

Schemas are always declared, never inferred: JSON documents stay text at rest
and are parsed by the operators that need them.
"""

from __future__ import annotations

from pyspark.sql import types as T

STRING = T.StringType()
LONG = T.LongType()
INT = T.IntegerType()
TS = T.TimestampType()
BOOL = T.BooleanType()
ACCOUNT_LIST = T.ArrayType(STRING, containsNull=False)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


INVENTORY_SCHEMAS: dict[str, T.StructType] = {
    "provider_account": _struct(
        ("id", LONG), ("name", STRING), ("provider", STRING), ("created_at", TS)
    ),
    "aws_organizations_account": _struct(
        ("id", STRING), ("name", STRING), ("email", STRING), ("status", STRING),
        ("joined_at", TS),
    ),
    "import_job": _struct(
        ("id", LONG), ("provider_account_id", LONG), ("start_date", TS),
        ("end_date", TS), ("configuration", STRING),
    ),
    "resource": _struct(
        ("id", LONG), ("uri", STRING), ("service", STRING), ("provider_type", STRING),
        ("region", STRING), ("provider_account_id", LONG),
    ),
    "resource_attribute": _struct(
        ("resource_id", LONG), ("type", STRING), ("attr_name", STRING),
        ("attr_value", STRING),
    ),
    "aws_ec2_image": _struct(
        ("uri", STRING), ("launchpermissions", STRING), ("imageid", STRING),
        ("creationdate", TS), ("name", STRING),
    ),
    "aws_ec2_snapshot": _struct(
        ("uri", STRING), ("createvolumepermissions", STRING), ("snapshotid", STRING),
        ("starttime", TS), ("volumesize", INT),
    ),
    "aws_rds_dbsnapshot": _struct(
        ("uri", STRING), ("restore", STRING), ("dbsnapshotidentifier", STRING),
        ("snapshotcreatetime", TS), ("allocatedstorage", INT),
    ),
    "aws_rds_dbclustersnapshot": _struct(
        ("uri", STRING), ("restore", STRING), ("dbclustersnapshotidentifier", STRING),
        ("snapshotcreatetime", TS), ("allocatedstorage", INT),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(INVENTORY_SCHEMAS)

# Columns holding JSON text, per table.
JSON_COLUMNS: dict[str, tuple[str, ...]] = {
    "resource_attribute": ("attr_value",),
    "import_job": ("configuration",),
    "aws_ec2_image": ("launchpermissions",),
    "aws_ec2_snapshot": ("createvolumepermissions",),
    "aws_rds_dbsnapshot": ("restore",),
    "aws_rds_dbclustersnapshot": ("restore",),
}

FINDING_COLUMNS: tuple[str, ...] = (
    "arn", "service", "provider_type", "inorg_accounts", "external_accounts", "is_public",
)

REPORT_COLUMNS: tuple[str, ...] = (
    "position", "arn", "service", "provider_type", "inorg_accounts",
    "external_accounts", "is_public", "access", "access_rank", "source",
)
