"""Checks of a snapshot before analysis: repeats, missing and unreadable values, orphans."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharescope.functions.policy_json import parse
from sharescope.operators.acls import ACL_SOURCES
from sharescope.schemas import INVENTORY_SCHEMAS, JSON_COLUMNS, TABLE_NAMES
from sharescope.sources.snapshot import Snapshot


class QualityError(ValueError):
    """A quality count exceeded the limit the caller set."""


def _table_checks(name: str, df: DataFrame) -> DataFrame:
    first = INVENTORY_SCHEMAS[name].fields[0].name
    json_cols = JSON_COLUMNS.get(name, ())
    # JSON is checked where its row is read; only keys, digests and flags are shuffled.
    # JSON cuts times to milliseconds, so they are written as whole microseconds.
    exact = [F.unix_micros(f.name).alias(f.name) if f.dataType.typeName() == "timestamp" else F.col(f.name) for f in df.schema.fields]
    digest = F.sha2(F.to_json(F.struct(*exact), {"ignoreNullFields": "false"}), 256).alias("_digest")
    flags = [F.col(c).isNull().alias(f"_no_{c}") for c in json_cols]
    flags += [(F.col(c).isNotNull() & parse(F.col(c)).isNull()).alias(f"_unread_{c}") for c in json_cols]
    cells = df.select(F.col(first).alias("_key"), digest, *flags)
    grouped = cells.groupBy(*cells.columns).agg(F.count(F.lit(1)).alias("_n"))
    aggs = [
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.count_distinct(F.col("_key")).alias("_keys"),
    ]
    for c in json_cols:
        aggs.append(F.sum(F.when(F.col(f"_no_{c}"), F.col("_n")).otherwise(0)).alias(f"_null_{c}"))
        aggs.append(F.sum(F.when(F.col(f"_unread_{c}"), F.col("_n")).otherwise(0)).alias(f"_bad_{c}"))
    both = grouped.agg(*aggs)
    checks = [
        ("rows", F.col("rows")),
        ("repeated_rows", F.col("rows") - F.col("_distinct")),
        ("repeated_keys", F.col("rows") - F.col("_keys")),
    ]
    null_json = F.lit(0)
    bad_json = F.lit(0)
    for c in json_cols:
        null_json = null_json + F.col(f"_null_{c}")
        bad_json = bad_json + F.col(f"_bad_{c}")
    if json_cols:
        checks += [("null_json", null_json), ("bad_json", bad_json)]
    stack = F.explode(F.array(*[F.struct(F.lit(k).alias("check"), F.coalesce(v, F.lit(0)).cast("long").alias("count")) for k, v in checks]))
    return both.select(F.lit(name).alias("table_name"), stack.alias("c")).select("table_name", "c.check", "c.count")


def snapshot_quality(snapshot: Snapshot) -> DataFrame:
    """table_name, check, count for every inventory table.

    Checks: rows; repeated_rows (rows minus distinct rows); repeated_keys (rows
    minus distinct non-null first-column values); and, for tables with JSON
    text, null_json and bad_json (text that does not parse, repeated keys
    included).
    """
    parts = [_table_checks(n, snapshot.table(n)) for n in TABLE_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def enforce_limits(quality: DataFrame, limits: dict[tuple[str, str], int], action: str = "fail") -> DataFrame:
    """Compare quality counts with caller-set limits; fail or warn when exceeded.

    ``limits`` maps (table_name, check) to the largest acceptable count. Only
    the checked counts (a handful of rows) are collected.
    """
    if action not in ("fail", "warn"):
        raise ValueError("action must be 'fail' or 'warn'")
    if not limits:
        return quality
    rows = quality.collect()
    over = [
        (r.table_name, r.check, r["count"], limits[(r.table_name, r.check)])
        for r in rows
        if (r.table_name, r.check) in limits and r["count"] > limits[(r.table_name, r.check)]
    ]
    if over:
        msg = "; ".join(f"{t}.{c} = {n} > {lim}" for t, c, n, lim in over)
        if action == "fail":
            raise QualityError(msg)
        warnings.warn(msg, stacklevel=2)
    return quality


# Resource types whose items live in a sharing table, and that table's source name.
ITEM_TYPES = {
    ("ec2", "Image"): "image",
    ("ec2", "Snapshot"): "snapshot",
    ("rds", "DBSnapshot"): "dbsnapshot",
    ("rds", "DBClusterSnapshot"): "dbclustersnapshot",
}


def inventory_orphans(snapshot: Snapshot) -> DataFrame:
    """Cross-table consistency counts: check, rows.

    attribute_without_resource: attribute rows whose resource id is unknown.
    item_without_resource: sharing-table rows whose uri is no resource uri.
    resource_without_item: image and snapshot resources with no sharing row.
    """
    resource = snapshot.resource
    # Rows are counted per key before each anti join, so a key repeated in a
    # large share of the rows is one row per map task by the time it is joined.
    ids = resource.select(F.col("id").alias("_id")).distinct()
    attrs = snapshot.resource_attribute.groupBy("resource_id").agg(F.count(F.lit(1)).alias("_n"))
    attribute_orphans = attrs.join(ids, attrs.resource_id == ids._id, "left_anti").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"))
    items = None
    for src in ACL_SOURCES.values():
        part = snapshot.table(src.table).select(F.lit(src.name).alias("source"), "uri")
        items = part if items is None else items.unionByName(part)
    item_counts = items.groupBy("source", "uri").agg(F.count(F.lit(1)).alias("_n"))
    uris = resource.select(F.col("uri").alias("_uri")).distinct()
    item_orphans = item_counts.join(uris, item_counts.uri == uris._uri, "left_anti").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"))
    kind = F.lit(None).cast("string")
    for (svc, typ), name in ITEM_TYPES.items():
        kind = F.when((F.col("service") == F.lit(svc)) & (F.col("provider_type") == F.lit(typ)), F.lit(name)).otherwise(kind)
    typed = resource.select(kind.alias("source"), "uri").where(F.col("source").isNotNull())
    item_keys = item_counts.select(F.col("source").alias("_s"), F.col("uri").alias("_u"))
    resource_orphans = typed.join(
        item_keys, (typed.source == item_keys._s) & (typed.uri == item_keys._u), "left_anti"
    ).agg(F.count(F.lit(1)).alias("rows"))
    return (
        attribute_orphans.select(F.lit("attribute_without_resource").alias("check"), "rows")
        .unionByName(item_orphans.select(F.lit("item_without_resource").alias("check"), "rows"))
        .unionByName(resource_orphans.select(F.lit("resource_without_item").alias("check"), "rows"))
    )
