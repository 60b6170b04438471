"""The inventory snapshot: nine tables read with declared schemas.

A snapshot folder holds one export per table, named ``<table>.parquet`` or
``<table>`` (a folder of part files), in Parquet or JSON-lines form. Columns are
taken by name with the declared types; extra columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sharescope.schemas import INVENTORY_SCHEMAS, TABLE_NAMES

FORMATS = ("parquet", "json")

# Curated copies of the attribute table are partitioned by attribute name, so
# the policy filter (attr_name = 'Policy') prunes every other folder unread.
CURATED_PARTITIONING = {"resource_attribute": ("attr_name",)}


def _candidates(path: str, name: str, fmt: str) -> list[str]:
    ext = "parquet" if fmt == "parquet" else "json"
    return [f"{path}/{name}.{ext}", f"{path}/{name}", f"{path}/{name}.jsonl"]


def _read_raw(spark: SparkSession, path: str, name: str, fmt: str, schema: T.StructType | None):
    """Read one export; ``schema`` None reads the file's own schema (Parquet footers)."""
    last: Exception | None = None
    for candidate in _candidates(path, name, fmt):
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        try:
            if fmt == "parquet":
                return reader.parquet(candidate)
            return reader.json(candidate)
        except AnalysisException as exc:
            last = exc
    raise FileNotFoundError(f"table {name!r} not found under {path}") from last


def _read_raw_text(spark: SparkSession, path: str, name: str) -> DataFrame:
    last: Exception | None = None
    for candidate in _candidates(path, name, "json"):
        try:
            return spark.read.text(candidate)
        except AnalysisException as exc:
            last = exc
    raise FileNotFoundError(f"table {name!r} not found under {path}") from last


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One inventory table with its declared schema."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}")
    return _read_raw(spark, path, name, fmt, INVENTORY_SCHEMAS[name])


@dataclass
class Snapshot:
    """Lazily read inventory tables of one snapshot folder."""

    spark: SparkSession
    path: str
    fmt: str = "parquet"
    overrides: dict[str, DataFrame] = field(default_factory=dict)
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.path, name, self.fmt)
        return self._cache[name]

    def with_table(self, name: str, df: DataFrame) -> "Snapshot":
        """The same snapshot with one table replaced, e.g. by a filtered or streamed one."""
        return Snapshot(self.spark, self.path, self.fmt, {**self.overrides, name: df})

    resource = property(lambda self: self.table("resource"))
    resource_attribute = property(lambda self: self.table("resource_attribute"))
    organizations = property(lambda self: self.table("aws_organizations_account"))
    import_job = property(lambda self: self.table("import_job"))
    provider_account = property(lambda self: self.table("provider_account"))
    ec2_image = property(lambda self: self.table("aws_ec2_image"))
    ec2_snapshot = property(lambda self: self.table("aws_ec2_snapshot"))
    rds_snapshot = property(lambda self: self.table("aws_rds_dbsnapshot"))
    rds_cluster_snapshot = property(lambda self: self.table("aws_rds_dbclustersnapshot"))


def open_snapshot(spark: SparkSession, path: str, fmt: str = "parquet") -> Snapshot:
    return Snapshot(spark, path.rstrip("/"), fmt)


def open_later(snapshot: Snapshot, prefix: str = "later_") -> Snapshot:
    """The second snapshot in the same folder, whose tables carry ``prefix``; both share the import runs."""
    own = [n for n in TABLE_NAMES if n not in ("import_job", "provider_account")]
    tables = {n: _read_raw(snapshot.spark, snapshot.path, prefix + n, snapshot.fmt, INVENTORY_SCHEMAS[n]) for n in own}
    return Snapshot(snapshot.spark, snapshot.path, snapshot.fmt, tables)


def conform(name: str, df: DataFrame) -> DataFrame:
    """``df`` with exactly the declared columns of table ``name``, by name, in declared types.

    Missing columns become NULL; values that do not fit become NULL
    (``try_cast``); extra columns are dropped.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in INVENTORY_SCHEMAS[name].fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif present[f.name] == f.dataType:
            cols.append(F.col(f"`{f.name}`"))
        else:
            cols.append(F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def snapshot_from_frames(
    spark: SparkSession, frames: dict[str, DataFrame], needed: dict[str, tuple[str, ...]] | None = None
) -> Snapshot:
    """A snapshot over DataFrames read elsewhere (JDBC, a table catalog, a stream's output).

    Every one of the nine tables must be given; each is conformed to its
    declared schema. A table without one of its ``needed`` columns is an error.
    """
    missing = [n for n in TABLE_NAMES if n not in frames]
    if missing:
        raise ValueError(f"missing tables: {', '.join(missing)}")
    absent = [f"{n}.{c}" for n, columns in (needed or {}).items() for c in columns if c not in frames[n].columns]
    if absent:
        raise ValueError(f"missing columns: {', '.join(absent)}")
    return Snapshot(spark, "frames", "parquet", {n: conform(n, frames[n]) for n in TABLE_NAMES})


def _parquet_parts(spark: SparkSession, path: str, name: str) -> list[DataFrame]:
    """A table's files with the columns and types that each of them has.

    Normally one frame with the columns of all files. Files that give a column
    different types are read apart, one frame for each form.
    """
    first = _read_raw(spark, path, name, "parquet", None)
    files = sorted(first.inputFiles())
    if len(files) < 2:
        # One file agrees with itself. It may be the table itself instead of standing in the table's folder.
        return [first]
    folder = next(c for c in (f"{path}/{name}.parquet", f"{path}/{name}") if f"/{c.rpartition('/')[2]}" in files[0])
    merged = _merged(spark, folder, [folder])
    if merged is not None:
        return [merged]
    return [spark.read.schema(form).option("basePath", folder).parquet(*agreeing) for form, agreeing in _forms(spark, folder, files)]


def _merged(spark: SparkSession, folder: str, paths: list[str]) -> DataFrame | None:
    """The files as one frame with the columns of all, or None where they give a column different types."""
    try:
        return spark.read.option("mergeSchema", True).option("basePath", folder).parquet(*paths)
    except Py4JJavaError as conflict:
        if "CANNOT_MERGE_SCHEMAS" not in str(conflict.java_exception):
            raise
        return None


def _forms(spark: SparkSession, folder: str, files: list[str]) -> list[tuple[T.StructType, list[str]]]:
    """Files grouped so that those of a group agree on all types, with the columns of each group.

    Spark reads the footers of many files in one distributed pass. A stretch of files
    that disagree is halved, so a table whose exports changed a type once takes about
    twice as many passes as its number of files has binary digits.
    """
    forms: list[tuple[T.StructType, list[str]]] = []
    waiting = [files]
    while waiting:
        stretch = waiting.pop()
        merged = _merged(spark, folder, stretch) if len(stretch) > 1 else spark.read.option("basePath", folder).parquet(*stretch)
        if merged is None:
            half = len(stretch) // 2
            waiting += [stretch[half:], stretch[:half]]
            continue
        types = {f.name: f for f in merged.schema}
        for i, (form, agreeing) in enumerate(forms):
            if all(types.get(f.name, f).dataType == f.dataType for f in form):
                known = set(form.names)
                forms[i] = (T.StructType([*form, *(f for f in merged.schema if f.name not in known)]), agreeing + stretch)
                break
        else:
            forms.append((merged.schema, stretch))
    return forms


def _export_columns(spark: SparkSession, path: str, name: str) -> set[str]:
    """Declared columns present in a JSON lines export.

    These are the distinct top-level keys of every record, found by a distributed
    pass (no sampling, so a key present in one record counts).
    """
    lines = _read_raw_text(spark, path, name)
    keys = (
        lines.select(F.explode(F.json_object_keys("value")).alias("k"))
        .where(F.col("k").isin([f.name for f in INVENTORY_SCHEMAS[name].fields]))
        .distinct()
        .collect()
    )
    return {r.k for r in keys}


def _typed(raw: DataFrame, declared: T.StructType) -> DataFrame:
    """``raw`` in the declared columns and types, with the number of values per row that don't fit: ``_bad``."""
    found, typed, bad = {f.name: f.dataType for f in raw.schema.fields}, [], F.lit(0)
    for f in declared.fields:
        source = F.col(f"`{f.name}`") if f.name in found else F.lit(None)
        cast = source if found.get(f.name) == f.dataType else source.try_cast(f.dataType)
        typed.append(cast.alias(f.name))
        if f.name in found and found[f.name] != f.dataType:
            bad = bad + (source.isNotNull() & cast.isNull()).cast("int")
    return raw.select(*typed, bad.alias("_bad"))


def load_snapshot(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    register: bool = True,
    curated_path: str | None = None,
) -> tuple[Snapshot, DataFrame]:
    """Load and check the nine tables; return the curated snapshot and a load summary.

    Every declared column is read as text where the export holds text and then
    cast to its declared type with ``try_cast``: a value that does not fit becomes
    NULL and is counted in ``bad_values``. A declared column absent from the
    export is NULL and listed in ``missing_columns``. A missing table is an
    error. With ``register`` each table becomes a temporary view under its name;
    with ``curated_path`` each curated table is also written there as Parquet.
    """
    path = path.rstrip("/")
    curated: dict[str, DataFrame] = {}
    summaries: list[DataFrame] = []
    for name in TABLE_NAMES:
        declared = INVENTORY_SCHEMAS[name]
        if fmt == "parquet":
            parts = _parquet_parts(spark, path, name)
            present = {c for part in parts for c in part.columns}
        else:
            present = _export_columns(spark, path, name)
            as_text = [T.StructField(f.name, T.StringType()) for f in declared.fields if f.name in present]
            parts = [_read_raw(spark, path, name, fmt, T.StructType(as_text))]
        missing = sorted(f.name for f in declared.fields if f.name not in present)
        table = _typed(parts[0], declared)
        for part in parts[1:]:
            table = table.unionByName(_typed(part, declared))
        curated[name] = table.drop("_bad")
        summaries.append(
            table.agg(
                F.count(F.lit(1)).alias("rows"),
                F.coalesce(F.sum("_bad"), F.lit(0)).cast("long").alias("bad_values"),
            ).select(
                F.lit(name).alias("table_name"),
                "rows",
                F.array(*[F.lit(m) for m in missing]).cast("array<string>").alias("missing_columns"),
                "bad_values",
            )
        )
    snapshot = Snapshot(spark, path, fmt, curated)
    if curated_path:
        for name, df in curated.items():
            writer = df.write.mode("errorifexists")
            if name in CURATED_PARTITIONING:
                writer = writer.partitionBy(*CURATED_PARTITIONING[name])
            writer.parquet(f"{curated_path.rstrip('/')}/{name}.parquet")
        snapshot = open_snapshot(spark, curated_path, "parquet")
    if register:
        for name in TABLE_NAMES:
            snapshot.table(name).createOrReplaceTempView(name)
    summary = summaries[0]
    for s in summaries[1:]:
        summary = summary.unionByName(s)
    return snapshot, summary
