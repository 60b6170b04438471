"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame

from sharescope.runtime import new_run_dir

# Spark's setting for removing a query's shuffle files as soon as the query ends.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_made: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


# Spark's setting for the rows that go to a Python worker at a time.
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"

# For rows of many megabytes. Parquet's writer looks at the size of what it holds only after 100 rows, and its
# reader takes 4096 rows at once, unless told otherwise; a task would hold all its rows several times over.
LARGE_ROWS_READ = {"spark.sql.parquet.columnarReaderBatchSize": "4", "spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
LARGE_ROWS_WRITTEN = {"parquet.block.size": 16 << 20, "parquet.block.size.row.check.min": 1, "parquet.page.size.row.check.min": 1}


def settled(df: DataFrame, kind: str, instead_of: DataFrame | None = None, batch_rows: int | None = None, large_rows: bool = False) -> DataFrame:
    """``df`` written once as Parquet below the shared working folder and read back.

    Cuts the lineage, so that a lost executor costs a read and not a
    recomputation, and gives later joins a measured size: Spark broadcasts the
    table only while its files are under ``spark.sql.autoBroadcastJoinThreshold``.
    The shuffle files behind the table are removed once it is written, as nothing
    reads them again.
    ``instead_of`` is a table from an earlier call that nothing reads any more; its
    files are removed once the new ones are complete.
    ``batch_rows`` limits the rows that go to Python at a time, where they are large.
    With ``large_rows``, few rows are held at a time where they are read, sent to Python and written.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, kind)
    settings = {REMOVE_SHUFFLES: "true"} | ({BATCH_ROWS: str(batch_rows)} if batch_rows else {}) | (LARGE_ROWS_READ if large_rows else {})
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        df.write.options(compression="zstd", **(LARGE_ROWS_WRITTEN if large_rows else {})).parquet(path)
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    if instead_of is not None and (old := _made.pop(instead_of, None)):
        folder = spark._jvm.org.apache.hadoop.fs.Path(old)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    out = spark.read.schema(df.schema).parquet(path)
    _made[out] = path
    return out


def released(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``run`` for ``mapInArrow`` or ``mapInPandas``, with its freed memory given back to the system at each task's end.

    Spark keeps Python workers for later tasks. What an allocator holds back there
    is missing from the executor while its other stages run.
    """

    def task(batches: Iterator) -> Iterator:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
            trim(0)

    return task
