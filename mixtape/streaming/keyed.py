"""A table keyed by columns, merged from micro-batches.

File sinks cannot update rows in place, so the table is hash-bucketed by its
key into folder partitions, whose number is stored with the table, and each micro-batch replaces
only the buckets its rows fall in (dynamic partition overwrite): a batch
costs the size of the buckets it touches, not of the whole table. The merged
buckets are first written to a staging folder for the batch, because Spark
cannot overwrite a path it is reading. A micro-batch replayed after a failure
copies its finished staging folder again and merges nothing twice, so buckets lost
between their removal and replacement come back whole.

The numbered-version helpers at the end serve merges that are not idempotent
(such as adding counts): micro-batch `b` reads version `b` and writes `b + 1`.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version={version:012d}"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions whose write completed (they carry a `_SUCCESS` marker)."""
    fs, hpath = _hadoop_fs(spark, root)
    if not fs.exists(hpath):
        return []
    versions = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            versions.append(int(name.split("=", 1)[1]))
    return sorted(versions)


BUCKET = "_bucket"
DEFAULT_BUCKETS = 64


def _with_bucket(df: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int"))


def _bucketed_write(df: DataFrame):
    """A writer that puts each bucket in its own folder, one file per bucket."""
    return df.repartition(BUCKET).write.partitionBy(BUCKET)


def _table(root: str) -> str:
    return f"{root.rstrip('/')}/table"


def _layout(root: str) -> str:
    return f"{root.rstrip('/')}/layout"


def _buckets(spark: SparkSession, root: str) -> int:
    return spark.read.parquet(_layout(root)).first()["buckets"]


def _is_complete(spark: SparkSession, path: str) -> bool:
    fs, marker = _hadoop_fs(spark, f"{path}/_SUCCESS")
    return fs.exists(marker)


def is_initialised(spark: SparkSession, root: str) -> bool:
    return _is_complete(spark, _table(root))


def initialise(root: str, initial: DataFrame, keys: list[str], buckets: int = DEFAULT_BUCKETS) -> None:
    """Write the initial rows, bucketed by key, and the number of buckets."""
    initial.sparkSession.range(1).select(F.lit(buckets).alias("buckets")).write.mode("overwrite").parquet(_layout(root))
    _bucketed_write(_with_bucket(initial, keys, buckets)).mode("overwrite").parquet(_table(root))


def _bucketed_schema(schema: StructType) -> StructType:
    return StructType([f for f in schema.fields if f.name != BUCKET] + [StructField(BUCKET, IntegerType())])


def read_latest(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The current rows of the table (with `schema`, which also serves an empty table)."""
    return spark.read.schema(_bucketed_schema(schema)).parquet(_table(root)).drop(BUCKET)


def replace_by_key(current: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of `updates`, plus rows of `current` whose key is not among them; NULL keys equal each other."""
    changed = updates.select(*(F.col(k).alias(f"_new_{k}") for k in keys)).distinct()
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys))
    kept = current.join(changed, same, "left_anti")
    return kept.unionByName(updates.select(*current.columns))


def merge_batches(root: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """A `foreachBatch` function that replaces, by key, the rows of each micro-batch in the bucketed table."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Batch numbers start anew with each checkpoint; the query's id tells them apart.
        query = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"
        staged = f"{root.rstrip('/')}/staging/{query}/batch={batch_id}"
        replayed = query != "batch" and _is_complete(spark, staged)
        if not replayed:
            updates = _with_bucket(batch, keys, _buckets(spark, root))
            # At most one small integer per bucket reaches the driver.
            touched = [r[0] for r in updates.select(BUCKET).distinct().collect()]
            if not touched:
                return
            current = spark.read.schema(_bucketed_schema(batch.schema)).parquet(_table(root)).where(F.col(BUCKET).isin(touched))
            merged = replace_by_key(current, updates.select(*current.columns), keys)
            _bucketed_write(merged).mode("overwrite").parquet(staged)
        restaged = spark.read.schema(_bucketed_schema(batch.schema)).parquet(staged)
        _bucketed_write(restaged).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(_table(root))

    return apply
