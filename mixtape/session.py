"""Session settings and shared folders.

Jobs that cut lineage or keep streaming state write under the shared folder the
cluster names in `spark.checkpoint.dir`. It is read from the session and never
replaced by a machine-local folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for; a cluster's own settings take precedence when
# a session already exists.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.nestedSchemaPruning.enabled": "true",
    # Streaming state (dedup ids, running counts) grows with the keys seen; RocksDB keeps it off-heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.ui.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "mixtape", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster in `spark.checkpoint.dir`."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        # Set at runtime with SparkContext.setCheckpointDir (a per-application subfolder).
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder (HDFS, object store) "
            "for checkpoints, streaming state and intermediate tables"
        )
    return value.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run."""
    return f"{shared_dir(spark)}/mixtape/{name}-{uuid.uuid4().hex}"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Spark removes the shuffle files of each step run in here at once, not when the session gets to collecting garbage."""
    cleanup = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(cleanup, "false")
    spark.conf.set(cleanup, "true")
    try:
        yield
    finally:
        spark.conf.set(cleanup, before)


def store_scratch(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Store a table in a fresh scratch folder and return it as read from there, with the folder. Its shuffle files are removed."""
    spark, path = df.sparkSession, scratch_path(df.sparkSession, name)
    with shuffles_removed(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def result_path(spark: SparkSession, name: str) -> str:
    """Where the result collection `name` lies: in `spark.mixtape.results.dir`, by default under the shared checkpoint folder."""
    root = spark.conf.get("spark.mixtape.results.dir", None) or f"{shared_dir(spark)}/mixtape/results"
    return f"{root.rstrip('/')}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever store it lies."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def remove_made(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made earlier in this run, on whatever store it lies."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run made with `scratch_path`."""
    if f"{shared_dir(spark)}/mixtape/" not in path:
        raise ValueError(f"not a scratch folder: {path}")
    remove_made(spark, path)


def default_parallelism(spark: SparkSession) -> int:
    """Number of tasks to spread generated rows over: the cluster's cores, at least the shuffle width."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    try:
        cores = spark.sparkContext.defaultParallelism
    except Exception:
        cores = shuffle
    return max(shuffle, cores * 2)
