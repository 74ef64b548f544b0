"""Batch readers for playlist tables and files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mixtape.functions.columns import collaborative_flag
from mixtape.schema import PLAYLIST_COLUMNS, PLAYLIST_RAW


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """A Parquet table stored as `<tables_dir>/<name>.parquet`."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_playlists(spark: SparkSession, paths: str | Sequence[str], fmt: str = "json") -> DataFrame:
    """Scan playlists with the fixed nested schema (JSON Lines by default, or Parquet).

    No inference pass: the declared schema is applied, and fields it does not name
    are ignored. `collaborative` stays as stored text.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.schema(PLAYLIST_RAW).format(fmt).load(paths)


def read_playlists_inferred(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Scan JSON Lines playlists with an inferred schema, so undeclared fields survive.

    Inference costs one extra pass over the input; prefer `read_playlists` for
    production jobs whose fields are known.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.json(paths)


def read_slice_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Slice files as they lie in a folder: one row per file with its name and its whole text."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    files = spark.read.text(paths, wholetext=True)
    return files.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content"))


def read_json_documents(spark: SparkSession, paths: str | Sequence[str], schema: StructType | None = None) -> DataFrame:
    """Read each file as one multi-line JSON document (one row per file)."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read.option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(paths)


def type_playlists(df: DataFrame) -> DataFrame:
    """Typed playlist rows: every column as stored, `collaborative` as a boolean."""
    return df.select(
        *[collaborative_flag("collaborative").alias(c) if c == "collaborative" else F.col(c) for c in PLAYLIST_COLUMNS]
    )


def load_playlist_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the raw playlist history with the declared schema and type it.

    One row per stored row: nothing is deduplicated or filtered, track lists keep
    their order, NULL and empty lists stay as they are.
    """
    return type_playlists(spark.read.schema(PLAYLIST_RAW).format(fmt).load(path))
