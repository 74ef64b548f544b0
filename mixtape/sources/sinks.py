"""Writers for batch results, streams, archives and published messages.

A sink is a format name plus options, so the same job writes Parquet or JSON
files in tests and a document store or Kafka topic in production (their
connectors must be on the classpath).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def write_result(df: DataFrame, path: str | None = None, fmt: str = "parquet", options: dict | None = None) -> None:
    """Replace a named result collection with a batch result.

    Parquet is compressed with zstd unless `options` say otherwise: some results have many times the rows of their input.
    """
    defaults = {"compression": "zstd"} if fmt == "parquet" else {}
    writer = df.write.format(fmt).mode("overwrite").options(**{**defaults, **(options or {})})
    if path is None:
        writer.save()
    else:
        writer.save(path)


def write_stream_append(
    df: DataFrame,
    checkpoint: str,
    path: str | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch's rows to a sink; the checkpoint makes restarts exactly-once for file sinks."""
    writer = df.writeStream.outputMode("append").format(fmt).option("checkpointLocation", checkpoint)
    writer = writer.options(**(options or {}))
    if path is not None:
        writer = writer.option("path", path)
    if trigger:
        writer = writer.trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def _overwrite_batch(path: str | None, fmt: str, options: dict | None) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        write_result(batch, path, fmt, options)

    return write


def write_stream_complete(
    df: DataFrame,
    checkpoint: str,
    path: str | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Emit the whole aggregate on every trigger, replacing the sink's contents.

    File sinks cannot take complete mode directly, so each trigger's result is
    written through `foreachBatch` with overwrite.
    """
    writer = (
        df.writeStream.outputMode("complete")
        .foreachBatch(_overwrite_batch(path, fmt, options))
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def encode_messages(df: DataFrame, columns: list[str], event_time: str | None = "timestamp") -> DataFrame:
    """Add `value`: one JSON object per row with `columns`, and `event_time` as integer epoch seconds."""
    fields = [F.col(c) for c in columns if c != event_time]
    if event_time is not None:
        fields.append(F.unix_seconds(F.col(event_time)).alias("timestamp"))
    return df.withColumn("value", F.to_json(F.struct(*fields)))


def publish_playlists(df: DataFrame, path: str | None = None, fmt: str = "text", options: dict | None = None) -> None:
    """Publish one unkeyed message per row from its `value` column.

    `fmt="kafka"` writes to the topic named in `options`; `fmt="text"` appends one
    line per message to a folder.
    """
    out = df.select(F.col("value").cast("string").alias("value"))
    writer = out.write.format(fmt).mode("append").options(**(options or {}))
    if path is None:
        writer.save()
    else:
        writer.save(path)


def archive_messages(
    stream: DataFrame, path: str, checkpoint: str, value_col: str = "value", trigger: dict | None = None
) -> StreamingQuery:
    """Append every raw message, unparsed, as one text line in its own folder.

    The file sink commits each batch in `_spark_metadata`, so after restarts the
    archive holds each message exactly once; batch jobs read it with
    `spark.read.text(path)`.
    """
    lines = stream.select(F.col(value_col).cast("string").alias("value"))
    return write_stream_append(lines, checkpoint, path=path, fmt="text", trigger=trigger)
