"""Starting stream queries with their own checkpoints and sinks."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mixtape.sources.sinks import write_stream_append, write_stream_complete
from mixtape.streaming import keyed


def start(
    frame: DataFrame,
    mode: str,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    keys: list[str] | None = None,
    trigger: dict | None = None,
    query_name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start one query.

    mode `append` appends rows to a file sink; `complete` rewrites the sink with
    the whole result on every trigger; `update` merges changed rows by `keys`
    into a bucketed keyed table (see `keyed`). `state_partitions` sets the
    number of state-store partitions of a new query (each is one task per
    micro-batch); a restarted query keeps the number in its checkpoint.
    """
    if state_partitions is None:
        return _start(frame, mode, path, checkpoint, fmt, keys, trigger, query_name)
    conf = frame.sparkSession.conf
    previous = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(int(state_partitions)))
    try:
        # The query copies the session settings when it starts.
        return _start(frame, mode, path, checkpoint, fmt, keys, trigger, query_name)
    finally:
        conf.set("spark.sql.shuffle.partitions", previous)


def _start(frame, mode, path, checkpoint, fmt, keys, trigger, query_name) -> StreamingQuery:
    if mode == "append":
        return write_stream_append(frame, checkpoint, path=path, fmt=fmt, trigger=trigger, query_name=query_name)
    if mode == "complete":
        return write_stream_complete(frame, checkpoint, path=path, fmt=fmt, trigger=trigger, query_name=query_name)
    if mode == "update":
        if not keys:
            raise ValueError("update mode needs key columns")
        writer = (
            frame.writeStream.outputMode("update")
            .foreachBatch(keyed.merge_batches(path, keys))
            .option("checkpointLocation", checkpoint)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        if query_name:
            writer = writer.queryName(query_name)
        return writer.start()
    raise ValueError(f"unknown output mode {mode!r}")


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    """Wait for `availableNow` queries to finish, raising the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def read_sink(spark: SparkSession, frame: DataFrame, mode: str, path: str, fmt: str = "parquet") -> DataFrame:
    """The current contents of a sink written by `start`."""
    if mode == "update":
        return keyed.read_latest(spark, path, frame.schema)
    if fmt == "text":
        return spark.read.text(path)
    return spark.read.schema(frame.schema).format(fmt).load(path)


def run_to_table(
    spark: SparkSession,
    frame: DataFrame,
    mode: str,
    path: str,
    checkpoint: str,
    keys: list[str] | None = None,
    initial: DataFrame | None = None,
    fmt: str = "parquet",
    state_partitions: int | None = None,
) -> DataFrame:
    """Process everything available now through the stream, then read the sink.

    For `update` mode the keyed table starts from `initial` (or empty rows of the
    frame's schema) unless it already exists, so restarts continue.
    """
    if mode == "update" and not keyed.is_initialised(spark, path):
        keyed.initialise(path, initial if initial is not None else spark.createDataFrame([], frame.schema), keys)
    query = start(
        frame, mode, path, checkpoint, fmt=fmt, keys=keys, trigger={"availableNow": True}, state_partitions=state_partitions
    )
    run_until_caught_up([query])
    return read_sink(spark, frame, mode, path, fmt)


def wait_any(spark: SparkSession, queries: list[StreamingQuery], timeout_s: float | None = None) -> None:
    """Block until any of `queries` stops; if one failed, stop the others and raise its error.

    Only the given queries are watched: the session-wide `awaitAnyTermination`
    would also return for queries that ended earlier in the same session.
    """
    deadline = None if timeout_s is None else time.monotonic() + timeout_s
    try:
        while all(q.isActive for q in queries):
            if deadline is not None and time.monotonic() >= deadline:
                return
            for q in queries:
                if q.awaitTermination(1):
                    break
    except Exception:
        for q in queries:
            if q.isActive:
                q.stop()
        raise
    errors = [q.exception() for q in queries if not q.isActive and q.exception() is not None]
    if errors:
        for q in queries:
            if q.isActive:
                q.stop()
        raise errors[0]
