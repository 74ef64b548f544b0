"""Malformed input, replays after a crash, and results that must not depend on the session."""

import datetime
import json
import os
import uuid

from mixtape.operators import graph
from mixtape.streaming import keyed

GOOD = '{"pid": 7, "name": "n", "collaborative": true, "timestamp": 1772323200}'
# Deliberately corrupted messages, made up for this test.
NOT_ONE_OBJECT = [GOOD + " trailing", GOOD + GOOD, GOOD + "," + GOOD, GOOD + ", null", GOOD.replace('"', "'"), "[1]", "3", "", None]


def messages(spark, values):
    rows = [(i, datetime.datetime(2026, 3, 1, 12, 40), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_offset long, broker_time timestamp, value string")


def test_null_keys_are_one_key_and_a_replayed_batch_restores_lost_buckets(spark, scratch):
    root = os.path.join(scratch, f"keyed-{uuid.uuid4().hex}")
    schema = "k string, v int"
    start = spark.createDataFrame([(None, 0), *((f"k{i}", i) for i in range(40))], schema)
    keyed.initialise(root, start, ["k"], buckets=3)
    update = spark.createDataFrame([(None, 1), *((f"k{i}", -1) for i in range(3))], schema)
    spark.sparkContext.setLocalProperty("sql.streaming.queryId", "q")
    try:
        merge = keyed.merge_batches(root, ["k"])
        merge(update, 0)
        want = sorted(map(tuple, keyed.read_latest(spark, root, start.schema).collect()), key=str)
        assert len(want) == 41 and (None, 1) in want
        # A crash between the removal of the old buckets and their replacement leaves an empty table.
        start.limit(0).withColumn(keyed.BUCKET, start["v"]).write.mode("overwrite").partitionBy(keyed.BUCKET).parquet(f"{root}/table")
        merge(update, 0)
    finally:
        spark.sparkContext.setLocalProperty("sql.streaming.queryId", None)
    assert sorted(map(tuple, keyed.read_latest(spark, root, start.schema).collect()), key=str) == want


def test_a_long_chain_is_one_component(spark):
    nodes = spark.range(200).toDF("node")
    edges = spark.range(198).selectExpr("(id * 37) % 199 as a", "((id + 1) * 37) % 199 as b")
    got = {r["node"]: (r["component"], r["size"]) for r in graph.connected_components(nodes, edges).collect()}
    assert got == {**{i: (0, 199) for i in range(199)}, 199: (199, 1)}
