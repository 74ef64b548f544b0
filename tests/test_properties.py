"""Results do not depend on how the input is partitioned; stream failures surface."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from mixtape.streaming import runner


def _rows(df):
    return Counter(tuple(map(repr, r)) for r in df.collect())


def test_wait_any_raises_the_first_failure_and_stops_the_rest(spark):
    folder = tempfile.mkdtemp(prefix="fail-", dir="/tmp")
    # One made-up value that cannot be cast makes the failing query raise under ANSI mode.
    spark.createDataFrame([("x",)], "value string").write.parquet(os.path.join(folder, "in"))
    source = spark.readStream.schema("value string").parquet(os.path.join(folder, "in"))
    healthy = runner.start(source, "append", os.path.join(folder, "ok"), os.path.join(folder, "ck-ok"))
    failing = runner.start(
        source.select(F.col("value").cast("int").alias("v")), "append", os.path.join(folder, "bad"), os.path.join(folder, "ck-bad")
    )
    with pytest.raises(Exception):
        runner.wait_any(spark, [healthy, failing], timeout_s=120)
    assert not healthy.isActive and not failing.isActive
