"""Jobs that store results write complete, re-readable tables and replace old contents."""

from __future__ import annotations

import tempfile

import pytest

from mixtape.plans import preparation
from tests.conftest import tables


def test_a_job_stores_where_the_caller_says(spark):
    out = tempfile.mkdtemp(prefix="stored-", dir="/tmp")
    preparation.latest_playlist_snapshot(spark, tables("odd"), f"{out}/snapshot")
    snapshot = spark.read.parquet(f"{out}/snapshot")
    assert snapshot.count() == snapshot.select("pid").distinct().count() > 0
