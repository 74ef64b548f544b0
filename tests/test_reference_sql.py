"""Every job with a reference SQL statement gives the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from mixtape import plans
from mixtape.plans import catalog
from tests.compare import assert_same
from tests.conftest import tables

JOBS = catalog.JOBS


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", plans.reference_sql_names())
def test_job_matches_reference_sql(spark, name, folder):
    tables_dir = tables(folder)
    assert_same(JOBS[name](spark, tables_dir), plans.reference_sql(name), tables_dir)
