"""Every deterministic result table equals its independent DuckDB formulation."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir, duck
from tests.frames import assert_same_rows
from uapace import jobs
from uapace.operators.expected_sql import available, expected_sql

# tables kept by streaming or incremental jobs are checked in their own tests
BATCH_TABLES = [n for n in available() if hasattr(jobs, n)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", BATCH_TABLES)
def test_matches_expected_sql(spark, name, scale):
    actual = getattr(jobs, name)(spark, data_dir(scale)).toPandas()
    expected = duck(scale).execute(expected_sql(name)).df()
    assert_same_rows(actual, expected, label=f"{name}@{scale}")
