"""Plan-level checks: Python runs only in the model and stream jobs; windows are partitioned."""

from __future__ import annotations

import re

import pytest

from tests.conftest import data_dir
from uapace import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapGroupsInPandasWithState", "PythonMapInArrow")
# tables whose plans contain the forecast job (fitted once and read from storage) or the stream
MODEL_TABLES = {"forecast_backtest"}
SKIP = {"export_stream_current", "stream_daily_totals", "stream_mtd_totals", "export_incremental_merge"}
NAMES = sorted(
    n for n in dir(jobs)
    if not n.startswith("_") and callable(getattr(jobs, n))
    and getattr(getattr(jobs, n), "__module__", "") == "uapace.jobs" and n not in SKIP
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_plan_has_no_python_outside_the_model_and_no_global_window(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    if name not in MODEL_TABLES:
        assert not any(node in plan for node in PYTHON_NODES), plan
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert "account_id" in spec, plan
