"""Published tables: newest version by account and period, others untouched."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.frames import assert_same_rows
from uapace import jobs
from uapace.operators import plan
from uapace.plans.inputs import SharedInputs
from uapace.session import work_dir
from uapace.sinks import published
from uapace.sources import read_table

PERIODS = "account_id long, period string"


def _publish(spark, folder, rows, periods):
    table = spark.createDataFrame(rows, "account_id long, value int")
    published.publish({"t": table}, spark.createDataFrame(periods, PERIODS), folder)


def _stored(spark, folder):
    return sorted(tuple(r) for r in published.read(spark, folder, "t").select("account_id", "period", "value").collect())


def test_groups_of_accounts_are_published_one_after_another(spark):
    folder = work_dir(spark, "test_published")
    _publish(spark, folder, [(1, 10), (2, 20)], [(1, "a"), (2, "a")])
    _publish(spark, folder, [(3, 30)], [(3, "a")])
    assert _stored(spark, folder) == [(1, "a", 10), (2, "a", 20), (3, "a", 30)]


def test_publishing_again_replaces_only_that_account_and_period(spark):
    folder = work_dir(spark, "test_published")
    _publish(spark, folder, [(1, 10), (2, 20)], [(1, "a"), (2, "a")])
    _publish(spark, folder, [(1, 11)], [(1, "b")])
    _publish(spark, folder, [(2, 21)], [(2, "a")])
    assert _stored(spark, folder) == [(1, "a", 10), (1, "b", 11), (2, "a", 21)]
    _publish(spark, folder, [], [(2, "a")])
    assert _stored(spark, folder) == [(1, "a", 10), (1, "b", 11)]


def test_accounts_without_a_period_are_kept(spark):
    folder = work_dir(spark, "test_published")
    _publish(spark, folder, [(1, 10)], [(1, None)])
    _publish(spark, folder, [(1, 12)], [(1, None)])
    assert [r.value for r in published.read(spark, folder, "t").collect()] == [12]


def test_runs_that_nobody_reads_are_listed(spark):
    folder = work_dir(spark, "test_published")
    _publish(spark, folder, [(1, 10), (2, 20)], [(1, "a"), (2, "a")])
    _publish(spark, folder, [(1, 11)], [(1, "a")])
    assert published.replaced(spark, folder).count() == 0  # account 2 still reads the first run
    _publish(spark, folder, [(1, 12), (2, 22)], [(1, "a"), (2, "a")])
    assert published.replaced(spark, folder).count() == 2


def test_plan_tables_replace_single_months(spark, tmp_path):
    source = pq.read_table(f"{data_dir('sf0.001')}/month_plan.parquet")
    for table in ("ua_export", "ua_accounts"):
        os.symlink(f"{data_dir('sf0.001')}/{table}.parquet", tmp_path / f"{table}.parquet")
    pq.write_table(source, tmp_path / "month_plan.parquet")
    before = jobs.plan_ingest(spark, str(tmp_path)).toPandas()
    # Only one account's sheets are delivered again, with half as many rows.
    account = source["account_id"][0].as_py()
    own = source.filter(pc.equal(source["account_id"], account))
    pq.write_table(own.slice(0, len(own) // 2), tmp_path / "month_plan.parquet")
    after = jobs.plan_ingest(spark, str(tmp_path)).toPandas()
    again = own.slice(0, len(own) // 2).to_pandas()
    months = set(again.plan_month)
    kept = before[(before.account_id != account) | ~before.plan_month.isin(months)]
    assert len(after[after.account_id != account]) == len(before[before.account_id != account])
    expected = plan.plan_channels(read_table(spark, str(tmp_path), "month_plan")).toPandas()
    assert_same_rows(after, pd.concat([kept, expected]), label="plans")
    folder = SharedInputs(spark, str(tmp_path)).stored_plans
    for name, query in (("revenue_targets", plan.revenue_targets), ("sentinel_problems", plan.sentinel_check)):
        stored = published.read(spark, folder, name).filter(F.col("account_id") == account).drop("period")
        assert {tuple(r) for r in query(read_table(spark, str(tmp_path), "month_plan")).collect()} <= {tuple(r) for r in stored.collect()}


def test_another_application_reads_the_newest_version(spark):
    folder = work_dir(spark, "test_tables")
    for n in (3, 5):
        published.replace(spark.range(n).withColumn("part", F.col("id") % 2), folder, "numbers", ["part"])
    assert published.latest(spark, folder, "numbers").count() == 5
