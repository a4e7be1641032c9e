"""Work and memory that must not grow out of hand with the tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tests.builders import export_row
from uapace.functions import seasonal
from uapace.operators import curve, export, insights, kpis, split
from uapace.session import INPUT_A_PARTITION, fit_shuffles
from uapace.sources.schemas import EXPORT_SCHEMA


def _optimized(table) -> str:
    return table._jdf.queryExecution().optimizedPlan().toString()


def _exchanges(table, keys: str = "") -> int:
    physical = table._jdf.queryExecution().toString().split("Physical Plan")[-1]
    return physical.count(f"Exchange hashpartitioning({keys}")


def _versions(spark):
    days = [dt.datetime(2021, 4, day) for day in (1, 2, 3)]
    rows = [export_row(1, "daily", "2021-03-01", "ad", "a", "x", spend, 1, 1, 2, k, day) for k, (day, spend) in enumerate(zip(days, (5, 6, 9), strict=True))]
    rows += [rows[-1], export_row(1, "daily", "2021-03-02", None, None, None, 1, 1, 1, 1, 0, days[0])]
    return spark.createDataFrame(rows, EXPORT_SCHEMA).withColumn("day", F.to_date("dates"))


def test_restatements_shuffle_the_export_once(spark):
    found = export.restatements(_versions(spark))
    assert _exchanges(found) == 1
    (row,) = found.collect()
    assert (row.n_versions, row.spending_change, row.num_dev_change, row.price_change) == (3, 4, 0, 0)


def test_batch_audit_shuffles_keys_once(spark):
    batches = spark.createDataFrame(
        [(k, 1, dt.datetime(2021, 4, k + 1), None) for k in range(3)],
        "export_id long, account_id long, exported_at timestamp, received_at timestamp",
    )
    audit = export.batch_audit(batches, _versions(spark).withColumn("reason", F.lit(None).cast("string")))
    assert _exchanges(audit, "account_id") == 1
    assert {r.export_id: (r.n_rows, r.n_restating) for r in audit.collect()} == {0: (2, 0), 1: (1, 1), 2: (2, 2)}


def test_each_median_is_sorted_once(spark):
    first = dt.date(2021, 3, 1)
    # One channel that spends 10 to 12 a day, but 100 on the last.
    spent = [10 + day % 3 for day in range(20)] + [100]
    days = spark.createDataFrame(
        [(1, "a", first + dt.timedelta(k), v, 0, 0) for k, v in enumerate(spent)],
        "account_id long, channel_name string, dates date, spending int, num_dev int, price int",
    )
    as_of = spark.createDataFrame([(1, first + dt.timedelta(20))], "account_id long, as_of date")
    found = insights.unusual_days(days, as_of)
    plan = _optimized(found)
    assert plan.count("sort_array(") == 2 and "array_sort(" not in plan
    (row,) = found.collect()
    assert (row.dates, row.measure, row.value, row.usual, row.spread) == (first + dt.timedelta(20), "spending", 100, 11, 1)


def test_series_are_fitted_together(monkeypatch):
    rng = np.random.default_rng(5)
    series = [rng.normal(size=n).cumsum() + 50 for n in (90, 70, 81, 90)]
    calls = []
    own = seasonal._filter
    monkeypatch.setattr(seasonal, "_filter", lambda *a: calls.append(1) or own(*a))
    for lag in (1, 31):
        alone = [seasonal.fit_arma(x, lag) for x in series]
        calls.clear()
        together = seasonal.fit_armas(series, lag)
        assert len(calls) == 8
        for a, b in zip(alone, together, strict=True):
            np.testing.assert_allclose([a[k] for k in seasonal.FIELDS], [b[k] for k in seasonal.FIELDS], rtol=1e-9)


def test_a_fit_filters_each_series_once_for_all_autoregressions(monkeypatch):
    x, tried = np.random.default_rng(6).normal(size=90).cumsum(), []
    own = np.multiply
    monkeypatch.setattr(np, "multiply", lambda *a, **k: tried.append(a[0].size) or own(*a, **k))
    seasonal.fit_arma(x, 1)
    assert 0 < max(tried) <= 6 * 9  # places by moving averages, not pairs of coefficients


def test_series_of_one_length_are_decomposed_together(monkeypatch):
    rng = np.random.default_rng(7)
    histories = [rng.normal(size=n).cumsum() + 50 for n in (90, 75, 90, 90)]
    alone = [seasonal.fit_series([y], ["spend"])[0] for y in histories]
    shapes, own = [], seasonal.stl
    monkeypatch.setattr(seasonal, "stl", lambda y, *a: shapes.append(y.shape) or own(y, *a))
    together = seasonal.fit_series(histories, ["spend"] * 4)
    assert sorted(shapes) == [(1, 75), (3, 90)]
    for a, b in zip(alone, together, strict=True):
        np.testing.assert_allclose(a["adjusted"], b["adjusted"], rtol=1e-9)


def test_month_to_date_figures_shuffle_sums_alone(spark):
    day = dt.date(2028, 2, 20)
    facts = spark.createDataFrame(
        [(1, day - dt.timedelta(k), "a", "r", "x", 1, 2, 3, 4) for k in range(60)],
        "account_id long, dates date, channel_name string, region string, channel_type string,"
        " spending int, num_dev int, num_rech_dev int, price int",
    )
    as_of = spark.createDataFrame([(1, day)], "account_id long, as_of date")
    found = kpis.channel_region_actuals(facts, F.broadcast(as_of))
    assert _exchanges(found) == 1
    assert [(r.spending, r.num_dev, r.num_rech_dev, r.price) for r in found.collect()] == [(20, 40, 60, 80)]


def test_shuffles_grow_with_the_tables(spark):
    session = spark.newSession()
    first = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    fit_shuffles(session, 1000)
    assert session.conf.get(first, None) is None
    session.conf.set("spark.sql.shuffle.partitions", "8")
    fit_shuffles(session, 500 * INPUT_A_PARTITION)
    fit_shuffles(session, 300 * INPUT_A_PARTITION)
    assert session.conf.get(first) == "500"


def test_series_are_shuffled_once_for_their_histories(spark):
    rows = [(1, "spend", dt.date(2021, 3, day), value) for day, value in ((1, 5.0), (4, None), (5, 2.0), (9, 7.0))]
    training = spark.createDataFrame(rows, "account_id long, series string, dates date, value double")
    as_of = spark.createDataFrame([(1, dt.date(2021, 3, 7))], "account_id long, as_of date")
    spine = split.series_date_spine(training, F.broadcast(as_of))
    found = curve.histories(spine)
    assert _exchanges(found) == 1
    assert found.first()["values"] == [5, 0, 0, 0, 2, 0, 0]
    assert [r.dates.day for r in spine.filter("filled").orderBy("dates").collect()] == [2, 3, 4, 6, 7]


def test_a_large_account_is_not_one_task(spark):
    session = spark.newSession()
    for key, value in {
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "8",
        "adaptive.autoBroadcastJoinThreshold": "-1",
        "adaptive.advisoryPartitionSizeInBytes": "4k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "adaptive.skewJoin.skewedPartitionFactor": "2",
    }.items():
        session.conf.set(f"spark.sql.{key}", value)
    cut = dt.datetime(2021, 4, 1)
    rows = [export_row(1 if k % 10 else k, "daily", "2021-03-01", "ad", f"c{k}", "x", k, 1, 1, 2, 0, cut) for k in range(4000)]
    accounts = session.range(4000).withColumnRenamed("id", "account_id")
    delivered = session.createDataFrame(rows, EXPORT_SCHEMA).repartition(8)
    found = export.current(export.ingest(delivered, accounts))
    assert len(found.collect()) == 4000
    assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()


def test_days_are_summed_before_accounts_are_joined(spark):
    day = dt.date(2021, 3, 5)
    rows = [(1, "spending", "ad", day - dt.timedelta(k % 3), 2, 0) for k in range(30)] + [(1, "spending", "ad", day + dt.timedelta(1), 9, 0)]
    current = spark.createDataFrame(rows, "account_id long, category string, channel_type string, day date, spending int, price int")
    as_of = spark.createDataFrame([(1, day)], "account_id long, as_of date")
    mode = spark.createDataFrame([(1, True)], "account_id long, forecast_mode boolean")
    found = split.training_series(current, as_of, mode)
    plan = _optimized(found)
    assert plan.index("Join") < plan.index("Aggregate")
    assert sorted((r.series, r.dates.day, r.value) for r in found.collect()) == [("spend", 3, 20.0), ("spend", 4, 20.0), ("spend", 5, 20.0)]
