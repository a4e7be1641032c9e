"""Laws that hold whatever the data: independence of accounts, splits that add up, pacing,
forecast shape, backtest accuracy on series with a known answer, and edition republishing."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import export_row, write_inputs
from tests.conftest import data_dir
from tests.frames import assert_same_rows
from uapace import jobs
from uapace.operators import kpis
from uapace.plans.editions import publish_edition
from uapace.sinks import published
from uapace.sources import read_table

TABLES = ["ua_export", "ua_accounts", "month_plan", "export_batches"]


@pytest.fixture(scope="module")
def one_account(spark, tmp_path_factory):
    """sf0.001 restricted to its largest account."""
    base = data_dir("sf0.001")
    top = (
        read_table(spark, base, "ua_export").groupBy("account_id").count()
        .orderBy(F.desc("count")).first()["account_id"]
    )
    folder = str(tmp_path_factory.mktemp("one") / "in")
    for t in TABLES:
        read_table(spark, base, t).filter(F.col("account_id") == top).write.parquet(
            os.path.join(folder, f"{t}.parquet")
        )
    return top, folder


@pytest.mark.parametrize(
    "name", ["attainment", "yesterday_kpis", "weekly_attainment", "period_comparison", "plan_pacing"]
)
def test_an_account_does_not_depend_on_the_others(spark, one_account, name):
    top, folder = one_account
    alone = getattr(jobs, name)(spark, folder)
    within = getattr(jobs, name)(spark, data_dir("sf0.001")).filter(F.col("account_id") == top)
    assert_same_rows(alone.toPandas(), within.toPandas(), label=name)


def test_paid_and_organic_add_up_to_the_month_total(spark):
    base = data_dir("sf0.01")
    rows = kpis.mtd_rows(jobs.daily_facts(spark, base), jobs.as_of_date(spark, base))
    other = (
        rows.filter(~F.col("channel_type").isin("广告", "自然") | F.col("channel_type").isNull())
        .groupBy("account_id")
        .agg(F.sum("price").alias("other"))
    )
    checked = jobs.mtd_totals(spark, base).join(other, "account_id", "left").collect()
    assert checked
    for r in checked:
        rest = r.other or 0
        assert r.cumulate_ad_price + r.cumulate_or_price + rest == r.cumulate_all_price


def test_pacing_is_one_at_month_end(spark, tmp_path_factory):
    rows = [
        export_row(5, "spending", f"2021-04-{d:02d}", "广告", spending=10 + d, price=3 + d)
        for d in range(1, 31)
    ] + [
        export_row(5, "spending", f"2021-04-{d:02d}", "自然", price=2) for d in range(1, 31)
    ] + [export_row(5, "daily", "2021-04-30", "广告", "NetA", "X", 1, 1, 1, 1)]
    folder = write_inputs(spark, str(tmp_path_factory.mktemp("end") / "in"), rows, [], [5])
    pace = jobs.pacing_actuals_mode(spark, folder).collect()
    assert len(pace) == 1
    assert pace[0].plan_spend_complete == pytest.approx(1.0)
    assert pace[0].plan_price_complete == pytest.approx(1.0)
    assert pace[0].plan_ROI_complete == pytest.approx(1.0)
    curve = jobs.cumulative_curve(spark, folder).orderBy("dates").collect()
    assert curve[-1].cum_spend == pytest.approx(sum(10 + d for d in range(1, 31)))


def test_forecast_rows_cover_the_rest_of_the_month(spark):
    base = data_dir("sf0.01")
    forecasts = jobs.forecast_all_series(spark, base)
    days = jobs.forecast_dates(spark, base)
    modes = jobs.forecast_mode(spark, base).filter("forecast_mode").select("account_id")
    series = F.explode(F.array(*[F.lit(s) for s in ["spend", "ad_price", "or_price"]]))
    expected = days.join(modes, "account_id").select("account_id", series.alias("series"), "dates")
    got = forecasts.select("account_id", "series", "dates")
    assert got.exceptAll(expected).count() == 0
    assert expected.exceptAll(got).count() == 0
    assert forecasts.filter(F.col("value").isNull() | (F.col("value") < 0)).count() == 0


def test_backtest_of_a_repeating_cycle_is_exact(spark, tmp_path_factory):
    cycle = np.linspace(50, 80, 31)
    start = dt.date(2027, 10, 1)
    rows = []
    for i in range(140):
        day = (start + dt.timedelta(days=i)).isoformat()
        v = float(round(cycle[i % 31], 2))
        rows.append(export_row(9, "spending", day, spending=v))
        rows.append(export_row(9, "price", day, "广告", price=v))
        rows.append(export_row(9, "price", day, "自然", price=v))
    rows.append(export_row(9, "daily", (start + dt.timedelta(days=139)).isoformat(), "广告", "N", "R", 1, 1, 1, 1))
    folder = write_inputs(spark, str(tmp_path_factory.mktemp("cycle") / "in"), rows, [], [9])
    scores = {r.series: r for r in jobs.forecast_backtest(spark, folder).collect()}
    assert set(scores) == {"spend", "ad_price", "or_price"}
    for r in scores.values():
        assert r.n_days == 7
        assert r.wape < 1e-6, r


def test_republishing_a_day_keeps_one_copy(spark, tmp_path_factory):
    base = data_dir("sf0.001")
    out = str(tmp_path_factory.mktemp("editions"))
    publish_edition(spark, base, "daily", out)
    first = published.read(spark, f"{out}/daily", "cumulative_curve").count()
    publish_edition(spark, base, "daily", out)
    assert published.read(spark, f"{out}/daily", "cumulative_curve").count() == first > 0
    assert spark.read.parquet(os.path.join(out, "daily", "cumulative_curve")).count() == 2 * first


def test_plan_sheet_headers_become_plan_columns(spark, tmp_path):
    from uapace.operators.plan import plan_channels
    from uapace.sources.plan_sheets import read_plan_sheets

    sheet = tmp_path / "plan.csv"
    # a plan sheet made up for the test, with the planners' headers
    sheet.write_text(
        "渠道,地理区域,月预算,月导量,月充值金额,日均预算,日均导量,月ROI,周ROI,次留率,成本(CPI),预算占比,量级占比,充值占比\n"
        "NetA,中东T1,30000,15000,7500,1000,500,0.25,0.1,0.3,2,0.5,0.5,0.5\n"
        "月流水,,,,200000,,,,,,,,,\n",
        encoding="utf-8",
    )
    rows = read_plan_sheets(spark, [str(sheet)], 7, dt.date(2021, 4, 1), dt.datetime(2021, 3, 30))
    assert rows.schema.fieldNames()[:4] == ["account_id", "plan_month", "channel_name", "region"]
    channels = plan_channels(rows).collect()
    assert len(channels) == 1 and channels[0].month_spend == 30000 and channels[0].week_ROI == 0.1
