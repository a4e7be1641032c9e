"""A worked example with hand-computed answers, plus odd rows that must not change them."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.builders import export_row, plan_row, write_inputs
from uapace import jobs

PAID, ORGANIC = "广告", "自然"
A = 11
APRIL, MARCH = dt.date(2021, 4, 1), dt.date(2021, 3, 1)

DAILY = [
    ("2021-04-01", PAID, "NetA", "中东T1", 1000, 500, 10, 200),
    ("2021-04-01", PAID, "商务", "Other", 200, 100, 2, 40),
    ("2021-04-01", ORGANIC, "自然渠道", "中东T1", 0, 400, 6, 160),
    ("2021-04-02", PAID, "NetA", "中东T1", 1200, 600, 12, 300),
    ("2021-04-02", PAID, "商务", "Other", 300, 150, 3, 60),
    ("2021-04-02", ORGANIC, "自然渠道", "中东T1", 0, 200, 5, 100),
    ("2021-04-02", ORGANIC, "自然渠道", "Other", 0, 50, 1, 40),
]

PLAN = [
    plan_row(A, APRIL, "NetA", "中东T1", 30000, 15000, 7500, 1000, 500.0, 0.10),
    plan_row(A, APRIL, "商务", "Other", 6000, 3000, 1500, 200, 100.0, 0.05),
    plan_row(A, APRIL, "NetB", "Other", 9000, 3000, 1800, 300, 100.0, 0.10),
    plan_row(A, APRIL, "自然渠道", "中东T1", 0, 9000, 4200, 0, 300.0, None),
    plan_row(A, APRIL, "月流水", None, month_price=200000),
    plan_row(A, MARCH, "NetA", "中东T1", 31000, 12400, 7750, 1000, 400.0, 0.10),
    plan_row(A, MARCH, "自然渠道", "中东T1", 0, 6200, 3100, 0, 200.0, None),
    plan_row(A, MARCH, "月流水", None, month_price=180000),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [export_row(A, "daily", d, t, c, r, s, n, p_, pr) for d, t, c, r, s, n, p_, pr in DAILY]
    late = dt.datetime(2021, 4, 4, 9, 0, 0)
    rows += [
        # made-up dirty rows: an exact repeat, a superseded version later restated, a
        # mis-cased category, a channel type with a trailing space and a missing region
        export_row(A, "daily", *DAILY[0][:4], *DAILY[0][4:]),
        export_row(A, "daily", "2021-03-31", PAID, "NetA", "中东T1", 999, 9, 1, 9),
        export_row(A, "daily", "2021-03-31", PAID, "NetA", "中东T1", 900, 450, 9, 180,
                   export_id=2, exported_at=late),
        export_row(A, "Daily", "2021-04-02", PAID, "NetA", "中东T1", 5, 5, 5, 5),
        export_row(A, "daily", "2021-03-30", "广告 ", "NetC", None, 70, 7, 0, 0),
        export_row(A, "month_amount", "2", "this_month", num_rech_dev=30, price=12000),
    ]
    return write_inputs(spark, str(tmp_path_factory.mktemp("worked") / "in"), rows, PLAN, [A])


def one(frame):
    rows = frame.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def test_calendar(spark, folder):
    assert one(jobs.as_of_date(spark, folder))["as_of"] == dt.date(2021, 4, 2)
    assert len(jobs.forecast_dates(spark, folder).collect()) == 28
    prev = one(jobs.previous_month(spark, folder))
    assert (prev["last_month_start"], prev["last_month_days"]) == (MARCH, 31)


def test_targets_totals_and_attainment(spark, folder):
    t = one(jobs.target_totals(spark, folder))
    assert (t["month_spend_target"], t["month_ndev_target"], t["month_price_target"]) == (45000, 30000, 15000)
    assert (t["ad_price_target"], t["or_price_target"]) == (10800, 4200)
    assert t["month_ROI_target"] == pytest.approx(1 / 3) and t["ad_ROI_target"] == pytest.approx(0.24)
    m = one(jobs.mtd_totals(spark, folder))
    assert (m["cumulate_spend"], m["cumulate_all_price"]) == (2700, 900)
    assert (m["cumulate_ad_price"], m["cumulate_or_price"]) == (600, 300)
    a = one(jobs.attainment(spark, folder))
    expected = {"spend_complete": 0.06, "price_complete": 0.06, "ROI_complete": 1.0,
                "ad_price_complete": 0.055556, "or_price_complete": 0.071429, "ad_ROI_complete": 0.925926}
    for k, v in expected.items():
        assert a[k] == pytest.approx(v, abs=1e-6), k


def test_as_of_day(spark, folder):
    y = one(jobs.yesterday_kpis(spark, folder))
    assert (y["spend_all"], y["num_dev_all"], y["price_all"]) == (1500, 1000, 500)
    assert (y["price_ad"], y["price_or"]) == (360, 140)
    assert (y["num_dev_or"], y["num_dev_bu"], y["num_dev_core"]) == (250, 150, 800)
    assert (y["num_dev_or_core"], y["num_dev_ad_core"]) == (200, 600)
    assert y["spend_all_pct"] == pytest.approx(0.25) and y["num_dev_all_pct"] == pytest.approx(0.0)
    mix = one(jobs.volume_mix(spark, folder))
    assert (mix["or_share"], mix["bu_share"], mix["core_share"]) == pytest.approx((0.25, 0.15, 0.8))


def test_restated_row_replaces_its_older_version(spark, folder):
    days = {r.dates: r for r in jobs.daily_totals(spark, folder).collect()}
    assert days[dt.date(2021, 3, 31)].spending == 900
    assert days[dt.date(2021, 4, 1)].spending == 1200  # the exact repeat counts once
    quarantined = jobs.export_quarantine(spark, folder).collect()
    assert [r.reason for r in quarantined] == ["bad_category"]
    types = {r.channel_type for r in jobs.channel_type_daily(spark, folder).collect()}
    assert types == {PAID, ORGANIC, "广告 "}


def test_plan_against_actuals(spark, folder):
    rows = {r.channel_name: r for r in jobs.target_vs_actual(spark, folder).collect()}
    assert set(rows) == {"NetA", "商务", "NetB", "自然渠道"}
    assert rows["NetB"].spending is None and rows["NetA"].spending == 2200
    unplanned = [(r.channel_name, r.region) for r in jobs.unplanned_actuals(spark, folder).collect()]
    assert unplanned == [("自然渠道", "Other")]


def test_weekly_plan_totals(spark, folder):
    got = {r.plan_month: r for r in jobs.weekly_plan_totals(spark, folder).collect()}
    april, march = got[APRIL], got[MARCH]
    assert (april.week_spend, april.week_ndev, april.week_or_ndev) == pytest.approx((10500, 7000, 2100))
    assert april.week_ad_price == pytest.approx(980)
    assert (march.week_spend, march.week_ndev, march.week_or_ndev) == pytest.approx((7000, 4200, 1400))
    assert march.week_ad_price == pytest.approx(700)


def test_month_summary_without_forecast(spark, folder):
    s = one(jobs.month_summary_daily(spark, folder))
    assert (s["dates"], s["now_days"], s["price"], s["total_days"]) == (dt.date(2021, 4, 2), 2, 12000, 30)
    assert s["amount_target"] == 200000 and s["month_amount_complete"] == pytest.approx(0.06)
