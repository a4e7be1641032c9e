"""Week assignment at month boundaries, and reading delivered export files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from uapace.operators import calendar, weekly
from uapace.sources import read_export_files, read_plan_sheets
from uapace.sources.plan_sheets import PLAN_HEADERS
from uapace.sources.tables import CSV_FORMAT, read_csv_by_header

D = dt.date


@pytest.mark.parametrize(
    "as_of_day, week0_start, week0_plan",
    [
        (D(2021, 4, 3), D(2021, 3, 28), D(2021, 3, 1)),  # Saturday: four of its days are in March
        (D(2021, 4, 4), D(2021, 3, 28), D(2021, 3, 1)),  # Sunday editions the week just ended
        (D(2021, 4, 10), D(2021, 4, 4), D(2021, 4, 1)),  # the first week wholly in April
        (D(2021, 3, 6), D(2021, 2, 28), D(2021, 3, 1)),  # only one day is in February
        (D(2028, 2, 29), D(2028, 2, 27), D(2028, 2, 1)),  # a leap day (Tuesday): the current week
        (D(2028, 1, 1), D(2027, 12, 26), D(2027, 12, 1)),  # new year: December's plan
    ],
)
def test_week_zero_and_its_plan_month(spark, as_of_day, week0_start, week0_plan):
    as_of = spark.createDataFrame([(1, as_of_day, as_of_day)], "account_id long, as_of date, period_as_of date")
    weeks = calendar.trailing_weeks(as_of)
    rows = {r.week_index: r for r in weeks.collect()}
    assert sorted(rows) == [0, 1, 2, 3, 4]
    assert rows[0].week_start == week0_start and rows[0].week_end == week0_start + dt.timedelta(days=6)
    assert rows[0].week_start.weekday() == 6  # always a Sunday
    assert rows[4].week_start == week0_start - dt.timedelta(days=28)
    assert rows[0].week_category == "本周" and rows[4].week_category == "前四周"
    totals = spark.createDataFrame([], "account_id long, plan_month date, week_spend double, "
                                       "week_ndev double, week_or_ndev double, week_ad_price double")
    targets = {r.week_index: r for r in weekly.weekly_targets(weeks, as_of, totals).collect()}
    assert targets[0].plan_month == week0_plan
    month = as_of_day.replace(day=1)
    previous = (month - dt.timedelta(days=1)).replace(day=1)
    assert {r.plan_month for r in targets.values()} <= {month, previous}


def test_forecast_days_stop_at_month_end(spark):
    as_of = spark.createDataFrame(
        [(1, D(2028, 2, 27)), (2, D(2028, 2, 29)), (3, D(2027, 12, 31))], "account_id long, as_of date"
    )
    days = calendar.forecast_dates(calendar.month_calendar(as_of)).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("dates").alias("last")
    )
    got = {r.account_id: (r.n, r.last) for r in days.collect()}
    assert got == {1: (2, D(2028, 2, 29))}


# a delivered export file made up for the test
CSV = (
    "account_id,export_id,category,dates,channel_type,channel_name,region,spending,num_dev,"
    "num_rech_dev,price,cum_rech_ndev_week1,cum_rech_ndev_week2,cum_rech_ndev_week3,"
    "cum_rech_ndev_week4,cum_rech_ndev_week5,cum_price_week1,cum_price_week2,cum_price_week3,"
    "cum_price_week4,cum_price_week5,exported_at\n"
    "7,70,daily,2028-02-01,广告,NetA,中东T1,12.50,10,1,3.25,,,,,,,,,,,2028-02-02T08:00:00Z\n"
    "7,70,daily,2028-02-02,自然,自然渠道,,0.00,4,,1.10,,,,,,,,,,,2028-02-02T08:00:00Z\n"
)


def test_csv_export_is_read_with_the_declared_schema(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(CSV, encoding="utf-8")
    rows = read_export_files(spark, [str(path)], "csv")
    assert dict(rows.dtypes)["spending"] == "decimal(18,2)"
    got = rows.orderBy("dates").collect()
    assert [r.channel_type for r in got] == ["广告", "自然"]
    assert got[1].region is None and got[1].num_rech_dev is None
    assert str(got[0].spending) == "12.50"


def test_malformed_or_missing_export_files_fail_loudly(spark, tmp_path):
    bad = tmp_path / "bad.csv"
    bad.write_text(CSV.replace("12.50", "twelve"), encoding="utf-8")
    with pytest.raises(Exception):
        read_export_files(spark, [str(bad)], "csv").collect()
    with pytest.raises(Exception):
        read_export_files(spark, [str(tmp_path / "missing.csv")], "csv").collect()
    with pytest.raises(ValueError):
        read_export_files(spark, [], "csv")


def test_columns_are_matched_by_name_and_texts_survive(spark, tmp_path):
    # values made up for the test
    texts = {1: None, 2: "", 3: ' "a", b\\ ', 4: "two\r\nlines", 5: "é中", 6: "null"}
    kind = StructType([StructField("id", LongType()), StructField("text", StringType())])
    paths = []
    for part, columns in enumerate([["id", "text"], ["text", "more", "id"]]):
        own = [(i, t) for i, t in texts.items() if i % 2 == part]
        paths.append(str(tmp_path / f"part{part}"))
        rows = spark.createDataFrame(own, kind).withColumn("more", F.lit("x")).select(columns)
        rows.write.options(**CSV_FORMAT, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(paths[-1])
    assert dict(read_csv_by_header(spark, paths, kind).collect()) == texts
    with pytest.raises(ValueError, match="part0.* lacks the columns more"):
        read_csv_by_header(spark, paths, StructType([*kind, StructField("more", StringType())]))


def test_an_unreadable_plan_number_names_its_sheet(spark, tmp_path):
    sheet = tmp_path / "april.csv"
    numbers = ",".join(["1"] * (len(PLAN_HEADERS) - 2))
    sheet.write_text(f"{','.join(PLAN_HEADERS)}\nNetA,T1,{numbers}\n", encoding="utf-8")
    month = D(2021, 4, 1)
    assert read_plan_sheets(spark, [str(sheet)], 7, month).first().month_ndev == 1
    sheet.write_text(sheet.read_text(encoding="utf-8").replace("T1,1", "T1,one"), encoding="utf-8")
    with pytest.raises(Exception, match="april.csv"):
        read_plan_sheets(spark, [str(sheet)], 7, month).collect()
