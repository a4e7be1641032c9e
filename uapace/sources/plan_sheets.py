"""Delivered monthly plan sheets (CSV with the planners' headers) as plan table rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from uapace.sources.schemas import PLAN_SCHEMA
from uapace.sources.tables import read_csv_by_header

# header of each plan sheet column -> plan table column:
# channel, region, monthly budget, monthly volume, monthly revenue, daily budget, daily
# volume, monthly ROI, weekly ROI, next-day retention, cost per install, budget share,
# volume share, revenue share
PLAN_HEADERS = {
    "渠道": "channel_name",
    "地理区域": "region",
    "月预算": "month_spend",
    "月导量": "month_ndev",
    "月充值金额": "month_price",
    "日均预算": "spend_daily",
    "日均导量": "ndev_daily",
    "月ROI": "month_ROI",
    "周ROI": "week_ROI",
    "次留率": "retent_rate",
    "成本(CPI)": "cpi",
    "预算占比": "spend_share",
    "量级占比": "ndev_share",
    "充值占比": "price_share",
}


_TYPES = {f.name: f.dataType for f in PLAN_SCHEMA.fields}


def read_plan_sheets(
    spark: SparkSession,
    paths: Sequence[str],
    account_id: int | None = None,
    plan_month: dt.date | None = None,
    uploaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Read delivered plan sheets (CSV, UTF-8, header row) as plan table rows.

    Sheets are keyed by their columns ``account_id`` and ``plan_month``, or by the values given here
    where they have none. Columns are matched by header and unknown ones left out. NaN becomes
    null. A missing header or an unreadable number raises an error that names the sheet.
    """
    given = {"account_id": account_id, "plan_month": plan_month}
    headers = PLAN_HEADERS | {name: name for name, value in given.items() if value is None}
    sheet = StructType([StructField(header, _TYPES[name]) for header, name in headers.items()])
    rows = read_csv_by_header(spark, paths, sheet).withColumnsRenamed(headers)
    fixed = {name: value for name, value in given.items() if value is not None}
    fixed["uploaded_at"] = uploaded_at or dt.datetime.now(dt.timezone.utc)
    rows = rows.withColumns({name: F.lit(value).cast(_TYPES[name]) for name, value in fixed.items()})
    return rows.select(
        *[
            F.when(~F.isnan(name), F.col(name)).alias(name) if kind == DoubleType() else F.col(name)
            for name, kind in _TYPES.items()
        ]
    )
