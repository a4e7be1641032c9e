"""Small input tables written by tests, with the library's declared schemas."""

from __future__ import annotations

import datetime as dt
import decimal
import os

from uapace.sources.schemas import ACCOUNTS_SCHEMA, BATCHES_SCHEMA, EXPORT_SCHEMA, PLAN_SCHEMA

EXPORTED = dt.datetime(2021, 4, 3, 6, 0, 0)


def money(v):
    return None if v is None else decimal.Decimal(str(v)).quantize(decimal.Decimal("0.01"))


def export_row(account, category, dates, channel_type=None, channel_name=None, region=None,
               spending=None, num_dev=None, num_rech_dev=None, price=None,
               export_id=1, exported_at=EXPORTED):
    return (account, export_id, category, dates, channel_type, channel_name, region,
            money(spending), num_dev, num_rech_dev, money(price),
            None, None, None, None, None, None, None, None, None, None, exported_at)


def plan_row(account, month, channel, region, month_spend=None, month_ndev=None, month_price=None,
             spend_daily=None, ndev_daily=None, week_roi=None):
    return (account, month, channel, region, money(month_spend), month_ndev, money(month_price),
            money(spend_daily), ndev_daily, None, week_roi, None, None, None, None, None,
            dt.datetime(2021, 3, 30))


def write_inputs(spark, folder, export_rows, plan_rows, accounts, batches=None):
    """Write the four input tables under ``folder`` and return it."""
    os.makedirs(folder, exist_ok=True)
    tables = {
        "ua_export": spark.createDataFrame(export_rows, EXPORT_SCHEMA),
        "month_plan": spark.createDataFrame(plan_rows, PLAN_SCHEMA),
        "ua_accounts": spark.createDataFrame(
            [(a, f"account {a}", "app", "USD", "UTC", dt.datetime(2020, 1, 1), True) for a in accounts],
            ACCOUNTS_SCHEMA,
        ),
        "export_batches": spark.createDataFrame(batches or [], BATCHES_SCHEMA),
    }
    for name, frame in tables.items():
        frame.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
