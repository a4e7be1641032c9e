"""Exact display strings of the KPIs and the digest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from uapace.operators import digest


def _kpis(spark, **values):
    names = [*digest.PERCENTAGES, *digest.AMOUNTS, *digest.VOLUMES, "spend_all_pct"]
    columns = [F.lit(values.get(n)).cast("double").alias(n) for n in names]
    key = [F.lit(7).alias("account_id"), F.lit(dt.date(2028, 2, 16)).alias("as_of"), F.lit("EUR").alias("currency")]
    return spark.range(1).select(*key, *columns)


def test_formats_cover_missing_zero_and_negative_values(spark):
    row = digest.format_kpis(
        _kpis(spark, time_progress=0.5517, price_all=999.5, price_or=1234.0, price_ad=-25000.0, num_dev_all=0.0, spend_all_pct=-0.25)
    ).first()
    assert (row.time_progress, row.ROI_complete) == ("55.2%", "n/a")
    assert (row.price_all, row.price_or, row.price_ad, row.spend_all) == ("999.50", "1.23k", "-2.50W", "n/a")
    assert (row.num_dev_all, row.spend_all_change) == ("0.0k", "down 25.0%")
    assert digest.format_kpis(_kpis(spark, spend_all_pct=0.0)).first().spend_all_change == "flat"


def test_digest_text(spark):
    values = dict.fromkeys(digest.PERCENTAGES, 0.5) | dict.fromkeys(digest.AMOUNTS, 2000.0) | dict.fromkeys(digest.VOLUMES, 3000.0)
    text = digest.daily_digest(digest.format_kpis(_kpis(spark, **values))).first().digest
    assert text == (
        "2028-02-16 | 50.0% of the month gone | amounts in EUR\n"
        "REVENUE  month 2.00k (50.0% of plan), pace 50.0%; day 2.00k\n"
        "  paid     month 2.00k (50.0%); day 2.00k\n"
        "  organic  month 2.00k (50.0%); day 2.00k\n"
        "  gross    month 2.00k (50.0% of target)\n"
        "SPEND    month 2.00k (50.0% of plan), pace 50.0%; day 2.00k, n/a\n"
        "RETURN   all 50.0% (50.0% of plan), paid 50.0% (50.0%), pace 50.0%\n"
        "DEVICES  day 3.0k: 50.0% organic, 50.0% partner, 50.0% core region"
    )
