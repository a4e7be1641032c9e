"""Declared schemas of the input tables.

Inputs are never read with an inferred schema: a file whose columns do not fit these types
fails the read instead of silently turning into strings.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
COUNT = T.LongType()

COHORT_PAYER_COLUMNS = [f"cum_rech_ndev_week{n}" for n in range(1, 6)]
COHORT_REVENUE_COLUMNS = [f"cum_price_week{n}" for n in range(1, 6)]

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("account_id", COUNT),
        T.StructField("export_id", COUNT),
        T.StructField("category", T.StringType()),
        T.StructField("dates", T.StringType()),
        T.StructField("channel_type", T.StringType()),
        T.StructField("channel_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("spending", MONEY),
        T.StructField("num_dev", COUNT),
        T.StructField("num_rech_dev", COUNT),
        T.StructField("price", MONEY),
        *[T.StructField(c, COUNT) for c in COHORT_PAYER_COLUMNS],
        *[T.StructField(c, MONEY) for c in COHORT_REVENUE_COLUMNS],
        T.StructField("exported_at", T.TimestampType()),
    ]
)

PLAN_SCHEMA = T.StructType(
    [
        T.StructField("account_id", COUNT),
        T.StructField("plan_month", T.DateType()),
        T.StructField("channel_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("month_spend", MONEY),
        T.StructField("month_ndev", COUNT),
        T.StructField("month_price", MONEY),
        T.StructField("spend_daily", MONEY),
        T.StructField("ndev_daily", T.DoubleType()),
        T.StructField("month_ROI", T.DoubleType()),
        T.StructField("week_ROI", T.DoubleType()),
        T.StructField("retent_rate", T.DoubleType()),
        T.StructField("cpi", T.DoubleType()),
        T.StructField("spend_share", T.DoubleType()),
        T.StructField("ndev_share", T.DoubleType()),
        T.StructField("price_share", T.DoubleType()),
        T.StructField("uploaded_at", T.TimestampType()),
    ]
)

BATCHES_SCHEMA = T.StructType(
    [
        T.StructField("export_id", COUNT),
        T.StructField("account_id", COUNT),
        T.StructField("file_name", T.StringType()),
        T.StructField("file_format", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

ACCOUNTS_SCHEMA = T.StructType(
    [
        T.StructField("account_id", COUNT),
        T.StructField("account_name", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)

SCHEMAS = {
    "ua_export": EXPORT_SCHEMA,
    "month_plan": PLAN_SCHEMA,
    "export_batches": BATCHES_SCHEMA,
    "ua_accounts": ACCOUNTS_SCHEMA,
}
