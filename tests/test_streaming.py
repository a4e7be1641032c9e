"""The streamed export: restarts, late rows, late accounts and rewritten files."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.frames import assert_same_rows
from uapace.operators import export, kpis
from uapace.plans.inputs import SharedInputs
from uapace.session import work_dir
from uapace.sources import read_table
from uapace.streaming import current as stream
from uapace.streaming import day_totals


def _deliver(frame, folder, name):
    frame.coalesce(1).write.parquet(os.path.join(folder, name))


def test_restart_neither_loses_nor_double_counts(spark):
    base = data_dir("sf0.001")
    rows = read_table(spark, base, "ua_export")
    accounts = read_table(spark, base, "ua_accounts")
    newest = rows.agg(F.max("exported_at")).first()[0]
    # the newest batch arrives first, older batches (and a repeat of it) only after a restart
    first = rows.filter(F.col("exported_at") == newest)
    second = rows.filter(F.col("exported_at") < newest).unionByName(first.limit(50))
    inbox, store = work_dir(spark, "test_inbox"), work_dir(spark, "test_stream")

    _deliver(first, inbox, "part-1")
    stream.receive(spark, f"{inbox}/*", store)
    day_totals.update(spark, store)
    after_first = export.current(export.ingest(stream.received_rows(spark, store), accounts))
    expected_first = export.current(export.ingest(first, accounts))
    assert_same_rows(after_first.toPandas(), expected_first.toPandas(), label="first delivery")

    _deliver(second, inbox, "part-2")
    for _ in range(2):
        stream.receive(spark, f"{inbox}/*", store)
    received = stream.received_rows(spark, store)
    assert received.count() == first.count() + second.count()
    valid = export.ingest(received, accounts)
    expected = export.current(export.ingest(rows, accounts))
    assert_same_rows(export.current(valid).toPandas(), expected.toPandas(), label="resumed")
    assert export.quarantine(received, accounts).count() == export.quarantine(first, accounts).count() + export.quarantine(second, accounts).count()

    facts = expected.filter(F.col("category") == "daily")
    batch_totals = facts.groupBy("account_id", F.col("day").alias("dates")).agg(
        F.coalesce(F.sum("spending"), F.lit(0)).cast("decimal(28,2)").alias("spending"),
        F.coalesce(F.sum("num_dev"), F.lit(0)).alias("num_dev"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(28,2)").alias("price"),
    )
    for _ in range(2):
        day_totals.update(spark, store)
    days = day_totals.read(spark, store, accounts)
    assert_same_rows(day_totals.daily_totals(days).toPandas(), batch_totals.toPandas(), label="daily totals")


def test_rewritten_files_and_late_accounts_count(spark, tmp_path):
    base = data_dir("sf0.001")
    accounts = pq.read_table(f"{base}/ua_accounts.parquet")
    rows = pq.read_table(f"{base}/ua_export.parquet")
    half = len(rows) // 2
    # The second version of the file withdraws rows, the third brings all; most accounts join last.
    for some, known in ((rows.slice(0, half), 2), (rows.slice(half // 2), 2), (rows, len(accounts))):
        pq.write_table(some, tmp_path / "ua_export.parquet")
        pq.write_table(accounts.slice(0, known), tmp_path / "ua_accounts.parquet")
        inputs = SharedInputs(spark, str(tmp_path))
        assert_same_rows(export.current(inputs.streamed).toPandas(), inputs.current.toPandas(), label=f"{len(some)} rows, {known} accounts")
        days, mtd = inputs.streamed_days, kpis.mtd_totals(inputs.facts, inputs.as_of).join(inputs.as_of, "account_id")
        totals = kpis.daily_totals(inputs.summary, inputs.as_of).drop("is_as_of")
        assert_same_rows(day_totals.daily_totals(days).toPandas(), totals.toPandas(), label=f"daily totals, {known} accounts")
        streamed = day_totals.mtd_totals(days)
        assert_same_rows(streamed.toPandas(), mtd.select(streamed.columns).toPandas(), label=f"month to date, {known} accounts")
    assert SharedInputs(spark, str(tmp_path)).streamed.count() == inputs.valid.count()


def test_files_much_older_than_the_newest_are_read(spark, tmp_path):
    rows = pq.read_table(f"{data_dir('sf0.001')}/ua_export.parquet")
    store, half = work_dir(spark, "test_stream"), len(rows) // 2
    for name, part, days in (("new", rows.slice(0, half), 0), ("old", rows.slice(half), 400)):
        pq.write_table(part, tmp_path / f"{name}.parquet")
        os.utime(tmp_path / f"{name}.parquet", (time.time() - days * 86400,) * 2)
        stream.receive(spark, str(tmp_path), store)
    assert stream.received_rows(spark, store).count() == len(rows)
