"""Export rows made up for the tests: versions, validation and delivered CSV files."""

from __future__ import annotations

import datetime as dt

import pytest

from uapace.operators import export
from uapace.plans.inputs import SharedInputs
from uapace.session import work_dir
from uapace.sources.schemas import EXPORT_SCHEMA
from uapace.sources.tables import read_export_files
from uapace.streaming import current as stream

BIG = 9007199254740992  # from here on, neighbouring ids are one and the same float


def _rows(spark, *rows):
    base = dict.fromkeys(EXPORT_SCHEMA.names) | {"export_id": 1, "category": "daily", "dates": "2028-02-01"}
    made = [tuple((base | r)[n] for n in EXPORT_SCHEMA.names) for r in rows]
    return spark.createDataFrame(made, EXPORT_SCHEMA)


def _at(hour):
    return dt.datetime(2028, 2, 2, hour)


def test_a_heavily_repeated_key_keeps_its_newest_version_once(spark):
    old = [{"account_id": 1, "num_dev": n, "exported_at": _at(1)} for n in range(500)]
    new = [{"account_id": 1, "num_dev": 7, "exported_at": _at(2)}] * 500
    kept = export.current(_rows(spark, *old, *new))
    assert kept._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert [r.num_dev for r in kept.collect()] == [7]


def test_a_line_break_after_a_date_is_refused(spark):
    rows = _rows(
        spark,
        {"account_id": 1, "category": "month_amount", "dates": "21\n", "exported_at": _at(1)},
        {"account_id": 1, "dates": "2028-02-01\n", "exported_at": _at(1)},
        {"account_id": 1, "category": "month_amount", "dates": "21", "exported_at": _at(1)},
    )
    accounts = spark.createDataFrame([(1,)], "account_id long")
    assert sorted(str(r.reason) for r in export.flag_rows(rows, accounts).collect()) == ["None", "bad_dates", "bad_dates"]


def test_only_real_days_in_full_form_are_valid(spark):
    days = ["2028-02-29", "2027-02-29", "0000-01-01", "0001-01-01", "9999-12-31", "2028-2-01", " 2028-02-01", "2028-02-01T00", "2028-00-10"]
    weeks = ["2028-02-06~2028-02-12", "2028-02-06~2028-02-30", "0000-01-01~2028-02-12", "2028-02-06 2028-02-12"]
    made = [{"dates": d} for d in days] + [{"dates": w, "category": "weekly"} for w in weeks]
    rows = _rows(spark, *({"account_id": 1, "exported_at": _at(1)} | r for r in made))
    kept = export.ingest(rows, spark.createDataFrame([(1,)], "account_id long"))
    assert {r.dates: str(r.day) for r in kept.collect()} == {
        "2028-02-29": "2028-02-29", "0001-01-01": "0001-01-01", "9999-12-31": "9999-12-31", "2028-02-06~2028-02-12": "None"
    }


def test_the_current_export_needs_no_ingest_table(spark, tmp_path):
    _rows(spark, {"account_id": 1, "exported_at": _at(1)}, {"account_id": 2, "exported_at": _at(1)}).write.parquet(str(tmp_path / "ua_export.parquet"))
    spark.createDataFrame([(1,)], "account_id long").write.parquet(str(tmp_path / "ua_accounts.parquet"))
    inputs = SharedInputs(spark, str(tmp_path))
    assert [r.account_id for r in inputs.current.collect()] == [1]
    assert "ingested" not in vars(inputs)


def test_streamed_ids_beyond_double_precision_stay_apart(spark):
    inbox, store = work_dir(spark, "test_inbox"), work_dir(spark, "test_stream")
    accounts = spark.createDataFrame([(BIG,), (BIG + 1,)], "account_id long")
    first = _rows(spark, {"account_id": BIG, "num_dev": 1, "exported_at": _at(1)}, {"account_id": BIG + 1, "num_dev": None, "exported_at": _at(1)})
    first.write.parquet(f"{inbox}/1")
    stream.receive(spark, f"{inbox}/*", store)
    _rows(spark, {"account_id": BIG, "num_dev": 2, "exported_at": _at(2)}).write.parquet(f"{inbox}/2")
    stream.receive(spark, f"{inbox}/*", store)
    kept = export.current(export.ingest(stream.received_rows(spark, store), accounts)).collect()
    assert sorted((r.account_id, r.num_dev) for r in kept) == [(BIG, 2), (BIG + 1, None)]


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    names = list(EXPORT_SCHEMA.names)
    values = {"account_id": "7", "export_id": "70", "category": "daily", "num_dev": "10", "num_rech_dev": "1", "exported_at": "2028-02-02T08:00:00Z"}
    for order, name in ((names, "a.csv"), (names[::-1], "b 100%.csv")):
        (tmp_path / name).write_text(",".join(order) + "\n" + ",".join(values.get(n, "") for n in order) + "\n", encoding="utf-8")
    rows = read_export_files(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b 100%.csv")], "csv").collect()
    assert [(r.account_id, r.num_dev, r.num_rech_dev) for r in rows] == [(7, 10, 1)] * 2
    (tmp_path / "c.csv").write_text("account_id\n7\n", encoding="utf-8")
    with pytest.raises(ValueError, match="num_dev"):
        read_export_files(spark, [str(tmp_path / "c.csv")], "csv")
