"""Command line: build and publish a edition for every account of an input folder.

    python -m uapace daily   --input /data/ua --out /editions
    python -m uapace weekly  --input /data/ua --out /editions
    python -m uapace monthly --input /data/ua --out /editions
    python -m uapace table attainment --input /data/ua --out /editions/attainment

A single table goes to a new folder (an existing one is an error); editions
are appended as a new run and read back with ``uapace.sinks.published.read``.

The input folder holds ``ua_export``, ``ua_accounts``, ``month_plan`` and ``export_batches``
as Parquet. Use ``spark-submit`` with your cluster's settings; ``spark.checkpoint.dir`` must
name a shared folder.
"""

from __future__ import annotations

import argparse

from uapace import jobs
from uapace.plans.editions import publish_edition
from uapace.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="uapace")
    parser.add_argument("kind", choices=["daily", "weekly", "monthly", "table"])
    parser.add_argument("name", nargs="?", help="table name when kind is 'table'")
    parser.add_argument("--input", required=True)
    parser.add_argument("--out", required=True)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.kind == "table":
        job = getattr(jobs, args.name or "", None)
        if job is None:
            parser.error(f"unknown table {args.name!r}")
        job(spark, args.input).write.mode("errorifexists").parquet(args.out)
        return
    publish_edition(spark, args.input, args.kind, args.out).groupBy("table_name").sum("n_rows").show()


if __name__ == "__main__":
    main()
