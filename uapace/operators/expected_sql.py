"""Expected-result SQL (DuckDB dialect) stating what each deterministic result table returns.

Each ``sql/<name>.sql`` file is the final SELECT of one result table. Files whose name starts
with ``_`` are shared building blocks (validated rows, current rows, as-of days, plan rows);
:func:`expected_sql` prepends them as common table expressions. The tables ``ua_export``,
``ua_accounts``, ``month_plan`` and ``export_batches`` are expected as views of those names.
These statements exist to test the Spark jobs against an independent formulation.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# (name of the common table expression, file it is read from), in dependency order
BUILDING_BLOCKS = [
    ("flagged_export", "_flagged_export"),
    ("valid_export", "_valid_export"),
    ("current_export", "_current_export"),
    ("as_of_dates", "_as_of"),
    ("facts", "_facts"),
    ("plan_channels", "_plan_channels"),
    ("sentinels", "_sentinels"),
    ("this_month_plan", "_this_month_plan"),
    ("mtd_totals_base", "_mtd_totals"),
    ("target_totals_base", "_target_totals"),
    ("channel_region_actuals_base", "_channel_region_actuals"),
    ("daily_totals_base", "_daily_totals"),
    ("as_of_day", "_as_of_day"),
    ("day_over_day_base", "_day_over_day"),
    ("training", "_training"),
    ("weekly_plan_totals_base", "_weekly_plan_totals"),
    ("weekly_targets_base", "_weekly_targets"),
    ("revenue_vs_target_base", "_revenue_vs_target"),
    ("actuals_curve_base", "_actuals_curve"),
]


def _read(stem: str) -> str:
    return (SQL_DIR / f"{stem}.sql").read_text(encoding="utf-8").strip().rstrip(";")


def available() -> list[str]:
    """Names of the result tables that have expected-result SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def expected_sql(name: str) -> str:
    """The complete statement for result table ``name``."""
    lines = _read(name).splitlines()
    comments = [line for line in lines if line.startswith("--")]
    body = "\n".join(line for line in lines if not line.startswith("--")).strip()
    blocks = ",\n".join(f"{cte} AS (\n{_read(stem)}\n)" for cte, stem in BUILDING_BLOCKS)
    if body[:4].upper() == "WITH":
        # the statement's own common table expressions follow the shared ones
        return "\n".join(comments) + f"\nWITH {blocks},\n{body[4:].lstrip()}"
    return "\n".join(comments) + f"\nWITH {blocks}\n{body}"
