"""Readers for the export, plan, batch and account tables, always with a declared schema."""

from uapace.sources.schemas import (
    ACCOUNTS_SCHEMA,
    BATCHES_SCHEMA,
    EXPORT_SCHEMA,
    PLAN_SCHEMA,
)
from uapace.sources.plan_sheets import read_plan_sheets
from uapace.sources.tables import read_export_files, read_table

__all__ = [
    "ACCOUNTS_SCHEMA",
    "BATCHES_SCHEMA",
    "EXPORT_SCHEMA",
    "PLAN_SCHEMA",
    "read_export_files",
    "read_plan_sheets",
    "read_table",
]
