"""Column expressions shared by the operators; all run inside Spark's generated code."""

from uapace.functions.columns import clamp_non_negative, ratio, sum_or_zero, sum_where

__all__ = ["clamp_non_negative", "ratio", "sum_or_zero", "sum_where"]
