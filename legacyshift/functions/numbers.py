"""Exact numbers: implied decimals, amount text and checked parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from legacyshift.functions._cols import as_col


def implied_decimal(col: Column | str, scale: int = 2, type_name: str = "decimal(9,2)") -> Column:
    """Restore an implied decimal point: 2500 with scale 2 is 25.00. Exact decimal arithmetic only."""
    c = as_col(col).cast("decimal(38,0)")
    return (c / F.lit(10 ** scale).cast("decimal(38,0)")).cast(type_name)


def format_amount(col: Column | str) -> Column:
    """An exact decimal as text with its scale kept (25 as decimal(9,2) gives ``25.00``); NULL stays NULL."""
    return as_col(col).cast("string")


def parse_number(col: Column | str, type_name: str) -> tuple[Column, Column]:
    """Text to an integer or exact decimal: returns the value and a flag for a non-NULL text that failed."""
    c = as_col(col)
    parsed = F.trim(c).try_cast(type_name)
    failed = c.isNotNull() & (F.trim(c) != F.lit("")) & parsed.isNull()
    return parsed, failed
