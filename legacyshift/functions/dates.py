"""Dates stored as the number YYYYMMDD."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from legacyshift.functions._cols import as_col


def parse_yyyymmdd(col: Column | str) -> Column:
    """Strict parse of an eight-digit YYYYMMDD number; 0, NULL, wrong lengths and impossible dates give NULL."""
    c = as_col(col)
    return F.when(c.between(10000101, 99991231),
                  F.try_to_date(c.cast("string"), "yyyyMMdd"))


def valid_yyyymmdd(col: Column | str) -> Column:
    """True when the number is a real calendar date of eight digits (NULL for a NULL input)."""
    c = as_col(col)
    return F.when(c.isNotNull(), parse_yyyymmdd(c).isNotNull())


def format_yyyymmdd(col: Column | str) -> Column:
    """The number as eight zero-padded digits (0 gives 00000000); NULL stays NULL; longer values stay whole."""
    c = as_col(col)
    return F.when(c.isNotNull(), F.format_string("%08d", c))


def month_start(date_col: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(as_col(date_col), "month")
