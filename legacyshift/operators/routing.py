"""Projection, constants, row routing and quarantine records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECT_COLUMNS = ("source_file", "source_isn", "reason", "detail")


def map_columns(df: DataFrame, mapping: dict[str, str | Column]) -> DataFrame:
    """Select and rename to target columns in the given order, dropping everything else."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(dst)
                       for dst, src in mapping.items()])


def add_constants(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Add literal columns (a lookup domain, a file name, a reason)."""
    return df.withColumns({name: F.lit(value) for name, value in values.items()})


def split_rows(df: DataFrame, cond: Column) -> tuple[DataFrame, DataFrame]:
    """Send each row to exactly one branch; an unknown (NULL) condition goes to the second."""
    c = F.coalesce(cond, F.lit(False))
    return df.filter(c), df.filter(~c)


def load_and_flag(df: DataFrame, cond: Column) -> tuple[DataFrame, DataFrame]:
    """Every row loads; the rows meeting ``cond`` are also reported."""
    return df, df.filter(F.coalesce(cond, F.lit(False)))


def quarantine(df: DataFrame, source_file: str, key: str | Column, reason: str | Column,
               detail: Column) -> DataFrame:
    """Turn rows into standard reject records ``(source_file, source_isn, reason, detail)``."""
    key_col = F.col(key) if isinstance(key, str) else key
    return df.select(F.lit(source_file).alias("source_file"), key_col.cast("long").alias("source_isn"),
                     (reason if isinstance(reason, Column) else F.lit(reason)).alias("reason"), detail.cast("string").alias("detail"))


def collect_rejects(*dfs: DataFrame) -> DataFrame:
    """Union reject records from several steps into one quarantine."""
    return reduce(lambda a, b: a.unionByName(b), dfs)
