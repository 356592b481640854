"""Constraint checks as jobs that count violating rows (Parquet tables enforce no constraints).

Each check returns rows ``(table, constraint, violations)`` so checks over several tables union.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RESULT_SCHEMA = "table string, constraint string, violations bigint"


def _rows(df: DataFrame, table: str, named: dict[str, Column]) -> DataFrame:
    """One aggregate pass computing every named count, unpivoted to one row per constraint."""
    if not named:
        spark = SparkSession.getActiveSession()
        return spark.createDataFrame([], RESULT_SCHEMA)
    agg = df.agg(*[F.coalesce(c, F.lit(0)).cast("long").alias(f"_c{i}") for i, c in enumerate(named.values())])
    pairs = [F.struct(F.lit(name).alias("constraint"), F.col(f"_c{i}").alias("violations"))
             for i, name in enumerate(named)]
    return (agg.select(F.explode(F.array(*pairs)).alias("_r"))
            .select(F.lit(table).alias("table"), "_r.constraint", "_r.violations"))


def check_not_null(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """Rows where a required column is NULL, per column."""
    return _rows(df, table, {c: F.count_if(F.col(c).isNull()) for c in cols})


def check_unique(df: DataFrame, table: str, keys: Sequence[Sequence[str]]) -> DataFrame:
    """Rows whose (non-NULL) key value occurs more than once, per key; composite keys allowed."""
    parts = []
    for key in keys:
        name = ",".join(key)
        nonnull = F.lit(True)
        for c in key:
            nonnull = nonnull & F.col(c).isNotNull()
        dup = (df.filter(nonnull).groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
               .filter(F.col("_n") > 1)
               .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations")))
        parts.append(dup.select(F.lit(table).alias("table"), F.lit(name).alias("constraint"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_key(child: DataFrame, table: str, col: str, parent: DataFrame,
                      parent_col: str) -> DataFrame:
    """Child rows with a non-NULL reference that finds no parent; a NULL reference passes."""
    # both sides are counted per key before they meet, so many children of one parent are shuffled as one row
    held = parent.select(F.col(parent_col).alias("_k"), F.lit(0).alias("_child"), F.lit(1).alias("_parent"))
    used = child.select(F.col(col).alias("_k"), F.lit(1).alias("_child"), F.lit(0).alias("_parent"))
    per_key = (used.union(held).filter(F.col("_k").isNotNull()).groupBy("_k")
               .agg(F.sum("_child").alias("_n"), F.max("_parent").alias("_parent")))
    missing = per_key.filter(F.col("_parent") == 0).agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations"))
    return missing.select(F.lit(table).alias("table"), F.lit(col).alias("constraint"), "violations")


def check_id_reference(child: DataFrame, table: str, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """``check_foreign_key`` for surrogate ids, which are numbered without large gaps.

    The ids of both sides are marked in bitmaps of 2^15 neighbours. Only where a child's id has no parent are
    the rows with ids of that bitmap looked at one by one.
    """
    def marks(df: DataFrame, name: str, held: bool) -> DataFrame:
        at = F.col(name).bitwiseAND((1 << 15) - 1)
        return df.filter(F.col(name).isNotNull()).select(
            F.shiftright(name, 15).alias("_part"), at.alias("_any"), (at if held else F.lit(None).cast("long")).alias("_held"))

    found = marks(child, col, False).unionByName(marks(parent, parent_col, True)).groupBy("_part").agg(
        F.bitmap_construct_agg("_any").alias("_any"), F.bitmap_construct_agg("_held").alias("_held"))
    lacking = F.broadcast(found.filter(F.bitmap_count("_any") > F.bitmap_count("_held")).select("_part"))
    near = [df.select(name).join(lacking, F.shiftright(name, 15) == F.col("_part"), "left_semi")
            for df, name in ((child, col), (parent, parent_col))]
    return check_foreign_key(near[0], table, col, near[1], parent_col)


def check_rule(df: DataFrame, table: str, name: str, cond: Column) -> DataFrame:
    """Rows where a check condition is false; an unknown (NULL) result passes, as in SQL."""
    return _rows(df, table, {name: F.count_if(F.coalesce(~cond, F.lit(False)))})


def check_width(df: DataFrame, table: str, widths: dict[str, int] | None = None,
                digits: dict[str, int] | None = None) -> DataFrame:
    """Values longer than their declared width (characters) or integer precision (digits)."""
    named = {}
    for c, n in (widths or {}).items():
        named[c] = F.count_if(F.length(F.col(c)) > n)
    for c, n in (digits or {}).items():
        named[c] = F.count_if(F.abs(F.col(c).cast("long")) >= F.lit(10 ** n))
    return _rows(df, table, named)


def apply_defaults(df: DataFrame, defaults: dict[str, tuple[object, str]]) -> DataFrame:
    """Fill omitted values: ``defaults`` maps a column to (value, type); an absent column is added."""
    out = df
    for c, (value, type_name) in defaults.items():
        if c in df.columns:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(value).cast(type_name)))
        else:
            out = out.withColumn(c, F.lit(value).cast(type_name))
    return out
