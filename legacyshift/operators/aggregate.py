"""Counting, profiling and group aggregates. Every one plans with a partial (map-side) step."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_where(df: DataFrame, conditions: dict[str, Column] | None = None,
                total: str = "rows") -> DataFrame:
    """One row: the total row count and a count per named condition (an unknown condition counts no)."""
    aggs = [F.count(F.lit(1)).alias(total)]
    aggs += [F.count_if(F.coalesce(c, F.lit(False))).alias(name) for name, c in (conditions or {}).items()]
    return df.agg(*aggs)


def profile(df: DataFrame, columns: Sequence[str | Column], name: str = "count") -> DataFrame:
    """Frequency of each value or combination; NULL is a group of its own."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(name))


def capped_totals(df: DataFrame, group: Sequence[str], k: int) -> DataFrame:
    """One row: number of groups, sum of min(n, k) and sum of max(n - k, 0) over group sizes n."""
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    return sizes.agg(F.count(F.lit(1)).alias("groups"),
                     F.coalesce(F.sum(F.least(F.col("_n"), F.lit(k))), F.lit(0)).cast("long").alias("kept"),
                     F.coalesce(F.sum(F.greatest(F.col("_n") - F.lit(k), F.lit(0))), F.lit(0))
                     .cast("long").alias("surplus"))


def ordered_list(df: DataFrame, group: Sequence[str], item: Column, order: Sequence[str | Column],
                 sep: str, name: str = "items", count_name: str | None = None,
                 descending: bool = False) -> DataFrame:
    """Ordered string aggregation per group: items joined by ``sep`` in ``order`` (value columns,
    ascending unless ``descending``). With ``count_name`` the number of items is returned too, for a
    HAVING-style filter. The list of a group is the result itself, so its size is the output's.
    """
    keys = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(*[k.alias(f"_o{i}") for i, k in enumerate(keys)], item.alias("_item"))
    ordered = F.array_sort(F.collect_list(packed))
    if descending:
        ordered = F.reverse(ordered)
    listed = F.array_join(F.transform(ordered, lambda s: s["_item"]), sep)
    aggs = [listed.alias(name)]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return df.groupBy(*group).agg(*aggs)


def balance(parent: DataFrame, child: DataFrame, key: str, total: str, part: str,
            how: str = "inner", paid: str = "paid") -> DataFrame:
    """Sum child amounts per parent (pre-aggregated before the join) next to the parent's total."""
    sums = child.groupBy(key).agg(F.sum(part).alias(paid))
    joined = parent.join(sums, on=key, how=how)
    if how == "left":
        joined = joined.withColumn(paid, F.coalesce(F.col(paid), F.lit(0).cast("decimal(19,2)")))
    return joined


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL values of a key column."""
    return df.select(key).dropna().distinct()
