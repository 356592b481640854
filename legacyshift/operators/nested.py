"""Flattening nested records: repeating values, repeating groups and plain groups.

All of these are narrow transformations (``posexplode`` and ``select``): no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flatten_multivalue(df: DataFrame, key: str, array_col: str, value_name: str,
                       key_name: str = "parent_key", index_name: str = "occurrence_index",
                       value_expr=None) -> DataFrame:
    """One row per array element with the parent key and its 1-based position.

    An empty or NULL array gives no rows. ``value_expr`` (a function of the element Column) may
    transform each element, e.g. to clean text.
    """
    exploded = df.select(F.col(key).alias(key_name),
                         F.posexplode(F.col(array_col)).alias("_pos", "_value"))
    value = F.col("_value") if value_expr is None else value_expr(F.col("_value"))
    return exploded.select(key_name, (F.col("_pos") + 1).cast("int").alias(index_name),
                           value.alias(value_name))


def flatten_periodic(df: DataFrame, key: str, group_col: str,
                     members: dict[str, Column | None] | None = None,
                     key_name: str = "parent_key", index_name: str = "occurrence_index") -> DataFrame:
    """One row per occurrence of a repeating record, its members aligned by index.

    ``members`` maps output names to expressions over ``F.col('_item')`` (or ``None`` to take the
    member of that name unchanged); by default every member is lifted as is.
    """
    exploded = df.select(F.col(key).alias(key_name),
                         F.posexplode(F.col(group_col)).alias("_pos", "_item"))
    index = (F.col("_pos") + 1).cast("int").alias(index_name)
    if members is None:
        return exploded.select(key_name, index, "_item.*")
    cols = [(F.col(f"_item.{name}") if expr is None else expr).alias(name)
            for name, expr in members.items()]
    return exploded.select(key_name, index, *cols)


def cap_occurrences(df: DataFrame, key: str, array_col: str, limit: int,
                    value_name: str = "value") -> tuple[DataFrame, DataFrame]:
    """Keep the first ``limit`` elements of an array; return the capped rows and the overflow.

    The overflow has one row per dropped element (parent key, 1-based index, value), so a cap never
    loses data silently: kept occurrences plus overflow rows equal all occurrences.
    """
    capped = df.withColumn(array_col, F.slice(F.col(array_col), 1, limit))
    overflow = (df.filter(F.size(F.col(array_col)) > limit)
                .select(F.col(key).alias("parent_key"),
                        F.posexplode(F.col(array_col)).alias("_pos", value_name))
                .filter(F.col("_pos") >= limit)
                .select("parent_key", (F.col("_pos") + 1).cast("int").alias("occurrence_index"),
                        value_name))
    return capped, overflow


def flatten_group(df: DataFrame, group_col: str, prefix: str = "",
                  members: list[str] | None = None) -> DataFrame:
    """Lift the members of a plain (non-repeating) struct to top-level columns.

    A NULL group gives NULL members. Other columns keep their place; the group column is dropped.
    """
    fields = members or [f.name for f in df.schema[group_col].dataType.fields]
    cols = []
    for name in df.columns:
        if name == group_col:
            cols.extend(F.col(f"{group_col}.{m}").alias(prefix + m) for m in fields)
        else:
            cols.append(F.col(name))
    return df.select(*cols)
