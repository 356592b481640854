"""Record de-duplication, numbering within groups, survivors and top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legacyshift.session import checkpoint_root

# Most keys of repeated records that are sent to every executor.
MOST_REPEATED = 1_000_000


def distinct_records(df: DataFrame, key: str = "isn") -> DataFrame:
    """One row per record id when repeated deliveries are identical copies.

    Planned as an aggregate with a partial (map-side) step, so even a record delivered millions of
    times collapses before the shuffle instead of piling into one task. Each column is its own
    aggregate, so columns a query never uses are pruned from the scan. Columns keep their order.
    """
    others = [c for c in df.columns if c != key]
    if not others:
        return df.select(key).distinct()
    picked = df.groupBy(key).agg(*[F.any_value(c).alias(c) for c in others])
    return picked.select(*df.columns)


def repeated_records(df: DataFrame, key: str = "isn") -> DataFrame | None:
    """The keys that several rows have, and NULL if a row has it; None where they are too many to broadcast.

    Only keys are shuffled, and the few that are found are stored.
    """
    checkpoint_root(df.sparkSession)
    counts = df.groupBy(F.col(key).alias("_repeated")).agg(F.count(F.lit(1)).alias("_n"))
    found = counts.filter((F.col("_n") > 1) | F.col("_repeated").isNull()).select("_repeated").checkpoint()
    return found if found.count() <= MOST_REPEATED else None


def distinct_delivered(df: DataFrame, repeated: DataFrame | None, key: str = "isn") -> DataFrame:
    """``distinct_records`` that shuffles the ``repeated`` records alone; all others stay where they are."""
    if repeated is None:
        return distinct_records(df, key)
    same = F.col(key).eqNullSafe(F.col("_repeated"))
    return df.join(F.broadcast(repeated), same, "left_anti").unionByName(
        distinct_records(df.join(F.broadcast(repeated), same, "left_semi"), key))


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def number_within(df: DataFrame, group: Sequence[str], order: Sequence[str | Column],
                  name: str = "seq", start: int = 1, hot: Sequence[object] = ()) -> DataFrame:
    """A counter restarting at ``start`` for each group, in ``order`` (which should be total).

    A window numbers each group in one task. ``hot`` names values of a single group column that hold too many
    rows for that; their rows are numbered in ranges of the order by many tasks, with the same result.
    """
    w = Window.partitionBy(*group).orderBy(*_order_cols(order))
    if not hot:
        return df.withColumn(name, (F.row_number().over(w) + F.lit(start - 1)).cast("int"))
    is_hot = F.coalesce(F.col(group[0]).isin(*hot), F.lit(False))
    return number_within(df.filter(~is_hot), group, order, name, start).unionByName(
        _number_by_ranges(df.filter(is_hot), group[0], order, name, start))


def number_records(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], name: str = "seq",
                   start: int = 1) -> DataFrame:
    """``number_within`` for records that may be delivered repeatedly: one row of each, numbered in one shuffle.

    Rows of a group that agree in ``order`` must be copies of one record.
    """
    place = _order_cols(order)
    w = Window.partitionBy(*group).orderBy(*place)
    again = F.struct(*place).eqNullSafe(F.lag(F.struct(*place)).over(w))
    return (df.withColumns({name: (F.dense_rank().over(w) + F.lit(start - 1)).cast("int"), "_again": again})
            .filter(~F.col("_again")).drop("_again"))


def _number_by_ranges(df: DataFrame, group: str, order: Sequence[str | Column], name: str, start: int) -> DataFrame:
    """Number few large groups: rank rows within ranges of their order, and add the rows of earlier ranges.

    The ranged rows are stored, as Spark would draw other ranges when it computes them again.
    """
    checkpoint_root(df.sparkSession)
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(tasks, group, *_order_cols(order))
              .withColumn("_range", F.spark_partition_id()).checkpoint())
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # a row for each range of each large group
    offsets = ranged.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_n")).select(
        group, "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, "_range").orderBy(*_order_cols(order))
    return (ranged.join(F.broadcast(offsets), [group, "_range"])
            .withColumn(name, (F.row_number().over(within) + F.col("_before") + F.lit(start - 1)).cast("int"))
            .select(*df.columns, name))


def deduplicate(df: DataFrame, group: Sequence[str], order: Sequence[str | Column],
                name: str = "seq", hot: Sequence[object] = ()) -> tuple[DataFrame, DataFrame]:
    """Keep the whole first row of each group; attributes are never merged across rows.

    ``hot`` as for :func:`number_within`.
    """
    ranked = number_within(df, group, order, name, hot=hot)
    return ranked.filter(F.col(name) == 1), ranked.filter(F.col(name) > 1)


def cap_per_group(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], k: int,
                  name: str = "seq", hot: Sequence[object] = ()) -> tuple[DataFrame, DataFrame]:
    """Top-k per group; the surplus keeps its rank so it can be reported. ``hot`` as for :func:`number_within`."""
    ranked = number_within(df, group, order, name, hot=hot)
    return ranked.filter(F.col(name) <= k), ranked.filter(F.col(name) > k)
