"""Comparing extracts: record-level diffs, repeated deliveries and multiset equality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legacyshift.operators.ranking import distinct_records


def row_digests(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``digest``: equal for rows equal in ``columns``; NULL, empty and moved values differ."""
    return df.withColumn("digest", F.unhex(F.md5(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}))))


def _digests(df: DataFrame, key: str, columns: Sequence[str], name: str) -> DataFrame:
    return row_digests(df, columns).select(F.col(key).alias(f"_k{name}"), F.col("digest").alias(f"_d{name}"))


def differing_keys(before: DataFrame, after: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """(key, in_before, in_after) of the keys that only one side has or whose columns differ.

    Both sides must be unique per key. Only keys and 16-byte digests are shuffled, whatever the rows' width.
    """
    joined = _digests(before, key, columns, "b").join(
        _digests(after, key, columns, "a"), F.col("_kb") == F.col("_ka"), "full_outer")
    return joined.filter(~F.col("_db").eqNullSafe(F.col("_da"))).select(
        F.coalesce("_kb", "_ka").alias(key), F.col("_db").isNotNull().alias("in_before"),
        F.col("_da").isNotNull().alias("in_after"))


def diff_snapshots(before: DataFrame, after: DataFrame, key: str,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key that was removed, added or changed, naming the differing columns in order.

    Columns compare with NULL equal to NULL (``<=>``), text exactly. Both sides must already be
    unique per key. Rows are compared by digest; whole rows are fetched only for the keys that changed.
    """
    cols = [c for c in (columns or before.columns) if c != key]
    differing = differing_keys(before, after, key, cols)
    one_side = differing.filter(~F.col("in_before") | ~F.col("in_after")).select(
        key, F.when(F.col("in_before"), "removed").otherwise("added").alias("change"),
        F.array().cast("array<string>").alias("columns"))
    both = differing.filter(F.col("in_before") & F.col("in_after")).select(key)
    old = before.join(both, key, "left_semi").select(key, F.struct(*cols).alias("_b"))
    new = after.join(both, key, "left_semi").select(key, F.struct(*cols).alias("_a"))
    names = F.array(*[F.when(~F.col(f"_b.{c}").eqNullSafe(F.col(f"_a.{c}")), F.lit(c)) for c in cols])
    return one_side.unionByName(old.join(new, key).select(
        key, F.lit("changed").alias("change"), F.array_compact(names).alias("columns")))


def change_feed(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """What turns one extract into a later one: new and changed records whole, and deleted ones by key.

    Has the columns of ``after`` and ``deleted``. Repeated deliveries must be identical copies and count once.
    """
    before, after = distinct_records(before, key), distinct_records(after, key)
    differing = differing_keys(before, after, key, [c for c in after.columns if c != key])
    alive = after.join(differing.filter("in_after").select(key), key, "left_semi").withColumn("deleted", F.lit(False))
    gone = differing.filter(~F.col("in_after")).select(key, F.lit(True).alias("deleted"))
    return alive.unionByName(gone, allowMissingColumns=True)


def repeated_keys(df: DataFrame, key: str, table: str) -> DataFrame:
    """Keys in more than one row: how many copies, and whether the copies are identical.

    Rows are first counted per (key, whole row) -- a partial aggregate that collapses identical
    copies map-side -- and then per key, so a key repeated a million times costs one small group.
    """
    cols = [c for c in df.columns if c != key]
    variants = df.groupBy(key, *cols).agg(F.count(F.lit(1)).alias("_n"))
    per_key = variants.groupBy(key).agg(F.sum("_n").cast("long").alias("copies"),
                                        F.count(F.lit(1)).alias("_variants"))
    return (per_key.filter(F.col("copies") > 1)
            .select(F.lit(table).alias("table"), F.col(key).cast("long").alias(key), "copies",
                    (F.col("_variants") == 1).alias("identical")))


def multiset_mismatch(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of either side without an equal row on the other (NULL equals NULL), as one count.

    Columns match by position. Rows meet by digest, so each is shuffled once and as 16 bytes.
    """
    sides = [row_digests(df.toDF(*right.columns), right.columns).select("digest", F.lit(n).alias("_n"))
             for df, n in ((left, 1), (right, -1))]
    surplus = sides[0].unionByName(sides[1]).groupBy("digest").agg(F.abs(F.sum("_n")).alias("_n"))
    return surplus.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("mismatched"))
