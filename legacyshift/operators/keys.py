"""Dense, repeatable surrogate keys without funnelling rows through one partition.

``row_number() OVER (ORDER BY key)`` over a whole table runs in a single task. Instead the keys are cut
into buckets of about equal row counts, rows are numbered within their bucket (one task per bucket, in
parallel) and the running total of the earlier buckets is added. The result equals the global row number.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legacyshift.operators.ranking import distinct_records, number_records
from legacyshift.session import checkpoint_root

# Target rows per bucket: each bucket is sorted by one task.
ROWS_PER_BUCKET = 1 << 20
# The same for whole records, which are wider than keys.
RECORDS_PER_BUCKET = 1 << 18
# A record delivered more often is reduced to one row before the shuffle, so that its copies don't fill one task.
MOST_COPIES = 10_000
# Past this many buckets they hold more rows instead, so that their edges stay a small list.
MOST_BUCKETS = 50_000
# Keys are marked in bitmaps of 2^15 neighbours each; at most so many bitmaps (64 MB) are sent to every executor.
BITMAP_POWER = 15
MOST_BITMAPS = 1 << 14


def bucket_edges(keys: DataFrame, key: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> list[float]:
    """Values that cut an integral key column into buckets of about equal row counts.

    Edges are quantiles, so neither gaps nor outliers among the ids fill one bucket with most of the rows.
    """
    # at least a few buckets per core, so that small inputs are numbered in parallel too
    least = 4 * keys.sparkSession.sparkContext.defaultParallelism
    buckets = min(MOST_BUCKETS, max(least, math.ceil(keys.count() / rows_per_bucket)))
    return sorted(set(keys.approxQuantile(key, [i / buckets for i in range(1, buckets)], 1 / (4 * buckets))))


def _in_buckets(df: DataFrame, key: str, edges: Sequence[float]) -> DataFrame:
    """Add ``_bucket``, the number of the row's bucket; NULL keys have the last one for themselves."""
    staged = df.withColumn("_bucket", F.lit(0.0))
    if edges:
        cut = Bucketizer(splits=[-math.inf, *edges, math.inf], inputCol=key, outputCol="_bucket")
        staged = cut.setHandleInvalid("keep").transform(df)
    return staged.withColumn("_bucket", F.when(F.col(key).isNull(), len(edges) + 1).otherwise(F.col("_bucket")).cast("int"))


def assign_keys(df: DataFrame, id_col: str, key: str, prefix: Sequence[str] = (),
                tie_break: Sequence[str] = (), start: int = 1, keys: DataFrame | None = None,
                rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``id_col`` = ``start - 1 + row_number() OVER (ORDER BY prefix, key, tie_break)``, NULL keys last.

    ``key`` is an integral column; ``prefix`` holds low-cardinality leading order columns (such as
    a source file name). ``keys`` may name a cheaper frame with about the same values in ``key``, e.g. the
    raw source before de-duplication; it decides the size of the buckets, never an id. The offsets
    have one row per prefix and bucket, which bounds what is broadcast. The input is read twice (bucket
    counts, then numbering).
    """
    edges = bucket_edges(df if keys is None else keys, key, rows_per_bucket)
    staged = _in_buckets(df, key, edges)
    groups = [*prefix, "_bucket"]
    counts = staged.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(*groups).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*groups).orderBy(F.col(key), *[F.col(c) for c in tie_break])
    return (staged.join(F.broadcast(offsets), on=groups, how="inner")
            .withColumn(id_col, (F.row_number().over(within) + F.col("_offset")
                                 + F.lit(start - 1)).cast("long"))
            .drop("_bucket", "_offset"))


@dataclass(frozen=True)
class KeyRanges:
    """Buckets of a key column: their edges, the number of distinct keys before each, and the most rows of one key."""

    edges: list[float]
    before: list[tuple[int, int]]
    copies: int


def key_ranges(df: DataFrame, key: str, rows_per_bucket: int = RECORDS_PER_BUCKET) -> KeyRanges:
    """Where the keys of ``df`` stand in their order; reads the key column only."""
    edges = bucket_edges(df, key, rows_per_bucket)
    per_key = _in_buckets(df.select(key), key, edges).groupBy("_bucket", key).agg(F.count(F.lit(1)).alias("_n"))
    # a row for each bucket
    counts = per_key.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"), F.max("_n").alias("_copies")).orderBy("_bucket").collect()
    before = [0, *accumulate(r["_n"] for r in counts)]
    return KeyRanges(edges, [(r["_bucket"], n) for r, n in zip(counts, before)], max((r["_copies"] for r in counts), default=0))


def assign_record_keys(df: DataFrame, id_col: str, key: str, rows_per_bucket: int = RECORDS_PER_BUCKET,
                       ranges: KeyRanges | None = None, more: DataFrame | None = None) -> DataFrame:
    """One row of each record, with ``id_col`` = its place in the order of ``key``, from 1, a NULL key last.

    ``df`` may hold copies of a record; rows that agree in ``key`` must be copies. Its wide rows are shuffled
    once: the task that sorts a bucket drops the copies as well. Before that only the keys are counted, or not
    even these where ``ranges`` has their counts. ``more`` may hold the key and one more column, which is NULL for
    records that it lacks; it travels beside the wide rows instead of being joined to them.
    """
    ranges = ranges or key_ranges(df, key, rows_per_bucket)
    if ranges.copies > MOST_COPIES:
        df, more = distinct_records(df, key), None if more is None else distinct_records(more, key)
    offsets = df.sparkSession.createDataFrame(ranges.before, "_bucket int, _offset long")
    staged = _in_buckets(df, key, ranges.edges)
    if more is not None:
        column, = (c for c in more.columns if c != key)
        same_key = Window.partitionBy("_bucket").orderBy(key).rangeBetween(Window.currentRow, Window.currentRow)
        staged = (staged.withColumn("_record", F.lit(True))
                  .unionByName(_in_buckets(more, key, ranges.edges), allowMissingColumns=True)
                  .withColumn(column, F.max(column).over(same_key)).filter(F.col("_record")).drop("_record"))
    numbered = number_records(staged, ["_bucket"], [key], id_col)
    return (numbered.join(F.broadcast(offsets), "_bucket")
            .withColumn(id_col, F.col(id_col) + F.col("_offset")).drop("_bucket", "_offset"))


@dataclass(frozen=True)
class KeyPlaces:
    """The distinct keys of a column as bitmaps (``_part``, ``_bits``, keys ``_before``), and their number."""

    bitmaps: DataFrame
    keys: int


def key_places(df: DataFrame, key: str) -> KeyPlaces | None:
    """Bitmaps of an integral key column, NULL left out; None for keys too far apart to be marked in few bitmaps."""
    checkpoint_root(df.sparkSession)
    marks = df.filter(F.col(key).isNotNull()).select(
        F.shiftright(F.col(key).cast("long"), BITMAP_POWER).alias("_part"),
        F.col(key).cast("long").bitwiseAND((1 << BITMAP_POWER) - 1).alias("_at"))
    if marks.select("_part").distinct().limit(MOST_BITMAPS + 1).count() > MOST_BITMAPS:
        return None
    bitmaps = marks.groupBy("_part").agg(F.bitmap_construct_agg("_at").alias("_bits")).checkpoint()
    counts = bitmaps.select("_part", F.bitmap_count("_bits").alias("_n")).orderBy("_part").collect()
    before = [0, *accumulate(r["_n"] for r in counts)]
    offsets = df.sparkSession.createDataFrame([(r["_part"], n) for r, n in zip(counts, before)], "_part long, _before long")
    return KeyPlaces(bitmaps.join(F.broadcast(offsets), "_part"), before[-1])


def add_places(df: DataFrame, id_col: str, key: str, places: KeyPlaces) -> DataFrame:
    """Add ``id_col``, the place of ``key`` among the distinct keys, from 1, a NULL key last. Nothing is shuffled."""
    at = f"(cast(`{key}` as bigint) & {(1 << BITMAP_POWER) - 1})"
    whole = f"cast(shiftright({at}, 3) as int)"
    # keys marked in the bytes before the key's own, and before it in that byte
    own = f"cast(conv(hex(substring(_bits, {whole} + 1, 1)), 16, 10) as int) & (shiftleft(1, cast({at} & 7 as int)) - 1)"
    place = F.expr(f"_before + bitmap_count(substring(_bits, 1, {whole})) + bit_count({own}) + 1")
    part = F.shiftright(F.col(key).cast("long"), BITMAP_POWER)
    return (df.join(F.broadcast(places.bitmaps), part == F.col("_part"), "left")
            .withColumn(id_col, F.coalesce(place, F.lit(places.keys + 1)).cast("long")).drop("_part", "_bits", "_before"))


def keep_keys(df: DataFrame, id_col: str, key: str, order: str, known: DataFrame, start: int,
              materialize=None) -> DataFrame:
    """Add ``id_col``: rows whose ``key`` is in ``known`` (key, id) keep that id.

    The others are numbered from ``start`` in the order of ``order``. The key is unique on both sides.
    ``materialize`` may store the matched rows, which are read three times.
    """
    ids = known.select(F.col(key).alias("_known"), F.col(id_col))
    matched = df.join(ids, F.col(key) == F.col("_known"), "left").drop("_known")
    if materialize is not None:
        matched = materialize(matched)
    fresh = matched.filter(F.col(id_col).isNull()).drop(id_col)
    return (matched.filter(F.col(id_col).isNotNull())
            .unionByName(assign_keys(fresh, id_col, order, start=start)))


def next_key_start(df: DataFrame, id_col: str) -> int:
    """One past the largest id in use (1 for an empty table): where new ids may start."""
    hi = df.agg(F.max(id_col)).first()[0]
    return 1 if hi is None else int(hi) + 1
