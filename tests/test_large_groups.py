"""A group with half of all rows is ranked by many tasks, with the ranks of a plain window."""

from __future__ import annotations

from pyspark.sql import functions as F

from legacyshift.operators.ranking import cap_per_group, number_within
from legacyshift.plans import jobs
from legacyshift.plans.migration import FleetMigration, MigrationConfig


def test_ranks_of_a_large_group(spark):
    rows = spark.range(40_000).select(
        F.when(F.col("id") % 2 == 0, "big").when(F.col("id") % 1001 != 0, F.concat(F.lit("g"), F.col("id") % 500)).alias("g"),
        (F.xxhash64("id") % 50).alias("x"), "id")
    plain = number_within(rows, ["g"], ["x", F.desc("id")], start=3)
    spread = number_within(rows, ["g"], ["x", F.desc("id")], start=3, hot=["big", "absent"])
    assert spread.columns == plain.columns
    assert plain.exceptAll(spread).count() == spread.exceptAll(plain).count() == 0
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        most = number_within(rows, ["g"], ["x", "id"], hot=["big"]).where("g = 'big'").groupBy(
            F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert most < 12_000
    kept, surplus = cap_per_group(rows, ["g"], ["id"], 3, hot=["big"])
    assert kept.where("g = 'big'").count() == 3 and surplus.where("g = 'big'").count() == 19_997


def test_migration_with_a_large_group(spark, odd_folder):
    sources = jobs.load(spark, odd_folder).migration.sources
    hot, plain = (FleetMigration(sources, MigrationConfig(hot_key_rows=n)) for n in (4, None))
    assert hot.hot_vins and hot.hot_plates
    for name in ("vehicles", "plates", "fines"):
        assert getattr(hot, name).exceptAll(getattr(plain, name)).count() == 0, name
