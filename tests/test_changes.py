"""A feed of changed records leaves the tables of a full migration, with stable ids."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legacyshift.operators.compare import change_feed, diff_snapshots
from legacyshift.plans import jobs
from legacyshift.plans.changes import ChangeFeed, apply_changes, changed_fines
from legacyshift.plans.load import WrittenTargets
from legacyshift.plans.sources import FleetSources, read_table
from legacyshift.session import work_dir
from legacyshift.sources.store import TableStore


def without_ids(tables) -> dict[str, DataFrame]:
    """The tables with VINs and record numbers in place of ids."""
    vehicles = tables["vehicle"].select("vehicle_id", F.col("vin").alias("of_vin"))
    return {name: (tables[name] if name == "vehicle" or "vehicle_id" not in tables[name].columns
                   else tables[name].join(vehicles, "vehicle_id", "left")).drop("vehicle_id", "fine_id", "reject_id")
            for name in tables}


@pytest.fixture(scope="module")
def changed(spark, odd_folder):
    targets = jobs.load(spark, odd_folder)
    for name in targets:
        targets[name]
    targets.store.publish(targets.run_id)
    sources = targets.migration.sources
    later_vehicles = read_table(spark, odd_folder, "vehicle_src_next")
    # made-up changes: some fines gone, others without their codes, and one new
    fines = sources.fine_src.where("isn % 7 <> 0").withColumn(
        "offence_codes", F.when(F.col("isn") % 5 == 0, F.array().cast("array<string>")).otherwise(F.col("offence_codes")))
    later_fines = fines.unionByName(sources.fine_src.limit(1).withColumn("isn", F.lit(10**9).cast("long")))
    feed = ChangeFeed(change_feed(sources.vehicle_src, later_vehicles, "isn"), change_feed(sources.fine_src, later_fines, "isn"))
    return targets, feed, FleetSources(later_vehicles, later_fines, **sources.reference())


def test_same_tables_as_a_full_migration(spark, changed):
    targets, feed, later = changed
    applied = apply_changes(targets.store, feed, later.reference())
    full = WrittenTargets(TableStore(spark, work_dir(spark, "store")), TableStore.new_run_id(), later)
    found, want = without_ids(applied.after), without_ids(full)
    for name in want:
        assert found[name].exceptAll(want[name]).count() == want[name].exceptAll(found[name]).count() == 0, name
    for name, key, made in (("vehicle", "vin", "vehicle_id"), ("traffic_fine", "source_isn", "fine_id")):
        old, new = (t[name].select(key, F.col(made).alias(c)) for t, c in ((applied.before, "old"), (applied.after, "new")))
        assert old.join(new, key).where("old <> new").count() == 0
        assert applied.after[name].groupBy(made).count().where("count > 1").count() == 0
    changes = {r.source_isn: r.change for r in changed_fines(applied).collect()}
    assert changes[10**9] == "added" and set(changes.values()) == {"added", "changed", "deleted"}

    again = apply_changes(targets.store, feed, later.reference())
    assert changed_fines(again).count() == 0
    for name in again.after:
        assert again.before[name].exceptAll(again.after[name]).count() == 0, name


def test_a_value_that_moves_to_another_column_is_a_change(spark):
    schema = "k int, a string, b string, c struct<d:string,e:array<string>>"
    old = spark.createDataFrame([(1, "x", None, None), (2, None, "", ("y", None)), (3, "z", "z", None), (4, "q", "q", ("", []))], schema)
    new = spark.createDataFrame([(1, None, "x", None), (2, None, None, ("y", [])), (3, "z", "z", (None, None)), (4, "q", "q", ("", [])),
                                 (5, None, None, None)], schema)
    assert sorted(map(tuple, diff_snapshots(old, new, "k").collect())) == [
        (1, "changed", ["a", "b"]), (2, "changed", ["b", "c"]), (3, "changed", ["c"]), (5, "added", [])]
