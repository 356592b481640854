"""A migrated store takes in a later register extract: stable ids, sound references, repeatable."""

from __future__ import annotations

import dataclasses

import pytest
from pyspark.sql import functions as F

from legacyshift.plans import checks, jobs, targets_sql
from legacyshift.plans.refresh import moved_fines, refresh_store
from legacyshift.plans.sources import read_table
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def migrated(spark, odd_folder):
    targets = jobs.load(spark, odd_folder)
    for name in targets:
        targets[name]
    targets.store.publish(targets.run_id)
    later = dataclasses.replace(targets.migration.sources,
                                vehicle_src=read_table(spark, odd_folder, "vehicle_src_next"))
    return targets, later


def test_refresh_keeps_ids_and_references(spark, odd_folder, migrated):
    targets, later = migrated
    first = refresh_store(targets.store, later)
    assert_same_rows(first.targets["vehicle"], targets_sql.VEHICLE_SNAPSHOT_UPSERT_SQL, odd_folder)
    assert_same_rows(moved_fines(first), targets_sql.REFRESH_ALL_TARGETS_SQL, odd_folder)
    broken = checks.check_foreign_keys_targets(first.targets, later).filter(F.col("violations") > 0)
    assert broken.count() == 0
    assert checks.reconcile_checks(later, first.targets).filter(~F.col("ok")).count() == 0

    again = refresh_store(targets.store, later)
    assert moved_fines(again).count() == 0
    for name in again.targets:
        assert again.before[name].exceptAll(again.targets[name]).count() == 0


def test_ids_of_deleted_vehicles_are_not_given_out_again(spark, migrated):
    targets, later = migrated
    top = targets["vehicle"].orderBy(F.desc("vehicle_id")).first()
    without = dataclasses.replace(later, vehicle_src=later.vehicle_src.filter(~F.col("vin").contains(top["vin"])))
    refresh_store(targets.store, without)
    # a record made up for this test: a vehicle that no extract held before
    new = without.vehicle_src.filter(F.col("vin").isNotNull()).limit(1).withColumns(
        {"vin": F.lit("ZZZTESTVEHICLE001"), "isn": F.lit(10**9).cast("long")})
    grown = dataclasses.replace(without, vehicle_src=without.vehicle_src.unionByName(new))
    made = refresh_store(targets.store, grown).targets["vehicle"].filter(F.col("vin") == "ZZZTESTVEHICLE001").first()
    assert made["vehicle_id"] > top["vehicle_id"]
