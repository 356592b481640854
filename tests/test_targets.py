"""The six migration targets equal their reference SQL on the sample tables and the odd tables."""

from __future__ import annotations

import pytest

from legacyshift.plans import jobs, targets_sql
from tests.compare import assert_same_rows

CASES = [
    (jobs.build_vehicles, targets_sql.VEHICLE_TABLE_SQL),
    (jobs.build_vehicle_plates, targets_sql.PLATE_TABLE_SQL),
    (jobs.build_traffic_fines, targets_sql.FINE_TABLE_SQL),
    (jobs.build_fine_offences, targets_sql.OFFENCE_TABLE_SQL),
    (jobs.build_fine_payments, targets_sql.PAYMENT_TABLE_SQL),
    (jobs.migration_rejects, targets_sql.REJECT_TABLE_SQL),
    (jobs.assign_surrogate_keys, targets_sql.SURROGATE_KEYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_target_matches_sql_on_odd_tables(spark, odd_folder, job, sql):
    assert_same_rows(job(spark, odd_folder), sql, odd_folder)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_target_matches_sql_on_sample(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), sql, sf_small)


def test_hot_plate_routing_keeps_results(spark, odd_folder):
    from legacyshift.plans.migration import FleetMigration, MigrationConfig
    from legacyshift.plans.sources import read_fleet_sources
    m = FleetMigration(read_fleet_sources(spark, odd_folder), MigrationConfig(hot_key_rows=100))
    assert m.hot_plates, "the pool car's plate carries more than 100 fines"
    assert_same_rows(m.fines, targets_sql.FINE_TABLE_SQL, odd_folder)
    assert_same_rows(m.rejects, targets_sql.REJECT_TABLE_SQL, odd_folder)


def test_small_key_buckets_keep_results(spark, odd_folder):
    from legacyshift.plans.migration import FleetMigration, MigrationConfig
    from legacyshift.plans.sources import read_fleet_sources
    m = FleetMigration(read_fleet_sources(spark, odd_folder), MigrationConfig(rows_per_bucket=97))
    assert_same_rows(m.vehicles, targets_sql.VEHICLE_TABLE_SQL, odd_folder)
    assert_same_rows(m.fines, targets_sql.FINE_TABLE_SQL, odd_folder)
