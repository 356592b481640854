"""Reconciliation and constraint checks equal their reference SQL; the verdict is VERIFIED."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from legacyshift.plans import checks, checks_sql, jobs
from tests.compare import assert_same_rows

NAMES = ["check_vehicle_count", "check_plate_count", "check_plate_conservation", "check_type_mapped",
         "check_classified", "check_vin_rule_count", "check_fine_count", "check_offence_count",
         "check_payment_count", "check_fines_resolved", "check_reject_count", "reconcile_verdict",
         "check_vin_length", "reference_table_counts", "check_not_null", "check_unique_keys",
         "check_foreign_keys", "check_plate_seq_rule", "check_widths"]


@pytest.mark.parametrize("name", NAMES)
def test_check_matches_sql(spark, odd_folder, name):
    sql = getattr(checks_sql, name.upper() + "_SQL")
    assert_same_rows(getattr(jobs, name)(spark, odd_folder), sql, odd_folder)


def test_verdict_verified_on_sample(spark, sf_small):
    row = jobs.reconcile_verdict(spark, sf_small).first()
    assert (row["passed"], row["total"], row["verdict"]) == (11, 11, "VERIFIED")


@pytest.fixture(scope="module")
def written(spark, sf_tiny):
    return jobs.load(spark, sf_tiny)


@pytest.mark.parametrize("check,table,mutate", [
    ("vehicles", "vehicle", lambda df: df.limit(df.count() - 1)),
    ("plates", "vehicle_plate", lambda df: df.unionByName(df.limit(1))),
    ("type_mapped", "vehicle", lambda df: df.withColumn("vehicle_type_code", F.lit("UN"))),
    ("from_vin", "vehicle", lambda df: df.withColumn("powertrain_source", F.lit("FUEL_DESC"))),
    ("fines_resolved", "traffic_fine", lambda df: df.withColumn("vehicle_id", F.lit(None).cast("long"))),
    ("offences", "traffic_fine_offence", lambda df: df.filter(F.col("seq_no") != 1)),
    ("rejects", "migration_reject", lambda df: df.filter(F.col("source_isn") % 2 == 0)),
    ("conservation", "vehicle_plate", lambda df: df.filter(F.col("plate_seq") < 2)),
    ("classified", "vehicle", lambda df: df.withColumn("powertrain_code", F.nullif("powertrain_code", F.lit("EV")))),
    ("fines", "traffic_fine", lambda df: df.filter(F.col("vehicle_id").isNotNull())),
    ("payments", "traffic_fine_payment", lambda df: df.unionByName(df.limit(1))),
])
def test_mutated_target_fails_its_check(written, check, table, mutate):
    targets = {**written, table: mutate(written[table])}
    row = checks.reconcile_checks(written.migration.sources, targets, (check,)).first()
    assert row["ok"] is False
