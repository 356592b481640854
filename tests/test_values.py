"""Every written value is compared with the sources, and wrong ones are named."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from legacyshift.plans import jobs, targets_sql, values
from tests.compare import assert_same_rows


def test_values_match_sql(spark, odd_folder):
    assert_same_rows(jobs.reconcile_values(spark, odd_folder), targets_sql.RECONCILE_VALUES_SQL, odd_folder)


@pytest.fixture(scope="module")
def written(spark, sf_tiny):
    targets = jobs.load(spark, sf_tiny)
    return targets.migration.sources, {name: targets[name] for name in targets}, lambda _, df: df.cache()


def test_wrong_values_are_named(written):
    sources, targets, stage = written
    first = F.col("source_isn") == targets["traffic_fine"].agg(F.min("source_isn")).first()[0]
    # made-up faults: a swapped text, an id without a vehicle, a lost plate
    wrong = dict(targets)
    wrong["vehicle"] = targets["vehicle"].withColumn("make", F.col("model"))
    wrong["traffic_fine"] = targets["traffic_fine"].withColumn(
        "vehicle_id", F.when(first, F.lit(10**12)).otherwise(F.col("vehicle_id")))
    wrong["vehicle_plate"] = targets["vehicle_plate"].filter("source_isn > 0").orderBy("source_isn").offset(1)
    report = values.reconcile_values(sources, wrong, stage, hot_key_rows=20)
    found = {(r["table"], r["column"]): r["differing"] for r in report.filter("NOT ok").collect()}
    assert found.pop(("vehicle", "make")) > 0
    assert found == {("traffic_fine", "vehicle_id"): 1, **{("vehicle_plate", c): 1 for c in values.COMPARED["vehicle_plate"]}}
    with pytest.raises(values.WrongValuesError, match="traffic_fine.vehicle_id"):
        values.require_right_values(report)
