"""Reports over the migrated targets equal their reference SQL."""

from __future__ import annotations

import pytest

from legacyshift.plans import jobs, reports_sql
from tests.compare import assert_same_rows

NAMES = ["vehicle_fine_pairs", "multi_plate_vehicles", "reject_summary", "reject_listing",
         "type_lineage", "fines_for_vehicle", "rule_listing", "fuel_text_profile",
         "fuel_text_outcomes", "provenance_counts", "conflict_sample", "multi_offence_fines",
         "payments_for_fine", "payment_mismatches", "powertrain_distribution", "outstanding_balance",
         "vehicle_fine_history", "offender_summary", "unresolved_fine_causes", "shared_plates",
         "rule_text_agreement", "payment_method_mix", "reject_trend"]


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, odd_folder, name):
    sql = getattr(reports_sql, name.upper() + "_SQL")
    assert_same_rows(getattr(jobs, name)(spark, odd_folder), sql, odd_folder)


def test_provenance_counts_largest_first(spark, sf_small):
    rows = jobs.provenance_counts(spark, sf_small).collect()
    counts = [r["vehicles"] for r in rows]
    assert counts == sorted(counts, reverse=True)
