"""Source-level jobs equal their reference SQL; approximate aggregates stay within their bounds."""

from __future__ import annotations

import duckdb
import pytest

from legacyshift.plans import jobs, profiling_sql
from tests.compare import assert_same_rows, duck_rows

NAMES = ["vehicle_contract_rows", "fine_contract_rows", "flatten_offence_codes", "flatten_payments",
         "offence_overflow", "classify_fuel_text", "vehicle_type_lookup", "vin_rule_match",
         "registration_numbering", "rule_defaults", "code_decoding", "invalid_dates",
         "monthly_fine_totals", "offence_code_trend", "fine_no_conflicts", "duplicate_deliveries",
         "source_quality_profile", "diff_snapshots"]


@pytest.mark.parametrize("name", NAMES)
def test_source_job_matches_sql(spark, odd_folder, name):
    sql = getattr(profiling_sql, name.upper() + "_SQL")
    assert_same_rows(getattr(jobs, name)(spark, odd_folder), sql, odd_folder)


def test_approx_plates_within_five_percent(spark, sf_small):
    est = {r["month"]: r["plates"] for r in jobs.approx_plates_per_month(spark, sf_small).collect()}
    sql = profiling_sql._F_REC + """
      SELECT CAST(date_trunc('month', CASE WHEN offence_date BETWEEN 10000101 AND 99991231
             THEN CAST(try_strptime(CAST(offence_date AS VARCHAR), '%Y%m%d') AS DATE) END) AS DATE) AS month,
             count(DISTINCT plate_no) AS plates FROM f_rec GROUP BY 1"""
    _, exact = duck_rows(sql, sf_small)
    assert len(est) == len(exact)
    for month, plates in exact:
        assert abs(est[month] - plates) <= 0.05 * plates, (month, est[month], plates)


def test_approx_quantiles_within_rank_error(spark, sf_small):
    rows = jobs.approx_amount_quantiles(spark, sf_small).collect()
    sql = profiling_sql._F_REC + "SELECT status, list_sort(list(amount)) FROM f_rec WHERE amount IS NOT NULL GROUP BY status"
    _, groups = duck_rows(sql, sf_small)
    exact = dict(groups)
    assert {r["status_code"] for r in rows} == set(exact)
    for r in rows:
        values = exact[r["status_code"]]
        n = len(values)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            lo = max(0, int(q * n - 0.01 * n) - 1)
            hi = min(n - 1, int(q * n + 0.01 * n) + 1)
            assert values[lo] <= got <= values[hi], (r["status_code"], q, got)
