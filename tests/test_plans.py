"""Physical plans stay in the JVM and avoid plan shapes that break at scale."""

from __future__ import annotations

import re

import pytest

from legacyshift.plans import jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")

JOBS = ["build_vehicles", "build_vehicle_plates", "build_traffic_fines", "build_fine_offences",
        "build_fine_payments", "migration_rejects", "vehicle_fine_history", "outstanding_balance",
        "multi_plate_vehicles", "shared_plates", "code_decoding", "source_quality_profile",
        "offender_summary", "check_reject_count", "check_vin_rule_count", "reconcile_verdict"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_cartesian_or_python_in_plan(spark, sf_tiny, name):
    plan = _plan(getattr(jobs, name)(spark, sf_tiny))
    for bad in FORBIDDEN:
        assert bad not in plan, f"{name} plans {bad}"


def test_fine_only_jobs_do_not_read_repeating_groups(spark, sf_tiny):
    for name in ("build_traffic_fines", "monthly_fine_totals", "offender_summary"):
        plan = _plan(getattr(jobs, name)(spark, sf_tiny))
        scanned = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
        fine_only = ("fine_no", "offence_date", "offender_id", "plate_no", "amount", "status")
        fine_scans = [s for s in scanned if any(c in s for c in fine_only)]
        assert fine_scans and all("payments" not in s and "offence_codes" not in s for s in fine_scans), name


def test_unpartitioned_windows_only_over_bucket_offsets(spark, sf_tiny):
    plan = _plan(jobs.build_traffic_fines(spark, sf_tiny))
    for line in plan.splitlines():
        if "Window [" in line and "windowspecdefinition(" in line:
            spec = line[line.index("windowspecdefinition("):]
            if spec.startswith("windowspecdefinition(_bucket") or "_bucket" in spec.split(",")[0]:
                continue
            assert "_offset" in line or "base_vin" in line or "_bucket" in line, line
