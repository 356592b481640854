"""Extract, validation, manifest and CSV round trip."""

from __future__ import annotations

import json
import os

import duckdb
from pyspark.sql import functions as F

from legacyshift.plans import jobs


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_roundtrip_has_no_mismatch(spark, odd_folder):
    rows = jobs.contract_csv_roundtrip(spark, odd_folder).collect()
    assert len(rows) == 4
    for r in rows:
        assert r["mismatched"] == 0 and r["written"] == r["read"], r


def test_extract_jobs_match_sql(spark, odd_folder):
    from legacyshift.plans import extract_sql
    from tests.compare import assert_same_rows
    for name in ("extract_flat_files", "check_manifest", "validate_inputs", "contract_csv_roundtrip"):
        assert_same_rows(getattr(jobs, name)(spark, odd_folder),
                         getattr(extract_sql, name.upper() + "_SQL"), odd_folder)
