"""Reports on a published store equal those of the migration and read no source."""

from __future__ import annotations

from legacyshift import cli
from legacyshift.plans import jobs, reports_sql
from legacyshift.plans.published import REPORTS, PublishedTables, overview
from legacyshift.plans.sources import read_table
from legacyshift.session import work_dir
from tests.compare import assert_same_rows


def test_reports_read_published_tables_only(spark, odd_folder):
    targets = jobs.load(spark, odd_folder)
    for name in targets:
        targets[name]
    targets.store.publish(targets.run_id)
    tables = PublishedTables(targets.store, read_table(spark, odd_folder, "vehicle_type"))
    for name in sorted(REPORTS):
        files = tables.report(name).inputFiles()
        assert files and not [f for f in files if "_src" in f or "map" in f or "rule" in f], name
        if name != "reject_trend":
            assert_same_rows(tables.report(name), getattr(reports_sql, f"{name.upper()}_SQL"), odd_folder)
    folder = work_dir(spark, "reports-test")
    assert_same_rows(overview(tables, folder), reports_sql.PUBLISHED_STORE_REPORTS_SQL, odd_folder)
    assert spark.read.parquet(f"{folder}/shared_plates").columns == ["plate_no", "vehicles", "vins", "chosen_vin"]


def test_command_line_reports(spark, sf_tiny, capsys):
    root, types, out = work_dir(spark, "store-test"), f"{sf_tiny}/vehicle_type.parquet", work_dir(spark, "reports-test")
    assert cli.main(["report", "provenance_counts", "--store", root, "--types", types]) == 1
    assert cli.main(["migrate", "--sources", sf_tiny, "--store", root, "--skip-extract"]) == 0
    assert cli.main(["report", "provenance_counts", "--store", root, "--types", types]) == 0
    assert "VIN_RULE" in capsys.readouterr().out
    assert cli.main(["report", "outstanding_balance", "--store", root, "--types", types, "--out", out]) == 0
    assert spark.read.parquet(out).count() == jobs.build_traffic_fines(spark, sf_tiny).count()
