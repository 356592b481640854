"""Command line.

``python -m legacyshift.cli migrate --sources DIR --store DIR`` runs the migration, prints the stage
report and the reconciliation checks, and exits 0 when the run is VERIFIED and published, 1 when any
stage fails. ``python -m legacyshift.cli reconcile --sources DIR --store DIR`` checks the published
targets of a store against the sources again and exits 1 unless they are VERIFIED; with ``--values`` every
column is compared value by value as well. ``python -m legacyshift.cli report NAME --store DIR --types FILE`` prints
a report on the published tables, or writes it as Parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import sys

from legacyshift.plans.pipeline import EXIT_FAILED, migrate, migrate_delivery
from legacyshift.plans.published import REPORTS, PublishedTables
from legacyshift.session import build_session
from legacyshift.sources.store import TableStore


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="legacyshift")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("migrate", help="extract, validate, load, reconcile and publish")
    run.add_argument("--sources", required=True, help="folder with the legacy and reference tables")
    run.add_argument("--store", required=True, help="root folder of the target table store")
    run.add_argument("--run-id", default=None, help="resume this run instead of starting a new one")
    run.add_argument("--skip-extract", action="store_true", help="load without writing flat files")
    run.add_argument("--strict-vin-length", action="store_true",
                     help="fail the run when any record has a VIN shorter than 17 characters")
    run.add_argument("--from-contract", action="store_true",
                     help="load from the validated contract files instead of the nested sources")
    run.add_argument("--master", default=None)
    load = sub.add_parser("load-delivery", help="migrate from a delivered folder of contract files")
    load.add_argument("--delivery", required=True, help="folder with the four contract files and the manifest")
    load.add_argument("--sources", required=True, help="folder with the reference tables")
    load.add_argument("--store", required=True)
    load.add_argument("--master", default=None)
    rec = sub.add_parser("reconcile", help="check a store's published targets against the sources")
    rec.add_argument("--sources", required=True)
    rec.add_argument("--store", required=True)
    rec.add_argument("--values", action="store_true", help="compare every value with the sources, not only counts")
    rec.add_argument("--master", default=None)
    rep = sub.add_parser("report", help="report on a store's published targets; reads no source")
    rep.add_argument("name", choices=sorted(REPORTS))
    rep.add_argument("--store", required=True)
    rep.add_argument("--types", required=True, help="Parquet file with the vehicle types of the new model")
    rep.add_argument("--out", default=None, help="new folder for all rows; without it the first 50 are printed")
    rep.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    if args.command == "migrate" and args.skip_extract and args.from_contract:
        parser.error("--from-contract loads the extracted files, so it can't go with --skip-extract; "
                     "use load-delivery for files that exist already")

    spark = build_session(f"legacyshift-{args.command}", master=args.master)
    if args.command == "report":
        return report_on_store(spark, args.name, args.store, args.types, args.out)
    if args.command == "reconcile":
        return reconcile_store(spark, args.sources, args.store, args.values)
    try:
        if args.command == "load-delivery":
            result = migrate_delivery(spark, args.delivery, args.sources, args.store)
        else:
            result = migrate(spark, args.sources, args.store, run_id=args.run_id,
                             skip_extract=args.skip_extract, strict_vin_length=args.strict_vin_length,
                             load_from_contract=args.from_contract)
    except Exception as err:
        print(f"FAILED: {err}", file=sys.stderr)
        return EXIT_FAILED
    for stage, status, detail in result.stages:
        print(f"{stage:<28} {status:<8} {detail}")
    for row in result.checks:
        print(f"  {row['check']:<16} expected {row['expected']:>10}  actual {row['actual']:>10}  "
              f"{'ok' if row['ok'] else 'MISMATCH'}")
    passed = sum(1 for r in result.checks if r["ok"])
    print(f"{result.verdict}: {passed}/{len(result.checks)}")
    return result.exit_code


def report_on_store(spark, name: str, store_root: str, types: str, out: str | None = None) -> int:
    """Print a report on the published tables, or write all its rows to the new folder ``out``."""
    store = TableStore(spark, store_root)
    if store.current() is None:
        print(f"FAILED: no published run in {store_root}", file=sys.stderr)
        return EXIT_FAILED
    rows = PublishedTables(store, spark.read.parquet(types)).report(name)
    if out:
        rows.write.parquet(out)
    else:
        rows.show(50, truncate=False)
    return 0


def reconcile_store(spark, sources_folder: str, store_root: str, compare_values: bool = False) -> int:
    """Print the eleven checks, the reference counts and the verdict; 0 only when VERIFIED.

    With ``compare_values``, columns that hold other values than the sources give are named and fail it too.
    """
    from legacyshift.plans import checks, values
    from legacyshift.plans.migration import TARGET_TABLES
    from legacyshift.plans.sources import read_fleet_sources
    from legacyshift.session import work_dir

    store = TableStore(spark, store_root)
    if store.current() is None:
        print(f"FAILED: no published run in {store_root}", file=sys.stderr)
        return EXIT_FAILED
    sources = read_fleet_sources(spark, sources_folder)
    targets = {name: store.read(name) for name in TARGET_TABLES}
    report = checks.reconcile_checks(sources, targets).collect()
    refs = checks.reference_table_counts(sources)
    for row in report:
        print(f"  {row['check']:<16} expected {row['expected']:>10}  actual {row['actual']:>10}  "
              f"{'ok' if row['ok'] else 'MISMATCH'}")
    for row in refs.collect():
        print(f"  {row['table']:<20} seed {row['expected']:>6}  actual {row['actual']:>6}  "
              f"{'ok' if row['ok'] else 'MISMATCH'}")
    verdict = checks.reconcile_verdict(spark.createDataFrame(report), refs).first()
    print(f"{verdict['verdict']}: {verdict['passed']}/{verdict['total']}")
    if compare_values:
        scratch = TableStore(spark, work_dir(spark, "expected-values"))
        report = values.reconcile_values(sources, targets, lambda name, df: scratch.write("expected", name, df))
        try:
            values.require_right_values(report)
        except values.WrongValuesError as err:
            print(f"FAILED: {err}", file=sys.stderr)
            return EXIT_FAILED
        print("every value equals the sources")
    return 0 if verdict["verdict"] == "VERIFIED" else EXIT_FAILED


if __name__ == "__main__":
    sys.exit(main())
