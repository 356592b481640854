"""Entry points: each job reads the tables of one folder and returns its result as a DataFrame.

Every function takes ``(spark, folder)``, where ``folder`` holds ``<table>.parquet`` for the two
legacy extracts and the five reference tables.
"""

from __future__ import annotations

import dataclasses
import logging

from pyspark.sql import DataFrame, SparkSession

from legacyshift.plans import checks
from legacyshift.plans.load import WrittenTargets
from legacyshift.plans.migration import FleetMigration, surrogate_keys
from legacyshift.plans.refresh import Refresh, moved_fines, refresh_store
from legacyshift.plans.sources import read_fleet_sources, read_table
from legacyshift.session import work_dir
from legacyshift.sources.store import TableStore

log = logging.getLogger(__name__)


def load(spark: SparkSession, folder: str) -> WrittenTargets:
    """The targets over the tables of ``folder``, written to a new store as they are asked for."""
    store = TableStore(spark, work_dir(spark, "store"))
    return WrittenTargets(store, TableStore.new_run_id(), read_fleet_sources(spark, folder))


def migration(spark: SparkSession, folder: str) -> FleetMigration:
    """The migration over the tables of ``folder``; what several results share is stored once."""
    return load(spark, folder).migration


def build_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """One vehicle per base VIN: survivor row, standard type, powertrain with its provenance.

    Short and missing VINs are reported before the table is written; they do not stop it.
    """
    targets = load(spark, folder)
    vin = checks.check_vin_length(targets.migration.sources).first()
    if not vin["ok"]:
        log.warning("%d short or missing VINs, first isn %d", vin["short_vins"], vin["first_isn"])
    return targets["vehicle"]


def build_vehicle_plates(spark: SparkSession, folder: str) -> DataFrame:
    """The first three registrations of each vehicle as its plates."""
    return load(spark, folder)["vehicle_plate"]


def build_traffic_fines(spark: SparkSession, folder: str) -> DataFrame:
    """Every fine with its plate resolved to a vehicle and its status decoded."""
    return load(spark, folder)["traffic_fine"]


def build_fine_offences(spark: SparkSession, folder: str) -> DataFrame:
    """Each fine's offence codes under the fine's surrogate key, decoded."""
    return load(spark, folder)["traffic_fine_offence"]


def build_fine_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Each fine's part payments under the fine's surrogate key, dates parsed, methods decoded."""
    return load(spark, folder)["traffic_fine_payment"]


def migration_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The shared quarantine: surplus registrations and fines whose plate finds no vehicle."""
    return load(spark, folder)["migration_reject"]


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Natural key and surrogate id of every loaded vehicle, fine and reject."""
    return surrogate_keys(migration(spark, folder))


def _report(name: str):
    from legacyshift.plans import reports

    fn = getattr(reports, name)

    def job(spark: SparkSession, folder: str) -> DataFrame:
        return fn(migration(spark, folder))

    job.__name__ = name
    job.__doc__ = fn.__doc__
    return job


vehicle_fine_pairs = _report("vehicle_fine_pairs")
multi_plate_vehicles = _report("multi_plate_vehicles")
reject_summary = _report("reject_summary")
reject_listing = _report("reject_listing")
type_lineage = _report("type_lineage")
fines_for_vehicle = _report("fines_for_vehicle")
rule_listing = _report("rule_listing")
fuel_text_profile = _report("fuel_text_profile")
fuel_text_outcomes = _report("fuel_text_outcomes")
provenance_counts = _report("provenance_counts")
conflict_sample = _report("conflict_sample")
multi_offence_fines = _report("multi_offence_fines")
payments_for_fine = _report("payments_for_fine")
payment_mismatches = _report("payment_mismatches")
powertrain_distribution = _report("powertrain_distribution")
outstanding_balance = _report("outstanding_balance")
vehicle_fine_history = _report("vehicle_fine_history")
offender_summary = _report("offender_summary")
unresolved_fine_causes = _report("unresolved_fine_causes")
shared_plates = _report("shared_plates")
rule_text_agreement = _report("rule_text_agreement")
payment_method_mix = _report("payment_method_mix")
reject_trend = _report("reject_trend")


def _source_job(name: str):
    from legacyshift.plans import profiling

    fn = getattr(profiling, name)

    def job(spark: SparkSession, folder: str) -> DataFrame:
        return fn(read_fleet_sources(spark, folder))

    job.__name__ = name
    job.__doc__ = fn.__doc__
    return job


vehicle_contract_rows = _source_job("vehicle_contract_rows")
fine_contract_rows = _source_job("fine_contract_rows")
flatten_offence_codes = _source_job("flatten_offence_codes")
flatten_payments = _source_job("flatten_payments")
offence_overflow = _source_job("offence_overflow")
classify_fuel_text = _source_job("classify_fuel_text")
vehicle_type_lookup = _source_job("vehicle_type_lookup")
vin_rule_match = _source_job("vin_rule_match")
registration_numbering = _source_job("registration_numbering")
rule_defaults = _source_job("rule_defaults")
code_decoding = _source_job("code_decoding")
invalid_dates = _source_job("invalid_dates")
monthly_fine_totals = _source_job("monthly_fine_totals")
offence_code_trend = _source_job("offence_code_trend")
fine_no_conflicts = _source_job("fine_no_conflicts")
duplicate_deliveries = _source_job("duplicate_deliveries")
source_quality_profile = _source_job("source_quality_profile")
approx_plates_per_month = _source_job("approx_plates_per_month")
approx_amount_quantiles = _source_job("approx_amount_quantiles")


def diff_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Record-by-record changes between the register extract and its later extract."""
    from legacyshift.plans import profiling

    return profiling.diff_vehicle_snapshots(read_table(spark, folder, "vehicle_src"),
                                            read_table(spark, folder, "vehicle_src_next"))


def _reconcile_job(name: str, check: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        targets = load(spark, folder)
        return checks.reconcile_checks(targets.migration.sources, targets, (check,))

    job.__name__ = name
    job.__doc__ = f"Reconciliation check '{check}': source expectation against the loaded targets."
    return job


check_vehicle_count = _reconcile_job("check_vehicle_count", "vehicles")
check_plate_count = _reconcile_job("check_plate_count", "plates")
check_plate_conservation = _reconcile_job("check_plate_conservation", "conservation")
check_type_mapped = _reconcile_job("check_type_mapped", "type_mapped")
check_classified = _reconcile_job("check_classified", "classified")
check_vin_rule_count = _reconcile_job("check_vin_rule_count", "from_vin")
check_fine_count = _reconcile_job("check_fine_count", "fines")
check_offence_count = _reconcile_job("check_offence_count", "offences")
check_payment_count = _reconcile_job("check_payment_count", "payments")
check_fines_resolved = _reconcile_job("check_fines_resolved", "fines_resolved")
check_reject_count = _reconcile_job("check_reject_count", "rejects")


def reconcile_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """All eleven checks and the reference counts folded into one verdict."""
    targets = load(spark, folder)
    sources = targets.migration.sources
    return checks.reconcile_verdict(checks.reconcile_checks(sources, targets),
                                    checks.reference_table_counts(sources))


def reconcile_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every written column compared with the sources, value by value; a difference fails the run."""
    from legacyshift.plans import values
    targets = load(spark, folder)
    return values.require_right_values(values.reconcile_values(
        targets.migration.sources, targets, lambda name, df: targets.store.stage(targets.run_id, name, df)))


def check_vin_length(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose VIN is missing or shorter than 17 characters: count, first isn, ok."""
    return checks.check_vin_length(read_fleet_sources(spark, folder))


def reference_table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Configured against actual row counts of the reference tables."""
    return checks.reference_table_counts(read_fleet_sources(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs in required target columns."""
    return checks.check_not_null_targets(load(spark, folder))


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking a primary or unique key of the targets."""
    return checks.check_unique_targets(load(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows whose reference finds no parent."""
    targets = load(spark, folder)
    return checks.check_foreign_keys_targets(targets, targets.migration.sources)


def check_plate_seq_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Plates numbered outside 1 to 3."""
    return checks.check_plate_seq_rule(load(spark, folder)["vehicle_plate"])


def check_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Target values wider than their declared width or precision."""
    return checks.check_widths_targets(load(spark, folder))


def extract_flat_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four contract files and a manifest to a new work folder; records per file."""
    from legacyshift.plans import extract
    return extract.extract_flat_files(spark, read_fleet_sources(spark, folder), work_dir(spark, "extract"))


def validate_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the contract files, then validate every row of each against its declared types."""
    from legacyshift.plans import extract
    out = work_dir(spark, "extract")
    extract.extract_flat_files(spark, read_fleet_sources(spark, folder), out)
    return extract.validate_inputs(spark, out)


def check_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the contract files, then compare the manifest's counts with the records in each file."""
    from legacyshift.plans import extract
    out = work_dir(spark, "extract")
    extract.extract_flat_files(spark, read_fleet_sources(spark, folder), out)
    return extract.check_manifest(spark, out)


def contract_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four contract shapes as CSV and read them back; nothing may change."""
    from legacyshift.plans import extract
    return extract.contract_csv_roundtrip(spark, read_fleet_sources(spark, folder),
                                          work_dir(spark, "roundtrip"))


def migrate_all(spark: SparkSession, folder: str) -> DataFrame:
    """Extract, validate, load, reconcile and publish into a new store; the run's stage report."""
    from legacyshift.plans.pipeline import migrate
    return migrate(spark, folder, work_dir(spark, "store")).report(spark)


def full_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Reload twice and once with a failing gate: identical reruns, failed runs publish nothing."""
    from legacyshift.plans.pipeline import full_reload as reload_drill
    return reload_drill(spark, folder, work_dir(spark, "store"))


def restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a run partway, resume it, and compare it with an uninterrupted run."""
    from legacyshift.plans.pipeline import restart_after_stop as restart_drill
    return restart_drill(spark, folder, work_dir(spark, "store"))


def _fine_stream(spark: SparkSession, folder: str, **options) -> DataFrame:
    """The fines as a stream, whether the table is one file or a folder of part files."""
    from legacyshift.sources.files import is_folder
    table = f"{folder}/fine_src.parquet"
    stream = spark.readStream.schema(read_fleet_sources(spark, folder).fine_src.schema).options(**options)
    if is_folder(spark, table):
        return stream.parquet(table)
    return stream.option("pathGlobFilter", "fine_src.parquet").parquet(folder)


def stream_fine_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load fine_src as a stream into the fine table (plates built first); the final fine table."""
    from legacyshift.streaming.fine_load import FineStreamLoader, read_loaded, start_fine_stream
    m = migration(spark, folder)
    out = work_dir(spark, "fine-stream")
    m.plates.write.parquet(f"{out}/vehicle_plate")
    plates = spark.read.parquet(f"{out}/vehicle_plate")
    loader = FineStreamLoader(plates, m.sources.code_lookup, f"{out}/traffic_fine",
                              f"{out}/migration_reject", hot_plates=m.hot_plates,
                              codes_small=m.small("code_lookup"))
    start_fine_stream(_fine_stream(spark, folder), loader, f"{out}/_checkpoint").awaitTermination()
    return read_loaded(spark, f"{out}/traffic_fine")


def stream_monthly_fines(spark: SparkSession, folder: str) -> DataFrame:
    """Running fine counts and amounts per offence month from fine_src read as a stream."""
    from legacyshift.streaming.monthly import start_monthly_totals
    out = work_dir(spark, "monthly-stream")
    start_monthly_totals(_fine_stream(spark, folder), f"{out}/result", f"{out}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/result")


def vehicle_link_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Base VINs grouped into clusters linked by shared plates or owners."""
    from legacyshift.plans.clusters import vehicle_link_clusters as clusters
    return clusters(read_fleet_sources(spark, folder))


def learned_fuel_text_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Powertrain predicted from fuel texts and inspectors' notes for vehicles no VIN rule covers, and for held-out ones."""
    from legacyshift.plans.learn import learned_fuel_text_classifier as learned
    return learned(read_fleet_sources(spark, folder), read_table(spark, folder, "inspection_src"))


def published_store_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the migrated tables, then report on them from the store alone."""
    from legacyshift.plans.published import PublishedTables, overview
    targets = load(spark, folder)
    for name in targets:
        targets[name]
    targets.store.publish(targets.run_id)
    return overview(PublishedTables(targets.store, read_table(spark, folder, "vehicle_type")), work_dir(spark, "reports"))


def _migrated_then_refreshed(spark: SparkSession, folder: str) -> Refresh:
    """Migrate the register into a new store, then refresh that store with the later extract."""
    targets = load(spark, folder)
    for name in targets:
        targets[name]
    targets.store.publish(targets.run_id)
    later = dataclasses.replace(targets.migration.sources,
                                vehicle_src=read_table(spark, folder, "vehicle_src_next"))
    return refresh_store(targets.store, later)


def vehicle_snapshot_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The vehicle table after a migrated store took in the later extract; ids are stable."""
    return _migrated_then_refreshed(spark, folder).targets["vehicle"]


def refresh_all_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh all six targets with the later extract; the fines that change vehicle."""
    return moved_fines(_migrated_then_refreshed(spark, folder))


def plate_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per plate, every vehicle and registration rank that carried it in either register extract."""
    from legacyshift.plans import profiling
    return profiling.plate_history(read_table(spark, folder, "vehicle_src"),
                                   read_table(spark, folder, "vehicle_src_next"))


def freeze_powertrain_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Freeze powertrains decided from fuel text into VIN rules, then apply them to the later extract."""
    from legacyshift.plans import rules
    return rules.freeze_powertrain_rules(load(spark, folder), read_table(spark, folder, "vehicle_src_next"))


def suggest_vin_rules(spark: SparkSession, folder: str) -> DataFrame:
    """VIN rules proposed from what inspectors wrote about the drive."""
    from legacyshift.plans import rules
    return rules.suggest_vin_rules(read_table(spark, folder, "inspection_src"),
                                   read_table(spark, folder, "vin_powertrain_rule"))


def rebuild_fine_records(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the fines, then rebuild the nested legacy records from the written tables as a table."""
    from legacyshift.plans import rollback
    targets = load(spark, folder)
    return targets.store.write(targets.run_id, "fine_records", rollback.rebuild_fine_records(targets))


def load_enforced_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Load only rows that meet the target model's constraints; every refused row with its reason."""
    from legacyshift.plans.enforce import load_enforced
    return load_enforced(load(spark, folder), TableStore.new_run_id())


def contract_file_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Extract to contract files, then load and reconcile from those files; the run's stage report."""
    from legacyshift.plans.pipeline import migrate
    return migrate(spark, folder, work_dir(spark, "store"), load_from_contract=True).report(spark)
