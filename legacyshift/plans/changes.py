"""Keep a migrated store current from a feed of changed legacy records, without another extract.

A changed vehicle record can move every registration of its VIN up or down, and with them plates and the
fines written against those plates. ``apply_changes`` follows that chain: it ranks only the VINs that the feed
touches, resolves only fines that are new, changed, or on a plate whose vehicle may differ now, and copies
everything else as it is. The six tables are written as a new run and published together.

Besides the feed and the reference tables it reads what the last run stored: the six targets and the ranked
registrations. Vehicles and fines that stay keep their ids.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legacyshift.functions.text import base_key
from legacyshift.operators.keys import assign_keys, keep_keys
from legacyshift.operators.lookup import BROADCAST_MAX_ROWS, skew_safe_left_join
from legacyshift.operators.ranking import distinct_records
from legacyshift.operators.routing import collect_rejects
from legacyshift.plans import fines as fn
from legacyshift.plans import vehicles as vh
from legacyshift.plans.migration import REJECT_COLUMNS, TARGET_TABLES, MigrationConfig
from legacyshift.plans.refresh import next_ids, publish_with_ids
from legacyshift.sources.store import TableStore

REGISTRATIONS = "_stage/registrations"


@dataclass(frozen=True)
class ChangeFeed:
    """Changed records of both legacy files: their columns and ``deleted``, each record once.

    New and changed records come whole; of deleted ones only ``isn`` is read.
    """

    vehicles: DataFrame
    fines: DataFrame


@dataclass(frozen=True)
class AppliedChanges:
    """The published tables before and after, and the fines that may differ.

    ``fed`` are the record numbers of the feed's fines, ``moved`` those of other fines that changed vehicle.
    """

    before: Mapping[str, DataFrame]
    after: Mapping[str, DataFrame]
    fed: DataFrame
    moved: DataFrame


def apply_changes(store: TableStore, feed: ChangeFeed, reference: Mapping[str, DataFrame],
                  config: MigrationConfig | None = None) -> AppliedChanges:
    """Apply ``feed`` to the published tables and publish the result; a failure changes nothing.

    The tables then hold the rows of a full migration of the changed files. Applying a feed again gives the
    same tables.
    """
    config, run_id, current = config or MigrationConfig(), TableStore.new_run_id(), store.current()
    before = {name: store.read(name, current) for name in TARGET_TABLES}
    start, stage = next_ids(store, current, before), partial(store.stage, run_id)
    small = {name: reference[name].limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS
             for name in ("vehicle_type_map", "code_lookup")}

    # vehicles: rank the registrations of every VIN that a changed record had or has
    known = store.read(REGISTRATIONS, current)
    fed_vehicles = stage("fed_vehicles", distinct_records(feed.vehicles))
    records = vh.vehicle_records(fed_vehicles.filter(~F.col("deleted")).drop("deleted"))
    touched = known.join(fed_vehicles.select("isn"), "isn", "left_semi").select("base_vin")
    vins = stage("touched_vins", touched.unionByName(records.filter(F.col("vin").isNotNull()).select(
        base_key("vin", config.vin_length).alias("base_vin"))).distinct())
    others = known.join(vins, "base_vin", "left_semi").join(fed_vehicles.select("isn"), "isn", "left_anti")
    ranked = stage("ranked_again", vh.registrations(
        others.select(*records.columns).unionByName(records), config.vin_length))
    registrations = stage("registrations", known.join(vins, "base_vin", "left_anti").unionByName(ranked))

    by_vin = vins.withColumnRenamed("base_vin", "vin")
    old_vehicles = before["vehicle"].join(by_vin, "vin", "left_semi").select("vin", "vehicle_id")
    rows = vh.vehicle_rows(ranked, reference["vehicle_type_map"], reference["vin_powertrain_rule"],
                           small["vehicle_type_map"]).drop("rule_id")
    vehicles = stage("changed_vehicles", keep_keys(
        rows, "vehicle_id", "vin", "source_isn", old_vehicles, start["vehicle"], partial(stage, "matched_vehicles")
    ).select(*vh.VEHICLE_COLUMNS))
    after = {"vehicle": store.write_once(run_id, "vehicle", before["vehicle"].join(
        by_vin, "vin", "left_anti").select(*vh.VEHICLE_COLUMNS).unionByName(vehicles))}

    # plates of those vehicles, and the vehicle that each plate they had or have leads to now
    new_plates = stage("changed_plates", vh.build_plates(ranked, vehicles, config.max_plates))
    old_ids = old_vehicles.select("vehicle_id")
    after["vehicle_plate"] = store.write_once(run_id, "vehicle_plate", before["vehicle_plate"].join(
        old_ids, "vehicle_id", "left_anti").select(*vh.PLATE_COLUMNS).unionByName(new_plates))
    plate_nos = (before["vehicle_plate"].join(old_ids, "vehicle_id", "left_semi").select("plate_no")
                 .unionByName(new_plates.select("plate_no")).filter(F.col("plate_no").isNotNull()).distinct())
    holders = after["vehicle_plate"].join(plate_nos, "plate_no", "left_semi").groupBy("plate_no").agg(
        F.min_by("vehicle_id", "source_isn").alias("_now"))
    leads = stage("changed_leads", plate_nos.join(holders, "plate_no", "left").select(
        F.col("plate_no").alias("_plate"), "_now", F.lit(True).alias("_touched")))

    # fines: new and changed records are resolved; others only follow their plate
    fed_fines = stage("fed_fines", distinct_records(feed.fines))
    fed = fed_fines.select(F.col("isn").alias("source_isn"))
    new_fines = fn.fine_records(fed_fines.filter(~F.col("deleted")).drop("deleted"))
    old_fines = before["traffic_fine"].join(fed, "source_isn", "left_semi").select(
        F.col("source_isn").alias("isn"), "fine_id")
    numbered = stage("numbered_fines", keep_keys(new_fines, "fine_id", "isn", "isn", old_fines, start["traffic_fine"],
                                                 partial(stage, "matched_fines")))
    bridge = after["vehicle_plate"].join(numbered.select("plate_no").distinct(), "plate_no", "left_semi")
    keyed = stage("keyed_fines", fn.resolved_fines(numbered, bridge, reference["code_lookup"], [], small["code_lookup"]))
    followed = skew_safe_left_join(before["traffic_fine"].join(fed, "source_isn", "left_anti"), leads, "plate_no",
                                   "_plate", config.hot_key_rows, spread="source_isn")
    now = F.when(F.col("_touched"), F.col("_now")).otherwise(F.col("vehicle_id"))
    after["traffic_fine"] = store.write_once(run_id, "traffic_fine", followed.withColumn("vehicle_id", now).select(
        *fn.FINE_COLUMNS).unionByName(fn.build_fines(keyed)))
    moved = stage("moved_fines", followed.filter(~now.eqNullSafe(F.col("vehicle_id"))).select("source_isn"))
    for name, build, columns in (("traffic_fine_offence", fn.build_offences, fn.OFFENCE_COLUMNS),
                                 ("traffic_fine_payment", fn.build_payments, fn.PAYMENT_COLUMNS)):
        kept = before[name].join(fed, "source_isn", "left_anti").select(*columns)
        after[name] = store.write_once(run_id, name, kept.unionByName(
            build(keyed, reference["code_lookup"], small["code_lookup"])))

    united = stage("unnumbered_rejects", collect_rejects(
        vh.surplus_registrations(registrations, config.max_plates), fn.unresolved_fines(after["traffic_fine"])))
    after["migration_reject"] = store.write_once(run_id, "migration_reject", assign_keys(
        united, "reject_id", "source_isn", prefix=["source_file"], rows_per_bucket=config.rows_per_bucket
    ).select(*REJECT_COLUMNS))
    publish_with_ids(store, run_id, after, start)
    return AppliedChanges(before, after, fed, moved)


def _whole_fines(tables: Mapping[str, DataFrame], fines: DataFrame, name: str) -> DataFrame:
    """The given fines with their offences and payments in one column."""
    rows = tables["traffic_fine"].join(fines, "source_isn", "left_semi").select(
        "source_isn", F.struct(*fn.FINE_COLUMNS).alias("fine"))
    for table, columns in (("traffic_fine_offence", fn.OFFENCE_COLUMNS), ("traffic_fine_payment", fn.PAYMENT_COLUMNS)):
        # one record's own occurrences
        parts = tables[table].join(fines, "source_isn", "left_semi").groupBy("source_isn").agg(
            F.array_sort(F.collect_list(F.struct("seq_no", *(c for c in columns if c != "seq_no")))).alias(table))
        rows = rows.join(parts, "source_isn", "left")
    return rows.select("source_isn", F.struct(*rows.columns[1:]).alias(name))


def changed_fines(changes: AppliedChanges, hot_key_rows: int | None = None) -> DataFrame:
    """Fines added, deleted or changed, offences and payments included: ``(source_isn, change, vin, paid)``.

    ``vin`` and ``paid`` are as after the update, NULL and 0 where there is none.
    """
    sides = _whole_fines(changes.before, changes.fed, "_old").join(
        _whole_fines(changes.after, changes.fed, "_new"), "source_isn", "full_outer")
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "deleted").otherwise("changed")
    found = sides.filter(~F.col("_old").eqNullSafe(F.col("_new"))).select("source_isn", change.alias("change")).unionByName(
        changes.moved.select("source_isn", F.lit("changed").alias("change")))
    paid = changes.after["traffic_fine_payment"].join(found, "source_isn", "left_semi").groupBy("source_isn").agg(
        F.sum("paid_amount").alias("paid"))
    fines = changes.after["traffic_fine"].select("source_isn", "vehicle_id")
    vehicles = changes.after["vehicle"].select(F.col("vehicle_id").alias("_id"), "vin")
    named = skew_safe_left_join(found.join(fines, "source_isn", "left"), vehicles, "vehicle_id", "_id", hot_key_rows,
                                spread="source_isn")
    return named.join(paid, "source_isn", "left").select(
        "source_isn", "change", "vin", F.coalesce("paid", F.lit(0)).cast("decimal(19,2)").alias("paid"))
