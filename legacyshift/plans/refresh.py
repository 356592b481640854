"""Bring a migrated store up to date with a later register extract, keeping ids stable.

A vehicle (by VIN) or fine (by record number) that was there before keeps its id; a new one gets an id
never given out before, even when the holder of the highest id is gone. All six tables are written as
a new run and published together, so readers switch in one step and a failed refresh changes nothing.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legacyshift.operators.keys import next_key_start
from legacyshift.operators.lookup import skew_safe_left_join
from legacyshift.plans.load import WrittenTargets
from legacyshift.plans.migration import TARGET_TABLES, GivenIds, MigrationConfig
from legacyshift.plans.sources import FleetSources
from legacyshift.sources.files import read_text, write_text
from legacyshift.sources.store import TableStore

# File of a run that names the first ids no run has given out yet.
NEXT_IDS = "next_ids.json"


@dataclass(frozen=True)
class Refresh:
    """The published tables before and after a refresh."""

    before: Mapping[str, DataFrame]
    targets: Mapping[str, DataFrame]
    hot_key_rows: int | None


def next_ids(store: TableStore, run_id: str, tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """First unused ids: above those in the tables and above those that earlier runs gave out."""
    text = read_text(store.spark, f"{store.run_path(run_id)}/{NEXT_IDS}")
    earlier = json.loads(text) if text else {}
    return {table: max(next_key_start(tables[table], id_col), earlier.get(table, 1))
            for table, id_col in (("vehicle", "vehicle_id"), ("traffic_fine", "fine_id"))}


def publish_with_ids(store: TableStore, run_id: str, tables: Mapping[str, DataFrame], start: dict[str, int]) -> None:
    """Publish a run and note the first ids that it leaves unused; ``start`` are those before it."""
    used = next_ids(store, run_id, tables)
    write_text(store.spark, f"{store.run_path(run_id)}/{NEXT_IDS}",
               json.dumps({name: max(start[name], used[name]) for name in start}))
    store.publish(run_id)


def refresh_store(store: TableStore, later: FleetSources, config: MigrationConfig | None = None,
                  run_id: str | None = None) -> Refresh:
    """Rebuild the six tables from ``later`` with the ids of the published run, and publish them."""
    current = store.current()
    before = {name: store.read(name, current) for name in TARGET_TABLES}
    start = next_ids(store, current, before)
    given = GivenIds(vehicles=before["vehicle"].select("vin", "vehicle_id"),
                     fines=before["traffic_fine"].select(F.col("source_isn").alias("isn"), "fine_id"),
                     next_vehicle=start["vehicle"], next_fine=start["traffic_fine"])
    run_id = run_id or TableStore.new_run_id()
    written = WrittenTargets(store, run_id, later, config, given)
    after = {name: written[name] for name in TARGET_TABLES}
    publish_with_ids(store, run_id, after, start)
    return Refresh(before, after, written.migration.config.hot_key_rows)


def moved_fines(refresh: Refresh) -> DataFrame:
    """Fines that resolve to another vehicle than before: ``(source_isn, old_vin, new_vin)``.

    Ids are stable, so the vehicle ids are compared and only the fines that moved look up their VINs.
    """
    old = refresh.before["traffic_fine"].select("source_isn", F.col("vehicle_id").alias("_old"))
    new = refresh.targets["traffic_fine"].select("source_isn", F.col("vehicle_id").alias("_new"))
    moved = old.join(new, "source_isn").filter(~F.col("_old").eqNullSafe(F.col("_new")))
    for side, tables, vin in (("_old", refresh.before, "old_vin"), ("_new", refresh.targets, "new_vin")):
        vehicles = tables["vehicle"].select("vehicle_id", F.col("vin").alias(vin))
        moved = skew_safe_left_join(moved, vehicles, side, "vehicle_id", refresh.hot_key_rows,
                                    spread="source_isn")
    return moved.select("source_isn", "old_vin", "new_vin")
