"""The migration as one lazy graph: six target tables built from the sources.

``FleetMigration`` exposes every intermediate and target as a DataFrame, built when first asked for.
The eager work is small: quantiles of the raw record numbers (for surrogate-key buckets) and size checks
of the reference tables before they are broadcast. A ``stage`` function stores what several targets share.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legacyshift.functions.text import base_key, clean_text
from legacyshift.operators.keys import (RECORDS_PER_BUCKET, ROWS_PER_BUCKET, KeyRanges, add_places, assign_keys,
                                        assign_record_keys, keep_keys, key_places, key_ranges)
from legacyshift.operators.lookup import BROADCAST_MAX_ROWS, hot_keys
from legacyshift.operators.routing import collect_rejects
from legacyshift.plans import fines as fn
from legacyshift.plans import vehicles as vh
from legacyshift.plans.sources import FleetSources
from legacyshift.session import checkpoint_root

# Target tables in the order they are written, with the attribute of the migration that builds each.
TARGET_TABLES = {
    "vehicle": "vehicles",
    "vehicle_plate": "plates",
    "traffic_fine": "fines",
    "traffic_fine_offence": "offences",
    "traffic_fine_payment": "payments",
    "migration_reject": "rejects",
}
REJECT_COLUMNS = ("reject_id", "source_file", "source_isn", "reason", "detail")


@dataclass(frozen=True)
class MigrationConfig:
    """Parameters of the migration rules and of the physical plan."""

    vin_length: int = vh.VIN_LENGTH
    max_plates: int = vh.MAX_PLATES
    # Plates carrying at least this many fines are joined by broadcast instead of by shuffle.
    hot_key_rows: int | None = 1_000_000
    rows_per_bucket: int = ROWS_PER_BUCKET


@dataclass(frozen=True)
class GivenIds:
    """Ids given out by earlier runs. They stay with their row; new rows are numbered above all of them."""

    vehicles: DataFrame  # vin, vehicle_id
    fines: DataFrame  # isn, fine_id
    next_vehicle: int
    next_fine: int


class FleetMigration:
    """Targets of the vehicle and fine migration over one set of sources."""

    def __init__(self, sources: FleetSources, config: MigrationConfig | None = None,
                 stage: Callable[[str, DataFrame], DataFrame] | None = None,
                 given: GivenIds | None = None):
        """``stage`` materialises intermediates that several targets share (the ranked registrations,
        the vehicles, the numbered and the resolved fines), e.g. by writing them to the run folder and reading them
        back, which cuts lineage. Without it everything stays one lazy plan. ``given`` keeps ids
        stable when a migrated store is refreshed."""
        self.sources = sources
        self.config = config or MigrationConfig()
        self._stage = stage
        self._given = given

    # -- vehicles ---------------------------------------------------------------------------
    @cached_property
    def vehicle_records(self) -> DataFrame:
        return vh.vehicle_records(self.sources.vehicle_src)

    @cached_property
    def registrations(self) -> DataFrame:
        """Records with a VIN, ranked within their base VIN (``seq``)."""
        return self._stored("registrations", vh.registrations(
            vh.cleaned_vehicles(self.sources.vehicle_src), self.config.vin_length, self.hot_vins))

    @cached_property
    def reference_rows(self) -> dict[str, int]:
        """The row count of each reference table, from one small job."""
        union = reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("name"))
                                               for name, df in self.sources.reference().items()])
        return {r["name"]: r["count"] for r in union.groupBy("name").count().collect()}

    def small(self, table: str) -> bool:
        """Whether a reference table is small enough to broadcast (checked, not assumed)."""
        return self.reference_rows.get(table, 0) <= BROADCAST_MAX_ROWS

    def _hot(self, source: DataFrame, key: Column) -> list:
        """Keys with at least ``hot_key_rows`` rows; a source of fewer rows isn't searched."""
        least = self.config.hot_key_rows
        return [] if least is None or source.count() < least else hot_keys(source, key, least)

    @cached_property
    def hot_vins(self) -> list:
        """Base VINs with too many records to be ranked by one task, found on the raw column."""
        return self._hot(self.sources.vehicle_src, base_key(clean_text("vin"), self.config.vin_length))

    @cached_property
    def hot_plates(self) -> list:
        """Plates carrying at least ``hot_key_rows`` fines, found on the raw plate column."""
        return self._hot(self.sources.fine_src, clean_text("plate_no"))

    @cached_property
    def vehicle_rows(self) -> DataFrame:
        """The vehicles without their ids, and the VIN rule that decided each (``rule_id``)."""
        return vh.vehicle_rows(self.registrations, self.sources.vehicle_type_map,
                               self.sources.vin_powertrain_rule, self.small("vehicle_type_map"))

    @cached_property
    def vehicles(self) -> DataFrame:
        rows = self.vehicle_rows.drop("rule_id")
        if self._given is None:
            keyed = self._numbered_vehicles(rows)
        else:
            keyed = keep_keys(rows, "vehicle_id", "vin", "source_isn", self._given.vehicles,
                              self._given.next_vehicle, partial(self._stored, "matched_vehicles"))
        return self._stored("vehicle", keyed.select(*vh.VEHICLE_COLUMNS))

    def _numbered_vehicles(self, rows: DataFrame) -> DataFrame:
        if self._stage is not None:
            first = self.registrations.filter(F.col("seq") == 1).select("isn")
            places = key_places(first, "isn")
            # a record number that two vehicles share, or that is missing, doesn't tell them apart
            if places is not None and places.keys == first.count():
                return add_places(rows, "vehicle_id", "source_isn", places)
        return assign_keys(rows, "vehicle_id", "source_isn",
                           keys=self.sources.vehicle_src.select(F.col("isn").alias("source_isn")),
                           rows_per_bucket=self.config.rows_per_bucket)

    @cached_property
    def plates(self) -> DataFrame:
        return vh.build_plates(self.registrations, self.vehicles, self.config.max_plates)

    @cached_property
    def plate_rejects(self) -> DataFrame:
        return vh.surplus_registrations(self.registrations, self.config.max_plates)

    # -- fines ------------------------------------------------------------------------------
    @cached_property
    def fine_records(self) -> DataFrame:
        return fn.fine_records(self.sources.fine_src)

    @cached_property
    def fine_ranges(self) -> KeyRanges:
        return key_ranges(self.sources.fine_src, "isn", min(self.config.rows_per_bucket, RECORDS_PER_BUCKET))

    def _numbered_fines(self, columns: Sequence[str], more: DataFrame | None = None) -> DataFrame:
        """These columns of the fine records under their ids; an id depends on the record numbers only."""
        return assign_record_keys(fn.cleaned_fines(self.sources.fine_src).select("isn", *columns), "fine_id", "isn",
                                  ranges=self.fine_ranges, more=more)

    @cached_property
    def matched_fines(self) -> DataFrame:
        """Whole fine records, with the ids that earlier runs gave them."""
        return self._stored("keyed_fines", keep_keys(
            self.fine_records, "fine_id", "isn", "isn", self._given.fines, self._given.next_fine,
            partial(self._stored, "matched_fines")))

    @cached_property
    def keyed_fines(self) -> DataFrame:
        """The repeating fields of the fines under their ids. Offences and payments need no more, so they don't
        wait for the vehicles."""
        if self._given is not None:
            return self.matched_fines
        places = key_places(self.sources.fine_src, "isn")
        if places is None:
            return self._stored("keyed_fines", self._numbered_fines(fn.REPEATING_FIELDS))
        records = self.sources.distinct_fines(fn.cleaned_fines(self.sources.fine_src).select("isn", *fn.REPEATING_FIELDS))
        return self._stored("keyed_fines", add_places(records, "fine_id", "isn", places))

    @cached_property
    def fines(self) -> DataFrame:
        codes, small = self.sources.code_lookup, self.small("code_lookup")
        if self._given is not None:
            resolved = fn.resolved_fines(self.matched_fines.drop(*fn.REPEATING_FIELDS), self.plates, codes,
                                         self.hot_plates, small)
        else:
            # only record numbers and plates are shuffled to find the vehicles
            held = fn.with_vehicle(fn.cleaned_fines(self.sources.fine_src).select("isn", "plate_no"), self.plates,
                                   self.hot_plates).filter(F.col("vehicle_id").isNotNull()).select("isn", "vehicle_id")
            resolved = fn.with_status(self._numbered_fines(fn.SINGLE_FIELDS, held), codes, small)
        return self._stored("traffic_fine", fn.build_fines(resolved))

    @cached_property
    def offences(self) -> DataFrame:
        return fn.build_offences(self.keyed_fines, self.sources.code_lookup, self.small("code_lookup"))

    @cached_property
    def payments(self) -> DataFrame:
        return fn.build_payments(self.keyed_fines, self.sources.code_lookup, self.small("code_lookup"))

    @cached_property
    def fine_rejects(self) -> DataFrame:
        return fn.unresolved_fines(self.fines)

    # -- quarantine -------------------------------------------------------------------------
    @cached_property
    def rejects(self) -> DataFrame:
        """The shared quarantine with a dense ``reject_id`` in (source_file, source_isn) order."""
        # The union is read several times (bucket edges and counts, numbering) and depends on the whole fine
        # resolution; it is stored once instead of resolving every fine again.
        united = self._store_rejects(collect_rejects(
            self.plate_rejects, self.fine_rejects, *([] if self.sources.unreadable is None else [self.sources.unreadable])))
        keyed = assign_keys(united, "reject_id", "source_isn", prefix=["source_file"],
                            rows_per_bucket=self.config.rows_per_bucket)
        return keyed.select(*REJECT_COLUMNS)

    def _stored(self, name: str, df: DataFrame) -> DataFrame:
        return df if self._stage is None else self._stage(name, df)

    def _store_rejects(self, df: DataFrame) -> DataFrame:
        if self._stage is not None:
            return self._stage("unnumbered_rejects", df)
        checkpoint_root(df.sparkSession)
        return df.checkpoint(eager=True)

    def target(self, name: str) -> DataFrame:
        """One target table by name; nothing that only the others need is built."""
        return getattr(self, TARGET_TABLES[name])

    def targets(self) -> dict[str, DataFrame]:
        """The six target tables by name."""
        return {name: self.target(name) for name in TARGET_TABLES}


def surrogate_keys(m: FleetMigration) -> DataFrame:
    """Every loaded vehicle, fine and reject with its natural key and surrogate id."""
    return (m.vehicles.select(F.lit("vehicle").alias("table"),
                              F.col("source_isn").cast("string").alias("natural_key"),
                              F.col("vehicle_id").alias("id"))
            .unionByName(m.fines.select(F.lit("traffic_fine").alias("table"),
                                        F.col("source_isn").cast("string").alias("natural_key"),
                                        F.col("fine_id").alias("id")))
            .unionByName(m.rejects.select(F.lit("migration_reject").alias("table"),
                                          F.concat_ws(":", "source_file", F.col("source_isn").cast("string"))
                                          .alias("natural_key"),
                                          F.col("reject_id").alias("id"))))
