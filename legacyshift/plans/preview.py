"""What changed migration rules would change, before they go live. Nothing is written to a published store."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legacyshift.plans.migration import FleetMigration
from legacyshift.plans.vehicles import vehicle_rows

_DECIDED = ("vehicle_type_code", "powertrain_code", "powertrain_source")


@dataclass(frozen=True)
class ProposedRules:
    """The rules that are to replace the present ones."""

    max_plates: int
    vehicle_type_map: DataFrame
    vin_powertrain_rule: DataFrame


def add_type_mappings(present: DataFrame, added: DataFrame) -> DataFrame:
    """The type map with further entries; a legacy type that is mapped already keeps its entry."""
    return present.unionByName(added.join(present, "source_type", "left_anti").select(*present.columns))


def _differences(rows: DataFrame, table: str, values: dict[str, tuple[Column, Column]]) -> DataFrame:
    """One row per value that differs; ``values`` has the old and the new value of each column."""
    found = F.array(*[F.struct(F.lit(name).alias("column"), old.cast("string").alias("old_value"),
                               new.cast("string").alias("new_value")) for name, (old, new) in values.items()])
    return (rows.select(F.lit(table).alias("table"), "source_isn", F.inline(found))
            .filter(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def preview_rule_changes(m: FleetMigration, proposed: ProposedRules) -> DataFrame:
    """Every migrated value that ``proposed`` changes: ``(table, source_isn, column, old_value, new_value)``.

    Both rule sets work on the same ranked registrations. Fines aren't migrated twice: the plates that would
    resolve to another vehicle are found first, and only their fines are looked up.
    """
    ranked, before, after = m.registrations, m.config.max_plates, proposed.max_plates
    old = vehicle_rows(ranked, m.sources.vehicle_type_map, m.sources.vin_powertrain_rule, m.small("vehicle_type_map"))
    new = vehicle_rows(ranked, proposed.vehicle_type_map, proposed.vin_powertrain_rule)
    both = old.select("source_isn", *_DECIDED).join(
        new.select("source_isn", *[F.col(c).alias(f"new_{c}") for c in _DECIDED]), "source_isn")
    vehicles = _differences(both, "vehicle", {c: (F.col(c), F.col(f"new_{c}")) for c in _DECIDED})

    def loaded(limit: int, value: str | Column) -> Column:
        return F.when(F.col("seq") <= limit, value if isinstance(value, Column) else F.col(value))

    plates = _differences(ranked.withColumnRenamed("isn", "source_isn"), "vehicle_plate",
                          {"plate_seq": (loaded(before, "seq"), loaded(after, "seq"))})

    carrier = F.struct("isn", "base_vin")
    moved = (ranked.filter(F.col("reg_num").isNotNull() & (F.col("seq") <= max(before, after)))
             .groupBy(F.col("reg_num").alias("plate_no"))
             .agg(F.min(loaded(before, carrier)).alias("old"), F.min(loaded(after, carrier)).alias("new"))
             .filter(~F.col("old.base_vin").eqNullSafe(F.col("new.base_vin"))))
    fines = m.fine_records.select(F.col("isn").alias("source_isn"), "plate_no").join(moved, "plate_no")
    return vehicles.unionByName(plates).unionByName(
        _differences(fines, "traffic_fine", {"vin": (F.col("old.base_vin"), F.col("new.base_vin"))}))
