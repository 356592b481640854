"""Reports on the tables that an earlier run published, without the sources and without migrating again.

``PublishedTables`` stands in for the migration in every report of ``REPORTS``: it has the six tables under the
same names, read from the store, and the descriptions of the vehicle types.
"""

from __future__ import annotations

from functools import reduce
from types import SimpleNamespace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legacyshift.operators.lookup import BROADCAST_MAX_ROWS
from legacyshift.plans import reports
from legacyshift.plans.migration import TARGET_TABLES
from legacyshift.sources.store import TableStore

#: The reports that need nothing but published tables, by name.
REPORTS = {report.__name__: report for report in (
    reports.vehicle_fine_pairs, reports.multi_plate_vehicles, reports.reject_summary, reports.reject_listing,
    reports.type_lineage, reports.fines_for_vehicle, reports.fuel_text_outcomes, reports.provenance_counts,
    reports.conflict_sample, reports.multi_offence_fines, reports.payments_for_fine, reports.payment_mismatches,
    reports.powertrain_distribution, reports.outstanding_balance, reports.vehicle_fine_history,
    reports.offender_summary, reports.shared_plates, reports.payment_method_mix, reports.reject_trend)}

#: Short reports whose rows the overview repeats: item, outcome and count columns.
_REPEATED = {
    "reject_summary": ("source_file", "reason", "rejects"),
    "type_lineage": ("source_vehicle_type", "vehicle_type_code", "vehicles"),
    "fuel_text_outcomes": ("legacy_text", "powertrain_code", "vehicles"),
    "provenance_counts": ("powertrain_source", None, "vehicles"),
    "powertrain_distribution": ("powertrain_code", None, "vehicles"),
}
#: Long reports that the overview counts after writing them.
_COUNTED = ("multi_plate_vehicles", "payment_mismatches", "shared_plates", "vehicle_fine_history")


class PublishedTables:
    """The published run of a store, as the reports read it."""

    def __init__(self, store: TableStore, vehicle_type: DataFrame):
        run_id = store.current()
        for table, name in TARGET_TABLES.items():
            setattr(self, name, store.read(table, run_id))
        self.vehicle_rows = self.vehicles
        self.sources = SimpleNamespace(vehicle_type=vehicle_type)

    def small(self, table: str) -> bool:
        """Whether a reference table is small enough to broadcast."""
        return getattr(self.sources, table).limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS

    def report(self, name: str) -> DataFrame:
        return REPORTS[name](self)


def overview(tables: PublishedTables, folder: str) -> DataFrame:
    """What the main reports say: ``(report, item, outcome, n)``.

    Short reports are repeated row by row; long ones are written below ``folder`` under their names and counted.
    """
    none, parts = F.lit(None).cast("string"), []
    for name, (item, outcome, n) in _REPEATED.items():
        parts.append(tables.report(name).select(
            F.lit(name).alias("report"), F.col(item).alias("item"),
            (F.col(outcome) if outcome else none).alias("outcome"), F.col(n).cast("long").alias("n")))
    for name in _COUNTED:
        rows = tables.report(name)
        rows.write.parquet(f"{folder}/{name}")
        written = rows.sparkSession.read.parquet(f"{folder}/{name}").agg(F.count(F.lit(1)).alias("n"))
        parts.append(written.select(F.lit(name).alias("report"), none.alias("item"), none.alias("outcome"), "n"))
    return reduce(DataFrame.unionByName, parts)
