"""The migration's inputs: the two legacy extracts and the five reference tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from legacyshift.operators.ranking import distinct_delivered, repeated_records

SOURCE_TABLES = ("vehicle_src", "fine_src")
REFERENCE_TABLES = ("code_lookup", "vehicle_type", "vehicle_type_map", "powertrain_type",
                    "vin_powertrain_rule")

# Records of the two legacy files.
VEHICLE_RECORD = (
    "isn long, reg_num string, personnel_id string, car_details struct<make:string,model:string,color:string>, "
    "year int, vin string, veh_type string, fuel_desc string")
FINE_RECORD = (
    "isn long, fine_no string, plate_no string, offence_date int, location string, amount decimal(9,2), status string, "
    "offender_id string, offence_codes array<string>, "
    "payments array<struct<pay_date:int,pay_amt:decimal(9,2),pay_meth:string>>")

# Rows each reference table is configured with; a mismatch fails the run.
REFERENCE_TABLE_ROWS = {
    "code_lookup": 16,
    "vehicle_type": 7,
    "vehicle_type_map": 16,
    "powertrain_type": 5,
    "vin_powertrain_rule": 11,
}


@dataclass(frozen=True)
class FleetSources:
    """Legacy extracts (nested, raw as delivered) and the reference tables of the new model."""

    vehicle_src: DataFrame
    fine_src: DataFrame
    code_lookup: DataFrame
    vehicle_type: DataFrame
    vehicle_type_map: DataFrame
    powertrain_type: DataFrame
    vin_powertrain_rule: DataFrame
    # Reject records of source records that couldn't be read; they go to the quarantine as they are.
    unreadable: DataFrame | None = None

    def reference(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in REFERENCE_TABLES}

    @cached_property
    def _repeated_vehicles(self) -> DataFrame | None:
        return repeated_records(self.vehicle_src)

    @cached_property
    def _repeated_fines(self) -> DataFrame | None:
        return repeated_records(self.fine_src)

    def distinct_vehicles(self, rows: DataFrame) -> DataFrame:
        """One of the ``rows`` for each vehicle record; they are columns of ``vehicle_src`` with ``isn``."""
        return distinct_delivered(rows, self._repeated_vehicles)

    def distinct_fines(self, rows: DataFrame) -> DataFrame:
        """One of the ``rows`` for each fine record; they are columns of ``fine_src`` with ``isn``."""
        return distinct_delivered(rows, self._repeated_fines)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_reference_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The reference tables of the new model, by name."""
    return {name: read_table(spark, folder, name) for name in REFERENCE_TABLES}


def read_fleet_sources(spark: SparkSession, folder: str) -> FleetSources:
    """Read the seven input tables of the migration from one folder."""
    return FleetSources(**{name: read_table(spark, folder, name) for name in SOURCE_TABLES},
                        **read_reference_tables(spark, folder))
