"""Vehicle records to the ``vehicle`` and ``vehicle_plate`` targets.

A vehicle is one base VIN (the first 17 characters of the VIN); each record of it is one plate
registration. Registrations are ranked within their base VIN by (vin, isn) in plain character order,
so the bare VIN comes first and suffix ``10`` precedes ``2``. Rank 1 is the surviving vehicle row,
ranks 1-3 are the loaded plates and later ranks are quarantined.

Plan shape: one shuffle for the ranking window on the base VIN, which drops repeated deliveries as well,
broadcast lookups against the reference tables, and surrogate ids looked up in bitmaps of the record numbers. The plate join reuses the window's partitioning on the base VIN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legacyshift.functions.classify import classify_text, derive_with_provenance
from legacyshift.functions.text import base_key, clean_text, describe, normalise_letters
from legacyshift.operators.lookup import add_matching_rule, lookup
from legacyshift.operators.ranking import distinct_records, number_records, number_within
from legacyshift.operators.routing import quarantine, split_rows

VIN_LENGTH = 17
MAX_PLATES = 3
VEHICLE_FILE = "vehicles.csv"
SURPLUS_REASON = "more than 3 plates registered on one VIN"

VEHICLE_COLUMNS = ("vehicle_id", "source_isn", "vin", "owner_national_id", "make", "model", "color",
                   "year_built", "source_vehicle_type", "vehicle_type_code", "source_fuel_desc",
                   "powertrain_code", "powertrain_source")
PLATE_COLUMNS = ("vehicle_id", "plate_seq", "plate_no", "source_isn")


def vehicle_records(vehicle_src: DataFrame) -> DataFrame:
    """One row per record (repeated deliveries collapsed), text cleaned, the car group lifted."""
    return cleaned_vehicles(distinct_records(vehicle_src, "isn"))


def cleaned_vehicles(vehicle_src: DataFrame) -> DataFrame:
    """Every row of the register, text cleaned, the car group lifted."""
    return vehicle_src.select(
        "isn",
        clean_text("reg_num").alias("reg_num"),
        clean_text("personnel_id").alias("personnel_id"),
        clean_text("car_details.make").alias("make"),
        clean_text("car_details.model").alias("model"),
        clean_text("car_details.color").alias("color"),
        F.col("year"),
        clean_text("vin").alias("vin"),
        clean_text("veh_type").alias("veh_type"),
        clean_text("fuel_desc").alias("fuel_desc"),
    )


def registrations(records: DataFrame, vin_length: int = VIN_LENGTH, hot: Sequence[str] = ()) -> DataFrame:
    """Records with a VIN, numbered within their base VIN by (vin, isn): column ``seq``.

    Repeated deliveries count once. Records without a VIN are left out before the window, so they never pile into
    one partition. ``hot`` names base VINs, such as a placeholder, with too many records for one task.
    """
    with_base = (records.filter(F.col("vin").isNotNull())
                 .withColumn("base_vin", base_key("vin", vin_length)))
    if not hot:
        return number_records(with_base, ["base_vin"], ["vin", "isn"])
    is_hot = F.col("base_vin").isin(*hot)
    return number_records(with_base.filter(~is_hot), ["base_vin"], ["vin", "isn"]).unionByName(number_within(
        distinct_records(with_base.filter(is_hot), "isn"), ["base_vin"], ["vin", "isn"], name="seq", hot=hot))


def base_key_of(vin_col, vin_length: int = VIN_LENGTH):
    """Base VIN of a cleaned VIN column."""
    return base_key(vin_col, vin_length)


def with_powertrain_rule(df: DataFrame, vin: str, rules: DataFrame, out: str = "_rule") -> DataFrame:
    """Add the winning VIN rule, struct (rule_id, powertrain_code): lowest (priority, rule_id) that matches."""
    return add_matching_rule(df, vin, rules, "vin_pattern", ["priority", "rule_id"],
                             ["rule_id", "powertrain_code"], out)


def vehicle_rows(ranked: DataFrame, vehicle_type_map: DataFrame, rules: DataFrame,
                 broadcast_map: bool | None = None) -> DataFrame:
    """The surviving row of each base VIN with its standard type and derived powertrain (no id yet)."""
    survivors = ranked.filter(F.col("seq") == 1)
    typed = lookup(survivors, vehicle_type_map, on={"veh_type": "source_type"},
                   values={"vehicle_type_code": "type_code"}, default={"vehicle_type_code": "UN"},
                   broadcast=broadcast_map)
    typed = with_powertrain_rule(typed, "base_vin", rules)
    derived = derive_with_provenance(F.col("_rule.powertrain_code"),
                                     classify_text(normalise_letters("fuel_desc")))
    return typed.select(
        F.col("isn").alias("source_isn"),
        F.col("base_vin").alias("vin"),
        F.col("personnel_id").alias("owner_national_id"),
        "make", "model", "color",
        F.col("year").alias("year_built"),
        F.col("veh_type").alias("source_vehicle_type"),
        "vehicle_type_code",
        F.col("fuel_desc").alias("source_fuel_desc"),
        derived.alias("_pt"),
        F.col("_rule.rule_id").alias("rule_id"),
    ).withColumns({"powertrain_code": F.col("_pt.code"),
                   "powertrain_source": F.col("_pt.source")}).drop("_pt")


def build_plates(ranked: DataFrame, vehicles: DataFrame,
                 max_plates: int = MAX_PLATES) -> DataFrame:
    """The ``vehicle_plate`` target: registrations ranked 1 to ``max_plates`` under their vehicle's id.

    A NULL plate still takes its slot. Every kept row finds its vehicle (both come from the same
    ranking), so the join is inner.
    """
    kept, _ = split_rows(ranked, F.col("seq") <= max_plates)
    ids = vehicles.select(F.col("vin").alias("base_vin"), "vehicle_id")
    return (kept.join(ids, on="base_vin", how="inner")
            .select("vehicle_id", F.col("seq").alias("plate_seq"), F.col("reg_num").alias("plate_no"),
                    F.col("isn").alias("source_isn")))


def surplus_registrations(ranked: DataFrame, max_plates: int = MAX_PLATES) -> DataFrame:
    """Registrations past the plate cap, as quarantine records; they are not loaded."""
    _, surplus = split_rows(ranked, F.col("seq") <= max_plates)
    detail = describe("plate %s (VIN %s, would have been plate %d)", "reg_num", "vin", "seq")
    return quarantine(surplus, VEHICLE_FILE, "isn", SURPLUS_REASON, detail)
