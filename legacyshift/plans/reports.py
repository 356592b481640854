"""Reports over the migrated targets: the documented review queries and follow-up analytics.

Each report is a function of a :class:`FleetMigration` (or of its sources) returning a DataFrame.
Top-k reports order by a unique key before limiting (Spark plans that as a per-partition top-k and
a small merge); parameterised lookups filter the small side first so the join can broadcast it.
Reports that show no vehicle id read ``vehicle_rows``, which saves numbering the vehicles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legacyshift.functions.text import or_blank
from legacyshift.operators.aggregate import balance, ordered_list, profile
from legacyshift.plans.migration import FleetMigration

POOL_CAR_VIN = "KRVZX4NK900000000"
SAMPLE_FINE_NO = "F000000012"


def _zero():
    return F.lit(0).cast("decimal(19,2)")


def _asc(*cols: str):
    return [F.col(c).asc_nulls_last() for c in cols]


def vehicle_fine_pairs(m: FleetMigration, n: int = 10) -> DataFrame:
    """Vehicle count and the first ``n`` vehicle-fine pairs by (fine_no, fine source_isn)."""
    vehicles_total = m.vehicles.count()
    first = (m.fines.filter(F.col("vehicle_id").isNotNull())
             .orderBy(*_asc("fine_no", "source_isn")).limit(n))
    pairs = (m.vehicles.select("vehicle_id", "vin", "owner_national_id")
             .join(F.broadcast(first), "vehicle_id").orderBy(*_asc("fine_no", "source_isn")))
    return pairs.select(F.lit(vehicles_total).cast("long").alias("vehicles"), "vin", "owner_national_id",
                        "fine_no", F.col("source_isn").alias("fine_isn"), "amount", "status")


def multi_plate_vehicles(m: FleetMigration) -> DataFrame:
    """Vehicles with two or more loaded plates, listed as ``seq:plate`` in plate order."""
    item = F.concat(F.col("plate_seq").cast("string"), F.lit(":"), F.coalesce("plate_no", F.lit("")))
    listed = ordered_list(m.plates, ["vehicle_id"], item, ["plate_seq"], "  ", name="plates",
                          count_name="_n").filter(F.col("_n") >= 2)
    return (listed.join(m.vehicles.select("vehicle_id", "vin", "make", "model"), "vehicle_id")
            .select("vin", "make", "model", "plates"))


def reject_summary(m: FleetMigration) -> DataFrame:
    """Rejects per source file and reason."""
    return profile(m.rejects, ["source_file", "reason"], name="rejects")


def reject_listing(m: FleetMigration) -> DataFrame:
    """The quarantine for review, by file and source record."""
    return (m.rejects.select("source_file", "source_isn", "reason", "detail")
            .orderBy("source_file", "source_isn"))


def type_lineage(m: FleetMigration) -> DataFrame:
    """Vehicles per legacy type, the standard type it became and that type's description."""
    types = m.sources.vehicle_type.select(F.col("type_code").alias("vehicle_type_code"), "description")
    if m.small("vehicle_type"):
        types = F.broadcast(types)
    return profile(m.vehicle_rows.join(types, "vehicle_type_code"),
                   ["source_vehicle_type", "vehicle_type_code", "description"], name="vehicles")


def fines_for_vehicle(m: FleetMigration, vin: str = POOL_CAR_VIN) -> DataFrame:
    """All fines of one vehicle across every plate it carried.

    The VIN is unique among vehicles, so the chosen side has at most one row and is broadcast.
    """
    chosen = m.vehicles.filter(F.col("vin") == F.lit(vin)).select("vehicle_id")
    return (m.fines.join(F.broadcast(chosen), "vehicle_id", "inner")
            .select(F.col("source_isn").alias("fine_isn"), "fine_no", "plate_no",
                    F.date_format("offence_date", "yyyy-MM-dd").alias("offence_date"), "amount", "status"))


def rule_listing(m: FleetMigration) -> DataFrame:
    """The VIN powertrain rules as configured, by id."""
    return (m.sources.vin_powertrain_rule
            .select("rule_id", "vin_pattern", "powertrain_code", "priority", "note").orderBy("rule_id"))


def fuel_text_profile(m: FleetMigration) -> DataFrame:
    """How often each raw fuel text occurs among the vehicle records (exact text, NULL one group)."""
    records = m.sources.vehicle_src.select("isn", "fuel_desc").dropDuplicates(["isn"])
    return profile(records, ["fuel_desc"], name="records")


def fuel_text_outcomes(m: FleetMigration) -> DataFrame:
    """For vehicles classified from text or not at all: which legacy text gave which class."""
    picked = m.vehicle_rows.filter(F.col("powertrain_source").isin("FUEL_DESC", "UNKNOWN"))
    counted = profile(picked, ["source_fuel_desc", "powertrain_code"], name="vehicles")
    return counted.select(or_blank("source_fuel_desc").alias("legacy_text"), "powertrain_code", "vehicles")


def provenance_counts(m: FleetMigration) -> DataFrame:
    """Vehicles per powertrain origin, largest first."""
    return profile(m.vehicle_rows, ["powertrain_source"], name="vehicles").orderBy(
        F.col("vehicles").desc(), F.col("powertrain_source"))


def conflict_sample(m: FleetMigration, n: int = 5) -> DataFrame:
    """The ``n`` vehicles with the smallest VIN whose VIN rule contradicts their fuel text."""
    return (m.vehicle_rows.filter(F.col("powertrain_source") == "VIN_RULE_CONFLICT")
            .orderBy(*_asc("vin")).limit(n)
            .select("vin", "make", F.col("source_fuel_desc").alias("legacy_text"), "powertrain_code"))


def multi_offence_fines(m: FleetMigration, n: int = 5, min_offences: int = 3) -> DataFrame:
    """The first ``n`` fines (by fine_no, source_isn) with at least ``min_offences`` offences.

    Offences are counted per fine first (partial aggregate); the ordered text lists are then built
    only for the chosen fines, whose ids are broadcast.
    """
    counts = (m.offences.groupBy("fine_id").agg(F.count(F.lit(1)).alias("_n"))
              .filter(F.col("_n") >= min_offences).select("fine_id"))
    chosen = (m.fines.join(counts, "fine_id", "left_semi")
              .orderBy(*_asc("fine_no", "source_isn")).limit(n)
              .select("fine_id", F.col("source_isn").alias("fine_isn"), "fine_no", "amount", "status"))
    item = F.concat(F.coalesce("offence_code", F.lit("")), F.lit(" "), F.coalesce("offence_desc", F.lit("")))
    lists = ordered_list(m.offences.join(F.broadcast(chosen.select("fine_id")), "fine_id", "left_semi"),
                         ["fine_id"], item, ["seq_no"], " | ", name="offences")
    return chosen.join(lists, "fine_id").select("fine_isn", "fine_no", "amount", "status", "offences")


def payments_for_fine(m: FleetMigration, fine_no: str = SAMPLE_FINE_NO) -> DataFrame:
    """One fine number's payments in order (every fine carrying that number).

    A fine number is not unique, so no size is assumed for the chosen fines; adaptive execution
    broadcasts them when they turn out small.
    """
    chosen = m.fines.filter(F.col("fine_no") == F.lit(fine_no)).select("fine_id")
    return (m.payments.join(chosen, "fine_id", "inner")
            .select(F.col("source_isn").alias("fine_isn"), "seq_no",
                    F.date_format("paid_date", "yyyy-MM-dd").alias("paid"), "paid_amount", "method"))


def _paid_per_fine(m: FleetMigration) -> DataFrame:
    return m.payments.groupBy("fine_id").agg(F.coalesce(F.sum("paid_amount"), _zero()).alias("paid"))


def payment_mismatches(m: FleetMigration) -> DataFrame:
    """Fines with payments whose payments do not add up to the amount, whatever their status."""
    joined = balance(m.fines.filter(F.col("amount").isNotNull()), m.payments, "fine_id", "amount",
                     "paid_amount", how="inner")
    paid = F.coalesce(F.col("paid"), _zero())
    return (joined.filter(paid != F.col("amount"))
            .select(F.col("source_isn").alias("fine_isn"), "fine_no", "amount", paid.alias("paid")))


def powertrain_distribution(m: FleetMigration) -> DataFrame:
    """Vehicles per powertrain class."""
    return profile(m.vehicle_rows, ["powertrain_code"], name="vehicles")


def outstanding_balance(m: FleetMigration) -> DataFrame:
    """Amount still owed on every fine: amount minus all payments (negative when overpaid)."""
    joined = balance(m.fines, m.payments, "fine_id", "amount", "paid_amount", how="left")
    paid = F.coalesce(F.col("paid"), _zero())
    return joined.select(F.col("source_isn").alias("fine_isn"), "fine_no", "status_code", "amount",
                         paid.alias("paid"), (F.col("amount") - paid).alias("outstanding"))


def vehicle_fine_history(m: FleetMigration) -> DataFrame:
    """Per vehicle: fines across all its plates, amounts fined and paid, first and last offence.

    Payments are summed per fine and fines per vehicle before any join to the vehicle table, so a
    vehicle with a huge share of the fines only ever contributes partial aggregates to one task.
    """
    fines = (m.fines.filter(F.col("vehicle_id").isNotNull())
             .join(_paid_per_fine(m), "fine_id", "left"))
    per_vehicle = fines.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("fines"),
        F.sum("amount").alias("fined"),
        F.sum("paid").cast("decimal(19,2)").alias("paid"),
        F.min("offence_date").alias("first_offence"),
        F.max("offence_date").alias("last_offence"))
    return (m.vehicles.select("vehicle_id", "vin").join(per_vehicle, "vehicle_id", "left")
            .select("vin", F.coalesce("fines", F.lit(0)).cast("long").alias("fines"),
                    F.coalesce("fined", _zero()).alias("fined"),
                    F.coalesce("paid", _zero()).alias("paid"), "first_offence", "last_offence"))


def offender_summary(m: FleetMigration) -> DataFrame:
    """Per offender: fines, distinct vehicles involved and amount fined.

    Distinct vehicles are counted in two steps (offender, vehicle) then offender, both partial
    aggregates, so one offender with very many fines never collects them in one place.
    """
    fines = m.fines.filter(F.col("offender_national_id").isNotNull())
    per_pair = fines.groupBy("offender_national_id", "vehicle_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amt"))
    return per_pair.groupBy("offender_national_id").agg(
        F.sum("_n").cast("long").alias("fines"),
        F.count("vehicle_id").cast("long").alias("vehicles"),
        F.coalesce(F.sum("_amt"), _zero()).cast("decimal(19,2)").alias("fined"))


def unresolved_fine_causes(m: FleetMigration) -> DataFrame:
    """Why unresolved fines found no vehicle: no plate, a surplus registration's plate, or unknown."""
    surplus_plates = (m.registrations.filter(F.col("seq") > m.config.max_plates)
                      .select(F.col("reg_num").alias("_plate")).dropna().distinct())
    unresolved = (m.fines.filter(F.col("vehicle_id").isNull())
                  .groupBy("plate_no").agg(F.count(F.lit(1)).alias("_fines")))
    flagged = unresolved.join(surplus_plates.withColumn("_surplus", F.lit(True)),
                              F.col("plate_no") == F.col("_plate"), "left")
    cause = (F.when(F.col("plate_no").isNull(), F.lit("no plate"))
             .when(F.col("_surplus"), F.lit("surplus plate"))
             .otherwise(F.lit("unregistered plate")))
    return flagged.groupBy(cause.alias("cause")).agg(F.sum("_fines").alias("fines"))


def shared_plates(m: FleetMigration) -> DataFrame:
    """Plates loaded on more than one vehicle, and the vehicle fines resolve to (lowest plate isn)."""
    rows = (m.plates.filter(F.col("plate_no").isNotNull())
            .join(m.vehicles.select("vehicle_id", "vin"), "vehicle_id"))
    grouped = rows.groupBy("plate_no").agg(
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.array_sort(F.collect_set("vin")).alias("vins"),
        F.min_by("vin", "source_isn").alias("chosen_vin"))
    return grouped.filter(F.col("vehicles") >= 2).select(
        "plate_no", F.col("vehicles").cast("long"), "vins", "chosen_vin")


def rule_text_agreement(m: FleetMigration) -> DataFrame:
    """How VIN rules and fuel text agree: vehicles per winning-rule code and text class."""
    from legacyshift.functions.classify import classify_text
    from legacyshift.functions.text import normalise_letters
    from legacyshift.plans.vehicles import with_powertrain_rule
    rows = with_powertrain_rule(m.vehicle_rows, "vin", m.sources.vin_powertrain_rule).select(
        F.col("_rule.powertrain_code").alias("rule_code"),
        classify_text(normalise_letters("source_fuel_desc")).alias("text_class"))
    return profile(rows, ["rule_code", "text_class"], name="vehicles")


def payment_method_mix(m: FleetMigration) -> DataFrame:
    """Payments per year and decoded method: count and amount."""
    rows = m.payments.select(F.year("paid_date").alias("year"), "method", "paid_amount")
    return rows.groupBy("year", "method").agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum("paid_amount"), _zero()).alias("paid"))


def reject_trend(m: FleetMigration) -> DataFrame:
    """Rejects per source file, reason and offence month of the rejected fine.

    Shows whether unresolved fines cluster in time; surplus registrations carry no date and form the
    NULL month of their file.
    """
    months = m.fines.select("source_isn", F.trunc("offence_date", "month").alias("month"))
    fine_rejects = (m.rejects.filter(F.col("source_file") == "traffic_fines.csv")
                    .join(months, "source_isn", "left"))
    plate_rejects = (m.rejects.filter(F.col("source_file") != "traffic_fines.csv")
                     .withColumn("month", F.lit(None).cast("date")))
    both = fine_rejects.unionByName(plate_rejects)
    return profile(both, ["source_file", "reason", "month"], name="rejects")
