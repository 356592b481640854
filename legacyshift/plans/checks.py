"""Reconciliation and constraint checks.

Reconciliation compares what the sources say should be loaded (``expected``) with what the targets
hold (``actual``). Expected values come from the source records and reference tables only -- never
from the mapping's output -- and are derived through different operators than the mapping uses
(aggregates, ``min_by`` and one regular expression instead of windows and LIKE rules), so a bug in
the mapping cannot hide itself. Only one-row results reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legacyshift.functions.text import base_key, clean_text
from legacyshift.operators.aggregate import count_where
from legacyshift.operators.constraints import (check_foreign_key, check_id_reference, check_not_null, check_rule,
                                               check_unique, check_width)
from legacyshift.operators.lookup import RULES_PER_CASE, matches_any_pattern
from legacyshift.operators.patterns import first_patterns
from legacyshift.plans.sources import REFERENCE_TABLE_ROWS, FleetSources

VIN_LENGTH = 17
PLATE_CAP = 3
CHECK_ORDER = ("vehicles", "plates", "conservation", "type_mapped", "classified", "from_vin",
               "fines", "offences", "payments", "fines_resolved", "rejects")
# Checks whose expected value comes from the vehicle counts or the fine counts.
VEHICLE_COUNT_CHECKS = {"vehicles", "plates", "conservation", "type_mapped", "classified", "from_vin", "rejects"}
FINE_COUNT_CHECKS = {"fines", "offences", "payments", "fines_resolved", "rejects"}


class SourceExpectations:
    """Counts the sources promise, computed independently of the mapping."""

    def __init__(self, sources: FleetSources, vin_length: int = VIN_LENGTH, plate_cap: int = PLATE_CAP):
        self.s = sources
        self.vin_length = vin_length
        self.plate_cap = plate_cap

    def vehicle_records(self) -> DataFrame:
        """(isn, vin, base, reg_num, veh_type) of distinct records that have a VIN."""
        return self.s.distinct_vehicles(self.all_records())

    def all_records(self) -> DataFrame:
        """The same with repeated deliveries."""
        cleaned = self.s.vehicle_src.select("isn", clean_text("vin").alias("vin"), clean_text("reg_num").alias("reg_num"),
                              clean_text("veh_type").alias("veh_type"))
        return (cleaned.filter(F.col("vin").isNotNull())
                .withColumn("base", base_key("vin", self.vin_length)))

    def vehicle_counts(self) -> DataFrame:
        """One row: records with a VIN, distinct base VINs, capped plate total and surplus; and of the base VINs,
        those whose first record (by (vin, isn)) has a type that maps to a code other than UN, and those that a
        VIN rule matches, tested with one regular expression.

        All come from one row for each base VIN. A rule table too long for an expression is matched by an automaton.
        """
        per_base = self.vehicle_records().groupBy("base").agg(
            F.count(F.lit(1)).alias("_n"), F.min_by("veh_type", F.struct("vin", "isn")).alias("veh_type"))
        mapped = (self.s.vehicle_type_map.filter(F.col("type_code") != "UN")
                  .select(F.col("source_type").alias("veh_type"), F.lit(True).alias("_mapped")).distinct())
        rules = self.s.vin_powertrain_rule
        patterns = [r[0] for r in rules.select("vin_pattern").limit(RULES_PER_CASE + 1).collect()]
        many = len(patterns) > RULES_PER_CASE
        ruled = F.lit(None).cast("long") if many else F.count_if(matches_any_pattern(F.col("base"), patterns))
        surplus = F.greatest(F.col("_n") - F.lit(self.plate_cap), F.lit(0))
        counts = per_base.join(mapped, "veh_type", "left").agg(
            F.count(F.lit(1)).alias("bases"), F.coalesce(F.sum(F.col("_n") - surplus), F.lit(0)).alias("kept"),
            F.coalesce(F.sum(surplus), F.lit(0)).alias("surplus"), F.coalesce(F.sum("_n"), F.lit(0)).alias("records"),
            F.count("_mapped").alias("mapped"), ruled.alias("ruled"))
        if not many:
            return counts
        found = first_patterns(per_base.select("base"), rules, "vin_pattern", ["rule_id"], "rule_id")
        return counts.drop("ruled").crossJoin(found.agg(F.count(F.lit(1)).alias("ruled")))

    def kept_plates(self) -> DataFrame:
        """Distinct non-NULL plates of the first ``plate_cap`` registrations of each base VIN."""
        w = Window.partitionBy("base").orderBy("vin", "isn")
        # copies of a record share its rank and its plate, so they needn't be dropped first
        ranked = self.all_records().withColumn("_r", F.dense_rank().over(w))
        return (ranked.filter((F.col("_r") <= self.plate_cap) & F.col("reg_num").isNotNull())
                .select(F.col("reg_num").alias("_plate")).distinct())

    def fine_counts(self) -> DataFrame:
        """One row: fines, offence occurrences, payment occurrences and fines on a kept plate.

        Fines are counted per plate first, so a plate with many fines reaches the join as one row.
        """
        # the arrays are counted before repeated deliveries are dropped, which may shuffle the rows
        fines = self.s.distinct_fines(self.s.fine_src.select(
            "isn", clean_text("plate_no").alias("plate"), F.size("offence_codes").alias("_o"), F.size("payments").alias("_p")))
        per_plate = fines.groupBy("plate").agg(
            F.count(F.lit(1)).alias("_n"), F.sum(F.greatest("_o", F.lit(0))).alias("_o"),
            F.sum(F.greatest("_p", F.lit(0))).alias("_p"))
        flagged = per_plate.join(self.kept_plates().withColumn("_kept", F.lit(True)),
                             F.col("plate") == F.col("_plate"), "left")
        totals = {"fines": F.col("_n"), "offences": F.col("_o"), "payments": F.col("_p"),
                  "resolved": F.when(F.col("_kept"), F.col("_n"))}
        return flagged.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(name)
                             for name, c in totals.items()])


def _check(name: str, expected: DataFrame, expected_col: str, actual: DataFrame, actual_col: str) -> DataFrame:
    """Combine a one-row expected and a one-row actual count (a union and a tiny aggregate, no join)."""
    none = F.lit(None).cast("long")
    e = expected.select(F.col(expected_col).cast("long").alias("expected"), none.alias("actual"))
    a = actual.select(none.alias("expected"), F.col(actual_col).cast("long").alias("actual"))
    both = e.unionByName(a).agg(F.max("expected").alias("expected"), F.max("actual").alias("actual"))
    return both.select(F.lit(name).alias("check"), "expected", "actual",
                       F.coalesce(F.col("expected") == F.col("actual"), F.lit(False)).alias("ok"))


def _total(*parts: DataFrame) -> DataFrame:
    """Sum of several one-row counts, each given as column ``n``."""
    return reduce(lambda a, b: a.unionByName(b), [p.select(F.col("n").cast("long")) for p in parts]).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"))


def _computed(counts: DataFrame) -> DataFrame:
    """A one-row result, computed now, as a frame that is never computed again."""
    return counts.sparkSession.createDataFrame([counts.first()], counts.schema)


def _count(df: DataFrame, cond=None) -> DataFrame:
    if cond is None:
        return count_where(df, total="n")
    return count_where(df, {"n": cond}).select("n")


def reconcile_checks(sources: FleetSources, targets: dict[str, DataFrame],
                     names: tuple[str, ...] = CHECK_ORDER) -> DataFrame:
    """The eleven count checks as rows ``(check, expected, actual, ok)``.

    Only the targets that the named checks need are looked up. The expected counts that several checks
    share are computed once and kept as one-row results.
    """
    exp = SourceExpectations(sources)
    vc = _computed(exp.vehicle_counts()) if VEHICLE_COUNT_CHECKS & set(names) else None
    fc = _computed(exp.fine_counts()) if FINE_COUNT_CHECKS & set(names) else None
    builders = {
        "vehicles": lambda: _check("vehicles", vc, "bases", _count(targets["vehicle"]), "n"),
        "plates": lambda: _check("plates", vc, "kept", _count(targets["vehicle_plate"]), "n"),
        "conservation": lambda: _check(
            "conservation", vc, "records",
            _total(_count(targets["vehicle_plate"]),
                   _count(targets["migration_reject"], F.col("source_file") == "vehicles.csv")), "n"),
        "type_mapped": lambda: _check("type_mapped", vc, "mapped",
                                      _count(targets["vehicle"], F.col("vehicle_type_code") != "UN"), "n"),
        "classified": lambda: _check("classified", vc, "bases",
                                     _count(targets["vehicle"], F.col("powertrain_code").isNotNull()), "n"),
        "from_vin": lambda: _check("from_vin", vc, "ruled",
                                   _count(targets["vehicle"], F.col("powertrain_source").startswith("VIN_RULE")), "n"),
        "fines": lambda: _check("fines", fc, "fines", _count(targets["traffic_fine"]), "n"),
        "offences": lambda: _check("offences", fc, "offences", _count(targets["traffic_fine_offence"]), "n"),
        "payments": lambda: _check("payments", fc, "payments", _count(targets["traffic_fine_payment"]), "n"),
        "fines_resolved": lambda: _check("fines_resolved", fc, "resolved",
                                         _count(targets["traffic_fine"], F.col("vehicle_id").isNotNull()), "n"),
        "rejects": lambda: _check(
            "rejects",
            _total(vc.select(F.col("surplus").alias("n")),
                   fc.select((F.col("fines") - F.col("resolved")).alias("n")),
                   *([] if sources.unreadable is None else [_count(sources.unreadable)])), "n",
            _count(targets["migration_reject"]), "n"),
    }
    return reduce(lambda a, b: a.unionByName(b), [builders[n]() for n in names])


def check_vin_length(sources: FleetSources, vin_length: int = VIN_LENGTH) -> DataFrame:
    """One row: records whose VIN is missing or shorter than ``vin_length``, the first such isn, ok."""
    vin = clean_text("vin")
    short = sources.vehicle_src.filter(vin.isNull() | (F.length(vin) < vin_length))
    return short.select("isn").distinct().agg(F.count(F.lit(1)).alias("short_vins"), F.min("isn").alias("first_isn")).select(
        F.col("short_vins").cast("long"), F.col("first_isn").cast("long"),
        (F.col("short_vins") == 0).alias("ok"))


def reference_table_counts(sources: FleetSources,
                           expected: dict[str, int] | None = None) -> DataFrame:
    """Each reference table's configured and actual row count."""
    expected = expected or REFERENCE_TABLE_ROWS
    parts = [getattr(sources, t).agg(F.count(F.lit(1)).alias("actual"))
             .select(F.lit(t).alias("table"), F.lit(n).cast("long").alias("expected"), "actual")
             for t, n in expected.items()]
    return reduce(lambda a, b: a.unionByName(b), parts).withColumn(
        "ok", F.col("expected") == F.col("actual"))


def reconcile_verdict(checks: DataFrame, reference_counts: DataFrame) -> DataFrame:
    """One row: checks passed, checks in all, and VERIFIED only when every check and count passes."""
    none = F.lit(None).cast("long")
    c = checks.select(F.col("ok").cast("int").alias("_ok"), F.lit(1).alias("_n"), none.alias("_bad"))
    r = reference_counts.select(none.alias("_ok"), none.alias("_n"),
                                F.when(~F.col("ok"), F.lit(1)).alias("_bad"))
    return c.unionByName(r).agg(
        F.coalesce(F.sum("_ok"), F.lit(0)).alias("passed"), F.coalesce(F.sum("_n"), F.lit(0)).alias("total"),
        F.coalesce(F.sum("_bad"), F.lit(0)).alias("_bad")).select(
        F.col("passed").cast("long"), F.col("total").cast("long"),
        F.when((F.col("passed") == F.col("total")) & (F.col("_bad") == 0), F.lit("VERIFIED"))
        .otherwise(F.lit("FAILED")).alias("verdict"))


# -- constraints on the targets -------------------------------------------------------------

NOT_NULL = {
    "vehicle": ["vehicle_id", "source_isn", "vin"],
    "vehicle_plate": ["vehicle_id", "plate_seq", "source_isn"],
    "traffic_fine": ["fine_id", "source_isn", "fine_no"],
    "traffic_fine_offence": ["fine_id", "seq_no", "offence_code"],
    "traffic_fine_payment": ["fine_id", "seq_no"],
    "migration_reject": ["reject_id", "source_file", "source_isn", "reason"],
}
UNIQUE_KEYS = {
    "vehicle": [["vehicle_id"], ["source_isn"], ["vin"]],
    "vehicle_plate": [["vehicle_id", "plate_seq"], ["source_isn"]],
    "traffic_fine": [["fine_id"], ["source_isn"], ["fine_no"]],
    "traffic_fine_offence": [["fine_id", "seq_no"]],
    "traffic_fine_payment": [["fine_id", "seq_no"]],
    "migration_reject": [["reject_id"]],
}
WIDTHS = {
    "vehicle": {"vin": 17, "owner_national_id": 8, "make": 30, "model": 30, "color": 15,
                "source_vehicle_type": 8, "vehicle_type_code": 2, "source_fuel_desc": 20,
                "powertrain_code": 6, "powertrain_source": 20},
    "vehicle_plate": {"plate_no": 15},
    "traffic_fine": {"fine_no": 10, "plate_no": 15, "location": 30, "status_code": 1, "status": 30,
                     "offender_national_id": 8},
    "traffic_fine_offence": {"offence_code": 4, "offence_desc": 60},
    "traffic_fine_payment": {"method_code": 2, "method": 30},
    "migration_reject": {"source_file": 30, "reason": 60, "detail": 200},
}
DIGITS = {"vehicle": {"year_built": 4}}


def check_not_null_targets(targets: dict[str, DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b),
                  [check_not_null(targets[t], t, cols) for t, cols in NOT_NULL.items()])


def check_unique_targets(targets: dict[str, DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b),
                  [check_unique(targets[t], t, keys) for t, keys in UNIQUE_KEYS.items()])


def check_foreign_keys_targets(targets: dict[str, DataFrame], sources: FleetSources) -> DataFrame:
    vehicle = targets["vehicle"]
    fine = targets["traffic_fine"]
    parts = [
        check_foreign_key(vehicle, "vehicle", "vehicle_type_code", sources.vehicle_type, "type_code"),
        check_foreign_key(vehicle, "vehicle", "powertrain_code", sources.powertrain_type, "code"),
        check_foreign_key(targets["vehicle_plate"], "vehicle_plate", "vehicle_id", vehicle, "vehicle_id"),
        check_foreign_key(fine, "traffic_fine", "vehicle_id", vehicle, "vehicle_id"),
        check_id_reference(targets["traffic_fine_offence"], "traffic_fine_offence", "fine_id", fine, "fine_id"),
        check_id_reference(targets["traffic_fine_payment"], "traffic_fine_payment", "fine_id", fine, "fine_id"),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_plate_seq_rule(plates: DataFrame, cap: int = PLATE_CAP) -> DataFrame:
    return check_rule(plates, "vehicle_plate", "plate_seq", F.col("plate_seq").between(1, cap)).select(
        "violations")


def check_widths_targets(targets: dict[str, DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b),
                  [check_width(targets[t], t, WIDTHS.get(t), DIGITS.get(t)) for t in WIDTHS])
