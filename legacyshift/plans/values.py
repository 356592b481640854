"""Check every migrated value against the sources.

Counts still agree when a mapping writes wrong values, so each column of the six written tables is compared
with values worked out anew from the source and reference tables. This module states the rules a second
time, with regular expressions instead of LIKE and keyword lists, and uses nothing that the mapping computes.

Written and expected rows meet in one join per table, by record number. Ids given out by the migration mean
nothing to the sources: an id that points to a parent is compared by the parent's record number.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legacyshift.functions.text import clean_text, like_to_regex
from legacyshift.operators.compare import row_digests
from legacyshift.operators.lookup import RULES_PER_CASE, broadcast_if_small, hot_keys, skew_safe_left_join
from legacyshift.operators.patterns import first_patterns
from legacyshift.plans.sources import FleetSources
from legacyshift.session import checkpoint_root

VIN_LENGTH = 17
PLATE_CAP = 3
HOT_KEY_ROWS = 1_000_000

# Columns that match written rows with expected ones, and the columns compared.
MATCHED_ON = {
    "vehicle": ("source_isn",),
    "vehicle_plate": ("source_isn",),
    "traffic_fine": ("source_isn",),
    "traffic_fine_offence": ("source_isn", "seq_no"),
    "traffic_fine_payment": ("source_isn", "seq_no"),
    "migration_reject": ("source_file", "source_isn"),
}
COMPARED = {
    "vehicle": ("vin", "owner_national_id", "make", "model", "color", "year_built", "source_vehicle_type",
                "vehicle_type_code", "source_fuel_desc", "powertrain_code", "powertrain_source"),
    "vehicle_plate": ("vehicle_id", "plate_seq", "plate_no"),
    "traffic_fine": ("fine_no", "vehicle_id", "plate_no", "offence_date", "location", "amount", "status_code",
                     "status", "offender_national_id"),
    "traffic_fine_offence": ("fine_id", "offence_code", "offence_desc"),
    "traffic_fine_payment": ("fine_id", "paid_date", "paid_amount", "method_code", "method"),
    "migration_reject": ("reason", "detail"),
}
# Ids that point to a row of another table.
PARENTS = {"vehicle_id": "vehicle", "fine_id": "traffic_fine"}
# Fuel text by class, the first that matches.
FUEL_TEXTS = {"PHEV": "PLUG|PHEV", "HEV": "HYB|HEV", "EV": "ELEC|BATTERY|^EV$", "PETROL": "PETROL|GASOLINE|BENZIN"}


class WrongValuesError(RuntimeError):
    pass


def _date(number: Column) -> Column:
    """The date of a YYYYMMDD number; NULL unless it has eight digits and exists."""
    text = number.cast("string")
    return F.when(text.rlike("^[1-9][0-9]{7}$"), F.try_to_timestamp(text, F.lit("yyyyMMdd")).cast("date"))


def _text(value: Column) -> Column:
    return F.coalesce(value, F.lit("null"))


class ExpectedValues:
    """The rows that the six tables should hold. Ids of parents are the parents' record numbers.

    ``stage`` stores what several tables are compared with.
    """

    def __init__(self, sources: FleetSources, stage: Callable[[str, DataFrame], DataFrame],
                 hot_key_rows: int = HOT_KEY_ROWS):
        self.s = sources
        self.codes = {(r["domain"], r["code"]): r["description"]
                      for r in sources.code_lookup.orderBy(F.desc("description")).collect()}
        self.registrations = stage("expected_registrations", self._registrations())
        self.fines = stage("expected_fines", self._fines(hot_key_rows))

    def _decoded(self, domain: str, code: Column) -> Column:
        known = [F.lit(x) for (d, c), text in self.codes.items() if d == domain and c is not None for x in (c, text)]
        return F.coalesce(F.create_map(*known)[code], F.lit("Unknown")) if known else F.lit("Unknown")

    def _registrations(self) -> DataFrame:
        """Records with a VIN: their rank within the base VIN and the record number of the first one."""
        group = Window.partitionBy("base").orderBy("full_vin", "isn")
        return (self.s.vehicle_src.dropDuplicates(["isn"]).withColumn("full_vin", clean_text("vin"))
                .filter(F.col("full_vin").isNotNull()).withColumn("base", F.left("full_vin", F.lit(VIN_LENGTH)))
                .withColumn("rank", F.row_number().over(group)).withColumn("first", F.first("isn").over(group))
                .withColumn("plate", clean_text("reg_num")))

    def _fines(self, hot_key_rows: int) -> DataFrame:
        """Distinct fines with the record number of the vehicle that carries their plate."""
        owners = (self.registrations.filter((F.col("rank") <= PLATE_CAP) & F.col("plate").isNotNull())
                  .groupBy(F.col("plate").alias("_p")).agg(F.min(F.struct("isn", "first"))["first"].alias("vehicle")))
        fines = self.s.fine_src.dropDuplicates(["isn"]).withColumn("plate", clean_text("plate_no"))
        return skew_safe_left_join(fines, owners, "plate", "_p", hot_key_rows, spread="isn")

    def _with_rule(self, df: DataFrame) -> DataFrame:
        """Add ``rule``: the code of the first VIN rule that matches. An automaton matches a long rule table."""
        order = ["priority", "rule_id"]
        rules = self.s.vin_powertrain_rule.orderBy(*order).limit(RULES_PER_CASE + 1).collect()
        if len(rules) > RULES_PER_CASE:
            found = first_patterns(df.select("base"), self.s.vin_powertrain_rule, "vin_pattern", order, "powertrain_code")
            return df.join(found.select("base", F.nullif("powertrain_code", F.lit("")).alias("rule")), "base", "left")
        hit = F.lit(None).cast("string")
        for rule in reversed(rules):
            hit = F.when(F.col("base").rlike(like_to_regex(rule["vin_pattern"])), F.lit(rule["powertrain_code"])).otherwise(hit)
        return df.withColumn("rule", F.nullif(hit, F.lit("")))

    def vehicle(self) -> DataFrame:
        types = (self.s.vehicle_type_map.groupBy(F.col("source_type").alias("_type"))
                 .agg(F.min("type_code").alias("type_code")))
        letters = F.regexp_replace(F.upper("fuel_desc"), "[^A-Z]", "")
        text = F.coalesce(*[F.when(letters.rlike(p), F.lit(c)) for c, p in FUEL_TEXTS.items()])
        rows = self._with_rule(self.registrations.filter("rank = 1")).withColumn("text", text)
        rows = skew_safe_left_join(rows.withColumn("type", clean_text("veh_type")), types, "type", "_type",
                                   HOT_KEY_ROWS, spread="isn")
        source = (F.when(F.col("rule") != F.col("text"), "VIN_RULE_CONFLICT").when(F.col("rule").isNotNull(), "VIN_RULE")
                  .when(F.col("text").isNotNull(), "FUEL_DESC").otherwise("UNKNOWN"))
        return rows.select(
            F.col("isn").alias("source_isn"), F.col("base").alias("vin"),
            clean_text("personnel_id").alias("owner_national_id"),
            *[clean_text(f"car_details.{c}").alias(c) for c in ("make", "model", "color")],
            F.col("year").alias("year_built"), F.col("type").alias("source_vehicle_type"),
            F.coalesce("type_code", F.lit("UN")).alias("vehicle_type_code"),
            clean_text("fuel_desc").alias("source_fuel_desc"),
            F.coalesce("rule", "text", F.lit("UN")).alias("powertrain_code"), source.alias("powertrain_source"))

    def vehicle_plate(self) -> DataFrame:
        return self.registrations.filter(F.col("rank") <= PLATE_CAP).select(
            F.col("isn").alias("source_isn"), F.col("first").alias("vehicle_id"),
            F.col("rank").alias("plate_seq"), F.col("plate").alias("plate_no"))

    def traffic_fine(self) -> DataFrame:
        status = clean_text("status")
        return self.fines.select(
            F.col("isn").alias("source_isn"), clean_text("fine_no").alias("fine_no"), F.col("vehicle").alias("vehicle_id"),
            F.col("plate").alias("plate_no"), _date(F.col("offence_date")).alias("offence_date"),
            clean_text("location").alias("location"), "amount", status.alias("status_code"),
            self._decoded("FINE_STATUS", status).alias("status"), clean_text("offender_id").alias("offender_national_id"))

    def traffic_fine_offence(self) -> DataFrame:
        rows = self.fines.select("isn", F.posexplode("offence_codes").alias("at", "code"))
        code = clean_text("code")
        return rows.select(
            F.col("isn").alias("source_isn"), (F.col("at") + 1).alias("seq_no"), F.col("isn").alias("fine_id"),
            code.alias("offence_code"), self._decoded("OFFENCE", code).alias("offence_desc"))

    def traffic_fine_payment(self) -> DataFrame:
        rows = self.fines.select("isn", F.posexplode("payments").alias("at", "paid"))
        method = clean_text("paid.pay_meth")
        return rows.select(
            F.col("isn").alias("source_isn"), (F.col("at") + 1).alias("seq_no"), F.col("isn").alias("fine_id"),
            _date(F.col("paid.pay_date")).alias("paid_date"), F.col("paid.pay_amt").alias("paid_amount"),
            method.alias("method_code"), self._decoded("PAY_METHOD", method).alias("method"))

    def migration_reject(self) -> DataFrame:
        surplus = self.registrations.filter(F.col("rank") > PLATE_CAP).select(
            F.lit("vehicles.csv").alias("source_file"), F.col("isn").alias("source_isn"),
            F.lit("more than 3 plates registered on one VIN").alias("reason"),
            F.concat(F.lit("plate "), _text(F.col("plate")), F.lit(" (VIN "), "full_vin",
                     F.lit(", would have been plate "), F.col("rank").cast("string"), F.lit(")")).alias("detail"))
        if self.s.unreadable is not None:
            surplus = surplus.unionByName(self.s.unreadable)
        return surplus.unionByName(self.fines.filter(F.col("vehicle").isNull()).select(
            F.lit("traffic_fines.csv").alias("source_file"), F.col("isn").alias("source_isn"),
            F.lit("plate matches no registered vehicle").alias("reason"),
            F.concat(F.lit("fine "), _text(clean_text("fine_no")), F.lit(" on plate "), _text(F.col("plate"))).alias("detail")))


def _with_parent_records(targets: Mapping[str, DataFrame], table: str, hot_key_rows: int) -> DataFrame:
    """A written table whose ids of parents are replaced by the parents' record numbers.

    An id without a parent becomes its own negative less one, which no record has, so it never passes for NULL.
    """
    written = targets[table]
    for key, parent in PARENTS.items():
        if key in COMPARED[table]:
            records = targets[parent].select(F.col(key).alias("_id"), F.col("source_isn").alias("_record"))
            hot = hot_keys(written, key, hot_key_rows)
            written = (skew_safe_left_join(written, records, key, "_id", hot=hot, spread="source_isn")
                       .withColumn(key, F.coalesce("_record", -F.abs(key) - 1)).drop("_record"))
    return written


def _differing_keys(targets: Mapping[str, DataFrame], expected: DataFrame, table: str, hot_key_rows: int) -> DataFrame:
    """Keys of rows that differ in any column or that one side lacks. Rows meet by their keys, ids and a digest."""
    keys, parents = MATCHED_ON[table], [c for c in COMPARED[table] if c in PARENTS]
    own = [c for c in COMPARED[table] if c not in PARENTS]
    kinds = [F.col(c).cast(expected.schema[c].dataType).alias(c) for c in own]
    narrow = [*keys, *parents, "digest"]
    mine = row_digests(targets[table].select(*keys, *parents, *kinds), own).select(*narrow)
    a = _with_parent_records({**targets, table: mine}, table, hot_key_rows).select(*keys, F.struct(*parents, "digest").alias("_w"))
    b = row_digests(expected, own).select(*[F.col(k).alias(f"_{k}") for k in keys], F.struct(*parents, "digest").alias("_e"))
    both = a.join(b, _same(keys), "full")
    return both.filter(~F.col("_w").eqNullSafe(F.col("_e"))).select(
        *[F.coalesce(k, f"_{k}").alias(f"_wrong_{k}") for k in keys]).distinct()


def _same(keys: Sequence[str]) -> Column:
    return reduce(Column.__and__, [F.col(k) == F.col(f"_{k}") for k in keys])


def compare_table(targets: Mapping[str, DataFrame], expected: DataFrame, table: str,
                  hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Per compared column of one table: (table, column, filled, differing, ok).

    A row found on one side only differs in every column. Rows that repeat a key are compared each. Whole rows
    are compared for the keys that differ only.
    """
    keys, columns = MATCHED_ON[table], COMPARED[table]
    checkpoint_root(expected.sparkSession)
    wrong = broadcast_if_small(_differing_keys(targets, expected, table, hot_key_rows).checkpoint())
    found = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_wrong_{k}")) for k in keys])
    suspects = {**targets, table: targets[table].join(wrong, found, "left_semi")}
    a = _with_parent_records(suspects, table, hot_key_rows).select(*keys, F.struct(*columns).alias("_w"))
    b = expected.join(wrong, found, "left_semi").select(
        *[F.col(k).alias(f"_{k}") for k in keys], F.struct(*columns).alias("_e"))
    alone = F.col("_w").isNull() | F.col("_e").isNull()
    differing = a.join(b, _same(keys), "full").agg(*[
        F.count_if(alone | ~F.col(f"_w.{c}").eqNullSafe(F.col(f"_e.{c}"))).alias(f"_{c}") for c in columns])
    filled = targets[table].agg(*[F.count(c).alias(c) for c in columns])
    return filled.crossJoin(differing).select(F.inline(F.array(*[
        F.struct(F.lit(table).alias("table"), F.lit(c).alias("column"), F.col(c).alias("filled"),
                 F.col(f"_{c}").alias("differing"), (F.col(f"_{c}") == 0).alias("ok")) for c in columns])))


def reconcile_values(sources: FleetSources, targets: Mapping[str, DataFrame],
                     stage: Callable[[str, DataFrame], DataFrame], hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """One row per table and column, with the values written and those that differ from the sources."""
    expected = ExpectedValues(sources, stage, hot_key_rows)
    return reduce(DataFrame.unionByName, [
        compare_table(targets, getattr(expected, table)(), table, hot_key_rows) for table in COMPARED])


def require_right_values(report: DataFrame) -> DataFrame:
    """The report, computed once; raises, naming table and column, when any value differs."""
    rows = report.collect()
    wrong = [f"{r['table']}.{r['column']} ({r['differing']} rows)" for r in rows if not r["ok"]]
    if wrong:
        raise WrongValuesError(f"values differ from the sources: {', '.join(wrong)}")
    return report.sparkSession.createDataFrame(rows, report.schema)
