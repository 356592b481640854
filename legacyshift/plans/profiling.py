"""Source-level jobs: contract rows, classification, code use, date validity and data quality.

These read the legacy extracts directly (not the targets), for migration planning and for
independent checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legacyshift.functions.classify import classify_text
from legacyshift.functions.dates import month_start, parse_yyyymmdd, valid_yyyymmdd
from legacyshift.functions.text import clean_text, normalise_letters
from legacyshift.operators.aggregate import profile
from legacyshift.operators.compare import diff_snapshots, repeated_keys
from legacyshift.operators.constraints import apply_defaults
from legacyshift.operators.lookup import lookup
from legacyshift.operators.nested import cap_occurrences
from legacyshift.operators.ranking import distinct_records
from legacyshift.plans import fines as fn
from legacyshift.plans import vehicles as vh
from legacyshift.plans.sources import FleetSources


def _zero():
    return F.lit(0).cast("decimal(19,2)")


# -- contract rows --------------------------------------------------------------------------

def vehicle_contract_rows(s: FleetSources) -> DataFrame:
    """Vehicle records in the vehicles.csv shape: the car group lifted, text cleaned."""
    recs = s.distinct_vehicles(vh.cleaned_vehicles(s.vehicle_src))
    return recs.select("isn", F.col("reg_num").alias("plate_no"), "personnel_id", "make", "model",
                       "color", F.col("year").alias("year_built"), "vin", "veh_type", "fuel_desc")


def fine_contract_rows(s: FleetSources) -> DataFrame:
    """Fine records in the traffic_fines.csv shape: dates and amounts as contract text."""
    return fn.fine_rows(s.distinct_fines(fn.cleaned_fines(s.fine_src)))


def flatten_offence_codes(s: FleetSources) -> DataFrame:
    """One row per offence code occurrence with its parent isn and 1-based index; no cap."""
    return fn.offence_rows(s.distinct_fines(fn.cleaned_fines(s.fine_src)))


def flatten_payments(s: FleetSources) -> DataFrame:
    """One row per payment occurrence, members aligned by index; no cap."""
    return fn.payment_rows(s.distinct_fines(fn.cleaned_fines(s.fine_src)))


def offence_overflow(s: FleetSources, limit: int = 10) -> DataFrame:
    """Offence occurrences past the ``limit``-th of a fine, which a source cap would drop silently."""
    recs = s.distinct_fines(fn.cleaned_fines(s.fine_src))
    _, overflow = cap_occurrences(recs.select("isn", "offence_codes"), "isn", "offence_codes", limit,
                                  value_name="offence_code")
    numbers = recs.select(F.col("isn").alias("parent_key"), "fine_no")
    return (overflow.join(numbers, "parent_key")
            .select("parent_key", "fine_no", "occurrence_index",
                    clean_text("offence_code").alias("offence_code")))


# -- rules and codes ------------------------------------------------------------------------

def classify_fuel_text(s: FleetSources) -> DataFrame:
    """Each distinct raw fuel text, its normalised letters and its class (first keyword rule wins)."""
    texts = s.vehicle_src.select("fuel_desc").distinct()
    letters = normalise_letters("fuel_desc")
    return texts.select("fuel_desc", letters.alias("letters"), classify_text(letters).alias("class"))


def vehicle_type_lookup(s: FleetSources) -> DataFrame:
    """Each record's legacy type and its standard type (UN when unmapped), exactly one row per record."""
    recs = distinct_records(s.vehicle_src.select("isn", "veh_type"), "isn").select(
        "isn", clean_text("veh_type").alias("source_type"))
    return lookup(recs, s.vehicle_type_map, on={"source_type": "source_type"},
                  values={"type_code": "type_code"}, default={"type_code": "UN"})


def vin_rule_match(s: FleetSources) -> DataFrame:
    """The winning VIN rule of each base VIN: lowest (priority, rule_id) among matching patterns."""
    recs = distinct_records(s.vehicle_src.select("isn", "vin"), "isn")
    bases = (recs.select(vh.base_key_of(clean_text("vin")).alias("base_vin"))
             .filter(F.col("base_vin").isNotNull()).distinct())
    return (vh.with_powertrain_rule(bases, "base_vin", s.vin_powertrain_rule)
            .select("base_vin", "_rule.rule_id", "_rule.powertrain_code"))


def registration_numbering(s: FleetSources) -> DataFrame:
    """Every record with a VIN numbered within its base VIN by (vin, isn)."""
    ranked = vh.registrations(vh.vehicle_records(s.vehicle_src))
    return ranked.select("isn", "base_vin", "seq")


def plate_history(first: DataFrame, later: DataFrame) -> DataFrame:
    """Every vehicle and registration rank that carried a plate in either extract of the register.

    ``vehicles`` counts the vehicles of a plate over both; 2 or more marks a re-registered or shared plate.
    """
    def carried(extract: DataFrame, flag: str) -> DataFrame:
        ranked = vh.registrations(vh.vehicle_records(extract)).filter(F.col("reg_num").isNotNull())
        return ranked.select(F.col("reg_num").alias("plate_no"), F.col("base_vin").alias("vin"), "seq",
                             F.lit(flag == "in_first").alias("in_first"), F.lit(flag == "in_next").alias("in_next"))

    rows = (carried(first, "in_first").unionByName(carried(later, "in_next"))
            .groupBy("plate_no", "vin", "seq")
            .agg(F.max("in_first").alias("in_first"), F.max("in_next").alias("in_next")))
    counts = rows.groupBy("plate_no").agg(F.count_distinct("vin").alias("vehicles"))
    return rows.join(counts, "plate_no").select("plate_no", "vin", "seq", "in_first", "in_next", "vehicles")


def rule_defaults(s: FleetSources, default_priority: int = 100) -> DataFrame:
    """Rule priorities with the default filled in where it is NULL or the column is absent."""
    return apply_defaults(s.vin_powertrain_rule, {"priority": (default_priority, "int")}).select(
        "rule_id", "priority")


def code_decoding(s: FleetSources) -> DataFrame:
    """Every coded value in the fines decoded by its domain, with how often it is used.

    Codes are counted per (domain, code) first; only those few rows meet the code table.
    """
    recs = s.distinct_fines(fn.cleaned_fines(s.fine_src))
    status = recs.select(F.lit("FINE_STATUS").alias("domain"), F.col("status").alias("code"))
    offences = recs.select(F.lit("OFFENCE").alias("domain"),
                           F.explode(F.transform("offence_codes", clean_text)).alias("code"))
    methods = recs.select(F.lit("PAY_METHOD").alias("domain"),
                          F.explode(F.transform("payments.pay_meth", clean_text)).alias("code"))
    uses = profile(status.unionByName(offences).unionByName(methods), ["domain", "code"], name="uses")
    decoded = lookup(uses, s.code_lookup, on={"domain": "domain", "code": "code"},
                     values={"description": "description"}, default={"description": "Unknown"})
    return decoded.select("domain", "code", "description", "uses")


# -- dates and totals -----------------------------------------------------------------------

def invalid_dates(s: FleetSources) -> DataFrame:
    """Offence dates (index 0) and payment dates (their index) that are not real eight-digit dates."""
    recs = s.distinct_fines(fn.cleaned_fines(s.fine_src))
    offence = recs.select(F.col("isn").alias("source_isn"), F.lit(0).alias("occurrence_index"),
                          F.col("offence_date").alias("raw"))
    pays = recs.select(F.col("isn").alias("source_isn"), F.posexplode("payments.pay_date")
                       .alias("_pos", "raw")).select("source_isn",
                                                     (F.col("_pos") + 1).cast("int").alias("occurrence_index"),
                                                     "raw")
    both = offence.unionByName(pays)
    return both.filter(F.col("raw").isNotNull() & ~valid_yyyymmdd("raw"))


def monthly_fine_totals(s: FleetSources) -> DataFrame:
    """Fines per offence month and status code: count and amount (invalid dates form one NULL month)."""
    recs = s.distinct_fines(fn.cleaned_fines(s.fine_src))
    rows = recs.select(month_start(parse_yyyymmdd("offence_date")).alias("month"),
                       F.col("status").alias("status_code"), "amount")
    return rows.groupBy("month", "status_code").agg(
        F.count(F.lit(1)).alias("fines"), F.coalesce(F.sum("amount"), _zero()).alias("fined"))


def offence_code_trend(s: FleetSources) -> DataFrame:
    """Offence occurrences per year and code, and the distinct fines behind them."""
    recs = s.distinct_fines(fn.cleaned_fines(s.fine_src))
    occ = recs.select("isn", F.year(parse_yyyymmdd("offence_date")).alias("year"),
                      F.explode(F.transform("offence_codes", clean_text)).alias("code"))
    per_fine = occ.groupBy("year", "code", "isn").agg(F.count(F.lit(1)).alias("_n"))
    return per_fine.groupBy("year", "code").agg(F.sum("_n").cast("long").alias("occurrences"),
                                                F.count(F.lit(1)).alias("fines"))


def fine_no_conflicts(s: FleetSources) -> DataFrame:
    """Fine numbers carried by two or more distinct records, with those records' isns in order.

    Numbers are counted first (a partial aggregate); isns are gathered only for the conflicting
    numbers, whose lists are the result itself.
    """
    recs = s.distinct_fines(fn.cleaned_fines(s.fine_src)).select("fine_no", "isn").filter(F.col("fine_no").isNotNull())
    shared = recs.groupBy("fine_no").agg(F.count(F.lit(1)).alias("records")).filter(F.col("records") >= 2)
    lists = recs.join(shared.select("fine_no"), "fine_no", "left_semi").groupBy("fine_no").agg(
        F.array_sort(F.collect_list("isn")).alias("isns"))
    return shared.join(lists, "fine_no").select("fine_no", "records", "isns")


def duplicate_deliveries(s: FleetSources) -> DataFrame:
    """Record ids delivered more than once, with the number of copies and whether they are identical."""
    return (repeated_keys(s.vehicle_src, "isn", "vehicle_src")
            .unionByName(repeated_keys(s.fine_src, "isn", "fine_src")))


def source_quality_profile(s: FleetSources) -> DataFrame:
    """Per source column: rows, NULLs, blank texts and distinct non-NULL values (rows as stored).

    Values are unpivoted to (column, value) and counted per value first, a partial aggregate; the per-column
    totals then come from those counts in one more small aggregate. A task holds a row for each value that it
    meets, so columns go by number until the end.
    """
    vehicle_cols = {"isn": ("isn", False), "reg_num": ("reg_num", True),
                    "personnel_id": ("personnel_id", True), "year": ("year", False),
                    "vin": ("vin", True), "veh_type": ("veh_type", True), "fuel_desc": ("fuel_desc", True),
                    "car_details.make": ("car_details.make", True),
                    "car_details.model": ("car_details.model", True),
                    "car_details.color": ("car_details.color", True)}
    fine_cols = {"isn": ("isn", False), "fine_no": ("fine_no", True), "plate_no": ("plate_no", True),
                 "offence_date": ("offence_date", False), "location": ("location", True),
                 "amount": ("amount", False), "status": ("status", True),
                 "offender_id": ("offender_id", True)}
    columns = [(table, name, *source) for table, of in (("vehicle_src", vehicle_cols), ("fine_src", fine_cols))
               for name, source in of.items()]

    def unpivot(df: DataFrame, table: str) -> DataFrame:
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(i).alias("_c"), F.col(expr).cast("string").alias("value"))
            for i, (t, _, expr, _) in enumerate(columns) if t == table])))

    cells = unpivot(s.vehicle_src, "vehicle_src").unionByName(unpivot(s.fine_src, "fine_src"))
    per_value = cells.groupBy("_c", "value").agg(F.count(F.lit(1)).alias("_n"))
    texts = [i for i, (*_, is_text) in enumerate(columns) if is_text]
    blank = F.col("_c").isin(texts) & (F.trim("value") == F.lit(""))
    totals = per_value.groupBy("_c").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("nulls"),
        F.coalesce(F.sum(F.when(blank, F.col("_n"))), F.lit(0)).cast("long").alias("blanks"),
        F.count("value").cast("long").alias("distinct"))
    names = F.array(*[F.struct(F.lit(t).alias("table"), F.lit(name).alias("column")) for t, name, *_ in columns])
    return totals.select(names[F.col("_c")].alias("_name"), "*").select(
        "_name.table", "_name.column", "rows", "nulls", "blanks", "distinct")


def diff_vehicle_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Record-by-record changes between two extracts of the vehicle register."""
    return diff_snapshots(distinct_records(before, "isn"), distinct_records(after, "isn"), "isn")


# -- approximate aggregates -----------------------------------------------------------------

def approx_plates_per_month(s: FleetSources, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct plates fined per offence month (HyperLogLog++, mergeable partial sketches)."""
    recs = s.distinct_fines(fn.cleaned_fines(s.fine_src))
    rows = recs.select(month_start(parse_yyyymmdd("offence_date")).alias("month"), "plate_no")
    return rows.groupBy("month").agg(
        F.approx_count_distinct("plate_no", rsd=relative_sd).cast("long").alias("plates"))


def approx_amount_quantiles(s: FleetSources, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of fine amounts per status code (rank error 1/accuracy)."""
    recs = s.distinct_fines(fn.cleaned_fines(s.fine_src)).filter(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (recs.groupBy(F.col("status").alias("status_code")).agg(q.alias("_q"))
            .select("status_code", F.col("_q")[0].cast("decimal(9,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(9,2)").alias("p90")))
