"""Fine records to the ``traffic_fine``, ``traffic_fine_offence`` and ``traffic_fine_payment`` targets.

Fines resolve their roadside plate through the loaded plates (lowest plate source_isn wins, exact
text, NULL never matches). The plate join splits hot plates (a fleet pool car can carry a large share
of all fines) into a broadcast join. Offences and payments are exploded from the keyed fines, so
they inherit the fine id without a second join over the largest table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legacyshift.functions.dates import format_yyyymmdd, parse_yyyymmdd
from legacyshift.functions.numbers import format_amount
from legacyshift.functions.text import clean_text, describe
from legacyshift.operators.lookup import decode, resolve_reference
from legacyshift.operators.nested import flatten_multivalue, flatten_periodic
from legacyshift.operators.ranking import distinct_records
from legacyshift.operators.routing import load_and_flag, quarantine

FINE_FILE = "traffic_fines.csv"
UNRESOLVED_REASON = "plate matches no registered vehicle"

# Fields of a cleaned fine record besides its number.
SINGLE_FIELDS = ("fine_no", "plate_no", "offence_date", "location", "amount", "status", "offender_id")
REPEATING_FIELDS = ("offence_codes", "payments")

FINE_COLUMNS = ("fine_id", "source_isn", "fine_no", "vehicle_id", "plate_no", "offence_date",
                "location", "amount", "status_code", "status", "offender_national_id")
OFFENCE_COLUMNS = ("fine_id", "seq_no", "offence_code", "offence_desc", "source_isn")
PAYMENT_COLUMNS = ("fine_id", "source_isn", "seq_no", "paid_date", "paid_amount", "method_code", "method")


def fine_records(fine_src: DataFrame) -> DataFrame:
    """One row per fine record (repeated deliveries collapsed), text cleaned, arrays kept."""
    return cleaned_fines(distinct_records(fine_src, "isn"))


def cleaned_fines(fine_src: DataFrame) -> DataFrame:
    """Every row of the fine file, text cleaned, arrays kept."""
    return fine_src.select(
        "isn",
        clean_text("fine_no").alias("fine_no"),
        clean_text("plate_no").alias("plate_no"),
        "offence_date",
        clean_text("location").alias("location"),
        "amount",
        clean_text("status").alias("status"),
        clean_text("offender_id").alias("offender_id"),
        "offence_codes",
        "payments",
    )


def resolved_fines(keyed: DataFrame, plates: DataFrame, code_lookup: DataFrame, hot_plates: list,
                   broadcast_codes: bool | None = None) -> DataFrame:
    """Numbered fine records with their resolved vehicle and decoded status.

    ``hot_plates`` names plates carrying so many fines that they are joined by broadcast.
    """
    return with_status(with_vehicle(keyed, plates, hot_plates), code_lookup, broadcast_codes)


def with_vehicle(fines: DataFrame, plates: DataFrame, hot_plates: list) -> DataFrame:
    """Add the ``vehicle_id`` that ``plate_no`` leads to."""
    return resolve_reference(fines, plates, on="plate_no", bridge_key="plate_no",
                             id_col="vehicle_id", order_col="source_isn", out_col="vehicle_id",
                             hot=hot_plates, spread="isn")


def with_status(fines: DataFrame, code_lookup: DataFrame, broadcast_codes: bool | None = None) -> DataFrame:
    """Add the status in words."""
    return decode(fines, code_lookup, "FINE_STATUS", "status", "status_desc", broadcast=broadcast_codes)


def build_fines(keyed: DataFrame) -> DataFrame:
    """The ``traffic_fine`` target. Every fine loads, resolved or not."""
    return keyed.select(
        "fine_id",
        F.col("isn").alias("source_isn"),
        "fine_no", "vehicle_id", "plate_no",
        parse_yyyymmdd("offence_date").alias("offence_date"),
        "location", "amount",
        F.col("status").alias("status_code"),
        F.col("status_desc").alias("status"),
        F.col("offender_id").alias("offender_national_id"),
    )


def build_offences(keyed: DataFrame, code_lookup: DataFrame, broadcast_codes: bool | None = None) -> DataFrame:
    """The ``traffic_fine_offence`` target: every offence code occurrence under its fine's id."""
    rows = flatten_multivalue(keyed.select(F.struct("fine_id", "isn").alias("_k"), "offence_codes"),
                              "_k", "offence_codes", "offence_code", key_name="_k",
                              index_name="seq_no", value_expr=clean_text)
    decoded = decode(rows, code_lookup, "OFFENCE", "offence_code", "offence_desc", broadcast=broadcast_codes)
    return decoded.select(F.col("_k.fine_id").alias("fine_id"), "seq_no", "offence_code",
                          "offence_desc", F.col("_k.isn").alias("source_isn"))


def build_payments(keyed: DataFrame, code_lookup: DataFrame, broadcast_codes: bool | None = None) -> DataFrame:
    """The ``traffic_fine_payment`` target: part payments with parsed dates and decoded methods."""
    rows = flatten_periodic(
        keyed.select(F.struct("fine_id", "isn").alias("_k"), "payments"), "_k", "payments",
        members={"paid_date": parse_yyyymmdd(F.col("_item.pay_date")),
                 "paid_amount": F.col("_item.pay_amt"),
                 "method_code": clean_text(F.col("_item.pay_meth"))},
        key_name="_k", index_name="seq_no")
    decoded = decode(rows, code_lookup, "PAY_METHOD", "method_code", "method", broadcast=broadcast_codes)
    return decoded.select(F.col("_k.fine_id").alias("fine_id"), F.col("_k.isn").alias("source_isn"),
                          "seq_no", "paid_date", "paid_amount", "method_code", "method")


def unresolved_fines(fines: DataFrame) -> DataFrame:
    """Fines whose plate resolves to no vehicle, as quarantine records; they are loaded as well."""
    _, flagged = load_and_flag(fines, F.col("vehicle_id").isNull())
    return quarantine(flagged, FINE_FILE, "source_isn", UNRESOLVED_REASON,
                      describe("fine %s on plate %s", "fine_no", "plate_no"))


def fine_rows(records: DataFrame) -> DataFrame:
    """Contract rows of traffic_fines.csv: dates and amounts as contract text."""
    return records.select("isn", "fine_no", "plate_no",
                          format_yyyymmdd("offence_date").alias("offence_yyyymmdd"), "location",
                          format_amount("amount").alias("amount"), "status",
                          F.col("offender_id").alias("offender_national_id"))


def offence_rows(records: DataFrame) -> DataFrame:
    """Contract rows of traffic_fine_offences.csv: (parent_key, occurrence_index, offence_code)."""
    return flatten_multivalue(records, "isn", "offence_codes", "offence_code", value_expr=clean_text)


def payment_rows(records: DataFrame) -> DataFrame:
    """Contract rows of traffic_fine_payments.csv, dates and amounts as contract text."""
    return flatten_periodic(records, "isn", "payments", members={
        "paid_yyyymmdd": format_yyyymmdd(F.col("_item.pay_date")),
        "paid_amount": F.col("_item.pay_amt"),
        "payment_method": clean_text(F.col("_item.pay_meth")),
    })
