"""Rebuild the nested legacy fine records from the migrated tables, so the old system can take over again."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _date_number(date: str) -> Column:
    return F.date_format(date, "yyyyMMdd").cast("int")


def _in_order(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """The values of one fine in ``seq_no`` order; a group is one record's own repeating field."""
    placed = F.array_sort(F.collect_list(F.struct("seq_no", value.alias("v"))))
    return rows.groupBy("source_isn").agg(F.transform(placed, lambda s: s["v"]).alias(name))


def rebuild_fine_records(targets: Mapping[str, DataFrame]) -> DataFrame:
    """One nested record per fine. NULLs keep their place in the arrays; a fine without offences or
    payments gets an empty array."""
    payment = F.struct(_date_number("paid_date").alias("pay_date"), F.col("paid_amount").alias("pay_amt"),
                       F.col("method_code").alias("pay_meth"))
    codes = _in_order(targets["traffic_fine_offence"], F.col("offence_code"), "offence_codes")
    payments = _in_order(targets["traffic_fine_payment"], payment, "payments")
    return (targets["traffic_fine"].join(codes, "source_isn", "left").join(payments, "source_isn", "left")
            .select(F.col("source_isn").alias("isn"), "fine_no", "plate_no",
                    _date_number("offence_date").alias("offence_date"), "location", "amount",
                    F.col("status_code").alias("status"), F.col("offender_national_id").alias("offender_id"),
                    F.coalesce("offence_codes", F.array().cast(codes.schema["offence_codes"].dataType))
                    .alias("offence_codes"),
                    F.coalesce("payments", F.array().cast(payments.schema["payments"].dataType))
                    .alias("payments")))
