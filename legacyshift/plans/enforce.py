"""Load the targets under the target model's constraints, with every refused row in the quarantine.

Parquet enforces nothing, so the rules of the target database are applied on the way in: required
columns, widths, parents and unique fine numbers. Accepted and refused rows together are the rows offered.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legacyshift.functions.text import describe
from legacyshift.operators.keys import assign_keys
from legacyshift.operators.lookup import broadcast_if_small, lookup, resolve_reference, skew_safe_left_join
from legacyshift.operators.ranking import MOST_REPEATED
from legacyshift.operators.routing import collect_rejects, quarantine
from legacyshift.plans.checks import DIGITS, NOT_NULL, WIDTHS
from legacyshift.plans.fines import FINE_COLUMNS, unresolved_fines
from legacyshift.plans.load import WrittenTargets
from legacyshift.plans.migration import REJECT_COLUMNS

SOURCE_FILES = {
    "vehicle": "vehicles.csv",
    "vehicle_plate": "vehicles.csv",
    "traffic_fine": "traffic_fines.csv",
    "traffic_fine_offence": "traffic_fine_offences.csv",
    "traffic_fine_payment": "traffic_fine_payments.csv",
}
CHILD_TABLES = ("traffic_fine_offence", "traffic_fine_payment")


def value_fault(table: str) -> Column:
    """'missing value' or 'too wide' for a row whose own values break a constraint, else NULL."""
    missing = [F.col(c).isNull() for c in NOT_NULL[table]]
    wide = [F.length(c) > n for c, n in WIDTHS[table].items()]
    wide += [F.abs(c) >= 10 ** n for c, n in DIGITS.get(table, {}).items()]
    return (F.when(reduce(Column.__or__, missing), F.lit("missing value"))
            .when(reduce(Column.__or__, [F.coalesce(w, F.lit(False)) for w in wide]), F.lit("too wide")))


def _under(child: DataFrame, table: str, parent: DataFrame, key: str) -> DataFrame:
    """Judge child rows: their own values first, then whether their parent was refused."""
    refused = parent.filter(F.col("reason").isNotNull()).select(key, F.lit(True).alias("_orphan"))
    orphan = F.when(F.col("_orphan"), F.lit("no parent"))
    # few parents are refused as a rule, and the children then stay where they are
    return (child.join(broadcast_if_small(refused, MOST_REPEATED), key, "left")
            .withColumn("reason", F.coalesce(value_fault(table), orphan)).drop("_orphan"))


def _judged_vehicles(offered: WrittenTargets) -> DataFrame:
    sources = offered.migration.sources
    typed = lookup(offered["vehicle"], sources.vehicle_type, {"vehicle_type_code": "type_code"},
                   {"_type": "description"})
    coded = lookup(typed, sources.powertrain_type, {"powertrain_code": "code"}, {"_power": "description"})
    unknown = ((F.col("vehicle_type_code").isNotNull() & F.col("_type").isNull())
               | (F.col("powertrain_code").isNotNull() & F.col("_power").isNull()))
    reason = F.coalesce(value_fault("vehicle"), F.when(unknown, F.lit("no parent")))
    return coded.withColumn("reason", reason).drop("_type", "_power")


def _judged_fines(fines: DataFrame, stage: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
    """Of the sound fines that share a number, the one with the lowest record number is accepted.

    The shared numbers are stored with ``stage``; whole fines are shuffled only where these are too many to broadcast.
    """
    judged = fines.withColumn("reason", value_fault("traffic_fine"))
    repeated = stage("repeated_numbers", judged.filter(F.col("reason").isNull()).groupBy(F.col("fine_no").alias("_no"))
                     .agg(F.min("source_isn").alias("_first"), F.count(F.lit(1)).alias("_n"))
                     .filter(F.col("_n") > 1).drop("_n"))
    later = F.when(F.col("source_isn") > F.col("_first"), F.lit("repeated number"))
    if repeated.count() <= MOST_REPEATED:
        joined = judged.join(F.broadcast(repeated), F.col("fine_no") == F.col("_no"), "left").drop("_no")
    else:
        joined = skew_safe_left_join(judged, repeated, "fine_no", "_no", spread="source_isn")
    return joined.withColumn("reason", F.coalesce("reason", later)).drop("_first")


def load_enforced(offered: WrittenTargets, run_id: str) -> DataFrame:
    """Write the accepted rows and the quarantine as run ``run_id``; return the refused rows.

    Fines resolve against accepted plates only, so a refused vehicle never refuses a fine.
    """
    store, migration = offered.store, offered.migration

    def judged(name: str, df: DataFrame) -> DataFrame:
        return store.stage(run_id, name, df)

    rows = {"vehicle": judged("vehicle", _judged_vehicles(offered)),
            "traffic_fine": judged("traffic_fine", _judged_fines(offered["traffic_fine"], judged))}
    rows["vehicle_plate"] = judged("vehicle_plate", _under(
        offered["vehicle_plate"], "vehicle_plate", rows["vehicle"], "vehicle_id"))
    for child in CHILD_TABLES:
        rows[child] = judged(child, _under(offered[child], child, rows["traffic_fine"], "fine_id"))

    accepted = {name: df.filter(F.col("reason").isNull()).select(*offered[name].columns)
                for name, df in rows.items()}
    accepted["traffic_fine"] = resolve_reference(
        accepted["traffic_fine"].drop("vehicle_id"), accepted["vehicle_plate"], "plate_no", "plate_no",
        "vehicle_id", "source_isn", "vehicle_id", hot=migration.hot_plates, spread="source_isn",
    ).select(*FINE_COLUMNS)
    written = {name: store.write(run_id, name, df) for name, df in accepted.items()}

    refused = reduce(DataFrame.unionByName, [
        df.filter(F.col("reason").isNotNull()).select(
            F.lit(name).alias("table"), "source_isn",
            (F.col("seq_no") if name in CHILD_TABLES else F.lit(0)).cast("int").alias("seq_no"), "reason")
        for name, df in rows.items()])
    quarantined = [quarantine(refused.filter(F.col("table") == name), file, "source_isn", F.col("reason"),
                              describe("refused by %s, occurrence %d", "table", "seq_no"))
                   for name, file in SOURCE_FILES.items()]
    rejects = judged("rejects", collect_rejects(
        migration.plate_rejects, unresolved_fines(written["traffic_fine"]), *quarantined))
    store.write(run_id, "migration_reject", assign_keys(
        rejects, "reject_id", "source_isn", prefix=["source_file"], tie_break=["reason", "detail"],
    ).select(*REJECT_COLUMNS))
    return refused
