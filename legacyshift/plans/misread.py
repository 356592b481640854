"""Registered plates that an unresolved fine may have meant: cameras and officers misread characters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legacyshift.operators.lookup import skew_safe_left_join
from legacyshift.operators.near_text import one_step_pairs


def match_misread_plates(fines: DataFrame, plates: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Each fined plate that nobody registered, with its fines and the registered plates one character away.

    ``vin`` names the vehicle where only one plate comes into question; of several vehicles with that plate,
    the one with the lowest ``source_isn`` of its plate row, as for every other fine.
    """
    registered = (plates.filter(F.col("plate_no").isNotNull())
                  .groupBy("plate_no").agg(F.min_by("vehicle_id", "source_isn").alias("vehicle_id")))
    unknown = (fines.filter(F.col("plate_no").isNotNull())
               .groupBy("plate_no").agg(F.count(F.lit(1)).alias("fines"))
               .join(registered, "plate_no", "left_anti"))
    near = (one_step_pairs(unknown.select("plate_no"), registered.select(F.col("plate_no").alias("candidate")),
                           "plate_no", "candidate")
            .groupBy("plate_no").agg(F.array_sort(F.collect_list("candidate")).alias("candidates"))
            .withColumn("_only", F.when(F.size("candidates") == 1, F.get("candidates", F.lit(0)))))
    # the vehicle is looked up once a plate is decided, so the comparison carries plates alone
    decided = skew_safe_left_join(near, registered, "_only", "plate_no", spread="plate_no")
    named = skew_safe_left_join(decided, vehicles.select(F.col("vehicle_id").alias("_id"), "vin"), "vehicle_id", "_id",
                                spread="plate_no").select("plate_no", "candidates", "vin")
    return unknown.join(named, "plate_no", "left").select(
        "plate_no", "fines", F.coalesce("candidates", F.array().cast("array<string>")).alias("candidates"), "vin")
