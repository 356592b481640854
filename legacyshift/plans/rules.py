"""VIN rules as data: freeze what fuel text decided into rules, and propose rules from inspections."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legacyshift.functions.classify import classify_text
from legacyshift.functions.text import clean_text, normalise_letters
from legacyshift.plans.load import WrittenTargets

FROZEN_PRIORITY = 100
# A position of the VIN tells the powertrain when this share of its notes agree, out of this many notes.
AGREEING_PERCENT = 80
MIN_NOTES = 20
VIN_POSITIONS = range(4, 9)


def freeze_powertrain_rules(first: WrittenTargets, later: DataFrame) -> DataFrame:
    """Turn each powertrain that fuel text decided into a rule of its own, then build ``later``'s vehicles.

    The joined rule table is written to the run. New rule ids rise with the VIN: after the global sort
    the partitions are in VIN order, and so are their row ids. ``frozen`` tells whether a new rule won.
    """
    old = first.migration.sources.vin_powertrain_rule
    top = old.agg(F.coalesce(F.max("rule_id"), F.lit(0))).first()[0]
    decided = first["vehicle"].filter(F.col("powertrain_source") == "FUEL_DESC").orderBy("vin")
    new = decided.select((F.monotonically_increasing_id() + F.lit(top + 1)).alias("rule_id"),
                         F.col("vin").alias("vin_pattern"), "powertrain_code",
                         F.lit(FROZEN_PRIORITY).alias("priority"), F.lit("frozen from fuel text").alias("note"))
    rules = first.store.write(first.run_id, "vin_powertrain_rule", old.select(*new.columns).unionByName(new))
    sources = dataclasses.replace(first.migration.sources, vehicle_src=later, vin_powertrain_rule=rules)
    rows = WrittenTargets(first.store, first.store.new_run_id(), sources).migration.vehicle_rows
    return rows.select("vin", "powertrain_code", "powertrain_source",
                       F.coalesce(F.col("rule_id") > top, F.lit(False)).alias("frozen"))


def suggest_vin_rules(inspections: DataFrame, rules: DataFrame) -> DataFrame:
    """Per maker, the VIN positions whose character agrees with what inspectors wrote about the drive.

    A character that says no more than the maker alone is left out. Notes are counted per maker,
    position, character and class before anything is compared, so the counts are small.
    """
    notes = (inspections.select(clean_text("vin").alias("vin"),
                                classify_text(normalise_letters("drive_note")).alias("powertrain_code"))
             .filter(F.col("vin").rlike("^[A-Z0-9]{17}\\z") & F.col("powertrain_code").isNotNull())
             .withColumn("maker", F.substring("vin", 1, 3)))
    places = F.array(*[F.struct(F.lit(p).alias("position"), F.substring("vin", p, 1).alias("letter"))
                       for p in VIN_POSITIONS])
    counts = (notes.select("maker", "powertrain_code", F.explode(places).alias("at"))
              .groupBy("maker", "at", "powertrain_code").agg(F.count(F.lit(1)).alias("n")))
    found = counts.groupBy("maker", "at").agg(
        F.sum("n").alias("notes"), F.max("n").alias("agreeing"),
        F.max_by("powertrain_code", "n").alias("powertrain_code"))
    by_class = notes.groupBy("maker", "powertrain_code").agg(F.count(F.lit(1)).alias("_class"))
    by_maker = by_class.groupBy("maker").agg(F.sum("_class").alias("_all"))
    telling = (found.filter((F.col("notes") >= MIN_NOTES)
                            & (F.col("agreeing") * 100 >= F.col("notes") * AGREEING_PERCENT))
               .join(by_class, ["maker", "powertrain_code"]).join(by_maker, "maker")
               .filter(F.col("_class") * 100 < F.col("_all") * AGREEING_PERCENT))
    pattern = F.concat("maker", F.repeat(F.lit("_"), F.col("at.position") - 4), F.col("at.letter"),
                       F.repeat(F.lit("_"), F.lit(17) - F.col("at.position")))
    known = rules.select("vin_pattern", F.lit(True).alias("_known")).distinct()
    return (telling.withColumn("vin_pattern", pattern).join(known, "vin_pattern", "left")
            .select("vin_pattern", "powertrain_code", "notes", "agreeing",
                    F.coalesce("_known", F.lit(False)).alias("known")))
