"""Powertrains learned from free text: accuracy on held-out vehicles, and vehicles without any text."""

from __future__ import annotations

import dataclasses

from pyspark.sql import functions as F

from legacyshift.plans import jobs, learn, profiling
from legacyshift.plans.sources import read_fleet_sources, read_table


def test_held_out_vehicles_are_mostly_right(spark, sf_small):
    inspections = read_table(spark, sf_small, "inspection_src")
    found = learn.predict_powertrains(read_fleet_sources(spark, sf_small), inspections)
    noted = inspections.filter(F.trim("drive_note") != "").select(F.left(F.trim("vin"), F.lit(17)).alias("vin")).distinct()
    shares = learn.accuracy(found.join(noted, "vin"))
    assert shares["model"] >= 0.8 > shares["commonest"], shares


def test_rows_columns_and_rerun(spark, odd_folder):
    out = jobs.learned_fuel_text_classifier(spark, odd_folder)
    assert out.columns == ["vin", "held_out", "predicted"]
    rules = profiling.vin_rule_match(read_fleet_sources(spark, odd_folder)).select(
        F.col("base_vin").alias("vin"), F.col("powertrain_code").isNotNull().alias("held_out"))
    want = rules.filter(~F.col("held_out") | F.col("vin").rlike("[05]$"))
    assert sorted(map(tuple, out.select("vin", "held_out").collect())) == sorted(map(tuple, want.collect()))
    assert out.filter(F.col("predicted").isNull()).count() == 0
    again = jobs.learned_fuel_text_classifier(spark, odd_folder)
    assert out.exceptAll(again).count() == again.exceptAll(out).count() == 0


def test_equal_texts_give_equal_predictions(spark, sf_tiny):
    # made-up vehicles and notes: the same remarks in another order, case and number, and one without any text
    sources = read_fleet_sources(spark, sf_tiny)
    labelled = [(i, f"KRV4AAAA{i:08d}1", "ELECTRIC" if i % 2 else "petrol") for i in range(40)]
    rows = labelled + [(90, "QQQQQQQQQQQQQQQQ1", None), (91, "QQQQQQQQQQQQQQQQ2", None), (92, "QQQQQQQQQQQQQQQQ3", " ")]
    cars = spark.createDataFrame(rows, "isn long, vin string, fuel_desc string")
    notes = spark.createDataFrame([(1, "QQQQQQQQQQQQQQQQ1", "Horn weak; no TANK"), (2, " QQQQQQQQQQQQQQQQ2 ", "no tank; horn weak; no tank")],
                                  "insp_no long, vin string, drive_note string")
    rules = spark.createDataFrame([(1, "KRV4%1", "EV", 1)], "rule_id long, vin_pattern string, powertrain_code string, priority int")
    found = {r.vin: r.predicted for r in learn.learned_fuel_text_classifier(
        dataclasses.replace(sources, vehicle_src=cars, vin_powertrain_rule=rules), notes).collect()}
    assert found == {f"QQQQQQQQQQQQQQQQ{i}": "EV" for i in (1, 2, 3)}
