"""Plates one character apart equal a comparison of all pairs; unchanged rules change nothing."""

from __future__ import annotations

import random

from legacyshift.operators.near_text import one_step_pairs
from legacyshift.plans import jobs
from legacyshift.plans.misread import match_misread_plates
from legacyshift.plans.preview import ProposedRules, add_type_mappings, preview_rule_changes


def _one_step(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_pairs_equal_all_comparisons(spark):
    pick = random.Random(5)
    left, right = ({"".join(pick.choices("AB é😀", k=pick.randint(0, 5))) for _ in range(150)} for _ in range(2))
    found = one_step_pairs(spark.createDataFrame([(x,) for x in [*left, None]], "a string"),
                           spark.createDataFrame([(x, x) for x in [*right, None]], "b string, kept string"), "a", "b")
    rows = sorted(tuple(r) for r in found.select("a", "b", "kept").collect())
    assert rows == sorted((a, b, b) for a in left for b in right if _one_step(a, b))


def test_only_a_single_candidate_names_a_vehicle(spark):
    fines = spark.createDataFrame([("AB1",), ("AB1",), ("XY12",), ("ZZZ",), ("QQ77",), (None,)], "plate_no string")
    plates = spark.createDataFrame(
        [("AB2", 2, 20), ("AB2", 1, 10), ("XY1", 1, 11), ("XY2", 2, 21), ("ZZZ", 1, 12), (None, 2, 22)],
        "plate_no string, vehicle_id long, source_isn long")
    vehicles = spark.createDataFrame([(1, "V1"), (2, "V2")], "vehicle_id long, vin string")
    found = {r["plate_no"]: tuple(r)[1:] for r in match_misread_plates(fines, plates, vehicles).collect()}
    assert found == {"AB1": (2, ["AB2"], "V1"), "XY12": (1, ["XY1", "XY2"], None), "QQ77": (1, [], None)}


def test_preview_lists_only_what_changes(spark, odd_folder):
    m = jobs.migration(spark, odd_folder)
    types, rules = m.sources.vehicle_type_map, m.sources.vin_powertrain_rule
    assert preview_rule_changes(m, ProposedRules(3, types, rules)).count() == 0
    fewer = preview_rule_changes(m, ProposedRules(2, types, rules)).filter("table = 'vehicle_plate'")
    assert {tuple(r) for r in fewer.select("old_value", "new_value").distinct().collect()} == {("3", None)}
    assert fewer.count() == m.plates.filter("plate_seq = 3").count()


def test_mapped_types_keep_their_entry(spark):
    present = spark.createDataFrame([("A", "PC")], "source_type string, type_code string")
    added = spark.createDataFrame([("A", "MC"), ("B", "MC")], "source_type string, type_code string")
    assert sorted(map(tuple, add_type_mappings(present, added).collect())) == [("A", "PC"), ("B", "MC")]


def test_offences_need_no_vehicle(spark, odd_folder):
    targets = jobs.load(spark, odd_folder)
    assert targets["traffic_fine_offence"].count() and targets["traffic_fine_payment"].count()
    assert not {"registrations", "vehicles", "plates"} & set(vars(targets.migration))
