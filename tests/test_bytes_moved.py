"""Steps over whole files shuffle each wide row once at most, and keys or digests otherwise."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from legacyshift.operators import keys, near_text, ranking
from legacyshift.operators.compare import multiset_mismatch
from legacyshift.operators.constraints import check_foreign_key, check_id_reference
from legacyshift.plans import enforce, profiling, values
from legacyshift.plans.checks import WIDTHS, SourceExpectations, check_vin_length
from legacyshift.plans.migration import FleetMigration
from legacyshift.plans.sources import FINE_RECORD, VEHICLE_RECORD, FleetSources, read_fleet_sources
from legacyshift.plans.vehicles import cleaned_vehicles, registrations


def shuffles(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.split("== Initial Plan ==")[-1].splitlines() if "Exchange hashpartitioning" in line]


def vehicles(spark, vins):
    return spark.createDataFrame([(isn, f"P{isn}", None, None, 2000, vin, "PC", None) for isn, vin in vins], VEHICLE_RECORD)


@pytest.mark.parametrize("most_copies", [1, keys.MOST_COPIES])
def test_records_are_numbered_without_their_copies(spark, monkeypatch, most_copies):
    monkeypatch.setattr(keys, "MOST_COPIES", most_copies)
    rows = [(isn, f"text {isn}") for isn in (30, 10, None, 20, 10, 10, 40, None)]
    numbered = keys.assign_record_keys(spark.createDataFrame(rows, "isn long, text string"), "id", "isn", rows_per_bucket=2)
    assert sorted((r["id"], r["isn"], r["text"]) for r in numbered.collect()) == [
        (1, 10, "text 10"), (2, 20, "text 20"), (3, 30, "text 30"), (4, 40, "text 40"), (5, None, "text None")]
    assert len(shuffles(numbered)) == (1 if most_copies > 1 else 2)


@pytest.mark.parametrize("most_copies", [1, keys.MOST_COPIES])
def test_another_column_travels_beside_the_records(spark, monkeypatch, most_copies):
    monkeypatch.setattr(keys, "MOST_COPIES", most_copies)
    records = spark.createDataFrame([(isn, f"text {isn}") for isn in (30, 10, None, 20, 10, 10, None)], "isn long, text string")
    more = spark.createDataFrame([(10, 7), (10, 7), (30, 8), (None, 9)], "isn long, vehicle_id long")
    numbered = keys.assign_record_keys(records, "id", "isn", rows_per_bucket=2, more=more)
    assert sorted((r["id"], r["isn"], r["text"], r["vehicle_id"]) for r in numbered.collect()) == [
        (1, 10, "text 10", 7), (2, 20, "text 20", None), (3, 30, "text 30", 8), (4, None, "text None", 9)]


def test_places_are_found_without_a_shuffle(spark):
    rows = [-40_000, -1, 0, 1, 7, 8, 9, 9, 32_767, 32_768, 100_001, None]
    df = spark.createDataFrame([(k,) for k in rows], "isn long")
    placed = keys.add_places(df, "id", "isn", keys.key_places(df, "isn"))
    assert [r["id"] for r in sorted(placed.collect(), key=lambda r: r["id"])] == [1, 2, 3, 4, 5, 6, 7, 7, 8, 9, 10, 11]
    assert {r["isn"]: r["id"] for r in placed.collect()} == dict(zip(rows, [1, 2, 3, 4, 5, 6, 7, 7, 8, 9, 10, 11]))
    assert not shuffles(placed)


@pytest.mark.parametrize("most_bitmaps", [0, keys.MOST_BITMAPS])
def test_offences_and_vehicles_are_numbered_in_place(spark, odd_folder, monkeypatch, most_bitmaps):
    monkeypatch.setattr(keys, "MOST_BITMAPS", most_bitmaps)
    plans = {}

    def stage(name, df):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return df.checkpoint()

    m = FleetMigration(read_fleet_sources(spark, odd_folder), stage=stage)
    fines = {(r["isn"], r["fine_id"]) for r in m.keyed_fines.collect()}
    assert fines == {(r["source_isn"], r["fine_id"]) for r in m.fines.collect()}
    vehicles = sorted(m.vehicles.collect(), key=lambda r: r["vehicle_id"])
    assert [r["vehicle_id"] for r in vehicles] == list(range(1, len(vehicles) + 1))
    assert ("Window" in plans["keyed_fines"]) == (most_bitmaps == 0)


def test_whole_fines_are_shuffled_once(spark, odd_folder):
    plans = {}

    def stage(name, df):
        plans[name] = shuffles(df)
        return df.checkpoint()

    m = FleetMigration(read_fleet_sources(spark, odd_folder), stage=stage)
    assert m.fines.count()
    assert sum("(_bucket" in line for line in plans["traffic_fine"]) == 1
    assert "keyed_fines" not in plans and "location" not in m.keyed_fines.columns


@pytest.mark.parametrize("most_repeated", [0, ranking.MOST_REPEATED])
def test_fines_stay_in_place_to_be_judged(spark, monkeypatch, most_repeated):
    monkeypatch.setattr(enforce, "MOST_REPEATED", most_repeated)
    fines = spark.createDataFrame(
        [(1, 11, "F1"), (2, 12, "F1"), (3, 13, None), (4, 14, "F2"), (5, 15, "F" * 11)], "fine_id long, source_isn long, fine_no string")
    fines = fines.withColumns({c: F.lit(None).cast("string") for c in WIDTHS["traffic_fine"] if c != "fine_no"})
    judged = enforce._judged_fines(fines, lambda name, df: df.checkpoint())
    assert {r["fine_id"]: r["reason"] for r in judged.collect()} == {
        1: None, 2: "repeated number", 3: "missing value", 4: None, 5: "too wide"}
    payments = spark.createDataFrame([(1, 1), (2, 1), (2, 2)], "fine_id long, seq_no int").withColumns(
        {c: F.lit(None).cast("string") for c in WIDTHS["traffic_fine_payment"]})
    under = enforce._under(payments, "traffic_fine_payment", judged, "fine_id")
    assert sorted((r["fine_id"], r["reason"]) for r in under.collect()) == [(1, None), (2, "no parent"), (2, "no parent")]
    if most_repeated:
        assert not shuffles(judged) and not shuffles(under)


def test_near_texts_are_shuffled_once_for_each_form(spark):
    left, right = (spark.createDataFrame([("ABCD",)], f"{c} string") for c in "ab")
    assert near_text._forms(left, "a", "place").count() == 5
    assert near_text.one_step_pairs(left, right, "a", "b").count() == 0


@pytest.mark.parametrize("hot", [[], ["A" * 17]])
def test_registrations_are_ranked_without_their_copies(spark, hot):
    vins = [(1, "A" * 17 + "2"), (2, "A" * 17), (2, "A" * 17), (3, "A" * 17 + "10"), (4, None), (5, "B" * 17), (5, "B" * 17)]
    ranked = registrations(cleaned_vehicles(vehicles(spark, vins)), hot=hot)
    assert sorted((r["isn"], r["seq"]) for r in ranked.collect()) == [(1, 3), (2, 1), (3, 2), (5, 1)]
    assert hot or len(shuffles(ranked)) == 1


def test_short_vins_alone_are_shuffled(spark):
    sources = FleetSources(vehicles(spark, [(1, "A" * 17), (7, "SHORT"), (7, "SHORT"), (9, None)]), *[None] * 6)
    report = check_vin_length(sources)
    assert tuple(report.first()) == (2, 7, False)
    assert all("vin" not in line for line in shuffles(report))


def test_unequal_rows_are_counted_by_digest(spark):
    left = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "")], "n int, text string")
    right = spark.createDataFrame([(1, "a"), (2, None), (3, None)], "n int, text string")
    mismatch = multiset_mismatch(left, right)
    assert mismatch.first()["mismatched"] == 3
    assert len(shuffles(mismatch)) == 1


def test_children_are_counted_before_they_meet_their_parents(spark):
    child = spark.createDataFrame([(1,), (1,), (5,), (5,), (None,)], "parent int")
    check = check_foreign_key(child, "t", "parent", spark.createDataFrame([(1,), (2,), (None,)], "id long"), "id")
    assert check.first()["violations"] == 2
    assert len(shuffles(check)) == 1


def test_references_to_ids_are_checked_by_bitmap(spark):
    parent = spark.createDataFrame([(i,) for i in (1, 2, 40_000, None)], "id long")
    for ids, missing in (([1, 1, 2, 40_000, None], 0), ([1, 3, 3, 40_001, 99_999], 4)):
        child = spark.createDataFrame([(i,) for i in ids], "parent long")
        check = check_id_reference(child, "t", "parent", parent, "id")
        assert tuple(check.first()) == ("t", "parent", missing)
    assert "bitmap_construct_agg" in check._jdf.queryExecution().optimizedPlan().toString()


def test_profiled_values_carry_no_names(spark):
    fines = spark.createDataFrame([(1, "F1", "P1", 20200101, " ", None, "O", None, [], [])], FINE_RECORD)
    report = profiling.source_quality_profile(FleetSources(vehicles(spark, [(1, "A")]), fines, *[None] * 5))
    assert all("hashpartitioning(_c#" in line for line in shuffles(report))
    found = {(r["table"], r["column"]): tuple(r)[2:] for r in report.collect()}
    assert found["fine_src", "location"] == (1, 0, 1, 1) and found["fine_src", "amount"] == (1, 1, 0, 0)


def test_fine_counts_leave_the_arrays_behind(spark):
    fine = (1, "F1", "P1", 20200101, None, None, "O", None, ["0101", "0102"], [(20200102, None, "CA")])
    none = spark.createDataFrame([], VEHICLE_RECORD)
    counts = SourceExpectations(FleetSources(none, spark.createDataFrame([fine, fine], FINE_RECORD), *[None] * 5)).fine_counts()
    assert tuple(counts.first()) == (1, 2, 1, 0)
    assert "first(offence_codes" not in counts._jdf.queryExecution().executedPlan().toString()


def test_whole_rows_are_compared_for_differing_keys_only(spark):
    columns = "source_file string, source_isn long, reason string, detail string"
    written = spark.createDataFrame([("a", 1, "r", "d"), ("a", 2, "r", None), ("a", None, "r", "d")], columns)
    expected = spark.createDataFrame([("a", 1, "r", "d"), ("a", 2, "r", "x")], columns)
    report = values.compare_table({"migration_reject": written}, expected, "migration_reject")
    assert {r["column"]: (r["filled"], r["differing"]) for r in report.collect()} == {"reason": (3, 1), "detail": (2, 2)}
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan and not re.search("SortMergeJoin.*LeftSemi", plan)
