"""Operators on small rows the tests build, including odd rows (NULLs, repeats, empty arrays)."""

from __future__ import annotations

import bisect
import datetime
import decimal
from collections import Counter

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from legacyshift.functions.classify import classify_text, derive_with_provenance
from legacyshift.functions.dates import format_yyyymmdd, parse_yyyymmdd, valid_yyyymmdd
from legacyshift.functions.numbers import format_amount, implied_decimal, parse_number
from legacyshift.functions.text import clean_text, like_to_regex, normalise_letters
from legacyshift.operators.aggregate import capped_totals, count_where, ordered_list
from legacyshift.operators.compare import diff_snapshots, multiset_mismatch, repeated_keys
from legacyshift.operators.constraints import (apply_defaults, check_foreign_key, check_not_null,
                                               check_rule, check_unique, check_width)
from legacyshift.operators.keys import assign_keys, bucket_edges
from legacyshift.operators.lookup import (decode, hot_keys, lookup, match_rules, matches_any_pattern, resolve_parent,
                                          skew_safe_left_join)
from legacyshift.operators.nested import cap_occurrences, flatten_group, flatten_multivalue, flatten_periodic
from legacyshift.operators.ranking import cap_per_group, deduplicate, distinct_records
from legacyshift.operators.routing import split_rows


def test_fuel_text_classifier_cases(spark):
    cases = {"PETROL": "PETROL", "petrol": "PETROL", "GASOLINE": "PETROL", "BENZIN": "PETROL",
             "ELECTRIC": "EV", "ELEC.": "EV", "EV": "EV", "BATTERY ONLY": "EV",
             "HYBRID": "HEV", "HYB": "HEV", "HEV SELF CHG": "HEV",
             "PLUG-IN HYBRID": "PHEV", "PHEV": "PHEV", "PLUGIN HYB": "PHEV",
             "   ": None, "N/A": None, "E.V.": "EV", "BEV": None, "DIESEL": None,
             "ELECTRIC HYBRID": "HEV", "CHEVROLET": "HEV", "Électrique": None}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r["t"]: r["c"] for r in df.select("t", classify_text(normalise_letters("t")).alias("c")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_provenance_cascade(spark):
    df = spark.createDataFrame([("EV", None), ("EV", "EV"), ("EV", "HEV"), ("", "HEV"), (None, None)],
                               "r string, t string")
    got = [tuple(r["p"]) for r in df.select(derive_with_provenance("r", "t").alias("p")).collect()]
    assert got == [("EV", "VIN_RULE"), ("EV", "VIN_RULE"), ("EV", "VIN_RULE_CONFLICT"),
                   ("HEV", "FUEL_DESC"), ("UN", "UNKNOWN")]


def test_strict_dates_and_formats(spark):
    df = spark.createDataFrame([(20240229,), (20230230,), (20221301,), (0,), (2023011,), (202301011,),
                                (None,), (-2023010,)], "d int")
    rows = df.select(parse_yyyymmdd("d").alias("p"), valid_yyyymmdd("d").alias("v"),
                     format_yyyymmdd("d").alias("f")).collect()
    assert [r["p"] for r in rows] == [datetime.date(2024, 2, 29)] + [None] * 7
    assert [r["v"] for r in rows] == [True, False, False, False, False, False, None, False]
    assert [r["f"] for r in rows][:4] == ["20240229", "20230230", "20221301", "00000000"]
    assert rows[6]["f"] is None


def test_amounts_and_numbers(spark):
    df = spark.createDataFrame([(2500, " 12 ", "1.5"), (None, "x", None)], "a long, i string, d string")
    r = df.select(implied_decimal("a").alias("amt"), format_amount(implied_decimal("a")).alias("txt"),
                  *parse_number("i", "int"), *parse_number("d", "decimal(9,2)")).collect()
    assert r[0][0] == decimal.Decimal("25.00") and r[0][1] == "25.00"
    assert r[0][2] == 12 and r[0][3] is False and r[1][3] is True
    assert r[0][4] == decimal.Decimal("1.50") and r[1][5] is False


def test_clean_text_keeps_inner_spaces_and_case(spark):
    df = spark.createDataFrame([("  a  B ",), ("   ",), ("",), (None,), ("\tx",)], "t string")
    assert [r[0] for r in df.select(clean_text("t")).collect()] == ["a  B", None, None, None, "\tx"]


def test_flattening(spark):
    df = spark.createDataFrame(
        [(1, ["A", " b ", ""], [(20240101, decimal.Decimal("1.00"), "CA")], ("m", None)),
         (2, [], [], None), (3, None, None, ("x", "y"))],
        "k long, codes array<string>, pays array<struct<d:int,a:decimal(9,2),m:string>>, "
        "g struct<p:string,q:string>")
    codes = flatten_multivalue(df, "k", "codes", "code", value_expr=clean_text).collect()
    assert [(r.parent_key, r.occurrence_index, r.code) for r in codes] == [(1, 1, "A"), (1, 2, "b"), (1, 3, None)]
    pays = flatten_periodic(df, "k", "pays").collect()
    assert [(r.parent_key, r.occurrence_index, r.d, r.m) for r in pays] == [(1, 1, 20240101, "CA")]
    capped, overflow = cap_occurrences(df, "k", "codes", 1, "code")
    assert [len(r.codes or []) for r in capped.orderBy("k").collect()] == [1, 0, 0]
    assert [(r.occurrence_index, r.code) for r in overflow.collect()] == [(2, " b "), (3, "")]
    lifted = flatten_group(df.select("k", "g"), "g").orderBy("k").collect()
    assert [(r.p, r.q) for r in lifted] == [("m", None), (None, None), ("x", "y")]


def test_lookup_keeps_one_row_per_input(spark):
    df = spark.createDataFrame([(1, "A"), (2, "B"), (3, None), (4, "A")], "id int, code string")
    table = spark.createDataFrame([("A", "x"), ("A", "y"), ("C", "z")], "code string, v string")
    out = lookup(df, table, on={"code": "code"}, values={"v": "v"}, default={"v": "none"}).orderBy("id").collect()
    assert [(r.id, r.v) for r in out] == [(1, "x"), (2, "none"), (3, "none"), (4, "x")]
    codes = spark.createDataFrame([("D1", "A", "first"), ("D2", "A", "other")], "domain string, code string, description string")
    dec = decode(df, codes, "D1", "code", "desc").orderBy("id").collect()
    assert [r.desc for r in dec] == ["first", "Unknown", "Unknown", "first"]


def test_resolve_parent_fails_on_orphans(spark):
    child = spark.createDataFrame([(1, 10), (2, 99)], "seq int, parent long")
    parent = spark.createDataFrame([(10, 1000)], "isn long, id long")
    with pytest.raises(ValueError):
        resolve_parent(child, parent, {"parent": "isn"}, "id")
    kept = resolve_parent(child, parent, {"parent": "isn"}, "id", on_missing="null").orderBy("seq").collect()
    assert [r.id for r in kept] == [1000, None]


def test_rule_matching_precedence_and_wildcards(spark):
    rules = [{"rule_id": 2, "p": "AB_D%", "code": "low"}, {"rule_id": 1, "p": "AB%", "code": "any"},
             {"rule_id": 3, "p": "X\\Y%", "code": "slash"}, {"rule_id": 4, "p": "50%_", "code": "pct"}]
    df = spark.createDataFrame([("ABCD1",), ("ABzz",), ("X\\Y1",), ("abcd",), ("50%1",), (None,)], "v string")
    got = [r[0] for r in df.select(match_rules(F.col("v"), rules, "p", ["code"])["code"]).collect()]
    assert got == ["low", "any", "slash", None, "pct", None]
    any_hit = [r[0] for r in df.select(matches_any_pattern(F.col("v"), [r["p"] for r in rules])).collect()]
    assert any_hit == [True, True, True, False, True, None]
    empty = [r[0] for r in df.select(match_rules(F.col("v"), [], "p", ["code"])["code"]).collect()]
    assert empty == [None] * 6
    assert like_to_regex("a_%") == "(?s)^\\Qa\\E..*$"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 6) | st.none(), st.integers(0, 10**6)), min_size=1, max_size=60),
       st.integers(1, 4))
def test_salted_join_equals_plain_join(spark, rows, hot_count):
    left = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "id long, k int, v long")
    right = spark.createDataFrame([(k, f"r{k}") for k in range(0, 5)], "rk int, name string")
    hot = list(range(hot_count))
    got = skew_safe_left_join(left, right, "k", "rk", hot=hot, spread="id").orderBy("id").collect()
    want = left.join(right, left.k == right.rk, "left").drop("rk").orderBy("id").collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]
    auto = skew_safe_left_join(left, right, "k", "rk", hot_key_rows=2).orderBy("id").collect()
    assert [tuple(r) for r in auto] == [tuple(r) for r in want]


@settings(max_examples=5, deadline=None)
@given(st.sets(st.integers(-10**12, 10**12), min_size=1, max_size=80), st.integers(1, 50))
def test_assign_keys_equals_row_number(spark, keys, per_bucket):
    df = spark.createDataFrame([(k, "a" if k % 2 else "b") for k in keys], "k long, f string").repartition(3)
    got = assign_keys(df, "id", "k", prefix=["f"], rows_per_bucket=per_bucket)
    want = df.withColumn("want", F.row_number().over(Window.orderBy("f", "k")))
    rows = got.join(want, ["k", "f"]).collect()
    assert len(rows) == len(keys) and all(r.id == r.want for r in rows)


def test_outlying_ids_leave_buckets_even(spark):
    df = spark.range(50_000).unionByName(spark.createDataFrame([(10**15,), (None,)], "id long")).withColumnRenamed("id", "k")
    edges = bucket_edges(df, "k")
    keys = [*range(50_000), 10**15]
    sizes = Counter(bisect.bisect_right(edges, k) for k in keys)
    assert max(sizes.values()) < 3 * len(keys) / len(sizes) and len(sizes) > 8
    ids = {r["k"]: r["id"] for r in assign_keys(df, "id", "k").collect()}
    assert ids[0] == 1 and ids[49_999] == 50_000 and ids[10**15] == 50_001 and ids[None] == 50_002


def test_ranking_operators(spark):
    df = spark.createDataFrame([("V", "V10", 5), ("V", "V2", 3), ("V", "V", 9), ("V", "V1", 1), ("W", "W", 2)],
                               "g string, vin string, isn int")
    survivors, rest = deduplicate(df, ["g"], ["vin", "isn"])
    assert sorted(r.vin for r in survivors.collect()) == ["V", "W"]
    kept, surplus = cap_per_group(df, ["g"], ["vin", "isn"], 3)
    assert sorted((r.vin, r.seq) for r in kept.collect()) == [("V", 1), ("V1", 2), ("V10", 3), ("W", 1)]
    assert [(r.vin, r.seq) for r in surplus.collect()] == [("V2", 4)]
    copies = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (2, None)], "isn int, x string")
    assert sorted(tuple(r) for r in distinct_records(copies).collect()) == [(1, "a"), (2, None)]


def test_routing_and_aggregates(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), ("a", 4), ("b", None)], "g string, n int")
    yes, no = split_rows(df, F.col("n") > 2)
    assert yes.count() + no.count() == df.count() and no.count() == 3
    assert tuple(capped_totals(df, ["g"], 3).first()) == (2, 4, 1)
    assert tuple(count_where(df, {"big": F.col("n") > 1}).first()) == (5, 3)
    listed = ordered_list(df.filter(F.col("n").isNotNull()), ["g"], F.col("n").cast("string"),
                          ["n"], "|", count_name="c", descending=True).first()
    assert (listed["items"], listed["c"]) == ("4|3|2|1", 4)


def test_constraint_checks(spark):
    df = spark.createDataFrame([(1, "ab", 1), (1, None, 5), (None, "abcdef", 2)], "k int, t string, s int")
    nn = {r.constraint: r.violations for r in check_not_null(df, "t1", ["k", "t"]).collect()}
    assert nn == {"k": 1, "t": 1}
    uq = {r.constraint: r.violations for r in check_unique(df, "t1", [["k"], ["k", "s"]]).collect()}
    assert uq == {"k": 2, "k,s": 0}
    parent = spark.createDataFrame([(2,)], "k int")
    assert check_foreign_key(df, "t1", "k", parent, "k").first().violations == 2
    assert check_rule(df, "t1", "s", F.col("s").between(1, 3)).first().violations == 1
    w = {r.constraint: r.violations for r in check_width(df, "t1", {"t": 3}, {"s": 1}).collect()}
    assert w == {"t": 1, "s": 0}
    filled = apply_defaults(spark.createDataFrame([(1, None)], "id int, priority int"), {"priority": (100, "int")})
    assert filled.first().priority == 100
    added = apply_defaults(spark.createDataFrame([(1,)], "id int"), {"priority": (100, "int")})
    assert added.first().priority == 100


def test_comparisons(spark):
    before = spark.createDataFrame([(1, "a", None), (2, "b", "x"), (3, "c", "y")], "k int, p string, q string")
    after = spark.createDataFrame([(1, "a", None), (2, "B", "x"), (4, "d", None)], "k int, p string, q string")
    got = {r.k: (r.change, list(r.columns)) for r in diff_snapshots(before, after, "k").collect()}
    assert got == {2: ("changed", ["p"]), 3: ("removed", []), 4: ("added", [])}
    rep = spark.createDataFrame([(1, "a"), (1, "a"), (2, "x"), (2, "y"), (3, "z")], "isn int, v string")
    rk = {r.isn: (r.copies, r.identical) for r in repeated_keys(rep, "isn", "t").collect()}
    assert rk == {1: (2, True), 2: (2, False)}
    assert multiset_mismatch(rep, rep.limit(4)).first().mismatched == 1


def test_match_rules_of_any_number(spark):
    rules = [{"p": f"A{i:04d}%", "code": f"c{i}"} for i in range(1200)] + [{"p": "A%", "code": "rest"}]
    df = spark.createDataFrame([("A0000x",), ("A0511x",), ("A1199x",), ("A9",), ("B",), (None,)], "v string")
    got = [r[0] for r in df.select(match_rules(F.col("v"), rules, "p", ["code"])["code"]).collect()]
    assert got == ["c0", "c511", "c1199", "rest", None, None]


def test_hot_keys_beyond_the_limit_are_the_hottest(spark):
    df = spark.createDataFrame([(k,) for k in "aaabbbbcc"], "k string")
    assert hot_keys(df, "k", 2, max_keys=2) == ["b", "a"]
