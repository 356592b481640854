"""Long tables of LIKE rules: looked up without trying each, and checked independently. Rules are made up."""

from __future__ import annotations

import dataclasses
import random
import re

import pytest
from pyspark.sql import functions as F

from legacyshift.operators import lookup
from legacyshift.operators.patterns import PatternSet, first_patterns
from legacyshift.plans import checks, jobs, values, vehicles


def test_automaton_equals_trying_each():
    rng = random.Random(5)
    word = lambda alphabet, most: "".join(rng.choice(alphabet) for _ in range(rng.randint(0, most)))
    patterns = [word("AB_%\\", 6) for _ in range(300)]
    regexes = [re.compile("".join({"_": ".", "%": ".*"}.get(c, re.escape(c)) for c in p), re.S) for p in patterns]
    for few in (3, 40, 300):
        automaton = PatternSet(patterns[:few])
        for value in [word("AB_%\\\n", 8) for _ in range(300)]:
            want = next((i for i, r in enumerate(regexes[:few]) if r.fullmatch(value)), None)
            assert automaton.match(value) == want, (value, want)


def test_rules_with_one_prefix_are_not_tried_in_turn(spark):
    rules = spark.range(10_000).select(
        F.col("id").alias("rule_id"), F.format_string("WVW__%05d%%", "id").alias("p"), F.lit(1).alias("priority"))
    vins = spark.range(0, 20_000, 7).select(F.format_string("WVWxy%05dtail", "id").alias("v"))
    places, chars = lookup._anchored(F.col("p"))
    tried = lookup.candidate_rules(vins.withColumnRenamed("v", "_value"),
                                   rules.withColumns({"_places": places, "_chars": chars}))
    assert tried.count() == vins.where("substr(v, 6, 5) < '10000'").count()
    found = lookup.add_matching_rule(vins, "v", rules, "p", ["priority", "rule_id"], ["rule_id"], "hit")
    number = F.substr("v", F.lit(6), F.lit(5)).cast("long")
    assert found.where(~F.col("hit.rule_id").eqNullSafe(F.when(number < 10_000, number))).count() == 0
    other = first_patterns(vins, rules, "p", ["priority", "rule_id"], "rule_id")
    assert other.where(F.col("rule_id") != number).count() == 0 and other.count() == tried.count()


@pytest.fixture(scope="module")
def many_rules(spark, sf_tiny):
    sources = jobs.load(spark, sf_tiny).migration.sources
    more = spark.range(1000, 1300).select(F.col("id").alias("rule_id"), F.format_string("ZZ%d_%%", "id").alias("vin_pattern"),
                                          F.lit("EV").alias("powertrain_code"), F.lit(500).alias("priority"))
    return dataclasses.replace(sources, vin_powertrain_rule=sources.vin_powertrain_rule.drop("note").unionByName(more))


@pytest.mark.parametrize("faulty", [False, True])
def test_fault_in_rule_matching_is_found(spark, many_rules, monkeypatch, faulty):
    def matching(df, value, rules, *rest):
        return lookup.add_matching_rule(df, value, rules.where("rule_id % 3 <> 0"), *rest)

    if faulty:
        monkeypatch.setattr(vehicles, "add_matching_rule", matching)
    from legacyshift.plans.migration import FleetMigration
    built = FleetMigration(many_rules).vehicles
    assert checks.reconcile_checks(many_rules, {"vehicle": built}, ("from_vin",)).first()["ok"] is not faulty
    expected = values.ExpectedValues(many_rules, lambda name, df: df).vehicle()
    same = built.select("source_isn", "powertrain_code").exceptAll(expected.select("source_isn", "powertrain_code")).count() == 0
    assert same is not faulty
