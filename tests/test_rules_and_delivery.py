"""VIN rules of any number, proposed and frozen rules, enforced loads, rollback and delivered files."""

from __future__ import annotations

import json
import random
import re

import pytest

from legacyshift.operators.lookup import RULES_PER_CASE, add_matching_rule
from legacyshift.plans import jobs, profiling_sql, targets_sql
from tests.compare import assert_same_rows

CASES = [
    (jobs.plate_history, profiling_sql.PLATE_HISTORY_SQL),
    (jobs.suggest_vin_rules, profiling_sql.SUGGEST_VIN_RULES_SQL),
    (jobs.freeze_powertrain_rules, targets_sql.FREEZE_POWERTRAIN_RULES_SQL),
    (jobs.load_enforced_targets, targets_sql.LOAD_ENFORCED_TARGETS_SQL),
    (jobs.rebuild_fine_records, targets_sql.REBUILD_FINE_RECORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, odd_folder, job, sql):
    assert_same_rows(job(spark, odd_folder), sql, odd_folder)


def test_many_rules_equal_trying_each_in_turn(spark):
    rng = random.Random(3)
    word = lambda alphabet, low: "".join(rng.choice(alphabet) for _ in range(rng.randint(low, 6)))
    rules = [(i, word("AB\\_%", 1), f"c{i}", rng.randint(1, 9)) for i in range(3 * RULES_PER_CASE)]
    # mostly long literals, so that many values match no rule or a late one
    rules = [r for r in rules if r[0] % 40 == 0 or len(re.sub("[_%]", "", r[1])) >= 3] + \
        [(10_000 + i, f"Q{i}", "q", 5) for i in range(RULES_PER_CASE)]
    values = [None, ""] + [word("AB\\", 0) for _ in range(200)] + ["Q7", "Q77"]

    def expected(value):
        for _, pattern, code, _ in sorted(rules, key=lambda r: (r[3], r[0])):
            regex = "".join({"_": ".", "%": ".*"}.get(c, re.escape(c)) for c in pattern)
            if value is not None and re.fullmatch(regex, value, re.S):
                return code
        return None

    table = spark.createDataFrame(rules, "rule_id long, p string, code string, priority int")
    df = spark.createDataFrame(list(enumerate(values)), "i int, v string")
    got = add_matching_rule(df, "v", table, "p", ["priority", "rule_id"], ["code"], "hit").collect()
    assert {r["i"]: r["hit"] and r["hit"]["code"] for r in got} == {i: expected(v) for i, v in enumerate(values)}
