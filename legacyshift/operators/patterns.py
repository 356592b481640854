"""Match values against any number of LIKE patterns at once with one automaton.

Patterns that begin alike share states, so a value is read once, whatever the number of patterns. The
reconciliation checks long rule tables this way; the mapping itself joins them (see ``lookup``), so neither
hides a fault of the other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Patterns in one automaton; a longer table is matched in several passes over the values.
PATTERNS_PER_PASS = 50_000


class PatternSet:
    """An automaton over LIKE patterns that finds the first of them that matches a value.

    ``_`` is one character, ``%`` any run, everything else itself.
    """

    def __init__(self, patterns: Sequence[str]):
        self.next: list[dict[str, int]] = [{}]
        self.first: list[int | None] = [None]
        for rank, pattern in enumerate(patterns):
            state = 0
            for char in pattern:
                if char not in self.next[state]:
                    self.next[state][char] = len(self.next)
                    self.next.append({})
                    self.first.append(None)
                state = self.next[state][char]
            if self.first[state] is None:
                self.first[state] = rank
        self.runs = {step["%"] for step in self.next if "%" in step}

    def _with_runs(self, states: set[int]) -> set[int]:
        """The states and those that an empty run leads to."""
        waiting = list(states)
        while waiting:
            after = self.next[waiting.pop()].get("%")
            if after is not None and after not in states:
                states.add(after)
                waiting.append(after)
        return states

    def match(self, value: str) -> int | None:
        """The place of the first pattern that matches the whole value."""
        states = self._with_runs({0})
        for char in value:
            after = states & self.runs
            for state in states:
                step = self.next[state]
                after.update(step[c] for c in ((char, "_") if char not in "_%" else "_") if c in step)
            states = self._with_runs(after)
        return min((self.first[s] for s in states if self.first[s] is not None), default=None)


def first_patterns(values: DataFrame, rules: DataFrame, pattern: str, order: Sequence[str], result: str) -> DataFrame:
    """``(value, result)`` of each distinct value that a rule matches, by the first such rule in ``order``.

    ``values`` has one column.
    """
    column, spark = values.columns[0], values.sparkSession
    distinct, passes, start = values.filter(F.col(column).isNotNull()).distinct(), [], 0
    rows = rules.select(pattern, result, *order).orderBy(*order).toLocalIterator()
    schema = f"_rank long, `{column}` {values.schema[0].dataType.simpleString()}"
    while block := list(islice(rows, PATTERNS_PER_PASS)):
        results = spark.createDataFrame([(start + i, r[1]) for i, r in enumerate(block)],
                                        f"_rank long, `{result}` {rules.schema[result].dataType.simpleString()}")
        passes.append(distinct.mapInPandas(_matcher([r[0] for r in block], start), schema).join(results, "_rank"))
        start += len(block)
    if not passes:
        return distinct.limit(0).withColumn(result, F.lit(None).cast(rules.schema[result].dataType))
    return reduce(DataFrame.unionAll, passes).groupBy(column).agg(F.min_by(result, "_rank").alias(result))


def _matcher(patterns: list[str], start: int):
    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = PatternSet(patterns)
        for batch in batches:
            found = [automaton.match(value) for value in batch.iloc[:, 0]]
            hits = [rank is not None for rank in found]
            yield pd.DataFrame({"_rank": [start + r for r in found if r is not None],
                                batch.columns[0]: batch.iloc[:, 0][hits].to_list()})

    return match
