"""Lookups that keep exactly one row per input row, rule matching and skew-safe reference joins.

Reference tables are broadcast only after their size is checked; anything larger is joined with a
shuffle. Fact-to-fact lookups split hot keys off into a broadcast join so one key holding a large
share of the rows never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from legacyshift.functions.text import like_literal, like_to_regex

# Largest table (in rows) that is broadcast to every executor.
BROADCAST_MAX_ROWS = 100_000
# Rules evaluated in one CASE expression; a longer table becomes several, tried in turn.
RULES_PER_CASE = 256


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast when the table has at most ``max_rows`` rows; otherwise leave it to shuffle.

    The check counts at most ``max_rows + 1`` rows, so it is cheap even on a large table.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def _unique_per_key(table: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the smallest value tuple wins, so the result never depends on input order."""
    if not values:
        return table.select(*keys).dropDuplicates(list(keys))
    packed = F.min(F.struct(*[F.col(v) for v in values])).alias("_v")
    return (table.groupBy(*keys).agg(packed)
            .select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values]))


def lookup(df: DataFrame, table: DataFrame, on: dict[str, str], values: dict[str, str],
           default: dict[str, object] | None = None, broadcast: bool | None = None) -> DataFrame:
    """Left lookup returning one row per input row.

    ``on`` maps input columns to table columns, ``values`` maps output names to table columns.
    The table is made unique per key first, so several matches never multiply rows. A miss
    (including a NULL key) gives ``default`` for that output, or NULL. ``broadcast``: True when the
    caller has checked the table is small, False to always shuffle, None to check its size here.
    """
    default = default or {}
    keys = list(on.values())
    uniq = _unique_per_key(table, keys, list(dict.fromkeys(values.values())))
    right = uniq.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                        *[F.col(src).alias(f"_v_{dst}") for dst, src in values.items()],
                        F.lit(True).alias("_hit"))
    if broadcast is None:
        right = broadcast_if_small(right)
    elif broadcast:
        right = F.broadcast(right)
    cond = [F.col(src) == F.col(f"_k{i}") for i, src in enumerate(on.keys())]
    joined = df.join(right, on=cond, how="left")
    outputs = {}
    for dst in values:
        v = F.col(f"_v_{dst}")
        outputs[dst] = F.when(F.col("_hit"), v).otherwise(F.lit(default[dst])) if dst in default else v
    return joined.withColumns(outputs).drop(*[f"_k{i}" for i in range(len(keys))],
                                            *[f"_v_{dst}" for dst in values], "_hit")


def decode(df: DataFrame, codes: DataFrame, domain: str, code_col: str, out_col: str,
           default: str = "Unknown", domain_col: str = "domain", code_name: str = "code",
           description_col: str = "description", broadcast: bool | None = None) -> DataFrame:
    """Two-key (domain, code) decoding: the domain is fixed, so the code table is filtered first."""
    table = codes.filter(F.col(domain_col) == F.lit(domain)).select(code_name, description_col)
    return lookup(df, table, on={code_col: code_name}, values={out_col: description_col},
                  default={out_col: default}, broadcast=broadcast)


def resolve_parent(child: DataFrame, parent: DataFrame, on: dict[str, str], id_col: str,
                   out_col: str | None = None, on_missing: str = "fail") -> DataFrame:
    """Swap a natural parent key for the parent's surrogate key.

    ``on_missing``: ``"fail"`` raises when any child has no parent, ``"null"`` keeps the child with a
    NULL id. The parent side must be unique per key (it is a target table with a unique key).
    """
    out_col = out_col or id_col
    right = parent.select(*[F.col(p).alias(f"_p{i}") for i, p in enumerate(on.values())],
                          F.col(id_col).alias(out_col))
    cond = [F.col(c) == F.col(f"_p{i}") for i, c in enumerate(on.keys())]
    joined = child.join(right, on=cond, how="left").drop(*[f"_p{i}" for i in range(len(on))])
    if on_missing == "fail":
        orphans = joined.filter(F.col(out_col).isNull()).limit(1).collect()
        if orphans:
            raise ValueError(f"child row has no parent for {dict(on)}: {orphans[0].asDict()}")
    return joined


def hot_keys(df: DataFrame, key: str | Column, min_rows: int, max_keys: int = BROADCAST_MAX_ROWS) -> list:
    """Keys holding at least ``min_rows`` rows (a partial aggregate; at most rows / min_rows keys).

    Keys only route rows, so a cheap projection of the raw input will do (e.g. one column, before
    de-duplication). Where more than ``max_keys`` keys are that hot, the hottest are returned: the join
    gives the same rows, and the others are small enough to stay unsplit.
    """
    k = F.col(key) if isinstance(key, str) else key
    rows = (df.select(k.alias("_k")).filter(F.col("_k").isNotNull()).groupBy("_k").count()
            .filter(F.col("count") >= min_rows).orderBy(F.desc("count"), "_k").limit(max_keys).collect())
    return [r["_k"] for r in rows]


# Salt values per hot key, and for rows whose key is NULL.
HOT_KEY_SALTS = 64
NULL_KEY_SALTS = 1024


def skew_safe_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                        hot_key_rows: int | None = None, hot: list | None = None,
                        spread: str | None = None) -> DataFrame:
    """Left join against a table that is unique per key, robust to hot and NULL keys. One join.

    Rows with a NULL key never match; they get one of ``NULL_KEY_SALTS`` salts so they spread over
    many tasks instead of hashing to one. Rows of a hot key -- given as ``hot``, or detected with
    :func:`hot_keys` when ``hot_key_rows`` is set -- get one of ``HOT_KEY_SALTS`` salts, and only
    those keys' right rows are replicated once per salt (a bounded set). The salt is a hash of the
    ``spread`` column (e.g. a record id), or the input partition when none is named, so it is the
    same when a task is recomputed.
    """
    if hot is None and hot_key_rows is not None:
        hot = hot_keys(left, left_key, hot_key_rows)
    hot = list(hot or [])
    k = F.col(left_key)
    source = F.xxhash64(F.col(spread)) if spread else F.spark_partition_id().cast("long")
    salt = F.when(k.isNull(), F.pmod(source, F.lit(NULL_KEY_SALTS)))
    if hot:
        salt = salt.when(k.isin(*hot), F.pmod(source, F.lit(HOT_KEY_SALTS)))
    salted = left.withColumn("_salt", salt.otherwise(F.lit(0)).cast("int"))
    r = right.withColumnRenamed(right_key, "_rk")
    if hot:
        copies = F.when(F.col("_rk").isin(*hot), F.sequence(F.lit(0), F.lit(HOT_KEY_SALTS - 1))) \
            .otherwise(F.array(F.lit(0)))
        r = r.withColumn("_rsalt", F.explode(copies))
    else:
        r = r.withColumn("_rsalt", F.lit(0))
    joined = salted.join(r, (k == F.col("_rk")) & (F.col("_salt") == F.col("_rsalt")), "left")
    return joined.drop("_rk", "_rsalt", "_salt")


def resolve_reference(df: DataFrame, bridge: DataFrame, on: str, bridge_key: str, id_col: str,
                      order_col: str, out_col: str, hot_key_rows: int | None = None,
                      hot: list | None = None, spread: str | None = None) -> DataFrame:
    """Optional link through a bridge table: the bridge row with the lowest ``order_col`` wins.

    A NULL key or a miss gives NULL. The bridge is reduced to one row per key with a partial
    aggregate before the join, so repeated bridge keys never multiply rows.
    """
    ref = (bridge.filter(F.col(bridge_key).isNotNull())
           .groupBy(bridge_key).agg(F.min_by(F.col(id_col), F.col(order_col)).alias(out_col)))
    return skew_safe_left_join(df, ref, on, bridge_key, hot_key_rows, hot, spread)


def add_matching_rule(df: DataFrame, value: str, rules: DataFrame, pattern: str, order: Sequence[str],
                      results: Sequence[str], out: str) -> DataFrame:
    """Add ``out``: ``results`` of the first rule (by ``order``) whose LIKE pattern matches ``value``.

    NULL when none matches. A short rule table becomes one expression without a shuffle; a longer one is
    joined, so the number of rules is not limited.
    """
    kind = StructType([StructField(r, rules.schema[r].dataType) for r in results])
    first = rules.orderBy(*order).limit(RULES_PER_CASE + 1).collect()
    if not first:
        return df.withColumn(out, F.lit(None).cast(kind))
    if len(first) <= RULES_PER_CASE:
        return df.withColumn(out, match_rules(F.col(value), first, pattern, results).cast(kind))
    return _join_matching_rule(df, value, rules, pattern, order, results, out).withColumn(
        out, F.col(out).cast(kind))


def _substrings(text: Column, length: int) -> Column:
    """Every substring of the given length; none when the text is shorter."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - length + 1, F.lit(1)))
    return F.when(F.length(text) >= length, F.transform(starts, lambda i: F.substr(text, i, F.lit(length)))) \
        .otherwise(F.array().cast("array<string>"))


def _anchored(pattern: Column) -> tuple[Column, Column]:
    """The places of the characters that a pattern fixes from either end, and those characters.

    Places count from 1 up to the first ``%``, and from -1 down behind the last one.
    """
    head = F.substring_index(pattern, "%", 1)
    tail = F.when(F.contains(pattern, F.lit("%")), F.substring_index(pattern, "%", -1)).otherwise(F.lit(""))
    every = F.concat(*(F.filter(F.transform(F.split(part, ""), lambda c, i: F.struct((i + first).alias("at"), c.alias("c"))),
                                lambda x: ~x["c"].isin("_", "")) for part, first in ((head, F.lit(1)), (tail, -F.length(tail)))))
    return every["at"], F.array_join(every["c"], "")


def candidate_rules(values: DataFrame, rules: DataFrame) -> DataFrame:
    """Each ``_value`` with the rules whose anchored characters it has: all that match, and few others.

    ``rules`` have ``_places`` and ``_chars`` from ``_anchored``. A value looks itself up once for each set of
    places in use, so rules that share a prefix but differ in another character aren't tried in turn.
    """
    shapes = [r[0] for r in rules.select("_places").distinct().collect()]
    if not shapes:
        shapes = [[0]]
    used = F.array(*(F.array(*map(F.lit, places)) for places in shapes))
    found = F.transform(used, lambda places: F.struct(places.alias("_places"), F.array_join(
        F.transform(places, lambda at: F.substr(F.col("_value"), at, F.lit(1))), "").alias("_chars")))
    return values.select("_value", F.inline(found)).join(rules, ["_places", "_chars"])


def _join_matching_rule(df: DataFrame, value: str, rules: DataFrame, pattern: str, order: Sequence[str],
                        results: Sequence[str], out: str) -> DataFrame:
    """Match by joins on characters that a matching value must have.

    Most patterns fix characters from their start or end, and are looked up by all of these. Others are found
    by their longest literal run. Patterns of wildcards alone depend on the value's length only, so one rule
    for each such shape decides, and those few become an expression.
    """
    fields = list(dict.fromkeys([*order, *results]))
    runs = F.regexp_extract_all(F.col(pattern), F.lit("([^_%]+)"), 1)
    longest = F.array_max(F.transform(runs, lambda r: F.struct(F.length(r).alias("n"), r.alias("text"))))
    places, chars = _anchored(F.col(pattern))
    keyed = rules.select(F.struct(*fields).alias("_rule"), F.col(pattern).alias("_pattern"),
                         longest["text"].alias("_literal"), places.alias("_places"), chars.alias("_chars"))
    shape = F.concat(F.regexp_replace("_pattern", "%", ""),
                     F.when(F.contains("_pattern", F.lit("%")), F.lit("%")).otherwise(F.lit("")))
    wild = (keyed.filter(F.col("_literal").isNull()).groupBy(shape.alias("_pattern"))
            .agg(F.min("_rule").alias("_rule")).orderBy("_rule").select("_pattern", "_rule.*").collect())
    open_rule = match_rules(F.col(value), wild, "_pattern", fields) if wild else F.lit(None)
    open_rule = open_rule.cast(keyed.schema["_rule"].dataType)

    v = F.col("_value")
    values = df.select(F.col(value).alias("_value")).filter(v.isNotNull()).distinct()
    anchored = candidate_rules(values, keyed.filter(F.size("_places") > 0).select("_places", "_chars", "_pattern", "_rule"))
    loose = keyed.filter((F.size("_places") == 0) & F.col("_literal").isNotNull()).select("_literal", "_pattern", "_rule")
    pieces = [_substrings(v, r[0]) for r in loose.select(F.length("_literal")).distinct().collect()]
    candidates = anchored.select("_value", "_pattern", "_rule")
    if pieces:
        candidates = candidates.unionByName(
            values.withColumn("_literal", F.explode(F.array_distinct(F.concat(*pieces)))).join(loose, "_literal")
            .select("_value", "_pattern", "_rule"))
    winners = (candidates.filter(F.like(v, F.replace("_pattern", F.lit("\\"), F.lit("\\\\"))))
               .groupBy("_value").agg(F.min("_rule").alias("_winner")))
    best = F.least(F.col("_winner"), open_rule)
    return (df.join(winners, F.col(value) == v, "left")
            .withColumn(out, F.when(best.isNotNull(), F.struct(*[best[r].alias(r) for r in results])))
            .drop("_value", "_winner"))


def match_rules(value: Column, rules: Sequence, pattern_field: str,
                result_fields: Sequence[str]) -> Column:
    """First matching LIKE rule (rules already in precedence order) as a struct; NULL when none match.

    Matching is case-sensitive, ``_`` is one character and ``%`` any run; a backslash in a pattern is
    an ordinary character. The rules become chained CASE expressions with constant patterns.
    """
    cases: list[Column] = []
    for i, r in enumerate(rules):
        cond = value.like(like_literal(r[pattern_field]))
        hit = F.struct(*[F.lit(r[f]).alias(f) for f in result_fields])
        if i % RULES_PER_CASE:
            cases[-1] = cases[-1].when(cond, hit)
        else:
            cases.append(F.when(cond, hit))
    if not cases:
        return F.when(F.lit(False), F.struct(*[F.lit(None).alias(f) for f in result_fields]))
    return F.coalesce(*cases)


def matches_any_pattern(value: Column, patterns: Sequence[str]) -> Column:
    """True when the value matches at least one LIKE pattern, checked with one regular expression.

    This is independent of :func:`match_rules` on purpose: reconciliation re-derives the same fact
    through a different engine path.
    """
    if not patterns:
        return F.when(value.isNotNull(), F.lit(False))
    alternation = "|".join("(?:" + like_to_regex(p)[len("(?s)^"):-1] + ")" for p in patterns)
    return value.rlike("(?s)^(?:" + alternation + ")$")
