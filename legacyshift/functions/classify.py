"""Ordered keyword classification of free text and the precedence cascade with provenance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from legacyshift.functions._cols import as_col

# Fuel-text rules in evaluation order: (class, substrings any of which match, whole values that match).
# The order matters: PLUG-IN HYBRID contains HYB and PHEV contains HEV.
FUEL_TEXT_RULES: tuple[tuple[str, tuple[str, ...], tuple[str, ...]], ...] = (
    ("PHEV", ("PLUG", "PHEV"), ()),
    ("HEV", ("HYB", "HEV"), ()),
    ("EV", ("ELEC", "BATTERY"), ("EV",)),
    ("PETROL", ("PETROL", "GASOLINE", "BENZIN"), ()),
)


def classify_text(letters: Column | str,
                  rules: Sequence[tuple[str, Sequence[str], Sequence[str]]] = FUEL_TEXT_RULES) -> Column:
    """First rule whose keyword is a substring (or whose whole value is equal) wins; NULL when none does."""
    t = as_col(letters)
    result: Column | None = None
    for label, contains, equals in rules:
        conds = [t.contains(k) for k in contains] + [t == F.lit(v) for v in equals]
        cond = conds[0]
        for extra in conds[1:]:
            cond = cond | extra
        result = F.when(cond, F.lit(label)) if result is None else result.when(cond, F.lit(label))
    return F.lit(None).cast("string") if result is None else result


def derive_with_provenance(rule_value: Column | str, text_value: Column | str,
                           default: str = "UN") -> Column:
    """Precedence cascade: a rule wins over text, conflicts are flagged, nothing gives the default.

    Returns ``struct<code string, source string>`` with sources VIN_RULE, VIN_RULE_CONFLICT, FUEL_DESC
    and UNKNOWN. A NULL or empty rule result counts as no rule.
    """
    rule = F.nullif(as_col(rule_value), F.lit(""))
    text = as_col(text_value)
    code = F.coalesce(rule, text, F.lit(default))
    source = (F.when(rule.isNotNull() & (text.isNull() | (text == rule)), F.lit("VIN_RULE"))
              .when(rule.isNotNull(), F.lit("VIN_RULE_CONFLICT"))
              .when(text.isNotNull(), F.lit("FUEL_DESC"))
              .otherwise(F.lit("UNKNOWN")))
    return F.struct(code.alias("code"), source.alias("source"))
