"""Column expressions used by the migration: all native Spark expressions, no Python UDFs."""

from legacyshift.functions.text import (base_key, clean_text, describe, like_literal, like_to_regex,
                                        normalise_letters, or_blank)
from legacyshift.functions.dates import (format_yyyymmdd, month_start, parse_yyyymmdd,
                                         valid_yyyymmdd)
from legacyshift.functions.numbers import format_amount, implied_decimal, parse_number
from legacyshift.functions.classify import (FUEL_TEXT_RULES, classify_text, derive_with_provenance)

__all__ = [
    "base_key", "clean_text", "describe", "like_literal", "like_to_regex", "normalise_letters",
    "or_blank", "format_yyyymmdd", "month_start", "parse_yyyymmdd", "valid_yyyymmdd",
    "format_amount", "implied_decimal", "parse_number", "FUEL_TEXT_RULES", "classify_text",
    "derive_with_provenance",
]
