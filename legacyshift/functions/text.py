"""Text expressions: cleaning, key cutting, letter normalisation and message formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from legacyshift.functions._cols import as_col


def clean_text(col: Column | str) -> Column:
    """Drop surrounding spaces and treat the empty result as NULL; inner spaces and case stay."""
    return F.nullif(F.trim(as_col(col)), F.lit(""))


def base_key(col: Column | str, length: int = 17) -> Column:
    """The first ``length`` characters of a key (a shorter value stays whole; NULL stays NULL)."""
    return F.substring(as_col(col), 1, length)


def normalise_letters(col: Column | str) -> Column:
    """NULL becomes empty, then upper-case and delete every character outside A-Z."""
    return F.regexp_replace(F.upper(F.coalesce(as_col(col), F.lit(""))), "[^A-Z]", "")


def describe(template: str, *cols: Column | str) -> Column:
    """printf-style message; a NULL argument prints as ``null`` rather than nulling the text."""
    return F.format_string(template, *[as_col(c) for c in cols])


def or_blank(col: Column | str, text: str = "(blank)") -> Column:
    """Display default for a missing value."""
    return F.coalesce(as_col(col), F.lit(text))


def like_literal(pattern: str) -> str:
    """A SQL LIKE pattern with no escape character, made safe for Spark (which escapes with ``\\``)."""
    return pattern.replace("\\", "\\\\")


def like_to_regex(pattern: str) -> str:
    """Translate a LIKE pattern (``_`` one character, ``%`` any run) to an anchored Java regex."""
    parts: list[str] = ["(?s)^"]
    literal: list[str] = []

    def flush() -> None:
        if literal:
            text = "".join(literal).replace("\\E", "\\E\\\\E\\Q")
            parts.append("\\Q" + text + "\\E")
            literal.clear()

    for ch in pattern:
        if ch == "_":
            flush()
            parts.append(".")
        elif ch == "%":
            flush()
            parts.append(".*")
        else:
            literal.append(ch)
    flush()
    parts.append("$")
    return "".join(parts)
