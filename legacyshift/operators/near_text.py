"""Join short texts that differ by one character."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _forms(df: DataFrame, key: str, place: str) -> DataFrame:
    """Every row once for each form of its text: without its n-th character, and for ``place`` 0 the text itself."""
    text = F.col(key)
    without = F.transform(F.sequence(F.lit(0), F.length(text)), lambda i: F.struct(
        i.alias(place),
        F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))).alias("form")))
    return df.filter(text.isNotNull()).select("*", F.inline(without))


def one_step_pairs(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Rows of ``left`` and ``right`` whose texts are one character replaced, added or left out apart.

    Two texts of one length are a step apart if they agree without the character at one place; otherwise the
    shorter one is the longer one without a character. Both share a form, so one equal join finds them and no
    text meets all others. A form is shared by few texts: they differ in one or two characters only. Every row is
    shuffled once for each of its forms, so narrow rows are best. Keys must be unique on each side and column
    names distinct; each pair is returned once. NULL is near nothing.
    """
    mine, theirs = _forms(left, left_key, "_left_place"), _forms(right, right_key, "_right_place")
    one_step = ((F.col("_left_place") == F.col("_right_place")) | (F.col("_left_place") == 0)
                | (F.col("_right_place") == 0))
    return (mine.join(theirs, "form").filter(one_step & (F.col(left_key) != F.col(right_key)))
            .drop("form", "_left_place", "_right_place").dropDuplicates([left_key, right_key]))
