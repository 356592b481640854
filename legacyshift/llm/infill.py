"""Rewrite texts so that a left-to-right model learns to fill in a missing middle.

A text is a row of units: runs of ASCII letters, and single characters of any other kind. It is cut behind
two of its units into prefix, middle and suffix, which are put in one of two orders with a marker before
each:

* ``psm``: prefix, suffix, middle
* ``spm``: suffix, prefix, middle

One match of the repeated unit keeps the end of every repetition, so the number of units and both places to
cut are read from a single list. A text of over ``PIECE`` characters is matched in pieces that end behind
a character that is no letter, which gives the same units in little memory.

The cuts, the order and the share of texts left ``plain`` come from a hash of the document's id, so reruns
agree and rows that share an id are treated alike; a null id counts as an empty one. Null text counts as
empty. Empty texts and texts that hold a marker stay plain, so ``restore`` gives back every text exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PIECE = 1 << 20
_UNITS = regex.compile(r"([A-Za-z]+|[^A-Za-z])*+")
_NO_LETTER = regex.compile(r"[^A-Za-z]")


class Infill(NamedTuple):
    """A text ready for training; the lengths are those of prefix and middle in characters."""

    output: str
    form: str
    n_units: int
    prefix_chars: int | None
    middle_chars: int | None


def unit_ends(text: str, piece: int = PIECE) -> np.ndarray:
    """Where each unit of ``text`` ends."""
    ends, start = [np.zeros(0, np.int64)], 0
    while start < len(text):
        last = _NO_LETTER.search(text, start + piece - 1) if start + piece < len(text) else None
        stop = last.end() if last else len(text)
        ends.append(np.array(_UNITS.fullmatch(text, start, stop).ends(1), np.int64))
        start = stop
    return np.concatenate(ends)


def rearrange(text: str, doc_id: object, seed: int = 1, plain: int = 10, suffix_first: int = 20) -> Infill:
    """``text`` with its middle moved to the end, or as it is for ``plain`` in 100 ids.

    Of the texts rearranged, ``suffix_first`` in 100 begin with the suffix.
    """
    ends = unit_ends(text)
    key = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, share, order = (int(key[i: i + 8], 16) for i in range(0, 32, 8))
    if not text or share % 100 >= 100 - plain or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return Infill(text, "plain", len(ends), None, None)
    low, high = (int(ends[n - 1]) if n else 0 for n in sorted((first % (len(ends) + 1), second % (len(ends) + 1))))
    before, middle, after = text[:low], text[low:high], text[high:]
    if order % 100 < suffix_first:
        return Infill(f"{SUFFIX}{after}{PREFIX}{before}{MIDDLE}{middle}", "spm", len(ends), low, high - low)
    return Infill(f"{PREFIX}{before}{SUFFIX}{after}{MIDDLE}{middle}", "psm", len(ends), low, high - low)


def restore(output: str, form: str) -> str:
    """The text that ``rearrange`` was given."""
    if form == "plain":
        return output
    rest, middle = output.split(MIDDLE)
    if form == "spm":
        after, before = rest.removeprefix(SUFFIX).split(PREFIX)
    else:
        before, after = rest.removeprefix(PREFIX).split(SUFFIX)
    return before + middle + after


def fill_in_middle(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", out: str = "infill",
                   **shares: int) -> DataFrame:
    """``docs`` with column ``out``, a struct of the fields of ``Infill``, replacing one of that name.

    ``shares`` are the keyword arguments of ``rearrange``.
    """
    docs = docs.drop(out)
    at, key, names = docs.columns.index(text), docs.columns.index(doc_id), [*docs.columns, out]
    kind = pa.struct([("output", pa.string()), ("form", pa.string()), ("n_units", pa.int64()),
                      ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _small(batch, at):
                found = [rearrange(t.as_py() or "", k.as_py(), **shares)._asdict()
                         for t, k in zip(part.column(at), part.column(key))]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, kind)], names=names)

    made = T.StructType([T.StructField("output", T.StringType()), T.StructField("form", T.StringType()),
                         T.StructField("n_units", T.LongType()), T.StructField("prefix_chars", T.LongType()),
                         T.StructField("middle_chars", T.LongType())])
    return docs.mapInArrow(apply, T.StructType([*docs.schema.fields, T.StructField(out, made)]))


def _small(batch: pa.RecordBatch, at: int, rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The batch in parts of few rows, as every text is held twice more while its part is built."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def restore_texts(output: Column, form: Column) -> Column:
    """The texts that ``fill_in_middle`` was given."""
    return F.pandas_udf(_restore_all, "string")(output, form)


def _restore_all(output: pd.Series, form: pd.Series) -> pd.Series:
    return pd.Series([restore(*pair) for pair in zip(output, form)], dtype=object)


def infill_report(docs: DataFrame, **shares: int) -> DataFrame:
    """How each document was cut, with digests of the output and of the text rebuilt from it."""
    made = fill_in_middle(docs.select("doc_id", "text"), **shares)
    digest = [F.sha2(F.encode(text, "UTF-8"), 256).alias(name) for text, name in (
        (F.col("infill.output"), "output_sha256"),
        (restore_texts(F.col("infill.output"), F.col("infill.form")), "restored_sha256"))]
    return made.select("doc_id", F.col("infill.n_units").alias("n"), "infill.form", "infill.prefix_chars",
                       "infill.middle_chars", *digest)
