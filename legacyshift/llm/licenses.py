"""Find license notices in documents by how much a known notice helps to compress them.

Wherever a text speaks of a license, of rights or of permission, each known notice with the same expression
is laid over it at that place, so a notice is seen anywhere in a line or over several lines. The words there are
compressed with Zstandard on their own and with the known notice as raw dictionary, and the notices are tried in
the order of the bytes they save. The first one is found whose wording the text repeats, word for word but for a
few differences; the differing words are reported. Names and versions of licenses may not differ. The share that
the dictionary saves of the notice alone is reported and must not be small.

Text may be null, empty or of any length; such rows without a notice give no row. Documents are read in
full and stay where they are.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Names and versions of the GNU licenses.
GNU = (("GPL", "General", "2"), ("GPL", "General", "3"), ("LGPL", "Library General", "2"), ("LGPL", "Lesser General", "2.1"),
       ("LGPL", "Lesser General", "3"), ("AGPL", "Affero General", "3"))
#: Their usual wordings, by what follows the SPDX name.
GNU_WORDINGS = (
    ("", "This work is licensed under the GNU {} Public License, version {}."),
    ("-or-later", "This work is licensed under the GNU {} Public License, version {} or later."),
    ("", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License"
         " as published by the Free Software Foundation, version {} of the License."),
    ("-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public"
                  " License as published by the Free Software Foundation, either version {} of the License, or (at your option)"
                  " any later version."),
)
#: Opening or short wordings of common licenses, by SPDX name.
TEMPLATES = (
    *((f"{name}-{version if '.' in version else version + '.0'}{later}", wording.format(kind, version))
      for later, wording in GNU_WORDINGS for name, kind, version in GNU),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
                   " compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
            ' documentation files (the "Software"), to deal in the Software without restriction'),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
            " the following conditions are met:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights."),
    ("all-rights-reserved", "All rights reserved."),
)
CUE = re.compile(r"licen[sc]|rights|permission|redistribut|creative commons|free software|public domain", re.I)
WORD = re.compile(r"\w+(?:[.'-]\w+)*")
#: Words that tell licenses apart: names and versions. They may not differ.
TELLING = re.compile(
    r"(?<!\S)(?:\S*\d\S*|apache|mit|mozilla|gnu|lesser|library(?= general)|affero|later|by(?:-\w+)*(?= \d)"
    r"|\S*(?:attribution|sharealike|share-alike|noncommercial|non-commercial|noderiv|no-deriv)\S*)(?!\S)")
#: What follows a notice that holds for later versions too.
OR_LATER = re.compile(r"[\W_]*(?:\+|(?:or|and)\b(?:[\W_]+\w+){0,5}?[\W_]+(?:later|newer|higher|above)\b)", re.I)
#: Least share of the compressed size that a template saves, and the largest share of differing words.
LEAST_GAIN, MOST_DIFFERENT = 0.2, 0.15

FOUND = T.StructType([
    T.StructField("license", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
    T.StructField("gain", T.DoubleType()), T.StructField("missing", T.ArrayType(T.StringType())),
    T.StructField("added", T.ArrayType(T.StringType()))])


class Notice(NamedTuple):
    license: str
    start: int
    end: int
    gain: float
    missing: list[str]
    added: list[str]


class Scanner:
    """Compressors primed with each template."""

    def __init__(self, templates: tuple[tuple[str, str], ...] = TEMPLATES):
        self.names = [name for name, _ in templates]
        self.words = [WORD.findall(text.lower()) for _, text in templates]
        self.telling = [TELLING.findall(" ".join(words)) for words in self.words]
        self.one_version = ["gnu" in words and "later" not in words for words in self.words]
        self.cues = [_cue_words(text) for _, text in templates]
        self.plain = zstandard.ZstdCompressor(level=3, write_content_size=False)
        self.primed = [zstandard.ZstdCompressor(
            level=3, write_content_size=False, dict_data=zstandard.ZstdCompressionDict(
                " ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for words in self.words]

    def saved(self, found: list[str], k: int) -> int:
        """Bytes that a template saves when some words are compressed."""
        words = " ".join(found).encode()
        return len(self.plain.compress(words)) - len(self.primed[k].compress(words))

    def confirm(self, found: list[str], k: int) -> tuple[int, int, float, list[str], list[str]] | None:
        """Where some words repeat a template but for a few words: first, end, gain, missing and added words."""
        wanted = self.words[k]
        most = int(MOST_DIFFERENT * len(wanted))
        if len(set(wanted).difference(found)) > most:
            return None
        core = SequenceMatcher(None, found, wanted, False).find_longest_match()
        low = max(0, core.a - core.b - most)
        near = found[low: core.a - core.b + len(wanted) + most]
        same = [x for x in SequenceMatcher(None, near, wanted, False).get_matching_blocks() if x.size]
        first, last = same[0].a, same[-1].a + same[-1].size
        kept = {x.b + i for x in same for i in range(x.size)}
        mine = {x.a + i for x in same for i in range(x.size)}
        missing = [w for i, w in enumerate(wanted) if i not in kept]
        added = [near[i] for i in range(first, last) if i not in mine]
        if len(missing) + len(added) > most:
            return None
        if TELLING.findall(" ".join(near[first:last])) != self.telling[k]:
            return None
        notice = " ".join(near[first:last]).encode()
        gain = 1 - len(self.primed[k].compress(notice)) / len(self.plain.compress(notice))
        return (low + first, low + last, gain, missing, added) if gain >= LEAST_GAIN else None

    def scan(self, text: str) -> list[Notice]:
        """All notices in a text, in order and without overlap."""
        out: list[Notice] = []
        if not CUE.search(text):
            return out
        starts, ends = array("q"), array("q")
        for word in WORD.finditer(text):
            starts.append(word.start())
            ends.append(word.end())
        after = 0
        for cue in CUE.finditer(text):
            if cue.start() < after:
                continue
            at, free, near = bisect_right(starts, cue.start()) - 1, bisect_left(starts, after), []
            for k, cues in enumerate(self.cues):
                if (places := cues.get(_kind(cue))) is None:
                    continue
                size = len(self.words[k])
                most = int(MOST_DIFFERENT * size)
                low = max(free, at - places[-1] - most)
                high = min(len(starts), at - places[0] + size + most)
                words = [text[starts[i]: ends[i]].lower() for i in range(low, high)]
                near.append((self.saved(words, k), k, low, words))
            for _, k, low, words in sorted(near, key=lambda x: -x[0]):
                found = self.confirm(words, k)
                if found and low + found[0] <= at < low + found[1] and not (
                        self.one_version[k] and OR_LATER.match(text, ends[low + found[1] - 1])):
                    out.append(Notice(self.names[k], starts[low + found[0]], ends[low + found[1] - 1], *found[2:]))
                    after = out[-1].end
                    break
        return out


def _kind(cue: re.Match[str]) -> str:
    return cue[0].lower().replace("licenc", "licens")


def _cue_words(text: str) -> dict[str, list[int]]:
    """For each cue in a template, the numbers of the words where it stands."""
    starts, out = [word.start() for word in WORD.finditer(text)], {}
    for cue in CUE.finditer(text):
        out.setdefault(_kind(cue), []).append(bisect_right(starts, cue.start()) - 1)
    return out


def find_licenses(docs: DataFrame, text: str = "text", templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """A row for each license notice: the other columns of its document, and the columns of ``FOUND``.

    ``start`` and ``end`` are characters of the text. Columns of the documents with a name of ``FOUND``
    are left out.
    """
    at = docs.columns.index(text)
    new = set(FOUND.fieldNames())
    kept = [i for i, c in enumerate(docs.columns) if c != text and c not in new]
    names = [*(docs.columns[i] for i in kept), *FOUND.fieldNames()]
    words = pa.list_(pa.string())
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.float64(), words, words]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(templates)
        for batch in batches:
            rows, notices = [], []
            for i, value in enumerate(batch.column(at)):
                found = scanner.scan(value.as_py() or "")
                rows += [i] * len(found)
                notices += found
            own = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*(own.column(i) for i in kept),
                 *(pa.array([n[k] for n in notices], kind) for k, kind in enumerate(kinds))], names=names)

    return docs.mapInArrow(find, T.StructType([*(docs.schema.fields[i] for i in kept), *FOUND.fields]))


def license_report(docs: DataFrame) -> DataFrame:
    """Every license notice of every document."""
    return find_licenses(docs.select("doc_id", "text"))
