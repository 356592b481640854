"""Texts rearranged for filling in the middle, rebuilt and compared with a plain reading of the rules.

The texts are made up for the test.
"""

from __future__ import annotations

import hashlib
import re

import pytest

from legacyshift.llm import infill

TEXTS = ["", None, "one", "Two words", "a<b é\nß 12", "has <S> in it", "x" * 5000, "ab1" * 3000, "ünï cödé 漢字 🙂!", " ", "<P", "S>M>"]


def by_rule(doc_id: int | None, text: str) -> tuple[int, str, int | None, int | None, str]:
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digits = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digits[i: i + 8], 16) for i in (0, 8, 16, 24))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_text_follows_the_rule_and_comes_back(spark):
    rows = [(i, t, "kept") for i, t in enumerate(TEXTS * 12)] + [(None, "no id here", "kept"), (3, "again", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, infill string").repartition(3)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for doc_id, text, _ in rows:
        *cut, output = by_rule(doc_id, text or "")
        want.append((doc_id, *cut, sha(output), sha(text or "")))
    found = [tuple(r) for r in infill.infill_report(docs).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert {r[2] for r in found} == {"plain", "psm", "spm"}
    assert infill.infill_report(docs.limit(0)).collect() == []


@pytest.mark.parametrize("piece", [1, 2, 7, 50])
def test_pieces_give_the_same_units(piece):
    for text in TEXTS:
        assert infill.unit_ends(text or "", piece).tolist() == infill.unit_ends(text or "").tolist()
