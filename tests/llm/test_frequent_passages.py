"""Near copies among many documents that share one passage."""

from __future__ import annotations

import numpy as np

from legacyshift.llm import near_copies

NONE = np.zeros(0, np.uint64), np.zeros(0, np.int64)


def test_a_shared_passage_joins_no_documents(spark):
    passage = "one passage that all of these documents share with each other "
    rows = [(i, passage + " ".join(f"w{i}x{k}" for k in range(150))) for i in range(2000)]
    rows.append((2000, rows[3][1] + " more"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    links = [tuple(r) for r in near_copies._cluster_links(near_copies._lists(docs, *NONE)).collect()]
    assert (3, 2000) in links
    # digests let a few unlike pairs through; the passage would join all 2,001
    assert len(links) < 200


def test_any_two_entries_of_a_long_list_meet(monkeypatch):
    monkeypatch.setattr(near_copies, "LIST_ROWS", 10)
    prints = np.random.default_rng(1).integers(-2 ** 60, 2 ** 60, 35)
    values = np.append(np.full(35, 7), 8).astype(np.uint64)
    value, owner, part = near_copies.in_parts(values, np.append(np.arange(35), 0), prints, np.array([7], np.uint64), np.array([35]))
    assert (value == 8).sum() == 1
    groups = [set(owner[(value == 7) & (part == p)]) for p in np.unique(part[value == 7])]
    assert all(any({i, j} <= g for g in groups) for i in range(35) for j in range(i))
    assert max(map(len, groups)) < 35
