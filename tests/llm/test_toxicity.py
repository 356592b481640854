"""Toxic passages against all possible cuts, and scores on held-out texts. Texts and insults are made up."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from legacyshift.llm import toxicity

INSULTS = ["blorf", "snargle", "grizzwump"]


def best_by_trying(scores: list[int], start: int = 0) -> list[tuple[int, int, int]]:
    """The best stretch of all, the shortest if several, then the best ones on both sides of it."""
    sums = [(sum(scores[i:j]), i - j, -i, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
    total, _, _, i, j = max(sums, default=(0, 0, 0, 0, 0))
    if total <= 0:
        return []
    return [*best_by_trying(scores[:i], start), (start + i, start + j - 1, total), *best_by_trying(scores[j:], start + j)]


def test_stretches_equal_trying_all():
    rng = random.Random(1)
    for _ in range(400):
        # values without equal sums, so that the best stretch is unique
        scores = [rng.choice([-1, 1]) * rng.random() for _ in range(rng.randrange(25))]
        after = np.cumsum(scores)
        up = [i for i, s in enumerate(scores) if s > 0]
        found = toxicity.best_stretches([after[i] - scores[i] for i in up], [after[i] for i in up])
        want = best_by_trying(scores)
        assert [(up[a], up[b]) for a, b, _ in found] == [(a, b) for a, b, _ in want]
        assert [s for *_, s in found] == pytest.approx([s for *_, s in want])


def test_pieces_give_the_same_words(monkeypatch):
    texts = pa.array(["", None, "Über ein-zwei drei 漢字漢字漢字 x", "a" * 90, "q w e r t y " * 20, "ß"])
    want = list(toxicity.words_of(texts))
    monkeypatch.setattr(toxicity.text_pieces, "__defaults__", (16,))
    monkeypatch.setattr(toxicity.tb.slices, "__defaults__", (16,))
    found = list(toxicity.words_of(texts))
    assert len(found) > len(want)
    for field in toxicity.Words._fields:
        assert np.concatenate([getattr(w, field) for w in found]).tolist() == np.concatenate(
            [getattr(w, field) for w in want]).tolist()


@pytest.fixture(scope="module")
def corpus(spark):
    rng, rows = random.Random(2), []
    for i in range(600):
        words = [f"word{rng.randrange(300)}" for _ in range(rng.randrange(20, 200))]
        if i % 5 == 0:
            at = rng.randrange(len(words))
            words[at:at] = [rng.choice(INSULTS) + rng.choice(["", "s", "ing"]) for _ in range(3)]
        rows.append((i, " ".join(words), int(i % 5 == 0), 0.1))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, score double").repartition(3).cache()


def test_held_out_texts_and_passages(spark, corpus):
    labels = corpus.select("doc_id", "toxic").unionAll(spark.createDataFrame([(None, 1), (7, None)], "doc_id long, toxic int"))
    docs = corpus.drop("toxic")
    report = toxicity.toxicity_report(docs, labels, corpus.doc_id % 3 == 1).collect()
    assert len(report) == 600 and all(0 <= r.score <= 1 for r in report)
    assert [r.doc_id for r in report if r.held_out and r.predicted != (r.doc_id % 5 == 0)] == []
    detector = toxicity.train(docs, labels)
    odd = spark.createDataFrame([(1, "Fine words. You SNARGLE grizzwumping blorf! And more."), (2, None), (3, ""), (3, "ok")],
                                "doc_id long, text string")
    passages = toxicity.toxic_passages(odd, detector).collect()
    assert [(p.doc_id, p.start, p.end, p.passage) for p in passages] == [(1, 16, 42, "SNARGLE grizzwumping blorf")]
    assert [r.score > 0.7 for r in toxicity.score_toxicity(odd, detector).orderBy("doc_id", "text").collect()] == [
        True, False, False, False]


def test_without_labels_or_rows(spark, corpus):
    docs = corpus.drop("toxic")
    clean = corpus.where("toxic = 0").select("doc_id", "toxic")
    assert {r.score for r in toxicity.toxicity_report(docs, clean, corpus.doc_id < 0).collect()} == {0.5}
    assert toxicity.toxicity_report(docs.limit(0), clean.limit(0), corpus.doc_id < 0).collect() == []
