"""Corpus operators against brute force, exact wording or held-out rows, odd rows included.

All texts, pages, vectors and labels here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from legacyshift.llm import (decontaminate, language_id, language_model, licenses, near_copies, page_text, quality,
                             repeated_text, source_mix, vector_search)
from legacyshift.llm.frames import fold

DOCS = "doc_id long, text string, lang string, source string, size long, hits string"


def words(n: int, seed: int, stock: int = 400) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(stock)}é" if rng.random() < 0.1 else f"W{rng.randrange(stock)}" for _ in range(n)]


def odd_texts() -> list[str | None]:
    """Unrelated texts, copies, near copies, a shared passage, one long text, and rows with little or no text."""
    base, passage = words(120, 1), " ".join(words(60, 2))
    texts = [" ".join(words(80, seed)) for seed in range(10, 30)]
    for i in range(12):
        near = list(base)
        near[i * 7] = "changed"
        texts.append(" ".join(near))
    texts += [" ".join(base)] * 3 + [f"{' '.join(words(50, s))} {passage} end{s}" for s in range(40, 46)]
    return [*texts, None, "", "  \n ", "one", "one two", "ONE two", "a" * 300, "a" * 260, " ".join(words(20_000, 5)), "ß é, 7!"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "xx" if i % 2 else None, None if i % 5 == 0 else f"s{i % 3}", 1, "x") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_near_copies_equal_all_pairs(docs):
    sets = {}
    for row in docs.collect():
        own = (row.text or "").encode().lower().split()
        sets[row.doc_id] = {tuple(own[i: i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies.group_near_copies(docs).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_copies.drop_near_copies(docs).count() == len(set(group.values()))


def test_repeated_text_equals_every_string_compared(docs):
    seen, want = set(), {}
    for row in sorted(docs.collect()):
        data = (row.text or "").encode()
        gone = np.zeros(len(data), bool)
        own = [data[i: i + 50] for i in range(len(data) - 49)]
        for i, string in enumerate(own):
            if string in seen:
                gone[i: i + 50] = True
        seen.update(own)
        left = np.frombuffer(data, np.uint8)[~gone].tobytes()
        spans = int(np.sum(np.diff(np.append(0, gone.astype(int))) == 1))
        want[row.doc_id] = (len(data), int(gone.sum()), spans, hashlib.sha256(left).hexdigest())
    assert {r[0]: tuple(r[1:]) for r in repeated_text.repeats_report(docs).collect()} == want
    kept = {r.doc_id: r.text for r in repeated_text.without_repeats(docs).collect()}
    assert set(kept) == {i for i, w in want.items() if w[1] == 0 or w[1] < w[0]}
    assert all("�" not in (t or "") for t in kept.values())


def test_suffix_classes_tell_colliding_contexts_apart():
    data = np.frombuffer(b"abcabdabcabcx", np.uint8)
    start = np.array([0, 3, 6, 9])
    classes = repeated_text.Suffixes(data).classes(start, np.full(4, 3), np.zeros(4, int))
    assert classes[0] == classes[2] == classes[3] != classes[1]


@pytest.mark.parametrize("slice_words", [2_000_000, 5])
def test_contamination_counts_hit_words(spark, docs, slice_words):
    passage = " ".join(words(60, 2)[5:25])
    items = [("10", passage.upper().replace("É", "é")), ("9", "one"), ("8", None), ("7", "..."), ("6", "never seen in there")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = {r.doc_id: r for r in decontaminate.contamination_report(docs, benchmark).collect()}
    for i, text in enumerate(odd_texts()):
        hit = 20 if text and "end4" in text else 1 if text in ("one", "one two", "ONE two") else 0
        assert (found[i].n_hit, found[i].contaminated) == (hit, hit > 0)
        item = {20: "10", 1: "9", 0: ""}[hit]
        assert found[i].items_sha256 == hashlib.sha256(item.encode()).hexdigest()
    parts = decontaminate.find_contamination(docs, benchmark, slice_words=slice_words)
    assert parts.where("size(hits) > 0").count() == 9
    assert decontaminate.drop_contaminated(docs, benchmark).columns == docs.columns


def test_mix_meets_targets(docs):
    rows = source_mix.mix_report(docs.where("length(text) < 5000 OR text IS NULL")).collect()
    again = source_mix.mix_report(docs.where("length(text) < 5000 OR text IS NULL")).collect()
    assert sorted(rows) == sorted(again)
    total = sum(r["size"] for r in rows)
    targets = {r.source_size: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    assert all(r.taken <= 2 * r["size"] and r.target <= 2 * r.source_size + 1e-9 for r in rows)
    taken = {s: sum(r.taken for r in rows if r.source_size == s) for s in {r.source_size for r in rows}}
    for r in rows:
        assert abs(taken[r.source_size] - r.target) <= 250
    assert "copy" in source_mix.mixed_documents(docs).columns


def test_language_is_learned(spark):
    stock = {"aa": ["der", "und", "nicht", "ist", "das"], "bb": ["the", "and", "not", "is", "that"]}
    rows = [(i, " ".join(random.Random(i).choices(stock[lang], k=12)), lang) for i in range(60) for lang in [("aa", "bb")[i % 2]]]
    rows += [(100, None, "aa"), (101, "123 !?", "bb"), (102, "", None), (103, "Das ist", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.language_report(table, language_id.read_pieces(), fold("doc_id", 4) == 2).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[:60])
    assert [found[i].lang_pred for i in (100, 101, 102, 103)] == ["und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_word_chance_sums_all_segmentations():
    pieces = [bytes([i]) for i in range(256)] + [b"ab", b"bc", b"abc"]
    chance = np.full((len(pieces), 1), 1e-9)
    for piece, p in ((b"a", 0.1), (b"b", 0.2), (b"c", 0.3), (b"ab", 0.1), (b"bc", 0.2), (b"abc", 0.1)):
        chance[pieces.index(piece)] = p
    score = language_id.word_scores(*language_id.Pieces(pieces).find([b"abc"]), np.log(chance))
    assert math.exp(score[0, 0]) == pytest.approx(0.1 * 0.2 * 0.3 + 0.1 * 0.3 + 0.1 * 0.2 + 0.1)


def test_long_words_teach_as_much_as_short_ones():
    pieces = language_id.Pieces([bytes([i]) for i in range(256)] + [b"ab", b"abc"])
    once = language_id.learn_pieces(pieces, [b"abcab" * 1_000], np.array([1.0]))
    often = language_id.learn_pieces(pieces, [b"abcab" * 10], np.array([100.0]))
    assert np.isfinite(once).all()
    assert np.exp(once) == pytest.approx(np.exp(often), abs=1e-3)


def test_quality_is_learned_and_held_out(spark):
    rows = [(i, " ".join(words(40, i)) if i % 3 else "!? " * (20 + i)) for i in range(150)] + [(200, None), (201, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)] + [(None, 1), (200, None)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality.quality_report(table, labels, fold("doc_id", 5) == 0).collect()}
    held = [i for i in range(150) if found[i].held_out]
    assert held and np.mean([found[i].predicted == int(i % 3 > 0) for i in held]) > 0.9
    assert found[200].score == found[201].score
    assert quality.quality_report(table, labels.limit(0), F.lit(False)).where("score = 0.5").count() == len(rows)


def test_nearest_vectors_equal_brute_force(spark):
    vectors = np.random.default_rng(1).normal(size=(400, 16)).astype(np.float32)
    vectors[5:9] = vectors[4]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [1.0]), (1020, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    for block in (8192, 7):
        found = vector_search.nearest(table, F.col("vec_id") % 20 == 0, 5, query_block=block).orderBy("query_id", "rank").collect()
        assert len(found) == 100
        wide, hits = vectors.astype(float), 0
        for q in range(0, 400, 20):
            order = [i for i in np.lexsort((np.arange(400), -(wide * wide[q]).sum(1))) if i != q][:5]
            hits += len({r.vec_id for r in found if r.query_id == q} & set(order))
        assert hits >= 95


def test_page_text():
    page = """<body class="has-sidebar"><nav><a href=/>Home</a></nav><article><h1>A  title</h1><p>Fish &amp; chips are what this
        paragraph is about.<p>Short.<div class="ad">Buy now</div><script>"</p>"</script><p>The end of it.</article>
        <div id=comments><p>Nice article, thank you very much for all of it.</p></div><footer>&copy; 1</footer>"""
    assert page_text.main_text(page) == "A title\nFish & chips are what this paragraph is about.\nShort.\nThe end of it."
    assert page_text.main_text(None) == page_text.main_text("") == ""


@pytest.mark.parametrize("wrapper", ['div class="site no-sidebar"', 'div class="content with-sidebar"', "form id=aspnetForm",
                                     'div class="page-wrapper has-header"'])
@pytest.mark.parametrize("inner", ["article", "main", "div"])
def test_page_text_within_named_wrappers(wrapper, inner):
    first, last = "The first paragraph tells what happened in the town. " * 5, "The last one tells what came of it in the end. " * 5
    aside = "<p>Read our other stories about towns and what happened there.</p>" * 2
    page = f"""<body><nav><a href=/>Home</a></nav><{wrapper}><div class="row has-menu"><{inner}><p>{first}<div class="ad">Buy now</div>
        <p>{last}</{inner}><div class="sidebar">{aside}</div></div><div id="comments">{aside}</div></{wrapper.split()[0]}></body>"""
    assert page_text.main_text(page) == f"{first.strip()}\n{last.strip()}"


def test_min_cut_equals_all_labellings():
    rng = random.Random(3)
    for _ in range(30):
        odds = [rng.uniform(-2, 2) for _ in range(7)]
        edges = [(a, b, rng.random()) for a in range(7) for b in range(a) if rng.random() < 0.5]
        cost = lambda keep: (sum(max(o, 0) if not k else max(-o, 0) for o, k in zip(odds, keep, strict=True))
                             + sum(w for a, b, w in edges if keep[a] != keep[b]))
        best = min(cost([bool(n >> i & 1) for i in range(7)]) for n in range(128))
        assert cost(page_text.label(odds, edges)) == pytest.approx(best)


def test_license_notices(spark):
    text = "Intro.\nReleased under the MIT License.\nMore text\nLicensed under CC BY-NC 4.0. All rights reserved."
    table = spark.createDataFrame([(1, text, "x"), (2, None, "x"), (3, "A driving licence is needed.", "x")],
                                  "doc_id long, text string, license string")
    rows = licenses.find_licenses(table).collect()
    assert [r.license for r in rows] == ["MIT", "CC-BY-NC-4.0", "all-rights-reserved"]
    assert text[rows[0].start: rows[0].end] == "Released under the MIT License"


@pytest.mark.parametrize("notice", ["All rights reserved", "ALL RIGHTS\n * RESERVED", "Released under the MIT License",
                                    next(text for _, text in licenses.TEMPLATES if "obtain a copy of the License" in text)])
def test_license_notice_anywhere_in_a_line(notice):
    for before in ("", "Copyright 2020 Example Corporation and its contributors. ", "Words of a long line, " * 40, "Licensed. " * 9):
        for after in ("", ". And more words follow it" * 20):
            found = licenses.Scanner().scan(before + notice + after)
            assert [(n.start, n.end) for n in found] == [(len(before), len(before + notice))]


def test_license_notice_that_saves_most_bytes_wins():
    exact = "permission is given to everyone to copy print and redistribute these works in every country without any payment"
    near = "this " + exact.replace("redistribute", "retransmitted")
    for templates in ((("near", near), ("exact", exact)), (("exact", exact), ("near", near))):
        assert [n.license for n in licenses.Scanner(templates).scan("This " + exact)] == ["exact"]


def test_licenses_are_told_apart():
    long = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as"
            " published by the Free Software Foundation; {} of the License{}.")
    option = ", or (at your option) any later version"
    short = "This work is licensed under the GNU {} Public License, version {}"
    cases = [
        (long.format("program", "General", "either version 2", option), ["GPL-2.0-or-later"]),
        (long.format("program", "General", "either version 3", option), ["GPL-3.0-or-later"]),
        (long.format("program", "General", "version 2", ""), ["GPL-2.0"]),
        (long.format("library", "Library General", "either version 2", option), ["LGPL-2.0-or-later"]),
        (long.format("library", "Lesser General", "either version 2.1", option), ["LGPL-2.1-or-later"]),
        (long.format("library", "General", "either version 3", option), ["GPL-3.0-or-later"]),
        (long.format("program", "Affero General", "either version 3", option), ["AGPL-3.0-or-later"]),
        (long.format("program", "General", "either version 4", option), []),
        (short.format("General", "3."), ["GPL-3.0"]), (short.format("Lesser General", "3 or later."), ["LGPL-3.0-or-later"]),
        (short.format("General", "1."), []),
        ("This work is licensed under a Creative Commons Attribution NonCommercial 4.0 International License.", []),
    ]
    for text, names in cases:
        assert [n.license for n in licenses.Scanner().scan(text)] == names, text


def test_model_scores(docs):
    rows = language_model.score_texts(docs, fold("doc_id", 5) != 1).collect()
    own = {i: [*(t or "").encode().lower().split(), None] for i, t in enumerate(odd_texts())}
    assert {r.doc_id: r.n_tokens for r in rows} == {i: len(t) for i, t in own.items()}
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
    assert all(r.score < 0 and r.n_known <= r.n_tokens for r in rows)


def test_model_learns_rare_words(spark):
    rng, rows = random.Random(4), []
    for i in range(1_200):
        text = [f"{'ab'[i % 2]}{rng.randrange(20)}" for _ in range(30)]
        text[15] = f"{'xy'[i % 2]}{i % 400}rare"  # three times in all
        rows.append((i, " ".join(text)))
    for i in range(100):
        text = [f"a{rng.randrange(20)}" for _ in range(30)]
        for j, kind in enumerate("xy"):
            text[15] = f"{kind}{2 * i + j}rare"
            rows.append((10_000 * (j + 1) + i, " ".join(text)))
    found = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 10_000)
    score = {r.doc_id: r.score for r in found.collect()}
    assert np.mean([score[10_000 + i] - score[20_000 + i] for i in range(100)]) > 0.3


def test_forward_recursion_sums_all_paths():
    model = language_model.Model(np.array([0.5, 0.3, 0.2]))
    token = np.array([0, 2, 1])
    total = 0.0
    for path in np.ndindex(*[language_model.STATES] * 3):
        chance = model.start[0][path[0]]
        for t, state in enumerate(path):
            chance *= model.emit[token[t], state] * (model.move[path[t - 1], state] if t else 1)
        total += chance
    assert 10 ** model.log_likelihood(model.emit, token, np.array([3]))[0] == pytest.approx(total)


def test_empty_tables(spark, empty):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    never = F.lit(False)
    for result in (near_copies.group_near_copies(empty), repeated_text.repeats_report(empty), source_mix.mix_report(empty),
                   decontaminate.contamination_report(empty, benchmark), quality.quality_report(empty, labels, never),
                   language_id.language_report(empty, language_id.read_pieces(), never), licenses.license_report(empty),
                   language_model.score_texts(empty, ~never)):
        assert result.count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.nearest(vectors, F.lit(True)).count() == 0


