"""All stages of the corpus pipeline on a small table with planted copies, leaks and rows without text.

The texts are random words made up for the test.
"""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_remove_what_was_planted(spark, tmp_path):
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=pick.randint(3, 9))) for _ in range(500)]
    texts = {i: " ".join(pick.choices(words, k=120)) for i in range(10, 40)}
    passage, item = " ".join(pick.choices(words, k=20)), " ".join(pick.choices(words, k=14))
    texts |= {
        1: texts[10], 2: texts[11].replace(" ", " changed ", 1),  # copies of 10 and 11, which have later ids
        3: f"{texts[12][:200]} {passage} {' '.join(pick.choices(words, k=90))}",
        4: f"{' '.join(pick.choices(words, k=90))} {passage}",
        5: f"{' '.join(pick.choices(words, k=50))} {item.upper()} {' '.join(pick.choices(words, k=50))}",
        6: None, 7: "", 8: "12 34 -- 56",
    }
    docs = spark.createDataFrame([(i, t, "en" if i % 2 else None, None if i == 20 else "web", len(t or ""))
                                  for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b1", item), ("b2", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r["doc_id"]: r["text"] for r in rows}
    assert set(kept) == set(texts) - {5, 6, 7, 8, 10, 11}
    assert passage in kept[3] and passage not in kept[4]
    assert texts[12][:200] in kept[3] and texts[12][:200] not in kept[12]
    changed = {i for i in kept if kept[i] != texts[i]}
    assert changed == {4, 12}
    assert max(sum(r["doc_id"] == i for r in rows) for i in kept) <= 2
