"""Columns of documents with names that the operators use, and benchmark items without an id. Texts are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from legacyshift.llm import decontaminate, quality

LEAK = "one two three four five six seven eight nine ten eleven"


def test_other_columns_stay_as_they_are(spark):
    docs = spark.createDataFrame([(1, LEAK, 7, 8, 9), (2, "nothing of that kind", 7, 8, 9)],
                                 "doc_id long, text string, _id int, hits int, hits_words int")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    assert quality.quality_report(docs, labels, F.lit(False)).count() == 2
    items = spark.createDataFrame([(None, LEAK)], "item_id string, text string")
    assert [tuple(r) for r in decontaminate.drop_contaminated(docs, items).collect()] == [(2, "nothing of that kind", 7, 8, 9)]
    found = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated)
             for r in decontaminate.contamination_report(docs, items).collect()}
    assert found == {1: (11, 11, 1, True), 2: (4, 0, 0, False)}
