"""All stages of the corpus pipeline on documents with repeated and missing ids; all texts are made up."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from jobmart.session import new_work_dir
from tests.llm.conftest import prose


def run(spark, docs, benchmark):
    folder = new_work_dir(spark, "corpus-test")
    docs.write.parquet(f"{folder}/documents.parquet")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, folder)


def test_each_text_is_judged_on_its_own(spark):
    text = [prose(seed, 120) for seed in range(8)]
    item = prose(99, 40)
    rows = [
        (1, text[0]), (1, text[1]), (1, text[1]),            # two texts under one id, one of them twice
        (2, text[1]), (None, text[1]),                       # copies under another id, and without one
        (None, text[2]), (None, text[3]), (3, text[4] + f" {item} " + text[5]),
        (None, text[6] + f" {item} " + text[7]), (4, "too short"), (5, None), (6, ""),
    ]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    for table in (docs, docs.drop("n_chars", "lang")):
        packed = run(spark, table, benchmark).collect()
        assert Counter(r["doc_id"] for r in packed) == {1: 2, None: 2}
    assert run(spark, docs.limit(0), benchmark).count() == 0
