"""Each stage of the corpus pipeline on a few documents, and all of them on none."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, lang_pred string, kept boolean, n_hit long"
STAGES = dict(corpus_pipeline.STAGES)


def documents(spark, texts):
    """Documents whose further columns have names that the operators use too."""
    return spark.createDataFrame([(i, t, "en", "xx", False, 3) for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def folder(spark, scratch):
    words = " ".join(f"item{i}" for i in range(12))
    spark.createDataFrame([("a", words), ("b", None)], "item_id string, text string").write.parquet(f"{scratch}/pipeline/benchmark.parquet")
    return f"{scratch}/pipeline"


def kept(spark, folder, stage, texts):
    docs = documents(spark, texts)
    found = STAGES[stage](spark, docs, folder)
    assert found.columns == docs.columns
    rows = found.collect()
    assert all((r.text, r.lang_pred, r.kept, r.n_hit) == (texts[r.doc_id], "xx", False, 3) for r in rows)
    return sorted(r.doc_id for r in rows)


def test_filtering_stages(spark, folder):
    rnd = random.Random(8)
    long = [f"word{rnd.randrange(10**6)}" for _ in range(200)]
    near = " ".join(long[:100] + ["changed"] + long[101:])
    assert kept(spark, folder, "language", ["The cat sat.", None, "", "12 34", "A dog ran."]) == [0, 4]
    assert kept(spark, folder, "exact duplicates", ["a b", "ab", None, "", "c", "c"]) == [0, 2, 4]
    assert kept(spark, folder, "near duplicates", [" ".join(long), near, None, "", "short text", "short text"]) == [0, 2, 3, 4]
    passage = " ".join(f"Item{i}" for i in range(1, 12))
    assert kept(spark, folder, "decontamination", [f"so {passage} it is", None, "", " ".join(passage.split()[:9])]) == [1, 2, 3]


def test_packing_stage(spark, folder):
    rows = STAGES["packing"](spark, documents(spark, ["some text", None, "word " * 5000]), folder).collect()
    assert {r.doc_id: r.length for r in rows if r.doc_id < 2} == {0: 3, 1: 1}
    assert sum(r.length for r in rows if r.doc_id == 2) == 5001 and max(r.length for r in rows) == 2048


def test_no_documents(spark, folder):
    for stage in STAGES.values():
        assert stage(spark, documents(spark, ["x"]).limit(0), folder).collect() == []
