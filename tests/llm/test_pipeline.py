"""Each stage of the corpus pipeline on made-up documents with odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids int, id string"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    random.seed(12)
    folder = str(tmp_path_factory.mktemp("tables"))
    prose = lambda n: " ".join(random.choice("stone river wind cloud of the and".split()) + str(random.randrange(50)) for _ in range(n))
    line = lambda: prose(9) + "."
    texts = {k: "\n".join(line() for _ in range(6)) for k in range(300)}
    for k in range(0, 300, 5):
        texts[k] = " ".join(f"{w}###" for w in prose(50).split())
    texts[7] = texts[6]
    question = " ".join(f"question{k}" for k in range(15))
    texts[8] += "\n" + question
    rows = [(k, t, "en", "s", len(t), 1, "clash") for k, t in texts.items()]
    rows += [(None, line() + "\n" + line(), None, None, None, 1, "clash"), (400, None, "en", "s", None, 1, None), (401, "", "en", "s", 0, 1, "x")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k % 5 > 0), 0) for k in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q", question)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    expected = set(range(300)) - set(range(0, 300, 5)) | {None}
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = corpus_pipeline.stored(stage(spark, docs, tables), "stage")
        if name == "near-duplicate removal":
            expected -= {7}
        assert {r["doc_id"] for r in docs.select("doc_id").collect()} == expected, name
        assert docs.count() == len(expected)
        if name == "benchmark decontamination":
            assert docs.where("text like '%question3%'").count() == 0 < before.where("text like '%question3%'").count()
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == before.columns
    assert docs.where("n_tokens > 0 and octet_length(ids) = 4 * n_tokens").count() == len(expected)


def test_stages_of_an_empty_table(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, tables), "stage")
        assert docs.count() == 0
