"""Stages of the corpus pipeline on small made-up rows with odd ids and columns."""

import random

import corpus_pipeline
from fleetlog.llm.exact_dedup import drop_duplicates

SCHEMA = "doc_id long, text string, source string, key int, copies int, row string"


def prose(seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefg", k=5)) for _ in range(60))


def test_repeated_rows_and_null_ids(spark):
    rows = [(1, "A b", "s", 1, 1, "x"), (1, "a B", "s", 1, 1, "x"), (None, "c", None, None, None, None),
            (None, "C", None, None, None, None), (2, None, "s", 1, 1, "x"), (3, "", "s", 1, 1, "x")]
    found = drop_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert sorted((r.doc_id or 0, (r.text or "").lower()) for r in found.collect()) == [(0, "c"), (1, "a b"), (3, "")]


def test_stages_keep_columns_and_rows_without_id(spark, scratch):
    rows = [(i, prose(i) if i % 2 else "# 12 $ 34 % " * 30 + prose(i)[:20], "st"[i % 3 > 0], 1, 1, "x") for i in range(200)]
    rows += [(None, prose(999), None, None, None, None), (7, prose(7), "t", 1, 1, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = corpus_pipeline.staged(stage(spark, before, scratch), name)
        assert docs.columns == before.columns
        assert {r.doc_id for r in docs.select("doc_id").collect()} <= {r.doc_id for r in before.select("doc_id").collect()}
        if name == "near_dedup":
            assert sorted(r.doc_id or 0 for r in docs.collect()) == [0, *range(1, 200, 2)]
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, scratch).collect()
    assert len(encoded) == docs.count() > 0 and all(r.input_ids for r in encoded)
    assert sorted(r.decoded for r in encoded) == sorted(r.text for r in docs.collect())
