"""Common lines on small made-up rows, against a plain count."""

import hashlib
import string
from collections import Counter

from pyspark.sql import functions as F

from fleetlog.llm.line_dedup import LineRuns, drop_common_lines, line_counts

SCHEMA = "doc_id long, text string, lines string"
FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected(rows: list[tuple], common: int) -> list[tuple]:
    texts = [(i, (text or "").split("\n")) for i, text, _ in rows]
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(FOLD)
    counts = Counter(k for _, lines in texts for k in {key(line) for line in lines})
    kept = [(i, lines, [x for x in lines if not key(x) or counts[key(x)] < common]) for i, lines in texts]
    return sorted(((i, len(lines), len(lines) - len(k), "\n".join(k)) for i, lines, k in kept), key=repr)


def test_common_lines_go(spark):
    rows = [(i, f"Home | News\nOwn line {i}\r\n\n  É{i % 3} \nhome | news\n x", None) for i in range(12)]
    rows += [(20, None, "x"), (21, "", "x"), (22, "\n\n", "x"), (None, "\tHOME | NEWS ", "x"), (None, "\tHOME | NEWS ", "x"),
             (23, "own line 3\n" * 30_000 + "end", "x"), (23, "é0", "x"), (24, "É0", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    for common, batches in ((4, 4), (10, 1), (2, 6), (100, 3)):
        found = drop_common_lines(docs, common, batches)
        assert found.columns == ["doc_id", "n_lines", "n_dropped", "kept_text"]
        assert sorted((tuple(r) for r in found.collect()), key=repr) == expected(rows, common)
    assert drop_common_lines(docs.limit(0)).count() == 0
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_runs")]


def test_runs_merge_and_keep_settled_lines_once(spark):
    runs = LineRuns(spark, f"runs_{hashlib.md5(b'test').hexdigest()}", common=3, fanout=2)
    counts = line_counts(spark.createDataFrame([(f"menu\nonly {i}",) for i in range(3)], "text string"))
    try:
        for batch in (0, 1, 1, 2):
            runs.add(batch, counts)
        assert runs.runs() == [(0, 1), (2, 2)]
        # "menu" is settled by the first batch; "only ..." reaches 3 documents with the third.
        stored = runs._merged(runs.runs()).groupBy("documents").agg(F.count("a")).collect()
        assert [tuple(r) for r in stored] == [(3, 4)] and runs.common().count() == 4
        # A merge that was stopped before it deleted its inputs leaves runs that no longer count.
        runs._write(counts, (1, 1))
        assert runs.runs() == [(0, 1), (2, 2)] and runs.common().count() == 4
    finally:
        runs.drop()
    assert runs.runs() == []
