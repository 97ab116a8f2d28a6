"""Text operators against brute-force versions on small made-up rows."""

import hashlib
import os
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlog.llm import toxicity
from fleetlog.llm.encoding import decode_documents, encode_documents, load
from fleetlog.llm.exact_dedup import drop_duplicates, duplicate_groups
from fleetlog.llm.minhash import near_duplicate_groups
from fleetlog.llm.mixing import mix_sources
from fleetlog.llm.quality import score_quality
from fleetlog.llm.repeats import remove_repeats
from fleetlog.llm.toxicity import score_toxicity

SCHEMA = "doc_id long, text string, source string"
FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgé", k=draw.randint(2, 7))) for _ in range(n)]


def corpus() -> list[tuple]:
    """Copies, near copies, ties, empty and null texts, a very long one and a text without any space."""
    base = words(1, 200)
    rows = [(i, " ".join(base[:100] + words(i, 3 * (i % 5)) + base[100:]), "ab"[i % 2]) for i in range(40)]
    rows += [(100 + i, " ".join(words(7, 60)).upper() if i % 2 else " ".join(words(7, 60)), None) for i in range(60)]
    rows += [(200, None, "a"), (201, "", "a"), (202, " \n\t", None), (203, "One two", "c"), (204, "one two", "c")]
    rows += [(300, " ".join(words(9, 30_000)), "b"), (301, "x" * 500, "b"), (302, "x" * 400, "b"), (303, "É", "b"), (304, "é", "b")]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    # A column whose name the operators use themselves must not disturb them.
    return spark.createDataFrame(corpus(), SCHEMA).withColumn("size", F.lit("other")).withColumn("key", F.lit(1)).repartition(5)


def test_exact_groups(spark, docs):
    groups: dict[str, list[int]] = {}
    for i, text, _ in corpus():
        groups.setdefault((text or "").translate(FOLD), []).append(i)
    expected = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for i in ids}
    for ranges in (1, 40):
        assert {tuple(r) for r in duplicate_groups(docs, ranges).collect()} == expected
    assert drop_duplicates(docs).count() == len(groups)


def test_repeated_rows_keep_one(spark):
    rows = spark.createDataFrame([(1, "a", "s"), (1, "a", "s"), (None, "a", "s")], SCHEMA)
    found = duplicate_groups(rows).collect()
    assert sorted(r.kept for r in found) == [False, False, True] and {r.keep_id for r in found} == {1}


def test_near_groups(spark, docs):
    sets = {}
    for i, text, _ in corpus():
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    component = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if j < i and component[i] != component[j] and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                    component[i] = component[j] = min(component[i], component[j])
    expected = {(i, len(s), component[i], component[i] == i) for i, s in sets.items()}
    assert {tuple(r) for r in near_duplicate_groups(docs).collect()} == expected


def test_repeated_strings(spark, docs):
    seen, expected = set(), {}
    for i, text, _ in sorted(corpus()):
        data = (text or "").encode()
        strings = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for k, s in enumerate(strings):
            if s in seen:
                gone[k:k + 50] = True
        seen.update(strings)
        runs = int((gone & ~np.concatenate([[False], gone])[:-1]).sum())
        expected[i] = (len(data), int(gone.sum()), runs, bytes(np.frombuffer(data, np.uint8)[~gone]))
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs).collect()}
    assert found == expected


def test_mix_meets_targets(spark, docs):
    rows = mix_sources(docs).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mix_sources(docs.repartition(2)).collect()), key=str)
    assert len(rows) == len(corpus()) and all(r.taken <= 3 * r["size"] for r in rows)
    total = sum(r["size"] for r in rows)
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - target) <= max(r["size"] for r in own)


def test_long_document_at_the_cut_leaves_no_gap(spark):
    rows = [(1000 * s + i, "a " * (2000 if i == 0 else 10), f"s{s:02}") for s in range(30) for i in range(301)]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA)).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"))
    assert max(abs(r.taken - r.target) for r in mixed.collect()) <= 10


def test_encoding_round_trip(spark, docs):
    found = decode_documents(encode_documents(docs)).collect()
    assert {r.doc_id: bytes(r.decoded) for r in found} == {i: (text or "").encode() for i, text, _ in corpus()}


def test_offsets_of_split_characters(spark):
    texts = ["", "plain words", "é 😀😀 ꙮx", "𓀀a\n  𓀁", None]
    encoded = encode_documents(spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)], SCHEMA), with_offsets=True)
    bpe, shared = load(os.environ["TOKENIZER_DIR"]), 0
    for row in encoded.collect():
        characters = [k for k, c in enumerate(texts[row.doc_id] or "") for _ in c.encode()]
        expected, at = [], 0
        for i in row.input_ids:
            own = characters[at:at + len(bpe.token_bytes[i])]
            expected.append((own[0], own[-1] + 1))
            at += len(own)
        assert [tuple(span) for span in row.offsets] == expected and at == len(characters)
        shared += sum(a[1] > b[0] for a, b in zip(expected, expected[1:]))
    assert shared


def test_pieces_encode_like_whole_texts():
    bpe, draw = load(os.environ["TOKENIZER_DIR"]), random.Random(2)
    texts = ["".join(draw.choices([" ", " ", "\n", "\xa0", "a", "B", "é", "'s", "12", "!", "<|endoftext|>", "😀"], k=12)) for _ in range(2000)]
    whole = [e.ids for e in bpe.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in bpe.encode(texts)] == whole


@pytest.mark.parametrize("score, label", [(score_quality, "quality"), (score_toxicity, "toxic")])
def test_classifiers_on_held_out_texts(spark, score, label):
    # Made-up texts: those of class 1 shout, with words of their own.
    rows = [(i, " ".join(words(i, 60) + (["ZYXWV!!", "QPONM!!"] * 8 if i % 2 else [])), None) for i in range(600)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(600)] + [(5, None), (None, 1)], f"doc_id long, {label} int")
    texts = spark.createDataFrame([*rows, (900, None, None), (901, "", None), (None, "a", None)], SCHEMA)
    found = score(texts, labels).collect()
    assert len(found) == 603 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    tested = [r for r in found if r.held_out and r.doc_id is not None and r.doc_id < 600]
    assert sum(r.predicted == r.doc_id % 2 for r in tested) >= 0.95 * len(tested)


def test_toxicity_follows_exact_likelihoods(spark, monkeypatch):
    # Made-up texts of random letters, so that most sequences are rare; class 1 uses some letters more.
    draw = random.Random(4)
    texts = ["".join(draw.choices(string.ascii_lowercase, [1 + i % 2 * (k < 5) * 0.2 for k in range(26)], k=400)) for i in range(500)]
    fold = [zlib.crc32(str(i).encode()) % 5 for i in range(500)]
    grams = [[("   " + text)[k:k + 4] for k in range(len(text))] for text in texts]
    counts = [Counter(g for i, own in enumerate(grams) if 0 < fold[i] < 4 and i % 2 == label for g in own) for label in (0, 1)]
    totals, kinds = [Counter(), Counter()], [Counter(g[:3] for g in c) for c in counts]
    for total, count in zip(totals, counts):
        for g, n in count.items():
            total[g[:3]] += n
    seen = counts[0].keys() | counts[1].keys()
    pairs, firsts = Counter(g[2:] for g in seen), Counter(g[2] for g in seen)

    def ratio(g: str) -> float:
        c = g[:3]
        backoff = [0.75 * k[c] / t[c] if t[c] else 1.0 for k, t in zip(kinds, totals)]
        if g not in seen:
            return np.log(backoff[1] / backoff[0])
        shared = (pairs[g[2:]] + 0.1) / (firsts[g[2]] + 25.6)
        ordinary, toxic = (max(n[g] - 0.75, 0) / max(t[c], 1) + b * shared for n, t, b in zip(counts, totals, backoff))
        return np.log(toxic / ordinary)

    expected = np.array([np.mean([ratio(g) for g in own]) for own in grams])
    docs = spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)], SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(500)], "doc_id long, toxic int")
    for size in (1 << 23, 50_000):
        monkeypatch.setattr(toxicity, "TABLE_SEQUENCES", size, raising=False)
        score = np.array([r.score for r in score_toxicity(docs, labels).orderBy("doc_id").collect()])
        tested = [i for i in range(500) if fold[i] in (0, 4)]
        logit = np.log(score[tested] / (1 - score[tested]))
        line = np.polyfit(expected[tested], logit, 1)
        assert np.abs(np.polyval(line, expected[tested]) - logit).max() < 1e-3 * np.ptp(logit)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (duplicate_groups(none), near_duplicate_groups(none), remove_repeats(none), mix_sources(none),
                   encode_documents(none), score_quality(none, labels), score_toxicity(none, labels)):
        assert result.count() == 0
