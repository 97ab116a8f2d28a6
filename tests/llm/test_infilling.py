"""Fill-in-the-middle texts on small made-up rows, against a version that cuts strings."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlog.llm import infilling
from fleetlog.llm.infilling import CharacterIndex, TokenPlaces, infilled, original_text

TOKEN = re.compile(r"[A-Za-z]+|[^A-Za-z]")
MIXED = "aé b😀cc dd<>'日本語 Zz\n" * 3


def expected(doc_id: int | None, text: str | None, units) -> tuple:
    text = text or ""
    units = units(text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, plain, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or plain % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    a, b = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    form, output = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if order % 100 < 20 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return doc_id, len(units), form, len(prefix), len(middle), output


@pytest.mark.parametrize("cut_between, units", [("tokens", TOKEN.findall), ("characters", list)])
def test_texts_are_cut_and_restored(spark, cut_between, units):
    rows = [(i, MIXED[i % 7:] * (i % 4) + "é" * (i % 3), i) for i in range(200)]
    rows += [(300, None, 1), (301, "", 1), (302, "a <M> b", 1), (None, "x y", 1), (303, "ab 語" * 700_000, 1), (5, "again", 1), (5, "again", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    found = infilled(docs, cut_between=cut_between)
    both = found.select("*", original_text(F.col("output"), F.col("form")).alias("restored")).collect()
    assert sorted((tuple(r)[:-1] for r in both), key=repr) == sorted((expected(i, text, units) for i, text, _ in rows), key=repr)
    assert sorted(r.restored for r in both) == sorted(text or "" for _, text, _ in rows)
    assert {r.form for r in both} == {"plain", "psm", "spm"}
    assert infilled(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text", [MIXED, "", "é", "abc" * 9])
def test_places_over_short_stretches(monkeypatch, text):
    monkeypatch.setattr(infilling, "STRETCH", 7)
    data = np.frombuffer(text.encode(), np.uint8)
    index, tokens = CharacterIndex(data), TokenPlaces(data)
    for i in range(len(text) + 1):
        byte = len(text[:i].encode())
        assert index.to_byte(i) == byte and index.to_character(byte) == i
    found = TOKEN.findall(text)
    assert tokens.size == len(found) and index.size == len(text)
    assert [tokens.to_byte(i) for i in range(len(found) + 1)] == [len("".join(found[:i]).encode()) for i in range(len(found) + 1)]
