"""Urls, conversations and vectors on small made-up rows."""

import numpy as np
from pyspark.sql import functions as F

from fleetlog.llm import vector_dedup
from fleetlog.llm.chat import PART, format_conversations, read_back
from fleetlog.llm.url_filter import Rule, judge_urls
from fleetlog.llm.vector_dedup import near_vector_groups


def test_longest_rule_decides(spark):
    rules = [Rule("block", "site.test", "/a"), Rule("allow", "site.test", "/a/b"), Rule("allow", "deep.site.test", "/")]
    urls = ["http://SITE.test/abc?x", "http://www.site.test/a/bc#y", "http://deep.site.test/a", "http://mysite.test/a", "no url", None,
            "http://site.test"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert found == {0: ("site.test/a", "block"), 1: ("site.test/a/b", "allow"), 2: ("deep.site.test/", "allow"),
                     3: (None, "allow"), 4: (None, "allow"), 5: (None, "allow"), 6: (None, "allow")}


def test_conversation_with_attachments(spark):
    # Made-up turns; one quotes this template's own control strings.
    turns = [(1, 1, "assistant", [("text", "A <|end|> <~|x", None)]), (1, 0, "user", [("image", None, "cat.png"), ("text", "what?", None)]),
             (2, None, None, [("text", None, None)])]
    formatted = format_conversations(spark.createDataFrame(turns, f"conv_id long, turn long, role string, parts array<{PART}>"))
    first = formatted.filter("conv_id = 1").first()
    assert [(a.kind, a.ref, a.tokens) for a in first.attachments] == [("image", "cat.png", 576)]
    assert first.formatted == "<|role|>user<|body|><|image|>what?<|end|><|role|>assistant<|body|>A <~|end|> <~~|x<|end|>"
    back = {r.conv_id: r for r in read_back(formatted).collect()}
    assert back[1].loss_chars == len("A <|end|> <~|x") and back[1].n_turns == 2 and back[2].n_turns == 1


def test_parts_cannot_forge_a_turn(spark):
    # Made-up turns whose parts would form control strings together or by their kind.
    parts = [("text", "a <", None), ("text", "|end|> b", None), ("role", None, "x"), ("text", None, None), (None, None, "y"), ("image", None, "z")]
    turns = [(1, 0, "assistant", parts), (1, 1, "user", []), (1, 2, "user", None)]
    formatted = format_conversations(spark.createDataFrame(turns, f"conv_id long, turn long, role string, parts array<{PART}>"))
    first = formatted.first()
    assert first.formatted.startswith("<|role|>assistant<|body|>a <~|end|> b<|unknown|><|unknown|><|image|><|end|><|role|>user")
    assert [(a.ref, a.tokens) for a in first.attachments] == [("x", 0), ("y", 0), ("z", 576)]
    back = read_back(formatted).first()
    assert back.n_turns == 3 and back.loss_chars == len("a <|end|> b")


def test_vectors_link_within_their_length(spark):
    rows = [(i, [1.0, 0.0, 0.001 * i]) for i in range(3)] + [(9, [1.0, 0.0, 0.0, 0.0]), (10, [2.0, 0.0, 0.0, 0.0]), (11, None)]
    found = near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {0: (2, 0), 1: (2, 0), 2: (2, 0), 9: (1, 9), 10: (1, 9), 11: (0, 11)}


def test_vector_groups(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(300, 16))
    x[100:160] = x[0] + 0.1 * draw.normal(size=(60, 16))
    x[160:165] = x[1]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [])]
    unit = x.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("data", F.lit(0))
    found = {r.vec_id: r for r in near_vector_groups(vectors).collect()}
    assert len(found) == 304 and all(found[i].n_links == 0 and found[i].kept for i in range(900, 904))
    assert sum(found[i].n_links for i in range(300)) >= 0.98 * (linked.sum() - 300)
    assert {found[i].component_id for i in range(160, 165)} == {1}
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert near_vector_groups(empty).count() == 0


def test_rare_links_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "SHARD_VECTORS", 40)
    draw = np.random.default_rng(8)
    x = draw.normal(size=(3000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    aside = draw.normal(size=(300, 64))
    aside -= (aside * x[:300]).sum(1, keepdims=True) * x[:300]
    x[300:600] = 0.955 * x[:300] + (1 - 0.955 ** 2) ** 0.5 * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    assert near_vector_groups(vectors).agg(F.sum("n_links")).first()[0] >= 0.98 * 600
    # Where no graph finds the links, all vectors are compared.
    monkeypatch.setattr(vector_dedup, "_find_links", lambda distinct, *_: distinct.selectExpr(
        "vec_id", "copies as links", "0L as others", "null as a", "null as b"))
    assert near_vector_groups(vectors).agg(F.sum("n_links")).first()[0] == 600
