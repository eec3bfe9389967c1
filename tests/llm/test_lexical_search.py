"""Ranked search against scores worked out one by one."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from visitscope.llm import lexical_search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERMS.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))


def expected(docs, items, k):
    counted = [(i, terms(t)) for i, t in docs]
    n, total = sum(bool(t) for _, t in counted), sum(len(t) for _, t in counted)
    df = {}
    for _, t in counted:
        for term in set(t):
            df[term] = df.get(term, 0) + 1
    asked, rows = {}, []
    for item, text in items:
        if item is not None:
            asked.setdefault(item, set()).update(terms(text))
    for item, wanted in asked.items():
        scores = []
        for i, t in counted:
            m = 100 - 90 + (90 * len(t) * n) // max(1, total)
            score = 0
            for term in wanted & set(t):
                tf = t.count(term)
                w = math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1)))
                score += w * ((1_000_000_000 * tf) // (1000 * tf + 8 * m))
            if score > 0 and i is not None:
                scores.append((-score, i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def corpus(n: int = 700):
    rng = random.Random(2)
    common = ["the", "of", "And", "été", "x1", "日本"]
    rare = [f"word{i}" for i in range(400)]
    text = lambda size: rng.choice(["", " ", "-"]).join([""]) + rng.choice([" ", ", "]).join(
        rng.choice(common if rng.random() < 0.6 else rare) for _ in range(size)
    )
    docs = [(i, text(rng.randrange(0, 60))) for i in range(n)]
    docs += [(n + i, docs[3][1]) for i in range(30)] + [(5, docs[5][1]), (None, "the word1"), (9001, None), (9002, "--"), (9003, text(9000))]
    items = [(i, text(rng.randrange(1, 25))) for i in range(30)] + [(30, "the of AND"), (31, None), (32, "unheard"), (None, "the"), (1, "word7")]
    return docs, items


@pytest.mark.parametrize("shard", [lexical_search.SHARD, 900])
def test_search_matches_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(lexical_search, "SHARD", shard)
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", lexical_search.ITEM_BYTES if shard > 900 else 1500)
    docs, items = corpus()
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumns({c: F.lit(1) for c in ("terms", "size", "item", "score")})
    asked = spark.createDataFrame(items, "item_id long, text string").withColumn("rank", F.lit("x"))
    found = lexical_search.rank_documents(table.repartition(5), asked, k=7)
    assert sorted(map(tuple, found.collect())) == expected(docs, items, 7)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).collect() == []
    assert lexical_search.rank_documents(docs, items.limit(0)).collect() == []
