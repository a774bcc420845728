"""Ranked search against a direct evaluation of its scoring rule, on made-up rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from rillet.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def expected(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counts = [(i, Counter(terms(t))) for i, t, *_ in docs]
    held = [c for _, c in counts if c]
    words = sum(sum(c.values()) for c in held)
    df = Counter(t for c in held for t in c)
    asked: dict = {}
    for item, text, *_ in items:
        asked.setdefault(item, set()).update(terms(text))
    out = []
    for item, wanted in asked.items():
        scored = []
        for doc_id, c in counts:
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 20 * (50 + 50 * sum(c.values()) * len(held) // words)))
                        for t in wanted if t in c)
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        out += [(item, n, doc_id, -score) for n, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def corpus() -> tuple[list[tuple], list[tuple]]:
    rng = np.random.default_rng(3)
    vocabulary = [f"w{i}" for i in range(300)]
    docs = [(i, " ".join(vocabulary[min(int(w), 299)] for w in rng.zipf(1.3, rng.integers(1, 400)))) for i in range(400)]
    copy = "W1 w2,w7 w7 éÉ w40"
    docs += [(1000 - i, copy) for i in range(120)]  # ties, most of them beyond the last place
    docs += [(2000, None), (2001, ""), (2002, "?! \n"), (None, copy), (5, copy), (5, copy), (2003, "w7 " * 30_000)]
    items = [(n, " ".join(vocabulary[int(v)] for v in rng.integers(0, 300, 12))) for n in range(15)]
    items += [(50, copy), (51, None), (52, "nowhere"), (53, "W7"), (53, "w8 w7"), (None, "w40 É")]
    return docs, items


@pytest.mark.parametrize("postings,sample", [(ranked_search.BLOCK_POSTINGS, 64), (500, 2)])
def test_ranking_equals_the_scoring_rule(spark, monkeypatch, postings, sample):
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", postings)
    monkeypatch.setattr(ranked_search, "SAMPLE", sample)
    monkeypatch.setattr(ranked_search, "FIRST_VISIT", 8)
    docs, items = corpus()
    table = spark.createDataFrame([(*d, 0.5) for d in docs], "doc_id long, text string, score double").repartition(5)
    queries = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int")
    got = ranked_search.rank_documents(table, queries, k=20).collect()
    assert sorted((tuple(r) for r in got), key=str) == expected(docs, items, 20)


def test_several_blocks_of_queries(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 200)
    docs, items = corpus()
    got = ranked_search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string"), k=3).collect()
    assert sorted((tuple(r) for r in got), key=str) == expected(docs, items, 3)


def test_empty_tables(spark):
    docs, items = corpus()
    docs, items = (spark.createDataFrame(rows, f"{c} long, text string") for rows, c in ((docs, "doc_id"), (items, "item_id")))
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0
