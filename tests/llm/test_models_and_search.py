"""Held-out accuracy of the classifiers, recall of the search and an exact packing round trip."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np

from rillet.llm import neighbours, packing, quality, toxicity, url_lists
from rillet.llm.queries import RELAX


def test_exact_and_relaxed_neighbours(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[100:400] = vectors[100]  # many copies: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(3001, None), (3002, [0.0] * 16), (3003, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = table.where("vec_id % 20 = 0")
    for relax, least in ((1.0, 1.0), (RELAX, 0.9)):
        found: dict[int, list[int]] = {}
        for r in neighbours.nearest(table, asked, 10, relax, shard_rows=1000, block_rows=100).orderBy("query_id", "rank").collect():
            found.setdefault(r.query_id, []).append(r.vec_id)
        hits = 0
        for q, got in found.items():
            scores = np.round(vectors @ vectors[q], 9)
            scores[q] = -np.inf
            hits += len(set(np.lexsort((np.arange(3000), -scores))[:10].tolist()) & set(got))
        assert len(found) == 150 and hits >= least * 1500


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = {1: "It's A café, isn't it? " * 40, 2: None, 3: "", 4: "<|endoftext|> x y İ ½" * 9, 5: "word " * 3000}
    pieces = packing.pack(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), path, size=256).collect()
    encode = Tokenizer.from_file(path).encode
    for doc_id, text in texts.items():
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.tokens) for p in own), "<u4").tolist()
        assert ids == encode(text or "", add_special_tokens=False).ids + [2]
    windows: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == windows.get(p.sequence_id, 0)
        windows[p.sequence_id] = p.offset + p.length
    assert all(n == 256 or n & (n - 1) == 0 for n in windows.values())


def test_encoder_equals_tokenizer_on_odd_texts():
    encoder = packing.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    letters = np.array(list("aZéÀß.,;!?'s <|>12ªº\u0300Σσ中-_\t\n\x00\x1f\x7f×÷"))
    rng = np.random.default_rng(2)
    for text in ["<|endoftext|>.", "it's. don't, a.. b.,", *("".join(rng.choice(letters, 30)) for _ in range(3000))]:
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids


def made_up_texts(n: int, marked: str, seed: int) -> tuple[list[bytes], np.ndarray]:
    rng = np.random.default_rng(seed)
    labels = rng.random(n) < 0.3
    words = np.array("plain words that people write every day about weather food and trains".split())
    return [" ".join([*rng.choice(words, 80), *([marked] * 3 if y else [])]).encode() for y in labels], labels.astype(float)


def test_chain_on_held_out_texts():
    texts, labels = made_up_texts(600, "horribleword", 1)
    chain = toxicity.fit_chain([np.unique(toxicity.grams(t)) for t in texts], np.column_stack([labels, labels]), size=64)
    texts, labels = made_up_texts(200, "horribleword", 2)
    assert np.mean([(chain.score(t)[1] >= 0.5) == y for t, y in zip(texts, labels, strict=True)]) > 0.98
    assert 0 <= chain.score(b"")[0] <= 1


def test_attention_model_on_held_out_texts():
    texts, labels = made_up_texts(600, "$$$ ### !!!", 3)
    bags = [quality.encode_passages(t) for t in texts]
    rows = np.concatenate(bags)
    model = quality.AttentionModel(rows.mean(0), rows.std(0) + 1e-3).fit(bags, labels)
    texts, labels = made_up_texts(200, "$$$ ### !!!", 4)
    assert np.mean([(model.score(quality.encode_passages(t)) >= 0.5) == y for t, y in zip(texts, labels, strict=True)]) > 0.98
    assert 0 <= model.score(quality.encode_passages(b"")) <= 1


def test_url_lists_as_of_fetch_time(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    entries = spark.createDataFrame([("spam", "bad.org", "add", day(5)), ("spam", "bad.org", "remove", day(10)),
                                     ("ads", "x.bad.org", "add", day(7)), ("ads", None, "add", day(1))],
                                    "list_name string, domain string, action string, dated timestamp")
    captures = [(1, "http://x.BAD.org/a", day(4), []), (2, "http://x.bad.org:80/a", day(8), ["ads", "spam"]),
                (3, "https://u@bad.org", day(10), []), (4, None, day(8), []), (5, "no url", None, []),
                (6, "http://notbad.org", day(8), []), (7, "http://bad.org", day(5), ["spam"])]
    table = spark.createDataFrame([c[:3] for c in captures], "page_id long, url string, fetched_at timestamp")
    got = {r.page_id: r.lists for r in url_lists.filter_urls(table, entries).collect()}
    assert got == {c[0]: c[3] for c in captures}
