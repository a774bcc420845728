"""Token alignment against a direct version that walks every group, on made-up texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest

from rillet.llm import token_alignment
from rillet.llm.token_alignment import TokenAligner

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = ["The quick brown fox's 12,345 jumps.\n\n\tOver  the lazy dog ", "naïve café — 中文字符 😀👍🏽 ½ Ⅷ", None, "", " ",
         "<|endoftext|> and </s> are plain text here", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa b" * 5,
         "nul \0 and \x7f", "The quick brown fox", "The quick brown fox", " " * 100 + "x", "　ideographic space",
         "unrelated words keep their tokenizations misaligned: antidisestablishmentarianism " * 40]


def direct(texts: list[str | None]) -> list[tuple]:
    """Every link one by one, with the slower public byte-level tokenizer."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    a_tokenizer, b_tokenizer = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a_tokenizer.encode_special_tokens = True
    spelling = token_alignment.ByteLevelTokenizer(FILES[0]).spellings, token_alignment.PieceTokenizer(FILES[1]).spellings
    found = []
    for text in texts:
        groups = []
        if text:
            sides = a_tokenizer.encode(" " + text, add_special_tokens=False).ids, b_tokenizer.encode(text)
            if all(b"".join(s[i] for i in ids) == b" " + text.encode() for s, ids in zip(spelling, sides, strict=True)):
                ends = []
                for s, ids in zip(spelling, sides, strict=True):
                    at, own = 0, []
                    for i in ids:
                        at += len(s[i])
                        own.append(at)
                    ends.append(own)
                cuts = sorted(set(ends[0]) & set(ends[1]))
                groups = [tuple([i for i, e in zip(ids, own, strict=True) if low < e <= cut]
                                for ids, own in zip(sides, ends, strict=True))
                          for low, cut in zip([0, *cuts], cuts, strict=False)]
        found.append(groups)
    links = [[(a, b) for one, two in groups for a in one for b in two] for groups in found]
    documents = Counter(pair for own in links for pair in set(own))
    most: dict[int, int] = {}
    for (a, _), n in documents.items():
        most[a] = max(most.get(a, 0), n)
    rows = []
    for groups, own in zip(found, links, strict=True):
        text = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
        rows.append((sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(own),
                     sum(documents[p] == most[p[0]] for p in own), sum(documents[p] for p in own),
                     hashlib.sha256(text.encode()).hexdigest() if text else "", text))
    return rows


@pytest.mark.parametrize("hot,size,small", [(1_000_000, 1 << 20, 64), (40, 60, 2), (0, 1, 0)])
def test_alignment_equals_direct_version(spark, monkeypatch, hot, size, small):
    for name, value in (("HOT_PAIRS", hot), ("TEXT_BYTES", size), ("SMALL_GROUP", small)):
        monkeypatch.setattr(token_alignment, name, value)
    rows = [(n, t, "x", "y") for n, t in enumerate(TEXTS)] + [(3, TEXTS[0], "x", "y"), (None, TEXTS[1], "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, pairs string").repartition(3)
    expected = sorted(((i, *r) for (i, *_), r in zip(rows, direct([r[1] for r in rows]), strict=True)), key=str)
    columns = "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    got = TokenAligner(*FILES).align(docs).select(*columns).collect()
    assert sorted(map(tuple, got), key=str) == [r[:-1] for r in expected]
    groups = TokenAligner(*FILES).groups(docs).collect()
    assert sorted(map(tuple, groups), key=str) == sorted(((r[0], r[-1]) for r in expected), key=str)


def test_empty_table(spark):
    assert TokenAligner(*FILES).align(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_runs_are_aligned_whole():
    aligner = token_alignment.Aligner(*FILES)
    found = aligner.link([" " * 1_200_000 + "end", "ab" * 300_000])
    assert found["n_links"].to_pylist()[1] == 300_000 and found["n_a"].to_pylist()[0] > 0
