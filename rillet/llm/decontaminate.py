"""Remove benchmark passages from training text with a generalised suffix automaton.

The automaton holds every word sequence of the benchmark items. Training words
stream through it; the longest match ending at each word tells which words lie in a
benchmark window. Words that no item uses reset the automaton, so only runs of known
words are walked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.batches import text_batches
from rillet.llm.columns import free_name
from rillet.llm.hashing import ALPHANUMERIC, word_spans

BLOCK_BYTES = 32 << 20  # benchmark text held by one automaton; more text takes more passes
FOUND = "struct<n_words:bigint,n_hit:bigint,item_ids:array<string>,spans:array<struct<start:int,end:int,words:int>>>"


class SuffixAutomaton:
    """All substrings of several word sequences, with the items that hold each window."""

    def __init__(self, items: Iterable[tuple[str, np.ndarray]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.vocabulary: dict[int, int] = {}
        self.holders: dict[int, set[str]] = {}  # state -> items with a window in that state
        self.short: dict[int, list[tuple[int, str]]] = {}  # state -> whole items below a window
        sequences = []
        for item, words in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words.tolist()]
            last = 0
            for word in ids:
                last = self._extend(last, word)
            if ids:
                sequences.append((item, ids))
        self.shortest = min([window, *(len(ids) for _, ids in sequences)])
        for item, ids in sequences:
            state = length = 0
            for word in ids:
                state, length = self.step(state, length, word)
                if length >= window:
                    self.holders.setdefault(self._cut(state), set()).add(item)
            if len(ids) < window:
                self.short.setdefault(state, []).append((len(ids), item))
        known = np.array(sorted(self.vocabulary), np.uint64)
        self.known, self.ids = known, np.array([self.vocabulary[w] for w in known.tolist()], np.int64)

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.length) - 1

    def _split(self, at: int, word: int, target: int) -> int:
        """Give the part of ``target`` that ``at`` reaches a state of its own."""
        copy = self._state(self.length[at] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def _extend(self, last: int, word: int) -> int:
        target = self.next[last].get(word)
        if target is not None:  # an earlier item has this sequence too
            return target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        new, at = self._state(self.length[last] + 1, 0, {}), last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            target = self.next[at][word]
            self.link[new] = target if self.length[target] == self.length[at] + 1 else self._split(at, word, target)
        return new

    def step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """State and length of the longest suffix that still matches after ``word``."""
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        if word in self.next[state]:
            return self.next[state][word], length + 1
        return 0, 0

    def _cut(self, state: int) -> int:
        """The state of the last ``window`` words of a longer match."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def known_runs(self, words: np.ndarray) -> Iterator[tuple[int, list[int]]]:
        """Runs of words that items use, long enough to hold a window: ``(start, ids)``."""
        if not len(self.known):
            return
        at = np.minimum(np.searchsorted(self.known, words), len(self.known) - 1)
        known = self.known[at] == words
        edges = np.flatnonzero(np.diff(known.view(np.int8), prepend=0, append=0))
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if end - start >= self.shortest:
                yield start, self.ids[at[start:end]].tolist()

    def scan(self, words: np.ndarray) -> tuple[np.ndarray, set[str]]:
        """Which words lie in a benchmark window, and the items whose windows occur."""
        depth = np.zeros(len(words) + 1, np.int64)
        items: set[str] = set()
        for start, ids in self.known_runs(words):
            state = length = 0
            for i, word in enumerate(ids, start + 1):
                state, length = self.step(state, length, word)
                covered = 0
                if length >= self.window:
                    covered = length
                    items |= self.holders[self._cut(state)]
                if self.short:
                    at = state
                    while at > 0:
                        for size, item in self.short.get(at, ()):
                            if size <= length:
                                covered = max(covered, size)
                                items.add(item)
                        at = self.link[at]
                if covered:
                    depth[i - covered] += 1
                    depth[i] -= 1
        return np.cumsum(depth[:-1]) > 0, items


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark's ``(item, text)`` rows in blocks of bounded size."""
    items = (benchmark.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
             .select(F.col(id_col).cast("string").alias("item"), F.col(text_col).cast("binary").alias("text")))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)
        yield [(r.item, bytes(r.text)) for r in part.collect()]


def _scan_texts(texts: pa.Array, automaton: SuffixAutomaton, earlier: pa.Array | None) -> pa.Array:
    """Contamination of each text, joined with what earlier blocks of items hit."""
    out = []
    for i, text in enumerate(texts):
        words, starts, ends = word_spans((text.as_py() or b"").lower(), ALPHANUMERIC)
        hit, items = automaton.scan(words)
        if earlier is not None:
            before = earlier[i].as_py()
            items |= set(before["item_ids"])
            for span in before["spans"]:
                hit |= (starts >= span["start"]) & (ends <= span["end"])
        edges = np.flatnonzero(np.diff(hit.view(np.int8), prepend=0, append=0))
        spans = [{"start": int(starts[a]), "end": int(ends[b - 1]), "words": int(b - a)}
                 for a, b in zip(edges[::2], edges[1::2], strict=True)]
        out.append({"n_words": len(words), "n_hit": int(hit.sum()), "item_ids": sorted(items), "spans": spans})
    return pa.array(out, _ARROW_FOUND)


_ARROW_FOUND = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("item_ids", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("words", pa.int32())])))])


def _scanner(shared: Broadcast, window: int, again: bool) -> Callable[..., Column]:
    """The scan of one block of items; its automaton is built once per task."""
    built: list[SuffixAutomaton] = []

    def automaton() -> SuffixAutomaton:
        if not built:
            built.append(SuffixAutomaton(
                ((item, word_spans(text.lower(), ALPHANUMERIC)[0]) for item, text in shared.value), window))
        return built[0]

    if again:
        def scan(texts: pa.Array, earlier: pa.Array) -> pa.Array:
            return _scan_texts(texts, automaton(), earlier)
    else:
        def scan(texts: pa.Array) -> pa.Array:
            return _scan_texts(texts, automaton(), None)
    # Said to be non-deterministic, so that filters on the result don't scan every text once more.
    return F.arrow_udf(scan, FOUND).asNondeterministic()


def mark_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                       text_col: str = "text", item_id_col: str = "item_id",
                       item_text_col: str = "text", out_col: str = "contamination") -> DataFrame:
    """``docs`` with ``out_col``: word count, words hit, items found and spans hit.

    Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased. A
    word is hit if it lies in ``window`` consecutive words of an item, or in a whole
    item of fewer words. ``spans`` are byte ranges of the text with their word counts.
    Null texts have no words; null items and items without words match nothing;
    repeated rows are judged one by one, and an empty table stays empty. Other columns pass
    through; one that is called ``out_col`` gives way.
    """
    result = text_batches(docs)
    for n, rows in enumerate(_blocks(benchmark, item_id_col, item_text_col)):
        shared = docs.sparkSession.sparkContext.broadcast(rows)
        text = F.col(f"`{text_col}`").cast("binary")
        earlier = [F.col(out_col)] if n else []
        result = result.withColumn(out_col, _scanner(shared, window, bool(n))(text, *earlier))
    return result


def _outside(text: Column, spans: Column) -> Column:
    """``text`` without its byte ranges ``spans``, which are in order."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.octet_length(text)))

    def joined(data: Column) -> Column:
        return F.array_join(F.zip_with(starts, ends, lambda a, b: F.substring(data, a + 1, b - a).cast("string")), "")

    # An array of one, so that the bytes are made once and not for every span.
    return F.transform(F.array(text.cast("binary")), joined)[0]


def decontaminate(docs: DataFrame, benchmark: DataFrame, min_words: int = 1,
                  max_coverage: float = 0.5, text_col: str = "text", **options) -> DataFrame:
    """``docs`` without benchmark text.

    Spans of at least ``min_words`` words are cut out of a text; a document whose words
    are hit beyond the share ``max_coverage`` goes altogether.
    Untouched documents keep their exact text, null included.
    """
    names = found_col, long_col = [free_name(docs, n) for n in ("contamination", "_long")]
    marked = mark_contamination(docs, benchmark, text_col=text_col, out_col=found_col, **options)
    text, found = F.col(f"`{text_col}`"), F.col(found_col)
    long = F.filter(found["spans"], lambda s: s["words"] >= min_words)
    clean = marked.where(found["n_hit"] <= max_coverage * found["n_words"]).withColumn(long_col, long)
    cut = F.when(F.size(long_col) > 0, _outside(text, F.col(long_col))).otherwise(text)
    return clean.withColumn(text_col, cut).drop(*names)
