"""Pack tokenised documents into fixed windows, related documents together.

Documents are tokenised where they are read and gathered into shards of bounded
size. A BM25 inverted index over the shard returns the unused neighbours of each
seed document, and they greedily fill its window. The last neighbour is cut to fit
and its rest seeds the next window, so full windows hold no padding.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.batches import text_batches

PIECES = "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"
SHARD_TOKENS = 1_500_000
CACHE_ENTRIES = 300_000
#: Printable ASCII and accented letters, without the "<" that may start a special token.
PLAIN = regex.compile(r"[!-;=-~À-ÖØ-öø-ÿ]*").fullmatch
SENTENCE_MARKS = frozenset(".,;:!?")


class Encoder(dict):
    """Token ids (little-endian 32-bit) of texts, remembering those of each space-free chunk.

    For tokenizers that lower-case, drop white space and then split by a pattern: a
    text's ids are those of its chunks in a row, and a chunk's those of its parts.
    ``__missing__`` runs the tokenizer for new chunks, and for plain ones, which
    normalisation only lower-cases, just its word model for new parts.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        split = json.loads(self.tokenizer.to_str())["pre_tokenizer"]["pretokenizers"][0]
        self.split = regex.compile(split["pattern"]["Regex"]).findall
        as_bytes = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.letters = {ord(c): as_bytes(c)[0][0] for c in "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"}
        self.parts: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        if chunk.isascii() and chunk.isprintable() and "<" not in chunk or PLAIN(chunk):
            lowered = chunk.lower()
            if lowered.isalpha():
                packed = self._ids(chunk) if lowered == chunk else self[lowered]
            elif lowered[-1:] in SENTENCE_MARKS and lowered[:-1].isalpha():
                packed = self[lowered[:-1]] + self._part(lowered[-1])
            else:
                packed = b"".join([self[p] if p.isalpha() else self._part(p) for p in self.split(lowered)])
        else:
            packed = np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()
        self[chunk] = packed
        return packed

    def _part(self, part: str) -> bytes:
        """Ids of a part with other characters than letters, which may not be a chunk of its own."""
        if part not in self.parts:
            self.parts[part] = self._ids(part)
        return self.parts[part]

    def _ids(self, part: str) -> bytes:
        ids = [t.id for t in self.model.tokenize(part if part.isascii() else part.translate(self.letters))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def forget(self) -> None:
        """Free the remembered chunks, so that an idle worker process holds no memory."""
        self.clear()
        self.parts.clear()

    def encode(self, text: str) -> bytes:
        for cache in (self, self.parts):
            if len(cache) > CACHE_ENTRIES:
                cache.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


class Shard:
    """Tokenised documents whose unfilled rests are packed by BM25 similarity."""

    def __init__(self, size: int, k1: float = 1.2, b: float = 0.75):
        self.size, self.k1, self.b = size, k1, b
        self.docs: list[tuple[int | None, np.ndarray]] = []
        self.tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append((doc_id, ids))
        self.tokens += len(ids)

    def sequences(self) -> Iterator[list[tuple[int, int, int]]]:
        """Windows as lists of ``(document index, start, length)``."""
        rest = []
        for n, (_, ids) in enumerate(self.docs):
            full = len(ids) // self.size * self.size
            yield from ([(n, start, self.size)] for start in range(0, full, self.size))
            if full < len(ids):
                rest.append((n, full, len(ids) - full))
        if not rest:
            return
        self._index([self.docs[n][1][start:start + length] for n, start, length in rest])
        unused = np.ones(len(rest), bool)
        left = np.array([length for *_, length in rest])
        first, seed = 0, 0
        while True:
            window, room = [], self.size
            for i in (seed, *self._neighbours(seed, unused)):
                n, start, length = rest[i]
                taken = min(room, int(left[i]))
                window.append((n, start + length - int(left[i]), taken))
                room -= taken
                left[i] -= taken
                unused[i] = False
                if not room:
                    break
            if room:  # everything is used
                break
            yield window
            if left[i]:
                seed = i
                continue
            while first < len(rest) and not unused[first]:
                first += 1
            if first == len(rest):
                return
            seed = first
        yield from self._without_padding(window)

    @staticmethod
    def _without_padding(window: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
        """A short last window as windows of power-of-two lengths, which need no padding."""
        total = sum(length for *_, length in window)
        pieces = iter(window)
        n, start, length = next(pieces)
        while total:
            room = 1 << total.bit_length() - 1
            total -= room
            part = []
            while room:
                if not length:
                    n, start, length = next(pieces)
                taken = min(room, length)
                part.append((n, start, taken))
                room, start, length = room - taken, start + taken, length - taken
            yield part

    def _index(self, texts: list[np.ndarray]) -> None:
        """Postings by term with BM25 weights; terms in over half of the documents weigh nothing."""
        counted = [np.unique(t, return_counts=True) for t in texts]
        terms = np.concatenate([t for t, _ in counted])
        docs = np.repeat(np.arange(len(texts)), [len(t) for t, _ in counted])
        tf = np.concatenate([c for _, c in counted]).astype(float)
        size = np.array([len(t) for t in texts], float)
        _, term, df = np.unique(terms, return_inverse=True, return_counts=True)
        idf = np.log((len(texts) - df + 0.5) / (df + 0.5))
        weight = idf[term] * tf * (self.k1 + 1) / (tf + self.k1 * (1 - self.b + self.b * size[docs] / size.mean()))
        keep = np.flatnonzero(idf[term] > 0)
        self.terms_of = np.split(term[keep], np.searchsorted(docs[keep], np.arange(1, len(texts))))
        order = keep[np.argsort(term[keep], kind="stable")]
        self.posting_docs, self.posting_weights = docs[order], weight[order]
        self.first = np.searchsorted(term[order], np.arange(len(df) + 1))

    def _neighbours(self, seed: int, unused: np.ndarray) -> Iterator[int]:
        """Unused documents, best match first, ties in the order of arrival."""
        terms = self.terms_of[seed]
        counts = self.first[terms + 1] - self.first[terms]
        shift = np.repeat(self.first[terms] - np.cumsum(counts) + counts, counts)
        at = shift + np.arange(len(shift))
        scores = np.bincount(self.posting_docs[at], self.posting_weights[at], len(unused))
        unused[seed] = False
        free = np.flatnonzero(unused)
        return iter(free[np.argsort(-scores[free], kind="stable")].tolist())


def pack(docs: DataFrame, tokenizer_path: str, size: int = 4096, end_id: int = 2,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of documents in windows of ``size`` tokens, with their token bytes.

    A document is its tokens and then ``end_id``; a null text is an empty one. Every
    token lies in one piece. Windows are full, but for the last of a shard, which is
    split into windows of power-of-two lengths. Repeated rows are packed separately;
    an empty table gives no pieces. ``sequence_id`` names the window, ``offset`` the
    place in it. ``tokenizer_path`` must be readable on every worker.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pack_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        shard, next_id = Shard(size), TaskContext.get().partitionId() << 40

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            rows: list[tuple] = []
            for window in shard.sequences():
                offset = 0
                for n, start, length in window:
                    doc_id, ids = shard.docs[n]
                    rows.append((doc_id, start, length, ids[start:start + length].tobytes(), len(ids), next_id, offset))
                    offset += length
                next_id += 1
                if len(rows) >= 4096:
                    yield _batch(rows)
                    rows = []
            if rows:
                yield _batch(rows)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                shard.add(doc_id, np.frombuffer(encoder.encode(text.as_py() or "") + end, "<u4"))
                if shard.tokens >= SHARD_TOKENS:
                    yield from flush()
                    shard = Shard(size)
        yield from flush()
        encoder.forget()

    return text_batches(docs).select(F.col(f"`{id_col}`").cast("long"), F.col(f"`{text_col}`")).mapInArrow(pack_part, PIECES)


_encoders: dict[str, Encoder] = {}


def _encoder(path: str) -> Encoder:
    """One tokenizer per worker process, kept between tasks."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
