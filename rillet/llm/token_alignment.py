"""Align the tokens of two tokenizers and weigh the alignment by corpus-wide counts.

Both token sequences spell the same bytes. Each sequence gives a sparse incidence matrix
of tokens and bytes; the row products of one with the other's transpose are the overlap
links. Where both tokens of a link end together, the text is cut into groups. The matrices
of groups and token ids then give, by row products again, the pairs of ids that share a
group. How many documents hold a pair is counted over the whole corpus.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.batches import ranges, text_batches, text_groups
from rillet.session import materialize

TEXT_BYTES = 1 << 20  # text aligned at a time; a longer text is aligned by itself
HOT_PAIRS = 1_000_000  # most frequent pairs whose counts every task holds; the others are joined
SMALL_GROUP = 64  # links of a group above which equal ids are first taken together
LONG_SPACE = 100_000  # white space in a row that is too much for the faster encoder

#: How byte-level BPE splits a text before merging.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteLevelTokenizer:
    """A byte-level BPE vocabulary in a ``tokenizers`` JSON file; special tokens are plain text."""

    def __init__(self, path: str):
        import tiktoken
        self.path = path
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {t["content"] for t in content["added_tokens"]}
        # Printable Latin-1 characters stand for their own byte, those from U+0100 on for the rest.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = sorted(set(range(256)) - set(plain))
        byte_of = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}
        vocabulary = content["model"]["vocab"]
        self.spellings = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            if token not in special:
                self.spellings[number] = bytes(byte_of[c] for c in token)
        self.encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, special_tokens={},
                                          mergeable_ranks={s: n for n, s in enumerate(self.spellings) if s})

    def encode(self, text: str) -> np.ndarray:
        if len(text) < LONG_SPACE or not re.search(rf"\s{{{LONG_SPACE}}}", text):
            return np.array(self.encoding.encode_ordinary(" " + text), np.int64)
        from tokenizers import Tokenizer
        slow = Tokenizer.from_file(self.path)
        slow.encode_special_tokens = True
        return np.array(slow.encode(" " + text, add_special_tokens=False).ids, np.int64)


class PieceTokenizer:
    """A ``sentencepiece`` model, which puts a space before the text by itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        self.model = SentencePieceProcessor(model_file=path)
        self.spellings = [self._spelling(i) for i in range(self.model.get_piece_size())]

    def _spelling(self, number: int) -> bytes:
        piece = self.model.id_to_piece(number)
        if self.model.is_byte(number):
            return bytes([int(piece[3:5], 16)])
        plain = not (self.model.is_control(number) or self.model.is_unknown(number))
        return piece.replace("▁", " ").encode() if plain else b""

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text, num_threads=1), np.int64)


class Spelling:
    """Byte strings of a vocabulary as arrays, and its ids as text for digests."""

    def __init__(self, spellings: list[bytes]):
        self.lengths = np.array([len(s) for s in spellings], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(spellings), np.uint8)
        self.names = {mark: np.array([b"%d%s" % (i, mark) for i in range(len(spellings))], object)
                      for mark in (b",", b"|", b";")}

    def spells(self, ids: np.ndarray, text: np.ndarray) -> bool:
        lengths = self.lengths[ids]
        return int(lengths.sum()) == len(text) and np.array_equal(self.bytes[ranges(self.starts[ids], lengths)], text)


@dataclass(frozen=True)
class Csr:
    """A sparse matrix by rows: row r has ``columns`` and ``values`` from ``rows[r]`` to ``rows[r + 1]``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, n_rows: int, row: np.ndarray, columns: np.ndarray, values: np.ndarray) -> Csr:
        """From entries sorted by row."""
        return cls(np.searchsorted(row, np.arange(n_rows + 1)), columns, values)

    def row_of_entries(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))

    def times(self, other: Csr) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Entries ``(row, column, value)`` of the product, those of one place not yet summed.

        Every entry of a row takes the whole row of ``other`` that its column names.
        """
        sizes = np.diff(other.rows)[self.columns]
        taken = ranges(other.rows[self.columns], sizes)
        return (np.repeat(self.row_of_entries(), sizes), other.columns[taken],
                np.repeat(self.values, sizes) * other.values[taken])


def overlap_links(lengths_a: np.ndarray, lengths_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token pairs that share bytes, in text order: ``(token a, token b, shared bytes)``."""
    size = int(lengths_a.sum())
    every = np.ones(size, np.int64)
    by_token = Csr(np.append(0, np.cumsum(lengths_a)), np.arange(size), every)
    by_byte = Csr(np.arange(size + 1), np.repeat(np.arange(len(lengths_b)), lengths_b), every)
    a, b, _ = by_token.times(by_byte)
    first = np.flatnonzero((np.diff(a, prepend=-1) != 0) | (np.diff(b, prepend=-1) != 0))
    return a[first], b[first], np.diff(first, append=size)


def _merged(group: np.ndarray, ids: np.ndarray, n_ids: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of each group with their numbers of occurrences."""
    keys, counts = np.unique(group * n_ids + ids, return_counts=True)
    return keys // n_ids, keys % n_ids, counts


class Alignment:
    """Tokens of several texts in a row, cut into the groups on whose ends both tokenizers agree."""

    def __init__(self, a: np.ndarray, b: np.ndarray, spelling_a: Spelling, spelling_b: Spelling):
        self.a, self.b, self.spelling_a, self.spelling_b = a, b, spelling_a, spelling_b
        link_a, link_b, _ = overlap_links(spelling_a.lengths[a], spelling_b.lengths[b])
        group = np.cumsum((np.diff(link_a, prepend=0) != 0) & (np.diff(link_b, prepend=0) != 0))
        self.groups = int(group[-1]) + 1 if len(group) else 0
        self.group_a = group[np.searchsorted(link_a, np.arange(len(a)))]
        self.group_b = group[np.searchsorted(link_b, np.arange(len(b)))]
        self.links = np.bincount(self.group_a, minlength=self.groups) * np.bincount(self.group_b, minlength=self.groups)

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(group, id a * ids of b + id b, links)`` of the ids that share a group.

        A pair may come several times in a small group, whose ids are taken one by one.
        """
        n_a, n_b = len(self.spelling_a.lengths), len(self.spelling_b.lengths)
        small = self.links <= SMALL_GROUP
        parts = []
        for merged in (False, True):
            sides = []
            for group, ids, n in ((self.group_a, self.a, n_a), (self.group_b, self.b, n_b)):
                chosen = small[group] != merged
                group, ids = group[chosen], ids[chosen]
                group, ids, counts = _merged(group, ids, n) if merged else (group, ids, np.ones(len(ids), np.int64))
                sides.append((group, ids, counts))
            (group_a, ids_a, counts_a), (group_b, ids_b, counts_b) = sides
            matrix = Csr(np.arange(len(group_a) + 1), group_a, counts_a)
            entry, column, links = matrix.times(Csr.of(self.groups, group_b, ids_b, counts_b))
            parts.append((group_a[entry], ids_a[entry] * n_b + column, links))
        return tuple(np.concatenate(column) for column in zip(*parts, strict=True))

    def names(self) -> list[bytes]:
        """Ids as text in reading order, each with the mark that follows it."""
        last_a = np.diff(self.group_a, append=self.groups) != 0
        last_b = np.diff(self.group_b, append=self.groups) != 0
        names = np.concatenate([
            np.where(last_a, self.spelling_a.names[b"|"][self.a], self.spelling_a.names[b","][self.a]),
            np.where(last_b, self.spelling_b.names[b";"][self.b], self.spelling_b.names[b","][self.b])])
        order = np.argsort(np.concatenate([2 * self.group_a, 2 * self.group_b + 1]), kind="stable")
        return names[order].tolist()


class Aligner:
    """Both tokenizers of a task, and the alignment of its texts."""

    def __init__(self, byte_level_path: str, piece_path: str):
        self.tokenizers = ByteLevelTokenizer(byte_level_path), PieceTokenizer(piece_path)
        self.spellings = tuple(Spelling(t.spellings) for t in self.tokenizers)

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Both id sequences, or nothing if one of them doesn't spell a space and the text."""
        spelled = np.frombuffer(b" " + text.encode(), np.uint8)
        found = tuple(t.encode(text) for t in self.tokenizers)
        return found if all(s.spells(ids, spelled) for s, ids in zip(self.spellings, found, strict=True)) else None

    def join(self, texts: list[str | None]) -> tuple[Alignment, np.ndarray, np.ndarray]:
        """The texts' tokens in a row, and how many each text has; one without text or spelling has none."""
        none = np.empty(0, np.int64)
        found = [(self.tokens(t) if t else None) or (none, none) for t in texts]
        a, b = ([f[side] for f in found] for side in (0, 1))
        joined = Alignment(np.concatenate(a), np.concatenate(b), *self.spellings)
        return joined, np.array([len(ids) for ids in a]), np.array([len(ids) for ids in b])

    def groups(self, texts: list[str | None]) -> list[bytes]:
        """``a1,a2|b1;a3|b2,b3``: the ids of each text's groups."""
        joined, n_a, n_b = self.join(texts)
        names, ends = joined.names(), np.cumsum(n_a + n_b)
        return [b"".join(names[end - size:end])[:-1] for end, size in zip(ends, n_a + n_b, strict=True)]

    def link(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """One row per text: counts, digest of the groups, and distinct pairs with their links."""
        joined, n_a, n_b = self.join(texts)
        names, ends = joined.names(), np.cumsum(n_a + n_b)
        digests = [hashlib.sha256(b"".join(names[end - size:end])[:-1]).hexdigest() if size else ""
                   for end, size in zip(ends, n_a + n_b, strict=True)]
        # A group belongs to the text of its first token.
        owner_of_token = np.repeat(np.arange(len(texts)), n_a)
        owner = owner_of_token[np.searchsorted(joined.group_a, np.arange(joined.groups))]
        group, pairs, links = joined.pairs()
        n_pairs = len(self.spellings[0].lengths) * len(self.spellings[1].lengths)
        keys = owner[group] * n_pairs + pairs
        order = np.argsort(keys)
        keys, links = keys[order], links[order]
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        keys, links = keys[starts], np.add.reduceat(links, starts) if len(starts) else links
        offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * n_pairs).astype(np.int32)
        return {"n_a": pa.array(n_a), "n_b": pa.array(n_b),
                "n_groups": pa.array(np.bincount(owner, minlength=len(texts))),
                "n_links": pa.array(np.bincount(owner, joined.links, len(texts)).astype(np.int64)),
                "groups_sha256": pa.array(digests, pa.string()),
                "pairs": pa.ListArray.from_arrays(offsets, keys % n_pairs),
                "links": pa.ListArray.from_arrays(offsets, links)}


COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


class TokenAligner:
    """Alignment of whole tables with a byte-level and a piece tokenizer, given by their files.

    Every worker opens the files itself. Texts that are null, empty or not spelled exactly
    by both tokenizers have no tokens. Repeated rows, also with repeated or null ids, are
    aligned one by one; an empty table gives no rows; other columns are ignored.
    """

    def __init__(self, byte_level_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text"):
        self.paths, self.id_col, self.text_col = (byte_level_path, piece_path), id_col, text_col

    def _texts(self, docs: DataFrame) -> DataFrame:
        return text_batches(docs).select(F.col(f"`{self.id_col}`").cast("long").alias("doc_id"),
                                         F.col(f"`{self.text_col}`").alias("text"))

    def groups(self, docs: DataFrame) -> DataFrame:
        """``doc_id, groups``: the token ids of every group, as ``a1,a2|b1;a3|b2,b3``."""
        paths = self.paths

        def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            aligner = Aligner(*paths)
            for batch in batches:
                for first, texts in text_groups(batch.column(1), TEXT_BYTES):
                    yield pa.record_batch([batch.column(0).slice(first, len(texts)),
                                           pa.array(aligner.groups(texts), pa.binary()).cast(pa.string())],
                                          ["doc_id", "groups"])

        return self._texts(docs).mapInArrow(spell, "doc_id long, groups string")

    def links(self, docs: DataFrame) -> DataFrame:
        """Each row's counts, and its distinct ``pairs`` of ids with their numbers of ``links``."""
        paths = self.paths

        def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            aligner = Aligner(*paths)
            for batch in batches:
                for first, texts in text_groups(batch.column(1), TEXT_BYTES):
                    found = aligner.link(texts)
                    yield pa.record_batch([batch.column(0).slice(first, len(texts)), *found.values()],
                                          ["doc_id", *found])

        return self._texts(docs).mapInArrow(link, f"doc_id long, {COUNTS}, pairs array<long>, links array<long>")

    def pair_counts(self, links: DataFrame) -> DataFrame:
        """``pair, documents, best``: how many rows hold each pair, and whether no other of its A id has more."""
        n_b = len(PieceTokenizer(self.paths[1]).spellings)
        counts = materialize(links.select(F.explode("pairs").alias("pair")).groupBy("pair")
                             .agg(F.count("*").alias("documents")), "pair-counts")
        counts = counts.withColumn("a", F.expr(f"pair div {n_b}"))
        most = counts.groupBy("a").agg(F.max("documents").alias("most"))  # one row per A id: fit to broadcast
        return (counts.join(F.broadcast(most), "a")
                .select("pair", "documents", (F.col("documents") == F.col("most")).alias("best")))

    def align(self, docs: DataFrame) -> DataFrame:
        """Each row's counts with ``n_best`` and ``count_sum``.

        ``n_best`` are the links whose pair is held by most documents among those of its A
        id, ties included; ``count_sum`` adds up the links' document counts. Every task
        looks up the most frequent pairs itself; the rare ones are joined.
        """
        links = materialize(self.links(docs), "token-links").withColumn("row", F.monotonically_increasing_id())
        counts = materialize(self.pair_counts(links), "pair-bests")
        least = _hot_count(counts)
        hot = counts.where(F.col("documents") >= least).toArrow().sort_by("pair")
        weighed = _weigh(links, *(hot[c].to_numpy() for c in ("pair", "documents", "best")))
        result = [*(c.split()[0] for c in COUNTS.split(", ")), "n_best", "count_sum"]
        if least <= 1:
            return weighed.select("doc_id", *result)
        weighed = materialize(weighed, "weighed-links")
        rare = (weighed.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("p")).select("row", "p.*")
                .join(counts.where(F.col("documents") < least).withColumnRenamed("pair", "pairs"), "pairs")
                .groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("rare_best"),
                                    F.sum(F.col("links") * F.col("documents")).alias("rare_sum")))
        return (weighed.join(rare, "row", "left")
                .withColumn("n_best", F.col("n_best") + F.coalesce("rare_best", F.lit(0)))
                .withColumn("count_sum", F.col("count_sum") + F.coalesce("rare_sum", F.lit(0)))
                .select("doc_id", *result))


def _hot_count(counts: DataFrame) -> int:
    """The least power of two that at most ``HOT_PAIRS`` pairs reach in documents."""
    sizes = counts.groupBy(F.floor(F.log2("documents")).alias("power")).count().collect()
    reached = 0
    for power, size in sorted(((r["power"], r["count"]) for r in sizes), reverse=True):
        reached += size
        if reached > HOT_PAIRS:
            return 2 ** (power + 1)
    return 1


def _weigh(links: DataFrame, pairs: np.ndarray, documents: np.ndarray, best: np.ndarray) -> DataFrame:
    """``links`` with ``n_best`` and ``count_sum`` over the given pairs; the others stay in ``pairs`` and ``links``."""
    shared = links.sparkSession.sparkContext.broadcast((pairs, documents, best))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, documents, best = shared.value
        for batch in batches:
            pairs, links = (batch.column(c) for c in ("pairs", "links"))
            owner = np.repeat(np.arange(len(batch)), pairs.value_lengths().to_numpy())
            pairs, links = pairs.flatten().to_numpy(), links.flatten().to_numpy()
            at = np.minimum(np.searchsorted(known, pairs), len(known) - 1) if len(known) else np.zeros(len(pairs), int)
            found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            totals = np.zeros((2, len(batch)), np.int64)
            at, held = at[found], links[found]
            np.add.at(totals[0], owner[found], held * best[at])
            np.add.at(totals[1], owner[found], held * documents[at])
            offsets = np.searchsorted(owner[~found], np.arange(len(batch) + 1)).astype(np.int32)
            rest = [pa.ListArray.from_arrays(offsets, v[~found]) for v in (pairs, links)]
            kept = batch.drop_columns(["pairs", "links"])
            yield pa.record_batch([*kept.columns, *rest, *map(pa.array, totals)],
                                  [*kept.schema.names, "pairs", "links", "n_best", "count_sum"])

    schema = f"doc_id long, {COUNTS}, row long, pairs array<long>, links array<long>, n_best long, count_sum long"
    return links.mapInArrow(weigh, schema)
