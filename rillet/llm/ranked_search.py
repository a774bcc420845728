"""Rank documents for queries with an index stratified by document length.

Documents are indexed where they are read, as counts of the terms that the queries use.
Each task groups its documents into strata of equal length normaliser; within a stratum
a term's postings are runs of equal term frequency, so an impact is computed once per
run. The best impacts of a stratum bound the scores in it: strata are visited from the
highest bound down until none can reach the best documents found so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.batches import ranges, text_batches, text_groups
from rillet.llm.hashing import ALPHANUMERIC, word_spans
from rillet.session import materialize

QUERY_BYTES = 16 << 20  # query text searched at a time; more text takes more passes
TEXT_BYTES = 4 << 20  # text indexed at a time; a longer text is indexed by itself
BLOCK_POSTINGS = 2_000_000  # postings held by one task
FIRST_VISIT = 256  # documents scored before the bounds are checked again
SAMPLE = 64  # one document in so many sets the scores that the others have to reach

INDEX = "id long, n long, terms array<int>, tfs array<int>"
FOUND = "item int, id long, score long"


def index_documents(docs: DataFrame, vocabulary: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """``id, n, terms, tfs`` of every row: its number of words and its counts of known terms.

    ``terms`` are positions in ``vocabulary``, a sorted array of term hashes.
    """
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = known.value
        for batch in batches:
            for first, texts in text_groups(batch.column(1), TEXT_BYTES):
                texts = [t or b"" for t in texts]
                ends = np.cumsum([len(t) + 1 for t in texts])
                words, starts, _ = word_spans(b"\0".join(texts).lower(), ALPHANUMERIC)
                owner = np.searchsorted(ends, starts, "right")
                at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
                held = terms[at] == words
                keys, tfs = np.unique(owner[held] * len(terms) + at[held], return_counts=True)
                offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * len(terms)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(offsets, v.astype(np.int32)) for v in (keys % len(terms), tfs)]
                yield pa.record_batch([batch.column(0).slice(first, len(texts)),
                                       pa.array(np.bincount(owner, minlength=len(texts))), *lists],
                                      ["id", "n", "terms", "tfs"])

    texts = text_batches(docs).select(F.col(f"`{id_col}`").cast("long").alias("id"),
                                      F.col(f"`{text_col}`").cast("binary").alias("text"))
    return texts.mapInArrow(count, INDEX)


@dataclass(frozen=True)
class Statistics:
    """Corpus-wide counts that every score depends on."""

    documents: int  # with at least one word
    words: int

    def weight(self, df: int) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * df + 1)))

    def normaliser(self, n: int) -> int:
        return 50 + 50 * n * self.documents // self.words


class Best:
    """The best documents of one item so far: highest score, then smallest id."""

    def __init__(self, size: int, scores: np.ndarray, ids: np.ndarray):
        self.size, self.scores, self.ids = size, scores, ids

    def floor(self) -> tuple[int, int]:
        """The last place's score and id, which a newcomer has to beat or equal."""
        full = len(self.ids) >= self.size
        return (int(self.scores[-1]), int(self.ids[-1])) if full else (1, np.iinfo(np.int64).max)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[:self.size]
        self.scores, self.ids = scores[order], ids[order]


class StratifiedIndex:
    """Postings of a block of documents by term, stratum and falling term frequency."""

    def __init__(self, ids: np.ndarray, n: np.ndarray, per_doc: np.ndarray, terms: np.ndarray, tfs: np.ndarray,
                 n_terms: int, statistics: Statistics):
        lengths, which = np.unique(n, return_inverse=True)
        norms, stratum_of_length = np.unique([statistics.normaliser(int(v)) for v in lengths], return_inverse=True)
        self.ids, stratum = ids, stratum_of_length[which]
        self.strata = len(norms)
        self.sizes = np.bincount(stratum, minlength=self.strata)
        owner = np.repeat(np.arange(len(ids)), per_doc)
        order = np.lexsort((-tfs, stratum[owner], terms))
        self.docs, terms, tfs = owner[order], terms[order], tfs[order].astype(np.int64)
        place = terms.astype(np.int64) * self.strata + stratum[self.docs]
        lead = np.diff(place, prepend=-1) != 0
        self.starts = np.flatnonzero(lead | (np.diff(tfs, prepend=0) != 0))
        self.counts = np.diff(self.starts, append=len(tfs))
        self.leads = lead[self.starts]  # a run with the highest frequency of its term and stratum
        self.stratum = place[self.starts] % self.strata
        tf = tfs[self.starts]
        self.impacts = 1_000_000_000 * tf // (1000 * tf + 20 * norms[self.stratum])
        self.pointers = np.searchsorted(terms[self.starts], np.arange(n_terms + 1))
        self.scores = np.zeros(len(ids), np.int64)

    def search(self, terms: np.ndarray, weights: np.ndarray, best: Best, floor: tuple[int, int]) -> None:
        """Add to ``best`` the documents that may belong there, at or above ``floor``."""
        runs_per_term = self.pointers[terms + 1] - self.pointers[terms]
        runs = ranges(self.pointers[terms], runs_per_term)
        gains, stratum = np.repeat(weights, runs_per_term) * self.impacts[runs], self.stratum[runs]
        leads = self.leads[runs]
        bounds = np.zeros(self.strata, np.int64)
        np.add.at(bounds, stratum[leads], gains[leads])
        order = np.argsort(-bounds, kind="stable")
        documents = np.cumsum(self.sizes[order])
        at, visit = 0, FIRST_VISIT
        while at < self.strata:
            least = max(floor[0], best.floor()[0])
            end = min(max(at + 1, np.searchsorted(documents, visit)), np.searchsorted(-bounds[order], -least, "right"))
            if end <= at:
                return
            opened = np.zeros(self.strata, bool)
            opened[order[at:end]] = True
            chosen = opened[stratum]
            counts = self.counts[runs[chosen]]
            docs = self.docs[ranges(self.starts[runs[chosen]], counts)]
            np.add.at(self.scores, docs, np.repeat(gains[chosen], counts))
            least, last = max((floor, best.floor()), key=lambda f: (f[0], -f[1]))
            found = np.flatnonzero(self.scores >= least)
            found = found[(self.scores[found] > least) | (self.ids[found] <= last)]
            best.add(self.scores[found], self.ids[found])
            self.scores[docs] = 0
            at, visit = end, visit * 4


def _blocks(batches: Iterator[pa.RecordBatch], n_terms: int, statistics: Statistics) -> Iterator[StratifiedIndex]:
    """Indexes of consecutive documents with a bounded number of postings each."""
    def build() -> StratifiedIndex:
        table = pa.Table.from_batches(held).combine_chunks()
        terms, tfs = (table[c].combine_chunks() for c in ("terms", "tfs"))
        return StratifiedIndex(table["id"].to_numpy(), table["n"].to_numpy(), terms.value_lengths().to_numpy(),
                               terms.flatten().to_numpy(), tfs.flatten().to_numpy(), n_terms, statistics)

    held, postings = [], 0
    for batch in batches:
        held.append(batch)
        postings += len(batch.column(2).flatten())
        if postings >= BLOCK_POSTINGS:
            yield build()
            held, postings = [], 0
    if postings:
        yield build()


def _search(index: DataFrame, items: list[np.ndarray], weights: np.ndarray, statistics: Statistics, k: int,
            floors: dict[int, tuple[int, int]]) -> DataFrame:
    """Each task's ``k`` best documents per item that reach the item's floor."""
    shared = index.sparkSession.sparkContext.broadcast((items, weights, floors))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights, floors = shared.value
        none = np.empty(0, np.int64)
        best = [Best(k, none, none) for _ in items]
        for block in _blocks(batches, len(weights), statistics):
            for n, terms in enumerate(items):
                block.search(terms, weights[terms], best[n], floors.get(n, (1, np.iinfo(np.int64).max)))
        for n, b in enumerate(best):
            if len(b.ids):
                yield pa.record_batch([pa.array(np.full(len(b.ids), n, np.int32)), pa.array(b.ids),
                                       pa.array(b.scores)], ["item", "id", "score"])

    return index.mapInArrow(search, FOUND)


def _query_blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[object, np.ndarray]]]:
    """Items with the distinct hashes of their terms, in blocks of bounded text size."""
    rows = queries.select(F.col(f"`{id_col}`").alias("item_id"),
                          F.coalesce(F.col(f"`{text_col}`"), F.lit("")).cast("binary").alias("text"))
    blocks = (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        items: dict[object, list[np.ndarray]] = {}
        for row in part.collect():
            words = word_spans(bytes(row.text).lower(), ALPHANUMERIC)[0]
            if len(words):
                items.setdefault(row.item_id, []).append(words)
        yield [(item, np.unique(np.concatenate(words))) for item, words in items.items()]


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents of every query item.

    Terms are runs of digits, letters and non-ASCII characters with A-Z lower-cased. With
    N documents that have terms, L terms in all, n in a document and df documents holding
    a term, the term weighs ``floor(1000 ln((2N + 2) / (2df + 1)))``, and a document in
    which it occurs tf times gains the weight times ``10^9 tf // (1000 tf + 20 m)``, where
    ``m = 50 + 50 n N // L``. Equal scores are ranked by id, and scores of 0 are left out.

    Null and empty texts hold no terms. Documents with a null id count in the statistics
    and are never returned; repeated rows are ranked one by one. Item rows with the same
    id, null included, form one item with the terms of all. Items without terms, empty
    queries and an empty corpus give no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    item_type = queries.schema[item_id_col].dataType.simpleString()
    results = spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    for block in _query_blocks(queries, item_id_col, item_text_col):
        if not block:
            continue
        vocabulary = np.unique(np.concatenate([terms for _, terms in block]))
        index = materialize(index_documents(docs, vocabulary, id_col, text_col), "term-index")
        total = index.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
        if not total.words:
            return results
        statistics = Statistics(total.documents, total.words)
        df = np.zeros(len(vocabulary), np.int64)
        for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            df[row["term"]] = row["count"]
        weights = np.array([statistics.weight(int(n)) for n in df], np.int64)
        items = [np.searchsorted(vocabulary, terms) for _, terms in block]
        # Whatever ranks below the k-th place in a part of the corpus ranks below it in all of it.
        usable = index.where("id is not null and size(terms) > 0")
        sample = usable.where(F.pmod(F.xxhash64("id", F.lit("floor")), F.lit(SAMPLE)) == 0)
        order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
        floors = {r["item"]: (r["score"], r["id"]) for r in
                  _search(sample, items, weights, statistics, k, {})
                  .withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k).collect()}
        names = spark.createDataFrame([(n, item) for n, (item, _) in enumerate(block)], f"item int, item_id {item_type}")
        found = (_search(usable, items, weights, statistics, k, floors)
                 .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                 .join(F.broadcast(names), "item")
                 .select("item_id", "rank", F.col("id").alias("doc_id"), "score"))
        results = results.union(found)
    return results
