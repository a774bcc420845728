"""Link near-duplicate documents by the Jaccard similarity of their word shingles.

A token-group matrix keeps comparisons few. Documents that share rare shingles are
partitioned into groups; the matrix tells for every shingle which groups hold it in
their union. A document opens only the groups whose union its rare shingles meet: a
similar document must be found among them, because two sets this similar share some
of the rarest fifth of their shingles, the more the larger they are. Opened groups are
compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.batches import text_batches
from rillet.llm.components import connected_components
from rillet.llm.hashing import shingles
from rillet.session import materialize

COUNTED_SHINGLES = 1_000_000  # shingles counted at a time by one task
COMMON_SHINGLES = 1 << 20  # most entries of the table of common shingles
COMMON_TEXTS = 16  # texts that hold a common shingle, at least
SPARE = 40  # similar sets must share one more rare shingle for each so many in common
MARKS = 1 << 25  # bits of the filter that picks the texts to move
BLOCK_SHINGLES = 4_000_000  # shingles of group members held by one task

NO_SHINGLES = np.empty(0, np.uint64)


def common_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted shingles that many texts hold, and log2 of about how many do.

    Tasks count shingles that repeat within runs of texts. Of the sums, only the highest
    are kept, so the table has a bounded size however many texts there are. It only orders
    shingles; links do not depend on it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [NO_SHINGLES], 0

        def repeated() -> pa.RecordBatch:
            tokens, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.record_batch([pa.array(tokens[n > 1].view(np.int64)), pa.array(n[n > 1])], ["token", "n"])

        for batch in batches:
            for text in batch.column(0):
                held.append(shingles(text.as_py()))
                total += len(held[-1])
                if total >= COUNTED_SHINGLES:
                    yield repeated()
                    held, total = [NO_SHINGLES], 0
        yield repeated()

    counts = (texts.mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
              .where(F.col("n") >= COMMON_TEXTS).select("token", F.floor(F.log2("n")).cast("int").alias("level")))
    counts = materialize(counts, "common")
    lowest, total = 64, 0
    for level, n in sorted(counts.groupBy("level").count().collect(), reverse=True):
        total += n
        if total > COMMON_SHINGLES:
            break
        lowest = level
    kept = counts.where(F.col("level") >= lowest).toArrow()
    tokens = kept["token"].to_numpy().view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], kept["level"].to_numpy().astype(np.uint8)[order]


def set_id(tokens: np.ndarray) -> int:
    """Signed 64-bit name of a shingle set; equal sets share it."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(tokens.tobytes())).astype(np.int64))


def rarest(tokens: np.ndarray, common: tuple[np.ndarray, np.ndarray], percent: int) -> np.ndarray:
    """The rarest shingles of a set: enough that similar sets share ``1 + least // SPARE`` of them.

    ``least`` is the number of shingles that the smaller of the two sets must share with a similar one.
    """
    least = -(-percent * len(tokens) // 100)
    known, levels = common
    level = np.zeros(len(tokens), np.uint8)
    if len(known):
        at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
        level = np.where(known[at] == tokens, levels[at], 0)
    order = np.argsort(level, kind="stable")  # ties by hash: one order for all sets
    return tokens[order[:len(tokens) - least + 1 + least // SPARE]]


def _shared_at_least(n: Column, percent: int) -> Column:
    """How many of its rarest shingles a set of ``n`` shares with any similar set, the smallest ones included."""
    smallest = F.ceil(percent * n / 100)
    return 1 + F.floor(F.ceil(percent * smallest / 100) / SPARE)


class Block:
    """Members of one group, compared with the documents that open it."""

    def __init__(self, members: list[tuple[int, np.ndarray]], percent: int):
        self.ids = [node for node, _ in members]
        self.sets = [tokens for _, tokens in members]
        self.sizes = np.array([len(t) for t in self.sets], np.int64)
        tokens = np.concatenate(self.sets) if members else np.empty(0, np.uint64)
        order = np.argsort(tokens, kind="stable")
        self.tokens = tokens[order]
        self.owners = np.repeat(np.arange(len(members), dtype=np.int32), self.sizes)[order]
        self.percent = percent

    def linked(self, tokens: np.ndarray) -> np.ndarray:
        """Members whose similarity with the set reaches the threshold."""
        low, high = np.searchsorted(self.tokens, tokens), np.searchsorted(self.tokens, tokens, "right")
        counts = high - low
        at = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        shared = np.bincount(self.owners[at], minlength=len(self.ids))
        return np.flatnonzero(100 * shared >= self.percent * (self.sizes + len(tokens) - shared))

    def connect(self) -> Iterator[tuple[int, int]]:
        """One link from every member to the first one of its component, all links considered.

        Members that no earlier one has reached are compared with all. Two others can only
        add something if they lie in different components, so those of the largest one
        needn't be compared.
        """
        self.first = np.arange(len(self.ids))
        reached, compared = np.zeros(len(self.ids), bool), np.zeros(len(self.ids), bool)
        for i in range(len(self.ids)):
            if not reached[i]:
                reached |= self._join(i)
                compared[i] = True
        if len(self.ids):
            largest = np.bincount(self.first).argmax()
            for i in np.flatnonzero((self.first != largest) & ~compared):
                self._join(i)
        yield from ((self.ids[i], self.ids[f]) for i, f in enumerate(self.first) if i != f)

    def _join(self, i: int) -> np.ndarray:
        """Merge the components of all members similar to member ``i``, and tell which these are."""
        similar = np.zeros(len(self.ids), bool)
        similar[self.linked(self.sets[i])] = True
        similar[i] = True
        merged = np.unique(self.first[similar])
        if len(merged) > 1:
            self.first[np.isin(self.first, merged)] = merged[0]
        return similar

    def visit(self, node: int, tokens: np.ndarray) -> Iterator[tuple[int, int]]:
        """One link from a document outside to each component with a member similar to it."""
        yield from ((node, self.ids[f]) for f in np.unique(self.first[self.linked(tokens)]))


def _mark() -> Column:
    """Bit of a document in the filter; others may share it."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(MARKS)) + 1


def _marks(ids: DataFrame) -> np.ndarray:
    """Filter of a fixed size with the bits of all ``doc_id`` of ``ids`` set."""
    found = (ids.groupBy(F.bitmap_bucket_number(_mark()).alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(_mark())).alias("bits")).toArrow())
    marks = np.zeros((MARKS >> 15, 1 << 12), np.uint8)
    for bucket, bits in zip(found["bucket"].to_pylist(), found["bits"].to_pylist(), strict=True):
        marks[bucket - 1] = np.frombuffer(bits, np.uint8)
    return marks.ravel()


def _packed(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """``(doc_id, size, text)`` of the documents in ``ids`` and a few others.

    Texts travel to their groups compressed; they are most of what the join moves.
    """
    marks = texts.sparkSession.sparkContext.broadcast(_marks(ids))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = batch.column(2).to_numpy() - 1
            batch = batch.filter(pa.array((marks.value[bit >> 3] >> (bit & 7) & 1).astype(bool)))
            held = [t.as_py() for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(map(len, held), pa.int32()), pa.array(
                [pa.compress(t, "zstd", asbytes=True) for t in held], pa.binary())], ["doc_id", "size", "text"])

    return texts.select("doc_id", "text", _mark()).mapInArrow(pack, "doc_id long, size int, text binary")


def _open_groups(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Rows sorted by group, members first: ``(grp, visitor, node, size, text)``; gives ``(node, root)``."""
    key, members, block, edges = None, [], None, []

    def close() -> None:
        nonlocal block
        if block is None:
            block = Block(members, percent)
            edges.extend(block.connect())

    for batch in batches:
        for grp, visitor, node, size, text in zip(*(c.to_pylist() for c in batch.columns[:4]), batch.column(4), strict=True):
            if grp != key:
                close()
                key, members, block = grp, [], None
            tokens = shingles(pa.decompress(text.as_buffer(), size, "zstd", asbytes=True)) if size else NO_SHINGLES
            if set_id(tokens) != node:  # another row with the same document id
                continue
            if visitor:
                close()
                edges.extend(block.visit(node, tokens))
            else:
                members.append((node, tokens))
        if edges:
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*edges, strict=True)], ["node", "root"])
            edges.clear()
    close()
    if edges:
        yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*edges, strict=True)], ["node", "root"])


def link_documents(docs: DataFrame, percent: int = 80, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of every row of ``docs``.

    A document's set holds its distinct shingles of five lower-cased words (all words,
    if fewer). Two documents link when their intersection is at least ``percent`` of
    their union; ``component_id`` is the smallest id that links reach. Texts that are
    null or without words have no shingles and link with nothing. Rows with a null id
    keep it and take no part in links. Repeated rows repeat in the result.
    """
    texts = text_batches(docs).select(F.col(f"`{id_col}`").cast("long").alias("doc_id"),
                        F.coalesce(F.col(f"`{text_col}`"), F.lit("")).cast("binary").alias("text"))
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(texts.select("text")))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = set()
        for batch in batches:
            sizes, nodes, rare = [], [], []
            for doc_id, text in zip(*batch.columns, strict=True):
                tokens = shingles(text.as_py())
                node = set_id(tokens) if len(tokens) else None
                # Exact copies are one node, so one of them speaks for all that a task meets.
                speaks = node is not None and doc_id.is_valid and node not in met
                if speaks:
                    met.add(node)
                sizes.append(len(tokens))
                nodes.append(node)
                rare.append(rarest(tokens, common.value, percent) if speaks else NO_SHINGLES)
            ends = np.cumsum([0, *map(len, rare)], dtype=np.int32)
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.ListArray.from_arrays(
                ends, np.concatenate([NO_SHINGLES, *rare]).view(np.int64))], ["doc_id", "n", "node", "rare"])

    sets = materialize(texts.mapInArrow(describe, "doc_id long, n long, node long, rare array<long>"), "sets")
    nodes = sets.where("node is not null and doc_id is not null").groupBy("node", "n").agg(F.min("doc_id").alias("doc_id"))
    by_token = Window.partitionBy("token")
    shared = (sets.select("node", F.explode("rare").alias("token"))
              .withColumns({"first": F.min("node").over(by_token), "last": F.max("node").over(by_token)})
              .where("first <> last").select("node", "token", "first").distinct())
    # Back to one row per text, in the group of the node that it shares most with.
    held = (shared.repartition("node").groupBy("node")
            .agg(F.mode("first", True).alias("own"), F.collect_list("token").alias("tokens"))
            .join(nodes, "node").where(F.size("tokens") >= _shared_at_least(F.col("n"), percent)))
    edges = _group_edges(texts, materialize(held, "held"), percent)
    found = connected_components(edges)
    smallest = sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("low"))
    rooted = smallest.join(found, "node", "left").withColumn("root", F.coalesce("root", "node"))
    component = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    return (sets.join(rooted.join(component, "root").select("node", "component_id"), "node", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def _group_edges(texts: DataFrame, held: DataFrame, percent: int) -> DataFrame:
    """Links found by opening every group whose token union a document's rare shingles meet."""
    tokens = held.select("node", "n", "own", F.explode("tokens").alias("token"))
    matrix = (tokens.groupBy("token", F.col("own").alias("grp"))
              .agg(F.min("n").alias("least"), F.max("n").alias("most"), (F.count("*") > 1).alias("several")))
    # Of two groups, the documents of the higher one visit the lower one: each pair meets once.
    near = (tokens.join(matrix, "token").where("grp < own or grp = own and several")
            .where((100 * F.col("n") >= percent * F.col("least")) & (100 * F.col("most") >= percent * F.col("n")))
            .groupBy("node", "n", "own", "grp").count()
            .where(F.col("count") >= _shared_at_least(F.col("n"), percent)).select("node", "own", "grp"))
    near = materialize(near, "near")
    # Documents that share too little with the others of their group only go there to meet visitors.
    groups = held.select("node", F.col("own").alias("grp"), "n")
    hosts = groups.join(near.where("grp < own").select("grp"), "grp", "left_semi").select("node", "grp")
    opened = (near.select("node", "grp").union(hosts).distinct().join(held.select("node", "doc_id", "own"), "node")
              .withColumn("visitor", F.col("grp") < F.col("own")))
    # Very large groups are split; a document of such a group visits the parts below its own.
    sizes = (groups.groupBy("grp").agg(F.sum("n").alias("total"))
             .withColumn("parts", F.ceil(F.col("total") / BLOCK_SHINGLES)).drop("total"))
    part = F.pmod("node", "parts")
    parts = (opened.join(sizes, "grp")
             .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("visitor"), F.col("parts") - 1).otherwise(part))))
             .withColumn("visitor", F.col("visitor") | (part != F.col("part")))
             .select("doc_id", "node", "visitor", F.xxhash64("grp", "part").alias("grp")))
    parts = materialize(parts, "parts")
    # A document alone in its group has nothing to be compared with, so its text stays where it is.
    busy = parts.groupBy("grp").count().where("count > 1").select("grp")
    parts = parts.join(busy, "grp", "left_semi")
    placed = (parts.join(_packed(texts, parts), "doc_id").select("grp", "visitor", "node", "size", "text")
              .repartition("grp").sortWithinPartitions("grp", "visitor"))
    return placed.mapInArrow(lambda batches: _open_groups(batches, percent), "node long, root long")


def drop_near_duplicates(docs: DataFrame, percent: int = 80, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with one row, that of the smallest id, of each linked group.

    Every row counts by itself, so ids may repeat or be null; rows without words all stay.
    """
    numbered = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered", "zstd")
    links = link_documents(numbered, percent, "_row", text_col).withColumnRenamed("doc_id", "_row")
    order = F.struct(F.col(f"`{id_col}`").isNull().alias("missing"), F.col(f"`{id_col}`").alias("id"), "_row")
    ids = numbered.select("_row", order.alias("order"))
    kept = links.join(ids, "_row").groupBy("component_id").agg(F.min("order").alias("order")).select("order._row")
    return numbered.join(kept, "_row", "left_semi").select(*(F.col(f"`{c}`") for c in docs.columns))
