"""The operators of this subpackage applied to whole tables of a folder.

Each function takes ``(spark, folder)`` and returns a DataFrame; the folder holds
``documents``, ``embeddings``, ``pages``, ``benchmark`` and ``labels`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import (decontaminate, jaccard, main_text, neighbours, packing, personal_data, quality, ranked_search, repeats,
                        secrets, token_alignment, toxicity)
from rillet.sources.tables import read_table

#: Neighbours further than 1/RELAX of the current radius are skipped; see the recall test.
RELAX = 1.15


def _spans_of_kind(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind and digests of the spans."""
    found = secrets.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("secret_spans")
    counts = [_spans_of_kind(spans, k).alias(f"n_{rule.kind}") for k, rule in enumerate(secrets.RULES)]
    digest = secrets.span_digest(spans)
    return found.select("doc_id", *counts, F.sha2(digest, 256).alias("base_sha256"), digest.alias("spans"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return (neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20, relax=RELAX)
            .select("query_id", "rank", "vec_id", "score"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    marked = decontaminate.mark_contamination(
        read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    found = F.col("contamination")
    return marked.select(
        "doc_id", found["n_words"].alias("n_words"), found["n_hit"].alias("n_hit"),
        F.size(found["item_ids"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["item_ids"], ","), 256).alias("items_sha256"),
        (found["n_hit"] > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into windows of 4096 tokens; one row per piece."""
    pieces = packing.pack(read_table(spark, folder, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def default_tokenizer() -> str:
    """Path of the lower-casing word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Chained probabilities of every document: low quality first, then toxic."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    targets = labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    chain = toxicity.train_chain(docs, targets, ["junk", "toxic"])
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), chain, ["junk", "toxic"])
    return scored.select("doc_id", "p_junk", "p_toxic", (F.col("p_toxic") >= 0.5).alias("toxic"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    text = main_text.extract_main_text(read_table(spark, folder, "pages"))
    return text.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def held_out() -> Column:
    """Documents that no model is trained on: one in five, by the CRC of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from labels outside the held-out fifth."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = quality.train_quality(docs, labels.where(~held_out()))
    scored = quality.score_quality(model, docs.select("doc_id", "text"))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_links(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, named by its smallest id."""
    return jaccard.link_documents(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier ones."""
    cut = repeats.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    length = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select("doc_id", length.alias("n_bytes"), (length - F.octet_length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to see where it may come from."""
    return ranked_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def token_alignment_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return (token_alignment.TokenAligner(*files).align(read_table(spark, folder, "documents"))
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, with the terms that disclose it: counts and spans."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("personal_spans")
    by_form = F.filter(spans, lambda s: s["kind"] < len(personal_data.KINDS))
    counts = [_spans_of_kind(spans, n).alias(f"n_{kind.name}") for n, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal_data.span_text(by_form), 256).alias("base_sha256"),
                        personal_data.span_text(spans).alias("spans"))
