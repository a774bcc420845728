"""Find personal data, and the words that reveal whose it is.

Addresses, card and telephone numbers are found by their form. Removing them isn't enough
where other words point to the same person: a name that nearly always stands near one
address discloses it in every text. How much a term tells is measured on the corpus. An
entity's surprisal less its mutual information with a term is what remains uncertain once
the term is known, ``log2(texts with the term / contexts it shares with the entity)`` bits.
Terms that leave little uncertainty are removed, those that leave some are generalised.
All steps are Spark SQL functions, so no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.barrier import once
from rillet.llm.columns import free_name, matches, replace_spans
from rillet.session import materialize

ENTITIES = "array<struct<kind:int,start:bigint,end:bigint,value:string,near:string>>"
SPANS = "array<struct<kind:int,start:bigint,end:bigint>>"
TERM = r"\p{L}{3,}"
CONTEXT = 100  # characters on each side of an entity
REMOVE_BITS = 0.5  # a term that leaves at most so much uncertainty goes
GENERALISE_BITS = 1.5  # one that leaves at most so much keeps its first letter only
MIN_CONTEXTS = 3  # independent contexts without which nothing is concluded


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("bigint") <= 255, F.lit(False)))


def _is_card(value: Column) -> Column:
    """13 to 19 digits whose Luhn sum is divisible by ten."""
    backwards = F.reverse(_digits(value))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(backwards, place, F.lit(1)).cast("int")
        doubled = 2 * digit - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(1), F.length(backwards)), F.lit(0), add)
    return F.length(backwards).between(13, 19) & (total % 10 == 0)


@dataclass(frozen=True)
class Kind:
    """Matches of ``pattern`` that ``accepts``; only texts in which ``hint`` is found are searched."""

    name: str
    pattern: str
    hint: Callable[[Column], Column]
    accepts: Callable[[Column], Column]


_LOCAL = "[A-Za-z0-9._%+-]"
#: A match starts where its first run of characters does, or right after the match before.
KINDS = (
    Kind("email", rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda text: text.contains("@"), lambda value: F.lit(True)),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda text: text.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"), _is_ip),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++",
         lambda text: text.rlike(r"[0-9](?:[\x20-]?[0-9]){12}"), _is_card),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda text: text.contains("+"), lambda value: F.length(_digits(value)).between(9, 15)),
)
REVEALING, HINTING = len(KINDS), len(KINDS) + 1
NAMES = (*(k.name for k in KINDS), "revealing", "hinting")


def _entities_of(number: int, kind: Kind, text: Column) -> Column:
    accepted = F.filter(matches(text, kind.pattern, CONTEXT), lambda m: kind.accepts(m["value"]))
    labelled = F.transform(accepted, lambda m: F.struct(
        F.lit(number).alias("kind"), *(m[c].alias(c) for c in ("start", "end", "value", "near"))))
    return F.when(kind.hint(text), labelled).otherwise(F.array().cast(ENTITIES))


def entities(text: Column) -> Column:
    """``(kind, start, end, value, near)`` of the data found by form, by kind, then start."""
    return F.concat(*(_entities_of(n, kind, text) for n, kind in enumerate(KINDS)))


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def shared_contexts(found: DataFrame) -> DataFrame:
    """``entity, term, shared``: in how many contexts of an entity a term stands.

    ``found`` has the column ``entity`` of :func:`entities` rows. Equal contexts count once.
    Near copies of one text are hardly independent either: contexts count as many as their
    words vary, ``n * sum(shared) / sum(shared^2)`` for n contexts, which is about one for copies.
    """
    near = F.regexp_replace("entity.near", r"\S*[0-9@]\S*", " ")  # other entities are no terms
    contexts = (found.select(F.xxhash64("entity.kind", F.lower("entity.value")).alias("entity"), _terms(near).alias("terms"))
                .where(F.size("terms") > 0).distinct())
    # The empty term stands for the context itself, so its count is that of the contexts.
    shared = materialize(contexts.select("entity", F.explode(F.concat("terms", F.array(F.lit("")))).alias("term"))
                         .groupBy("entity", "term").agg(F.count("*").alias("shared")), "shared-contexts")
    term, n = F.col("term") != "", F.col("shared")
    independent = (shared.groupBy("entity")
                   .agg(F.max(F.when(~term, n)).alias("n"), F.sum(F.when(term, n)).alias("total"),
                        F.sum(F.when(term, n * n)).alias("squares"))
                   .where(F.col("n") * F.col("total") >= MIN_CONTEXTS * F.col("squares")).select("entity"))
    return shared.where(term & (n >= MIN_CONTEXTS)).join(independent, "entity", "left_semi")


def disclosing_terms(texts: DataFrame) -> DataFrame:
    """``text_key, removed, generalised``: the terms of each text that tell too much, by the text's hash.

    ``texts`` has the columns ``text`` and ``found``. Equal texts count once.
    """
    shared = materialize(shared_contexts(texts.select(F.explode("found").alias("entity"))), "candidate-terms")
    candidates = shared.select("term").distinct()
    held = materialize(texts.select(F.xxhash64("text").alias("text_key"), F.explode(_terms(F.col("text"))).alias("term"))
                       .join(candidates, "term").distinct(), "held-terms")
    bits = F.log2(F.col("texts") / F.col("shared"))
    disclosing = (shared.join(held.groupBy("term").agg(F.count("*").alias("texts")), "term")
                  .groupBy("term").agg(F.min(bits).alias("bits")).where(F.col("bits") <= GENERALISE_BITS))
    removed = F.col("bits") <= REMOVE_BITS
    return (held.join(disclosing, "term").groupBy("text_key")
            .agg(F.collect_list(F.when(removed, F.col("term"))).alias("removed"),
                 F.collect_list(F.when(~removed, F.col("term"))).alias("generalised")))


def find_personal_data(docs: DataFrame, text_col: str = "text", spans_col: str = "personal_spans") -> DataFrame:
    """``docs`` with ``spans_col``: ``(kind, start, end)`` of all personal data, by kind, then start.

    ``kind`` is a position in ``NAMES``: data found by form, then terms that disclose it.
    A null text is searched as an empty one and has no spans. Repeated rows each get their
    spans, but count once in the corpus. An empty table stays empty. Other columns pass
    through; one that is called ``spans_col`` gives way.
    """
    text, found, key = (free_name(docs, n) for n in ("text_", "found_", "key_"))
    searched = docs.withColumn(text, F.coalesce(F.col(f"`{text_col}`"), F.lit("")))
    searched = searched.select("*", once(F.struct(entities(F.col(text)).alias(found))))
    terms = disclosing_terms(searched.select(F.col(text).alias("text"), F.col(found).alias("found")))
    removed, generalised = (free_name(docs, n) for n in ("removed_", "generalised_"))
    terms = terms.select(F.col("text_key").alias(key), F.col("removed").alias(removed), F.col("generalised").alias(generalised))
    words = matches(F.col(text), TERM)

    def spans(kind: int, chosen: str) -> Column:
        held = F.filter(words, lambda m: F.array_contains(chosen, F.lower(m["value"])))
        return F.when(F.size(chosen) > 0, F.transform(held, lambda m: F.struct(F.lit(kind), m["start"], m["end"])).cast(SPANS)
                      ).otherwise(F.array().cast(SPANS))

    by_form = F.transform(found, lambda m: F.struct(m["kind"], m["start"], m["end"])).cast(SPANS)
    return (searched.withColumn(key, F.xxhash64(text)).join(terms, key, "left")
            .withColumn(spans_col, F.concat(by_form, spans(REVEALING, removed), spans(HINTING, generalised)))
            .select(*(F.col(f"`{c}`") for c in docs.columns if c.lower() != spans_col.lower()), spans_col))


def sanitise(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data replaced: ``[email]``, ``[removed]``, or a term's first letter and a dot.

    Where spans overlap, the first one is replaced and hides the others' shares. Texts without
    personal data stay as they are, null included.
    """
    spans_col = free_name(docs, "personal_spans")
    text = F.col(f"`{text_col}`")
    labels = F.array(*(F.lit(f"[{n}]") for n in NAMES[:REVEALING]), F.lit("[removed]"))
    ordered = F.array_sort(F.transform(spans_col, lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def label(span: Column) -> Column:
        initial = F.concat(F.substring(text, (span["start"] + 1).cast("int"), F.lit(1)), F.lit("."))
        return F.when(span["kind"] == HINTING, initial).otherwise(F.get(labels, span["kind"]))

    return (find_personal_data(docs, text_col, spans_col)
            .withColumn(text_col, F.when(F.size(spans_col) > 0, replace_spans(text, ordered, label)).otherwise(text))
            .drop(spans_col))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*map(F.lit, NAMES))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
