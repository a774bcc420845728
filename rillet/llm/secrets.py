"""Find leaked credentials with a trigram index in front of the regular expressions.

Every rule is a regular expression. From its literal parts a Boolean trigram
query is derived; an inverted index (trigram -> documents) answers it, and only
the candidates are verified with the expression itself. A rule without a
mandatory trigram (a long hexadecimal run) scans every text. All steps are Spark
SQL functions, so no text leaves the JVM.

Defined cases: a null text is searched as an empty one; repeated rows each get
their own result; an empty table gives an empty result; extra columns pass through.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as sre
from re import _parser as sre_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.columns import free_name, matches, replace_spans

SPANS = "array<struct<start:bigint,kind:int,end:bigint>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``min_length`` characters."""

    kind: str
    pattern: str
    group: int
    min_length: int


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    # Runs are maximal, so the length can stand in the expression.
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)


def _literals(tree) -> list[set[str]]:
    """Sets of strings; a match holds a member of each set (lower-cased)."""
    done, current = [], {""}
    for op, arg in tree:
        options = None
        if op is sre.LITERAL:
            options = {chr(arg).lower()}
        elif op is sre.SUBPATTERN or op is sre.BRANCH:
            branches = arg[1] if op is sre.BRANCH else [arg[-1]]
            parts = [_literals(b) for b in branches]
            if all(len(p) == 1 for p in parts) and all(_exact(b) for b in branches):
                options = set().union(*(p[0] for p in parts))
        elif op is sre.MAX_REPEAT and arg[:2] == (0, 1) and _exact(arg[2]):
            options = {""} | _literals(arg[2])[0]
        if options is None:
            done.append(current)
            current = {""}
        else:
            current = {a + b for a, b in product(current, options)}
    return [*done, current]


def _exact(tree) -> bool:
    """Whether the part matches a finite set of literal strings and nothing else."""
    return all(
        op is sre.LITERAL
        or op is sre.SUBPATTERN and _exact(arg[-1])
        or op is sre.BRANCH and all(map(_exact, arg[1]))
        or op is sre.MAX_REPEAT and arg[:2] == (0, 1) and _exact(arg[2])
        for op, arg in tree)


def trigram_query(pattern: str) -> list[list[str]]:
    """OR of ANDs of lower-case trigrams that every match holds; empty if there is none."""
    best: list[list[str]] = []
    for options in _literals(sre_parser.parse(pattern)):
        clauses = [sorted({s[i:i + 3] for i in range(len(s) - 2)}) for s in sorted(options)]
        if all(clauses) and (not best or min(map(len, clauses)) > min(map(len, best))):
            best = clauses
    return best


def index_trigrams(docs: DataFrame, key: str, text: str, trigrams: list[str]) -> DataFrame:
    """Postings ``(trigram, key)`` of the trigrams that the rules can ask for."""
    lowered = F.lower(F.col(text))
    present = F.array_compact(F.array(*(F.when(lowered.contains(t), F.lit(t)) for t in trigrams)))
    return docs.select(key, F.explode(present).alias("trigram"))


def candidates(postings: DataFrame, key: str, rules: list[Rule]) -> DataFrame:
    """``(key, kinds)``: rules whose Boolean query the document's postings satisfy."""
    clauses = [(t, r.kind, n, len(clause)) for r in rules
               for n, clause in enumerate(trigram_query(r.pattern)) for t in clause]
    wanted = postings.sparkSession.createDataFrame(clauses, "trigram string, kind string, clause int, needed int")
    met = (postings.join(F.broadcast(wanted), "trigram")
           .groupBy(key, "kind", "clause", "needed").agg(F.count_distinct("trigram").alias("held"))
           .where("held = needed"))
    return met.groupBy(key).agg(F.collect_set("kind").alias("kinds"))


def match_spans(text: Column, rule: Rule, order: int) -> Column:
    """Leftmost non-overlapping matches as ``(start, kind, end)`` in code points."""
    whole = matches(text, rule.pattern)
    if rule.group:  # the part that counts is that of the same match
        value = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    else:
        value = F.transform(whole, lambda m: m["value"])
    placed = F.arrays_zip(whole.alias("match"), value.alias("value"))
    found = F.filter(placed, lambda p: F.length(p["value"]) >= rule.min_length)
    return F.transform(found, lambda p: F.struct(
        p["match"]["start"].alias("start"), F.lit(order).alias("kind"), p["match"]["end"].alias("end"))).cast(SPANS)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: tuple[Rule, ...] = RULES, spans_col: str = "secret_spans") -> DataFrame:
    """``docs`` with ``spans_col``: every accepted match, by start, then rule order.

    ``kind`` in a span is the rule's position in ``rules``. A column of ``docs`` that is
    called ``spans_col`` gives way.
    """
    key, text, kinds = (free_name(docs, n) for n in ("_secret_key", "_secret_text", "_secret_kinds"))
    # The key of a row is a hash of its id and text: repeated rows share postings, and
    # a chance collision only adds a candidate, which verification then rejects.
    keyed = (docs.withColumn(text, F.coalesce(F.col(f"`{text_col}`"), F.lit("")))
             .withColumn(key, F.xxhash64(F.col(f"`{id_col}`"), F.col(text))))
    indexed = [r for r in rules if trigram_query(r.pattern)]
    trigrams = sorted({t for r in indexed for c in trigram_query(r.pattern) for t in c})
    if indexed:
        found = candidates(index_trigrams(keyed, key, text, trigrams), key, indexed)
        keyed = keyed.join(found.withColumnRenamed("kinds", kinds), key, "left")
    none = F.array().cast(SPANS)
    spans = [F.when(F.array_contains(kinds, r.kind) if r in indexed else F.col(text).rlike(r.pattern),
                    match_spans(F.col(text), r, order)).otherwise(none)
             for order, r in enumerate(rules)]
    return (keyed.withColumn(spans_col, F.array_sort(F.concat(*spans)))
            .drop(key, text, kinds))


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret span replaced by ``mask``; overlapping spans get one mask."""
    text, spans_col = F.col(f"`{text_col}`"), free_name(docs, "secret_spans")
    masked = replace_spans(text, F.col(spans_col), lambda span: F.lit(mask))
    return (find_secrets(docs, id_col, text_col, spans_col=spans_col)
            .withColumn(text_col, F.when(F.size(spans_col) > 0, masked).otherwise(text)).drop(spans_col))


def span_digest(spans: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*(F.lit(r.kind) for r in rules))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
