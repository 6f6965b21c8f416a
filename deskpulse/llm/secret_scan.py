"""Secrets in whole texts, found with an inverted index of the trigrams that each rule needs."""

from __future__ import annotations

from re import _constants as parts
from re import _parser as parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.joins import join_listed


class Rule(NamedTuple):
    """A kind of secret: a pattern, and the characters that one of its groups must have at least."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Well-known token formats that the base rules don't always cover.
TOKEN_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36}|github_pat_[A-Za-z0-9_]{22,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)
#: Ways to spell a pattern's fixed text that are followed; a pattern with more is searched in every text.
MOST_SPELLINGS = 256


def _spellings(nodes, found: list[tuple[str, ...]]) -> list[tuple[str, ...]]:
    """Extend each spelling, a tuple of unbroken runs of fixed letters, by what the parsed pattern says next."""
    for kind, value in nodes:
        if len(found) > MOST_SPELLINGS:
            return [("",)]
        if kind is parts.LITERAL:
            found = [(*x[:-1], x[-1] + chr(value)) for x in found]
        elif kind is parts.SUBPATTERN:
            found = _spellings(value[-1], found)
        elif kind is parts.BRANCH:
            found = [x for branch in value[1] for x in _spellings(branch, found)]
        elif kind in (parts.MAX_REPEAT, parts.MIN_REPEAT, parts.POSSESSIVE_REPEAT):
            low, high, inner = value
            if (low, high) == (0, 1):
                found = found + _spellings(inner, found)
                continue
            if low:
                found = _spellings(inner, found)
            found = [(*x, "") for x in found]
        elif kind is not parts.AT:
            found = [(*x, "") for x in found]
    return found


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Sets of lower-case trigrams, one of which lies whole in any text that the pattern matches; None if there is no such claim."""
    clauses = {frozenset(run[k : k + 3].lower() for run in x for k in range(len(run) - 2)) for x in _spellings(parser.parse(pattern), [("",)])}
    return None if frozenset() in clauses else sorted((x for x in clauses if not any(y < x for y in clauses)), key=sorted)


def _candidates(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(id, kinds): the rules whose trigram query each text satisfies, from the index's posting lists."""
    clauses = [(trigram, rule.kind, number, len(clause)) for rule in rules for number, clause in enumerate(trigram_query(rule.pattern) or []) for trigram in sorted(clause)]
    trigrams = sorted({x[0] for x in clauses})
    lowered = texts.select("id", F.lower("text").alias("text"))
    postings = lowered.select("id", F.explode(F.array_compact(F.array(*[F.when(F.contains("text", F.lit(x)), F.lit(x)) for x in trigrams]))).alias("trigram"))
    needed = texts.sparkSession.createDataFrame(clauses, "trigram string, kind string, clause int, size int")
    met = (postings.distinct().join(F.broadcast(needed), "trigram").groupBy("id", "kind", "clause", "size").count()
           .where(F.col("count") == F.col("size")))
    return met.groupBy("id").agg(F.collect_set("kind").alias("kinds"))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """The rule's leftmost non-overlapping matches as (start, order, end, kind), less those too short."""
    pattern = F.lit(rule.pattern)
    # Between n matches lie n + 1 gaps; running totals of their lengths give the places.
    pairs = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(F.length(x["value"]) >= max(rule.least, 1), F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda x: x["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + TOKEN_RULES, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(document, secrets) for every row: the whole row as a struct, and its secrets.

    ``secrets`` lists (start, order, end, kind) by start, then by the rules' order; places
    count code points and the end is exclusive. A null text counts as empty and has none.
    Repeated rows and ids, null ids and any other columns are kept as they are.

    A rule is tried only on texts that hold the trigrams it needs; one that needs none is
    tried on all. Only built-in functions run, so texts never leave the JVM.
    """
    rows = documents.select(F.struct("*").alias("document"), F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    indexed = tuple(x for x in rules if trigram_query(x.pattern))
    if indexed:
        kinds = _candidates(rows.select("id", "text"), indexed).select(F.col("id").alias("found_id"), "kinds")
        rows = join_listed(rows, kinds, F.col("id").eqNullSafe(F.col("found_id")), "left")
    found = [F.when(F.array_contains("kinds", rule.kind), spans).otherwise(F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")) if rule in indexed else spans
             for rule, spans in ((rule, _spans(F.col("text"), rule, order)) for order, rule in enumerate(rules))]
    return rows.select("document", F.array_sort(F.flatten(F.array(*found))).alias("secrets"))


def secret_digests(documents: DataFrame) -> DataFrame:
    """Per document: how often each base rule matched, a digest of the base spans, and all spans as text."""
    found = find_secrets(documents)
    base = F.filter("secrets", lambda x: x["order"] < len(BASE_RULES))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def matches(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = [matches(rule.kind) for rule in BASE_RULES]
    return found.select("document.doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def redact_secrets(documents: DataFrame, mark: str = "[SECRET]", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with every secret in their text replaced by ``mark``; rows without one are unchanged."""
    text = F.col("document")[text_column]

    def cut(done: Column, x: Column) -> Column:
        fresh = x["start"] >= done["at"]
        between = F.concat(done["text"], F.substring(text, done["at"] + 1, x["start"] - done["at"]), F.lit(mark))
        return F.struct(F.greatest(x["end"], done["at"]).alias("at"), F.when(fresh, between).otherwise(done["text"]).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    clean = F.aggregate("secrets", start, cut, lambda x: F.concat(x["text"], F.substring(text, x["at"] + 1, F.length(text))))
    found = find_secrets(documents, id_column=id_column, text_column=text_column)
    return found.select(F.when(F.size("secrets") > 0, F.col("document").withField(text_column, clean)).otherwise(F.col("document")).alias("document")).select("document.*")
