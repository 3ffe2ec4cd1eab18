"""Credentials in texts, found by regular expressions behind a trigram index.

From each rule's expression a Boolean query over trigrams is derived: which
literal strings must occur, one of several at a time.  An inverted index holds
the documents of every trigram that some query asks for; intersecting its lists
leaves the few documents that a rule can match, and only these are searched.  A
rule without mandatory trigrams, such as a long run of hexadecimal digits,
searches every document.  All of it runs as built-in column expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairforge.llm.common import broadcast_if_small, each_in_turn, materialise, with_plain_names

parser = re._parser


@dataclass(frozen=True)
class SecretRule:
    """An expression, and how long the match, or one of its groups, has to be."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    # A key without an end goes on to the end of the text.
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?s:.*?)(?:-----END [A-Z ]{0,20}PRIVATE KEY-----|\Z)"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def required_strings(pattern: str) -> list[set[str]]:
    """Sets of lower-case strings; a matching text holds one string of every set.

    Strings under three letters say nothing about trigrams and are left out.
    """
    clauses: list[set[str]] = []

    def keep(strings: set[str]) -> None:
        if strings and min(map(len, strings)) >= 3:
            clauses.append({s for s in strings if not any(t in s for t in strings - {s})})

    def walk(items) -> set[str] | None:
        """The strings that the items can match, or None if they are not a short list."""
        run, exact = {""}, True
        for name, value in items:
            found = None
            if str(name) == "LITERAL":
                found = {chr(value).lower()}
            elif str(name) == "IN" and len(value) <= 8 and all(str(n) == "LITERAL" for n, _ in value):
                found = {chr(v).lower() for _, v in value}
            elif str(name) == "SUBPATTERN":
                found = walk(value[-1])
            elif str(name) == "BRANCH":
                mark = len(clauses)
                options = [walk(option) for option in value[1]]
                del clauses[mark:]  # what one alternative asks for binds no other
                found = set().union(*options) if all(o is not None for o in options) else None
            elif str(name) == "MAX_REPEAT":
                low, high, inner = value
                if low == high == 1:
                    found = walk(inner)
                elif (low, high) == (0, 1):
                    mark = len(clauses)
                    found = walk(inner)
                    del clauses[mark:]
                    found = found and found | {""}
            if found is not None and len(run) * len(found) <= 64:
                run = {a + b for a in run for b in found}
            else:
                keep(run)
                keep(found or set())
                run, exact = {""}, False
        if not exact:
            keep(run)
        return run if exact else None

    keep(walk(parser.parse(pattern)) or set())
    return clauses


def trigrams(text: str) -> list[str]:
    """Trigrams that together cover the text."""
    return sorted({text[i : i + 3] for i in (*range(0, len(text) - 2, 3), len(text) - 3)})


def indexed_rules(docs: DataFrame, rules: tuple[SecretRule, ...], id_col: str, text_col: str) -> DataFrame:
    """(indexed_id, kinds): the rules whose trigram queries each document satisfies."""
    queries = {r.kind: required_strings(r.pattern) for r in rules}
    asked = sorted({g for clauses in queries.values() for clause in clauses for s in clause for g in trigrams(s)})
    lower = docs.select(F.col(id_col).alias("indexed_id"), F.lower(F.col(text_col)).alias("lower"))
    # A filter over the list keeps the compiled code small, however many trigrams the rules ask for.
    present = F.filter(F.array(*map(F.lit, asked)), lambda g: F.contains("lower", g))
    postings = lower.select("indexed_id", F.explode(present).alias("trigram"))
    held = postings.groupBy("indexed_id").agg(F.collect_set("trigram").alias("held"))

    def holds(text: str) -> Column:
        return F.forall(F.array(*map(F.lit, trigrams(text))), lambda g: F.array_contains("held", g))

    def satisfied(clauses: list[set[str]]) -> Column:
        return reduce(Column.__and__, [reduce(Column.__or__, [holds(s) for s in sorted(clause)]) for clause in clauses])

    kinds = F.array_compact(F.array(*[F.when(satisfied(c), F.lit(k)) for k, c in queries.items() if c]))
    return held.select("indexed_id", kinds.alias("kinds")).filter(F.size("kinds") > 0)


def matches(text: Column, rule: SecretRule, order: int) -> Column:
    """Sorted structs (start, order, end, kind) of a rule's matches in code points, ends exclusive."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"),
    )
    span_type = "struct<start:int,order:int,end:int,kind:string>"

    def span(at: Column, part: Column) -> tuple[Column, Column]:
        start = at + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        found = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return end, F.when(F.length(part["part"]) >= max(1, rule.least), found)

    found = F.array_compact(each_in_turn(parts, span_type, span))
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast(f"array<{span_type}>"))


def find_secrets(
    docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text", into: str = "secrets"
) -> DataFrame:
    """``docs`` with a column of (start, order, end, kind) structs, sorted, for every whole text.

    Positions count code points, and ends are exclusive.  Matches of one rule
    never overlap; those of different rules may.  A null or empty text has an
    empty list.  Rows that share an id, or have none, are searched each by
    itself.  An input column named like ``into`` is replaced; an empty table
    gives an empty result.
    """
    return with_plain_names(docs, (id_col, text_col), lambda d, i, t: _find(d, rules, i, t, into))


def _find(docs: DataFrame, rules: tuple[SecretRule, ...], id_col: str, text_col: str, into: str) -> DataFrame:
    index = materialise(indexed_rules(docs, rules, id_col, text_col), "secret-candidates")
    text, kinds = F.coalesce(F.col(text_col), F.lit("")), F.col("kinds__")
    index = broadcast_if_small(index.withColumnRenamed("kinds", "kinds__"))
    nothing = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    found = [
        F.when(F.array_contains(kinds, rule.kind), matches(text, rule, i)).otherwise(nothing) if required_strings(rule.pattern) else matches(text, rule, i)
        for i, rule in enumerate(rules)
    ]
    joined = docs.join(index, docs[id_col].eqNullSafe(F.col("indexed_id")), "left")
    return joined.select(*[docs[c] for c in docs.columns], F.array_sort(F.concat(*found)).alias(into))


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``docs`` with each secret replaced by ``[secret]``; overlapping ones are replaced together."""
    return with_plain_names(docs, (id_col, text_col), lambda d, i, t: _redact(d, i, t, rules))


def _redact(docs: DataFrame, id_col: str, text_col: str, rules: tuple[SecretRule, ...]) -> DataFrame:
    text = F.col(text_col)

    def cut(at: Column, span: Column) -> tuple[Column, Column]:
        between = F.substring(text, at + 1, span["start"] - at)
        return F.greatest(at, span["end"]), F.when(span["start"] >= at, F.concat(between, F.lit("[secret]"))).otherwise("")

    last = F.array_max(F.transform("secrets__", lambda span: span["end"]))
    redacted = F.concat(F.array_join(each_in_turn(F.col("secrets__"), "string", cut), ""), F.substring(text, last + 1, F.length(text)))
    found = find_secrets(docs, rules, id_col, text_col, "secrets__")
    clean = F.when(F.size("secrets__") > 0, redacted).otherwise(text)
    return found.withColumn(text_col, clean).select(*docs.columns)
