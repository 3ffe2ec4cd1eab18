"""Quality rules that vote, weighed by how reliable they prove to be.

Each rule looks at a few counts of a text and votes good or bad, or abstains.
No labels are needed: expectation-maximisation finds how often each rule votes
each way on good and on bad texts, from how the rules agree over all documents.
A text's votes then give the probability that it is good.  Only the counts of
vote combinations reach the driver, at most three to the power of the number of
rules.  All work on texts runs as built-in column expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairforge.llm.common import materialise

BAD, NO_VOTE, GOOD = 0, 1, 2
#: How often a rule is first thought to vote bad, not at all, and good: on bad texts, and on good ones.
FIRST_BELIEF = ((0.25, 0.05, 0.7), (0.01, 0.14, 0.85))


@dataclass(frozen=True)
class VotingRule:
    """SQL conditions over the counts of :func:`text_counts`: when the rule votes bad, and else when good."""

    name: str
    bad: str
    good: str


RULES = (
    VotingRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols <= 0.01 * n_words"),
    VotingRule("repeated words", "n_repeat_words > 0.4 * n_words", "n_repeat_words <= 0.1 * n_words"),
    VotingRule("capitals", "n_capitals > 0.4 * word_chars", "n_capitals BETWEEN 0.002 * word_chars AND 0.1 * word_chars"),
    VotingRule("exclamations", "n_exclamations > 0.1 * n_words", "n_exclamations <= 0.02 * n_words"),
    VotingRule("word length", "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words", "word_chars BETWEEN 3 * n_words AND 10 * n_words"),
    VotingRule("repeated lines", "n_dup_lines > 0.5 * n_lines", "n_dup_lines = 0 AND n_lines > 1"),
)


def text_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and what the rules look at, for every whole text.

    Words end at ASCII white space.  ``n_repeat_words`` counts the words inside
    three-word windows that the text holds twice or more; ``n_dup_lines`` the
    lines with a word that equal an earlier one.
    """
    text, n = F.col("text"), F.size("words")

    def only(characters: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))

    def neighbours(values: str, join: Callable[[Column, Column], Column]) -> Column:
        return F.zip_with(values, F.slice(values, 2, F.size(values)), join)

    counted = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).select(
        "id",
        F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        (F.length(text) - only(r"\x20\x09-\x0D")).alias("word_chars"),
        only("#*$%&|<>").alias("n_symbols"),
        only(r"\p{Lu}").alias("n_capitals"),
        only("!").alias("n_exclamations"),
    )
    # Sorting a text's windows puts equal ones side by side, so a text costs little more than its length.
    places = F.sequence(F.lit(0), n)
    shifted = [F.slice(of, at, F.greatest(n - 2, F.lit(0))).alias(name) for name, of, at in (("a", "words", 1), ("b", "words", 2), ("c", "words", 3), ("at", places, 1))]
    windows = counted.withColumn("windows", F.sort_array(F.arrays_zip(*shifted)))
    same = neighbours("windows", lambda x, y: F.when((x["a"] == y["a"]) & (x["b"] == y["b"]) & (x["c"] == y["c"]), F.array(x["at"], y["at"])))
    starts = windows.withColumn("starts", F.sort_array(F.array_distinct(F.flatten(F.array_compact(same)))))
    covered = neighbours("starts", lambda x, y: F.coalesce(F.least(y - x, F.lit(3)), F.lit(3)))
    return starts.select(
        "id",
        n.cast("long").alias("n_words"),
        *[F.col(c).cast("long").alias(c) for c in ("word_chars", "n_symbols", "n_capitals", "n_exclamations")],
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0), lambda x, y: x + y).cast("long").alias("n_repeat_words"),
    )


def _vote(rule: VotingRule) -> Column:
    return F.when(F.expr(rule.bad), BAD).when(F.expr(rule.good), GOOD).otherwise(NO_VOTE)


def estimate_weights(combinations: dict[tuple[int, ...], int], rounds: int = 500) -> list[tuple[float, ...]]:
    """What each rule's votes add to the log-odds of a good text.

    ``combinations`` tells how many texts drew each combination of votes.  Good
    and bad texts count as equally likely before any vote, and the first belief
    weighs as much as the texts themselves, at every size: rules that agree
    with each other can't turn the meaning of the other rules' votes round.
    """
    rules = len(next(iter(combinations), ()))
    belief = sum(combinations.values()) / 2
    weights = [tuple(log(good / bad) for bad, good in zip(*FIRST_BELIEF))] * rules
    for _ in range(rounds):
        votes = [[[belief * p for p in pair] for pair in zip(*FIRST_BELIEF)] for _ in range(rules)]
        texts = [belief, belief]
        for combination, n in combinations.items():
            good = 1 / (1 + exp(-sum(w[v] for w, v in zip(weights, combination))))
            for is_good, part in ((0, n * (1 - good)), (1, n * good)):
                texts[is_good] += part
                for counts, vote in zip(votes, combination):
                    counts[vote][is_good] += part
        found = [tuple(log(good / texts[1]) - log(bad / texts[0]) for bad, good in counts) for counts in votes]
        moved = max((abs(a - b) for old, new in zip(weights, found) for a, b in zip(old, new)), default=0.0)
        weights = found
        if moved < 1e-9:
            break
    return weights


def judge_quality(
    docs: DataFrame, rules: tuple[VotingRule, ...] = RULES, least: float = 0.5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, counts, base_failed, probability, kept) of every document.

    Texts under 50 words, or with more than half of their words in repeated
    windows, fail whatever the rules say; the others stay if they are good with
    a probability of at least ``least``.  A null text counts as an empty one.
    Repeated rows and null ids are judged each by itself; an empty table gives
    an empty result.
    """
    votes = [f"vote_{i}" for i in range(len(rules))]
    counted = materialise(text_counts(docs, id_col, text_col).select("*", *[_vote(r).alias(v) for r, v in zip(rules, votes)]), "text-counts")
    combinations = {tuple(r[v] for v in votes): r["texts"] for r in counted.groupBy(*votes).agg(F.count(F.lit(1)).alias("texts")).collect()}
    odds = F.lit(0.0)
    for vote, weight in zip(votes, estimate_weights(combinations)):
        odds = odds + F.element_at(F.array(*map(F.lit, weight)), F.col(vote) + 1)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = counted.withColumn("base_failed", failed).withColumn("probability", 1 / (1 + F.exp(-odds)))
    return judged.withColumn("kept", ~failed & (F.col("probability") >= least)).drop(*votes).withColumnRenamed("id", id_col)


def keep_good_texts(docs: DataFrame, rules: tuple[VotingRule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that the rules turn down; of rows that share an id, all stay if one does.

    Rows without an id can't be found again and go.
    """
    kept = judge_quality(docs, rules, id_col=id_col, text_col=text_col).filter("kept")
    return docs.join(kept.select(id_col).distinct(), id_col, "left_semi").select(*docs.columns)
