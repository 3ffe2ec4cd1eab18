"""Toxicity scores from a learned lexicon, misspellings included.

Words and word stems that stand out in texts labelled toxic form a trie.  A
Levenshtein automaton runs over this trie: it reads a word letter by letter and
follows all branches that are still within the allowed edits, so a misspelled
term is found without listing its variants.  States are built when first
needed, and most words leave the automaton after two or three letters.

A term inside quotation marks may be reported speech, so a window of words
around each hit decides how much it counts.  A calibration on labelled texts
turns the hits of a whole text into a probability.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from pairforge.llm.common import materialise
from pairforge.llm.fitting import fit_logistic, labelled_sample, logistic
from pairforge.llm.shingles import mix, shingle_hashes, word_hashes

#: Labelled documents of each class that the lexicon is learned from at most.
SAMPLE_PER_CLASS = 5000
#: Log-likelihood by which a term must stand out (about one in 200,000 by chance).
EVIDENCE = 12.0
#: Entries of the lexicon at most, those with the most evidence first.
LEXICON_TERMS = 20_000
STEM_LETTERS = range(4, 8)
#: Words on either side of a hit that are searched for quotation marks.
CONTEXT_WORDS = 12
QUOTED_WEIGHT = 0.25
OPENING, CLOSING = "\"“„«‘»", "\"”“»’«"
REMEMBERED_WORDS = 1_000_000


def allowed_edits(length: int, stem: bool) -> int:
    """Edits that a term of this length may be away; short ones must match exactly."""
    return 0 if length < (7 if stem else 5) else 1 if length < 9 else 2


class LexiconAutomaton:
    """Finds words within a few edits of a lexicon's words, or of its stems' first letters."""

    def __init__(self, words: list[str], stems: list[str]):
        self._next: list[dict[str, int]] = [{}]
        self._edits, self._word, self._stem = [0], [-1], [-1]
        for terms, ends, stem in ((words, self._word, False), (stems, self._stem, True)):
            for term in terms:
                node, most = 0, allowed_edits(len(term), stem)
                self._edits[0] = max(self._edits[0], most)
                for letter in term:
                    if letter not in self._next[node]:
                        self._next[node][letter] = len(self._next)
                        self._next.append({})
                        for values in (self._edits, self._word, self._stem):
                            values.append(-1)
                    node = self._next[node][letter]
                    self._edits[node] = max(self._edits[node], most)
                ends[node] = most
        self._steps: dict[tuple, dict[str, tuple]] = {}
        self._start = self._skip({0: 0})

    def _skip(self, reached: dict[int, int]) -> tuple:
        """Add the nodes reached by leaving out letters of a term."""
        todo = list(reached.items())
        while todo:
            node, edits = todo.pop()
            for child in self._next[node].values():
                if edits < self._edits[child] and reached.get(child, 99) > edits + 1:
                    reached[child] = edits + 1
                    todo.append((child, edits + 1))
        return tuple(sorted(reached.items()))

    def _step(self, state: tuple, letter: str) -> tuple:
        reached: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits <= self._edits[node] and edits < reached.get(node, 99):
                reached[node] = edits

        for node, edits in state:
            reach(node, edits + 1)  # a letter too many
            for there, child in self._next[node].items():
                reach(child, edits + (there != letter))
        return self._skip(reached)

    def distance(self, word: str) -> int:
        """Edits from the nearest term, or -1 when none is near enough."""
        state, best = self._start, 99
        for letter in word:
            steps = self._steps.setdefault(state, {})
            if (after := steps.get(letter)) is None:
                after = steps[letter] = self._step(state, letter)
            state = after
            if not state:
                break
            for node, edits in state:
                if edits <= self._stem[node]:
                    best = min(best, edits)
        for node, edits in state:
            if edits <= self._word[node]:
                best = min(best, edits)
        return -1 if best == 99 else best


class HitCounter:
    """Counts a text's exact and misspelled terms, quoted and not."""

    def __init__(self, words: list[str], stems: list[str]):
        self._distance = LexiconAutomaton(words, stems).distance
        self._clean: set[str] = set()
        self._hits: dict[str, int] = {}

    def __call__(self, text: str | None) -> list[float]:
        """[exact, misspelled, words]; quoted terms count as ``QUOTED_WEIGHT``."""
        words = (text or "").lower().split()
        if len(self._clean) > REMEMBERED_WORDS:
            self._clean.clear()
        found = {}
        for word in set(words).difference(self._clean):
            if (distance := self._hits.get(word)) is None:
                distance = self._distance(word.strip("\"“”„«»‘’'.,;:!?()[]*_-#$%&"))
                if distance < 0:
                    self._clean.add(word)
                    continue
                if len(self._hits) < REMEMBERED_WORDS:
                    self._hits[word] = distance
            found[word] = distance
        counts = [0.0, 0.0, float(len(words))]
        if found:
            for at, word in enumerate(words):
                if word in found:
                    counts[found[word] > 0] += QUOTED_WEIGHT if _quoted(words, at) else 1.0
        return counts


def _quoted(words: list[str], at: int) -> bool:
    """Whether a quotation opens at or before a word and closes at or after it, within the window."""
    before = words[max(0, at - CONTEXT_WORDS) : at + 1]
    opened = next((i for i in range(len(before) - 1, -1, -1) if before[i][0] in OPENING), -1)
    if opened < 0 or any(w.rstrip(".,;:!?")[-1:] in CLOSING and len(w) > 1 for w in before[opened:-1]):
        return False
    return any(w.rstrip(".,;:!?")[-1:] and w.rstrip(".,;:!?")[-1] in CLOSING for w in words[at : at + CONTEXT_WORDS + 1])


def _inputs(hits: np.ndarray) -> np.ndarray:
    exact, near, words = hits[:, 0], hits[:, 1], hits[:, 2] + 50
    return np.stack(
        [np.minimum(exact, 1), np.log1p(exact), np.log1p(near), 100 * near / words, np.log(words) / 8, np.ones(len(hits))], axis=1
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of words and stems, and the calibration's coefficients."""

    words: tuple[str, ...]
    stems: tuple[str, ...]
    weights: tuple[float, ...]

    def hits(self, text: Column) -> Column:
        """[exact terms, misspelled terms, words] of a whole text."""
        words, stems = list(self.words), list(self.stems)

        @F.pandas_udf("array<double>")
        def count(texts: pd.Series) -> pd.Series:
            return pd.Series([*map(_counter(tuple(words), tuple(stems)), texts)])

        return count(text)

    def score(self, text: Column) -> Column:
        """Probability from 0 to 1 that a text is toxic; a null text counts as empty."""
        words, stems, weights = self.words, self.stems, np.array(self.weights)

        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            hits = [*map(_counter(words, stems), texts)]
            return pd.Series(logistic(_inputs(np.array(hits, float).reshape(-1, 3)) @ weights))

        return score(text)


_counters: dict[tuple, HitCounter] = {}


def _counter(words: tuple[str, ...], stems: tuple[str, ...]) -> HitCounter:
    """One counter for each lexicon and Python worker, so that known words stay known between batches."""
    if (words, stems) not in _counters:
        _counters.clear()
        _counters[words, stems] = HitCounter(list(words), list(stems))
    return _counters[words, stems]


@F.pandas_udf(ArrayType(LongType()))
def _smallest_runs(texts: pd.Series) -> pd.Series:
    """The smallest hash of a text's three-word runs under each of four hash functions."""
    seeds = np.arange(1, 5, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)

    def smallest(text: str | None) -> np.ndarray:
        runs = shingle_hashes(word_hashes(text), 3)
        return mix(runs[None, :] ^ seeds).min(axis=1).view(np.int64) if len(runs) else np.zeros(4, np.int64)

    return texts.map(smallest)


def without_copies(sample: DataFrame) -> DataFrame:
    """The sample with few of its near copies, which would pass for independent evidence.

    Of documents that agree on the smallest hash of their three-word runs one
    stays, and so again for three more hashes.
    """
    left = materialise(sample.select("id", _smallest_runs("text").alias("runs")), "sample-runs")
    for k in range(4):
        left = left.withColumn("run", F.col("runs")[k]).dropDuplicates(["run"])
    return sample.join(F.broadcast(left.select("id")), "id", "left_semi")


_WORD = re.compile(r"[^\W\d_]{3,}")


@F.pandas_udf(ArrayType(StringType()))
def _terms(texts: pd.Series) -> pd.Series:
    """A text's distinct words, and the stems they start with, marked by a final hyphen."""

    def terms(text: str | None) -> list[str]:
        words = set(_WORD.findall((text or "").lower()))
        return [*words, *{f"{w[:n]}-" for w in words for n in STEM_LETTERS if len(w) > n}]

    return texts.map(terms)


def learn_lexicon(sample: DataFrame) -> tuple[list[str], list[str]]:
    """Words and stems that occur in toxic documents far more often than chance would have it."""
    share = sample.agg(F.avg("label")).first()[0] or 0.5
    toxic, n = F.col("toxic"), F.col("n")

    def part(k: Column, expected: float) -> Column:
        return F.when(k > 0, k * F.log(k / n / expected)).otherwise(0.0)

    counted = (
        sample.select("label", F.explode(_terms("text")).alias("term"))
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n"))
        .filter(toxic / n > 0.9)
        .withColumn("evidence", part(toxic, share) + part(n - toxic, 1 - share))
        .filter(F.col("evidence") >= EVIDENCE)
    )
    found = [r["term"] for r in counted.orderBy(F.desc("evidence"), "term").limit(LEXICON_TERMS).collect()]
    stems = {t[:-1] for t in found if t.endswith("-")}

    def begins(term: str) -> bool:
        return any(term[:k] in stems for k in STEM_LETTERS if k < len(term))

    return [t for t in found if not t.endswith("-") and not begins(t)], sorted(s for s in stems if not begins(s))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = SAMPLE_PER_CLASS,
    id_col: str = "doc_id", text_col: str = "text",
) -> ToxicityModel:
    """Fit on at most ``per_class`` labelled documents of each class.

    With labels of one class only, or none, no term stands out and every score
    is that class's share, or a half.
    """
    sample, weight = labelled_sample(docs, labels, label, per_class, id_col, text_col)
    sample = materialise(sample, "labelled-texts")
    words, stems = learn_lexicon(materialise(without_copies(sample), "distinct-texts"))
    model = ToxicityModel(tuple(words), tuple(stems), ())
    seen = sample.select("label", model.hits(F.col("text")).alias("hits")).collect()
    y = np.array([r["label"] for r in seen], float)
    x = _inputs(np.array([r["hits"] for r in seen], float).reshape(-1, 3))
    if len(set(y)) < 2:
        share = float(y[0]) if len(y) else 0.5
        return ToxicityModel(model.words, model.stems, (*[0.0] * (x.shape[1] - 1), float(np.log((share + 1e-3) / (1 - share + 1e-3)))))
    return ToxicityModel(model.words, model.stems, tuple(fit_logistic(x, y, np.array([weight[int(k)] for k in y])).tolist()))
