"""Drawing the documents that look most like a target corpus.

A document's features are its runs of one to three words, dealt into buckets by
checksum.  Each bucket has a gain: how much more common it is in the target than
in the corpus.  The sum of gains is a document's weight, and adding noise keyed
by its id turns taking the highest scores into a weighted draw without
replacement.

A CRC-32 can be carried on from the checksum of what came before.  A first job
finds the frequent words of all documents; the checksums of these words, and of
all pairs of the most frequent ones, are broadcast.  Whatever they don't cover
is computed directly from its bytes, so every feature's bucket is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from math import floor, log
from operator import add
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairforge.llm.common import materialise
from pairforge.operators.ordering import with_position

BUCKETS = 10_000
#: A word is frequent if it makes up this share of all words; so at most 20,000 are.
FREQUENT = 1 / 20_000
#: The most frequent words, whose pairs' checksums are known, too.
PAIRED_WORDS = 300
#: Bytes of text that are split into words at a time.
SLICE = 1 << 20

# Keeps a-z, 0-9 and all bytes of other letters, lower-cases A-Z, and makes a space of the rest.
_PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def word_slices(text: str | None) -> Iterator[tuple[list[bytes], int]]:
    """A text's words, a bounded number at a time, and how many of them the slice before ended with.

    Slices share two words, so that no run of three is cut.
    """
    plain = (text or "").encode("utf-8", "replace").translate(_PLAIN)
    at, shared = 0, []
    while at < len(plain):
        end = plain.find(b" ", at + SLICE)
        end = len(plain) if end < 0 else end
        words = shared + plain[at:end].split()
        yield words, len(shared)
        at, shared = end, words[-2:]


class _Checksums(dict):
    """Known checksums of frequent words; any other word's is computed and not kept."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class FeatureHasher:
    """Checksums of all runs of one to three words, from known ones where possible."""

    def __init__(self, words: dict[bytes, int], pairs: dict[tuple[bytes, bytes], int]):
        self._words, self._pairs = _Checksums(words), pairs

    def __call__(self, text: str | None) -> Iterator[tuple[int, np.ndarray]]:
        """The number of new words and the features' buckets, slice by slice."""
        for words, old in word_slices(text):
            spaced = list(map(add, repeat(b" "), words))
            singles = list(map(self._words.__getitem__, words))
            pairs = list(map(self._pairs.get, zip(words, words[1:])))
            for i, known in enumerate(pairs):
                if known is None:
                    pairs[i] = crc32(spaced[i + 1], singles[i])
            triples = map(crc32, spaced[2:], pairs)
            found = singles[old:] + pairs[max(old - 1, 0) :]
            found.extend(triples)
            yield len(words) - old, np.array(found, np.int64) % BUCKETS


def frequent_words(texts: DataFrame) -> list[bytes]:
    """The frequent words of all texts, most frequent first.

    A word with a given share of all words has it in at least one task, so each
    task reports only such words, and forgets rare ones while it counts.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter, seen = Counter(), 0
        for pdf in batches:
            for text in pdf["text"]:
                for words, old in word_slices(text):
                    counter.update(words[old:])
                    seen += len(words) - old
                if len(counter) > 1_000_000:
                    counter = Counter({w: n for w, n in counter.items() if n > seen * FREQUENT / 10})
        rows = [(w, n) for w, n in counter.items() if n >= seen * FREQUENT]
        yield pd.DataFrame([*rows, (b"", seen)], columns=["word", "n"])

    # The empty word carries the number of all words.
    found = texts.mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    most = found.orderBy(F.desc("n"), "word").limit(int(1 / FREQUENT) + 1).collect()
    return [bytes(r["word"]) for r in most if r["word"] and r["n"] >= most[0]["n"] * FREQUENT]


def feature_hasher(texts: DataFrame) -> FeatureHasher:
    """A hasher that knows the frequent words of ``texts``."""
    words = frequent_words(texts)
    pairs = {(a, b): crc32(a + b" " + b) for a in words[:PAIRED_WORDS] for b in words[:PAIRED_WORDS]}
    return FeatureHasher({w: crc32(w) for w in words}, pairs)


def bucket_totals(texts: DataFrame, hasher) -> np.ndarray:
    """How many features of all texts fall into each bucket; ``hasher`` is a broadcast :class:`FeatureHasher`."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(BUCKETS, np.int64)
        for pdf in batches:
            for text in pdf["text"]:
                for _, buckets in hasher.value(text):
                    totals += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(totals)
        yield pd.DataFrame({"bucket": used, "n": totals[used]})

    totals = np.zeros(BUCKETS, np.int64)
    for r in texts.mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[r["bucket"]] = r["n"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log ratio of its smoothed shares in the target and in the corpus."""
    s_all, t_all = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([floor(1000 * log((t + 1.0) * s_all / ((s + 1.0) * t_all))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(id_col: str, seed: int) -> Column:
    """A thousand times a standard Gumbel draw, keyed by the row's id."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    part = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((part + 0.5) / 4294967296.0)))


def score_documents(docs: DataFrame, target: DataFrame, seed: int = 42, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text") -> DataFrame:
    """(id, n_words, n_features, weight, score) of every document, from its whole text."""
    texts = docs.select(F.col(text_col).alias("text"))
    hasher = docs.sparkSession.sparkContext.broadcast(feature_hasher(texts))
    gains = bucket_gains(bucket_totals(texts, hasher), bucket_totals(target.select(F.col(target_col).alias("text")), hasher))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch:
                n = features = weight = 0
                for new, buckets in hasher.value(text):
                    n, features, weight = n + new, features + len(buckets), weight + int(gains[buckets].sum())
                rows.append((n, features, weight))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    weighed = docs.select(F.col(id_col).alias("id"), weigh(text_col).alias("of"))
    scored = materialise(weighed.select("id", "of.*"), "document-weights")
    return scored.select("*", (F.col("weight") + noise("id", seed)).alias("score")).withColumnRenamed("id", id_col)


def draw_documents(
    docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
    id_col: str = "doc_id", text_col: str = "text", target_col: str = "text",
) -> DataFrame:
    """:func:`score_documents` with ``rank``: the place of each drawn document, from 1, and null for the others.

    Of the documents with at least ``least_words`` words, ``percent`` in a
    hundred are drawn, highest scores first and equal ones by id.  A null text
    has no words; rows that share an id are drawn each by itself; null ids share
    their noise and come first among equal scores.  An empty table gives an
    empty result.
    """
    scored = score_documents(docs, target, seed, id_col, text_col, target_col).withColumnRenamed(id_col, "id")
    enough = F.col("n_words") >= least_words
    drawn = scored.filter(enough).count() * percent // 100
    placed = with_position(scored.filter(enough), [-F.col("score"), *scored.columns], position_col="place")
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    ranked = placed.select(*scored.columns, rank.alias("rank"))
    return ranked.union(scored.filter(~enough).select("*", F.lit(None).cast("long"))).withColumnRenamed("id", id_col)


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, id_col: str = "doc_id", **options) -> DataFrame:
    """The drawn rows of ``docs`` with all their columns; rows that share an id are taken together."""
    drawn = draw_documents(docs, target, percent, id_col=id_col, **options).filter("rank IS NOT NULL")
    return docs.join(drawn.select(id_col).distinct(), id_col, "left_semi").select(*docs.columns)
