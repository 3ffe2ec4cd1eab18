"""Packing tokenised documents into training sequences of a fixed length.

Documents are tokenised once, each ends with a separator token, and only
documents longer than a sequence are cut.  The packing plan is made on the
histogram of piece lengths, which has at most one entry for each possible
length, whatever the number of documents.  For every length, longest first, the
plan looks up its exact complement among the remaining lengths, then pairs and
triples of lengths that add up to it, and takes as many such combinations as
there are pieces; what is left is packed by best fit.  Every piece then finds
its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache
from struct import pack

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairforge.llm.common import materialise

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
#: Distinct words whose token ids a Python worker remembers at most.
REMEMBERED_WORDS = 700_000

# str.split also splits at these four separators, which the tokenizer doesn't count as white space.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_SPACE = re.compile("[^\\S\x1c-\x1f]+")


class _ByteLetters(dict):
    """The symbols by which a byte-level vocabulary spells each letter."""

    def __init__(self, pre_tokenize):
        self._spell = pre_tokenize

    def __missing__(self, code: int) -> str:
        self[code] = "".join(piece for piece, _ in self._spell(chr(code)))
        return self[code]


class WordTokenizer:
    """Token ids of whole texts, for lower-casing tokenizers that split at white space and punctuation.

    Such a tokenizer gives a text the ids of its words in order, so each
    distinct word is encoded once and then looked up.  A word followed by a
    full stop or comma is looked up as two.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self._encode, self._model = tokenizer.encode, tokenizer.model.tokenize
        self._letters = _ByteLetters(tokenizer.pre_tokenizer.pre_tokenize_str)
        self._normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _ids(self, word: str) -> bytes:
        core = word[:-1] if word[-1] in ".," else word
        if core.isalpha():
            # Latin letters have one lower-case form and no combining marks.
            latin = core.isascii() or max(core) < "\u0250" and "\u0130" not in core
            if core is not word:
                # A letter that is written as a letter and a mark keeps the mark and the full stop together.
                if latin or self._normalise(core)[-1:].isalpha():
                    return self._of(core) + self._of(word[-1])
            elif latin:
                lower = word.lower()
                if lower != word:
                    return self._of(lower)
                ids = [t.id for t in self._model(word if word.isascii() else word.translate(self._letters))]
                return pack(f"<{len(ids)}I", *ids)
        ids = self._encode(word, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def _of(self, word: str) -> bytes:
        if (ids := self._known.get(word)) is None:
            ids = self._known[word] = self._older.get(word) or self._ids(word)
        return ids

    def __call__(self, text: str | None) -> bytes:
        """Little-endian unsigned 32-bit ids, one after the other."""
        text = text or ""
        words = _SPACE.split(text) if _SEPARATORS.search(text) else text.split()
        known = self._known
        if len(known) > REMEMBERED_WORDS // 2:
            # Words not met since the last time are forgotten.
            self._older, self._known = known, {}
            known = self._known
        for word in set(words).difference(known):
            if word:
                self._of(word)
        return b"".join([known[w] for w in words if w])


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python worker, with the words that earlier tasks met."""
    return WordTokenizer(path)


def tokenised_pieces(
    docs: DataFrame, tokenizer: str, max_tokens: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, piece, start, length, ids, part, nth): every document's tokens, cut only where too long.

    ``tokenizer`` is the path of a tokenizer file whose words end at white
    space.  ``ids`` holds little-endian unsigned 32-bit token ids and ends with
    the separator on a document's last piece; a null or blank text is the
    separator alone.  ``part`` and ``nth`` number the pieces of equal length
    inside each task.
    """

    def tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = word_tokenizer(tokenizer)
        part = TaskContext.get().partitionId()
        seen = np.zeros(max_tokens + 1, np.int64)
        for pdf in (batch.iloc[at : at + 500] for batch in batches for at in range(0, len(batch), 500)):
            rows = []
            for doc, text in zip(pdf["id"], pdf["text"]):
                ids = encode(text) + pack("<I", SEPARATOR_ID)
                for piece, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                    cut = ids[at : at + 4 * max_tokens]
                    length = len(cut) // 4
                    rows.append((doc, piece, at // 4, length, cut, part, seen[length]))
                    seen[length] += 1
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids", "part", "nth"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, piece int, start long, length long, ids binary, part int, nth long"
    return source.mapInPandas(tokenise, schema)


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Rows (length, first sequence, sequences, offset, pieces in each) that place every piece.

    ``counts`` tells how many pieces have each length.  Rows of one length
    cover its pieces in order.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    rows: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def place(lengths: tuple[int, ...], times: int) -> None:
        nonlocal sequences
        offset = 0
        for length in lengths:
            rows.append((length, sequences, times, offset, 1))
            left[length] -= times
            offset += length
        sequences += times

    def times(lengths: tuple[int, ...]) -> int:
        return min(int(left[x]) // lengths.count(x) for x in set(lengths))

    def fillings(longest: int) -> Iterator[tuple[int, ...]]:
        """Combinations of available lengths that fill the rest exactly: one, two, then three."""
        gap = capacity - longest
        if gap <= longest and left[gap]:
            yield (longest, gap)
        for first in np.flatnonzero(left[1 : min(gap, longest + 1)])[::-1] + 1:
            second = gap - int(first)
            if second <= first and left[second]:
                yield (longest, int(first), second)
        for first in np.flatnonzero(left[1 : min(gap, longest + 1)])[::-1] + 1:
            rest = gap - int(first)
            seconds = np.arange((rest + 1) // 2, min(int(first), rest - 1) + 1)
            for second in seconds[(left[seconds] > 0) & (left[rest - seconds] > 0)][::-1]:
                yield (longest, int(first), int(second), rest - int(second))

    if left[capacity]:
        place((capacity,), int(left[capacity]))
    for longest in range(capacity - 1, 0, -1):
        while left[longest]:
            for found in fillings(longest):
                if n := times(found):
                    place(found, n)
                if not left[longest]:
                    break
            else:
                break  # no exact filling is left for this length

    # Best fit for the rest: sequences with equal gaps are filled together.
    gaps: list[int] = []
    waiting: dict[int, list[tuple[int, int]]] = {}

    def keep(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in waiting:
                insort(gaps, gap)
                waiting[gap] = []
            waiting[gap].append((first, n))

    for length in range(capacity - 1, 0, -1):
        n = int(left[length])
        while n:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, room = waiting[gap].pop()
                if not waiting[gap]:
                    del waiting[gap], gaps[at]
                each = min(gap // length, n)
                used = min(room, n // each)
                keep(gap, first + used, room - used)
            else:
                gap, first = capacity, sequences
                each = min(capacity // length, n)
                used = n // each
                sequences += used
            rows.append((length, first, used, capacity - gap, each))
            keep(gap - each * length, first, used)
            n -= used * each
    return np.array(sorted(rows, key=lambda r: -r[0]), np.int64).reshape(-1, 5)


def place_pieces(pieces: DataFrame, max_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to written pieces with ``length``, ``part`` and ``nth``.

    Sequences hold up to ``max_tokens`` tokens and are filled from 0 without
    gaps.  All other columns are kept.
    """
    counted = materialise(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "piece-lengths")
    # One row for each length: at most max_tokens rows reach the driver.
    counts = {r["length"]: r["n"] for r in counted.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(counts, max_tokens)
    length, first, used, offset, each = plan.T
    starts = np.r_[0, np.cumsum(used * each)]
    of_length = np.zeros(max_tokens + 1, np.int64)
    for i in range(len(length) - 1, -1, -1):
        of_length[length[i]] = starts[i]

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counted.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = of_length[lengths.to_numpy()] + rank.to_numpy()
        row = np.searchsorted(starts, at, side="right") - 1
        within = at - starts[row]
        return pd.DataFrame(
            {"sequence_id": first[row] + within // each[row], "offset": offset[row] + within % each[row] * length[row]}
        )

    placed = pieces.join(ranks, ["length", "part"]).withColumn("place", place("length", F.col("nth") + F.col("before")))
    kept = [c for c in pieces.columns if c not in ("part", "nth")]
    return placed.select(*kept, "place.sequence_id", "place.offset")


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    max_tokens: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_ids: bool = True,
) -> DataFrame:
    """(id, piece, start, length, ids_crc32, sequence_id, offset, ids): every piece's place.

    Sorting the pieces of a sequence by ``offset`` and joining their ``ids``
    gives its tokens.  Without ``keep_ids`` only their checksum is returned,
    and no tokens are shuffled.  Repeated rows are packed as often as they
    occur; null ids stay null; an empty table gives an empty result.
    """
    pieces = tokenised_pieces(docs, tokenizer, max_tokens, id_col, text_col).withColumn("ids_crc32", F.crc32("ids"))
    if not keep_ids:
        pieces = pieces.drop("ids")
    return place_pieces(materialise(pieces, "pieces"), max_tokens).withColumnRenamed("id", id_col)
