"""Text quality by compression against dictionaries of good and bad text.

Two zstandard dictionaries are built, one from texts labelled good and one from
texts labelled bad.  A text that compresses better with the good dictionary
resembles good text.  The difference of its two compressed sizes, normalised by
its length, and how far it compresses at all, become a probability through a
calibration on labelled texts that took no part in the dictionaries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairforge.llm.fitting import fit_logistic, labelled_sample, logistic

#: Texts are compressed in windows, so that long ones can't serve as their own dictionary.
WINDOW_BYTES = 1024
DICTIONARY_BYTES = 112_640
#: Labelled documents of each class that the classifier is fitted on at most.
SAMPLE_PER_CLASS = 3000
#: Bytes that one sampled document adds to a dictionary's training at most.
PIECE_BYTES = 4096


def _windows(text: bytes, size: int = WINDOW_BYTES) -> list[bytes]:
    return [text[k : k + size] for k in range(0, max(1, len(text)), size)]


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or the texts themselves where they are too few to train on."""
    samples = [w for t in texts for w in _windows(t, 512) if w]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:] or b" " * 8


def _compressors(dictionaries: tuple[bytes, ...]) -> list:
    made = [zstandard.ZstdCompressor(level=1, write_content_size=False)]
    for d in dictionaries:
        made.append(zstandard.ZstdCompressor(level=1, write_content_size=False, dict_data=zstandard.ZstdCompressionDict(d)))
    return made


def _sizes(texts: pd.Series, dictionaries: tuple[bytes, ...]) -> np.ndarray:
    """Length, then compressed size without and with each dictionary, for each whole text."""
    packers = _compressors(dictionaries)
    rows = []
    for text in texts:
        raw = (text or "").encode("utf-8", "replace")
        windows = _windows(raw)
        rows.append([len(raw), *(sum(len(p.compress(w)) for w in windows) for p in packers)])
    return np.array(rows, float).reshape(-1, 2 + len(dictionaries))


def _inputs(sizes: np.ndarray) -> np.ndarray:
    length = sizes[:, 0] + 32
    plain, good, bad = (sizes[:, k] / length for k in (1, 2, 3))
    base = [10 * (bad - good), 5 * (bad - good) / np.maximum(plain, 0.01), plain, good, np.log1p(sizes[:, 0]) / 8]
    squares = [a * b for i, a in enumerate(base) for b in base[i:]]
    return np.stack([*base, *squares, np.ones(len(sizes))], axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text and the calibration's coefficients."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def score(self, text: Column) -> Column:
        """Probability from 0 to 1 that a text is good; a null text counts as empty."""
        dictionaries, weights = (self.good, self.bad), np.array(self.weights)

        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            return pd.Series(logistic(_inputs(_sizes(texts, dictionaries)) @ weights))

        return score(text)


def fit_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = SAMPLE_PER_CLASS,
    id_col: str = "doc_id", text_col: str = "text",
) -> QualityModel:
    """Fit on at most ``per_class`` labelled documents of each class.

    One half of the sample builds the dictionaries, the other calibrates.  With
    labels of one class only, or none, every score is that class's share, or a
    half.
    """
    sample, weight = labelled_sample(docs, labels, label, per_class, id_col, text_col)
    length = F.length("text")
    start = F.pmod(F.xxhash64("id"), F.greatest(F.lit(1), length - PIECE_BYTES)).cast("int") + 1
    pieces = sample.filter("turn = 0").select("label", F.substring(F.col("text"), start, F.lit(PIECE_BYTES)).alias("piece")).collect()
    texts = [[(r["piece"] or "").encode("utf-8", "replace") for r in pieces if r["label"] == k] for k in (1, 0)]
    dictionaries = (_dictionary(texts[0]), _dictionary(texts[1]))

    @F.pandas_udf("array<double>")
    def sizes(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_sizes(texts, dictionaries)))

    held = sample.filter("turn = 1").select("label", sizes("text").alias("sizes")).collect()
    y = np.array([r["label"] for r in held], float)
    x = _inputs(np.array([r["sizes"] for r in held], float).reshape(-1, 4))
    if len(set(y)) < 2:
        share = (weight.get(1, 0) and 1.0) if weight and len(weight) == 1 else 0.5
        bias = np.log((share + 1e-3) / (1 - share + 1e-3))
        return QualityModel(*dictionaries, (*[0.0] * (x.shape[1] - 1), float(bias)))
    return QualityModel(*dictionaries, tuple(fit_logistic(x, y, np.array([weight[int(k)] for k in y])).tolist()))


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.3, text_col: str = "text") -> DataFrame:
    """The documents whose score is at least ``least``, with unchanged columns."""
    return docs.filter(model.score(F.col(text_col)) >= least)
