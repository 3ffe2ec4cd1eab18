"""Sentence embeddings with a pluggable encoder.

An encoder is any picklable object with ``encode(texts) -> ndarray`` of
shape (n, dim).  It is built once per Python worker (not per row) and
applied to Arrow batches; outputs are normalised to unit length in Spark.
:class:`HashingEncoder` is a dependency-free lexical encoder (signed
feature hashing of lower-cased words), useful for tests and as a baseline
where no neural model is available.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class HashingEncoder:
    """Signed feature hashing of lower-cased words into ``dim`` buckets."""

    def __init__(self, dim: int = 64, seed: int = 42):
        self.dim = dim
        self.seed = seed

    def encode(self, texts: list[str | None]) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float64)
        for row, text in enumerate(texts):
            words = (text or "").lower().split()
            for word in words:
                h = xxhash.xxh64_intdigest(word, seed=self.seed)
                out[row, h % self.dim] += 1.0 if (h >> 63) & 1 else -1.0
            if words and not out[row].any():
                # All words cancelled out: the text counts as one word.
                out[row, xxhash.xxh64_intdigest(" ".join(words), seed=self.seed) % self.dim] = 1.0
        return out


def embed_udf(encoder_factory: Callable[[], object]):
    """A scalar-iterator pandas UDF that builds the encoder once per worker task."""

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_factory()
        for texts in batches:
            vecs = np.asarray(encoder.encode(list(texts)), dtype=np.float32)
            yield pd.Series(list(vecs))

    return embed


def unit_length(vec: Column) -> Column:
    """Scale a float array to unit length (zero vectors stay zero)."""
    norm = F.sqrt(F.aggregate(vec, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    return F.transform(vec, lambda x: F.when(norm > 0, x / norm).otherwise(F.lit(0.0)).cast("float"))


def embed_texts(
    df: DataFrame,
    text_col: str = "output",
    out_col: str = "embedding",
    encoder_factory: Callable[[], object] = HashingEncoder,
) -> DataFrame:
    """Add a unit-length embedding of ``text_col``."""
    raw = embed_udf(encoder_factory)(F.col(text_col))
    return df.withColumn("__pf_raw", raw).withColumn(out_col, unit_length(F.col("__pf_raw"))).drop("__pf_raw")
