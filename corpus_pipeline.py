"""From raw documents to packed training sequences in five stages.

Each stage reads what the one before wrote.  The first four keep the columns of
``documents``: poor texts go, one document of each class of near copies stays,
credentials are cut out, and sources are repeated to their weights.  The last
returns every document piece's tokens and its place in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairforge.llm.common import materialise, table
from pairforge.llm.mixing import mix_sources
from pairforge.llm.near_copies import drop_near_copies
from pairforge.llm.packing import pack_documents
from pairforge.llm.quality import fit_quality, keep_good
from pairforge.llm.queries import LEAST_SCORE, held_out, tokenizer_file
from pairforge.llm.secrets import redact_secrets


def good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the folder's labels, accepts."""
    labels = table(spark, data_dir, "labels").filter(~held_out(5, 0))
    return keep_good(docs, fit_quality(table(spark, data_dir, "documents"), labels), LEAST_SCORE)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return drop_near_copies(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their credentials cut out, and ``n_chars`` counted anew."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def weighted_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document at least once, those of small sources more often."""
    return mix_sources(docs)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each piece's tokens and its place in the training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", good_texts),
    ("near-copy removal", distinct_texts),
    ("secret removal", without_secrets),
    ("source mixing", weighted_sources),
    ("sequence packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
