"""The operators applied to whole tables of a data folder.

Every function takes ``(spark, data_dir)`` and returns a DataFrame.  The folder
holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url) and
``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairforge.llm.common import table
from pairforge.llm.mixing import mix_sources
from pairforge.llm.near_copies import near_copy_classes
from pairforge.llm.near_vectors import near_vector_links
from pairforge.llm.nearest import nearest_vectors
from pairforge.llm.packing import pack_documents
from pairforge.llm.pseudonyms import pseudonymise
from pairforge.llm.quality import fit_quality
from pairforge.llm.quality_rules import judge_quality
from pairforge.llm.resampling import draw_documents
from pairforge.llm.secrets import RULES, find_secrets
from pairforge.llm.toxicity import fit_toxicity
from pairforge.llm.url_rules import judge_urls

URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: Scores from which a document counts as good, or as toxic.
LEAST_SCORE = 0.3
BASE_KINDS = ("assign", "access", "hex")


def tokenizer_file() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(of: int, remainder: int) -> Column:
    """Whether a document's labels are kept for measuring, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == remainder, F.lit(False))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the address rules allow."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, data_dir, "pages"), rules)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good text."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = fit_quality(docs, labels.filter(~held_out(5, 0)))
    scored = docs.select("doc_id", held_out(5, 0).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to, and whether it stands for the class."""
    return near_copy_classes(table(spark, data_dir, "documents")).select("doc_id", "class_id", "kept")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document piece's place in the training sequences."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer_file(), keep_ids=False).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by pseudonyms of the same format."""
    return pseudonymise(table(spark, data_dir, "documents"), key="corpus", found_col="n_found").select("doc_id", "text", "n_found")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials, with counts and a digest of the three basic kinds."""
    found = find_secrets(table(spark, data_dir, "documents").select("doc_id", "text"), RULES)
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document as often as its source's weight asks for, with its place in the training order."""
    mixed = mix_sources(table(spark, data_dir, "documents"), with_plan=True)
    return mixed.select("doc_id", "source", "copy", "weight", "mix_order")


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of nearly equal embeddings with the same label."""
    return near_vector_links(table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = fit_toxicity(docs, labels.filter(~held_out(4, 2)))
    scored = docs.select("doc_id", held_out(4, 2).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_vectors(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def voted_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the quality rules keep, by their weighted votes."""
    judged = judge_quality(table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's likeness to the benchmark texts, and its rank among those drawn by it."""
    drawn = draw_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
