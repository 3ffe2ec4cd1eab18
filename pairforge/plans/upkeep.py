"""Upkeep of what earlier runs stored: fewer files, today's rules, complete vectors."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairforge.functions.text import word_count
from pairforge.operators.embedding import HashingEncoder, embed_texts
from pairforge.operators.quality import RULE_COLUMNS, reject_reason, rules_in_columns
from pairforge.plans import sql_fragments as q
from pairforge.plans.monitoring import VALID_DEDUP_STRATEGIES
from pairforge.plans.similarity import dedup_by_strategy
from pairforge.session import materialise, work_dir
from pairforge.sources.store import PairStore
from pairforge.sources.tables import read_table

log = logging.getLogger(__name__)

CURRENT_ENCODER = "sent-enc-small-v2"
#: Stands in for the sentence encoder; its vectors are as long as the stored ones.
SMALL_ENCODER = partial(HashingEncoder, 32)


def _imported_store(spark: SparkSession, data_dir: str) -> PairStore:
    store = PairStore(spark, f"{work_dir(spark, 'store-upkeep')}/store")
    store.import_tables(read_table(spark, data_dir, "pair_store"), read_table(spark, data_dir, "store_commits"))
    return store


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The committed pairs after all commits of an experiment were merged into one."""
    store = _imported_store(spark, data_dir)
    store.compact()
    return store.committed().select(
        "pair_id", "commit_id", "experiment_id", "finished_at", "instruction", "output", "source_seed", "teacher_model"
    )


COMPACT_STORE_SQL = f"""
SELECT pair_id, 'merged-0-' || experiment_id AS commit_id, experiment_id, finished_at, instruction, output, source_seed, teacher_model
FROM {q.COMMITTED_PAIRS}
"""


def still_good(pairs: DataFrame, experiments: DataFrame, responses: DataFrame, vectors: DataFrame) -> DataFrame:
    """Committed pairs that pass their experiment's present rules and dedup.

    A pair's vector is that of the first response with exactly its output.
    Pairs of unknown experiments, or of ones with an invalid strategy, all stay.
    """
    texts = responses.select("response_id", F.sha2("output", 256).alias("digest")).distinct()
    of_text = vectors.select("response_id", "vec").join(texts, "response_id").groupBy("digest").agg(F.min_by("vec", "response_id").alias("vec"))
    ids = pairs.select(F.col("pair_id").alias("response_id"), F.sha2("output", 256).alias("digest"))
    as_log = pairs.select(F.col("pair_id").alias("response_id"), F.col("finished_at").alias("committed_at"), "experiment_id", "instruction", "output")
    kept = dedup_by_strategy(as_log, experiments, ids.join(of_text, "digest"), own_rules=True)
    judged = experiments.filter(F.col("dedup_strategy").isin(*VALID_DEDUP_STRATEGIES)).select("experiment_id")
    unjudged = pairs.join(judged, "experiment_id", "left_anti").select("pair_id")
    return pairs.join(kept.select(F.col("response_id").alias("pair_id")).union(unjudged), "pair_id", "left_semi")


def dropped_pairs(before: DataFrame, after: DataFrame, experiments: DataFrame) -> DataFrame:
    """(experiment_id, reason, n): pairs that went, by their first failing rule, or as duplicates."""
    gone = before.join(after.select("pair_id"), "pair_id", "left_anti").join(experiments.select("experiment_id", *RULE_COLUMNS), "experiment_id")
    reason = reject_reason(word_count("output"), word_count("instruction"), F.col("output"), rules_in_columns())
    return gone.groupBy("experiment_id", F.coalesce(reason, F.lit("duplicate")).alias("reason")).agg(F.count(F.lit(1)).alias("n"))


def reclean_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store after today's rules and dedup were applied to everything in it.

    A report of dropped pairs is written beside the store.
    """
    store = _imported_store(spark, data_dir)
    experiments, responses, vectors = (read_table(spark, data_dir, t) for t in ("experiments", "responses", "response_vectors"))
    before = materialise(store.committed(), "stored-pairs")
    store.replace(lambda pairs: still_good(pairs, experiments, responses, vectors))
    report = f"{store.root}-report"
    dropped_pairs(before, store.committed(), experiments).write.parquet(report)
    log.info("dropped pairs per experiment and reason: %s", report)
    return store.committed().select("pair_id", "experiment_id", "instruction", "output", "source_seed", "teacher_model")


def complete_vectors(
    responses: DataFrame, vectors: DataFrame, encoder: str = CURRENT_ENCODER, encoder_factory: Callable[[], object] = SMALL_ENCODER
) -> DataFrame:
    """(response_id, origin, vec) of every response with a word in its output.

    Its own current vector is kept; else it shares that of the first response
    with the same output; else the text is encoded, each distinct one once.
    """
    own = vectors.filter(F.col("encoder") == encoder).select("response_id", "vec")
    texts = responses.filter(word_count("output") > 0).select("response_id", F.sha2("output", 256).alias("digest"), "output")
    known = materialise(texts.select("response_id", "digest").distinct().join(own, "response_id", "left"), "known-vectors")
    shared = known.filter("vec IS NOT NULL").groupBy("digest").agg(F.min_by("vec", "response_id").alias("shared"))
    missing = known.filter("vec IS NULL").select("response_id", "digest").join(shared, "digest", "left")
    new = missing.filter("shared IS NULL").select("digest").distinct()
    to_encode = texts.join(new, "digest", "left_semi").groupBy("digest").agg(F.first("output").alias("output"))
    encoded = embed_texts(to_encode, "output", "encoded", encoder_factory).select("digest", "encoded")
    filled = missing.join(encoded, "digest", "left").select(
        "response_id", F.when(F.col("shared").isNotNull(), "shared").otherwise("encoded").alias("origin"), F.coalesce("shared", "encoded").alias("vec")
    )
    return known.filter("vec IS NOT NULL").select("response_id", F.lit("kept").alias("origin"), "vec").union(filled)


def refresh_vectors(spark: SparkSession, data_dir: str, encoder: str = CURRENT_ENCODER, encoder_factory: Callable[[], object] = SMALL_ENCODER) -> DataFrame:
    """Complete vectors of one encoder version, written once as the next run's input."""
    done = complete_vectors(read_table(spark, data_dir, "responses"), read_table(spark, data_dir, "response_vectors"), encoder, encoder_factory)
    return materialise(done.withColumn("encoder", F.lit(encoder)), "response-vectors").select("response_id", "origin", "vec")
