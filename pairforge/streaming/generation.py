"""Incremental generation: a stream over arriving seed files that commits
each micro-batch's pairs to the store, so a stopped run resumes from what
was saved.

A micro-batch is one commit.  It holds the pairs of all experiments and a
manifest: the batch's seed files, with the seeds taken from each and the
requests answered for them.  Answers go to a ledger before they are filtered.
A replayed micro-batch that has its commit is skipped, and one that was stopped
before it takes over the answers in the ledger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairforge.functions.text import dedup_key
from pairforge.operators.ledger import AnswerLedger
from pairforge.plans.generation import keep_answers, require_encoder
from pairforge.plans.requests import plan_requests, read_setups, runnable, stored_pairs, without_completed
from pairforge.session import materialise
from pairforge.sources.seeds import seeds_from_lines
from pairforge.sources.store import PairStore, completed_by_experiment
from pairforge.sources.tables import read_table
from pairforge.streaming.sources import run_available


def batch_manifest(lines: DataFrame, seeds: DataFrame, answered: DataFrame) -> DataFrame:
    """(file_name, seeds, requests) of every file in a micro-batch, files without seeds included."""
    of_seed = answered.groupBy("seed_line_id").agg(F.count(F.lit(1)).alias("requests"))
    taken = seeds.join(of_seed, "seed_line_id", "left").groupBy("file_name").agg(
        F.count(F.lit(1)).alias("seeds"), F.sum("requests").alias("requests")
    )
    return lines.select("file_name").distinct().join(taken, "file_name", "left").fillna(0, ["seeds", "requests"])


def run_incremental_generation(
    spark: SparkSession,
    seed_lines: DataFrame,
    data_dir: str,
    store: PairStore,
    checkpoint: str,
    backend_factory: Callable[[], object],
    encoder_factory: Callable[[], object] | None = None,
    setups: DataFrame | None = None,
    skip_generated: bool = True,
    run_id: str | None = None,
) -> DataFrame:
    """Run generation over the seed-line stream; returns the store's committed pairs.

    Experiments that resume skip seeds with a pair of theirs in the folder's
    store and, with ``skip_generated``, in ``store``.  Unless an experiment's
    dedup strategy is "none", outputs that it already stores are dropped.
    ``setups`` defaults to the folder's experiments with their few-shot files;
    ``run_id`` is noted in the commit log.
    """
    experiments = read_table(spark, data_dir, "experiments")
    # Every micro-batch asks for these: computed once.
    prior = materialise(completed_by_experiment(stored_pairs(spark, data_dir)), "completed-seeds")
    setups = runnable(read_setups(spark, data_dir)) if setups is None else setups

    def batch(df: DataFrame, batch_id: int) -> None:
        commit_id = f"incremental-{batch_id:012d}"
        if store.is_committed(commit_id) or df.isEmpty():
            return
        stored = store.committed()
        done = prior.unionByName(completed_by_experiment(stored)) if skip_generated else prior
        resuming = experiments.select("experiment_id", "resume")
        listed = seeds_from_lines(df).join(resuming, "experiment_id", "left")
        seeds = materialise(without_completed(listed, done, "seed").drop("resume"), "batch-seeds")
        requests = materialise(plan_requests(seeds, setups, None), "batch-requests")
        require_encoder(requests, experiments, encoder_factory)
        answered = AnswerLedger(spark, f"{store.root}/answers/{commit_id}").answer(requests, backend_factory)
        kept = keep_answers(answered, experiments, commit_id, encoder_factory)
        deduplicated = experiments.filter("dedup_strategy <> 'none'").select("experiment_id")
        earlier = stored.join(deduplicated, "experiment_id", "left_semi").select("experiment_id", dedup_key("output").alias("output_key"))
        fresh = kept.withColumn("output_key", dedup_key("output")).join(earlier, ["experiment_id", "output_key"], "left_anti")
        store.append(fresh, commit_id, run_id=run_id, manifest=batch_manifest(df, seeds, answered))

    run_available(seed_lines.writeStream.foreachBatch(batch), checkpoint)
    return store.committed()
