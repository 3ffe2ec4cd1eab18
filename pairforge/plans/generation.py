"""End-to-end generation: seeds to committed pairs through a teacher model.

Every experiment runs by its own configuration: resume, samples, batches, token
limit and temperature, quality rules and dedup strategy.  The plan and the
few-shot prompts are DataFrame operators; raw answers are written before
anything filters or counts them, so no second action repeats a model call.
A run's surviving pairs are one atomic store commit.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairforge.operators.embedding import embed_texts
from pairforge.operators.expansion import expand_seeds
from pairforge.operators.inference import generate
from pairforge.operators.ledger import AnswerLedger
from pairforge.operators.prompts import build_messages, render
from pairforge.plans import sql_fragments as q
from pairforge.plans.cleaning import experiment_rejections
from pairforge.plans.requests import plan_requests, read_setups, runnable, stored_pairs, without_completed
from pairforge.plans.similarity import dedup_by_strategy, dedup_sql
from pairforge.session import materialise, work_dir
from pairforge.sources.seeds import require_seeds, seeds_from_lines
from pairforge.sources.store import PairStore, completed_by_experiment
from pairforge.sources.tables import read_table


def planned_requests(
    spark: SparkSession, data_dir: str, resume: bool = True, also_done: DataFrame | None = None,
    seeds: DataFrame | None = None, setups: DataFrame | None = None,
) -> DataFrame:
    """Every planned instruction with its messages.

    ``seeds`` defaults to the table of seed lines; seeds read from text files
    fit as well.  ``setups`` defaults to the folder's experiments with their
    uploaded few-shot files; :func:`experiment_setups` makes them from JSON-lines
    files, too.  With ``resume``, experiments that resume skip seeds with a
    pair of theirs in the table store or in ``also_done`` (pairs of another store).
    """
    if seeds is None:
        seeds = seeds_from_lines(read_table(spark, data_dir, "seed_lines"))
    done = completed_by_experiment(stored_pairs(spark, data_dir)) if resume else None
    if done is not None and also_done is not None:
        done = done.unionByName(completed_by_experiment(also_done))
    return plan_requests(require_seeds(seeds), runnable(setups or read_setups(spark, data_dir)), done)


def generate_responses(
    spark: SparkSession, data_dir: str, backend_factory: Callable[[], object], concurrent_calls: int = 16
) -> DataFrame:
    """One teacher response per planned instruction, with seed and model lineage, written once."""
    requests = planned_requests(spark, data_dir, resume=False)
    return materialise(generate(requests, backend_factory, concurrent_calls=concurrent_calls).drop("messages"), "responses")


def generate_with_retry(
    spark: SparkSession,
    data_dir: str,
    backend_factory: Callable[[], object],
    sleep: Callable[[float], None] = time.sleep,
    concurrent_calls: int = 16,
) -> DataFrame:
    """Model calls with up to three attempts and 1/2/4 s rate-limit waits;
    final failures become empty outputs."""
    seeds = seeds_from_lines(read_table(spark, data_dir, "seed_lines"))
    cfg = read_table(spark, data_dir, "experiments").select("experiment_id", "samples_per_seed", "system_prompt")
    plan = expand_seeds(seeds.join(cfg, "experiment_id"), F.col("samples_per_seed"), augment=False)
    requests = build_messages(plan, None).select("seed_line_id", "sample_idx", "instruction", "messages")
    answered = generate(requests, backend_factory, batch_size=1, sleep=sleep, concurrent_calls=concurrent_calls)
    return materialise(answered.drop("messages"), "retried-responses")


def score_prompts(
    spark: SparkSession, data_dir: str, backend_factory: Callable[[], object], max_tokens: int = 256, concurrent_calls: int = 16
) -> DataFrame:
    """A tuned model's answers to user-only prompts (one per seed line), for a look at quality."""
    seeds = seeds_from_lines(read_table(spark, data_dir, "seed_lines"))
    msgs = build_messages(seeds.withColumnRenamed("seed", "instruction"), None, system_col=None)
    prompts = msgs.select("seed_line_id", "instruction", "messages", render(F.col("messages")).alias("prompt"))
    answered = generate(prompts, backend_factory, max_tokens=max_tokens, concurrent_calls=concurrent_calls)
    return materialise(answered.select("seed_line_id", "prompt", F.col("output").alias("answer"), "status"), "scored-prompts")


def require_encoder(requests: DataFrame, experiments: DataFrame, encoder_factory: Callable[[], object] | None) -> None:
    """Fail before any model call if an experiment's answers need an encoder and there is none."""
    semantic = experiments.filter("dedup_strategy = 'semantic'")
    if encoder_factory is None and not requests.join(semantic, "experiment_id", "left_semi").isEmpty():
        raise ValueError("semantic dedup needs an encoder_factory")


def keep_answers(
    answered: DataFrame, experiments: DataFrame, run_id: str, encoder_factory: Callable[[], object] | None = None
) -> DataFrame:
    """The pairs among written answers that their experiment's rules and dedup keep.

    ``encoder_factory`` makes the sentence encoder of semantic dedup; only
    answers that it compares are encoded.
    """
    raw = answered.withColumn("response_id", F.xxhash64(F.lit(run_id), "seed_line_id", "sample_idx"))
    if encoder_factory is None:
        vectors = raw.limit(0).select("response_id", F.array().cast("array<float>").alias("vec"))
    else:
        compared = raw.join(experiments.filter("dedup_strategy = 'semantic'"), "experiment_id", "left_semi")
        vectors = embed_texts(compared.select("response_id", "output"), "output", "vec", encoder_factory)
    # Copies compete in plan order, so the position stands in for the time of commit.
    ordered = raw.withColumn("committed_at", F.timestamp_micros("position"))
    kept = dedup_by_strategy(ordered, experiments, vectors, own_rules=True)
    return _as_pairs(raw.join(kept.select("response_id"), "response_id", "left_semi"))


def _as_pairs(responses: DataFrame) -> DataFrame:
    return responses.select(
        F.col("response_id").alias("pair_id"), "experiment_id", "instruction", "output", "source_seed", "teacher_model"
    )


def generate_dataset(
    spark: SparkSession,
    data_dir: str,
    backend_factory: Callable[[], object],
    store_root: str | None = None,
    run_id: str | None = None,
    seeds: DataFrame | None = None,
    encoder_factory: Callable[[], object] | None = None,
) -> DataFrame:
    """Seeds to stored pairs: resume, expand, prompt, call, filter, dedup, commit.

    A rerun into the same ``store_root`` resumes, skipping seeds that the same
    experiment has committed there; a rerun with the same ``run_id`` also takes
    over the answers that a stopped run had written.  Returns the store's
    committed pairs.
    """
    run_id = run_id or dt.datetime.now(dt.timezone.utc).strftime("run-%Y%m%dT%H%M%S")
    store = PairStore(spark, store_root or f"{work_dir(spark, 'generation')}/store")
    requests = planned_requests(spark, data_dir, also_done=store.committed(), seeds=seeds)
    requests, experiments = materialise(requests, "requests"), read_table(spark, data_dir, "experiments")
    require_encoder(requests, experiments, encoder_factory)
    answered = AnswerLedger(spark, f"{store.root}/answers/{run_id}").answer(requests, backend_factory)
    pairs = keep_answers(answered, experiments, run_id, encoder_factory)
    store.append(pairs, run_id, run_id=run_id)
    return store.committed()


def generate_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every experiment would store if the logged answers were its teacher's.

    Rejection counts are written beside the store.
    """
    experiments = read_table(spark, data_dir, "experiments")
    log = read_table(spark, data_dir, "responses").join(experiments.select("experiment_id", "resume"), "experiment_id")
    todo = without_completed(log, completed_by_experiment(stored_pairs(spark, data_dir)), "source_seed")
    root = work_dir(spark, "generation-from-log")
    experiment_rejections(todo, experiments).write.parquet(f"{root}/rejections")
    kept = dedup_by_strategy(todo, experiments, read_table(spark, data_dir, "response_vectors"), own_rules=True)
    texts = todo.join(kept.select("response_id"), "response_id", "left_semi").dropDuplicates(["response_id"])
    store = PairStore(spark, f"{root}/store")
    store.append(_as_pairs(texts), "from-log")
    return store.committed().select(
        F.col("pair_id").alias("response_id"), "experiment_id", "instruction", "output", "source_seed", "teacher_model"
    )


_LEFT_BY_RESUME = """NOT (e.resume AND EXISTS (
    SELECT 1 FROM pair_store p JOIN store_commits c ON p.commit_id = c.commit_id
    WHERE c.finished_at IS NOT NULL AND c.experiment_id = r.experiment_id AND p.source_seed = r.source_seed))"""

GENERATE_FROM_LOG_SQL = f"""
SELECT DISTINCT response_id, experiment_id, instruction, output, source_seed, teacher_model
FROM responses JOIN ({dedup_sql(q.own_reason(), _LEFT_BY_RESUME)}) USING (response_id, experiment_id)
"""


def undersampled_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeds that resume skips although fewer pairs are stored than the experiment asks for."""
    experiments = read_table(spark, data_dir, "experiments").filter("resume").select("experiment_id", "samples_per_seed")
    seeds = seeds_from_lines(read_table(spark, data_dir, "seed_lines")).withColumnRenamed("seed", "source_seed")
    keys = ["experiment_id", "source_seed"]
    listed = seeds.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines")).join(experiments, "experiment_id")
    wanted = listed.select(*keys, (F.col("lines") * F.col("samples_per_seed")).cast("long").alias("wanted"))
    stored = stored_pairs(spark, data_dir).groupBy(*keys).agg(F.count(F.lit(1)).alias("stored"))
    return wanted.join(stored, keys).filter("stored < wanted")


UNDERSAMPLED_SEEDS_SQL = f"""
WITH s AS (SELECT * FROM {q.SEEDS} WHERE length(seed) > 0 AND NOT starts_with(seed, '#')),
w AS (SELECT experiment_id, seed AS source_seed, (count(*) * any_value(samples_per_seed))::BIGINT AS wanted
      FROM s JOIN experiments USING (experiment_id) WHERE resume GROUP BY 1, 2),
d AS (SELECT c.experiment_id, p.source_seed, count(*) AS stored FROM pair_store p JOIN store_commits c USING (commit_id)
      WHERE c.finished_at IS NOT NULL GROUP BY 1, 2)
SELECT experiment_id, source_seed, wanted, stored FROM w JOIN d USING (experiment_id, source_seed) WHERE stored < wanted
"""
