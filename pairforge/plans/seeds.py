"""Jobs over seed files: reading, linting, expansion, batching and resume.

Seeds are ordered by file arrival, file name and line number.  Dense
positions come from :func:`with_position` (range partitioning, no
single-task window), and sample positions are derived arithmetically from
seed positions so the k-times larger expanded plan is never ranked.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairforge.operators.expansion import assign_batches as cut_batches, expand_seeds, plan_positions
from pairforge.operators.ordering import with_position
from pairforge.plans import sql_fragments as q
from pairforge.sources.seeds import SEED_ORDER, classify_lines, require_seeds, seeds_from_lines
from pairforge.sources.store import committed_pairs, completed_seeds as store_completed_seeds
from pairforge.session import materialise
from pairforge.sources.tables import read_table

log = logging.getLogger(__name__)


def _seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return seeds_from_lines(read_table(spark, data_dir, "seed_lines"))


def _settings(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, data_dir, "experiments").select("experiment_id", *cols)


def read_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered seed table: stripped seeds with their plan position."""
    seeds = require_seeds(_seeds(spark, data_dir))
    positioned = with_position(seeds, list(SEED_ORDER), id_cols=["seed_line_id"])
    return positioned.select("seed_line_id", "file_name", "line_no", "seed", "position")


READ_SEEDS_SQL = f"""
SELECT seed_line_id, file_name, line_no, seed,
       (row_number() OVER (ORDER BY arrived_at, file_name, line_no, seed_line_id) - 1)::BIGINT AS position
FROM {q.SEEDS} WHERE length(seed) > 0 AND NOT starts_with(seed, '#')
"""


def seed_file_lint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seed file: lines, blanks, comments, seeds and seeds repeated in the file."""
    lines = classify_lines(read_table(spark, data_dir, "seed_lines"))
    agg = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "blank").alias("blank"),
        F.count_if(F.col("kind") == "comment").alias("comment"),
        F.count_if(F.col("kind") == "seed").alias("seeds"),
        F.count_distinct(F.when(F.col("kind") == "seed", F.col("stripped"))).alias("__distinct"),
    )
    return agg.select(
        "file_name", "lines", "blank", "comment", "seeds", (F.col("seeds") - F.col("__distinct")).alias("repeated")
    )


SEED_FILE_LINT_SQL = f"""
WITH s AS (SELECT file_name, {q.strip('line')} AS t FROM seed_lines)
SELECT file_name, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE length(t) = 0)::BIGINT AS blank,
       count(*) FILTER (WHERE starts_with(t, '#'))::BIGINT AS comment,
       count(*) FILTER (WHERE length(t) > 0 AND NOT starts_with(t, '#'))::BIGINT AS seeds,
       (count(*) FILTER (WHERE length(t) > 0 AND NOT starts_with(t, '#'))
        - count(DISTINCT CASE WHEN length(t) > 0 AND NOT starts_with(t, '#') THEN t END))::BIGINT AS repeated
FROM s GROUP BY file_name
"""


def cross_file_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeds listed in two or more seed files, with file and line counts."""
    seeds = _seeds(spark, data_dir)
    agg = seeds.groupBy("seed").agg(
        F.count_distinct("file_name").alias("files"), F.count(F.lit(1)).alias("lines")
    )
    return agg.filter(F.col("files") >= 2)


CROSS_FILE_SEEDS_SQL = f"""
SELECT seed, count(DISTINCT file_name)::BIGINT AS files, count(*)::BIGINT AS lines
FROM {q.SEEDS} WHERE length(seed) > 0 AND NOT starts_with(seed, '#')
GROUP BY seed HAVING count(DISTINCT file_name) >= 2
"""


def repeat_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seed k times unchanged, k from its file's experiment."""
    seeds = _seeds(spark, data_dir).join(_settings(spark, data_dir, "samples_per_seed"), "experiment_id")
    out = expand_seeds(seeds, F.col("samples_per_seed"), augment=False)
    return out.select("seed_line_id", "sample_idx", F.col("seed").alias("source_seed"), "instruction")


REPEAT_SEEDS_SQL = f"""
SELECT s.seed_line_id, g.i::INT AS sample_idx, s.seed AS source_seed, s.seed AS instruction
FROM {q.SEEDS} s JOIN experiments e ON s.experiment_id = e.experiment_id,
     LATERAL (SELECT unnest(range(0, greatest(e.samples_per_seed, 0))) AS i) g
WHERE length(s.seed) > 0 AND NOT starts_with(s.seed, '#')
"""


def augment_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """k templated paraphrases per seed, distinct until the templates run out."""
    seeds = _seeds(spark, data_dir).join(_settings(spark, data_dir, "samples_per_seed", "augment"), "experiment_id")
    out = expand_seeds(seeds, F.col("samples_per_seed"), augment=F.col("augment"))
    return out.select("seed_line_id", "sample_idx", F.col("seed").alias("source_seed"), "instruction")


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each experiment's ordered plan cut into batches of its batch size."""
    seeds = _seeds(spark, data_dir).join(
        _settings(spark, data_dir, "samples_per_seed", "batch_size"), "experiment_id"
    )
    k = F.col("samples_per_seed")
    positioned = plan_positions(seeds, list(SEED_ORDER), k, group_by=["experiment_id"])
    expanded = expand_seeds(positioned, k, augment=False)
    batched = cut_batches(expanded, F.col("batch_size"), k)
    return batched.select("seed_line_id", "sample_idx", "experiment_id", "position", "batch_id")


ASSIGN_BATCHES_SQL = f"""
WITH s AS (SELECT s.*, e.samples_per_seed AS k, e.batch_size FROM {q.SEEDS} s
           JOIN experiments e ON s.experiment_id = e.experiment_id
           WHERE length(s.seed) > 0 AND NOT starts_with(s.seed, '#') AND e.samples_per_seed > 0),
p AS (SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY arrived_at, file_name, line_no, seed_line_id) - 1 AS sp FROM s)
SELECT seed_line_id, g.i::INT AS sample_idx, experiment_id, (sp * k + g.i)::BIGINT AS position,
       ((sp * k + g.i) // batch_size)::BIGINT AS batch_id
FROM p, LATERAL (SELECT unnest(range(0, k)) AS i) g
"""


def completed_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct seeds that have at least one committed pair."""
    return store_completed_seeds(read_table(spark, data_dir, "pair_store"), read_table(spark, data_dir, "store_commits"))


COMPLETED_SEEDS_SQL = f"SELECT DISTINCT source_seed FROM {q.COMMITTED_PAIRS}"


def pending(seeds: DataFrame, done: DataFrame) -> DataFrame:
    """Seeds whose exact text has no committed pair (resume skips the rest)."""
    return seeds.join(done.withColumnRenamed("source_seed", "seed"), "seed", "left_anti")


def pending_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed lines not yet present in the committed store, in plan order."""
    done = completed_seeds(spark, data_dir)
    return pending(_seeds(spark, data_dir), done).select("seed_line_id", "seed")


PENDING_SEEDS_SQL = f"""
SELECT seed_line_id, seed FROM {q.SEEDS}
WHERE length(seed) > 0 AND NOT starts_with(seed, '#')
  AND seed NOT IN (SELECT source_seed FROM {q.COMMITTED_PAIRS})
"""


def generation_plan(
    seeds: DataFrame,
    done: DataFrame | None,
    samples_per_seed: int = 3,
    augment: bool = True,
    batch_size: int = 8,
) -> DataFrame:
    """Resume, expand and batch: the plan a generation run executes."""
    live = pending(seeds, done) if done is not None else seeds
    positioned = plan_positions(live, list(SEED_ORDER), samples_per_seed)
    expanded = expand_seeds(positioned, samples_per_seed, augment=augment)
    return cut_batches(expanded, batch_size, samples_per_seed)


def plan_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeds not yet committed, three paraphrases each, cut into batches of eight."""
    seeds = require_seeds(_seeds(spark, data_dir))
    plan = generation_plan(seeds, completed_seeds(spark, data_dir))
    return plan.select("seed_line_id", "sample_idx", F.col("seed").alias("source_seed"), "instruction", "batch_id")


def preview_plan(spark: SparkSession, data_dir: str, rows: int = 5, samples_per_seed: int = 3) -> DataFrame:
    """Dry run: the first ``rows`` planned instructions; no model call, nothing written.

    Only the first ``ceil(rows / k)`` pending seeds can reach the preview, so
    a top-k over seeds replaces ranking the whole plan.
    """
    live = pending(_seeds(spark, data_dir), completed_seeds(spark, data_dir))
    first = live.orderBy(*SEED_ORDER).limit(math.ceil(rows / samples_per_seed))
    # The window runs over at most ceil(rows / k) seeds.
    ranked = first.withColumn("seed_position", F.row_number().over(Window.orderBy(*SEED_ORDER)) - 1)
    expanded = cut_batches(expand_seeds(ranked, samples_per_seed, augment=True), 1, samples_per_seed)
    return expanded.filter(F.col("position") < rows).select(
        F.col("position").cast("int").alias("position"), F.col("seed").alias("source_seed"), "instruction"
    )


def _done_by_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = committed_pairs(
        read_table(spark, data_dir, "pair_store").select("commit_id", "source_seed"),
        read_table(spark, data_dir, "store_commits"),
    )
    return pairs.select("experiment_id", F.col("source_seed").alias("seed"), F.lit(True).alias("done")).distinct()


def seed_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """(experiment_id, seed, done) over distinct seeds of each experiment's files."""
    listed = _seeds(spark, data_dir).select("experiment_id", "seed").distinct()
    marked = listed.join(_done_by_experiment(spark, data_dir), ["experiment_id", "seed"], "left")
    return marked.select("experiment_id", "seed", F.coalesce("done", F.lit(False)).alias("done"))


def seed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment: distinct seeds listed, already committed, and still pending."""
    status = seed_status(spark, data_dir)
    agg = status.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("listed"), F.count_if("done").alias("done")
    )
    return agg.withColumn("pending", F.col("listed") - F.col("done"))


_STATUS_SQL = f"""
WITH l AS (SELECT DISTINCT experiment_id, seed FROM {q.SEEDS} WHERE length(seed) > 0 AND NOT starts_with(seed, '#')),
d AS (SELECT DISTINCT experiment_id, source_seed FROM {q.COMMITTED_PAIRS}),
st AS (SELECT l.experiment_id, l.seed, (d.source_seed IS NOT NULL) AS done FROM l
       LEFT JOIN d ON l.experiment_id = d.experiment_id AND l.seed = d.source_seed)
"""

SEED_COVERAGE_SQL = (
    _STATUS_SQL
    + """SELECT experiment_id, count(*)::BIGINT AS listed, count(*) FILTER (WHERE done)::BIGINT AS done,
       count(*) FILTER (WHERE NOT done)::BIGINT AS pending FROM st GROUP BY experiment_id"""
)


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and distinct seed: is it done (committed) or must it still run?

    Pairs of unfinished or unlogged commits count as never written.
    """
    status = materialise(seed_status(spark, data_dir), "seed-status")
    counts = status.groupBy("experiment_id").agg(F.count_if("done").alias("done"), F.count_if(~F.col("done")).alias("pending"))
    for row in counts.orderBy("experiment_id").collect():
        log.info("experiment %s: %d seeds done, %d pending", row["experiment_id"], row["done"], row["pending"])
    return status.select("experiment_id", F.col("seed").alias("source_seed"), "done")


RESUME_AFTER_STOP_SQL = _STATUS_SQL + "SELECT experiment_id, seed AS source_seed, done FROM st"
