"""Run-health reports beyond the per-query views: how failures cluster in
generation batches, how long store commits take, and which seeds produce
near-duplicate answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairforge.plans.similarity import dedup_semantic
from pairforge.plans.cleaning import clean_responses
from pairforge.sources.tables import read_table


def batch_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: batches, batches with at least one failed call, and the rows
    those batches hold.  A pipeline that blanks a whole batch on one failed
    call would lose ``rows_in_failed_batches`` answers; per-row status keeps
    all but ``failed_rows``."""
    raw = read_table(spark, data_dir, "responses").select("response_id", "run_id", "batch_id", "status").distinct()
    per_batch = raw.groupBy("run_id", "batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("status") != "ok").alias("failed")
    )
    return per_batch.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if(F.col("failed") > 0).alias("failed_batches"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("failed").cast("bigint").alias("failed_rows"),
        F.sum(F.when(F.col("failed") > 0, F.col("rows")).otherwise(0)).cast("bigint").alias("rows_in_failed_batches"),
    )


BATCH_FAILURES_SQL = """
WITH b AS (SELECT run_id, batch_id, count(*) AS rows, count(*) FILTER (WHERE status <> 'ok') AS failed
           FROM (SELECT DISTINCT response_id, run_id, batch_id, status FROM responses) GROUP BY run_id, batch_id)
SELECT run_id, count(*)::BIGINT AS batches, count(*) FILTER (WHERE failed > 0)::BIGINT AS failed_batches,
       sum(rows)::BIGINT AS rows, sum(failed)::BIGINT AS failed_rows,
       sum(CASE WHEN failed > 0 THEN rows ELSE 0 END)::BIGINT AS rows_in_failed_batches
FROM b GROUP BY run_id
"""


def commit_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment: commits logged, finished and open, and the mean and
    longest commit time in seconds of the finished ones."""
    commits = read_table(spark, data_dir, "store_commits")
    secs = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    return commits.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("commits"),
        F.count_if(F.col("finished_at").isNotNull()).alias("finished"),
        F.count_if(F.col("finished_at").isNull()).alias("open"),
        F.avg(secs).alias("mean_seconds"),
        F.max(secs).alias("max_seconds"),
    )


COMMIT_DURATIONS_SQL = """
SELECT experiment_id, count(*)::BIGINT AS commits, count(finished_at)::BIGINT AS finished,
       count(*) FILTER (WHERE finished_at IS NULL)::BIGINT AS open,
       avg((epoch_us(finished_at) - epoch_us(started_at)) / 1000000.0)::DOUBLE AS mean_seconds,
       max((epoch_us(finished_at) - epoch_us(started_at)) / 1000000.0)::DOUBLE AS max_seconds
FROM store_commits GROUP BY experiment_id
"""


def seed_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seed: answers that survive exact dedup, and how many of those
    semantic dedup drops as too similar to an earlier kept answer.  Seeds
    with a high share produce paraphrases that collapse to one answer."""
    clean = clean_responses(spark, data_dir).select("response_id", "source_seed")
    kept = dedup_semantic(spark, data_dir).select("response_id", F.lit(True).alias("__kept"))
    marked = clean.join(kept, "response_id", "left")
    return marked.groupBy("source_seed").agg(
        F.count(F.lit(1)).alias("clean"),
        F.count_if(F.col("__kept").isNull()).alias("semantic_dropped"),
    )
