"""The teacher response log: one row per logged attempt-set, with replays.

Retried commits write exact copies of a response, so every consumer first
collapses rows that share a ``response_id``.  Collapsing after projecting
only the columns a job needs keeps that shuffle narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG_ORDER = ("committed_at", "response_id")

RESPONSE_COLUMNS = (
    "response_id",
    "experiment_id",
    "run_id",
    "batch_id",
    "seed_line_id",
    "source_seed",
    "sample_idx",
    "instruction",
    "output",
    "teacher_model",
    "status",
    "attempts",
    "requested_at",
    "committed_at",
    "latency_ms",
    "tokens_out",
)


def distinct_responses(df: DataFrame) -> DataFrame:
    """One row per response_id (copies are equal, so any copy stands in)."""
    return df.dropDuplicates(["response_id"])


def replay_counts(df: DataFrame) -> DataFrame:
    """response_id and its number of log rows, for ids logged more than once."""
    return (
        df.groupBy("response_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )
