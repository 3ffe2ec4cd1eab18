"""Seed prompt files: one prompt per line, blank and ``#`` lines skipped.

Two entry points give the same seed table: :func:`seeds_from_lines` over a
table of raw file lines (as collected by an ingestion job), and
:func:`read_seed_files` over text files themselves.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairforge.functions.text import is_seed_text, strip_ws

log = logging.getLogger(__name__)

SEED_ORDER = ("arrived_at", "file_name", "line_no", "seed_line_id")


class NoSeedsError(ValueError):
    """Raised when a generation input holds no seed at all."""


def classify_lines(seed_lines: DataFrame) -> DataFrame:
    """Add the stripped text and a ``kind`` of blank, comment or seed."""
    stripped = strip_ws("line")
    return seed_lines.withColumn("stripped", stripped).withColumn(
        "kind",
        F.when(F.length("stripped") == 0, F.lit("blank"))
        .when(F.col("stripped").startswith("#"), F.lit("comment"))
        .otherwise(F.lit("seed")),
    )


def seeds_from_lines(seed_lines: DataFrame) -> DataFrame:
    """Seed rows from raw line rows: stripped, non-blank, non-comment; repeats stay."""
    cols = [c for c in ("experiment_id", "file_name", "line_no", "arrived_at") if c in seed_lines.columns]
    s = seed_lines.select(F.col("line_id").alias("seed_line_id"), *cols, strip_ws("line").alias("seed"))
    return s.filter(is_seed_text(F.col("seed")))


def require_seeds(seeds: DataFrame) -> DataFrame:
    """Fail fast when no seed was read (a one-row probe, not a count)."""
    if seeds.isEmpty():
        raise NoSeedsError("no seed was read from the seed files")
    return seeds


def read_seed_files(spark: SparkSession, paths: Sequence[str], experiment_id: int) -> DataFrame:
    """Read seed text files, warning on and skipping listed files that are missing.

    Each file is read whole and split into lines, so line numbers (1-based,
    blank lines counted) are exact; ``arrived_at`` is the file's
    modification time and ``seed_line_id`` a hash of path and line number.
    """
    present = []
    for p in paths:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p)
        if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            present.append(p)
        else:
            log.warning("seed file not found: %s", p)
    if not present:
        raise NoSeedsError("none of the listed seed files exists")
    files = (
        spark.read.text(present, wholetext=True)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("arrived_at"),
            F.posexplode(F.split(F.regexp_replace("value", "\r?\n$", ""), "\r?\n")).alias("idx", "line"),
        )
    )
    lines = files.select(
        F.xxhash64("file_name", "idx").alias("line_id"),
        F.lit(experiment_id).cast("bigint").alias("experiment_id"),
        "file_name",
        (F.col("idx") + 1).cast("int").alias("line_no"),
        "line",
        "arrived_at",
    )
    return seeds_from_lines(lines)
