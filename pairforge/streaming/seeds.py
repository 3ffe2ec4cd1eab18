"""Streaming seed tables: keep the seed table, and the pending seeds ready
for generation, current as seed files arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pairforge.sources.seeds import seeds_from_lines
from pairforge.streaming.sources import BatchTable, run_available

SEED_COLUMNS = ("seed_line_id", "file_name", "line_no", "seed")


def seed_table_stream(lines: DataFrame) -> DataFrame:
    """Seed rows of a stream of raw seed-file lines."""
    return seeds_from_lines(lines).select(*SEED_COLUMNS, "experiment_id", "arrived_at")


def run_seed_table(spark: SparkSession, lines: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Append the seeds of every newly arrived file to a Parquet table.

    The file sink commits each micro-batch through its own log, so a
    restart neither re-reads a file nor writes its seeds twice.
    """
    writer = seed_table_stream(lines).writeStream.format("parquet").option("path", table).outputMode("append")
    run_available(writer, checkpoint)
    return spark.read.parquet(table)


def run_pending_seeds(
    spark: SparkSession,
    lines: DataFrame,
    completed: Callable[[], DataFrame],
    table: str,
    checkpoint: str,
) -> DataFrame:
    """For each arriving file, write its seeds that have no committed pair.

    ``completed`` opens the distinct committed source seeds anew at every
    micro-batch, so pairs committed meanwhile are honoured.  Each batch is
    written once; a replayed batch finds its complete output and skips.
    """
    out = BatchTable(spark, table)

    def batch(df: DataFrame, batch_id: int) -> None:
        seeds = seed_table_stream(df)
        pending = seeds.join(completed().withColumnRenamed("source_seed", "seed"), "seed", "left_anti")
        out.write(pending.select("seed_line_id", "seed", "file_name", "line_no"), batch_id)

    run_available(lines.writeStream.foreachBatch(batch), checkpoint)
    got = out.read()
    if got is None:
        return spark.createDataFrame([], "seed_line_id long, seed string, file_name string, line_no int")
    return got.drop("batch_id")
