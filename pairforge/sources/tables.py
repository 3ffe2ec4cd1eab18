"""Access to the engine's Parquet tables by name.

A data folder holds one ``<name>.parquet`` per table: the response log,
seed-file lines, example-file lines, the pair store and its commit log, run
configurations and training rows.  Reads are lazy, so column pruning and
filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "experiments",
    "seed_lines",
    "example_lines",
    "responses",
    "response_vectors",
    "store_commits",
    "pair_store",
    "train_rows",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily scan one table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))
