"""Helpers shared by the operators: table access, one-time writes, streamed groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairforge.session import materialise

__all__ = ["broadcast_if_small", "each_in_turn", "in_blocks", "map_groups", "materialise", "table", "with_plain_names"]

#: Rows up to which a narrow side (ids and a few numbers) is broadcast.
BROADCAST_ROWS = 500_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily scan one Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def broadcast_if_small(narrow: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a written, narrow frame for broadcast when its row count allows it.

    Larger frames stay as they are, and Spark joins them by a shuffle.
    """
    return F.broadcast(narrow) if narrow.count() <= max_rows else narrow


def with_plain_names(docs: DataFrame, used: tuple[str, ...], work: Callable[..., DataFrame]) -> DataFrame:
    """Run ``work(docs, *used)`` on columns renamed by position, then restore their names.

    Working columns can so never clash with those of the input.  ``work`` keeps
    all columns in order and may append others, which replace input columns of
    the same name.
    """
    names = docs.columns
    plain = [f"input_{i}" for i in range(len(names))]
    done = work(docs.toDF(*plain), *[plain[names.index(c)] for c in used])
    added = done.columns[len(names) :]
    return done.select(*[F.col(p).alias(n) for p, n in zip(plain, names) if n not in added], *added)


def each_in_turn(items: Column, value_type: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """What ``step(at, item)`` gives for every item of an array, as an array.

    ``step`` returns the next ``at``, which starts at 0, and a value.  Values
    are appended in short runs, so a long array isn't copied for each of them.
    """

    def add(seen: Column, item: Column) -> Column:
        at, value = step(seen["at"], item)
        is_long = F.size(seen["run"]) >= 128
        runs = F.when(is_long, F.array_append(seen["runs"], seen["run"])).otherwise(seen["runs"])
        run = F.when(is_long, F.array(value)).otherwise(F.array_append(seen["run"], value))
        return F.struct(at.alias("at"), runs.alias("runs"), run.alias("run"))

    none = F.array().cast(f"array<{value_type}>")
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{value_type}>>").alias("runs"), none.alias("run"))
    return F.aggregate(items, start, add, lambda seen: F.concat(F.flatten(seen["runs"]), seen["run"]))


def in_blocks(members: DataFrame, group: str, blocks: str, row_hash) -> DataFrame:
    """Deal each group's rows to block pairs, so that no task holds a whole group.

    ``blocks`` names the column with the group's number of blocks.  Every row
    falls into one block and goes to each pair that its block belongs to.
    Adds ``lo``, ``hi``, ``block`` and the grouping key ``pair_key``.
    """
    return (
        members.withColumn("block", F.pmod(row_hash, F.col(blocks)).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col(blocks).cast("int") - 1)))
        .withColumn("lo", F.least("block", "other"))
        .withColumn("hi", F.greatest("block", "other"))
        .drop("other")
        .withColumn("pair_key", F.xxhash64(group, "lo", "hi"))
    )


def map_groups(
    df: DataFrame, key: str, work: Callable[[pd.DataFrame], tuple | None], schema: str, columns: tuple[str, ...]
) -> DataFrame:
    """Apply ``work`` to every group of rows with one ``key``, many small groups a batch.

    Rows are shuffled by the key, sorted and streamed, so a task holds one
    group at a time.  ``work`` returns equally long arrays, one per output
    column, or None.  Callers keep groups bounded (see :func:`in_blocks`).
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        last = None

        def table_of(found: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame({c: np.concatenate([f[i] for f in found]) for i, c in enumerate(columns)})

        for pdf in batches:
            if not len(pdf):
                continue
            keys = pdf[key].to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            found = []
            for start, end in zip(cuts, cuts[1:]):
                if held and keys[start] != last:
                    done = work(pd.concat(held) if len(held) > 1 else held[0])
                    held = []
                    if done is not None:
                        found.append(done)
                last = keys[start]
                held.append(pdf.iloc[start:end])
            if found:
                yield table_of(found)
        if held and (done := work(pd.concat(held) if len(held) > 1 else held[0])) is not None:
            yield table_of([done])

    return df.repartition(F.col(key)).sortWithinPartitions(key).mapInPandas(run, schema)
