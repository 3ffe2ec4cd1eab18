"""Exact semantic dedup without a table of similar pairs.

The rule is sequential: a row stays unless an earlier row that stayed is too
similar.  Rows are cut into blocks in their order.  For each block, the rows kept
before it are spread over the cluster and tell which of the block's rows are too
similar to them, and the block's rows are searched in parallel for those without a
similar one in the block; only the others are then walked through in one task.
Every row is written once and compared only with rows that stay, so disk grows with the rows
and many near-equal rows cost about one comparison each with what is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairforge.operators.ordering import with_position
from pairforge.operators.similarity import close_to_any, matrix, order_key
from pairforge.session import materialise, work_dir

#: Numbers in the vectors of a block, and so the most that one task walks through or all hold in memory.
BLOCK_VALUES = 1 << 21
#: Rows of a block that are compared with each other at a time.
WALKED = 1024


def _without_partner(vectors: np.ndarray, start: int, threshold: float) -> np.ndarray:
    """Which of the ``WALKED`` rows from ``start`` on have no similar one among all ``vectors``."""
    some = vectors[start : start + WALKED]
    similar = some @ some.T > threshold
    np.fill_diagonal(similar, False)
    alone = ~similar.any(axis=1)
    for others in (vectors[:start], vectors[start + WALKED :]):
        alone[alone] = ~close_to_any(some[alone], others, threshold)
    return alone


def _mark_alone(some: DataFrame, asked: Broadcast) -> DataFrame:
    """The rows of a block with ``alone``, true for those without a similar one in the block and null for others."""
    parts = [(scope, start) for scope, (places, _, _) in asked.value.items() for start in range(0, len(places), WALKED)]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for scope, start in (parts[i] for i in pdf["id"]):
                places, vectors, limit = asked.value[scope]
                yield pd.DataFrame({"place": places[start : start + WALKED][_without_partner(vectors, start, limit)]})

    spark = some.sparkSession
    tasks = max(1, min(len(parts), 4 * spark.sparkContext.defaultParallelism))
    alone = spark.range(0, len(parts), 1, tasks).mapInPandas(search, "place long")
    return some.join(alone.withColumn("alone", F.lit(True)), "place", "left")


def _walk(pdf: pd.DataFrame) -> pd.DataFrame:
    """The rows of one scope that stay, by the sequential rule; those marked ``alone`` do without being compared."""
    pdf = pdf.sort_values("place" if "place" in pdf else ["t", "id"])
    alone = pdf.pop("alone").notna().to_numpy() if "alone" in pdf else np.zeros(len(pdf), bool)
    vectors, threshold = matrix(pdf["vec"]), float(pdf["threshold"].iloc[0])
    left, kept = np.flatnonzero(~alone), [*np.flatnonzero(alone)]
    while len(left):
        some, left = left[:WALKED], left[WALKED:]
        similar = vectors[some] @ vectors[some].T > threshold
        dropped, stays = np.zeros(len(some), bool), []
        for i in range(len(some)):
            if not dropped[i]:
                stays.append(some[i])
                dropped |= similar[i]
        kept.extend(stays)
        left = left[~close_to_any(vectors[left], vectors[stays], threshold)]
    return pdf.iloc[kept]


def keep_dissimilar(
    vectors: DataFrame, threshold: float | str = 0.92, scope: str | None = None, block: int | None = None
) -> DataFrame:
    """Ids of the rows that stay when each is dropped if its dot product with an earlier kept one is above ``threshold``.

    ``vectors`` has a unique ``id``, ``ts`` and ``vec``; rows are taken by
    time, missing ones last, then by id.  With ``scope`` only rows of equal
    scope are compared, and ``threshold`` may name a column with the scope's own.
    ``block`` rows are decided at a time, by default as many as memory allows.
    """
    spark = vectors.sparkSession
    own = F.col(threshold) if isinstance(threshold, str) else F.lit(float(threshold))
    rows = vectors.select("id", order_key()["t"].alias("t"), (F.col(scope) if scope else F.lit(0)).alias("scope"), own.cast("double").alias("threshold"), "vec")
    rows = materialise(rows, "semantic-rows")
    n, dim = rows.agg(F.count(F.lit(1)), F.max(F.size("vec"))).first()
    if not n:
        return vectors.select("id").limit(0)
    block = block or max(4096, BLOCK_VALUES // max(dim, 1))
    if n <= block:
        # One block needs no places and nothing to hold it against.
        return rows.groupBy("scope").applyInPandas(_walk, rows.schema).select("id")
    work = work_dir(spark, "semantic-dedup")
    placed = with_position(rows, ["t", "id"], position_col="place", id_cols=["id"]).drop("t")
    schema = placed.select("id", "scope", "threshold", "vec", "place").schema
    placed.withColumn("block", F.floor(F.col("place") / block)).repartition("block").write.partitionBy("block").parquet(f"{work}/rows")

    kept = []
    for number in range(-(-n // block)):
        some = spark.read.schema(schema).parquet(f"{work}/rows/block={number}")
        # One block of vectors.
        asked = spark.sparkContext.broadcast({
            s: (part["place"].to_numpy(), matrix(part["vec"]), float(part["threshold"].iloc[0]))
            for s, part in some.toPandas().groupby("scope")
        })
        some = _mark_alone(some, asked)
        if kept:

            def too_similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                for pdf in batches:
                    for group, part in pdf.groupby("scope"):
                        if group in asked.value:
                            places, held, limit = asked.value[group]
                            yield pd.DataFrame({"place": places[close_to_any(held, matrix(part["vec"]), limit)]})

            before = spark.read.schema(schema).parquet(*kept).select("scope", "vec")
            some = some.join(before.mapInPandas(too_similar, "place long").distinct(), "place", "left_anti")
        path = f"{work}/kept-{number}"
        stays = some.groupBy("scope").applyInPandas(_walk, schema)
        # In several files, so that all cores can read them.
        stays.repartition(spark.sparkContext.defaultParallelism).write.parquet(path)
        kept.append(path)
    return spark.read.schema(schema).parquet(*kept).select("id")
