"""Nearest vectors by shifted Hilbert curves, completed to exact results.

Vectors are projected to a few dimensions, and Hilbert curves through shifted
copies of that space put neighbours close together in one order each.  Spark
range-partitions the vectors along every curve; a query is compared with its
own block of the order and the two beside it, and the best of all curves merge.

The worst of these first results bounds what is still missing.  Blocks of the
first curve are compact, so a block's centre and radius tell whether any of its
vectors could be nearer; only such blocks are compared in full.  Clustered
vectors need few of them, vectors without structure most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairforge.llm.common import map_groups, materialise
from pairforge.llm.near_vectors import unit, usable

CURVES, DIMENSIONS, BITS = 4, 8, 7
#: Vectors in a block; a power of two.
BLOCK = 1024


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Each point's position on the Hilbert curve through a grid of 2**bits cells a side."""
    x = points.astype(np.int64).T.copy()
    n, top = len(x), 1 << (bits - 1)
    q = top
    while q > 1:
        for i in range(n):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = top
    while q > 1:
        turn ^= np.where((x[-1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> bit) & 1)
    return key


def curve_keys(vectors: np.ndarray) -> np.ndarray:
    """One key for each vector and curve; every curve has its own projection and shift."""
    rng = np.random.default_rng(10)
    width = vectors.shape[1]
    keys = []
    for _ in range(CURVES):
        axes = rng.standard_normal((width, DIMENSIONS))
        shift = rng.uniform(0, 0.5, DIMENSIONS)
        # Projections of unit vectors have a spread of about one.
        cells = (vectors @ axes / 8 + 0.25 + shift) * 2**BITS
        keys.append(hilbert_keys(np.clip(cells, 0, 2**BITS - 1)))
    return np.stack(keys, axis=1)


def _nearest(k: int):
    def work(group: pd.DataFrame) -> tuple | None:
        asks = group["asks"].to_numpy()
        queries, rows = group[asks], group[~asks]
        if queries.empty or rows.empty:
            return None
        a = np.stack([np.frombuffer(v) for v in queries["vector"]])
        b = np.stack([np.frombuffer(v) for v in rows["vector"]])
        uid, ids = rows["uid"].to_numpy(), rows["id"].to_numpy()
        scores = a @ b.T
        scores[queries["uid"].to_numpy()[:, None] == uid[None, :]] = -np.inf
        last = min(k, len(b)) - 1
        out = []
        for i, own in enumerate(queries["uid"]):
            near = scores[i] >= max(-2.0, np.partition(-scores[i], last)[last] * -1 - 1e-12)
            at = np.flatnonzero(near)
            exact = (a[i] * b[at]).sum(axis=1)
            order = np.lexsort((ids[at], -exact))[:k]
            out += [(own, uid[at[j]], ids[at[j]], exact[j]) for j in order]
        return tuple(map(np.array, zip(*out))) if out else None

    return work


def _reachable(group: pd.DataFrame) -> tuple | None:
    """Blocks that may hold a vector nearer to some query than its worst result so far."""
    asks = group["asks"].to_numpy()
    queries, blocks = group[asks], group[~asks]
    if queries.empty or blocks.empty:
        return None
    a = np.stack([np.frombuffer(v) for v in queries["vector"]])
    b = np.stack([np.frombuffer(v) for v in blocks["vector"]])
    apart = np.arccos(np.clip(a @ b.T, -1, 1)) - blocks["bound"].to_numpy()[None, :]
    best = np.cos(np.maximum(apart, 0))
    wanted = (best >= queries["bound"].to_numpy()[:, None] - 1e-9).any(axis=0)
    part = np.full(wanted.sum(), queries["part"].iloc[0])
    return (part, blocks["block"].to_numpy()[wanted]) if wanted.any() else None


def _summary(group: pd.DataFrame) -> tuple:
    """A block's centre, and the largest angle between it and a vector of the block."""
    vectors = np.stack([np.frombuffer(v) for v in group["vector"]])
    centre = vectors.sum(axis=0)
    length = np.sqrt((centre * centre).sum())
    centre = centre / length if length > 1e-9 else vectors[0]
    radius = np.arccos(np.clip(vectors @ centre, -1, 1)).max()
    return np.array([group["block"].iloc[0]]), np.array([centre.tobytes()], object), np.array([radius])


def nearest_vectors(
    vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` rows of largest cosine for each row that is a query.

    ``is_query`` is a condition on the columns of ``vectors``.  A query's own
    row is no candidate, but other rows are, also those that repeat it.  Ties
    go to smaller ids.  Null, zero and non-finite vectors and null ids take no
    part.  A vector shorter than others counts as if zeros followed.  With fewer
    than ``k`` candidates all are returned; an empty table gives an empty result.
    """
    source = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    width = source.agg(F.max(F.size("vector"))).first()[0] or 0

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uid = TaskContext.get().partitionId() << 40
        for pdf in batches:
            found = [usable(v) for v in pdf["vector"]]
            at = [i for i, v in enumerate(found) if v is not None and not pd.isna(pdf["id"].iloc[i])]
            if at:
                scaled = unit(np.stack([np.pad(found[i], (0, width - len(found[i]))) for i in at]))
                yield pd.DataFrame({
                    "uid": np.arange(uid, uid + len(at)), "id": pdf["id"].iloc[at].astype("int64").to_numpy(), "asks": pdf["asks"].iloc[at].to_numpy(),
                    "vector": [v.tobytes() for v in scaled], "keys": list(curve_keys(scaled)),
                })
                uid += len(at)

    rows = materialise(source.mapInPandas(prepare, "uid long, id long, asks boolean, vector binary, keys array<long>"), "curve-keys")
    n = max(1, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = materialise(
        rows.select("uid", "id", "asks", "vector", F.posexplode("keys").alias("curve", "key"))
        .repartitionByRange(n, "curve", "key", "uid")
        .sortWithinPartitions("curve", "key", "uid")
        .withColumn("block", F.shiftright(F.monotonically_increasing_id(), BLOCK.bit_length() - 1)),
        "curve-orders",
    )
    columns = ("query", "uid", "id", "score")
    schema = "query long, uid long, id long, score double"
    asking = ordered.filter("asks").withColumn("block", F.explode(F.array(F.col("block") - 1, F.col("block"), F.col("block") + 1)))
    beside = ordered.withColumn("asks", F.lit(False)).unionByName(asking)
    first = materialise(map_groups(beside.select("block", "asks", "uid", "id", "vector"), "block", _nearest(k), schema, columns), "first-nearest")

    # How near the k-th result is so far; fewer results bound nothing.
    place = Window.partitionBy("query").orderBy(F.desc("score"), "id", "uid")
    kth = first.distinct().withColumn("rank", F.row_number().over(place)).filter(F.col("rank") == k).select(F.col("query").alias("uid"), F.col("score").alias("bound"))
    parts = max(1, -(-rows.filter("asks").count() // BLOCK))
    queries = materialise(
        rows.filter("asks").join(kth, "uid", "left").select(
            "uid", "id", "vector", F.coalesce("bound", F.lit(-2.0)).alias("bound"), F.pmod(F.xxhash64("uid"), F.lit(parts)).alias("part")
        ),
        "bounded-queries",
    )
    along = ordered.filter("curve = 0").select("block", "uid", "id", "vector")
    blocks = materialise(map_groups(along.select("block", "vector"), "block", _summary, "block long, vector binary, bound double", ("block", "vector", "bound")), "blocks")
    groups = max(1, -(-blocks.count() // BLOCK))
    tested = blocks.select(
        F.explode(F.expr(f"sequence(0L, {parts - 1}L)")).alias("part"), F.pmod(F.xxhash64("block"), F.lit(groups)).alias("of"),
        F.lit(False).alias("asks"), "block", "vector", "bound",
    ).unionByName(
        queries.select("part", F.explode(F.expr(f"sequence(0L, {groups - 1}L)")).alias("of"), F.lit(True).alias("asks"), F.lit(0).cast("long").alias("block"), "vector", "bound")
    )
    open_blocks = materialise(
        map_groups(tested.withColumn("key", F.xxhash64("part", "of")), "key", _reachable, "part long, block long", ("part", "block")), "open-blocks"
    )
    compared = along.join(open_blocks, "block").select(F.xxhash64("part", "block").alias("key"), F.lit(False).alias("asks"), "uid", "id", "vector").unionByName(
        queries.join(open_blocks, "part").select(F.xxhash64("part", "block").alias("key"), F.lit(True).alias("asks"), "uid", "id", "vector")
    )
    found = first.unionByName(map_groups(compared, "key", _nearest(k), schema, columns)).distinct()
    ranked = found.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= k)
    names = queries.select(F.col("uid").alias("query"), F.col("id").alias("query_id"))
    return ranked.join(names, "query").select("query_id", "rank", F.col("id").alias(id_col), "score")
