"""Near-duplicate embeddings by cross-polytope hashing.

A vector is flipped by random signs and turned by fast Hadamard transforms; its
bucket is the coordinate axis it then lies closest to, sign included.  Three such
turns make one table's bucket, and each vector also enters the buckets with the
next best axis of one turn, so a close pair that lies across a border still meets.  Pairs
that share a bucket and a label are compared exactly.

Equal vectors are collapsed first.  Buckets are cut into blocks, and a block
pair returns each vector's number of links and one connecting link, not all
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairforge.llm.common import broadcast_if_small, in_blocks, map_groups, materialise
from pairforge.llm.components import connected_components

TABLES, TURNS = 8, 3
BLOCK_VECTORS = 1024


def usable(values) -> np.ndarray | None:
    """The vector in double precision, or None if it is null, zero or not finite throughout."""
    if values is None:
        return None
    vector = np.array(values, np.float64)
    return vector if len(vector) and np.isfinite(vector).all() and vector.any() else None


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one, without overflow for very large or small ones."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row; the width is a power of two."""
    n, half = x.shape[1], 1
    while half < n:
        x = x.reshape(len(x), -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), n)
        half *= 2
    return x / np.sqrt(n)


def buckets(vectors: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """An array (vectors, tables, TURNS + 1) of bucket numbers: the best axes, then one second-best each."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng(20).choice([-1.0, 1.0], (tables, TURNS, 3, width))
    out = np.zeros((len(vectors), tables, TURNS + 1), np.int64)
    for t in range(tables):
        for turn in range(TURNS):
            x = padded
            for flip in signs[t, turn]:
                x = hadamard(x * flip)
            best = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :2]
            axes = 2 * best + (np.take_along_axis(x, best, axis=1) < 0)
            out[:, t] = out[:, t] * (2 * width) + axes[:, :1]
            out[:, t, turn + 1] += axes[:, 1] - axes[:, 0]
        out[:, t] = out[:, t] * tables + t
    return out


def _count_links(threshold: float):
    def work(group: pd.DataFrame) -> tuple | None:
        low, high = int(group["lo"].iloc[0]), int(group["hi"].iloc[0])
        block = group["block"].to_numpy()
        if len(group) < 2 or low != high and (block == block[0]).all():
            return None
        group = group.iloc[np.argsort(block, kind="stable")]
        nodes = group["node"].to_numpy()
        copies = group["copies"].to_numpy()
        vectors = np.stack([np.frombuffer(v, np.float64) for v in group["vector"]])
        keys = np.stack(group["buckets"].to_numpy()).reshape(len(group), TABLES, -1)
        here = int(group["bucket"].iloc[0])
        split = len(group) if low == high else int((block == low).sum())
        a, b = np.nonzero(vectors[:split] @ (vectors if low == high else vectors[split:]).T >= threshold)
        if low == high:
            a, b = a[a < b], b[a < b]
        else:
            b = b + split
        # A pair that meets in several buckets counts in the smallest of them.
        counted = np.ones(len(a), bool)
        for t in range(TABLES):
            for p in range(keys.shape[2]):
                left = keys[a, t, p]
                earlier = left < here
                for q in range(keys.shape[2]):
                    counted &= ~(earlier & (left == keys[b, t, q]))
        a, b = a[counted], b[counted]
        if not len(a):
            return None
        links = np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
        root = np.arange(len(nodes))
        while True:
            lower = root.copy()
            np.minimum.at(lower, a, root[b])
            np.minimum.at(lower, b, root[a])
            lower = lower[lower]
            if (lower == root).all():
                break
            root = lower
        met = np.flatnonzero(links)
        return nodes[met], nodes[root[met]], links[met].astype(np.int64)

    return work


def near_vector_links(
    vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """(id, n_links, component_id, kept): one row for each input row.

    Vectors link when their labels are equal and not null and their cosine is
    at least ``threshold``.  ``n_links`` counts the other rows linked directly,
    repeated rows included; ``component_id`` is the smallest id reachable by
    links.  Null, zero and non-finite vectors, null labels and vectors of other
    lengths than their partner's link with nothing.
    """
    source = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).cast("string").alias("label"))

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = [usable(v) if label is not None else None for v, label in zip(pdf["vector"], pdf["label"])]
            out = pd.DataFrame({"id": pdf["id"], "node": None, "vector": None, "buckets": None, "scope": None}, dtype=object)
            for width in {len(v) for v in found if v is not None}:
                at = [i for i, v in enumerate(found) if v is not None and len(v) == width]
                scaled = unit(np.stack([found[i] for i in at]))
                keys = buckets(scaled).reshape(len(at), -1)
                for i, v, k in zip(at, scaled, keys):
                    scope = f"{width}:{pdf['label'].iloc[i]}"
                    raw = v.tobytes()
                    out.iat[i, 1] = blake2b(scope.encode() + found[i].tobytes(), digest_size=16).digest()
                    out.iat[i, 2], out.iat[i, 3], out.iat[i, 4] = raw, k, scope
            yield out

    id_type = source.schema["id"].dataType.simpleString()
    rows = materialise(
        source.mapInPandas(prepare, f"id {id_type}, node binary, vector binary, buckets array<long>, scope string"), "hashed-vectors"
    )
    distinct = materialise(
        rows.filter("node is not null").groupBy("node").agg(
            F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"),
            F.first("buckets").alias("buckets"), F.first("scope").alias("scope"),
        ),
        "distinct-vectors",
    )
    entered = distinct.select("node", "scope", F.explode(F.array_distinct("buckets")).alias("bucket"))
    sizes = materialise(
        entered.groupBy("scope", "bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        .select("scope", "bucket", F.ceil(F.col("n") / BLOCK_VECTORS).cast("int").alias("blocks")),
        "vector-buckets",
    )
    members = entered.join(broadcast_if_small(sizes), ["scope", "bucket"]).withColumn("group", F.xxhash64("scope", "bucket"))
    compared = in_blocks(members.join(distinct.select("node", "copies", "vector", "buckets"), "node"), "group", "blocks", F.xxhash64("node"))
    found = materialise(
        map_groups(
            compared.select("pair_key", "lo", "hi", "block", "bucket", "node", "copies", "vector", "buckets"),
            "pair_key", _count_links(threshold), "a binary, b binary, links long", ("a", "b", "links"),
        ),
        "vector-links",
    )
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    known = distinct.select("node", "id", "copies")
    linked = known.join(connected_components(found.select("a", "b")), "node")
    smallest = linked.groupBy("component").agg(F.min("id").alias("smallest"))
    roots = linked.join(smallest, "component").select("node", "smallest")
    of_node = materialise(
        known.join(links, "node", "left").join(roots, "node", "left").select(
            "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("smallest", "id").alias("component_id")
        ),
        "vector-classes",
    )
    return (
        rows.select("id", "node")
        .join(broadcast_if_small(of_node), "node", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
            F.coalesce("component_id", "id").eqNullSafe(F.col("id")).alias("kept"),
        )
    )
