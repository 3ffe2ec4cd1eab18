"""Similarity pairs, LSH, greedy semantic dedup and components against
brute-force NumPy versions on vectors the tests build."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pairforge.operators.embedding import HashingEncoder, embed_texts
from pairforge.operators.semantic_dedup import keep_dissimilar
from pairforge.session import checkpoint_root

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _frame(spark, vecs, ts_step=1):
    rows = [(i + 100, T0 + dt.timedelta(seconds=(i * ts_step) % 50), [float(x) for x in v]) for i, v in enumerate(vecs)]
    return spark.createDataFrame(rows, "id long, ts timestamp, vec array<float>"), rows


def _order(rows):
    return {r[0]: (r[1], r[0]) for r in rows}


def _brute_pairs(rows, t):
    order = _order(rows)
    out = set()
    for i in range(len(rows)):
        for j in range(i + 1, len(rows)):
            a = np.asarray(rows[i][2], dtype=np.float32).astype(np.float64)
            b = np.asarray(rows[j][2], dtype=np.float32).astype(np.float64)
            if float(a @ b) > t:
                x, y = rows[i][0], rows[j][0]
                out.add((x, y) if order[x] < order[y] else (y, x))
    return out


def _clustered(n=300, dim=16, seed=3):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((25, dim))
    vecs = []
    for i in range(n):
        v = centres[i % 25] + rng.standard_normal(dim) * (0.05 if i % 4 else 0.6)
        vecs.append(v / np.linalg.norm(v))
    return vecs


def _greedy(rows, pairs):
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    nbrs = {}
    for a, b in pairs:
        nbrs.setdefault(b, set()).add(a)
    kept = []
    for r in order:
        if not (nbrs.get(r[0], set()) & set(kept)):
            kept.append(r[0])
    return set(kept)


@pytest.mark.parametrize("block", [7, 50, 8192])
def test_semantic_dedup_follows_the_sequential_rule(spark, block):
    df, rows = _frame(spark, _clustered())
    assert {r["id"] for r in keep_dissimilar(df, 0.92, block=block).collect()} == _greedy(rows, _brute_pairs(rows, 0.92))
    assert keep_dissimilar(df.limit(0)).count() == 0
    scoped = [(r[0], r[1], r[2], r[0] % 3, 0.8 + r[0] % 3 / 20) for r in rows]
    got = keep_dissimilar(spark.createDataFrame(scoped, "id long, ts timestamp, vec array<float>, g int, t double"), "t", "g", block)
    want = set()
    for g in range(3):
        part = [r for r in rows if r[0] % 3 == g]
        want |= _greedy(part, _brute_pairs(part, 0.8 + g / 20))
    assert {r["id"] for r in got.collect()} == want


def test_hashing_encoder_gives_unit_vectors(spark):
    df = spark.createDataFrame([(1, "reset the password"), (2, "reset the password"), (3, ""), (4, None)], "id int, output string")
    got = {r["id"]: r["embedding"] for r in embed_texts(df).collect()}
    assert abs(sum(x * x for x in got[1]) - 1.0) < 1e-5
    assert got[1] == got[2]
    assert all(x == 0.0 for x in got[3]) and all(x == 0.0 for x in got[4])
    assert len(HashingEncoder(dim=8).encode(["a b"])[0]) == 8
    assert df.select(F.lit(1)).count() == 4


def _rows_written(spark, purpose, job):
    """What ``job`` returns, and the rows that it wrote into working folders of that purpose."""
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.glob(f"{purpose}-*"))
    done = job()
    new = set(root.glob(f"{purpose}-*")) - before
    return done, sum(pq.ParquetFile(f).metadata.num_rows for folder in new for f in folder.rglob("*.parquet"))


def test_semantic_dedup_writes_each_row_once(spark):
    df, _ = _frame(spark, np.eye(120))
    kept, written = _rows_written(spark, "semantic-dedup", lambda: keep_dissimilar(df, 0.92, block=10).count())
    # Once in its block, once as kept.
    assert kept == 120 and written == 240


def test_semantic_dedup_within_groups_writes_each_row_once(spark):
    df, _ = _frame(spark, np.eye(90))
    grouped = df.withColumn("g", F.col("id") % 3).withColumn("t", F.lit(0.9))
    kept, written = _rows_written(spark, "semantic-dedup", lambda: keep_dissimilar(grouped, "t", "g", 10).count())
    assert kept == 90 and written == 180


def test_semantic_dedup_of_one_block_writes_no_blocks(spark):
    df, rows = _frame(spark, _clustered(200))
    kept, written = _rows_written(spark, "semantic-dedup", lambda: {r["id"] for r in keep_dissimilar(df, 0.92).collect()})
    assert written == 0 and kept == _greedy(rows, _brute_pairs(rows, 0.92))


def _first_of_group(rows, pairs):
    """The first row, in order, that chains of pairs lead to from each row."""
    order, first = _order(rows), {r[0]: r[0] for r in rows}
    moved = True
    while moved:
        moved = False
        for a, b in pairs:
            low = min(first[a], first[b], key=order.get)
            moved |= first[a] != low or first[b] != low
            first[a] = first[b] = low
    return first


def test_rows_without_a_similar_one_are_found_before_the_walk():
    import pandas as pd

    from pairforge.operators import semantic_dedup

    vecs = np.random.default_rng(5).standard_normal((2500, 16))
    vecs /= np.linalg.norm(vecs, axis=1)[:, None]
    # Partners in one part, and in different ones.
    vecs[7], vecs[2400] = vecs[3], vecs[1500]
    similar = vecs @ vecs.T > 0.92
    np.fill_diagonal(similar, False)
    got = np.concatenate([semantic_dedup._without_partner(vecs, start, 0.92) for start in range(0, 2500, semantic_dedup.WALKED)])
    assert (got == ~similar.any(axis=1)).all() and not got[[3, 7, 1500, 2400]].any()
    # Equal rows: the walk compares only those that aren't marked.
    rows = pd.DataFrame({"place": range(4), "threshold": 0.92, "vec": [vecs[0]] * 4, "alone": [True, True, None, None]})
    assert sorted(semantic_dedup._walk(rows)["place"]) == [0, 1, 2]
