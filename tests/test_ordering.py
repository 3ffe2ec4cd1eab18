"""Dense positions, seeded shuffles and exact-size splits against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pairforge.operators.ordering import split_positions, with_position, with_shuffle_position


def test_positions_equal_sorted_order_under_any_partitioning(spark):
    rng = random.Random(7)
    # Odd rows on purpose: repeated sort values (ties broken by id) and a hot group.
    rows = [(i, rng.randint(0, 20), "hot" if i % 3 == 0 else f"g{i % 5}") for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v int, g string")
    want_global = {r[0]: p for p, r in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    for parts in (1, 3, 17):
        got = with_position(df.repartition(parts), ["v", "id"], size_col="n", id_cols=["id"], num_partitions=parts)
        res = {r["id"]: (r["position"], r["n"]) for r in got.collect()}
        assert {k: v[0] for k, v in res.items()} == want_global
        assert {v[1] for v in res.values()} == {500}
    grouped = with_position(df, ["v", "id"], group_by=["g"], size_col="n", id_cols=["id"], num_partitions=5)
    res = {r["id"]: (r["position"], r["n"]) for r in grouped.collect()}
    for g in {r[2] for r in rows}:
        members = sorted((r for r in rows if r[2] == g), key=lambda r: (r[1], r[0]))
        for p, r in enumerate(members):
            assert res[r[0]] == (p, len(members))


def test_positions_join_back_other_columns(spark):
    df = spark.createDataFrame([(i, f"text {i}") for i in range(20)], "id long, body string")
    got = with_position(df, ["id"], id_cols=["id"]).collect()
    assert sorted((r["id"], r["position"], r["body"]) for r in got) == [(i, i, f"text {i}") for i in range(20)]
    with pytest.raises(ValueError):
        with_position(df, ["id"])


def test_shuffle_is_a_repeatable_permutation(spark):
    df = spark.createDataFrame([(i,) for i in range(300)], "id long")
    a = {r["id"]: r["position"] for r in with_shuffle_position(df.repartition(7), ["id"]).collect()}
    b = {r["id"]: r["position"] for r in with_shuffle_position(df.coalesce(1), ["id"]).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(300))
    assert [a[i] for i in range(300)] != list(range(300))
    c = {r["id"]: r["position"] for r in with_shuffle_position(df, ["id"], seed=7).collect()}
    assert c != a


@pytest.mark.parametrize(
    "n,v,train,valid",
    [(35, 0.1, 31, 4), (2, 0.1, 1, 1), (20, 0.9, 1, 19), (5, 1.0, 1, 4), (1, 0.1, 1, 1), (10, 0.0, 10, 10)],
)
def test_split_sizes(spark, n, v, train, valid):
    df = spark.createDataFrame([(i,) for i in range(n)], "id long")
    split = split_positions(with_shuffle_position(df, ["id"], size_col="group_size"), v)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts.get("train", 0) == train and counts.get("valid", 0) == valid
    if n <= 1 or v <= 0:
        assert split.select("id").distinct().count() == n


def test_split_per_group(spark):
    rows = [(i, "a" if i < 20 else "b", 0.9 if i < 20 else 0.0) for i in range(30)]
    df = spark.createDataFrame(rows, "id long, g string, v double")
    pos = with_shuffle_position(df, ["id"], group_by=["g"], size_col="group_size")
    split = split_positions(pos, F.col("v"))
    counts = {(r["g"], r["split"]): r["count"] for r in split.groupBy("g", "split").count().collect()}
    assert counts == {("a", "train"): 1, ("a", "valid"): 19, ("b", "train"): 10, ("b", "valid"): 10}
