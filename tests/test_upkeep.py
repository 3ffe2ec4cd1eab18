"""Snapshots of the pair store, cleaning it anew, and completing vectors."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pairforge.plans import upkeep
from pairforge.plans.store import read_committed_pairs
from pairforge.sources.store import PairStore
from tests.conftest import duck_for, rows_of


def _pairs(spark, ids):
    return spark.createDataFrame([(i, "q", f"a{i}", "s", "m", i % 2) for i in ids], "pair_id long, instruction string, output string, source_seed string, teacher_model string, experiment_id long")


def test_snapshots_replace_commits_in_one_go(spark):
    store = PairStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.append(_pairs(spark, [1, 2]), "a")
    store.append(_pairs(spark, [3]), "b", experiment_id=7)
    before = rows_of(store.committed().drop("commit_id").collect())
    store.compact()
    assert rows_of(store.committed().drop("commit_id").collect()) == before
    assert {r["commit_id"] for r in store.committed().collect()} == {"merged-0-0", "merged-0-1", "merged-0-7"}
    # Replaced commits aren't written again, and later ones are read beside the snapshot.
    assert not store.append(_pairs(spark, [9]), "a") and store.append(_pairs(spark, [4]), "c")
    # A snapshot that was never finished doesn't count.
    _pairs(spark, [99]).write.parquet(f"{store.root}/snapshots/000000000001-stopped/pairs")
    assert sorted(r["pair_id"] for r in store.committed().collect()) == [1, 2, 3, 4]
    store.replace(lambda pairs: pairs.filter("pair_id <> 2"))
    assert sorted(r["pair_id"] for r in store.committed().collect()) == [1, 3, 4] and store.finished().count() == 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_store_upkeep_on_given_tables(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip("no such tables")
    got = upkeep.compact_store(spark, data_dir)
    assert rows_of(got.collect()) == rows_of(duck_for(data_dir).execute(upkeep.COMPACT_STORE_SQL).fetchall())
    stored = {r["pair_id"]: tuple(r) for r in read_committed_pairs(spark, data_dir).drop("commit_id").collect()}
    clean = upkeep.reclean_store(spark, data_dir).collect()
    assert 0 < len(clean) < len(stored) and all(stored[r["pair_id"]] == tuple(r) for r in clean)


def test_vectors_are_completed_once(spark):
    responses = spark.createDataFrame([(1, "a b"), (2, "a b"), (3, "c"), (4, "c"), (4, "c"), (5, " "), (6, None), (7, "A b")], "response_id long, output string")
    vectors = spark.createDataFrame([(2, "new", [1.0] + [0.0] * 31), (3, "old", [0.0, 1.0] + [0.0] * 30)], "response_id long, encoder string, vec array<float>")
    done = upkeep.complete_vectors(responses, vectors, "new")
    rows = {r["response_id"]: r for r in done.collect()}
    assert {i: r["origin"] for i, r in rows.items()} == {1: "shared", 2: "kept", 3: "encoded", 4: "encoded", 7: "encoded"}
    assert rows[1]["vec"] == rows[2]["vec"] and rows[3]["vec"] == rows[4]["vec"] != [0.0, 1.0] + [0.0] * 30
    assert all(abs(sum(x * x for x in r["vec"]) - 1) < 1e-5 and len(r["vec"]) == 32 for r in rows.values())
    again = upkeep.complete_vectors(responses, done.withColumn("encoder", F.lit("new")), "new")
    assert {r["origin"] for r in again.collect()} == {"kept"}
