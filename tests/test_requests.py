"""Requests by each experiment's own settings, the dry run, training from the store, and LSH recall."""

from __future__ import annotations

import math
import tempfile
from collections import Counter

import pytest

from pairforge.plans.requests import BAD_BATCH_SIZE, BAD_EXAMPLES, dry_run_report, experiment_setups, generation_requests, plan_requests, runnable
from pairforge.plans.training import train_from_store
from pairforge.sources.examples import read_example_files
from tests.conftest import duck_for

SETTINGS = (
    "experiment_id long, examples_file string, max_examples int, batch_size int, resume boolean, samples_per_seed int, "
    "augment boolean, system_prompt string, max_tokens int, temperature double, teacher_model string"
)


def _experiment(i, file, max_examples=5, batch_size=2, resume=True, system="Be brief."):
    return (i, file, max_examples, batch_size, resume, 2, False, system, 64, 0.5, "model-a")


def test_each_experiment_uses_its_own_settings(spark):
    # Example turns and seeds made up for this test.
    folder = tempfile.mkdtemp(prefix="examples-")
    good, bad = f"file://{folder}/good.jsonl", f"file://{folder}/bad.jsonl"
    with open(f"{folder}/good.jsonl", "w", encoding="utf-8") as fh:
        fh.writelines(f'{{"instruction": "q{i}", "output": "a{i}"}}\n' for i in range(3))
    with open(f"{folder}/bad.jsonl", "w", encoding="utf-8") as fh:
        fh.write("{'instruction': 'single quotes'}\n")
    experiments = spark.createDataFrame(
        [_experiment(1, good), _experiment(2, good, max_examples=2, resume=False, system=""), _experiment(3, bad), _experiment(4, None, batch_size=0),
         _experiment(5, None, max_examples=0)],
        SETTINGS,
    )
    setups = experiment_setups(experiments, read_example_files(spark, [good, bad]))
    failures = {r["experiment_id"]: r["failure"] for r in setups.collect()}
    assert failures == {1: None, 2: None, 3: BAD_EXAMPLES, 4: BAD_BATCH_SIZE, 5: None}
    seeds = spark.createDataFrame(
        [(10 * e + n, e, "s.txt", n, "same seed" if n == 1 else f"seed {n}") for e in range(1, 6) for n in (1, 2)],
        "seed_line_id long, experiment_id long, file_name string, line_no int, seed string",
    ).selectExpr("*", "timestamp'2026-03-01' AS arrived_at")
    done = spark.createDataFrame([(1, "same seed"), (2, "same seed")], "experiment_id long, source_seed string")
    rows = plan_requests(seeds, runnable(setups), done).collect()
    got = {(r["seed_line_id"], r["sample_idx"]): (r["batch_id"], [m["content"] for m in r["messages"]]) for r in rows}
    assert set(got) == {(i, k) for i in (12, 21, 22, 51, 52) for k in (0, 1)}
    assert got[12, 0] == (0, ["Be brief.", "q0", "a0", "q1", "a1", "q2", "a2", "seed 2"])
    assert got[22, 1][0] == 1 and len(got[22, 1][1]) == 5 and got[21, 0][1][:4] == got[22, 1][1][:4]
    assert got[51, 1] == (0, ["Be brief.", "same seed"])
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_example_files(spark, [f"file://{folder}/missing.jsonl"])


def test_dry_run_counts_what_generation_requests(spark, sf_dir):
    report = {r["experiment_id"]: r for r in dry_run_report(spark, sf_dir).collect()}
    experiments = {r["experiment_id"]: r for r in spark.read.parquet(f"{sf_dir}/experiments.parquet").collect()}
    assert set(report) == set(experiments)
    requests = generation_requests(spark, sf_dir).collect()
    sent = Counter(r["experiment_id"] for r in requests)
    for i, r in report.items():
        runs = r["outcome"] != "bad_examples" and experiments[i]["batch_size"] > 0
        assert sent[i] == (r["requests"] if runs else 0)
        assert (r["examples"] is None) == (r["outcome"] == "bad_examples")
        assert (r["example_output"] is None) == (not r["examples"])
    for r in requests:
        system = 1 if experiments[r["experiment_id"]]["system_prompt"] else 0
        assert len(r["messages"]) == system + 2 * report[r["experiment_id"]]["examples"] + 1


def test_stored_pairs_become_exact_splits(spark, sf_dir):
    rows = train_from_store(spark, sf_dir).collect()
    pairs = duck_for(sf_dir).sql(
        "SELECT instruction, output FROM pair_store JOIN store_commits USING (commit_id) WHERE finished_at IS NOT NULL"
    ).fetchall()
    assert Counter(tuple(m["content"] for m in r["messages"]) for r in rows) == Counter(pairs)
    assert sum(r["split"] == "train" for r in rows) == max(1, math.floor(len(pairs) * 0.9))
