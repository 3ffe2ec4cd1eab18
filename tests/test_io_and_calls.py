"""Model calls and retries, the pair store, training directories and JSON-lines exports."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pairforge.operators.inference import RateLimited, call_with_retry, generate
from pairforge.sources.dataset import EmptyDatasetError, read_dataset, read_jsonl, write_jsonl
from pairforge.sources.store import PairStore
from tests.teacher import Teacher


class _Script:
    def __init__(self, outcomes):
        self.outcomes = list(outcomes)
        self.calls = 0

    def __call__(self):
        self.calls += 1
        o = self.outcomes.pop(0)
        if isinstance(o, Exception):
            raise o
        return o


def test_retry_waits_then_succeeds_or_gives_up():
    waits = []
    res = call_with_retry(_Script([RateLimited(), RateLimited(), "text"]), sleep=waits.append)
    assert (res.output, res.status, res.attempts, waits) == ("text", "ok", 3, [1.0, 2.0])
    waits = []
    res = call_with_retry(_Script([RateLimited()] * 3), sleep=waits.append)
    assert (res.output, res.status, res.attempts, waits) == ("", "rate_limited", 3, [1.0, 2.0, 4.0])
    waits = []
    res = call_with_retry(_Script([ValueError(), ValueError(), ValueError()]), sleep=waits.append)
    assert (res.output, res.status, waits) == ("", "error", [1.0, 1.0])
    assert call_with_retry(_Script([None])).output == ""


def test_generate_job_one_row_per_request(spark):
    msgs = [[("user", f"question {i}")] for i in range(40)]
    rows = [(i, [{"role": r, "content": c} for r, c in m]) for i, m in enumerate(msgs)]
    df = spark.createDataFrame(rows, "id int, messages array<struct<role:string,content:string>>")
    def flaky():
        return Teacher(refuse_first=True)

    out = generate(df, flaky, batch_size=4, concurrent_calls=3, sleep=lambda s: None).collect()
    assert sorted(r["id"] for r in out) == list(range(40))
    assert all(r["status"] == "ok" and r["output"] for r in out)
    assert any(r["attempts"] == 2 and r["waited_s"] == 1.0 for r in out)
    again = {r["id"]: r["output"] for r in generate(df, Teacher).collect()}
    assert again == {r["id"]: r["output"] for r in out}


def test_store_commits_are_atomic_and_idempotent(spark):
    store = PairStore(spark, tempfile.mkdtemp(prefix="store-"))
    assert store.committed().count() == 0
    batch = spark.createDataFrame(
        [(1, "i", "o", "s", "m"), (2, "i2", "o2", "s", "m")], "pair_id long, instruction string, output string, source_seed string, teacher_model string"
    )
    assert store.append(batch, "c1", experiment_id=7)
    assert not store.append(batch, "c1")
    # an unfinished commit (pairs written, no log record) stays invisible
    batch.select("pair_id", F.lit("c2").alias("commit_id"), "instruction", "output", "source_seed", "teacher_model").write.parquet(
        f"{store.pairs_path}/c2"
    )
    got = store.committed().collect()
    assert sorted(r["pair_id"] for r in got) == [1, 2] and {r["experiment_id"] for r in got} == {7}


def test_training_directory_union(spark):
    folder = tempfile.mkdtemp(prefix="train-dir-")
    with pytest.raises(EmptyDatasetError):
        read_dataset(spark, folder)
    a = spark.createDataFrame([(1, "q", "a")], "row_id long, instruction string, output string")
    b = spark.createDataFrame([(2, "x", 5)], "row_id long, question string, output int")
    for name, df in (("a", a), ("b", b)):
        df.coalesce(1).write.parquet(f"{folder}/_w_{name}")
        part = [f for f in os.listdir(f"{folder}/_w_{name}") if f.endswith(".parquet")][0]
        os.link(f"{folder}/_w_{name}/{part}", f"{folder}/{name}.parquet")
    # a dataset in a subfolder is not read
    a.write.parquet(f"{folder}/nested/c.parquet")
    got = read_dataset(spark, folder)
    assert dict(got.dtypes)["output"] == "string"
    rows = sorted((r["row_id"], r["instruction"], r["question"], r["output"]) for r in got.collect())
    assert rows == [(1, "q", None, "a"), (2, None, "x", "5")]


def test_jsonl_export_replaces_previous(spark):
    out = tempfile.mkdtemp(prefix="jsonl-")
    msgs = "messages array<struct<role:string,content:string>>"
    first = spark.createDataFrame([([{"role": "user", "content": "héllo"}],)], msgs)
    second = spark.createDataFrame([([{"role": "user", "content": "b"}],), ([{"role": "user", "content": "ü"}],)], msgs)
    write_jsonl(first, out)
    write_jsonl(second, out)
    got = sorted(r["messages"][0]["content"] for r in read_jsonl(spark, out).collect())
    assert got == ["b", "ü"]


def test_exports_replace_earlier_ones_and_read_as_plain_folders(spark, sf_dir):
    from pairforge.plans.training import prepare_training_data

    out = f"{tempfile.mkdtemp(prefix='export-')}/out"
    prepare_training_data(spark, sf_dir, out_dir=out)
    split = prepare_training_data(spark, sf_dir, valid_share=0.5, out_dir=out).groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in split} == {name: spark.read.json(f"{out}/{name}").count() for name in ("train", "valid")}
    assert spark.read.json(f"{out}/train").columns == ["messages"]
    assert any(name.startswith("train.replaced-") for name in os.listdir(out))


def test_columns_of_differing_types_are_strings(spark):
    folder = tempfile.mkdtemp(prefix="types-")
    for select in ("1 AS id, cast(1.5 AS decimal(10,2)) AS price, 'x' AS note", "2 AS id, cast(2.5 AS decimal(12,2)) AS price",
                   "3 AS id, cast(3.5 AS decimal(10,2)) AS price", "4L AS id, cast(4.5 AS decimal(10,2)) AS price"):
        spark.sql(f"SELECT {select}").write.mode("append").parquet(folder)
    rows = read_dataset(spark, folder)
    assert sorted(map(tuple, rows.select("id", "price", "note").collect()), key=str) == [
        ("1", "1.50", "x"), ("2", "2.50", None), ("3", "3.50", None), ("4", "4.50", None)
    ]
    same = tempfile.mkdtemp(prefix="types-")
    for i in (1, 2):
        spark.sql(f"SELECT {i} AS id, cast({i} AS decimal(5,1)) AS price").write.mode("append").parquet(same)
    assert dict(read_dataset(spark, same).dtypes) == {"id": "int", "price": "decimal(5,1)"}


def test_generation_resumes_into_the_same_store(spark, sf_dir):
    from pairforge.operators.embedding import HashingEncoder
    from pairforge.plans.generation import generate_dataset

    root = tempfile.mkdtemp(prefix="gen-store-")
    with pytest.raises(ValueError, match="encoder_factory"):
        generate_dataset(spark, sf_dir, Teacher, store_root=root, run_id="run-a")
    first = generate_dataset(spark, sf_dir, Teacher, store_root=root, run_id="run-a", encoder_factory=HashingEncoder).collect()
    assert first
    # the rerun finds every seed it produced pairs for already committed
    second = generate_dataset(spark, sf_dir, Teacher, store_root=root, run_id="run-b", encoder_factory=HashingEncoder).collect()
    experiments = spark.read.parquet(f"{sf_dir}/experiments.parquet")
    resuming = {r["experiment_id"] for r in experiments.filter("resume").collect()}
    seeds_a = {(r["experiment_id"], r["source_seed"]) for r in first}
    new_b = [r for r in second if r["commit_id"].startswith("run-b") and r["experiment_id"] in resuming]
    assert not any((r["experiment_id"], r["source_seed"]) in seeds_a for r in new_b)
    assert len({r["pair_id"] for r in second}) == len(second)


def test_each_request_keeps_its_own_token_limit(spark):
    df = spark.createDataFrame(
        [(i, [{"role": "user", "content": f"question {i}"}], limit) for i, limit in enumerate([5, 7, 5, None])],
        "id int, messages array<struct<role:string,content:string>>, max_tokens int",
    )
    got = {r["id"]: len(r["output"].split()) for r in generate(df, Teacher, concurrent_calls=1).collect()}
    assert got[0] == 5 and got[1] == 7 and got[2] == 5 and got[3] >= 30


def test_seed_text_files_are_generated_for_their_experiment(spark, sf_dir):
    from pairforge.plans.generation import planned_requests
    from pairforge.sources.seeds import read_seed_files

    folder = tempfile.mkdtemp(prefix="seed-files-")
    with open(f"{folder}/seeds.txt", "w", encoding="utf-8") as fh:
        fh.write("how do tides work at night\n# comment\nwhy do cats purr so much\n")
    experiment = spark.read.parquet(f"{sf_dir}/experiments.parquet").filter("samples_per_seed > 0 AND batch_size > 0").first()
    # the second file does not exist: it is reported and skipped
    seeds = read_seed_files(spark, [f"file://{folder}/seeds.txt", f"file://{folder}/missing.txt"], experiment["experiment_id"])
    rows = planned_requests(spark, sf_dir, seeds=seeds).collect()
    assert len(rows) == 2 * experiment["samples_per_seed"]
    assert {r["source_seed"] for r in rows} == {"how do tides work at night", "why do cats purr so much"}
    assert {(r["max_tokens"], r["temperature"]) for r in rows} == {(experiment["max_tokens"], experiment["temperature"])}
