"""Seed files, expansion, examples, prompts and chat records."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pairforge.operators.chat import MissingRoleError, detect_roles, to_chat
from pairforge.operators.expansion import TEMPLATES, expand_seeds
from pairforge.operators.prompts import build_messages, example_turns, render
from pairforge.sources.examples import check_example_line
from pairforge.sources.seeds import NoSeedsError, read_seed_files, seeds_from_lines

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _lines(spark, lines, file_name="f.txt"):
    rows = [(i, 1, file_name, i + 1, line, T0) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, experiment_id long, file_name string, line_no int, line string, arrived_at timestamp")


def test_comments_blanks_and_hashes_inside(spark):
    seeds = seeds_from_lines(_lines(spark, ["  # x", "a # b", "", "a # b", "  spaced 　"])).collect()
    assert [s["seed"] for s in seeds] == ["a # b", "a # b", "spaced"]


def test_seed_text_files_missing_file_warns(spark, caplog):
    folder = tempfile.mkdtemp(prefix="seeds-")
    path = os.path.join(folder, "s.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("# header\n\nfirst seed\n  second seed  \nfirst seed")
    seeds = read_seed_files(spark, [path, os.path.join(folder, "missing.txt")], 1).orderBy("line_no").collect()
    assert [(s["line_no"], s["seed"]) for s in seeds] == [(3, "first seed"), (4, "second seed"), (5, "first seed")]
    assert any("missing.txt" in r.message for r in caplog.records)
    with pytest.raises(NoSeedsError):
        read_seed_files(spark, [os.path.join(folder, "none.txt")], 1)


def _expand(spark, k, augment=True, seed_text="how do I reset"):
    df = spark.createDataFrame([(1, seed_text)], "seed_line_id long, seed string")
    return sorted((r["sample_idx"], r["instruction"]) for r in expand_seeds(df, k, augment).collect())


def test_expansion_counts_and_templates(spark):
    assert _expand(spark, 0) == []
    assert _expand(spark, 1) == [(0, "how do I reset")]
    six = [t for _, t in _expand(spark, 6)]
    assert sorted(six) == sorted(t.replace("{seed}", "how do I reset") for t in TEMPLATES)
    eight = [t for _, t in _expand(spark, 8)]
    assert len(eight) == 8 and len(set(eight[:6])) == 6
    assert [t for _, t in _expand(spark, 3, augment=False)] == ["how do I reset"] * 3


def test_templates_insert_seed_literally(spark):
    for text in ["{x} and $1 and %s", "{seed}"]:
        got = [t for _, t in _expand(spark, 6, seed_text=text)]
        assert sorted(got) == sorted(t.replace("{seed}", text) for t in TEMPLATES)


def test_template_choice_ignores_partitioning(spark):
    rows = [(i, f"seed {i}") for i in range(200)]
    df = spark.createDataFrame(rows, "seed_line_id long, seed string")
    a = {(r["seed_line_id"], r["sample_idx"]): r["instruction"] for r in expand_seeds(df.repartition(9), 4).collect()}
    b = {(r["seed_line_id"], r["sample_idx"]): r["instruction"] for r in expand_seeds(df.coalesce(1), 4).collect()}
    assert a == b


def test_example_line_checks():
    assert check_example_line("nope")[0] == "invalid_json"
    assert check_example_line('{"output":"b"}')[0] == "missing_key"
    assert check_example_line('{"instruction":5,"output":"b"}')[0] == "bad_instruction"
    assert check_example_line('{"instruction":"a","output":" "}')[0] == "bad_output"
    assert check_example_line("{'instruction':'a','output':'b'}")[0] == "invalid_json"
    assert check_example_line('{"instruction":"a","output":"b"} trailing')[0] == "invalid_json"
    assert check_example_line('﻿{"instruction":"a","output":"b"}')[0] == "invalid_json"
    assert check_example_line('{"instruction":"a","output":"b","output":"c"}') == ("ok", "a", "c")
    assert check_example_line('{"instruction":"caf\\u00e9","output":" b "}') == ("ok", "café", " b ")
    assert check_example_line("")[0] == "blank"


def test_prompt_messages(spark):
    ex = spark.createDataFrame([(0, "q1", "a1"), (1, "q2", "a2")], "example_rank int, instruction string, output string")
    turns = example_turns(ex)
    req = spark.createDataFrame([(1, "sys", "ask"), (2, None, "ask"), (3, "", "ask")], "id int, system_prompt string, instruction string")
    got = {r["id"]: [(m["role"], m["content"]) for m in r["messages"]] for r in build_messages(req, turns).collect()}
    assert len(got[1]) == 6 and got[1][0] == ("system", "sys") and got[1][-1] == ("user", "ask")
    assert len(got[2]) == 5 and len(got[3]) == 5
    assert got[2][0:2] == [("user", "q1"), ("assistant", "a1")]
    rendered = build_messages(req.filter("id = 1"), None).select(render(F.col("messages")).alias("p")).first()["p"]
    assert rendered == "<|system|>\nsys\n<|user|>\nask\n<|assistant|>\n"


def test_role_detection():
    r = detect_roles(["Question", "PROMPT", "Answer"])
    assert (r.instruction, r.output, r.system) == ("PROMPT", "Answer", None)
    r = detect_roles(["instruction", "input", "response", "System"])
    assert (r.instruction, r.output, r.system) == ("instruction", "response", "System")
    with pytest.raises(MissingRoleError):
        detect_roles(["question", "notes"])


def test_chat_records_system_and_none(spark):
    df = spark.createDataFrame(
        [(1, "i", "o", None), (2, "i", "o", ""), (3, None, None, "s")],
        "row_id int, instruction string, output string, system string",
    )
    got = {r["row_id"]: [(m["role"], m["content"]) for m in r["messages"]] for r in to_chat(df, keep=("row_id",)).collect()}
    assert got[1] == [("user", "i"), ("assistant", "o")]
    assert got[2] == [("system", ""), ("user", "i"), ("assistant", "o")]
    assert got[3] == [("system", "s"), ("user", "None"), ("assistant", "None")]
