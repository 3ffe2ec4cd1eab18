"""Edge cases of the text, quality and exact-dedup rules."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pairforge.functions.text import dedup_key, is_refusal, strip_ws, word_count
from pairforge.operators.dedup import dedup_exact
from pairforge.operators.quality import REASONS, rejection_counts, with_reject_reason


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "t string").select(expr(F.col("t")).alias("v")).first()["v"]


def test_word_count_uses_python_whitespace(spark):
    assert _one(spark, word_count, "a b") == 2
    assert _one(spark, word_count, "a\u001fb") == 2
    assert _one(spark, word_count, "a​b") == 1
    assert _one(spark, word_count, "") == 0
    assert _one(spark, word_count, None) == 0
    assert _one(spark, word_count, "　") == 0
    assert _one(spark, word_count, "​") == 1
    assert _one(spark, word_count, "  one\ttwo\n three  ") == 3


def test_word_count_matches_python_split(spark):
    texts = ["x y", "  a b ", "\x1c\x1dq", "tab\tsep\x0bv", "\u0085z", "a" * 5]
    got = [
        r["v"]
        for r in spark.createDataFrame([(t,) for t in texts], "t string").select(word_count("t").alias("v")).collect()
    ]
    assert got == [len(t.split()) for t in texts]


def test_strip_and_key(spark):
    assert _one(spark, strip_ws, "　 a b \n") == "a b"
    assert _one(spark, dedup_key, "  HI There\n") == "hi there"
    # full Unicode lower-casing: dotted capital I becomes i + combining dot
    assert _one(spark, dedup_key, "İ") == "i̇"


def test_refusal_phrases(spark):
    match = ["I'm sorry", "I cant help with that", "it has an air of calm", "the API cannot generate keys", "I AM UNABLE"]
    # A curly apostrophe is not a straight one.
    miss = ["I’m sorry", "we're sorry", "I cannot help with that", "I can't provide that"]
    df = spark.createDataFrame([(t,) for t in match + miss], "t string")
    got = [r["v"] for r in df.select(is_refusal("t").alias("v")).collect()]
    assert got == [True] * len(match) + [False] * len(miss)


def _reasons(spark, rows):
    df = spark.createDataFrame(rows, "id int, instruction string, output string")
    return {r["id"]: r["reject_reason"] for r in with_reject_reason(df).collect()}


def test_length_bounds_are_inclusive(spark):
    def w(n):
        return " ".join(["w"] * n)

    rows = [
        (1, "two words", w(39)),
        (2, "two words", w(40)),
        (3, "two words", w(600)),
        (4, "two words", w(601)),
        (5, "one", w(50)),
        (6, "x " * 200, w(50)),
        (7, "x " * 201, w(50)),
        (8, "two words", "I'm sorry I cannot do"),
        (9, "two words", w(45) + " as an ai"),
        (10, "two words", None),
        (11, "two words", "   "),
    ]
    got = _reasons(spark, rows)
    assert got == {
        1: "short_output",
        2: None,
        3: None,
        4: "long_output",
        5: "short_instruction",
        6: None,
        7: "long_instruction",
        8: "short_output",
        9: "refusal",
        10: "empty",
        11: "empty",
    }


def test_rejection_counts_keep_zero_rows(spark):
    df = spark.createDataFrame([(1, "a b", None)], "id int, instruction string, output string")
    counts = {r["reason"]: r["n"] for r in rejection_counts(with_reject_reason(df)).collect()}
    assert set(counts) == set(REASONS)
    assert counts["empty"] == 1 and sum(counts.values()) == 1


def test_exact_dedup_first_wins_and_inner_spaces_matter(spark):
    rows = [(1, 1, "Hi there"), (2, 1, "HI THERE\n"), (3, 1, "Hi  there"), (4, 2, "hi there")]
    df = spark.createDataFrame(rows, "ord int, batch int, output string")
    kept = sorted(r["ord"] for r in dedup_exact(df, ["ord"]).collect())
    assert kept == [1, 3]
    per_batch = sorted(r["ord"] for r in dedup_exact(df, ["ord"], within=["batch"]).collect())
    assert per_batch == [1, 3, 4]


WS = [chr(c) for c in range(0x110000) if chr(c).isspace()]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(WS + ["​", "a", "bc", "İ", "#"]), st.text(max_size=3)), max_size=12))
def test_word_count_and_strip_match_python(spark, parts):
    # random strings built from every whitespace character and a few lookalikes
    text = "".join(parts)
    row = (
        spark.createDataFrame([(text,)], "t string")
        .select(word_count("t").alias("w"), strip_ws("t").alias("s"), dedup_key("t").alias("k"))
        .first()
    )
    assert row["w"] == len(text.split())
    assert row["s"] == text.strip()
    assert row["k"] == text.strip().lower()
