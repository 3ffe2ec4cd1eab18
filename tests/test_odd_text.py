"""Lines and letters, made up for these tests, that are easy to get wrong."""

from __future__ import annotations

from pairforge.functions.text import is_refusal
from pairforge.sources.examples import check_example_line


def test_odd_example_lines_get_a_status():
    assert check_example_line('{"instruction": "a", "output": "\\ud800 b"}') == ("ok", "a", "? b")
    assert check_example_line("[" * 100_000)[0] == "invalid_json"
    assert check_example_line('{"instruction": "a", "output": "b", "n": ' + "9" * 5000 + "}")[0] == "ok"


def test_refusals_fold_case_simply(spark):
    rows = spark.createDataFrame([("I cannot provide",), ("ı cannot provide",), ("İ cannot provide",)], "t string")
    assert [r[0] for r in rows.select(is_refusal("t")).collect()] == [True, False, False]
