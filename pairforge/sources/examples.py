"""Few-shot example files: JSON lines of {"instruction": ..., "output": ...}.

Every line is tagged ``ok``, ``blank`` or with its first failing check, in
this order: ``invalid_json`` (strict JSON: no single quotes, no text after
the value, no leading byte-order mark; a repeated key keeps its last value),
``missing_key``, ``bad_instruction``, ``bad_output`` (not a string, or no
words).  Spark's variant parser rejects repeated keys and accepts trailing
text, so the strict parse is a small Arrow-batched Python helper; grouping,
reports and acceptance stay in Spark.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairforge.functions.text import strip_ws

STATUSES = ("ok", "blank", "invalid_json", "missing_key", "bad_instruction", "bad_output")

_PARSED = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("instruction", T.StringType()),
        T.StructField("output", T.StringType()),
    ]
)


def _reject_constant(name: str):
    raise ValueError(f"non-standard JSON constant {name}")


def _storable(text: str) -> str:
    """Text with lone surrogates, which UTF-8 can't hold, replaced by question marks."""
    return text.encode("utf-8", "replace").decode("utf-8")


def check_example_line(text: str | None) -> tuple[str, str | None, str | None]:
    """Status, instruction and output of one already stripped line."""
    if text is None or text == "":
        return ("blank", None, None)
    try:
        # No number is used, and very long ones can't be converted.
        value = json.loads(text, parse_constant=_reject_constant, parse_int=lambda digits: 0)
    except (ValueError, RecursionError):
        return ("invalid_json", None, None)
    if not isinstance(value, dict) or "instruction" not in value or "output" not in value:
        return ("missing_key", None, None)
    instruction, output = value["instruction"], value["output"]
    if not isinstance(instruction, str) or not instruction.split():
        return ("bad_instruction", None, None)
    if not isinstance(output, str) or not output.split():
        return ("bad_output", None, None)
    return ("ok", _storable(instruction), _storable(output))


@F.pandas_udf(_PARSED)
def _parse_lines(lines: pd.Series) -> pd.DataFrame:
    rows = [check_example_line(t) for t in lines]
    return pd.DataFrame(rows, columns=["status", "instruction", "output"])


def tag_example_lines(example_lines: DataFrame) -> DataFrame:
    """Add ``status``, and the parsed ``instruction`` and ``output`` of ok lines."""
    parsed = example_lines.withColumn("__pf_parsed", _parse_lines(strip_ws("line")))
    return parsed.select(
        *[c for c in example_lines.columns],
        F.col("__pf_parsed.status").alias("status"),
        F.col("__pf_parsed.instruction").alias("instruction"),
        F.col("__pf_parsed.output").alias("output"),
    )


def read_example_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Lines of few-shot JSON-lines files, each file named as in ``paths``; a missing one is an error."""

    def lines(path: str) -> DataFrame:
        parts = F.posexplode(F.split(F.regexp_replace("value", "\r?\n$", ""), "\r?\n")).alias("idx", "line")
        split = spark.read.text(path, wholetext=True).select(parts)
        return split.select(F.lit(path).alias("file_name"), (F.col("idx") + 1).cast("int").alias("line_no"), "line")

    return reduce(DataFrame.unionByName, [lines(p) for p in paths])


def file_report(tagged: DataFrame) -> DataFrame:
    """Per file: line counts by outcome, first bad line, and whether it is usable."""
    bad = ~F.col("status").isin("ok", "blank")
    agg = tagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == "ok").alias("ok"),
        F.count_if(F.col("status") == "blank").alias("blank"),
        F.count_if(bad).alias("bad"),
        F.min(F.when(bad, F.col("line_no"))).cast("int").alias("first_bad_line"),
        F.min_by(F.when(bad, F.col("status")), F.when(bad, F.col("line_no"))).alias("first_bad_reason"),
    )
    return agg.withColumn("accepted", (F.col("bad") == 0) & (F.col("ok") > 0))


def accepted_examples(tagged: DataFrame) -> DataFrame:
    """ok lines of files with no bad line and at least one ok line."""
    accepted = file_report(tagged).filter("accepted").select("file_name")
    ok = tagged.filter(F.col("status") == "ok").select("file_name", "line_no", "instruction", "output")
    return ok.join(accepted, "file_name", "left_semi")


def refused_files(tagged: DataFrame) -> DataFrame:
    """Files that cannot be used, with their lowest bad line and its reason."""
    return (
        file_report(tagged)
        .filter(~F.col("accepted"))
        .select(
            "file_name",
            "first_bad_line",
            F.coalesce(F.col("first_bad_reason"), F.lit("no_examples")).alias("reason"),
        )
    )
