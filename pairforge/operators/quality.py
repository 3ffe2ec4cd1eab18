"""Quality rules for teacher answers: empty, length bounds and refusals.

Every response gets the first failing check as its ``reject_reason`` (null
when it passes).  The checks are one ``CASE WHEN`` chain of built-in
expressions: cheap word counts short-circuit before the refusal regex, and
word counts are projected once so the chain does not recount them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairforge.functions.text import is_refusal, word_count

REASONS = (
    "empty",
    "short_output",
    "long_output",
    "short_instruction",
    "long_instruction",
    "refusal",
)


@dataclass(frozen=True)
class QualityRules:
    """Inclusive word bounds and the refusal switch.  Fields may be Columns
    (for per-experiment settings joined onto each row) or plain values."""

    min_output_words: int | Column = 40
    max_output_words: int | Column = 600
    min_instruction_words: int | Column = 2
    max_instruction_words: int | Column = 200
    filter_refusals: bool | Column = True


#: The columns of a run configuration that hold its rules, in the order of the fields above.
RULE_COLUMNS = (
    "min_output_words",
    "max_output_words",
    "min_instruction_words",
    "max_instruction_words",
    "filter_refusals",
)


def rules_in_columns() -> QualityRules:
    """Each row's own rules, from the run configuration joined onto it."""
    return QualityRules(*[F.col(c) for c in RULE_COLUMNS])


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def with_word_counts(
    df: DataFrame, output_col: str = "output", instruction_col: str = "instruction"
) -> DataFrame:
    """Add ``output_words`` and ``instruction_words`` (null text counts 0)."""
    return df.withColumn("output_words", word_count(output_col)).withColumn(
        "instruction_words", word_count(instruction_col)
    )


def reject_reason(
    output_words: Column,
    instruction_words: Column,
    output: Column,
    rules: QualityRules = QualityRules(),
) -> Column:
    """First failing check, in the fixed order of ``REASONS``; null if none."""
    return (
        F.when(output_words == 0, F.lit("empty"))
        .when(output_words < _lit(rules.min_output_words), F.lit("short_output"))
        .when(output_words > _lit(rules.max_output_words), F.lit("long_output"))
        .when(instruction_words < _lit(rules.min_instruction_words), F.lit("short_instruction"))
        .when(instruction_words > _lit(rules.max_instruction_words), F.lit("long_instruction"))
        .when(_lit(rules.filter_refusals) & F.coalesce(is_refusal(output), F.lit(False)), F.lit("refusal"))
    )


def with_reject_reason(
    df: DataFrame,
    rules: QualityRules = QualityRules(),
    output_col: str = "output",
    instruction_col: str = "instruction",
    reason_col: str = "reject_reason",
) -> DataFrame:
    """Tag each row with its first failing quality check."""
    counted = with_word_counts(df, output_col, instruction_col)
    return counted.withColumn(
        reason_col,
        reject_reason(F.col("output_words"), F.col("instruction_words"), F.col(output_col), rules),
    )


def quality_filter(df: DataFrame, rules: QualityRules = QualityRules(), **kw) -> DataFrame:
    """Keep rows that pass every check."""
    return with_reject_reason(df, rules, **kw).filter(F.col("reject_reason").isNull())


def rejection_counts(
    df: DataFrame, by: tuple[str, ...] | list[str] = (), reason_col: str = "reject_reason"
) -> DataFrame:
    """Rows per reason (and per ``by`` group), zeros included.

    One conditional aggregate with map-side partial counts, then an unpivot:
    no join against a reason table is needed to keep the zero rows.
    """
    aggs = [F.count_if(F.col(reason_col) == F.lit(r)).alias(r) for r in REASONS]
    counted = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return counted.unpivot(list(by), list(REASONS), "reason", "n").select(
        *by, "reason", F.col("n").cast("bigint").alias("n")
    )
