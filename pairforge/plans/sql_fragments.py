"""DuckDB SQL fragments that restate the text rules for reference queries.

The reference queries next to each job state its result independently of
the Spark code, over the same tables registered as views.
"""

from __future__ import annotations

from pairforge.functions.text import REFUSAL_PATTERN, WHITESPACE_CLASS


def words(expr: str) -> str:
    """Word count of a text expression (null counts 0)."""
    return f"coalesce(len(regexp_extract_all({expr}, '[^{WHITESPACE_CLASS}]+')), 0)"


def strip(expr: str) -> str:
    """Strip the whitespace set at both ends."""
    return f"regexp_replace({expr}, '^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$', '', 'g')"


def key(expr: str) -> str:
    """Exact-dedup key.  DuckDB lower-cases U+0130 to a bare i, while full
    Unicode mapping gives i followed by U+0307, so that letter is mapped first."""
    return f"lower(replace({strip(expr)}, chr(304), 'i' || chr(775)))"


def refusal(expr: str) -> str:
    pattern = REFUSAL_PATTERN.replace("'", "''")
    return f"coalesce(regexp_matches({expr}, '(?i){pattern}'), false)"


def reason(output: str = "output", instruction: str = "instruction", lo=40, hi=600, ilo=2, ihi=200, refusals="true") -> str:
    ow, iw = words(output), words(instruction)
    return (
        f"CASE WHEN {ow} = 0 THEN 'empty' WHEN {ow} < {lo} THEN 'short_output' "
        f"WHEN {ow} > {hi} THEN 'long_output' WHEN {iw} < {ilo} THEN 'short_instruction' "
        f"WHEN {iw} > {ihi} THEN 'long_instruction' "
        f"WHEN {refusals} AND {refusal(output)} THEN 'refusal' END"
    )


def own_reason() -> str:
    """Reject reason of response r by the bounds and refusal switch of its experiment e."""
    return reason(
        "r.output", "r.instruction", "e.min_output_words", "e.max_output_words", "e.min_instruction_words",
        "e.max_instruction_words", "e.filter_refusals",
    )


REASONS_VALUES = (
    "(VALUES ('empty'), ('short_output'), ('long_output'), ('short_instruction'), "
    "('long_instruction'), ('refusal')) AS rs(reason)"
)

DISTINCT_RESPONSES = "(SELECT DISTINCT * FROM responses)"

SEEDS = (
    f"(SELECT line_id AS seed_line_id, experiment_id, file_name, line_no, arrived_at, "
    f"{strip('line')} AS seed FROM seed_lines)"
)

COMMITTED_PAIRS = (
    "(SELECT p.*, c.experiment_id, c.finished_at FROM pair_store p "
    "JOIN store_commits c ON p.commit_id = c.commit_id WHERE c.finished_at IS NOT NULL)"
)
