"""Training rows to chat records.

Role columns are chosen once per table by case-insensitive alias priority;
each row then becomes an optional system message (whenever the system
value is non-null, even empty), a user message and an assistant message.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Column-name aliases per role, highest priority first.
INSTRUCTION_ALIASES = ("instruction", "prompt", "input", "question", "user")
OUTPUT_ALIASES = ("output", "response", "completion", "answer", "assistant")
SYSTEM_ALIAS = "system"


class MissingRoleError(ValueError):
    """The table has no column for a required role."""


@dataclass(frozen=True)
class RoleColumns:
    instruction: str
    output: str
    system: str | None


def detect_roles(columns: list[str]) -> RoleColumns:
    """Pick role columns; when names differ only in case the later one wins."""
    by_lower: dict[str, str] = {}
    for c in columns:
        by_lower[c.lower()] = c
    instruction = next((by_lower[a] for a in INSTRUCTION_ALIASES if a in by_lower), None)
    output = next((by_lower[a] for a in OUTPUT_ALIASES if a in by_lower), None)
    if instruction is None or output is None:
        raise MissingRoleError(f"no instruction or output column among {columns}")
    return RoleColumns(instruction, output, by_lower.get(SYSTEM_ALIAS))


def resolve_columns(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project ``keep`` plus instruction, output and system, cast to string.

    Columns are renamed by position first, so names that differ only in
    case never clash in Spark's case-insensitive resolution.
    """
    cols = df.columns
    roles = detect_roles(cols)
    unique = [f"__pf_c{i}" for i in range(len(cols))]
    renamed = df.toDF(*unique)

    def pick(name: str | None) -> Column:
        if name is None:
            return F.lit(None).cast("string")
        idx = max(i for i, c in enumerate(cols) if c == name)
        return F.col(unique[idx]).cast("string")

    kept = [F.col(unique[cols.index(k)]).alias(k) for k in keep]
    return renamed.select(
        *kept,
        pick(roles.instruction).alias("instruction"),
        pick(roles.output).alias("output"),
        pick(roles.system).alias("system"),
    )


def chat_messages(instruction: Column, output: Column, system: Column | None = None) -> Column:
    """[system if non-null], user, assistant; null texts become 'None'."""
    def msg(role: str, content: Column) -> Column:
        return F.struct(F.lit(role).alias("role"), content.alias("content"))

    user = msg("user", F.coalesce(instruction.cast("string"), F.lit("None")))
    assistant = msg("assistant", F.coalesce(output.cast("string"), F.lit("None")))
    if system is None:
        return F.array(user, assistant)
    sys_msg = F.when(system.isNotNull(), msg("system", system.cast("string")))
    return F.array_compact(F.array(sys_msg, user, assistant))


def to_chat(df: DataFrame, keep: tuple[str, ...] = (), system: bool = True) -> DataFrame:
    """``keep`` columns plus ``messages`` from instruction, output and system columns."""
    sys_col = F.col("system") if system and "system" in df.columns else None
    return df.select(*keep, chat_messages(F.col("instruction"), F.col("output"), sys_col).alias("messages"))
