"""Teacher prompts: message lists and their rendering as one prompt string.

A request is the system prompt (left out when null or empty), one user and
one assistant turn per few-shot example, then the instruction as the last
user turn.  The examples are drawn once per run, so they are one bounded row
(at most ``k`` examples) joined onto every request; Spark broadcasts it.
Rendering takes per-role markers as parameters, because the chat template
belongs to the model's tokenizer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairforge.functions.hashing import DEFAULT_SEED, seeded_hash
from pairforge.operators.ordering import with_position

MESSAGE_TYPE = "array<struct<role:string,content:string>>"


def message(role: str, content: Column) -> Column:
    return F.struct(F.lit(role).alias("role"), content.cast("string").alias("content"))


def sample_examples(examples: DataFrame, k: int = 5, per: str = "file_name", seed: int = DEFAULT_SEED) -> DataFrame:
    """Up to ``k`` examples per ``per`` group, drawn without replacement.

    Each example's rank is its seeded-hash position inside its group, so
    the draw is uniform, repeatable and independent of partitioning.
    """
    keyed = examples.withColumn("__pf_h", seeded_hash(per, "line_no", seed=seed, purpose="examples"))
    ranked = with_position(
        keyed.select(per, "line_no", "__pf_h"), ["__pf_h", "line_no"], group_by=[per], position_col="example_rank"
    )
    chosen = ranked.filter(F.col("example_rank") < k).select(per, "line_no", "example_rank")
    return examples.join(chosen, [per, "line_no"])


def example_turns(sampled: DataFrame, order_col: str = "example_rank", by: tuple[str, ...] = ()) -> DataFrame:
    """One row (for each ``by`` group) holding the example turns, in draw order."""
    pairs = F.array_sort(
        F.collect_list(F.struct(F.col(order_col).alias("o"), F.col("instruction").alias("i"), F.col("output").alias("a")))
    )
    turns = F.flatten(F.transform(pairs, lambda e: F.array(message("user", e["i"]), message("assistant", e["a"]))))
    return sampled.groupBy(*by).agg(F.coalesce(turns, F.array().cast(MESSAGE_TYPE)).alias("example_turns"))


def build_messages(
    requests: DataFrame,
    turns: DataFrame | None,
    system_col: str | None = "system_prompt",
    instruction_col: str = "instruction",
) -> DataFrame:
    """Add ``messages``: system (unless null or empty), example turns, then the instruction.

    Without ``turns``, each request's own ``example_turns`` are used if it has that column.
    """
    if turns is not None:
        requests = requests.withColumn("__pf_one", F.lit(1)).join(
            F.broadcast(turns.withColumn("__pf_one", F.lit(1))), "__pf_one"
        ).drop("__pf_one")
    elif "example_turns" not in requests.columns:
        requests = requests.withColumn("example_turns", F.array().cast(MESSAGE_TYPE))
    if system_col:
        sys = F.col(system_col)
        system = F.when(sys.isNotNull() & (sys != ""), F.array(message("system", sys))).otherwise(
            F.array().cast(MESSAGE_TYPE)
        )
    else:
        system = F.array().cast(MESSAGE_TYPE)
    msgs = F.concat(system, F.col("example_turns"), F.array(message("user", F.col(instruction_col))))
    return requests.withColumn("messages", msgs).drop("example_turns")


def render(
    messages: Column,
    role_prefix: str = "<|{role}|>\n",
    role_suffix: str = "\n",
    generation_prefix: str = "<|assistant|>\n",
) -> Column:
    """One prompt string: each message wrapped in its role markers, then an open assistant turn."""
    head, _, tail = role_prefix.partition("{role}")

    def fmt(m: Column) -> Column:
        return F.concat(F.lit(head), m["role"], F.lit(tail), m["content"], F.lit(role_suffix))

    return F.concat(F.array_join(F.transform(messages, fmt), ""), F.lit(generation_prefix))
