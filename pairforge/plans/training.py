"""Jobs that turn stored pairs into chat-format train and validation data.

The split is exact: records get a seeded random position (range-partitioned
ranking, no single-task window), and the first ``max(1, floor(n*(1-v)))``
positions are train.  Results are materialised once as Parquet in the run's
working folder; the JSON-lines export is written from that copy, so nothing
upstream is computed twice.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairforge.functions.hashing import DEFAULT_SEED
from pairforge.functions.text import word_count
from pairforge.operators.chat import chat_messages, resolve_columns as pick_roles, to_chat as chat_records
from pairforge.operators.ordering import split_positions, with_shuffle_position
from pairforge.plans import sql_fragments as q
from pairforge.plans.cleaning import clean_pairs
from pairforge.session import materialise, work_dir
from pairforge.sources.dataset import read_dataset as read_directory, read_jsonl, write_jsonl
from pairforge.sources.store import committed_pairs
from pairforge.sources.tables import read_table

log = logging.getLogger(__name__)


def _train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_rows")


def read_training_directory(spark: SparkSession, directory: str) -> DataFrame:
    """Every Parquet file directly in ``directory``, united by column name."""
    return read_directory(spark, directory)


def resolve_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instruction, output and system columns of the training table, as strings."""
    return pick_roles(_train_rows(spark, data_dir), keep=("row_id",))


RESOLVE_COLUMNS_SQL = """
SELECT row_id, instruction::VARCHAR AS instruction, output::VARCHAR AS output, system::VARCHAR AS system FROM train_rows
"""


def to_chat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training row as a chat message list."""
    return chat_records(resolve_columns(spark, data_dir), keep=("row_id",))


_CHAT_SQL = """
CASE WHEN system IS NOT NULL THEN [{'role': 'system', 'content': system}] ELSE [] END
|| [{'role': 'user', 'content': coalesce(instruction, 'None')}, {'role': 'assistant', 'content': coalesce(output, 'None')}]
"""

TO_CHAT_SQL = f"SELECT row_id, {_CHAT_SQL} AS messages FROM train_rows"


def training_set_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: rows, missing roles, system messages and mean output length."""
    rows = _train_rows(spark, data_dir)
    roles = pick_roles(rows, keep=("src_file",))
    return roles.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("instruction").isNull()).alias("null_instruction"),
        F.count_if(F.col("output").isNull()).alias("null_output"),
        F.count_if(F.col("system").isNotNull()).alias("with_system"),
        F.avg(F.when(F.col("output").isNotNull(), word_count("output"))).cast("double").alias("mean_output_words"),
    )


TRAINING_SET_STATS_SQL = f"""
SELECT src_file, count(*)::BIGINT AS rows, count(*) FILTER (WHERE instruction IS NULL)::BIGINT AS null_instruction,
       count(*) FILTER (WHERE output IS NULL)::BIGINT AS null_output,
       count(*) FILTER (WHERE system IS NOT NULL)::BIGINT AS with_system,
       avg(CASE WHEN output IS NOT NULL THEN {q.words('output')} END)::DOUBLE AS mean_output_words
FROM train_rows GROUP BY src_file
"""


def shuffle_records(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A random, repeatable permutation of the training rows: positions 0..n-1."""
    rows = _train_rows(spark, data_dir).select("row_id")
    return with_shuffle_position(rows, ["row_id"], seed=seed)


def chat_splits(
    records: DataFrame, id_col: str, valid_share: float = 0.1, seed: int = DEFAULT_SEED, share_single: bool = True
) -> DataFrame:
    """(id, split, messages): shuffled records cut into exact-size splits."""
    positioned = with_shuffle_position(
        records.select(id_col), [id_col], seed=seed, size_col="group_size"
    )
    split = split_positions(positioned, valid_share, share_single=share_single)
    return split.join(records.select(id_col, "messages"), id_col).select(id_col, "split", "messages")


def export_splits(splits: DataFrame, out_dir: str) -> dict[str, object]:
    """Write the splits once, then train/ and valid/ JSON lines from that copy, in place of earlier ones.

    Returns the written frame and the train row count.
    """
    stored = materialise(splits, "split-records")
    for name in ("train", "valid"):
        write_jsonl(stored.filter(F.col("split") == name).select("messages"), f"{out_dir}/{name}")
    n_train = stored.filter(F.col("split") == "train").count()
    return {"records": stored, "train_count": n_train}


def prepare_training_data(
    spark: SparkSession, data_dir: str, valid_share: float = 0.1, out_dir: str | None = None
) -> DataFrame:
    """Training table to shuffled chat records and exact-size train/valid JSON lines."""
    records = to_chat(spark, data_dir)
    out = export_splits(chat_splits(records, "row_id", valid_share), out_dir or work_dir(spark, "training-data"))
    log.info("training data: %d train records", out["train_count"])
    return out["records"]


def prepare_training_directory(
    spark: SparkSession, directory: str, out_dir: str, id_col: str | None = None, valid_share: float = 0.1
) -> dict[str, object]:
    """The same, starting from a directory of Parquet files.

    Without ``id_col`` every row is a record of its own, numbered in a copy
    that is written once, so that equal rows stay apart.
    """
    rows = read_directory(spark, directory)
    key = id_col or "record_id"
    if id_col is None:
        rows = pick_roles(rows).withColumn(key, F.monotonically_increasing_id())
        rows = materialise(rows, "numbered-records")
    else:
        rows = pick_roles(rows, keep=(id_col,))
    return export_splits(chat_splits(chat_records(rows, keep=(key,)), key, valid_share), out_dir)


def train_from_store(spark: SparkSession, data_dir: str, valid_share: float = 0.1) -> DataFrame:
    """Train and validation chat records of all committed pairs, by way of a training directory."""
    root = work_dir(spark, "train-from-store")
    pairs = committed_pairs(read_table(spark, data_dir, "pair_store"), read_table(spark, data_dir, "store_commits"))
    pairs.select("instruction", "output", "source_seed", "teacher_model").write.parquet(f"{root}/directory")
    out = prepare_training_directory(spark, f"{root}/directory", f"{root}/chat", valid_share=valid_share)
    log.info("training data from the store: %d train records", out["train_count"])
    return out["records"].select("split", "messages")


def write_chat_jsonl(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the training rows as chat JSON lines, replacing the previous export, and read them back."""
    target = out_dir or work_dir(spark, "chat-jsonl")
    write_jsonl(to_chat(spark, data_dir).select("messages"), target)
    return read_jsonl(spark, target)


WRITE_CHAT_JSONL_SQL = f"SELECT {_CHAT_SQL} AS messages FROM train_rows"


def training_set_from_responses(
    spark: SparkSession, data_dir: str, valid_share: float = 0.1, out_dir: str | None = None
) -> DataFrame:
    """Logged responses to chat records fit to train on, each with its split.

    Replays are dropped, quality rules applied and the first copy of each
    output kept; records are shuffled and cut into exact-size splits, and
    train/valid JSON lines are written.
    """
    kept = clean_pairs(read_table(spark, data_dir, "responses"))
    records = kept.select(
        "response_id", chat_messages(F.col("instruction"), F.col("output")).alias("messages")
    )
    # Ranked and joined back: written once so the cleaning runs once.
    records = materialise(records, "response-records")
    out = export_splits(chat_splits(records, "response_id", valid_share, share_single=False), out_dir or work_dir(spark, "response-training"))
    return out["records"]
