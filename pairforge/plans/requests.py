"""What generation asks the teacher: every experiment's own settings, few-shot examples and requests."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairforge.functions.hashing import DEFAULT_SEED, seeded_hash
from pairforge.operators.expansion import assign_batches, expand_seeds, plan_positions
from pairforge.operators.ordering import with_position
from pairforge.operators.prompts import MESSAGE_TYPE, build_messages, example_turns
from pairforge.session import materialise
from pairforge.sources.examples import accepted_examples, tag_example_lines
from pairforge.sources.seeds import SEED_ORDER, seeds_from_lines
from pairforge.sources.store import committed_pairs, completed_by_experiment
from pairforge.sources.tables import read_table

log = logging.getLogger(__name__)

BAD_EXAMPLES = "few-shot file missing or refused"
BAD_BATCH_SIZE = "batch size below 1"


def experiment_setups(
    experiments: DataFrame, example_lines: DataFrame, uploads: DataFrame | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """``experiments`` with ``example_turns`` and ``failure``, the reason why one can't run, else null.

    The few-shot file is the latest upload under the experiment's
    ``examples_file``; without ``uploads`` that setting names the file itself.
    Up to ``max_examples`` are used, in file order if that is all of them,
    else drawn at random once for the experiment.
    """
    files = experiments.select("experiment_id", "max_examples", F.col("examples_file").alias("file_name"))
    if uploads is not None:
        latest = uploads.groupBy(F.col("config_path").alias("path")).agg(
            F.max_by("file_name", F.struct("uploaded_at", "upload_id")).alias("uploaded")
        )
        files = files.join(latest, F.col("file_name") == F.col("path")).select(
            "experiment_id", "max_examples", F.col("uploaded").alias("file_name")
        )
    offered = materialise(files.join(accepted_examples(tag_example_lines(example_lines)), "file_name"), "offered-examples")
    draw = seeded_hash("experiment_id", "line_no", seed=seed, purpose="examples").alias("draw")
    places = with_position(
        offered.select("experiment_id", draw, "line_no"), ["draw", "line_no"], group_by=["experiment_id"],
        position_col="place", size_col="offered",
    )
    used = offered.join(places.drop("draw"), ["experiment_id", "line_no"]).filter("place < max_examples")
    rank = F.when(F.col("offered") <= F.col("max_examples"), F.col("line_no").cast("long")).otherwise(F.col("place"))
    turns = example_turns(used.withColumn("example_rank", rank), by=("experiment_id",))
    usable = offered.select("experiment_id").distinct().withColumn("usable", F.lit(True))
    bad_examples = F.col("examples_file").isNotNull() & F.col("usable").isNull()
    setups = experiments.join(usable, "experiment_id", "left").join(turns, "experiment_id", "left").select(
        *[c for c in experiments.columns],
        F.coalesce("example_turns", F.array().cast(MESSAGE_TYPE)).alias("example_turns"),
        F.when(bad_examples, F.lit(BAD_EXAMPLES)).when(F.col("batch_size") < 1, F.lit(BAD_BATCH_SIZE)).alias("failure"),
    )
    return materialise(setups, "experiment-setups")


def read_setups(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`experiment_setups` of the folder's experiments, example lines and uploads."""
    return experiment_setups(*[read_table(spark, data_dir, t) for t in ("experiments", "example_lines", "example_uploads")])


def runnable(setups: DataFrame) -> DataFrame:
    """The experiments that can run; each other one is reported with its reason."""
    for row in setups.filter("failure IS NOT NULL").select("experiment_id", "failure").collect():
        log.error("experiment %s fails: %s", row["experiment_id"], row["failure"])
    return setups.filter("failure IS NULL").drop("failure")


def without_completed(rows: DataFrame, done: DataFrame, seed_col: str) -> DataFrame:
    """Drop rows whose experiment resumes and already holds a pair of their seed.

    ``rows`` has the experiment's ``resume`` setting; ``done`` comes from
    :func:`completed_by_experiment`.
    """
    skipped = done.select("experiment_id", F.col("source_seed").alias(seed_col), F.lit(True).alias("resume"))
    return rows.join(skipped, ["experiment_id", seed_col, "resume"], "left_anti")


def plan_requests(seeds: DataFrame, setups: DataFrame, done: DataFrame | None) -> DataFrame:
    """Resume, expand, batch and build messages, all by the settings of the seed's experiment.

    ``setups`` comes from :func:`runnable`.
    """
    with_cfg = seeds.join(
        setups.select(
            "experiment_id", "resume", "samples_per_seed", "augment", "batch_size", "system_prompt", "max_tokens", "temperature",
            "example_turns", F.col("teacher_model").alias("configured_model"),
        ),
        "experiment_id",
    )
    if done is not None:
        with_cfg = without_completed(with_cfg, done, "seed")
    k = F.col("samples_per_seed")
    positioned = plan_positions(with_cfg, list(SEED_ORDER), k, group_by=["experiment_id"])
    expanded = expand_seeds(positioned, k, augment=F.col("augment"))
    return build_messages(assign_batches(expanded, F.col("batch_size"), k), None).select(
        "seed_line_id", "sample_idx", "experiment_id", "position", "batch_id", F.col("seed").alias("source_seed"),
        "instruction", "messages", "configured_model", "max_tokens", "temperature",
    )


def stored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's committed pairs."""
    return committed_pairs(read_table(spark, data_dir, "pair_store"), read_table(spark, data_dir, "store_commits"))


def generation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request that generation would send, with its messages and model settings."""
    seeds = seeds_from_lines(read_table(spark, data_dir, "seed_lines"))
    done = completed_by_experiment(stored_pairs(spark, data_dir))
    return plan_requests(seeds, runnable(read_setups(spark, data_dir)), done).select(
        "seed_line_id", "sample_idx", "experiment_id", "batch_id", "source_seed", "messages",
        F.col("configured_model").alias("teacher_model"), "temperature", "max_tokens",
    )


def dry_run_report(spark: SparkSession, data_dir: str, output_chars: int = 120) -> DataFrame:
    """Per experiment: what a run would load, skip and request, and its first few-shot example."""
    setups = read_setups(spark, data_dir)
    seeds = seeds_from_lines(read_table(spark, data_dir, "seed_lines")).select("experiment_id", F.col("seed").alias("source_seed"))
    done = completed_by_experiment(stored_pairs(spark, data_dir)).withColumn("done", F.lit(True))
    counts = seeds.join(done, ["experiment_id", "source_seed"], "left").groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("listed"), F.count("done").alias("stored")
    )
    listed, stored = (F.coalesce(c, F.lit(0)) for c in ("listed", "stored"))
    bad_examples = F.coalesce(F.col("failure") == BAD_EXAMPLES, F.lit(False))
    turns = F.col("example_turns")
    report = setups.join(counts, "experiment_id", "left").select(
        "*", listed.alias("seeds"), F.when(F.col("resume"), listed - stored).otherwise(listed).alias("remaining")
    )
    return report.select(
        "experiment_id",
        F.when(bad_examples, F.lit("bad_examples")).when(F.col("seeds") == 0, F.lit("no_seeds"))
        .when(F.col("remaining") == 0, F.lit("all_done")).otherwise(F.lit("ready")).alias("outcome"),
        "seeds",
        "remaining",
        (F.col("remaining") * F.greatest("samples_per_seed", F.lit(0))).alias("requests"),
        F.when(~bad_examples, F.size(turns).cast("long") / 2).cast("long").alias("examples"),
        F.get(turns, F.lit(0))["content"].alias("example_instruction"),
        F.substring(F.get(turns, F.lit(1))["content"], 1, output_chars).alias("example_output"),
    )
