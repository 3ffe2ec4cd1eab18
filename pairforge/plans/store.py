"""Jobs over the pair store and its commit log.

Only pairs of logged, finished commits count.  The commit log is much
smaller than the store, so Spark's size check normally broadcasts it into
the semi-join and the store is scanned once without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairforge.functions.text import dedup_key
from pairforge.operators.dedup import first_per_key
from pairforge.operators.ordering import split_positions, with_shuffle_position
from pairforge.plans import sql_fragments as q
from pairforge.session import work_dir
from pairforge.sources.store import PairStore, committed_pairs
from pairforge.sources.tables import read_table


def _committed(spark: SparkSession, data_dir: str) -> DataFrame:
    return committed_pairs(read_table(spark, data_dir, "pair_store"), read_table(spark, data_dir, "store_commits"))


def read_committed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store as of its last completed commit, values unchanged."""
    return _committed(spark, data_dir).select(
        "pair_id", "commit_id", "experiment_id", "instruction", "output", "source_seed", "teacher_model"
    )


READ_COMMITTED_PAIRS_SQL = f"""
SELECT pair_id, commit_id, experiment_id, instruction, output, source_seed, teacher_model FROM {q.COMMITTED_PAIRS}
"""


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed pairs without exact repeats: the earliest committed copy of each output."""
    pairs = _committed(spark, data_dir).select("pair_id", "output", "finished_at")
    kept = first_per_key(pairs, dedup_key("output"), ["finished_at", "pair_id"], columns=["pair_id", "output", "finished_at"])
    return kept.select("pair_id", "output")


DEDUP_EXACT_SQL = f"""
SELECT pair_id, output FROM (
  SELECT pair_id, output, row_number() OVER (PARTITION BY {q.key('output')} ORDER BY finished_at, pair_id) AS rn
  FROM {q.COMMITTED_PAIRS}) WHERE rn = 1
"""


def orphan_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store rows whose commit is missing from the commit log."""
    pairs = read_table(spark, data_dir, "pair_store").select("pair_id", "commit_id")
    log = read_table(spark, data_dir, "store_commits").select("commit_id")
    return pairs.join(log, "commit_id", "left_anti").select("pair_id", "commit_id")


ORPHAN_PAIRS_SQL = """
SELECT pair_id, commit_id FROM pair_store WHERE commit_id NOT IN (SELECT commit_id FROM store_commits)
"""


def incomplete_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits that never finished and how many store rows each left behind."""
    open_commits = (
        read_table(spark, data_dir, "store_commits")
        .filter(F.col("finished_at").isNull())
        .select("commit_id", "experiment_id")
    )
    counts = read_table(spark, data_dir, "pair_store").groupBy("commit_id").agg(F.count(F.lit(1)).alias("pairs"))
    joined = open_commits.join(counts, "commit_id", "left")
    return joined.select("commit_id", "experiment_id", F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"))


INCOMPLETE_COMMITS_SQL = """
SELECT c.commit_id, c.experiment_id, (SELECT count(*) FROM pair_store p WHERE p.commit_id = c.commit_id)::BIGINT AS pairs
FROM store_commits c WHERE c.finished_at IS NULL
"""


def split_train_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each experiment's committed pairs split into train and valid of exact sizes.

    Pairs are shuffled per experiment by a seeded hash; the experiment's
    share sets the cut.  Without a positive share, or with one pair, every
    pair lands in both splits.
    """
    pairs = _committed(spark, data_dir).select("pair_id", "experiment_id")
    shares = read_table(spark, data_dir, "experiments").select("experiment_id", "valid_split")
    positioned = with_shuffle_position(pairs, ["pair_id"], group_by=["experiment_id"], size_col="group_size")
    with_share = positioned.join(shares, "experiment_id", "left")
    split = split_positions(with_share, F.coalesce(F.col("valid_split"), F.lit(0.0)))
    return split.select("pair_id", "experiment_id", "split")


def append_pairs_job(
    spark: SparkSession,
    batch: DataFrame,
    store: PairStore,
    commit_id: str,
    experiment_id: int | None = None,
    run_id: str | None = None,
) -> bool:
    """Append ``batch`` to ``store`` as one atomic commit (skipped on replay)."""
    return store.append(batch, commit_id, experiment_id=experiment_id, run_id=run_id)


def append_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the successful responses to the store as one commit, then read the
    committed store back: earlier committed pairs plus the new batch.

    The earlier store stays where it is; the new commit goes to a store
    folder under the session's working folder, and the reader unions both.
    """
    batch = (
        read_table(spark, data_dir, "responses")
        .filter(F.col("status") == "ok")
        .select(F.col("response_id").alias("pair_id"), "instruction", "output", "source_seed", "teacher_model")
        .dropDuplicates(["pair_id"])
    )
    store = PairStore(spark, work_dir(spark, "pair-store"))
    commit_id = "append-responses-ok"
    store.append(batch, commit_id)
    # Replaying the same commit is a no-op.
    store.append(batch, commit_id)
    cols = ["instruction", "output", "source_seed", "teacher_model"]
    old = _committed(spark, data_dir).select(F.lit("store").alias("origin"), F.col("pair_id").alias("id"), *cols)
    new = store.committed().select(F.lit("new").alias("origin"), F.col("pair_id").alias("id"), *cols)
    return old.unionByName(new)


APPEND_PAIRS_SQL = f"""
SELECT 'store' AS origin, pair_id AS id, instruction, output, source_seed, teacher_model FROM {q.COMMITTED_PAIRS}
UNION ALL
SELECT DISTINCT 'new', response_id, instruction, output, source_seed, teacher_model FROM responses WHERE status = 'ok'
"""
