"""The pair store: committed instruction/output pairs plus a commit log.

A pair belongs to the store only once its commit is logged with a finish
time; rows of unfinished commits, or of commits missing from the log, are
invisible.  :class:`PairStore` appends new commits under a folder.  Every
attempt at a commit writes its pairs to a fresh attempt folder first and its
commit record last, so a reader sees a commit whole or not at all; a
replayed commit that already finished is skipped, and a failed attempt is
never deleted, only ignored (readers take the first finished attempt).  A
commit may hold pairs of many experiments and a manifest of what it was made
from; both count as written once the commit does.

A snapshot takes the place of the commits made so far: few large files instead
of many small ones, or contents that were cleaned anew.  It counts from the
moment its list of replaced commits is complete, so a reader sees the old state
or the new one.  Rows of unfinished commits stay where they are.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairforge.session import materialise
from pairforge.sources.files import complete_folders, exists, subfolders

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("commit_id", T.StringType(), False),
        T.StructField("attempt_id", T.StringType(), True),
        T.StructField("experiment_id", T.LongType(), True),
        T.StructField("run_id", T.StringType(), True),
        T.StructField("started_at", T.TimestampType(), True),
        T.StructField("finished_at", T.TimestampType(), True),
    ]
)

PAIR_SCHEMA = T.StructType(
    [
        T.StructField("pair_id", T.LongType(), False),
        T.StructField("commit_id", T.StringType(), False),
        T.StructField("attempt_id", T.StringType(), True),
        T.StructField("instruction", T.StringType(), True),
        T.StructField("output", T.StringType(), True),
        T.StructField("source_seed", T.StringType(), True),
        T.StructField("teacher_model", T.StringType(), True),
        T.StructField("experiment_id", T.LongType(), True),
    ]
)


def finished_commits(store_commits: DataFrame) -> DataFrame:
    return store_commits.filter(F.col("finished_at").isNotNull()).select(
        "commit_id", "experiment_id", "finished_at"
    )


def committed_pairs(pair_store: DataFrame, store_commits: DataFrame) -> DataFrame:
    """Pairs of finished, logged commits, with the commit's experiment and finish time."""
    return pair_store.join(finished_commits(store_commits), "commit_id")


def completed_seeds(pair_store: DataFrame, store_commits: DataFrame) -> DataFrame:
    """Distinct source_seed values of committed pairs, compared exactly."""
    done = pair_store.select("commit_id", "source_seed").join(
        finished_commits(store_commits).select("commit_id"), "commit_id", "left_semi"
    )
    return done.select("source_seed").distinct()


def completed_by_experiment(pairs: DataFrame) -> DataFrame:
    """Distinct (experiment_id, source_seed) of committed pairs: what each experiment's resume skips."""
    return pairs.select("experiment_id", "source_seed").distinct()


class PairStore:
    """An append-only pair store under ``root`` (pairs/ and commits/ folders)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.pairs_path = f"{self.root}/pairs"
        self.commits_path = f"{self.root}/commits"

    # -- reading ------------------------------------------------------------------
    def _snapshot(self) -> tuple[str | None, set[str]]:
        """The latest complete snapshot and the ids of the commits that it replaces."""
        done = [s for s in subfolders(self.spark, f"{self.root}/snapshots") if exists(self.spark, f"{s}/commits/_SUCCESS")]
        if not done:
            return None, set()
        # Ids only: one short string for each commit ever merged.
        replaced = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{done[-1]}/commits").select("commit_id").collect()
        return done[-1], {r["commit_id"] for r in replaced}

    def _read(self, path: str, schema: T.StructType, replaced: set[str]) -> DataFrame:
        """Rows under ``path`` of commits that no snapshot replaces; folders of replaced ones aren't listed."""
        folders = [f for f in subfolders(self.spark, path) if f.rsplit("/", 1)[-1] not in replaced]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*folders)

    def commits(self) -> DataFrame:
        """The commit log, failed attempts included."""
        snapshot, replaced = self._snapshot()
        fresh = self._read(self.commits_path, COMMIT_SCHEMA, replaced)
        if snapshot is None:
            return fresh
        merged = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{snapshot}/commits")
        return merged.unionByName(fresh.join(merged.select("commit_id"), "commit_id", "left_anti"))

    def finished(self) -> DataFrame:
        """One record per finished commit: its first finished attempt."""
        done = self.commits().filter(F.col("finished_at").isNotNull())
        first = done.groupBy("commit_id").agg(F.min(F.struct("finished_at", "attempt_id")).alias("__first"))
        return done.join(
            first.select("commit_id", F.col("__first.attempt_id").alias("attempt_id")), ["commit_id", "attempt_id"]
        )

    def committed(self) -> DataFrame:
        """Pairs of finished commits only (from the attempt that finished)."""
        return self._pairs_of(self.finished(), *self._snapshot())

    def _pairs_of(self, records: DataFrame, snapshot: str | None, replaced: set[str]) -> DataFrame:
        if snapshot is not None:
            merged = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{snapshot}/commits")
            records = records.join(merged.select("commit_id"), "commit_id", "left_anti")
        records = records.select("commit_id", "attempt_id", F.col("experiment_id").alias("of_commit"), "finished_at")
        columns = ["commit_id", "pair_id", "instruction", "output", "source_seed", "teacher_model", "experiment_id", "finished_at"]
        pairs = self._read(self.pairs_path, PAIR_SCHEMA, replaced).join(records, ["commit_id", "attempt_id"])
        pairs = pairs.withColumn("experiment_id", F.coalesce("experiment_id", "of_commit")).select(*columns)
        return pairs if snapshot is None else self.spark.read.parquet(f"{snapshot}/pairs").select(*columns).unionByName(pairs)

    def manifests(self) -> DataFrame | None:
        """Manifest rows of finished commits with their ``commit_id`` and ``run_id``; None before the first."""
        folders = [m for c in subfolders(self.spark, f"{self.root}/manifests") for m in complete_folders(self.spark, c)]
        if not folders:
            return None
        return self.spark.read.parquet(*folders).join(self.finished().select("commit_id", "attempt_id", "run_id"), ["commit_id", "attempt_id"]).drop("attempt_id")

    def is_committed(self, commit_id: str) -> bool:
        """True once any attempt of the commit has a complete record.

        Only that commit's record folder is listed; the log is not scanned.
        """
        return bool(complete_folders(self.spark, f"{self.commits_path}/{commit_id}"))

    # -- writing ------------------------------------------------------------------
    def append(
        self,
        pairs: DataFrame,
        commit_id: str,
        experiment_id: int | None = None,
        run_id: str | None = None,
        manifest: DataFrame | None = None,
    ) -> bool:
        """Write ``pairs`` (pair_id, instruction, output, source_seed, teacher_model) as one commit.

        Their experiment is the commit's, or that of their own column
        ``experiment_id`` if no ``experiment_id`` is given.  Returns False when
        the commit had already finished, in which case nothing is written.
        """
        if self.is_committed(commit_id):
            return False
        started = dt.datetime.now(dt.timezone.utc)
        attempt = uuid.uuid4().hex
        rows = pairs.select(
            F.col("pair_id").cast("long"),
            F.lit(commit_id).alias("commit_id"),
            F.lit(attempt).alias("attempt_id"),
            *[F.col(c).cast("string") for c in ("instruction", "output", "source_seed", "teacher_model")],
            (F.col("experiment_id") if experiment_id is None and "experiment_id" in pairs.columns else F.lit(experiment_id)).cast("long").alias("experiment_id"),
        )
        rows.write.parquet(f"{self.pairs_path}/{commit_id}/{attempt}")
        if manifest is not None:
            named = manifest.withColumns({"commit_id": F.lit(commit_id), "attempt_id": F.lit(attempt)})
            named.write.parquet(f"{self.root}/manifests/{commit_id}/{attempt}")
        record = self.spark.createDataFrame(
            [(commit_id, attempt, experiment_id, run_id, started, dt.datetime.now(dt.timezone.utc))], COMMIT_SCHEMA
        )
        record.coalesce(1).write.parquet(f"{self.commits_path}/{commit_id}/{attempt}")
        return True

    def import_tables(self, pair_store: DataFrame, store_commits: DataFrame) -> None:
        """Take over a pair table and its commit log, unfinished and unlogged commits included."""
        attempt = F.lit("imported").alias("attempt_id")
        rows = pair_store.select(*[attempt if f.name == "attempt_id" else F.lit(None).cast("long").alias(f.name) if f.name == "experiment_id" else F.col(f.name) for f in PAIR_SCHEMA])
        folder = f"imported-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.pairs_path}/{folder}/1")
        store_commits.select(*[attempt if f.name == "attempt_id" else F.col(f.name) for f in COMMIT_SCHEMA]).write.parquet(f"{self.commits_path}/{folder}/1")

    def replace(self, change: Callable[[DataFrame], DataFrame] = lambda pairs: pairs) -> None:
        """Put ``change(committed pairs)`` in the place of all finished commits, in one go.

        Every experiment's pairs become one commit; each pair keeps the time at
        which it was first committed.  Commits that finish meanwhile stay as
        they are.  One process at a time may do this.
        """
        snapshot, replaced = self._snapshot()
        number = len(subfolders(self.spark, f"{self.root}/snapshots"))
        target = f"{self.root}/snapshots/{number:012d}-{uuid.uuid4().hex}"
        # The list of replaced commits is fixed first, so that pairs and list agree.
        records = materialise(self.finished(), "merged-commits")
        pairs = change(self._pairs_of(records, snapshot, replaced))
        name = F.concat(F.lit(f"merged-{number}-"), F.coalesce(F.col("experiment_id").cast("string"), F.lit("none")))
        merged = pairs.withColumn("commit_id", name).repartitionByRange("experiment_id", "pair_id")
        merged.write.parquet(f"{target}/pairs")
        records.select(*COMMIT_SCHEMA.names).write.parquet(f"{target}/commits")

    def compact(self) -> None:
        """Merge all finished commits into few large files, unnoticed by readers."""
        self.replace()
