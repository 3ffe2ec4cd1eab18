"""A ledger of answered requests, so that a stopped run repeats few model calls.

Requests are answered in waves.  Every task of a wave handles one chunk, and a
finished wave is written before the next one starts.  A restarted run reads the
finished waves and asks only for what is missing: losing an executor repeats at
most its chunk, and stopping the whole run at most one wave.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairforge.operators.inference import generate
from pairforge.operators.ordering import with_position
from pairforge.sources.files import complete_folders, new_folder

REQUEST_KEY = ("seed_line_id", "sample_idx")


class AnswerLedger:
    """Answers under ``root``, one folder for each finished wave."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def answers(self) -> DataFrame | None:
        """All answers written so far, or None."""
        waves = complete_folders(self.spark, self.root)
        return self.spark.read.parquet(*waves) if waves else None

    def answer(
        self,
        requests: DataFrame,
        backend_factory: Callable[[], object],
        concurrent_calls: int = 16,
        chunk: int = 200,
        sleep: Callable[[float], None] = time.sleep,
    ) -> DataFrame:
        """One answer for each request, asking the teacher only for those without one.

        ``requests`` have unique values in REQUEST_KEY.
        """
        earlier = self.answers()
        missing = requests if earlier is None else requests.join(earlier.select(*REQUEST_KEY), list(REQUEST_KEY), "left_anti")
        for part in self._waves(missing, concurrent_calls * chunk):
            answered = generate(part, backend_factory, concurrent_calls=concurrent_calls, sleep=sleep).drop("messages")
            answered.write.parquet(f"{self.root}/{uuid.uuid4().hex}")
        found = self.answers()
        if found is None:
            return generate(requests.limit(0), backend_factory).drop("messages")
        return found.join(requests.select(*REQUEST_KEY), list(REQUEST_KEY), "left_semi")

    def _waves(self, missing: DataFrame, size: int) -> Iterator[DataFrame]:
        """``missing`` in parts of ``size`` requests; what fits one wave is neither ranked nor written first."""
        n = missing.count()
        if n <= size:
            yield from [missing] if n else []
            return
        todo = new_folder(self.spark, f"{self.root}-todo")
        places = with_position(missing.select(*REQUEST_KEY), list(REQUEST_KEY), position_col="place")
        wave = F.floor(F.col("place") / size).alias("wave")
        missing.join(places.select(*REQUEST_KEY, wave), list(REQUEST_KEY)).write.partitionBy("wave").parquet(todo)
        for number in range(-(-n // size)):
            yield self.spark.read.schema(missing.schema).parquet(f"{todo}/wave={number}")
