"""Operational reports over the response log and the run configurations.

These watch the inference step: replays, late commits, retries, latency,
hourly throughput, model drift, output lengths, repeated answers and
template use.  All are aggregations with map-side partial combine; counts
that do not depend on replays skip the collapse by ``response_id``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairforge.functions.text import dedup_key, word_count
from pairforge.operators.expansion import TEMPLATES, template_of
from pairforge.plans import sql_fragments as q
from pairforge.sources.responses import RESPONSE_COLUMNS, distinct_responses, replay_counts
from pairforge.sources.tables import read_table
from pairforge.session import work_dir

log = logging.getLogger(__name__)

HOUR_MICROS = 3_600_000_000


def utc_hour(ts: str) -> F.Column:
    """Timestamp truncated to the UTC hour, whatever the session time zone."""
    micros = F.unix_micros(F.col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS)))


# --- ingest -------------------------------------------------------------------------


def ingest_log(responses: DataFrame, experiments: DataFrame, out_dir: str | None = None) -> dict[str, DataFrame]:
    """Split the raw log into distinct responses of known experiments and a
    quarantine of rows naming unknown experiments.  With ``out_dir`` (a new
    folder) both are written as Parquet tables and read back, and the
    dropped-replay count is returned as a one-row frame."""
    known = experiments.select("experiment_id")
    distinct = distinct_responses(responses)
    clean = distinct.join(known, "experiment_id", "left_semi").select(*responses.columns)
    quarantine = responses.join(known, "experiment_id", "left_anti")
    stats = responses.agg(
        (F.count(F.lit(1)) - F.count_distinct("response_id")).alias("replayed_rows_dropped")
    )
    if out_dir:
        clean.write.parquet(f"{out_dir}/responses_clean")
        quarantine.write.parquet(f"{out_dir}/responses_quarantine")
        spark = responses.sparkSession
        clean = spark.read.parquet(f"{out_dir}/responses_clean")
        quarantine = spark.read.parquet(f"{out_dir}/responses_quarantine")
    return {"responses": clean, "quarantine": quarantine, "stats": stats}


def ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean response table: one row per response of a known experiment.

    Writes the clean table and the quarantine under the session's working
    folder and returns the clean table as written.
    """
    out = ingest_log(
        read_table(spark, data_dir, "responses"),
        read_table(spark, data_dir, "experiments"),
        out_dir=work_dir(spark, "ingest"),
    )
    log.info("ingest: %d replayed rows dropped", out["stats"].first()[0])
    return out["responses"]


INGEST_RESPONSES_SQL = (
    "SELECT DISTINCT " + ", ".join(RESPONSE_COLUMNS) + " FROM responses "
    "WHERE experiment_id IN (SELECT experiment_id FROM experiments)"
)


def replayed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses logged more than once, with their number of copies."""
    return replay_counts(read_table(spark, data_dir, "responses").select("response_id"))


REPLAYED_ROWS_SQL = (
    "SELECT response_id, count(*)::BIGINT AS copies FROM responses GROUP BY response_id HAVING count(*) > 1"
)


def late_commits(spark: SparkSession, data_dir: str, max_lag_seconds: int = 3600) -> DataFrame:
    """Responses committed more than ``max_lag_seconds`` after their request."""
    raw = read_table(spark, data_dir, "responses").select(
        "response_id",
        "experiment_id",
        F.floor(
            (F.unix_micros(F.col("committed_at")) - F.unix_micros(F.col("requested_at"))) / F.lit(1_000_000)
        )
        .cast("bigint")
        .alias("lag_seconds"),
        (F.unix_micros(F.col("committed_at")) - F.unix_micros(F.col("requested_at"))).alias("__lag_us"),
    )
    late = raw.filter(F.col("__lag_us") > F.lit(max_lag_seconds * 1_000_000)).drop("__lag_us")
    return late.distinct()


LATE_COMMITS_SQL = """
SELECT DISTINCT response_id, experiment_id,
       floor((epoch_us(committed_at) - epoch_us(requested_at)) / 1000000)::BIGINT AS lag_seconds
FROM responses WHERE epoch_us(committed_at) - epoch_us(requested_at) > 3600000000
"""


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses per teacher model, final status and attempt count."""
    raw = read_table(spark, data_dir, "responses").select("response_id", "teacher_model", "status", "attempts")
    return raw.distinct().groupBy("teacher_model", "status", "attempts").agg(F.count(F.lit(1)).alias("n"))


RETRY_OUTCOMES_SQL = """
SELECT teacher_model, status, attempts, count(*)::BIGINT AS n
FROM (SELECT DISTINCT response_id, teacher_model, status, attempts FROM responses)
GROUP BY teacher_model, status, attempts
"""


def latency_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 call latency per teacher model.

    ``percentile_approx`` keeps a mergeable sketch per group, so a model
    holding most of the log costs no more than any other; the rank error is
    at most n / accuracy and each returned value is an observed latency.
    """
    raw = read_table(spark, data_dir, "responses").select("response_id", "teacher_model", "status", "latency_ms")
    ok = raw.filter((F.col("status") == "ok") & F.col("latency_ms").isNotNull()).dropDuplicates(["response_id"])
    qs = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy)
    agg = ok.groupBy("teacher_model").agg(F.count(F.lit(1)).alias("n"), qs.alias("__q"))
    return agg.select(
        "teacher_model",
        "n",
        F.col("__q")[0].cast("bigint").alias("p50_ms"),
        F.col("__q")[1].cast("bigint").alias("p90_ms"),
        F.col("__q")[2].cast("bigint").alias("p99_ms"),
    )


def hourly_events(responses: DataFrame) -> DataFrame:
    """The narrow per-response columns the hourly report needs; the output's
    word count is taken here so the text never reaches a shuffle."""
    return responses.select(
        "response_id", "requested_at", "committed_at", "teacher_model", "status",
        word_count("output").alias("output_words"),
    )


def hourly_counts(events: DataFrame) -> DataFrame:
    """Requests, successes, failures and output words per request hour and model."""
    return events.groupBy(utc_hour("requested_at").alias("hour"), "teacher_model").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == "ok").alias("ok"),
        F.count_if(F.col("status") != "ok").alias("failed"),
        F.sum("output_words").cast("bigint").alias("output_words"),
    )


def hourly_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly requests, successes, failures and output words per teacher model."""
    events = hourly_events(read_table(spark, data_dir, "responses")).drop("committed_at")
    return hourly_counts(events.distinct())


HOURLY_THROUGHPUT_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, requested_at) AS hour, teacher_model, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE status = 'ok')::BIGINT AS ok, count(*) FILTER (WHERE status <> 'ok')::BIGINT AS failed,
       sum({q.words('output')})::BIGINT AS output_words
FROM {q.DISTINCT_RESPONSES} GROUP BY 1, 2
"""


def model_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses whose teacher model differs from their experiment's configured model."""
    raw = read_table(spark, data_dir, "responses").select("response_id", "experiment_id", "teacher_model")
    cfg = read_table(spark, data_dir, "experiments").select(
        "experiment_id", F.col("teacher_model").alias("expected_model")
    )
    joined = raw.join(cfg, "experiment_id")
    return (
        joined.filter(F.col("teacher_model") != F.col("expected_model"))
        .select("response_id", "experiment_id", "teacher_model", "expected_model")
        .distinct()
    )


MODEL_MISMATCH_SQL = """
SELECT DISTINCT r.response_id, r.experiment_id, r.teacher_model, e.teacher_model AS expected_model
FROM responses r JOIN experiments e ON r.experiment_id = e.experiment_id
WHERE r.teacher_model <> e.teacher_model
"""

# Output-length buckets in words: (label, lowest, highest); None is open-ended.
LENGTH_BUCKETS = (
    ("0", 0, 0),
    ("1-39", 1, 39),
    ("40-99", 40, 99),
    ("100-199", 100, 199),
    ("200-399", 200, 399),
    ("400-600", 400, 600),
    ("601+", 601, None),
)


def output_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses per output-length bucket; all buckets present."""
    raw = read_table(spark, data_dir, "responses").select("response_id", word_count("output").alias("w"))
    counted = raw.distinct()

    def in_bucket(lo, hi):
        c = F.col("w") >= lo
        return c if hi is None else c & (F.col("w") <= hi)

    agg = counted.agg(*[F.count_if(in_bucket(lo, hi)).alias(label) for label, lo, hi in LENGTH_BUCKETS])
    labels = [b[0] for b in LENGTH_BUCKETS]
    return agg.unpivot([], labels, "bucket", "n").select("bucket", F.col("n").cast("bigint"))


OUTPUT_LENGTH_HISTOGRAM_SQL = f"""
WITH t AS (SELECT DISTINCT response_id, {q.words('output')} AS w FROM responses),
b(bucket, lo, hi) AS (VALUES ('0', 0, 0), ('1-39', 1, 39), ('40-99', 40, 99), ('100-199', 100, 199),
                            ('200-399', 200, 399), ('400-600', 400, 600), ('601+', 601, 1000000000))
SELECT bucket, (SELECT count(*) FROM t WHERE w BETWEEN lo AND hi)::BIGINT AS n FROM b
"""


def top_repeated_outputs(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` most frequent exact dedup keys; ties by key in code-point order."""
    raw = read_table(spark, data_dir, "responses").select(
        "response_id", dedup_key("output").alias("dedup_key"), word_count("output").alias("__w")
    )
    keyed = raw.filter(F.col("__w") > 0).select("response_id", "dedup_key").distinct()
    counts = keyed.groupBy("dedup_key").agg(F.count(F.lit(1)).alias("n"))
    best = counts.orderBy(F.col("n").desc(), F.col("dedup_key").asc()).limit(top)
    # The window runs over at most ``top`` rows.
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("dedup_key").asc()))
    return best.select(rank.cast("int").alias("rank"), "dedup_key", "n")


TOP_REPEATED_OUTPUTS_SQL = f"""
WITH t AS (SELECT DISTINCT response_id, {q.key('output')} AS k FROM responses WHERE {q.words('output')} > 0),
c AS (SELECT k, count(*) AS n FROM t GROUP BY k)
SELECT rank::INT AS rank, k AS dedup_key, n::BIGINT AS n FROM (
  SELECT k, n, row_number() OVER (ORDER BY n DESC, k ASC) AS rank FROM c) WHERE rank <= 20
"""


def distinct_outputs_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct output keys per experiment.

    Copies of a response share the key, so no collapse by response_id is
    needed; the sketch merges map-side.
    """
    raw = read_table(spark, data_dir, "responses").select("experiment_id", "output")
    keyed = raw.filter(word_count("output") > 0).select("experiment_id", dedup_key("output").alias("k"))
    return keyed.groupBy("experiment_id").agg(F.approx_count_distinct("k", rsd).cast("bigint").alias("distinct_outputs"))


def template_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses per paraphrase template that turns their seed into their instruction."""
    raw = read_table(spark, data_dir, "responses").select(
        "response_id", template_of(F.col("instruction"), F.col("source_seed")).alias("template")
    )
    return raw.distinct().groupBy("template").agg(F.count(F.lit(1)).alias("n"))


def _template_sql() -> str:
    parts = []
    for t in TEMPLATES:
        lit = t.replace("'", "''")
        parts.append(f"WHEN instruction = replace('{lit}', '{{seed}}', source_seed) THEN '{lit}'")
    return "CASE " + " ".join(parts) + " ELSE 'other' END"


TEMPLATE_USAGE_SQL = f"""
SELECT template, count(*)::BIGINT AS n FROM (
  SELECT DISTINCT response_id, {_template_sql()} AS template FROM responses) GROUP BY template
"""

VALID_DEDUP_STRATEGIES = ("none", "exact", "semantic")


def config_problems(experiments: DataFrame) -> DataFrame:
    """(experiment_id, problem) for settings that would stop or empty a run."""
    problems = F.array(
        F.when(~F.col("dedup_strategy").isin(*VALID_DEDUP_STRATEGIES), F.lit("invalid_dedup_strategy")),
        F.when(F.col("samples_per_seed") <= 0, F.lit("no_samples")),
    )
    return experiments.select("experiment_id", F.explode(F.array_compact(problems)).alias("problem"))


def experiment_config_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run-configuration problem that would stop or silently empty a run."""
    return config_problems(read_table(spark, data_dir, "experiments"))


EXPERIMENT_CONFIG_CHECK_SQL = """
SELECT experiment_id, 'invalid_dedup_strategy' AS problem FROM experiments
WHERE dedup_strategy NOT IN ('none', 'exact', 'semantic')
UNION ALL
SELECT experiment_id, 'no_samples' FROM experiments WHERE samples_per_seed <= 0
"""
