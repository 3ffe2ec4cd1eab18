"""Jobs that clean the teacher response log into storable pairs.

Each job takes a session and the folder that holds the tables.  Derived
values (word counts, reject reason, dedup key) are computed before replays
are collapsed, so the collapse shuffles a few narrow columns, not the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairforge.functions.text import dedup_key, is_refusal, word_count
from pairforge.operators.dedup import first_per_key
from pairforge.operators.ordering import train_count
from pairforge.operators.quality import RULE_COLUMNS, QualityRules, rejection_counts, reject_reason, rules_in_columns
from pairforge.plans import sql_fragments as q
from pairforge.sources.responses import LOG_ORDER
from pairforge.session import work_dir
from pairforge.sources.store import PairStore
from pairforge.sources.tables import read_table

PAIR_COLUMNS = ("response_id", "instruction", "output", "source_seed", "teacher_model")


def _tagged(spark: SparkSession, data_dir: str, *extra: str, rules: QualityRules = QualityRules()) -> DataFrame:
    """Distinct responses with their reject reason and the requested columns."""
    return _tag_log(read_table(spark, data_dir, "responses"), rules, *extra)


def _tag_log(raw: DataFrame, rules: QualityRules = QualityRules(), *extra: str) -> DataFrame:
    ow = word_count("output")
    iw = word_count("instruction")
    counted = raw.select("response_id", *extra, ow.alias("__ow"), iw.alias("__iw"), F.col("output").alias("__out"))
    tagged = counted.select(
        "response_id",
        *extra,
        reject_reason(F.col("__ow"), F.col("__iw"), F.col("__out"), rules).alias("reject_reason"),
    )
    # Copies of a response are equal in every column, so a plain distinct
    # (a hash aggregate with no buffers) collapses them.
    return tagged.distinct()


# --- single rules -------------------------------------------------------------


def filter_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses whose output has at least one word."""
    raw = read_table(spark, data_dir, "responses")
    return raw.filter(word_count("output") > 0).select("response_id").distinct()


FILTER_EMPTY_SQL = f"SELECT DISTINCT response_id FROM responses WHERE {q.words('output')} > 0"


def filter_output_length(spark: SparkSession, data_dir: str, low: int = 40, high: int = 600) -> DataFrame:
    """Responses whose output word count lies in [low, high], with the count."""
    raw = read_table(spark, data_dir, "responses")
    counted = raw.select("response_id", word_count("output").alias("output_words"))
    return counted.filter(F.col("output_words").between(low, high)).distinct()


FILTER_OUTPUT_LENGTH_SQL = (
    f"SELECT DISTINCT response_id, {q.words('output')}::BIGINT AS output_words FROM responses "
    f"WHERE {q.words('output')} BETWEEN 40 AND 600"
)


def filter_instruction_length(spark: SparkSession, data_dir: str, low: int = 2, high: int = 200) -> DataFrame:
    """Responses whose instruction word count lies in [low, high], with the count."""
    raw = read_table(spark, data_dir, "responses")
    counted = raw.select("response_id", word_count("instruction").alias("instruction_words"))
    return counted.filter(F.col("instruction_words").between(low, high)).distinct()


FILTER_INSTRUCTION_LENGTH_SQL = (
    f"SELECT DISTINCT response_id, {q.words('instruction')}::BIGINT AS instruction_words FROM responses "
    f"WHERE {q.words('instruction')} BETWEEN 2 AND 200"
)


def filter_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses whose output holds no refusal phrase (null output is kept)."""
    raw = read_table(spark, data_dir, "responses")
    return raw.filter(~F.coalesce(is_refusal("output"), F.lit(False))).select("response_id").distinct()


FILTER_REFUSALS_SQL = f"SELECT DISTINCT response_id FROM responses WHERE NOT {q.refusal('output')}"


# --- the rule chain and its reports ----------------------------------------------


def quality_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every response with its first failing check (null when it passes)."""
    return _tagged(spark, data_dir)


QUALITY_FILTER_SQL = f"SELECT DISTINCT response_id, {q.reason()} AS reject_reason FROM responses"


def rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected responses per reason; all six reasons, zeros included."""
    return rejection_counts(_tagged(spark, data_dir))


REJECTION_REPORT_SQL = f"""
WITH t AS (SELECT DISTINCT response_id, {q.reason()} AS r FROM responses)
SELECT rs.reason, (SELECT count(*) FROM t WHERE t.r = rs.reason)::BIGINT AS n FROM {q.REASONS_VALUES}
"""


def rejections_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejections per teacher model and reason, zeros included."""
    return rejection_counts(_tagged(spark, data_dir, "teacher_model"), by=("teacher_model",))


REJECTIONS_BY_MODEL_SQL = f"""
WITH t AS (SELECT DISTINCT response_id, teacher_model, {q.reason()} AS r FROM responses)
SELECT m.teacher_model, rs.reason,
       (SELECT count(*) FROM t WHERE t.r = rs.reason AND t.teacher_model = m.teacher_model)::BIGINT AS n
FROM (SELECT DISTINCT teacher_model FROM t) m, {q.REASONS_VALUES}
"""


def rejections_by_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejections per experiment and reason under each experiment's own bounds.

    The run-configuration table is small; Spark's size check broadcasts it
    onto the log rather than shuffling the log by experiment.
    """
    return experiment_rejections(read_table(spark, data_dir, "responses"), read_table(spark, data_dir, "experiments"))


def experiment_rejections(responses: DataFrame, experiments: DataFrame) -> DataFrame:
    """Rejection counts of the given responses per experiment, by its own rules."""
    joined = responses.select("response_id", "experiment_id", "output", "instruction").join(
        experiments.select("experiment_id", *RULE_COLUMNS), "experiment_id"
    )
    reason = reject_reason(word_count("output"), word_count("instruction"), F.col("output"), rules_in_columns())
    tagged = joined.select("response_id", "experiment_id", reason.alias("reject_reason")).distinct()
    return rejection_counts(tagged, by=("experiment_id",))


REJECTIONS_BY_EXPERIMENT_SQL = f"""
WITH t AS (
  SELECT DISTINCT r.response_id, r.experiment_id,
    CASE WHEN {q.words('r.output')} = 0 THEN 'empty'
         WHEN {q.words('r.output')} < e.min_output_words THEN 'short_output'
         WHEN {q.words('r.output')} > e.max_output_words THEN 'long_output'
         WHEN {q.words('r.instruction')} < e.min_instruction_words THEN 'short_instruction'
         WHEN {q.words('r.instruction')} > e.max_instruction_words THEN 'long_instruction'
         WHEN e.filter_refusals AND {q.refusal('r.output')} THEN 'refusal' END AS r
  FROM responses r JOIN experiments e ON r.experiment_id = e.experiment_id)
SELECT x.experiment_id, rs.reason,
       (SELECT count(*) FROM t WHERE t.r = rs.reason AND t.experiment_id = x.experiment_id)::BIGINT AS n
FROM (SELECT DISTINCT experiment_id FROM t) x, {q.REASONS_VALUES}
"""


# --- cleaning ----------------------------------------------------------------------


def clean_ids(responses: DataFrame, rules: QualityRules = QualityRules(), within: tuple[str, ...] = ()) -> DataFrame:
    """Ids and commit times of quality-passing responses, first per exact output key in log order.

    Filtering comes before dedup, so a rejected answer never displaces a
    good one.  Replays need no separate collapse: copies of a response are
    equal in every column, order keys included, so first-per-key picks the
    same row from any of them.  Only digests, ids and times are shuffled.
    """
    cols = list(dict.fromkeys([*LOG_ORDER, *within]))
    counted = responses.select(*cols, "output", word_count("output").alias("__ow"), word_count("instruction").alias("__iw"))
    passes = reject_reason(F.col("__ow"), F.col("__iw"), F.col("output"), rules).isNull()
    return first_per_key(counted, dedup_key("output"), list(LOG_ORDER), within=within, columns=cols, where=passes)


def clean_pairs(responses: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of :func:`clean_ids` with their texts, which are fetched for them alone."""
    first = clean_ids(responses, rules).select("response_id")
    texts = responses.select(*PAIR_COLUMNS, "committed_at").join(first, "response_id", "left_semi")
    return texts.dropDuplicates(["response_id"])


def commit_clean_pairs(
    spark: SparkSession,
    responses: DataFrame,
    store: PairStore,
    counts_dir: str,
    commit_id: str,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Clean the log, commit the kept pairs to ``store`` as one commit, and
    write the rejection counts per reason to ``counts_dir``.  The raw log is
    only read.  Returns the pairs of that commit as committed."""
    rejection_counts(_tag_log(responses, rules)).coalesce(1).write.parquet(counts_dir)
    kept = clean_pairs(responses, rules).select(*PAIR_COLUMNS)
    store.append(kept.withColumnRenamed("response_id", "pair_id"), commit_id)
    return store.committed().filter(F.col("commit_id") == commit_id)


def clean_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs fit to store: replays dropped, quality rules applied, first copy of each output.

    The pairs are committed to a pair store under the session's working
    folder as one commit, with the run's rejection counts beside it.
    """
    root = work_dir(spark, "clean-responses")
    committed = commit_clean_pairs(
        spark, read_table(spark, data_dir, "responses"), PairStore(spark, f"{root}/store"), f"{root}/rejections",
        commit_id="clean-responses",
    )
    return committed.select(F.col("pair_id").alias("response_id"), *PAIR_COLUMNS[1:])


CLEAN_RESPONSES_SQL = f"""
WITH t AS (SELECT DISTINCT response_id, instruction, output, source_seed, teacher_model, committed_at
           FROM responses WHERE ({q.reason()}) IS NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY {q.key('output')} ORDER BY committed_at, response_id) AS rn FROM t)
SELECT response_id, instruction, output, source_seed, teacher_model FROM r WHERE rn = 1
"""


def dedup_exact_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact dedup inside each (run, batch) only; equal outputs in other batches stay."""
    kept = clean_ids(read_table(spark, data_dir, "responses"), within=("run_id", "batch_id"))
    return kept.select("response_id", "run_id", "batch_id")


DEDUP_EXACT_BY_BATCH_SQL = f"""
WITH t AS (SELECT DISTINCT response_id, run_id, batch_id, output, committed_at
           FROM responses WHERE ({q.reason()}) IS NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, batch_id, {q.key('output')}
                                   ORDER BY committed_at, response_id) AS rn FROM t)
SELECT response_id, run_id, batch_id FROM r WHERE rn = 1
"""


def run_report(spark: SparkSession, data_dir: str, valid_share: float = 0.1) -> DataFrame:
    """Row counts per cleaning stage, from logged responses to train and valid.

    ``stored`` is the number of distinct dedup keys among passing responses,
    which equals the rows first-wins dedup keeps; copies share their key, so
    it is counted on the raw log.  The other stages count distinct responses
    from the narrow (id, reason) collapse.
    """
    raw = read_table(spark, data_dir, "responses")
    stages = _tag_log(raw).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("reject_reason").isNull()).alias("kept"),
    )
    counted = raw.select("output", word_count("output").alias("__ow"), word_count("instruction").alias("__iw"))
    passes = reject_reason(F.col("__ow"), F.col("__iw"), F.col("output")).isNull()
    keys = counted.agg(F.count_distinct(F.when(passes, dedup_key("output"))).alias("stored"))
    # Two one-row aggregates side by side.
    totals = stages.withColumn("__one", F.lit(1)).join(keys.withColumn("__one", F.lit(1)), "__one")
    stored = F.col("stored")
    train = F.when(stored > 1, train_count(stored, valid_share)).otherwise(stored)
    valid = F.when(stored > 1, stored - train_count(stored, valid_share)).otherwise(stored)
    staged = totals.select(
        "responses",
        "rejected",
        "kept",
        (F.col("kept") - stored).alias("exact_removed"),
        "stored",
        train.alias("train"),
        valid.alias("valid"),
    )
    names = ["responses", "rejected", "kept", "exact_removed", "stored", "train", "valid"]
    return staged.unpivot([], names, "stage", "n").select("stage", F.col("n").cast("bigint"))


RUN_REPORT_SQL = f"""
WITH t AS (SELECT DISTINCT response_id, output, {q.reason()} AS r FROM responses),
c AS (SELECT count(*) AS responses, count(*) FILTER (WHERE r IS NOT NULL) AS rejected,
             count(*) FILTER (WHERE r IS NULL) AS kept,
             count(DISTINCT CASE WHEN r IS NULL THEN {q.key('output')} END) AS stored FROM t),
s AS (SELECT *, CASE WHEN stored > 1 THEN greatest(1, floor(stored * (1 - 0.1)::DOUBLE))::BIGINT ELSE stored END AS train FROM c)
SELECT * FROM (
  SELECT 'responses' AS stage, responses::BIGINT AS n FROM s UNION ALL
  SELECT 'rejected', rejected FROM s UNION ALL SELECT 'kept', kept FROM s UNION ALL
  SELECT 'exact_removed', kept - stored FROM s UNION ALL SELECT 'stored', stored FROM s UNION ALL
  SELECT 'train', train FROM s UNION ALL
  SELECT 'valid', CASE WHEN stored > 1 THEN stored - train ELSE stored END FROM s)
"""


def seed_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seed: responses drawn, responses passing quality, and those stored after dedup.

    Both branches are narrow: the per-seed tags collapse only (id, seed,
    reason), and the stored ids come from one first-per-key aggregate.
    """
    raw = read_table(spark, data_dir, "responses")
    kept = clean_ids(raw).select("response_id", F.lit(True).alias("__stored"))
    tagged = _tag_log(raw, QualityRules(), "source_seed")
    marked = tagged.join(kept, "response_id", "left")
    return (
        marked.groupBy("source_seed")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.count_if(F.col("reject_reason").isNull()).alias("passed"),
            F.count_if(F.col("__stored").isNotNull()).alias("stored"),
        )
        .withColumn("yield", F.col("stored").cast("double") / F.col("responses").cast("double"))
    )


SEED_YIELD_SQL = f"""
WITH t AS (SELECT DISTINCT response_id, source_seed, output, committed_at, {q.reason()} AS r FROM responses),
k AS (SELECT response_id FROM (
        SELECT response_id, row_number() OVER (PARTITION BY {q.key('output')} ORDER BY committed_at, response_id) AS rn
        FROM t WHERE r IS NULL) WHERE rn = 1)
SELECT source_seed, count(*)::BIGINT AS responses, count(*) FILTER (WHERE r IS NULL)::BIGINT AS passed,
       count(k.response_id)::BIGINT AS stored, count(k.response_id)::DOUBLE / count(*)::DOUBLE AS yield
FROM t LEFT JOIN k USING (response_id) GROUP BY source_seed
"""
