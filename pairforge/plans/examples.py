"""Jobs over few-shot example files and the prompts built from them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairforge.functions.text import word_count
from pairforge.operators.prompts import build_messages, example_turns, render, sample_examples as draw_examples
from pairforge.operators.quality import RULE_COLUMNS, reject_reason, rules_in_columns
from pairforge.plans import sql_fragments as q
from pairforge.sources.examples import accepted_examples, file_report, refused_files, tag_example_lines
from pairforge.sources.responses import distinct_responses
from pairforge.sources.tables import read_table

log = logging.getLogger(__name__)


def _tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_example_lines(read_table(spark, data_dir, "example_lines"))


def validate_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every example line tagged ok, blank or with its first failing check."""
    return _tagged(spark, data_dir).select("line_id", "file_name", "line_no", "status")


_STRIPPED = f"(SELECT line_id, file_name, line_no, {q.strip('line')} AS t FROM example_lines)"

_TAGGED_SQL = f"""
WITH s AS {_STRIPPED},
v AS (SELECT *, CASE WHEN length(t) = 0 THEN 'blank'
                     WHEN NOT coalesce(json_valid(t), false) OR starts_with(t, chr(65279)) THEN 'invalid_json'
                     WHEN json_type(t) <> 'OBJECT' OR json_type(t, '$.instruction') IS NULL
                          OR json_type(t, '$.output') IS NULL THEN 'missing_key'
                     WHEN json_type(t, '$.instruction') <> 'VARCHAR' OR {q.words("t->>'$.instruction'")} = 0 THEN 'bad_instruction'
                     WHEN json_type(t, '$.output') <> 'VARCHAR' OR {q.words("t->>'$.output'")} = 0 THEN 'bad_output'
                     ELSE 'ok' END AS status FROM s)
"""

VALIDATE_EXAMPLES_SQL = _TAGGED_SQL + "SELECT line_id, file_name, line_no, status FROM v"


def example_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per example file: counts by outcome, first bad line, and whether it is accepted."""
    return file_report(_tagged(spark, data_dir)).select(
        "file_name", "lines", "ok", "blank", "bad", "first_bad_line", "accepted"
    )


EXAMPLE_FILE_REPORT_SQL = (
    _TAGGED_SQL
    + """SELECT file_name, count(*)::BIGINT AS lines, count(*) FILTER (WHERE status = 'ok')::BIGINT AS ok,
       count(*) FILTER (WHERE status = 'blank')::BIGINT AS blank,
       count(*) FILTER (WHERE status NOT IN ('ok', 'blank'))::BIGINT AS bad,
       min(CASE WHEN status NOT IN ('ok', 'blank') THEN line_no END)::INT AS first_bad_line,
       (count(*) FILTER (WHERE status NOT IN ('ok', 'blank')) = 0 AND count(*) FILTER (WHERE status = 'ok') > 0) AS accepted
FROM v GROUP BY file_name"""
)


def read_examples(spark: SparkSession, data_dir: str, report: bool = True) -> DataFrame:
    """Instruction/output pairs of every example file that holds no bad line.

    Each refused file is reported with its lowest bad line and the reason
    (one log line per refused file, from a per-file aggregate).
    """
    tagged = _tagged(spark, data_dir)
    if report:
        for row in refused_files(tagged).collect():
            log.warning("example file %s refused: line %s, %s", row["file_name"], row["first_bad_line"], row["reason"])
    return accepted_examples(tagged)


READ_EXAMPLES_SQL = (
    _TAGGED_SQL
    + """, f AS (SELECT file_name FROM v GROUP BY file_name
           HAVING count(*) FILTER (WHERE status NOT IN ('ok', 'blank')) = 0 AND count(*) FILTER (WHERE status = 'ok') > 0)
SELECT file_name, line_no, t->>'$.instruction' AS instruction, t->>'$.output' AS output
FROM v WHERE status = 'ok' AND file_name IN (SELECT file_name FROM f)"""
)


def sample_examples(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Up to ``k`` examples per accepted file, drawn once per run without replacement."""
    return draw_examples(read_examples(spark, data_dir, report=False), k).select(
        "file_name", "line_no", "instruction", "output"
    )


def run_examples(spark: SparkSession, data_dir: str, k: int = 5, file_name: str | None = None) -> DataFrame:
    """The examples a run uses: a draw of ``k`` from one accepted file
    (by default the accepted file whose name sorts first)."""
    accepted = read_examples(spark, data_dir, report=False)
    if file_name is None:
        first = accepted.select(F.min("file_name").alias("file_name"))
    else:
        first = accepted.select(F.lit(file_name).alias("file_name")).limit(1)
    chosen = accepted.join(first, "file_name", "left_semi")
    return draw_examples(chosen, k)


def example_file_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses, and those that pass the quality rules, per few-shot file in force when they were requested.

    Uploads become intervals, cut at days, so a response meets only those of
    its own day, however many uploads a path has.
    """
    uploads = read_table(spark, data_dir, "example_uploads")
    experiments = read_table(spark, data_dir, "experiments")
    responses = read_table(spark, data_dir, "responses")
    passes = reject_reason(word_count("output"), word_count("instruction"), F.col("output"), rules_in_columns()).isNull()
    tagged = (
        responses.select("response_id", "experiment_id", "requested_at", "output", "instruction")
        .join(experiments.select("experiment_id", *RULE_COLUMNS), "experiment_id")
        .select("response_id", "experiment_id", "requested_at", F.to_date("requested_at").alias("day"), passes.alias("passes"))
        .distinct()
    )
    last = responses.agg(F.max("requested_at")).first()[0]
    following = F.lead("uploaded_at").over(Window.partitionBy("config_path").orderBy("uploaded_at", "upload_id"))
    intervals = uploads.withColumn("until", following).filter(F.col("uploaded_at") <= F.lit(last))
    end = F.least(F.coalesce("until", F.lit(last)), F.lit(last))
    in_force = (
        experiments.join(intervals, F.col("examples_file") == F.col("config_path"))
        .select("experiment_id", "file_name", "uploaded_at", "until", F.explode(F.sequence(F.to_date("uploaded_at"), F.to_date(end))).alias("day"))
    )
    at = F.col("requested_at")
    match = (
        (F.col("r.experiment_id") == F.col("u.experiment_id")) & (F.col("r.day") == F.col("u.day"))
        & (at >= F.col("uploaded_at")) & (F.col("until").isNull() | (at < F.col("until")))
    )
    return (
        tagged.alias("r").join(in_force.alias("u"), match, "left")
        .groupBy("r.experiment_id", F.coalesce("file_name", F.lit("")).alias("file_name"))
        .agg(F.count(F.lit(1)).alias("responses"), F.count_if("passes").alias("passed"))
    )


EXAMPLE_FILE_YIELD_SQL = f"""
WITH t AS (SELECT DISTINCT r.response_id, r.experiment_id, r.requested_at, e.examples_file, ({q.own_reason()}) IS NULL AS passes
           FROM responses r JOIN experiments e ON r.experiment_id = e.experiment_id),
u AS (SELECT t.response_id, arg_max(x.file_name, (x.uploaded_at, x.upload_id)) AS file_name
      FROM t JOIN example_uploads x ON x.config_path = t.examples_file AND x.uploaded_at <= t.requested_at GROUP BY 1)
SELECT experiment_id, coalesce(file_name, '') AS file_name, count(*)::BIGINT AS responses, count(*) FILTER (WHERE passes)::BIGINT AS passed
FROM t LEFT JOIN u USING (response_id) GROUP BY 1, 2
"""


def build_prompts(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each logged response, the message list sent to the teacher."""
    responses = distinct_responses(
        read_table(spark, data_dir, "responses").select("response_id", "experiment_id", "instruction")
    )
    cfg = read_table(spark, data_dir, "experiments").select("experiment_id", "system_prompt")
    requests = responses.join(cfg, "experiment_id", "left")
    turns = example_turns(run_examples(spark, data_dir, k))
    return build_messages(requests, turns).select("response_id", "messages")


def render_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each response's system and user messages rendered as one prompt string."""
    responses = distinct_responses(
        read_table(spark, data_dir, "responses").select("response_id", "experiment_id", "instruction")
    )
    cfg = read_table(spark, data_dir, "experiments").select("experiment_id", "system_prompt")
    msgs = build_messages(responses.join(cfg, "experiment_id", "left"), None)
    return msgs.select("response_id", render(F.col("messages")).alias("prompt"))


RENDER_PROMPTS_SQL = """
SELECT DISTINCT r.response_id,
       CASE WHEN e.system_prompt IS NOT NULL AND e.system_prompt <> ''
            THEN '<|system|>' || chr(10) || e.system_prompt || chr(10) ELSE '' END
       || '<|user|>' || chr(10) || r.instruction || chr(10) || '<|assistant|>' || chr(10) AS prompt
FROM responses r LEFT JOIN experiments e ON r.experiment_id = e.experiment_id
"""
