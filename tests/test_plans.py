"""Plan shape: the text rules and exact dedup stay on the JVM, nothing
funnels the data through one partition, and scans read only what they need."""

from __future__ import annotations

import pytest

from pairforge.plans import cleaning, monitoring, seeds, store


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        cleaning.quality_filter,
        cleaning.dedup_exact_by_batch,
        monitoring.hourly_throughput,
        store.dedup_exact,
        seeds.pending_seeds,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_and_no_single_partition(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    assert "EvalPython" not in plan and "MapInPandas" not in plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("job", [cleaning.rejection_report, cleaning.run_report], ids=lambda f: f.__name__)
def test_global_reports_combine_map_side(spark, sf_dir, job):
    # The final step of a global count is one partition, fed by per-task partial counts.
    plan = _plan(job(spark, sf_dir))
    assert "EvalPython" not in plan
    assert "partial_count" in plan


def test_scans_read_only_needed_columns(spark, sf_dir):
    plan = _plan(cleaning.filter_refusals(spark, sf_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "output" in scan and "instruction" not in scan and "requested_at" not in scan


def test_commit_filter_reaches_the_scan(spark, sf_dir):
    plan = _plan(store.read_committed_pairs(spark, sf_dir))
    assert "IsNotNull(finished_at)" in plan
