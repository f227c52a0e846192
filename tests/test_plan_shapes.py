"""Plan checks: queries stay in the JVM, build lazily and never pair rows."""

from __future__ import annotations

import pytest

from armscope import jobs
from armscope.analysis import Analysis
from armscope.operators.scorecard import scorecard_overall

QUERIES = [
    "scorecard_overall", "scorecard_by_platform", "funnel_by_arm", "ltv_histogram", "ltv_density",
    "corr_engagement_ltv", "id_volume", "join_fanout", "exposure_outcomes", "engagement_curve",
    "exposure_daily", "sample_ratio_check", "covariate_balance", "ltv_quarantine", "time_to_convert",
    "funnel_by_exposure_day", "scorecard_by_utm_source", "scorecard_over_time",
]


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_python_or_cartesian_product(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, f"{name} plans {banned}"


def test_building_a_scorecard_runs_no_job(spark, data_root):
    a = Analysis.from_folder(spark, f"{data_root}/sf0.001")  # checks the schema of each input, which is a job
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup(None))
    scorecard_overall(a.entities, a.properties, a.specs, segmented=True)
    assert len(tracker.getJobIdsForGroup(None)) == before


def test_scans_read_only_needed_columns(spark, data_root):
    plan = jobs.utm_reach(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<anonymous_id:string,utm_source:string>" in plan


def test_daily_exposures_scan_once_and_combine_before_shuffle(spark, data_root):
    plan = jobs.exposure_daily(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "Join" not in plan
    assert "partial_count" in plan


@pytest.mark.parametrize("name", ["exposure_outcomes", "engagement_curve"])
def test_exposures_are_joined_once(spark, data_root, name):
    plan = getattr(jobs, name)(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    # One scan finds the clean users, one carries the rows.
    assert sum("FileScan parquet" in line and "/exposures.parquet" in line for line in plan.splitlines()) == 2
