"""Scorecards on the sample tables: structure, gating, families and consistency."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from armscope import jobs
from armscope.analysis import Analysis
from armscope.operators import inference
from armscope.operators.scorecard import (
    OVERALL_METRICS,
    comparison,
    experiment_report,
    overall_units,
    scorecard,
    scorecard_by_source,
    scorecard_over_time,
)


@pytest.fixture(scope="module")
def analysis(spark, data_root):
    return Analysis.from_folder(spark, f"{data_root}/sf0.01")


def test_overall_scorecard_shape(spark, data_root):
    rows = {r.metric_name: r for r in jobs.scorecard_overall(spark, f"{data_root}/sf0.01").collect()}
    assert set(rows) == {"ver_conversion", "ft_conversion", "sub_conversion", "ltv"}
    for r in rows.values():
        assert r.verdict in ("better", "worse", "inconclusive")
        assert r.p_value is None or r.p_value == round(r.p_value, 4)
        assert r.ci_lower <= r.raw_delta <= r.ci_upper
    assert rows["ltv"].metric_type == "CONTINUOUS"
    # Value is averaged over all entities but sized by identified users only.
    assert rows["ltv"].num_customers_ctrl < rows["ver_conversion"].num_customers_ctrl


def test_scorecard_pieces_agree(spark, data_root):
    folder = f"{data_root}/sf0.01"
    card = {r.metric_name: r for r in jobs.scorecard_overall(spark, folder).collect()}
    pvals = {r.metric_name: r.p_value for r in jobs.p_values(spark, folder).collect()}
    mdes = {r.metric_name: r.mde for r in jobs.detectable_effects(spark, folder).collect()}
    decided = {r.metric_name: r.rejected for r in jobs.fdr_control(spark, folder).collect()}
    verdicts = {r.metric_name: r.verdict for r in jobs.verdicts(spark, folder).collect()}
    for name, row in card.items():
        assert row.p_value == pvals[name] and row.mde == mdes[name]
        assert row.rejected == decided[name] and row.verdict == verdicts[name]


def test_segmented_scorecards_gate_and_drop_null_segments(spark, data_root):
    folder = f"{data_root}/odd"
    for job in (jobs.scorecard_by_platform, jobs.verified_to_trial_by_platform,
                jobs.trial_to_subscription_by_platform, jobs.ltv_per_valued_user_by_platform):
        rows = job(spark, folder).collect()
        assert rows and all(r.client_platform is not None for r in rows)
        for r in rows:
            small = r.num_customers_ctrl is None or r.num_customers_test is None
            if not r.testable:
                assert r.p_value is None and r.mde is None and not r.rejected and r.verdict == "inconclusive"
            if small:
                assert not r.testable


def test_experiment_report_tags_eight_scorecards(spark, data_root):
    report = jobs.experiment_report(spark, f"{data_root}/sf0.001")
    names = {r.scorecard for r in report.select("scorecard").distinct().collect()}
    assert len(names) == 8
    overall = report.where(F.col("client_platform").isNull())
    assert overall.where(~F.col("testable")).count() == 0


def test_swapping_arms_negates_delta_and_keeps_p(spark, analysis):
    from armscope.experiment import Experiment

    units = overall_units(analysis.entities, analysis.properties)
    forward = scorecard(units, OVERALL_METRICS, analysis.specs)
    swapped = scorecard(units, OVERALL_METRICS, analysis.specs, experiment=Experiment(control="va", test="ca"))
    f = {r.metric_name: r for r in forward.collect()}
    s = {r.metric_name: r for r in swapped.collect()}
    for name in f:
        assert s[name].raw_delta == pytest.approx(-f[name].raw_delta)
        assert s[name].p_value == f[name].p_value
        assert s[name].mde == f[name].mde


def test_ratio_test_defined(spark, data_root):
    row = jobs.ratio_test(spark, f"{data_root}/sf0.01").collect()[0]
    assert row.metric_name == "first_day_event_share"
    assert 0 <= row.p_value <= 1 and row.ci_lower < row.ci_upper and row.mde > 0


def test_cohort_gate_query(spark, data_root):
    rows = jobs.cohort_gate(spark, f"{data_root}/odd").collect()
    for r in rows:
        assert r.testable == (r.n_ctrl_max is not None and r.n_test_max is not None
                              and r.n_ctrl_max >= 50 and r.n_test_max >= 50)


def test_comparison_missing_arm_gives_nulls(spark, analysis):
    units = overall_units(analysis.entities, analysis.properties).where(F.col("treatment") == "ca")
    rows = comparison(units, OVERALL_METRICS).collect()
    assert all(r.avg_metric_value_test is None and r.raw_delta is None for r in rows)
    tested = inference.with_tests(comparison(units, OVERALL_METRICS)).collect()
    assert all(r.p_value is None for r in tested)


def test_source_scorecard_matches_one_scorecard_per_source(spark, analysis):
    card = scorecard_by_source(analysis.sourced_entities, analysis.properties, analysis.specs)
    rows = card.collect()
    by_source = {}
    for r in rows:
        by_source.setdefault(r.utm_source, {})[r.metric_name] = r
    assert "(none)" in by_source and "google" in by_source and "Google" in by_source
    assert all(len(m) == 4 for m in by_source.values())
    sourced = analysis.sourced_entities
    # Each source is its own family: a scorecard on that source's entities alone agrees.
    for source in ("(none)", "google"):
        only = sourced.where(F.coalesce("utm_source", F.lit("(none)")) == source).drop("utm_source")
        alone = {
            r.metric_name: r
            for r in scorecard(overall_units(only, analysis.properties), OVERALL_METRICS, analysis.specs).collect()
        }
        for name, r in alone.items():
            got = by_source[source][name]
            assert got.testable
            assert (got.num_customers_ctrl, got.num_customers_test) == (r.num_customers_ctrl, r.num_customers_test)
            assert got.p_value == r.p_value and got.rejected == r.rejected and got.verdict == r.verdict
    small = [m for m in by_source.values() if not next(iter(m.values())).testable]
    assert small and all(r.p_value is None and not r.rejected for m in small for r in m.values())


def test_sourced_entities_keep_entity_rows(analysis):
    plain = analysis.entities
    sourced = analysis.sourced_entities.drop("utm_source")
    assert plain.count() == sourced.count()
    assert plain.exceptAll(sourced).count() == 0


def test_scorecard_over_time_matches_comparison_up_to_each_day(spark, analysis):
    over_time = {(r.exposure_day, r.metric_name): r for r in scorecard_over_time(analysis.entities, analysis.properties).collect()}
    days = sorted({d for d, _ in over_time if d})
    assert len(days) > 2
    dated = analysis.entities.withColumn("exposure_day", F.to_date("first_exposed_at"))
    # Brute force: the plain comparison over the entities exposed up to the day.
    growth = {(r.exposure_day, r.treatment) for r in dated.select("exposure_day", "treatment").distinct().collect()}
    one_armed = [d for d in days if ((d, "ca") in growth) != ((d, "va") in growth)]
    for day in {days[0], *one_armed[-2:], days[len(days) // 2], days[-1]}:
        upto = dated.where(F.coalesce(F.col("exposure_day") <= F.lit(day), F.lit(True))).drop("exposure_day")
        plain = comparison(overall_units(upto, analysis.properties), OVERALL_METRICS)
        for r in inference.with_tests(plain).collect():
            got = over_time[(day, r.metric_name)]
            assert (got.num_customers_ctrl, got.num_customers_test) == (r.num_customers_ctrl, r.num_customers_test)
            for c in ("avg_metric_value_ctrl", "avg_metric_value_test", "raw_delta", "p_value", "ci_lower"):
                a, b = getattr(got, c), getattr(r, c)
                assert (a is None and b is None) or abs(a - b) <= 1e-6 * max(1.0, abs(b)), (day, r.metric_name, c)


def test_report_reads_each_table_once_for_a_scorecard_and_its_platforms(spark, analysis, scratch):
    stored = {}
    for name, table in (("entities", analysis.entities), ("users", analysis.users), ("properties", analysis.properties)):
        table.write.parquet(f"{scratch}/{name}")
        stored[name] = spark.read.parquet(f"{scratch}/{name}")
    report = experiment_report(**stored, specs=analysis.specs)
    plan = report._jdf.queryExecution().executedPlan().toString().splitlines()
    scans = {name: sum("FileScan parquet" in line and f"{scratch}/{name}" in line for line in plan) for name in stored}
    assert scans == {"entities": 2, "users": 2, "properties": 1}
