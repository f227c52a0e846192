"""Ready-to-run analyses: each takes a session and the folder holding the inputs.

Every function here reads ``exposures``, ``milestones``, ``user_properties`` and
``metric_specs`` from ``<folder>/<table>.parquet`` and returns a lazy DataFrame.
Jobs that store tables write below the session's checkpoint directory
(``spark.checkpoint.dir``), which on a cluster is the shared folder named for it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armscope.analysis import Analysis
from armscope.operators import adjusted, anytime, audit, breaks, calibration, clusters, credit, describe, funnel, history, identity, inference, names, pooled, quantiles, reconcile, scorecard, uplift, waiting
from armscope.operators.metrics import BOOLEAN, CONTINUOUS
from armscope.operators.scorecard import FIRST_DAY_EVENT_SHARE, OVERALL_METRICS
from armscope.sources.readers import parse_user_properties, read_property_snapshots, read_user_properties_raw


def _analysis(spark: SparkSession, folder: str) -> Analysis:
    return Analysis.from_folder(spark, folder)


#: First and last day of the default experiment.
STARTED, ENDED = dt.datetime(2026, 3, 2), dt.datetime(2026, 4, 13)
#: End of the default experiment's property snapshots, and the day its trials are scored.
OBSERVED_UNTIL = dt.datetime(2026, 7, 13)
SCORING_TIME = dt.datetime(2026, 4, 13)


# --- identity resolution ------------------------------------------------------------


def clean_assignments(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).clean


def stitch_exposures(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).stitched


def first_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).first


def resolve_entities(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).resolved


def entity_flags(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).flags


def entity_table(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).entities


def user_table(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).users


# --- assignment checks --------------------------------------------------------------


def exposure_window(spark: SparkSession, folder: str) -> DataFrame:
    return audit.exposure_window(_analysis(spark, folder).exposures)


def id_volume(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    return audit.id_volume(a.exposures, a.milestones)


def id_volume_approx(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    return audit.id_volume_approx(a.exposures, a.milestones)


def join_fanout(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    return audit.join_fanout(a.exposures, a.milestones)


def multi_id_users(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    return audit.multi_id_users(a.exposures, a.milestones)


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    return audit.contamination(a.exposures, a.milestones)


def exposure_daily(spark: SparkSession, folder: str) -> DataFrame:
    return audit.exposure_daily(_analysis(spark, folder).exposures)


def sample_ratio_check(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    return audit.sample_ratio_check(a.entities, a.experiment.arms)


def covariate_balance(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    return audit.covariate_balance(a.sourced_entities, arms=a.experiment.arms)


def ltv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    raw = read_user_properties_raw(spark, _table(folder, "user_properties"))
    return audit.ltv_quarantine(raw, a.first)


def key_multiplicity(spark: SparkSession, folder: str) -> DataFrame:
    return audit.key_multiplicity(_analysis(spark, folder).entities)


def utm_reach(spark: SparkSession, folder: str) -> DataFrame:
    return audit.utm_reach(_analysis(spark, folder).exposures)


def utm_reach_approx(spark: SparkSession, folder: str) -> DataFrame:
    return audit.utm_reach_approx(_analysis(spark, folder).exposures)


# --- funnels and breakdowns ---------------------------------------------------------


def funnel_by_arm(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.funnel_by_arm(_analysis(spark, folder).entities)


def funnel_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.funnel_by_platform(_analysis(spark, folder).entities)


def funnel_by_exposure_day(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.funnel_by_exposure_day(_analysis(spark, folder).entities)


def funnel_by_auth_provider(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    return funnel.funnel_by_auth_provider(a.entities, a.properties)


def time_to_convert(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    return funnel.time_to_convert(a.entities, a.milestones)


def refund_rate(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.refund_rate(_analysis(spark, folder).entities)


def conversion_by_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.conversion_by_attribution(_analysis(spark, folder).users)


def conversion_by_reported_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.conversion_by_reported_attribution(_analysis(spark, folder).users)


def conversion_by_cancellation(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.conversion_by_cancellation(_analysis(spark, folder).users)


def conversion_by_support_ticket(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.conversion_by_support_ticket(_analysis(spark, folder).users)


def trial_totals(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.trial_totals(_analysis(spark, folder).users)


def trial_totals_by_promo(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.trial_totals_by_promo(_analysis(spark, folder).users)


def ltv_by_arm(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.ltv_by_arm(_analysis(spark, folder).users)


def ltv_by_platform_arm(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.ltv_by_platform_arm(_analysis(spark, folder).users)


def ltv_by_platform_billing(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.ltv_by_platform_billing(_analysis(spark, folder).users)


def attribution_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.attribution_crosstab(_analysis(spark, folder).users)


def platform_split(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.platform_split(_analysis(spark, folder).users)


def engagement_means(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.engagement_means(_analysis(spark, folder).users)


# --- distributions ------------------------------------------------------------------


def ltv_summary_by_arm(spark: SparkSession, folder: str) -> DataFrame:
    return describe.ltv_summary(_analysis(spark, folder).users, ["treatment"])


def ltv_summary_by_arm_platform(spark: SparkSession, folder: str) -> DataFrame:
    return describe.ltv_summary(_analysis(spark, folder).users, ["treatment", "client_platform"])


def ltv_summary_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    return describe.ltv_summary(_analysis(spark, folder).users, ["client_platform"])


def ltv_summary_by_billing(spark: SparkSession, folder: str) -> DataFrame:
    return describe.ltv_summary_by_billing(_analysis(spark, folder).properties)


def ltv_summary_by_platform_billing(spark: SparkSession, folder: str) -> DataFrame:
    return describe.ltv_summary_by_platform_billing(_analysis(spark, folder).users)


def ltv_summary_approx(spark: SparkSession, folder: str) -> DataFrame:
    return describe.ltv_summary(_analysis(spark, folder).users, ["treatment"], exact=False)


def engagement_summary(spark: SparkSession, folder: str) -> DataFrame:
    return describe.engagement_summary(_analysis(spark, folder).users)


def corr_engagement_subscription(spark: SparkSession, folder: str) -> DataFrame:
    return describe.corr_engagement_subscription(_analysis(spark, folder).users)


def corr_engagement_ltv(spark: SparkSession, folder: str) -> DataFrame:
    return describe.corr_engagement_ltv(_analysis(spark, folder).users)


def ltv_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return describe.ltv_histogram(_analysis(spark, folder).users)


def ltv_density(spark: SparkSession, folder: str) -> DataFrame:
    return describe.ltv_density(_analysis(spark, folder).users)


def exposure_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    return describe.exposure_outcomes(a.exposures, a.milestones, a.clean, a.properties)


def engagement_curve(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    return describe.engagement_curve(a.exposures, a.milestones, a.clean, a.properties)


# --- metrics and inference of the flagship scorecard ---------------------------------


def _overall_comparison(a: Analysis, with_specs: bool = False) -> DataFrame:
    units = scorecard.overall_units(a.entities, a.properties)
    return scorecard.comparison(units, OVERALL_METRICS, a.specs if with_specs else None, (), a.experiment)


def arm_moments(spark: SparkSession, folder: str) -> DataFrame:
    from armscope.operators.metrics import arm_moments as moments

    a = _analysis(spark, folder)
    return moments(scorecard.overall_units(a.entities, a.properties), OVERALL_METRICS)


def compare_arms(spark: SparkSession, folder: str) -> DataFrame:
    return _overall_comparison(_analysis(spark, folder))


def attach_metric_specs(spark: SparkSession, folder: str) -> DataFrame:
    return _overall_comparison(_analysis(spark, folder), with_specs=True)


def _overall_tested(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    return inference.with_tests(_overall_comparison(a, with_specs=True), a.experiment)


def proportion_test(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    return inference.hypothesis_results(_overall_comparison(a), BOOLEAN, a.experiment)


def welch_test(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    return inference.hypothesis_results(_overall_comparison(a), CONTINUOUS, a.experiment)


def ratio_test(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    units = scorecard.ratio_units(a.users)
    cmp = scorecard.comparison(units, (FIRST_DAY_EVENT_SHARE,), None, (), a.experiment)
    return inference.with_tests(cmp, a.experiment).select(*inference.TEST_RESULT_COLUMNS)


def p_values(spark: SparkSession, folder: str) -> DataFrame:
    return inference.p_values(_overall_tested(spark, folder))


def confidence_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return inference.confidence_intervals(_overall_tested(spark, folder))


def detectable_effects(spark: SparkSession, folder: str) -> DataFrame:
    return inference.detectable_effects(_overall_tested(spark, folder))


def evaluate(spark: SparkSession, folder: str) -> DataFrame:
    return inference.evaluate(_overall_tested(spark, folder))


def fdr_control(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    rounded = _overall_tested(spark, folder).withColumn("p_value", F.round("p_value", 4))
    decided = inference.fdr_control(rounded, (), a.experiment.fdr_alpha)
    return decided.select("metric_name", "p_value", "threshold", "rejected")


def verdicts(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    rounded = _overall_tested(spark, folder).withColumn("p_value", F.round("p_value", 4))
    return inference.verdicts(inference.fdr_control(rounded, (), a.experiment.fdr_alpha))


def cohort_gate(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    units = scorecard.overall_units(a.entities, a.properties)
    cmp = scorecard.comparison(units, OVERALL_METRICS, None, (scorecard.SEGMENT,), a.experiment)
    return inference.cohort_gate(cmp, (scorecard.SEGMENT,), a.experiment.min_cohort)


# --- scorecards ---------------------------------------------------------------------


def scorecard_overall(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    return scorecard.scorecard_overall(a.entities, a.properties, a.specs, a.experiment)


def scorecard_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    return scorecard.scorecard_overall(a.entities, a.properties, a.specs, a.experiment, segmented=True)


def scorecard_over_time(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    return scorecard.scorecard_over_time(a.entities, a.properties, a.experiment)


def scorecard_by_utm_source(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    return scorecard.scorecard_by_source(a.sourced_entities, a.properties, a.specs, a.experiment)


def verified_to_trial(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    return scorecard.verified_to_trial(a.entities, a.specs, a.experiment)


def verified_to_trial_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    return scorecard.verified_to_trial(a.entities, a.specs, a.experiment, segmented=True)


def trial_to_subscription(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    return scorecard.trial_to_subscription(a.users, a.specs, a.experiment)


def trial_to_subscription_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    return scorecard.trial_to_subscription(a.users, a.specs, a.experiment, segmented=True)


def ltv_per_valued_user(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    return scorecard.ltv_per_valued_user(a.users, a.specs, a.experiment)


def ltv_per_valued_user_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    return scorecard.ltv_per_valued_user(a.users, a.specs, a.experiment, segmented=True)


def dashboard_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard export as a lazy DataFrame (see :mod:`armscope.plans.tables` to store it)."""
    a = _analysis(spark, folder)
    return identity.dashboard_export(a.entities, a.properties)


# --- stored tables and streams ------------------------------------------------------
#
# These jobs write. Each stores its tables, and a stream its progress, in a folder of its
# own for every input folder, below the session's checkpoint directory unless ``output``
# names another place. So a rerun replaces the tables, and a stream goes on where it ended.


def _job_folder(spark: SparkSession, job: str, folder: str, output: str | None) -> str:
    import hashlib

    from armscope.plans.storage import work_root

    return output or f"{work_root(spark)}/armscope/{job}/{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}"


def _table(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_exposures(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    from armscope.plans import tables

    return tables.load_exposures(spark, _table(folder, "exposures"), f"{_job_folder(spark, 'load_exposures', folder, output)}/exposures")


def load_milestones(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    from armscope.plans import tables

    return tables.load_milestones(spark, _table(folder, "milestones"), f"{_job_folder(spark, 'load_milestones', folder, output)}/milestones")


def load_user_properties(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    from armscope.plans import tables

    return tables.load_user_properties(spark, _table(folder, "user_properties"), _job_folder(spark, "load_user_properties", folder, output))


def build_analysis_tables(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    from armscope.plans import tables

    a = _analysis(spark, folder)
    return tables.build_analysis_tables(a.inputs, _job_folder(spark, "build_analysis_tables", folder, output), a.experiment)


def dashboard_export(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    from armscope.plans import tables

    a = _analysis(spark, folder)
    return tables.dashboard_export(a.entities, a.properties, _job_folder(spark, "dashboard_export", folder, output))


def experiment_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    from armscope.plans import tables
    from armscope.plans.storage import newest

    a = _analysis(spark, folder)
    run = _job_folder(spark, "experiment_report", folder, output)
    entities = tables.build_analysis_tables(a.inputs, f"{run}/tables", a.experiment, stitched=False)
    users = newest(spark, f"{run}/tables/users")
    return tables.experiment_report(entities, users, a.properties, a.specs, f"{run}/report", a.experiment)


def upsert_user_properties(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    from armscope.plans.upsert import current_user_properties
    from armscope.streaming import jobs as streams
    from armscope.streaming.sources import user_property_stream, table_path

    run = _job_folder(spark, "upsert_user_properties", folder, output)
    source = user_property_stream(spark, table_path(folder, "user_properties"))
    streams.upsert_user_properties_stream(source, f"{run}/table", f"{run}/checkpoint")
    return current_user_properties(spark, f"{run}/table")


def stream_ingest_exposures(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    from armscope.streaming import jobs as streams
    from armscope.streaming.sources import exposure_stream, table_path

    run = _job_folder(spark, "stream_ingest_exposures", folder, output)
    streams.ingest_exposures(exposure_stream(spark, table_path(folder, "exposures")), f"{run}/exposures", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/exposures")


def exposure_window_stream(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    from armscope.plans.storage import VersionedTable
    from armscope.streaming import jobs as streams
    from armscope.streaming.sources import exposure_stream, table_path

    run = _job_folder(spark, "exposure_window_stream", folder, output)
    streams.exposure_window_stream(exposure_stream(spark, table_path(folder, "exposures")), f"{run}/result", f"{run}/checkpoint")
    return VersionedTable(spark, f"{run}/result").read()


def utm_reach_stream(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    from armscope.plans.storage import VersionedTable
    from armscope.streaming import jobs as streams
    from armscope.streaming.sources import exposure_stream, table_path

    run = _job_folder(spark, "utm_reach_stream", folder, output)
    streams.utm_reach_stream(exposure_stream(spark, table_path(folder, "exposures")), f"{run}/result", f"{run}/checkpoint")
    return VersionedTable(spark, f"{run}/result").read()


def entity_table_incremental(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    from armscope.plans.storage import VersionedTable
    from armscope.streaming import jobs as streams
    from armscope.streaming.sources import exposure_stream, milestone_stream, table_path

    run = _job_folder(spark, "entity_table_incremental", folder, output)
    streams.entity_table_incremental(
        exposure_stream(spark, table_path(folder, "exposures")),
        milestone_stream(spark, table_path(folder, "milestones")),
        f"{run}/state",
        f"{run}/checkpoint",
    )
    return VersionedTable(spark, f"{run}/state/entities").read()


def scorecard_overall_stream(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    from armscope.plans.storage import VersionedTable
    from armscope.streaming import jobs as streams
    from armscope.streaming.sources import exposure_stream, milestone_stream, user_property_stream, table_path

    a = _analysis(spark, folder)
    run = _job_folder(spark, "scorecard_overall_stream", folder, output)
    streams.scorecard_overall_stream(
        exposure_stream(spark, table_path(folder, "exposures")),
        milestone_stream(spark, table_path(folder, "milestones")),
        user_property_stream(spark, table_path(folder, "user_properties")),
        a.specs,
        f"{run}/state",
        f"{run}/checkpoint",
        a.experiment,
    )
    return VersionedTable(spark, f"{run}/state/scorecard").read()


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    return clusters.identity_clusters(a.exposures, a.milestones, a.experiment.clean_arms)


def scorecard_calibration(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    return calibration.scorecard_calibration(a.entities, a.properties, a.experiment)


def ltv_at_equal_age(spark: SparkSession, folder: str, observed_until: dt.datetime = OBSERVED_UNTIL) -> DataFrame:
    a = _analysis(spark, folder)
    return history.ltv_at_equal_age(a.entities, _known_properties(spark, folder), observed_until, experiment=a.experiment)


def _known_properties(spark: SparkSession, folder: str) -> DataFrame:
    snapshots = read_property_snapshots(spark, _table(folder, "property_snapshots"))
    return history.periods(history.settle_snapshots(snapshots))


def anytime_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    return anytime.anytime_scorecard(a.entities, a.milestones, _known_properties(spark, folder), experiment=a.experiment)


def adjusted_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    return adjusted.adjusted_scorecard(adjusted.with_mean_ltv(a.sourced_entities, a.properties), experiment=a.experiment)


def assignment_breaks(spark: SparkSession, folder: str, started: dt.datetime = STARTED, ended: dt.datetime = ENDED) -> DataFrame:
    a = _analysis(spark, folder)
    return breaks.assignment_breaks(a.exposures, started, ended, experiment=a.experiment)


def uplift_tree(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    from armscope.plans.storage import replace_table

    a = _analysis(spark, folder)
    rows, tree = uplift.grow_tree(uplift.unit_counts(a.sourced_entities, experiment=a.experiment))
    replace_table(tree, f"{_job_folder(spark, 'uplift_tree', folder, output)}/tree")
    return uplift.segment_effects(rows, a.experiment)


def campaign_effects_pooled(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    return pooled.campaign_effects(a.sourced_entities, experiment=a.experiment)


def campaign_credit(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    return credit.campaign_credit(a.exposures, a.milestones)


def ltv_quantile_difference(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    return quantiles.ltv_quantile_difference(a.users, experiment=a.experiment)


def similar_campaign_names(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    from armscope.plans.storage import replace_table

    a = _analysis(spark, folder)
    groups, pairs = names.name_groups(names.value_counts({"utm_source": a.exposures, "user_reported_attribution": a.properties}))
    replace_table(pairs, f"{_job_folder(spark, 'similar_campaign_names', folder, output)}/pairs")
    return groups


def exposure_visits_stream(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    from armscope.streaming import jobs as streams
    from armscope.streaming.sources import exposure_stream, table_path

    run = _job_folder(spark, "exposure_visits_stream", folder, output)
    streams.exposure_visits_stream(exposure_stream(spark, table_path(folder, "exposures")), f"{run}/state", f"{run}/checkpoint")
    return streams.ExposureVisits(spark, f"{run}/state").read()


def time_to_subscribe_curves(spark: SparkSession, folder: str, started: dt.datetime = STARTED, now: dt.datetime = ENDED) -> DataFrame:
    a = _analysis(spark, folder)
    times = waiting.waiting_times(a.entities, a.milestones, started, now, a.experiment)
    return waiting.waiting_curves(times, (now - started).days, a.experiment)


def property_history(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    from armscope.streaming import jobs as streams
    from armscope.streaming.sources import property_snapshot_stream, table_path

    run = _job_folder(spark, "property_history", folder, output)
    source = property_snapshot_stream(spark, table_path(folder, "property_snapshots"))
    streams.property_history_stream(source, f"{run}/state", f"{run}/checkpoint")
    return streams.PropertyHistory(spark, f"{run}/state").read_periods()


def reconcile_properties(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Counts of equal and differing values per property; stores the differing values and the missing users."""
    from armscope.plans.storage import replace_table

    run = _job_folder(spark, "reconcile_properties", folder, output)
    properties = parse_user_properties(read_user_properties_raw(spark, _table(folder, "user_properties")))
    found = reconcile.reconcile_properties(properties, read_property_snapshots(spark, _table(folder, "property_snapshots")))
    replace_table(found.differences, f"{run}/differences")
    replace_table(found.missing_users, f"{run}/missing_users")
    return found.summary


def trial_subscription_scores(
    spark: SparkSession, folder: str, now: dt.datetime = SCORING_TIME, output: str | None = None
) -> DataFrame:
    from armscope.operators import trial_scores
    from armscope.plans.storage import replace_table

    a = _analysis(spark, folder)
    run = _job_folder(spark, "trial_subscription_scores", folder, output)
    users = trial_scores.trial_users(a.milestones, now)
    model = trial_scores.fit_trial_model(a.properties, users, now)
    if model is None:
        raise ValueError(f"no trial in {folder} ended before {now}, so there is nothing to learn from")
    model.write().overwrite().save(f"{run}/model")
    return replace_table(trial_scores.score_trials(model, a.properties, users, now), f"{run}/scores")
