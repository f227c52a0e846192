"""Lazy analysis tables of one experiment, derived once from its three inputs.

``Analysis`` wires the identity-resolution operators together so each derived
table (clean users, stitched exposures, entities, users, ...) is one DataFrame
reused by every breakdown and scorecard. Nothing here runs a job.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from armscope.experiment import DEFAULT, Experiment
from armscope.operators import identity
from armscope.sources.readers import ExperimentInputs, read_inputs


class Analysis:
    """Derived tables of one experiment over ``exposures``, ``milestones`` and parsed ``user_properties``."""

    def __init__(self, inputs: ExperimentInputs, experiment: Experiment = DEFAULT) -> None:
        self.inputs = inputs
        self.experiment = experiment

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, experiment: Experiment = DEFAULT) -> Analysis:
        """Read ``<folder>/<table>.parquet`` for the three inputs and the metric catalogue."""
        return cls(read_inputs(spark, folder), experiment)

    @property
    def exposures(self) -> DataFrame:
        return self.inputs.exposures

    @property
    def milestones(self) -> DataFrame:
        return self.inputs.milestones

    @property
    def properties(self) -> DataFrame:
        return self.inputs.user_properties

    @property
    def specs(self) -> DataFrame:
        if self.inputs.metric_specs is None:
            raise ValueError("no metric catalogue was read")
        return self.inputs.metric_specs

    @cached_property
    def summary(self) -> DataFrame:
        return identity.shared_summary(identity.exposure_summary(self.exposures, self.experiment.clean_arms))

    @cached_property
    def links(self) -> DataFrame:
        return identity.user_links(self.milestones)

    @cached_property
    def clean(self) -> DataFrame:
        return identity.clean_users_from(self.summary, self.links)

    @cached_property
    def stitched(self) -> DataFrame:
        return identity.stitch_exposures(self.exposures, self.milestones, self.clean)

    @cached_property
    def resolved(self) -> DataFrame:
        return identity.resolve_from(self.summary, self.links, self.clean)

    @cached_property
    def first(self) -> DataFrame:
        return identity.first_exposure_of(self.resolved)

    @cached_property
    def flags(self) -> DataFrame:
        return identity.entity_flags(self.milestones)

    @cached_property
    def entities(self) -> DataFrame:
        return identity.entity_table_from(self.resolved, self.flags)

    @cached_property
    def sourced_entities(self) -> DataFrame:
        """``entities`` plus the campaign source (``utm_source``) of each entity's earliest exposure."""
        carried = ("utm_source",)
        summary = identity.shared_summary(identity.exposure_summary(self.exposures, self.experiment.clean_arms, carried))
        resolved = identity.resolve_from(summary, self.links, identity.clean_users_from(summary, self.links), carried)
        return identity.entity_table_from(resolved, self.flags)

    @cached_property
    def users(self) -> DataFrame:
        return identity.user_table_from(self.properties, self.first, self.flags)
