"""Streaming and incremental jobs end where the batch queries over all rows end.

Inputs are split into several files that arrive over several runs, so the jobs
see many micro-batches, a restart from their checkpoints and a replayed batch.
"""

from __future__ import annotations

import os
from functools import reduce

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from armscope.analysis import Analysis
from armscope.operators import audit
from armscope.operators.scorecard import scorecard_overall
from armscope.plans.storage import VersionedTable
from armscope.sources.readers import read_inputs
from armscope.streaming import jobs as streams
from armscope.streaming.sources import exposure_stream, milestone_stream, user_property_stream

from .compare import _canon


def split_table(source: str, folder: str, parts: int, prefix: str) -> list[str]:
    """Write ``source`` as ``parts`` files ``<prefix>-<i>.parquet`` (rows dealt round-robin)."""
    table = pq.read_table(source)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        path = f"{folder}/{prefix}-{i}.parquet"
        pq.write_table(table.take(list(range(i, table.num_rows, parts))), path)
        paths.append(path)
    return paths


def rows_of(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple(_canon(v) for v in row))


@pytest.fixture(scope="module")
def sample(data_root):
    return f"{data_root}/odd"


def test_state_merge_is_idempotent(spark, sample, scratch):
    inputs = read_inputs(spark, sample)
    state = streams.EntityState(spark, f"{scratch}/state")
    first = rows_of(state.merge(inputs.exposures, inputs.milestones, 0))
    again = rows_of(state.merge(inputs.exposures, inputs.milestones, 1))
    assert first == again


def test_ingest_is_exactly_once_across_restarts(spark, sample, scratch):
    src = f"{scratch}/incoming"
    parts = split_table(f"{sample}/exposures.parquet", src, 2, "exposures")
    os.rename(parts[1], parts[1] + ".later")
    target, checkpoint = f"{scratch}/exposures", f"{scratch}/checkpoint"
    streams.ingest_exposures(exposure_stream(spark, src, "*.parquet"), target, checkpoint)
    streams.ingest_exposures(exposure_stream(spark, src, "*.parquet"), target, checkpoint)  # nothing new
    os.rename(parts[1] + ".later", parts[1])
    streams.ingest_exposures(exposure_stream(spark, src, "*.parquet"), target, checkpoint)
    stored = spark.read.parquet(target)
    assert rows_of(stored) == rows_of(read_inputs(spark, sample).exposures)


def test_streaming_aggregates_equal_batch(spark, sample, scratch):
    src = f"{scratch}/incoming"
    split_table(f"{sample}/exposures.parquet", src, 3, "exposures")
    exposures = read_inputs(spark, sample).exposures
    streams.exposure_window_stream(
        exposure_stream(spark, src, "*.parquet", max_files_per_trigger=1), f"{scratch}/window", f"{scratch}/cp1"
    )
    streams.utm_reach_stream(
        exposure_stream(spark, src, "*.parquet", max_files_per_trigger=1), f"{scratch}/reach", f"{scratch}/cp2"
    )
    window = VersionedTable(spark, f"{scratch}/window")
    assert rows_of(window.read()) == rows_of(audit.exposure_window(exposures))
    reach = VersionedTable(spark, f"{scratch}/reach")
    assert rows_of(reach.read()) == rows_of(audit.utm_reach(exposures))


def test_scorecard_stream_equals_batch(spark, data_root, scratch):
    sample = f"{data_root}/sf0.001"
    src = f"{scratch}/incoming"
    split_table(f"{sample}/exposures.parquet", f"{src}/exposures", 2, "exposures")
    split_table(f"{sample}/milestones.parquet", f"{src}/milestones", 2, "milestones")
    split_table(f"{sample}/user_properties.parquet", f"{src}/props", 2, "user_properties")
    a = Analysis.from_folder(spark, sample)
    streams.scorecard_overall_stream(
        exposure_stream(spark, f"{src}/exposures", "*.parquet", max_files_per_trigger=1),
        milestone_stream(spark, f"{src}/milestones", "*.parquet", max_files_per_trigger=1),
        user_property_stream(spark, f"{src}/props", "*.parquet", max_files_per_trigger=1),
        a.specs,
        f"{scratch}/state",
        f"{scratch}/checkpoint",
    )
    got = VersionedTable(spark, f"{scratch}/state/scorecard").read()
    expected = scorecard_overall(a.entities, a.properties, a.specs)
    assert rows_of(got) == rows_of(expected)


def test_a_batch_keeps_one_row_per_browser(spark, scratch, monkeypatch):
    browser, user = F.concat(F.lit("b"), F.col("id") % 10), F.concat(F.lit("u"), F.col("id") % 10)
    at = F.timestamp_seconds(F.col("id")).cast("timestamp_ntz")
    raw = spark.range(0, 50_000, 1, 1)
    raw.select(browser.alias("anonymous_id"), F.lit("ca").alias("treatment"), F.lit("web").alias("client_platform"), at.alias("exposed_at"),
               F.lit(None).cast("string").alias("utm_source")).write.parquet(f"{scratch}/e")
    steps = ("user_verified_at", "free_trial_started_at", "subscription_started_at", "subscription_refunded_at")
    raw.select(browser.alias("anonymous_id"), user.alias("user_id"), *[at.alias(c) for c in steps]).write.parquet(f"{scratch}/m")
    kept, merged = [], streams.EntityState._merged

    def noting(*args):
        out = merged(*args)
        kept.append(sum(r.memSize() + r.diskSize() for r in spark.sparkContext._jsc.sc().getRDDStorageInfo()))
        return out

    monkeypatch.setattr(streams.EntityState, "_merged", staticmethod(noting))
    streams.entity_table_incremental(exposure_stream(spark, f"{scratch}/e"), milestone_stream(spark, f"{scratch}/m"), f"{scratch}/state", f"{scratch}/checkpoint")
    assert VersionedTable(spark, f"{scratch}/state/entities").read().count() == 10
    assert len(kept) >= 3 and max(kept) < 100_000  # the raw rows take several million bytes
