"""Stored jobs read part files, replace their tables on a rerun, and resume streams."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from armscope import jobs
from armscope.functions.distributions import student_t_quantile
from armscope.sources.readers import SchemaMismatch
from pyspark.sql import functions as F


def as_parts(sample: str, folder: str, parts: int = 2, tables=("exposures", "milestones", "user_properties", "metric_specs")) -> str:
    """The sample's tables as folders of part files."""
    for name in tables:
        table = pq.read_table(f"{sample}/{name}.parquet")
        os.makedirs(f"{folder}/{name}.parquet")
        for i in range(parts):
            pq.write_table(table.take(list(range(i, table.num_rows, parts))), f"{folder}/{name}.parquet/part-{i}.parquet")
    return folder


STREAMED = ("stream_ingest_exposures", "exposure_window_stream", "utm_reach_stream", "upsert_user_properties")


@pytest.mark.parametrize("name", STREAMED)
def test_part_files_give_the_same_result(spark, data_root, scratch, name):
    sample = f"{data_root}/odd"
    parts = as_parts(sample, f"{scratch}/parts")
    whole = getattr(jobs, name)(spark, sample, f"{scratch}/a")
    split = getattr(jobs, name)(spark, parts, f"{scratch}/b")
    assert whole.count() > 0
    assert whole.exceptAll(split).count() == split.exceptAll(whole).count() == 0


def test_stream_resumes_with_new_files_only(spark, data_root, scratch):
    parts = as_parts(f"{data_root}/odd", f"{scratch}/parts", tables=("exposures",))
    late = f"{parts}/exposures.parquet/part-1.parquet"
    os.rename(late, f"{scratch}/late.parquet")
    first = jobs.stream_ingest_exposures(spark, parts, f"{scratch}/out").count()
    assert jobs.stream_ingest_exposures(spark, parts, f"{scratch}/out").count() == first
    os.rename(f"{scratch}/late.parquet", late)
    assert jobs.stream_ingest_exposures(spark, parts, f"{scratch}/out").count() == pq.read_table(f"{data_root}/odd/exposures.parquet").num_rows


def test_loader_run_twice_leaves_one_table(spark, data_root):
    rows = [jobs.load_exposures(spark, f"{data_root}/odd").count() for _ in range(2)]
    assert rows[0] == rows[1] == pq.read_table(f"{data_root}/odd/exposures.parquet").num_rows


def test_a_result_can_be_read_after_a_rerun(spark, data_root, scratch):
    first = jobs.load_user_properties(spark, f"{data_root}/odd", f"{scratch}/out")
    second = jobs.load_user_properties(spark, f"{data_root}/sf0.001", f"{scratch}/out")
    assert first.count() == pq.read_table(f"{data_root}/odd/user_properties.parquet").num_rows
    assert second.count() == pq.read_table(f"{data_root}/sf0.001/user_properties.parquet").num_rows


@pytest.mark.parametrize("part", [0, 1])
@pytest.mark.parametrize("name", ["id_volume", "stream_ingest_exposures"])
def test_a_part_without_a_column_stops_queries_and_streams(spark, data_root, scratch, name, part):
    parts = as_parts(f"{data_root}/odd", f"{scratch}/parts")
    path = f"{parts}/exposures.parquet/part-{part}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(["treatment"]), path)
    with pytest.raises(SchemaMismatch):
        getattr(jobs, name)(spark, parts)


@pytest.mark.parametrize("part", [0, 1])
def test_loader_rejects_a_part_without_a_column(spark, data_root, scratch, part):
    parts = as_parts(f"{data_root}/odd", f"{scratch}/parts", tables=("exposures",))
    path = f"{parts}/exposures.parquet/part-{part}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(["treatment"]), path)
    with pytest.raises(SchemaMismatch):
        jobs.load_exposures(spark, parts, f"{scratch}/out")


def test_analysis_rejects_a_renamed_column(spark, data_root, scratch):
    parts = as_parts(f"{data_root}/odd", f"{scratch}/parts", parts=1)
    path = f"{parts}/milestones.parquet/part-0.parquet"
    table = pq.read_table(path)
    pq.write_table(table.rename_columns([c.replace("free_trial_started_at", "trial_at") for c in table.column_names]), path)
    with pytest.raises(SchemaMismatch):
        jobs.funnel_by_arm(spark, parts)


def test_far_student_t_quantile(spark):
    row = spark.range(1).select(student_t_quantile(0.9999, F.lit(1.0)).alias("t")).first()
    assert abs(row.t - 3183.0988) < 1e-3
