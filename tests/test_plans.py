"""Stored-table jobs: validation, rerunnable writes, quarantine and merges."""

from __future__ import annotations

import datetime as dt
import pathlib
import random
import uuid

import pytest
from pyspark.sql import functions as F
from armscope.plans.upsert import conflicting_users, current_user_properties, merge_user_properties
from armscope.plans.storage import replace_table, stored_bytes
from armscope.sources.readers import parse_user_properties

from .compare import _canon


def rows_of(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple(_canon(v) for v in row))


def test_stored_ids_take_little_more_than_their_random_digits(spark, scratch):
    ids = [(str(uuid.UUID(int=rng.getrandbits(128))),) for rng in [random.Random(5)] for _ in range(50_000)]
    replace_table(spark.createDataFrame(ids, "anonymous_id string").coalesce(1), scratch)
    assert stored_bytes(spark, scratch) < 25 * len(ids)  # 36 characters, of which 16 bytes are random


def test_upsert_keeps_one_current_row_per_user(spark, data_root, scratch):
    raw = spark.read.parquet(f"{data_root}/odd/user_properties.parquet")
    parsed = parse_user_properties(raw)
    halves = raw.randomSplit([0.5, 0.5], seed=7)
    merge_user_properties(spark, parse_user_properties(halves[0]), scratch, 0)
    merge_user_properties(spark, parse_user_properties(halves[1]), scratch, 1)
    current = current_user_properties(spark, scratch)
    assert current.count() == raw.select("user_id").distinct().count()
    assert current.subtract(parsed).count() == 0  # every current row is one of the input rows
    # Applying a batch again changes nothing.
    merge_user_properties(spark, parse_user_properties(halves[1]), scratch, 2)
    assert rows_of(current_user_properties(spark, scratch)) == rows_of(current)
    differing = parsed.groupBy("user_id").agg(F.count_distinct(F.struct(*parsed.columns[1:])).alias("n")).where("n > 1")
    assert {r.user_id for r in conflicting_users(spark, scratch).collect()} == {r.user_id for r in differing.collect()}
