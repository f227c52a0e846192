"""Reading input tables and storing intermediate ones in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armscope.plans.storage import work_root


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The table stored as ``<folder>/<table>.parquet`` (one file or a folder of part files)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and return the stored copy.

    Later steps restart from these files if an executor is lost, and costly rows are made
    once although several steps read them. The table stays until the folder is cleared,
    because lazy results still read it.
    """
    path = f"{work_root(df.sparkSession)}/armscope-llm/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name (case ignored)."""
    taken = {name.lower() for name in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def fold(doc_id: str | Column, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``; NULL ids are in fold 0."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % folds, F.lit(0))


def sampled(df: DataFrame, key: Column, groups: Column | None, limit: int) -> DataFrame:
    """About ``limit`` rows of each group (of all rows if ``groups`` is ``None``), chosen by a hash of ``key``.

    Groups with fewer rows are returned whole. Only counts per group are gathered, so no
    group is sorted or moved; the choice depends on the rows alone and repeats on a rerun.
    """
    point = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    if groups is None:
        return df.where(point < limit / max(df.count(), 1))
    name, share = fresh_name(df, "sample_group"), fresh_name(df, "sample_share")
    grouped = df.withColumn(name, groups)
    shares = grouped.groupBy(name).agg((F.lit(float(limit)) / F.count("*")).alias(share)).withColumnRenamed(name, f"{name}_of")
    # One row a group; dealing all rows by group would send a common one to a single task.
    return grouped.join(F.broadcast(shares), grouped[name].eqNullSafe(shares[f"{name}_of"])).where(point < F.col(share)).select(df.columns)


_held: dict[str, object] = {}


def held(name: str, make):
    """What ``make()`` gives, kept in this Python worker until another name is asked for.

    Workers outlive tasks, so what one task has learned of frequent words helps the next;
    with one place for all operators, memory doesn't add up over the stages of a job.
    """
    if name not in _held:
        _held.clear()
        _held[name] = make()
    return _held[name]
