"""Where and how analysis tables are stored.

Tables are *versioned*, and the newest version counts. Version ``n`` lives in
``<path>/v=<n>`` and is committed once Spark's ``_SUCCESS`` marker exists,
so a reader never sees a half-written version and a replayed batch rewrites its
own version from the previous committed one. Listing uses the Hadoop file system
of the path, so the same code works on local disk, HDFS or object stores.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the newest version of the table at ``path`` and return the stored rows.

    Earlier versions stay where they are, so results returned before can still be read; clear
    them when nobody needs them. A failed job leaves the last version as the newest.
    Reading the stored copy back cuts the lineage: later steps restart from the
    files, not from the inputs, if an executor is lost.
    """
    table = VersionedTable(df.sparkSession, path)
    return table.write(df, (table.latest() or 0) + 1)


def newest(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a table that :func:`replace_table` has stored."""
    found = VersionedTable(spark, path).read()
    if found is None:
        raise FileNotFoundError(f"no table is stored at {path}")
    return found


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files below ``path``."""
    fs, hpath, _ = _fs(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


class VersionedTable:
    """A table stored as committed versions ``<path>/v=<n>``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        """Committed version numbers, ascending."""
        fs, hpath, jvm = _fs(self.spark, self.path)
        if not fs.exists(hpath):
            return []
        found = []
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v="):
                marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if fs.exists(marker):
                    found.append(int(name[2:]))
        return sorted(found)

    def latest(self, before: int | None = None) -> int | None:
        """Newest committed version, or newest below ``before``."""
        candidates = [v for v in self.versions() if before is None or v < before]
        return candidates[-1] if candidates else None

    def read(self, version: int | None = None) -> DataFrame | None:
        """The given or latest committed version; ``None`` if there is none."""
        version = self.latest() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.path}/v={version}")

    def write(self, df: DataFrame, version: int) -> DataFrame:
        """Store ``df`` as ``version`` (replacing an uncommitted or replayed attempt).

        Ids fill most of these tables, and Zstandard stores their random digits in about half the space of Snappy.
        """
        path = f"{self.path}/v={version}"
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)


def stage(df: DataFrame) -> DataFrame:
    """Write an intermediate result below the shared work folder and read it back, which cuts its lineage."""
    path = f"{work_root(df.sparkSession)}/armscope/_steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class KeyedTable:
    """A table kept current batch by batch, of which a batch stores only the keys it changes.

    ``<path>/changes/v=<n>`` holds all rows, as of batch ``n``, of every key that batch touched; a key's
    newest rows count, and a key never loses all of its rows. What a batch writes thus depends on the batch
    and not on the table. Once the changes outweigh the table, or there are more than ``most`` of them, all
    rows are stored anew in ``<path>/whole/v=<n>``, so each row is rewritten seldom and reads stay short.
    Superseded rows stay for running readers.

    Given ``combine``, which makes one state of the rows of several batches (a union without repeats, a minimum),
    all stored rows of a key count. A batch then stores its own rows only, and no stored row is read to add them.
    """

    _STORED_IN = "stored_in_version"

    def __init__(
        self, spark: SparkSession, path: str, key: str | Sequence[str], most: int = 100,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.key = [key] if isinstance(key, str) else list(key)
        self.most = most
        self.combine = combine
        self.changes = VersionedTable(spark, f"{path.rstrip('/')}/changes")
        self.whole = VersionedTable(spark, f"{path.rstrip('/')}/whole")

    def _parts(self, before: int | None) -> tuple[int | None, list[int]]:
        """The newest whole table and the changes since then."""
        whole = self.whole.latest(before)
        return whole, [v for v in self.changes.versions() if (whole is None or v > whole) and (before is None or v < before)]

    def has_rows(self, before: int) -> bool:
        """Whether any version below ``before`` is stored."""
        return self._parts(before) != (None, [])

    def _same_key(self, prefix: str) -> Column:
        return reduce(and_, [F.col(k).eqNullSafe(F.col(f"{prefix}_{k}")) for k in self.key])

    def read(self, schema: StructType, before: int | None = None) -> DataFrame:
        """All rows as of the newest version, or the last one ``before``."""
        return self._current(schema, before)

    def _current(self, schema: StructType, before: int | None, among: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
        """The rows that count, of those that ``among`` keeps; it keeps or drops all rows of a key."""
        whole, since = self._parts(before)
        changed = [f"{self.changes.path}/v={v}" for v in since]
        paths = changed if whole is None else [f"{self.whole.path}/v={whole}", *changed]
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(StructType([*schema.fields, StructField(self._STORED_IN, LongType())]))
        rows = reader.parquet(*paths)
        if self.combine:
            rows = among(rows.select(schema.names))
            return self.combine(rows).select(schema.names) if len(paths) > 1 else rows
        if len(paths) > 1:
            keys = [F.col(k).alias(f"changed_{k}") for k in self.key]
            newest = reader.parquet(*changed).groupBy(*keys).agg(F.max(self._STORED_IN).alias("newest_version"))
            rows = rows.join(newest, self._same_key("changed"), "left").where(F.coalesce("newest_version", self._STORED_IN) == F.col(self._STORED_IN))
        return among(rows.select(schema.names))

    def of(self, batch: DataFrame, schema: StructType, before: int | None = None) -> DataFrame:
        """The stored rows of the keys in ``batch``."""
        touched = batch.select(*[F.col(k).alias(f"touched_{k}") for k in self.key]).distinct()
        return self._current(schema, before, lambda rows: rows.join(touched, self._same_key("touched"), "left_semi"))

    def merge(self, batch: DataFrame, combine: Callable[[DataFrame], DataFrame], version: int) -> DataFrame:
        """Store ``combine(old rows + batch)`` for the keys of ``batch`` as ``version`` and return those rows.

        Old rows come from versions below ``version``, so a replayed batch gives the same result.
        """
        return self.write(combine(self.of(batch, batch.schema, version).unionByName(batch)), version)

    def write(self, rows: DataFrame, version: int) -> DataFrame:
        """Store ``rows``, all rows of their keys, as ``version`` and return the stored rows."""
        stamp = F.lit(version).cast("long")
        stored = self.changes.write(rows.withColumn(self._STORED_IN, stamp), version).select(rows.columns)
        if self.whole.latest(version + 1) == version:
            return stored  # A replay; the whole table of the first attempt has the same rows.
        whole, since = self._parts(version)
        sizes = [stored_bytes(self.spark, f"{self.changes.path}/v={v}") for v in (*since, version)]
        ground = sizes.pop(0) if whole is None else stored_bytes(self.spark, f"{self.whole.path}/v={whole}")
        if len(sizes) > self.most or sum(sizes) > ground:
            self.whole.write(self.read(rows.schema, version + 1).withColumn(self._STORED_IN, stamp), version)
        return stored
