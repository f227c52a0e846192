"""Streaming readers of arriving raw files, bound to the fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from armscope.sources import schemas
from armscope.sources.readers import check_parts


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``folder`` (optionally only names matching ``file_glob``).

    Files that are there at the start must have all columns; those that arrive later are read as they are.
    """
    check_parts(spark, folder, schema, folder)
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_path(folder: str, table: str) -> str:
    """A path that streams ``<folder>/<table>.parquet``, be it one file or a folder of part files.

    Written as a pattern, because only patterns may name a single file.
    """
    return f"{folder.rstrip('/')}/[{table[0]}]{table[1:]}.parquet"


def exposure_stream(spark: SparkSession, folder: str, file_glob: str | None = None, **kw) -> DataFrame:
    return file_stream(spark, folder, schemas.EXPOSURES, file_glob, **kw)


def milestone_stream(spark: SparkSession, folder: str, file_glob: str | None = None, **kw) -> DataFrame:
    return file_stream(spark, folder, schemas.MILESTONES, file_glob, **kw)


def user_property_stream(spark: SparkSession, folder: str, file_glob: str | None = None, **kw) -> DataFrame:
    return file_stream(spark, folder, schemas.USER_PROPERTIES_RAW, file_glob, **kw)


def property_snapshot_stream(spark: SparkSession, folder: str, file_glob: str | None = None, **kw) -> DataFrame:
    return file_stream(spark, folder, schemas.PROPERTY_SNAPSHOTS, file_glob, **kw)
