"""Readers that bind raw Parquet inputs to the fixed schemas.

File columns are matched to schema columns without regard to case and returned in
lower case and schema order; extra columns are dropped so scans read only what
the analysis uses. Integer columns may widen to ``bigint`` and zoned timestamps
are converted to ``timestamp_ntz``; any other type difference is an error.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from armscope.functions.parsing import parse_decimal_text
from armscope.sources import schemas


#: File footers that are read at once.
FOOTERS = 32


class SchemaMismatch(ValueError):
    """A raw input lacks a required column or carries it with the wrong type."""


_WIDENS_TO: dict[type[DataType], tuple[type[DataType], ...]] = {
    LongType: (ByteType, ShortType, IntegerType),
    TimestampNTZType: (TimestampType,),
}


def conform(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Select the schema's columns from ``df`` by case-insensitive name, typed."""
    by_name: dict[str, list[str]] = {}
    types = {f.name: f.dataType for f in df.schema.fields}
    for name in df.columns:
        by_name.setdefault(name.lower(), []).append(name)
    columns: list[Column] = []
    for field in schema.fields:
        found = by_name.get(field.name.lower(), [])
        if not found:
            raise SchemaMismatch(f"{table}: missing column {field.name}")
        if len(found) > 1:
            raise SchemaMismatch(f"{table}: column {field.name} appears as {found}")
        source, actual = found[0], types[found[0]]
        expected = field.dataType
        if actual == expected:
            columns.append(F.col(f"`{source}`").alias(field.name))
        elif isinstance(actual, _WIDENS_TO.get(type(expected), ())):
            columns.append(F.col(f"`{source}`").cast(expected).alias(field.name))
        else:
            raise SchemaMismatch(
                f"{table}: column {field.name} is {actual.simpleString()}, "
                f"expected {expected.simpleString()}"
            )
    return df.select(columns)


def check_parts(spark: SparkSession, path: str, schema: StructType, table: str) -> None:
    """Raise :class:`SchemaMismatch` if any part file of ``path`` (or of what the pattern matches) lacks a column.

    Spark takes the schema from one part and reads a column that another part lacks as NULL.
    Only file footers are read, :data:`FOOTERS` at a time.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    parts = []
    for found in fs.globStatus(root) or []:
        files = fs.listFiles(found.getPath(), True)
        while files.hasNext():
            part = files.next().getPath()
            if part.getName()[0] not in "._":
                parts.append(part)
    needed = [f.name for f in schema.fields]

    def missing(part) -> list[str]:
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(part, conf))
        try:
            columns = {f.getName().lower() for f in reader.getFooter().getFileMetaData().getSchema().getFields()}
        finally:
            reader.close()
        return [name for name in needed if name.lower() not in columns]

    with ThreadPoolExecutor(FOOTERS) as pool:
        for part, lacking in zip(parts, pool.map(missing, parts)):
            if lacking:
                raise SchemaMismatch(f"{table}: missing column {', '.join(lacking)} in {part}")


def require_filled(df: DataFrame, column: str, table: str) -> DataFrame:
    """Fail the job that evaluates ``df`` if ``column`` holds a NULL.

    The check is a lazy expression evaluated in the same pass that writes or
    aggregates the rows, so validation costs no extra scan.
    """
    message = F.lit(f"{table}: NULL {column}")
    return df.withColumn(column, F.coalesce(F.col(column), F.raise_error(message)))


def read_table(spark: SparkSession, path: str, schema: StructType, table: str, validate: bool = True) -> DataFrame:
    """Read a Parquet table bound to ``schema``.

    With ``validate`` the file schema is inferred (one small footer-reading job)
    and checked by :func:`conform`, and every part file must have all columns, so a
    renamed column is an error in whichever file it is. Without it the
    fixed schema is handed to the reader, which plans no job but reads a missing column
    as NULL; use it only for tables that a loader has stored.
    """
    if validate:
        check_parts(spark, path, schema, table)
        return conform(spark.read.parquet(path), schema, table)
    return spark.read.schema(schema).parquet(path)


def read_exposures(spark: SparkSession, path: str, validate: bool = True) -> DataFrame:
    return read_table(spark, path, schemas.EXPOSURES, "exposures", validate)


def read_milestones(spark: SparkSession, path: str, validate: bool = True) -> DataFrame:
    return read_table(spark, path, schemas.MILESTONES, "milestones", validate)


def read_user_properties_raw(spark: SparkSession, path: str, validate: bool = True) -> DataFrame:
    """User properties with ``ltv`` still as exported text."""
    return read_table(spark, path, schemas.USER_PROPERTIES_RAW, "user_properties", validate)


def parse_user_properties(raw: DataFrame) -> DataFrame:
    """Replace the exported ``ltv`` text by its parsed value (NULL when unparseable)."""
    return raw.withColumn("ltv", parse_decimal_text("ltv"))


def read_user_properties(spark: SparkSession, path: str, validate: bool = True) -> DataFrame:
    """User properties with ``ltv`` parsed to a double."""
    return parse_user_properties(read_user_properties_raw(spark, path, validate))


def read_property_snapshots(spark: SparkSession, path: str, validate: bool = True) -> DataFrame:
    """Dated property snapshots with ``ltv`` parsed to a double."""
    return parse_user_properties(read_table(spark, path, schemas.PROPERTY_SNAPSHOTS, "property_snapshots", validate))


def read_metric_specs(spark: SparkSession, path: str, validate: bool = True) -> DataFrame:
    return read_table(spark, path, schemas.METRIC_SPECS, "metric_specs", validate)


@dataclass(frozen=True)
class ExperimentInputs:
    """The experiment's input tables as lazy DataFrames."""

    exposures: DataFrame
    milestones: DataFrame
    user_properties: DataFrame
    metric_specs: DataFrame | None = None


def read_inputs(spark: SparkSession, folder: str, with_specs: bool = True, validate: bool = True) -> ExperimentInputs:
    """Read ``exposures``, ``milestones``, ``user_properties`` (and ``metric_specs``)
    stored as ``<name>.parquet`` under ``folder``. ``ltv`` is parsed here, once.
    ``validate`` checks each file schema first (see :func:`read_table`)."""
    folder = folder.rstrip("/")
    return ExperimentInputs(
        exposures=read_exposures(spark, f"{folder}/exposures.parquet", validate),
        milestones=read_milestones(spark, f"{folder}/milestones.parquet", validate),
        user_properties=read_user_properties(spark, f"{folder}/user_properties.parquet", validate),
        metric_specs=read_metric_specs(spark, f"{folder}/metric_specs.parquet", validate) if with_specs else None,
    )
