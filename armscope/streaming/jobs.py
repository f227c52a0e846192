"""Structured Streaming jobs that keep stored tables current as raw files arrive.

Progress lives in each job's checkpoint folder, so a restart resumes where the
last committed micro-batch ended. Sinks are exactly-once: the Parquet file sink
commits through its metadata log, and ``foreachBatch`` sinks write the batch's
result as version ``epoch`` of a :class:`~armscope.plans.storage.VersionedTable`,
derived from the newest version before it, so a replayed epoch rewrites the
same version instead of adding rows twice. The state merges (``min``/``max`` and
distinct unions) are idempotent, so even a batch merged twice changes nothing.

Every job runs with ``availableNow`` by default (process what has arrived, then
stop); pass ``trigger={"processingTime": "1 minute"}`` to run continuously.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from armscope.experiment import DEFAULT, Experiment
from armscope.operators import audit, history, identity, visits
from armscope.operators.scorecard import scorecard_overall
from armscope.plans.storage import KeyedTable, VersionedTable
from armscope.sources import schemas
from armscope.sources.readers import parse_user_properties
from armscope.sources.schemas import PERIODS


def _run(writer, trigger: dict[str, Any] | None, wait: bool) -> StreamingQuery:
    trigger = trigger or {"availableNow": True}
    query = writer.trigger(**trigger).start()
    if wait:
        query.awaitTermination()
    return query


def ingest_exposures(
    stream: DataFrame, target: str, checkpoint: str, trigger: dict[str, Any] | None = None, wait: bool = True
) -> StreamingQuery:
    """Append arriving exposure rows to the Parquet table at ``target``, each exactly once.

    Rows are not filtered or deduplicated: repeats, late rows and NULL or broken
    times are kept.
    """
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", target)
    return _run(writer, trigger, wait)


def _complete_to_versions(
    result: DataFrame, target: str, checkpoint: str, trigger: dict[str, Any] | None, wait: bool
) -> StreamingQuery:
    spark = result.sparkSession
    table = VersionedTable(spark, target)

    def store(batch: DataFrame, epoch: int) -> None:
        table.write(batch, epoch)

    writer = result.writeStream.outputMode("complete").foreachBatch(store).option("checkpointLocation", checkpoint)
    return _run(writer, trigger, wait)


def exposure_window_stream(
    stream: DataFrame, target: str, checkpoint: str, trigger: dict[str, Any] | None = None, wait: bool = True
) -> StreamingQuery:
    """Maintain first and last exposure time per arm and platform; late rows still count.

    The streaming aggregate keeps one ``min``/``max`` pair per group as state.
    """
    return _complete_to_versions(audit.exposure_window(stream), target, checkpoint, trigger, wait)


def utm_reach_stream(
    stream: DataFrame, target: str, checkpoint: str, trigger: dict[str, Any] | None = None, wait: bool = True
) -> StreamingQuery:
    """Maintain distinct browsers per campaign source.

    Exact distinct counting needs every (source, browser) pair ever seen as
    state; ``dropDuplicates`` keeps it in the state store (use the RocksDB
    provider at scale) and the count per source is updated from new pairs only.
    """
    pairs = stream.select("utm_source", "anonymous_id").dropDuplicates(["utm_source", "anonymous_id"])
    counts = pairs.groupBy("utm_source").agg(F.count("*").alias("anon_ct"))
    return _complete_to_versions(counts, target, checkpoint, trigger, wait)


# --- incremental identity resolution -----------------------------------------------

_EXPOSURE = "e"
_MILESTONE = "m"
_PROPERTY = "p"


def _tagged(stream: DataFrame, tag: str, payloads: dict[str, Any]) -> DataFrame:
    """Project one raw stream onto a common (source, e, m, p) layout so streams can be unioned."""
    cols = [F.lit(tag).alias("source")]
    for name, schema in payloads.items():
        if name == tag:
            cols.append(F.struct(*[F.col(f.name) for f in schema.fields]).alias(name))
        else:
            cols.append(F.lit(None).cast(schema).alias(name))
    return stream.select(*cols)


_PAYLOADS = {
    _EXPOSURE: schemas.EXPOSURES,
    _MILESTONE: schemas.MILESTONES,
    _PROPERTY: schemas.USER_PROPERTIES_RAW,
}


class EntityState:
    """Compact, mergeable state from which the entity table is derived.

    * ``summary``: one row per browser, its earliest exposure and arms seen;
    * ``links``: distinct signed-in (browser, user) pairs;
    * ``flags``: funnel flags per milestone entity.

    A batch stores only its own rows. Each merges by ``min``/``max``/distinct union, so the state after any split
    of the inputs into batches equals the state of all rows at once, and the
    entity table is recomputed from state alone, never from raw history.
    """

    def __init__(self, spark: SparkSession, root: str, experiment: Experiment = DEFAULT) -> None:
        self.spark = spark
        self.experiment = experiment
        root = root.rstrip("/")
        self.summary = KeyedTable(spark, f"{root}/summary", "anonymous_id", combine=identity.merge_exposure_summaries)
        self.links = KeyedTable(spark, f"{root}/links", "anonymous_id", combine=DataFrame.distinct)
        self.flags = KeyedTable(spark, f"{root}/flags", "entity_id", combine=identity.merge_entity_flags)
        self.entities = VersionedTable(spark, f"{root}/entities")
        self.pairs = VersionedTable(spark, f"{root}/batches/links")

    @staticmethod
    def _merged(table: KeyedTable, batch: DataFrame, epoch: int) -> DataFrame:
        """All rows of ``table`` after adding ``batch``, whose own rows are combined already."""
        table.write(batch, epoch)
        return table.read(batch.schema, before=epoch + 1)

    def merge(self, exposures: DataFrame, milestones: DataFrame, epoch: int) -> DataFrame:
        """Merge one batch of raw rows and store state and entity table as version ``epoch``.

        The raw rows are read once each. Browsers go straight to the state; links, which have two uses, are
        stored first, so no task holds the unpacked rows of a whole input file.
        """
        summary = self._merged(self.summary, identity.exposure_summary(exposures, self.experiment.clean_arms), epoch)
        pairs = self.pairs.write(identity.link_flags(milestones), epoch)
        links = self._merged(self.links, identity.user_links(pairs), epoch)
        flags = self._merged(self.flags, identity.entity_flags_of(pairs), epoch)
        clean = identity.clean_users_from(summary, links)
        resolved = identity.resolve_from(summary, links, clean)
        return self.entities.write(identity.entity_table_from(resolved, flags), epoch)


def _split(batch: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    exposures = batch.where(F.col("source") == _EXPOSURE).select(f"{_EXPOSURE}.*")
    milestones = batch.where(F.col("source") == _MILESTONE).select(f"{_MILESTONE}.*")
    properties = batch.where(F.col("source") == _PROPERTY).select(f"{_PROPERTY}.*")
    return exposures, milestones, properties


def entity_table_incremental(
    exposures: DataFrame,
    milestones: DataFrame,
    root: str,
    checkpoint: str,
    experiment: Experiment = DEFAULT,
    trigger: dict[str, Any] | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Keep the entity table at ``<root>/entities`` current as exposure and milestone files arrive.

    Later batches may bring earlier exposures, new links or users newly seen in
    both arms; the entity table of every version equals the batch entity table
    over all rows received so far.
    """
    spark = exposures.sparkSession
    state = EntityState(spark, root, experiment)
    unified = _tagged(exposures, _EXPOSURE, _PAYLOADS).unionByName(_tagged(milestones, _MILESTONE, _PAYLOADS))

    def process(batch: DataFrame, epoch: int) -> None:
        exp, ms, _ = _split(batch)
        state.merge(exp, ms, epoch)

    writer = unified.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _run(writer, trigger, wait)


def scorecard_overall_stream(
    exposures: DataFrame,
    milestones: DataFrame,
    properties: DataFrame,
    specs: DataFrame,
    root: str,
    checkpoint: str,
    experiment: Experiment = DEFAULT,
    trigger: dict[str, Any] | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Refresh the flagship scorecard at ``<root>/scorecard`` after every micro-batch.

    Exposures and milestones update the entity state; properties rows (repeats
    are meaningful, so they are kept, not deduplicated) are stored per epoch in
    ``<root>/properties/epoch=<n>``, which a replayed epoch overwrites.
    """
    spark = exposures.sparkSession
    root = root.rstrip("/")
    state = EntityState(spark, root, experiment)
    scorecards = VersionedTable(spark, f"{root}/scorecard")
    props_path = f"{root}/properties"
    unified = (
        _tagged(exposures, _EXPOSURE, _PAYLOADS)
        .unionByName(_tagged(milestones, _MILESTONE, _PAYLOADS))
        .unionByName(_tagged(properties, _PROPERTY, _PAYLOADS))
    )

    def process(batch: DataFrame, epoch: int) -> None:
        exp, ms, props = _split(batch)
        props.write.mode("overwrite").parquet(f"{props_path}/epoch={epoch}")
        entities = state.merge(exp, ms, epoch)
        stored = spark.read.schema(schemas.USER_PROPERTIES_RAW).parquet(f"{props_path}/epoch=*")
        all_props = parse_user_properties(stored.select(*schemas.USER_PROPERTIES_RAW.fieldNames()))
        scorecards.write(scorecard_overall(entities, all_props, specs, experiment), epoch)

    writer = unified.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _run(writer, trigger, wait)


def upsert_user_properties_stream(
    properties: DataFrame, target: str, checkpoint: str, trigger: dict[str, Any] | None = None, wait: bool = True
) -> StreamingQuery:
    """Merge each arriving batch of property snapshots into ``target`` (one row per user)."""
    from armscope.plans.upsert import merge_user_properties

    spark = properties.sparkSession

    def process(batch: DataFrame, epoch: int) -> None:
        merge_user_properties(spark, parse_user_properties(batch), target, epoch)

    writer = properties.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _run(writer, trigger, wait)


class PropertyHistory:
    """Stored snapshots, periods and current rows per user, and a quarantine of snapshots without a time.

    All four are kept by user, so a batch stores only the rows of its users.
    A user has one snapshot per time at most, however often it arrives.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        root = root.rstrip("/")
        self.snapshots, self.periods, self.current, self.undated = (
            KeyedTable(spark, f"{root}/{name}", "user_id") for name in ("snapshots", "periods", "current", "undated")
        )

    def merge(self, batch: DataFrame, version: int) -> None:
        """Merge parsed snapshots, in any order and however often, as ``version``."""
        dated = F.col("snapshot_at").isNotNull()
        self.undated.merge(batch.where(~dated), DataFrame.distinct, version)
        settled = self.snapshots.merge(batch.where(dated), history.settle_snapshots, version)
        found = self.periods.write(history.periods(settled), version)
        self.current.write(found.where(F.col("valid_to").isNull()), version)

    def read_periods(self) -> DataFrame:
        """The whole history, one row per user and period."""
        return self.periods.read(PERIODS)


def property_history_stream(
    snapshots: DataFrame, target: str, checkpoint: str, trigger: dict[str, Any] | None = None, wait: bool = True
) -> StreamingQuery:
    """Merge arriving property snapshots into the :class:`PropertyHistory` at ``target``."""
    state = PropertyHistory(snapshots.sparkSession, target)

    def process(batch: DataFrame, epoch: int) -> None:
        batch = parse_user_properties(batch).persist()
        state.merge(batch, epoch)
        batch.unpersist()

    writer = snapshots.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _run(writer, trigger, wait)


class ExposureVisits:
    """Stored visits of every browser, and a quarantine of exposures without a time.

    Distinct exposures and the parts of visits within a day are kept by browser and day, so a batch
    finds only the days it touches anew, however long a browser's history is. Visits are kept by browser.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        root = root.rstrip("/")
        day = ["anonymous_id", "day"]
        self.exposures = KeyedTable(spark, f"{root}/exposures", day, combine=DataFrame.distinct)
        self.undated = KeyedTable(spark, f"{root}/undated", "anonymous_id", combine=DataFrame.distinct)
        self.parts = KeyedTable(spark, f"{root}/parts", day)
        self.visits = KeyedTable(spark, f"{root}/visits", "anonymous_id")

    def merge(self, batch: DataFrame, version: int) -> None:
        """Merge exposures, in any order and however often, as ``version``."""
        dated = F.col("exposed_at").isNotNull()
        self.undated.write(batch.where(~dated).distinct(), version)
        settled = self.exposures.write(batch.where(dated).withColumn("day", F.to_date("exposed_at")).distinct(), version)
        if self.exposures.has_rows(before=version):
            settled = self.exposures.of(settled, settled.schema, version + 1)
        parts = self.parts.write(visits.day_parts(settled), version)
        whole = parts.where(F.col("anonymous_id").isNotNull())
        if self.parts.has_rows(before=version):
            browsers = whole.select(F.col("anonymous_id").alias("browser")).distinct()
            whole = self.parts.read(parts.schema, version + 1).join(browsers, F.col("anonymous_id") == F.col("browser"), "left_semi")
        self.visits.write(visits.joined_parts(whole), version)

    def read(self) -> DataFrame:
        """One row per visit."""
        return self.visits.read(schemas.VISITS)


def exposure_visits_stream(
    exposures: DataFrame, target: str, checkpoint: str, trigger: dict[str, Any] | None = None, wait: bool = True
) -> StreamingQuery:
    """Merge arriving exposures into the :class:`ExposureVisits` at ``target``."""
    state = ExposureVisits(exposures.sparkSession, target)

    def process(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        state.merge(batch, epoch)
        batch.unpersist()

    writer = exposures.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _run(writer, trigger, wait)
