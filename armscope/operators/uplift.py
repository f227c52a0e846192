"""Segments of platform and campaign in which the test arm helps or harms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armscope.experiment import DEFAULT, Experiment
from armscope.functions.distributions import normal_quantile
from armscope.plans.storage import stage

#: Columns that may split a segment; of equally good splits the earlier column counts.
TRAITS = ("client_platform", "utm_source")
#: Of the units whose id hashes to an even number segments are chosen, by the others they are measured.
HALVES = ("choosing", "measuring")
_SUMS = [f"{what}_{half}_{arm}" for half in HALVES for arm in ("ctrl", "test") for what in ("n", "reached")]
TREE = "segment string, trait string, value string, depth int"


def unit_counts(units: DataFrame, outcome: str = "sub_converted", experiment: Experiment = DEFAULT) -> DataFrame:
    """Units and outcomes by platform, campaign, half and arm: all that the search needs, one row per combination."""
    half = F.crc32(F.col("entity_id").cast("binary")) % 2
    sums = []
    for h, name in enumerate(HALVES):
        for arm, side in zip(experiment.arms, ("ctrl", "test")):
            own = (half == h) & (F.col("treatment") == arm)
            sums += [F.count_if(own).alias(f"n_{name}_{side}"), F.sum(F.when(own, F.col(outcome)).otherwise(0)).alias(f"reached_{name}_{side}")]
    return units.where(F.col("treatment").isin(*experiment.arms)).groupBy(*TRAITS).agg(*sums)


def _effect(half: str, of=F.col) -> tuple[Column, Column]:
    """Difference of the arms' means and its variance; NULL if an arm is empty."""
    means, spreads = [], []
    for side in ("ctrl", "test"):
        n = of(f"n_{half}_{side}")
        mean = of(f"reached_{half}_{side}") / F.when(n > 0, n)
        means.append(mean)
        spreads.append(mean * (1 - mean) / F.when(n > 0, n))
    return means[1] - means[0], spreads[0] + spreads[1]


def best_splits(counts: DataFrame, least_gain: float, least_units: int) -> DataFrame:
    """The best split of every ``segment`` that has one: ``segment, trait, value``.

    A split sets the units with one value of a trait apart from the rest. Its gain is the squared
    difference of the two effects over its variance, among the choosing half.
    """
    options = F.array(*[F.struct(F.lit(k).alias("trait"), F.col(trait).alias("value")) for k, trait in enumerate(TRAITS)])
    inside = counts.select("segment", F.inline(options), *_SUMS).groupBy("segment", "trait", "value").agg(*[F.sum(c).alias(c) for c in _SUMS])
    whole = counts.groupBy("segment").agg(*[F.sum(c).alias(f"all_{c}") for c in _SUMS])
    both = inside.join(whole, "segment")
    rest = lambda name: F.col(f"all_{name}") - F.col(name)
    (e1, v1), (e2, v2) = _effect("choosing"), _effect("choosing", rest)
    large = [side(c) >= least_units for c in _SUMS if c.startswith("n_") for side in (F.col, rest)]
    eligible = both.where(F.least(*[x.cast("int") for x in large]) == 1).where((v1 > 0) & (v2 > 0))
    gains = eligible.select("segment", "trait", "value", ((e1 - e2) ** 2 / (v1 + v2)).alias("gain")).where(F.col("gain") >= least_gain)
    best = gains.groupBy("segment").agg(F.min(F.struct((-F.col("gain")).alias("loss"), "trait", "value")).alias("best"))
    return best.select("segment", F.element_at(F.array(*map(F.lit, TRAITS)), F.col("best.trait") + 1).alias("trait"), "best.value")


def _descend(rows: DataFrame, splits: DataFrame) -> DataFrame:
    """Move ``rows`` one step down: ``segment`` gains a 1 where the value is that of the split, else a 0."""
    found = rows.join(splits.select(F.col("segment").alias("split"), "trait", "value"), F.col("segment") == F.col("split"), "left")
    own = F.coalesce(*[F.when(F.col("trait") == t, F.col(t).eqNullSafe(F.col("value"))) for t in TRAITS])
    step = F.when(F.col("split").isNull(), "").when(own, "1").otherwise("0")
    return found.withColumn("segment", F.concat("segment", step)).select(rows.columns)


def grow_tree(counts: DataFrame, least_gain: float = 12.0, least_units: int = 50) -> tuple[DataFrame, DataFrame]:
    """Split segments as long as a split is worth it; returns the ``counts`` with their segment, and the tree.

    Only the counts are searched, level by level; each level is one job whatever the number of segments.
    """
    spark = counts.sparkSession
    rows, tree, depth = stage(counts.withColumn("segment", F.lit("s"))), spark.createDataFrame([], TREE), 0
    while not (splits := stage(best_splits(rows, least_gain, least_units))).isEmpty():
        tree = tree.union(splits.select("segment", "trait", "value", F.lit(depth)))
        rows, depth = stage(_descend(rows, splits)), depth + 1
    return rows, tree


def place_visitors(visitors: DataFrame, tree: DataFrame) -> DataFrame:
    """``visitors`` (with the columns of :data:`TRAITS`) with the ``segment`` of a stored tree each falls into."""
    rows, deepest = visitors.withColumn("segment", F.lit("s")), tree.agg(F.max("depth")).first()[0]
    for depth in range(0 if deepest is None else deepest + 1):
        rows = _descend(rows, tree.where(F.col("depth") == depth))
    return rows


def segment_effects(rows: DataFrame, experiment: Experiment = DEFAULT) -> DataFrame:
    """Effect in the segment of each platform and campaign, from the units that had no say in choosing it."""
    sums = [c for c in _SUMS if "measuring" in c]
    measured = rows.groupBy("segment").agg(*[F.sum(c).alias(c) for c in sums])
    effect, variance = _effect("measuring")
    reach = normal_quantile((1 + experiment.confidence) / 2) * F.sqrt(variance)
    result = measured.select(
        "segment",
        F.col("n_measuring_ctrl").alias("num_customers_ctrl"),
        F.col("n_measuring_test").alias("num_customers_test"),
        effect.alias("effect"),
        (effect - reach).alias("ci_lower"),
        (effect + reach).alias("ci_upper"),
    )
    return rows.select(*TRAITS, "segment").join(result, "segment").select(*TRAITS, *result.columns)
