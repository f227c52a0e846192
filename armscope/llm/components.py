"""Connected components of a large graph given as links between integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armscope.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked id with the smallest id reachable from it.

    ``links`` has columns ``a`` and ``b``; direction, repeats and self-links don't matter,
    rows with a NULL end are ignored. Returns ``node`` and ``component``; no links, no rows.

    Each pass takes the smallest label among the neighbours (one join and one map-side
    combined aggregation) and then jumps to that label's own label, so chains shorten
    geometrically. Labels only fall, so an unchanged sum means that nothing changed. Both
    sides of every join are stored tables, which lets adaptive execution split the
    partition of a label that many nodes share.
    """
    known = links.where("a IS NOT NULL AND b IS NOT NULL")
    both = stored(known.select("a", "b").union(known.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("component")), "labels")
    total = _sum(labels)
    while total is not None:
        heard = both.join(labels, both.a == labels.node).select(both.b.alias("node"), "component")
        nearest = stored(labels.union(heard).groupBy("node").agg(F.min("component").alias("component")), "labels")
        of = nearest.select(F.col("node").alias("label"), F.col("component").alias("next"))
        labels = stored(nearest.join(of, nearest.component == of.label).select("node", F.col("next").alias("component")), "labels")
        before, total = total, _sum(labels)
        if total == before:
            break
    return labels


def _sum(labels: DataFrame):
    return labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
