"""Labels that are held out must not change any score."""

from __future__ import annotations

from pyspark.sql import functions as F

from armscope.llm import toxicity
from armscope.llm.tables import fold


def test_held_out_labels_change_no_toxicity_model(spark):
    # Made-up texts; "grumpf" stands for an insult.
    docs = spark.createDataFrame([(k, f"river stone lamp {'grumpf' if k % 3 == 0 else 'garden'} number{k}") for k in range(80)], "doc_id bigint, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    flipped = labels.withColumn("toxic", F.when(fold("doc_id", 4) == 2, 1).otherwise(F.col("toxic")))
    first, second = (toxicity.fit(docs, rows, fold("id", 4) != 2) for rows in (labels, flipped))
    assert first.counts == second.counts
    assert first.weights.tolist() == second.weights.tolist()
