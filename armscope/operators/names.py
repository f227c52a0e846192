"""Spelling variants of the same name, found by the three-character pieces that they share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armscope.operators.clusters import least_reachable
from armscope.plans.storage import stage

#: Shared pieces, in fifths of all pieces that either name has, from which two names are alike.
ALIKE_FIFTHS = 3


def value_counts(fields: dict[str, DataFrame]) -> DataFrame:
    """``field, value, n_rows, form`` for each distinct text; ``fields`` maps a column to its table.

    The form is the text in lower case, with each run of white space as one blank and none at the ends.
    """
    counts = [
        table.where(F.col(field).isNotNull()).groupBy(F.col(field).alias("value")).agg(F.count("*").alias("n_rows")).select(F.lit(field).alias("field"), "value", "n_rows")
        for field, table in fields.items()
    ]
    form = F.trim(F.regexp_replace(F.lower("value"), r"(?U)\s+", " "))
    return reduce(DataFrame.unionByName, counts).withColumn("form", form)


def _pieces(form: str) -> Column:
    padded = F.concat(F.lit(" "), F.col(form), F.lit(" "))
    places = F.sequence(F.lit(1), F.char_length(padded) - 2)
    pieces = F.array_distinct(F.transform(places, lambda at: F.substring(padded, at, F.lit(3))))
    return F.when(F.char_length(form) > 0, pieces).otherwise(F.array().cast("array<string>"))


def alike_forms(forms: DataFrame) -> DataFrame:
    """``field, form, other, similarity`` for every two alike forms of a field, ``form`` being the lesser.

    Two forms can only be alike if they share one of their rarest pieces, so they meet on those alone:
    of ``n`` pieces, the ``n - 0.6 n + 1`` that the fewest forms have.
    """
    sets = stage(forms.select("field", "form", _pieces("form").alias("pieces")))
    single = sets.select("field", "form", F.size("pieces").alias("n"), F.explode("pieces").alias("piece"))
    common = single.groupBy("field", "piece").agg(F.count("*").alias("forms"))
    ranked = single.join(common, ["field", "piece"]).groupBy("field", "form", "n").agg(F.array_sort(F.collect_list(F.struct("forms", "piece"))).alias("ranked"))
    needed = F.ceil(F.col("n") * ALIKE_FIFTHS / 5).cast("int")
    rare = stage(ranked.select("field", "form", "n", F.explode(F.slice("ranked", 1, F.col("n") - needed + 1)["piece"]).alias("piece")))
    met = rare.join(rare.select("field", "piece", F.col("form").alias("other"), F.col("n").alias("m")), ["field", "piece"])
    near = met.where((F.col("form") < F.col("other")) & (5 * F.least("n", "m") >= ALIKE_FIFTHS * F.greatest("n", "m"))).select("field", "form", "other").distinct()
    both = near.join(sets, ["field", "form"]).join(sets.select("field", F.col("form").alias("other"), F.col("pieces").alias("others")), ["field", "other"])
    shared, either = F.size(F.array_intersect("pieces", "others")), F.size(F.array_union("pieces", "others"))
    return both.where(5 * shared >= ALIKE_FIFTHS * either).select("field", "form", "other", (shared / either).alias("similarity"))


def name_groups(values: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group alike values: ``field, value, n_rows, group_name``, and the alike pairs.

    Values connected through any chain of alike ones form a group, named after its value with the most
    rows. Values of one form are paired with the least of them, which stands for that form in other pairs.
    """
    values = stage(values)
    forms = values.groupBy("field", "form").agg(F.min("value").alias("first"))
    alike = stage(alike_forms(forms))
    node = lambda form: F.concat_ws(":", "field", form)
    linked = least_reachable(alike.select(node("other").alias("node"), node("form").alias("parent")))
    grouped = values.withColumn("id", node("form")).join(linked, F.col("id") == F.col("node"), "left").withColumn("group", F.coalesce("parent", "id"))
    names = grouped.groupBy("group").agg(F.min(F.struct((-F.col("n_rows")).alias("order"), "value"))["value"].alias("group_name"))

    others = forms.select("field", F.col("form").alias("other"), F.col("first").alias("second"))
    between = alike.join(forms, ["field", "form"]).join(others, ["field", "other"]).select("field", F.col("first").alias("value"), F.col("second").alias("other"), "similarity")
    within = values.join(forms, ["field", "form"]).where("value != first").select("field", F.col("first").alias("value"), F.col("value").alias("other"), F.lit(1.0).alias("similarity"))
    return grouped.join(names, "group").select("field", "value", "n_rows", "group_name"), between.unionByName(within)
