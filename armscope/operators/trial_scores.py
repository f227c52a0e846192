"""Who of the users in trial will subscribe: a logistic model learnt from finished trials."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Weight of the sum of squared coefficients beside the mean log loss.
PENALTY = 0.005
_NUMBERS = ("first_day_events", "promo")
_TEXTS = ("attribution_source", "external_auth_provider")


def trial_users(milestones: DataFrame, now: dt.datetime) -> DataFrame:
    """``user_id, trial_started_at, subscribed``: the earliest trial, and whether a subscription began before ``now``."""
    subscribed = F.coalesce(F.col("subscription_started_at") < F.lit(now).cast("timestamp_ntz"), F.lit(False))
    return milestones.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min("free_trial_started_at").alias("trial_started_at"), F.max(subscribed.cast("double")).alias("subscribed")
    )


def _feature_rows(properties: DataFrame, users: DataFrame) -> DataFrame:
    events = F.greatest(F.col("count_events_in_first_1_day_of_trial"), F.lit(0))
    return properties.select(
        "user_id",
        F.when(F.col("count_events_in_first_1_day_of_trial").isNotNull(), F.log1p(events)).alias("first_day_events"),
        F.col("has_promo_code").cast("double").alias("promo"),
        *_TEXTS,
    ).join(users, "user_id")


def fit_trial_model(properties: DataFrame, users: DataFrame, now: dt.datetime) -> PipelineModel | None:
    """Learn from every properties row of users whose trial began over eight days before ``now``; ``None`` without any.

    Missing numbers take the training mean; a missing or new text value sets no indicator. Features are
    scaled to mean 0 and standard deviation 1, so constant ones have no say.
    """
    ended = F.lit(now - dt.timedelta(days=8)).cast("timestamp_ntz")
    rows = _feature_rows(properties, users.where(F.col("trial_started_at") < ended)).persist()
    counts = rows.agg(F.count("*"), *[F.count(c) for c in (*_NUMBERS, *_TEXTS)]).first()
    n, filled = counts[0], dict(zip((*_NUMBERS, *_TEXTS), counts[1:]))
    if n == 0:
        return None
    numbers = [c for c in _NUMBERS if filled[c]]
    texts = [c for c in _TEXTS if filled[c]]
    stages = []
    if numbers:
        stages.append(Imputer(inputCols=numbers, outputCols=[f"{c}_filled" for c in numbers]))
    if texts:
        stages += [
            StringIndexer(inputCols=texts, outputCols=[f"{c}_index" for c in texts], handleInvalid="keep"),
            # The last index stands for missing and new values, and is the one without an indicator.
            OneHotEncoder(inputCols=[f"{c}_index" for c in texts], outputCols=[f"{c}_filled" for c in texts]),
        ]
    inputs = [f"{c}_filled" for c in (*numbers, *texts)]
    if not inputs:
        rows = rows.withColumn("constant", F.lit(0.0))
        inputs = ["constant"]
    # The scaler divides by the sample deviation; the factor on the penalty makes up for it.
    correction = (n - 1) / n if n > 1 else 1.0
    stages += [
        VectorAssembler(inputCols=inputs, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(
            labelCol="subscribed", family="binomial", regParam=2 * PENALTY * correction, standardization=False, tol=1e-10, maxIter=500
        ),
    ]
    model = Pipeline(stages=stages).fit(rows)
    rows.unpersist()
    return model


def score_trials(model: PipelineModel, properties: DataFrame, users: DataFrame, now: dt.datetime) -> DataFrame:
    """``user_id, trial_started_at, p_subscribe`` of users one to seven days into their trial, without a subscription.

    A user with several properties rows gets the mean of their probabilities.
    """
    first, last = (F.lit(now - dt.timedelta(days=d)).cast("timestamp_ntz") for d in (7, 1))
    waiting = users.where(F.col("trial_started_at").between(first, last) & (F.col("subscribed") == 0))
    scored = model.transform(_feature_rows(properties, waiting).withColumn("constant", F.lit(0.0)))
    return scored.groupBy("user_id", "trial_started_at").agg(
        F.avg(vector_to_array("probability")[1]).alias("p_subscribe")
    )
