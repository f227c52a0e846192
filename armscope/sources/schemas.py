"""Fixed schemas of the experiment's raw input tables.

Every column is nullable except the first of each table. Names are lower case;
readers match file columns to them without regard to case.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

EXPOSURES = StructType(
    [
        StructField("anonymous_id", StringType(), False),
        StructField("treatment", StringType()),
        StructField("client_platform", StringType()),
        StructField("exposed_at", TimestampNTZType()),
        StructField("utm_source", StringType()),
    ]
)

MILESTONES = StructType(
    [
        StructField("anonymous_id", StringType(), False),
        StructField("user_id", StringType()),
        StructField("user_verified_at", TimestampNTZType()),
        StructField("free_trial_started_at", TimestampNTZType()),
        StructField("subscription_started_at", TimestampNTZType()),
        StructField("subscription_refunded_at", TimestampNTZType()),
    ]
)

# ltv arrives as exported text; it is parsed once by the readers of analysis code.
USER_PROPERTIES_RAW = StructType(
    [
        StructField("user_id", StringType(), False),
        StructField("ltv", StringType()),
        StructField("initial_billing_period", StringType()),
        StructField("has_promo_code", BooleanType()),
        StructField("had_cs_ticket_during_trial", BooleanType()),
        StructField("attribution_source", StringType()),
        StructField("user_reported_attribution", StringType()),
        StructField("canceled_during_trial", BooleanType()),
        StructField("count_days_active_in_first_7_days_of_trial", LongType()),
        StructField("count_events_in_first_7_days_of_trial", LongType()),
        StructField("count_events_in_first_1_day_of_trial", LongType()),
        StructField("external_auth_provider", StringType()),
    ]
)

# Dated snapshots of the same properties, several per user.
PROPERTY_SNAPSHOTS = StructType(
    [USER_PROPERTIES_RAW["user_id"], StructField("snapshot_at", TimestampNTZType()), *USER_PROPERTIES_RAW.fields[1:]]
)

USER_PROPERTIES = StructType(
    [USER_PROPERTIES_RAW["user_id"], StructField("ltv", DoubleType()), *USER_PROPERTIES_RAW.fields[2:]]
)

# Periods in which a user's properties stayed the same, with ``ltv`` parsed.
PERIODS = StructType(
    [
        USER_PROPERTIES["user_id"],
        StructField("valid_from", TimestampNTZType()),
        StructField("valid_to", TimestampNTZType()),
        *USER_PROPERTIES.fields[1:],
    ]
)

METRIC_SPECS = StructType(
    [
        StructField("name", StringType(), False),
        StructField("metric_type", StringType(), False),
        StructField("good_direction", StringType(), False),
    ]
)

ENGAGEMENT_COLUMNS = (
    "count_days_active_in_first_7_days_of_trial",
    "count_events_in_first_7_days_of_trial",
    "count_events_in_first_1_day_of_trial",
)

# Runs of exposures of one browser without a long pause.
VISITS = StructType(
    [
        EXPOSURES["anonymous_id"],
        StructField("visit_start", TimestampNTZType()),
        StructField("visit_end", TimestampNTZType()),
        StructField("n_exposures", LongType()),
        StructField("n_arms", LongType()),
        StructField("utm_source", StringType()),
    ]
)
