"""Identity resolution on a small hand-built experiment.

Nine browsers cover the cases that matter: a user with two devices, a user seen in
both arms, repeat exposures, a browser never identified, a NULL exposure time,
a third arm seen first, tied first exposures and a skipped funnel step.
"""

from __future__ import annotations

import datetime as dt

import pytest

from armscope.operators import audit
from armscope.sources import schemas
from armscope.sources.readers import parse_user_properties


def day(d: int) -> dt.datetime:
    return dt.datetime(2024, 1, d)


EXPOSURES = [
    ("a1", "ca", "web", day(1), None),
    ("a2", "ca", "mobile_web", day(2), None),
    ("a3", "ca", "web", day(1), None),
    ("a4", "va", "web", day(2), None),
    ("a5", "va", "mobile_web", day(3), None),
    ("a5", "va", "web", day(4), None),
    ("a6", "va", "web", day(1), None),
    ("a7", "ca", None, None, None),
    ("a7", "ca", "web", day(1), None),
    ("a8", "vb", "web", day(1), None),
    ("a8", "va", "web", day(2), None),
    ("a9", "va", "web", day(5), None),
    ("a9", "va", "mobile_web", day(5), None),
]

T = day(10)
MILESTONES = [
    ("a1", "u1", T, None, None, None),
    ("a2", "u1", T, T, T, None),
    ("a3", "u2", T, T, T, None),
    ("a4", "u2", T, None, None, None),
    ("a5", "u3", T, T, T, T),
    ("a7", None, T, None, None, None),
    ("a8", "u4", T, None, None, None),
    ("a9", "u5", None, T, None, None),
]

PROPERTIES = [
    ("u1", "100", None, None, None, None, None, None, None, None, None, None),
    ("u2", "80", None, None, None, None, None, None, None, None, None, None),
    ("u3", "0", None, None, None, None, None, None, None, None, None, None),
    ("u4", None, None, None, None, None, None, None, None, None, None, None),
    ("u6", "50", None, None, None, None, None, None, None, None, None, None),
]

EXPECTED_ENTITIES = {
    ("a3", None, "a3", "ca", "web", 0, 0, 0, 0),
    ("a4", None, "a4", "va", "web", 0, 0, 0, 0),
    ("a6", None, "a6", "va", "web", 0, 0, 0, 0),
    ("a7", None, "a7", "ca", None, 1, 0, 0, 0),
    ("u1", "u1", "a1", "ca", "web", 1, 1, 1, 0),
    ("u3", "u3", "a5", "va", "mobile_web", 1, 1, 1, 1),
    ("u4", "u4", "a8", "vb", "web", 1, 0, 0, 0),
    ("u5", "u5", "a9", "va", "mobile_web", 0, 1, 0, 0),
}


@pytest.fixture(scope="module")
def inputs(spark):
    exposures = spark.createDataFrame(EXPOSURES, schemas.EXPOSURES)
    milestones = spark.createDataFrame(MILESTONES, schemas.MILESTONES)
    properties = parse_user_properties(spark.createDataFrame(PROPERTIES, schemas.USER_PROPERTIES_RAW))
    return exposures, milestones, properties


def test_audits(inputs):
    exposures, milestones, _ = inputs
    assert audit.multi_id_users(exposures, milestones).collect()[0].multi_id_user_ct == 2
    jumps = {r.variant_jump: r.user_ct for r in audit.contamination(exposures, milestones).collect()}
    assert jumps == {"clean": 3, "cross_contam": 2}
