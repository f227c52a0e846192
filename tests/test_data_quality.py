"""Data-quality checks: sample ratio, daily exposure volume and unparseable lifetime values."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from armscope import jobs
from armscope.functions.distributions import chi_square_upper_p
from armscope.operators import audit

from .compare import assert_same_rows, duckdb_rows


def test_chi_square_tail_matches_closed_form(spark):
    xs = [0.0, 0.5, 3.841458820694124, 10.0, 40.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(chi_square_upper_p(F.col("x"), F.lit(1.0))).collect()]
    for x, p in zip(xs, got):
        # With one degree of freedom the tail is erfc(sqrt(x / 2)).
        assert math.isclose(p, math.erfc(math.sqrt(x / 2)), rel_tol=1e-9, abs_tol=1e-300)
    three = df.select(chi_square_upper_p(F.col("x"), F.lit(2.0))).collect()
    for x, (p,) in zip(xs, three):
        assert math.isclose(p, math.exp(-x / 2), rel_tol=1e-9)


def test_sample_ratio_counts_match_sql(spark, data_root):
    for sample in ("sf0.01", "odd"):
        folder = f"{data_root}/{sample}"
        result = jobs.sample_ratio_check(spark, folder).select("segment", "n_control", "n_test")
        assert_same_rows(result, folder, audit.SAMPLE_RATIO_COUNTS_SQL)


def test_sample_ratio_statistics(spark, data_root):
    folder = f"{data_root}/sf0.01"
    _, rows = duckdb_rows(folder, audit.SAMPLE_RATIO_COUNTS_SQL)
    expected = {}
    for segment, n_c, n_t in rows:
        n = n_c + n_t
        chi = (n_t - n / 2) ** 2 / (n / 2) + (n_c - n / 2) ** 2 / (n / 2)
        expected[segment] = (chi, math.erfc(math.sqrt(chi / 2)))
    got = {r["segment"]: r for r in jobs.sample_ratio_check(spark, folder).collect()}
    assert set(got) == set(expected)
    for segment, (chi, p) in expected.items():
        assert math.isclose(got[segment]["chi_square"], chi, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(got[segment]["p_value"], p, rel_tol=1e-9, abs_tol=1e-12)
        assert got[segment]["mismatch"] == (p < 0.001)


def test_sample_ratio_hand_built(spark):
    rows = [("ca", "ios")] * 30 + [("va", "ios")] * 70 + [("ca", None)] * 5 + [("va", None)] * 5
    rows += [("other", "ios")] * 50 + [(None, "web")] * 7  # other and missing arms are not counted
    entities = spark.createDataFrame(rows, "treatment string, client_platform string")
    got = {r["segment"]: r for r in audit.sample_ratio_check(entities).collect()}
    assert set(got) == {None, "ios", "(null)"}
    assert (got["ios"]["n_control"], got["ios"]["n_test"]) == (30, 70)
    assert math.isclose(got["ios"]["chi_square"], 16.0)
    assert got["ios"]["mismatch"] is True
    assert (got["(null)"]["n_control"], got["(null)"]["n_test"]) == (5, 5)
    assert got["(null)"]["chi_square"] == 0.0 and got["(null)"]["p_value"] == 1.0
    assert (got[None]["n_control"], got[None]["n_test"]) == (35, 75)
    assert math.isclose(got[None]["test_share"], 75 / 110)


def test_sample_ratio_uneven_plan(spark):
    entities = spark.createDataFrame([("ca", "ios")] * 10 + [("va", "ios")] * 90, "treatment string, client_platform string")
    got = {r["segment"]: r for r in audit.sample_ratio_check(entities, planned_test_share=0.9).collect()}
    assert math.isclose(got[None]["chi_square"], 0.0, abs_tol=1e-12)


def test_exposure_daily_hand_built(spark):
    import datetime as dt

    day = dt.datetime(2024, 1, 1, 10)
    later = dt.datetime(2024, 1, 2, 9)
    rows = [
        ("ca", "b1", day), ("ca", "b1", day), ("ca", "b1", later),
        ("ca", "b2", later), ("va", "b1", later), (None, "b3", day), ("ca", "b4", None),
    ]
    exposures = spark.createDataFrame(rows, "treatment string, anonymous_id string, exposed_at timestamp")
    got = {(r["treatment"], str(r["exposure_day"])): r for r in audit.exposure_daily(exposures).collect()}
    assert set(got) == {("ca", "2024-01-01"), ("ca", "2024-01-02"), ("va", "2024-01-02"), (None, "2024-01-01"), ("ca", "None")}
    assert (got[("ca", "None")]["new_anon_ct"], got[("ca", "None")]["cumulative_anon_ct"]) == (1, 3)
    first, second = got[("ca", "2024-01-01")], got[("ca", "2024-01-02")]
    assert (first["exposure_rows"], first["anon_ct"], first["new_anon_ct"], first["cumulative_anon_ct"]) == (2, 1, 1, 1)
    assert (second["exposure_rows"], second["anon_ct"], second["new_anon_ct"], second["cumulative_anon_ct"]) == (2, 2, 1, 2)
    assert got[("va", "2024-01-02")]["new_anon_ct"] == 1


def test_ltv_quarantine_hand_built(spark):
    raw = spark.createDataFrame(
        [
            ("u1", "N/A"), ("u1", "N/A"), ("u1", "12.5"), ("u2", "N/A"), ("u3", " $9 "),
            (None, "N/A"), (None, "N/A"), ("u4", None), ("u5", ""),
        ],
        "user_id string, ltv string",
    )
    first = spark.createDataFrame([("u1", "ca"), ("u2", "va"), ("u3", "ca")], "id string, first_treatment string")
    got = {(r["treatment"], r["ltv_text"]): (r["n_rows"], r["n_users"]) for r in audit.ltv_quarantine(raw, first).collect()}
    assert got == {
        ("ca", "N/A"): (2, 1),
        ("va", "N/A"): (1, 1),
        ("ca", " $9 "): (1, 1),
        (None, "N/A"): (2, 0),
        (None, ""): (1, 1),
    }


def test_covariate_balance_matches_sql(spark, data_root):
    for sample in ("sf0.01", "odd"):
        folder = f"{data_root}/{sample}"
        _, rows = duckdb_rows(folder, audit.COVARIATE_BALANCE_COUNTS_SQL)
        expected = {r[0]: r for r in rows}
        got = {r.attribute: r for r in jobs.covariate_balance(spark, folder).collect()}
        assert set(got) == set(expected) == {"client_platform", "utm_source"}
        for name, (_, n_values, n_c, n_t, chi, dof) in expected.items():
            r = got[name]
            assert (r.n_values, r.n_control, r.n_test, r.dof) == (n_values, n_c, n_t, dof)
            assert math.isclose(r.chi_square, chi, rel_tol=1e-9, abs_tol=1e-9)
            assert 0.0 <= r.p_value <= 1.0


def test_covariate_balance_hand_built(spark):
    rows = [("ca", "ios")] * 40 + [("va", "ios")] * 10 + [("ca", "web")] * 10 + [("va", "web")] * 40
    rows += [("va", None)] * 5 + [("vb", "ios")] * 100  # a third arm is not compared
    entities = spark.createDataFrame(rows, "treatment string, client_platform string")
    (r,) = audit.covariate_balance(entities, attributes=("client_platform",)).collect()
    assert (r.n_values, r.n_control, r.n_test, r.dof) == (3, 50, 55, 2.0)
    # Brute force over the 3 x 2 table.
    table = {"ios": (40, 10), "web": (10, 40), "(null)": (0, 5)}
    n_c, n_t = 50, 55
    chi = 0.0
    for c, t in table.values():
        row = c + t
        ec, et = row * n_c / (n_c + n_t), row * n_t / (n_c + n_t)
        chi += (c - ec) ** 2 / ec + (t - et) ** 2 / et
    assert math.isclose(r.chi_square, chi, rel_tol=1e-12)
    # Two degrees of freedom: the tail is exp(-x / 2).
    assert math.isclose(r.p_value, math.exp(-chi / 2), rel_tol=1e-9)
    assert r.imbalanced is True


def test_covariate_balance_one_arm_or_value(spark):
    only_control = spark.createDataFrame([("ca", "ios"), ("ca", "web")], "treatment string, client_platform string")
    (r,) = audit.covariate_balance(only_control, attributes=("client_platform",)).collect()
    assert r.chi_square is None and r.p_value is None
    one_value = spark.createDataFrame([("ca", "ios"), ("va", "ios")], "treatment string, client_platform string")
    (r,) = audit.covariate_balance(one_value, attributes=("client_platform",)).collect()
    assert r.n_values == 1 and r.chi_square is None
