"""Latest forecasts, the fallback ladder and three-month projections."""

from decimal import Decimal

import pytest

from cohortcast.operators import scoring
from cohortcast.plans import reports
from tests import builders as b

SCORED_USERS = [
    ("n1", "US", "25-34", "F", "2026-06-02 00:00:00"),
    ("n2", "US", "18-24", "M", "2026-06-03 00:00:00"),
    ("n3", "DE", "25-34", "M", "2026-06-04 00:00:00"),
    ("n4", "DE", "18-24", "F", "2026-06-05 00:00:00"),
    ("n5", "BR", "45+", "M", "2026-06-06 00:00:00"),
    ("n6", "US", "25-34", "F", "2026-05-20 00:00:00"),
]
SCORED_FORECASTS = [(u, "100.00", "2026-06-30 12:00:00")
                    for u in ("n1", "n2", "n3", "n4", "n5", "n6", "n7")]
SCORED_FORECASTS.append(("n1", "999.00", "2026-06-29 12:00:00"))  # older, must lose


@pytest.fixture()
def june_coefficients(spark):
    users, payments = b.users(spark, b.COHORT_USERS), b.payments(spark, b.COHORT_PAYMENTS)
    return reports.coefficient_report(users, payments, "2026-06-01")


def test_each_user_gets_the_most_specific_reliable_segment(spark, june_coefficients):
    users = b.users(spark, SCORED_USERS)
    forecasts = b.forecasts(spark, SCORED_FORECASTS)
    got = {r.user_id: r.forecast_3m_usd for r in
           reports.score_forecasts(users, forecasts, june_coefficients, 2).collect()}
    assert got == {"n1": Decimal("160.00"), "n2": Decimal("166.67"), "n3": Decimal("160.00"),
                   "n4": Decimal("160.00"), "n5": Decimal("155.00")}


def _ladder_coefficients(spark, failing_ranks):
    # rank r of the fallback order gets coefficient r/10 and 100 buyers, or 99 once failed
    segments = [("US", "25-34", "F"), ("US", "25-34", ""), ("US", "", "F"), ("", "25-34", "F"),
                ("US", "", ""), ("", "25-34", ""), ("", "", "F"), ("", "", "")]
    rows = []
    for rank, (c, a, g) in enumerate(segments, start=1):
        rows.append(("2026-06-01", c, a, g, str(rank / 10), 99 if rank in failing_ranks else 100))
    return b.coefficients(spark, rows)


def test_fallback_ladder_steps_through_all_eight_ranks(spark):
    users = b.users(spark, [("x", "US", "25-34", "F", "2026-06-10 00:00:00")])
    forecasts = b.forecasts(spark, [("x", "100.00", "2026-06-30 00:00:00")])
    expected = ["110.00", "120.00", "130.00", "140.00", "150.00", "160.00", "170.00", "180.00"]
    for failed in range(0, 9):
        coeffs = _ladder_coefficients(spark, set(range(1, failed + 1)))
        rows = reports.score_forecasts(users, forecasts, coeffs, 100).collect()
        if failed < 8:
            assert [str(r.forecast_3m_usd) for r in rows] == [expected[failed]]
        else:
            assert rows == []


def test_cent_rounding_is_exact_and_half_away_from_zero(spark):
    users = b.users(spark, [("x", "US", "25-34", "F", "2026-06-10 00:00:00")])
    forecasts = b.forecasts(spark, [("x", "10.10", "2026-06-30 00:00:00")])
    coeffs = b.coefficients(spark, [("2026-06-01", "", "", "", "0.35", 500)])
    rows = reports.score_forecasts(users, forecasts, coeffs, 100).collect()
    assert rows[0].forecast_3m_usd == Decimal("13.64")


def test_latest_forecast_rules(spark):
    f = b.forecasts(spark, [
        ("a", "5", "2026-06-30 00:00:00"), ("a", "7", None),           # NULL time wins
        ("b", "5", "2026-06-30 00:00:00"), ("b", "9", "2026-06-30 00:00:00"),  # tie: larger
        ("c", None, "2026-06-30 00:00:00"), ("c", "3", "2026-06-30 00:00:00"),  # NULL lowest
        ("d", None, "2026-06-30 00:00:00"), ("d", "3", "2026-06-01 00:00:00"),  # NULL kept
        ("e", "1", "2026-06-01 00:00:00"), ("e", "1", "2026-06-01 00:00:00"),
    ])
    got = {r.user_id: (r.forecast_1m_usd, r.calc_dt is None) for r in
           scoring.latest_forecast(f).collect()}
    assert got["a"] == (Decimal("7.000000"), True)
    assert got["b"][0] == Decimal("9.000000")
    assert got["c"][0] == Decimal("3.000000")
    assert got["d"][0] is None
    assert got["e"][0] == Decimal("1.000000")


def test_null_or_empty_attribute_matches_only_the_wildcard(spark):
    users = b.users(spark, [("x", "US", "25-34", None, "2026-06-10 00:00:00"),
                            ("y", "US", "", "F", "2026-06-10 00:00:00")])
    forecasts = b.forecasts(spark, [("x", "100", "2026-06-30 00:00:00"),
                                    ("y", "100", "2026-06-30 00:00:00")])
    coeffs = b.coefficients(spark, [
        ("2026-06-01", "US", "25-34", "", "0.5", 100),
        ("2026-06-01", "US", "25-34", "F", "0.9", 100),
        ("2026-06-01", "US", "", "", "0.1", 100),
        ("2026-06-01", "US", "", "F", "0.2", 100),
        ("2026-06-01", "", "", "", "0.0", 100),
    ])
    attrs = reports.forecast_attributes(users, forecasts)
    cands = scoring.candidates(attrs, coeffs).collect()
    x = sorted((r.country, r.age_group, r.gender) for r in cands if r.user_id == "x")
    y = sorted((r.country, r.age_group, r.gender) for r in cands if r.user_id == "y")
    assert x == [("", "", ""), ("US", "", ""), ("US", "25-34", "")]
    assert y == [("", "", ""), ("US", "", ""), ("US", "", "F")]
    got = {r.user_id: r.coeff_1m_to_3m for r in
           reports.score_forecasts(users, forecasts, coeffs, 100).collect()}
    assert got == {"x": Decimal("0.5000"), "y": Decimal("0.2000")}


def test_scoring_plan_broadcasts_segments_and_has_no_python(spark, june_coefficients):
    users = b.users(spark, SCORED_USERS)
    forecasts = b.forecasts(spark, SCORED_FORECASTS)
    coeffs = b.coefficients(spark, [("2026-06-01", "", "", "", "0.5", 500)])
    df = reports.score_forecasts(users, forecasts, coeffs, 2)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_forecast_report_is_ordered_by_user(spark, data_root):
    import os

    from cohortcast.plans import catalog
    rows = catalog.forecast_report(spark, os.path.join(data_root, "sf0.01")).collect()
    ids = [r.user_id for r in rows]
    assert ids and ids == sorted(ids) and len(ids) == len(set(ids))
