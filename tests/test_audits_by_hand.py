"""Audits and batch figures against rows worked out by hand, not against another query."""

import datetime as dt
from decimal import Decimal

import pytest

from cohortcast.operators import audits, cohorts, forecast_versions, quality, scoring, sensitivity
from cohortcast.plans import reports
from cohortcast.settings import Params
from cohortcast.sources import schemas
from tests import builders as b

NOW = dt.datetime(2026, 7, 1)
DAY = lambda text: dt.date.fromisoformat(f"2026-{text}")
TIME = lambda text: dt.datetime.fromisoformat(f"2026-{text}")

USERS = [("a", "US", "18-24", "F", "2026-06-05 23:00:00"), ("a", "US", "18-24", "F", "2026-06-05 23:00:00"),
         ("b", "US", "18-24", "F", "2026-05-01"), ("b", "DE", "18-24", "F", "2026-04-30"), ("c", None, "", "F", None), ("e", "US", "45+", "M", "2026-03-01")]
FORECASTS = [("a", "5", "2026-06-30 12:00:00"), ("a", "5", "2026-06-30 12:00:00"), ("a", "6", "2026-06-29 12:00:00"), ("a", None, "2026-06-29 12:00:00"),
             ("b", "7", None), ("c", "8", "2026-06-30 18:00:00"), ("d", "9", "2026-06-30 11:00:00"), ("e", "1", "2026-06-01 00:00:00")]
COEFFICIENTS = [("2026-06-01", "", "", "", "0.5", 100), ("2026-06-01", "US", "", "", "0.4", 3), ("2026-05-01", "", "", "", "0.2", 99),
                ("2026-05-01", "US", "", "", None, 200), ("2026-03-01", "DE", "", "", "0.1", 500)]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _as_set(rows):
    return sorted(rows, key=repr)


@pytest.fixture()
def batch(spark):
    # a twice, b twice, c, the unknown d, and e: seven rows.
    return reports.quality_batch(b.users(spark, USERS), b.forecasts(spark, FORECASTS))


def test_size_and_age_of_the_batch(spark, batch):
    assert _rows(quality.batch_summary(batch, NOW)) == [(7, TIME("06-30 18:00"), 2, 6.0)]
    nothing = reports.quality_batch(b.users(spark, USERS), b.forecasts(spark, []))
    assert _rows(quality.batch_summary(nothing, NOW)) == [(0, None, 0, None)]
    size = lambda rows, least: [r[:4] for r in _rows(quality.batch_size_check(rows, Params(now=NOW, min_rows=least)))]
    assert size(batch, 7) == [] and size(batch, 8) == [("batch_size", "", 7, [])] and size(nothing, 1) == [("batch_size", "", 0, [])]


def test_an_old_batch_fails_and_the_exact_limit_passes(batch):
    fresh = lambda now, hours: [r[:4] for r in _rows(quality.freshness_check(batch, Params(now=now, stale_hours=hours)))]
    assert fresh(NOW, 6.0) == [] and fresh(TIME("06-30 10:00"), 1.0) == []
    assert fresh(NOW + dt.timedelta(microseconds=1), 6.0) == [("freshness", "", 1, [])]


def test_months_of_the_batch_and_their_coefficients(spark, batch):
    found = quality.coefficient_coverage(batch, b.coefficients(spark, COEFFICIENTS), 100)
    assert _rows(found) == _as_set([(DAY("06-01"), 2, 2, True), (DAY("05-01"), 1, 2, False), (DAY("04-01"), 1, 0, False), (DAY("03-01"), 1, 1, False)])


def test_user_and_payment_audits(spark):
    raw = spark.createDataFrame(USERS, schemas.RAW_USERS)
    assert _rows(audits.user_key_violations(raw)) == [("a", 2, 1, False), ("b", 2, 2, True)]
    rows = [("p1", "a", 5, "completed", "2026-06-05 01:00:00"), ("p1", "a", 5, "completed", "2026-06-05 01:00:00"), ("p2", "b", 7, "completed", "2026-04-28"),
            ("p3", "A", 1, "completed", "2026-06-01"), ("p4", None, 2, "completed", None), ("p5", "a", 3, "Completed", "2026-01-01"), ("p6", "c", 4, None, "2026-01-01")]
    payments = spark.createDataFrame([(p, u, Decimal(a), s, c) for p, u, a, s, c in rows], schemas.RAW_PAYMENTS)
    assert _rows(audits.payment_status_profile(payments)) == _as_set([
        ("completed", 5, 4, Decimal("20.00"), True), ("Completed", 1, 1, Decimal("3.00"), False), (None, 1, 1, Decimal("4.00"), False)])
    clean, users = cohorts.clean_payments(b.payments(spark, rows)), b.users(spark, USERS)
    assert _rows(audits.orphan_payments(clean, users)) == [("p3", "A", Decimal("1.00"), DAY("06-01")), ("p4", None, Decimal("2.00"), None)]
    assert _rows(audits.pre_registration_payments(clean, users)) == [("p2", "b", Decimal("7.00"), DAY("04-28"), DAY("04-30"), 2)]


def test_forecast_audits(spark):
    forecasts, users = b.forecasts(spark, FORECASTS), b.users(spark, USERS)
    usd = lambda text: Decimal(text).quantize(Decimal("0.000001"))
    assert _rows(audits.forecast_tie_audit(forecasts)) == [("a", TIME("06-29 12:00"), 2, 2, usd("6"), usd("6"))]
    assert _rows(audits.forecast_version_stats(forecasts))[:2] == [
        ("a", 4, 3, 0, TIME("06-29 12:00"), TIME("06-30 12:00"), 1), ("b", 1, 1, 1, None, None, 0)]
    coefficients = b.coefficients(spark, COEFFICIENTS)
    scores = reports.score_forecasts(users, forecasts, coefficients, 100)
    assert {r.user_id: r.coeff_1m_to_3m for r in scores.collect()} == {"a": Decimal("0.5000"), "b": None}
    assert _rows(audits.unscored_users(forecasts, users, coefficients, scores)) == [
        ("c", "no_reg_month", None), ("d", "unknown_user", None), ("e", "no_reliable_segment", DAY("03-01"))]


def test_stored_forecasts_and_coefficients(spark):
    stored = b.stored(spark, [("a", "10", "-0.1", "9.00", "2026-06-29 00:00:00"), ("d", "9.001", "0", "9.00", "2026-06-29 00:00:00"),
                              ("x", "9", "0", "9.00", "2026-06-29 00:00:00"), ("y", None, None, None, "2026-06-29 00:00:00")])
    assert sorted(r.user_id for r in audits.shrinking_forecasts(stored).collect()) == ["a", "d"]
    abandoned = audits.abandoned_forecast_rows(stored, b.forecasts(spark, FORECASTS), b.users(spark, USERS))
    assert {(r.user_id, r.reason) for r in abandoned.collect()} == {("d", "unknown_user"), ("x", "no_forecast"), ("y", "no_forecast")}
    drift = {(str(r.kpi_dt)[5:7], r.country): (r.prev_coeff, r.prev_buyers, r.delta) for r in audits.coefficient_month_drift(b.coefficients(spark, COEFFICIENTS)).collect()}
    assert drift == {("06", ""): (Decimal("0.2000"), 99, Decimal("0.3000")), ("06", "US"): (None, 200, None), ("05", ""): (None, None, None),
                     ("05", "US"): (None, None, None), ("03", "DE"): (None, None, None)}


def test_attribute_values(spark):
    found = audits.segment_attribute_profile(spark.createDataFrame(USERS, schemas.RAW_USERS), b.coefficients(spark, COEFFICIENTS))
    assert _rows(found) == _as_set([
        ("country", "US", 4, True), ("country", "DE", 1, True), ("country", None, 1, False), ("age_group", "18-24", 4, False),
        ("age_group", "", 1, False), ("age_group", "45+", 1, False), ("gender", "F", 5, False), ("gender", "M", 1, False)])


def test_what_an_upsert_would_change(spark):
    scores = reports.score_forecasts(b.users(spark, USERS), b.forecasts(spark, FORECASTS), b.coefficients(spark, COEFFICIENTS), 100)
    change = lambda rows: _rows(audits.forecast_change_audit(scores, b.stored(spark, [(*r, "2026-06-29 00:00:00") for r in rows])))
    usd = Decimal
    assert change([("a", "5", "0.5", "7.50"), ("b", "7", None, "1.00"), ("z", "2", "0.5", "3.00")]) == [
        ("a", "same", usd("7.50"), usd("7.50")), ("b", "changed", usd("1.00"), None), ("z", "kept", usd("3.00"), None)]
    assert change([("b", "7", None, None)]) == [("a", "new", None, usd("7.50")), ("b", "same", None, None)]


def test_ranks_of_the_segments_that_score(spark):
    attrs, coefficients = reports.forecast_attributes(b.users(spark, USERS), b.forecasts(spark, FORECASTS)), b.coefficients(spark, COEFFICIENTS)
    best = scoring.best_segments(scoring.candidates(attrs, scoring.reliable_segments(coefficients, 100)))
    assert _rows(audits.fallback_rank_distribution(best)) == _as_set([(DAY("06-01"), 8, 1), (DAY("05-01"), 5, 1)])
    # With a floor of 1, a's country has enough buyers too; c, d and e have no segment at any floor.
    found = sensitivity.min_buyers_sensitivity(attrs, coefficients, b.forecasts(spark, FORECASTS), (1, 100, 100, 1000))
    assert _rows(found) == _as_set([(1, 5, 2), (1, 0, 3), (100, 8, 1), (100, 5, 1), (100, 0, 3), (1000, 0, 5)])


def test_recomputed_coefficients_against_stored_ones(spark):
    computed = reports.coefficients_for(b.users(spark, b.COHORT_USERS), b.payments(spark, b.COHORT_PAYMENTS), "2026-06-01")
    stored = b.coefficients(spark, [("2026-06-01", "", "", "", "0.5500", 3), ("2026-06-01", "DE", "", "", "0.2000", 2),
                                    ("2026-06-01", "US", "", "M", "0.4001", 1), ("2026-06-01", "FR", "", "", "1", 5)])
    found = {(r.country, r.age_group, r.gender): (r.status, r.computed_buyers, r.stored_buyers) for r in audits.coefficient_reconciliation(computed, stored).collect()}
    assert len(found) == len(b.COHORT_REPORT) + 1
    assert {k: v for k, v in found.items() if v[0] != "only_computed"} == {
        ("", "", ""): ("match", 3, 3), ("DE", "", ""): ("differs", 1, 2), ("US", "", "M"): ("differs", 1, 1), ("FR", "", ""): ("only_stored", None, 5)}


def test_conversion_of_a_cohort(spark):
    cube = reports.cohort_conversion_cube(b.users(spark, b.COHORT_USERS), b.payments(spark, b.COHORT_PAYMENTS), "2026-06-15")
    found = {(r.country, r.age_group, r.gender): (r.grouping_level, r.members, r.buyers, r.conversion) for r in cube.collect()}
    assert len(found) == 4 + 4 + 4 + 2 + 2 + 2 + 2 + 1  # four kinds of users, then each subset of their attributes
    assert found["", "", ""] == (7, 5, 3, 0.6) and found["US", "", ""] == (3, 2, 2, 1.0) and found["", "18-24", ""] == (5, 3, 1, 1 / 3)
    assert found["DE", "18-24", "M"] == (0, 2, 0, 0.0) and found["", "", "F"] == (6, 2, 2, 1.0)


def test_revenue_by_day_since_registration(spark):
    curve = audits.cohort_revenue_curve(b.users(spark, b.COHORT_USERS), cohorts.clean_payments(b.payments(spark, b.COHORT_PAYMENTS))).collect()
    january = {r.day_offset: (r.members, r.payers_to_date, int(r.revenue_to_date)) for r in curve if r.reg_month == DAY("01-01")}
    assert len(january) == 90 and len(curve) == 4 * 90
    assert {d: january[d] for d in (0, 29, 30, 31, 40, 45, 88, 89)} == {
        0: (3, 2, 110), 29: (3, 2, 110), 30: (3, 2, 150), 31: (3, 2, 180), 40: (3, 3, 680), 45: (3, 3, 690), 88: (3, 3, 690), 89: (3, 3, 740)}


def test_stored_forecasts_against_what_was_earned(spark):
    stored = b.stored(spark, [(u, "1", "0", usd, "2026-06-29 00:00:00") for u, usd in (("u1", "200"), ("u3", "70"), ("u4", "9"), ("u6", None), ("?", "5"))])
    users, clean = b.users(spark, b.COHORT_USERS), cohorts.clean_payments(b.payments(spark, b.COHORT_PAYMENTS))
    # On 15 April the 90 days of u3 have just ended, and those of u4 have not.
    assert _rows(audits.forecast_backtest(stored, users, clean, "2026-04-15")) == [(DAY("01-01"), 2, Decimal("270.00"), Decimal("240.00"), 0.125, 15.0)]
    assert _rows(audits.forecast_backtest(stored, users, clean, "2026-04-14")) == [(DAY("01-01"), 1, Decimal("200.00"), Decimal("180.00"), 200 / 180 - 1, 20.0)]


def test_every_month_is_scored_by_its_own_cohort(spark):
    users = b.users(spark, [*b.COHORT_USERS, ("n1", "US", "25-34", "F", "2026-06-10"), ("n2", "DE", "45+", "M", "2026-07-03")])
    forecasts = b.forecasts(spark, [("n1", "10", "2026-07-04 00:00:00"), ("n2", "10", "2026-07-04 00:00:00")])
    scored = lambda least: {r.user_id: (str(r.coeff_1m_to_3m), str(r.forecast_3m_usd)) for r in reports.forecast_report_all_months(users, b.payments(spark, b.COHORT_PAYMENTS), forecasts, least).collect()}
    # July learns from u2 (50, then 20 more) and u5 (999); u2 is its only man.
    assert scored(1) == {"n1": ("0.8000", "18.00"), "n2": ("0.4000", "14.00")}
    assert scored(2) == {"n1": ("0.6000", "16.00"), "n2": ("0.0191", "10.19")}


def test_model_runs_are_clock_hours_in_any_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:  # 02:30 does not exist there on this day
        runs = forecast_versions.model_run_impact(b.forecasts(spark, [("a", "1", "2026-03-08 02:30:00"), ("a", "2", "2026-03-08 03:10:00")]))
        assert [r.run_hour for r in runs.orderBy("run_hour").collect()] == [TIME("03-08 02:00"), TIME("03-08 03:00")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
