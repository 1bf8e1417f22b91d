"""Values worked out by hand on small made-up tables."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cohortcast.functions.columns import growth_coefficient
from cohortcast.operators import audits, cohorts, quality, scoring
from cohortcast.plans import reports
from cohortcast.settings import Params
from cohortcast.sources import schemas
from tests import builders


@pytest.mark.parametrize("first, three, expected", [
    ("3.00", "5.00", "0.6667"), ("3.00", "1.00", "-0.6667"), ("200.00", "200.01", "0.0001"),
    ("200.00", "199.99", "-0.0001"), ("200000000000000000000.00", "300000000000000000000.00", "0.5000"), (None, None, None)])
def test_growth_is_exact_for_any_sum(spark, first, three, expected):
    sums = spark.range(1).select(*[F.lit(v).cast("decimal(38,2)").alias(n) for n, v in (("a", first), ("b", three))])
    got = sums.select(growth_coefficient(F.col("b"), F.col("a")).alias("g")).collect()[0].g
    assert got == (None if expected is None else Decimal(expected))


def test_duplicate_payments(spark):
    rows = [("copy", "u", Decimal("5.00"), "completed", "2026-01-01 10:00:00")] * 2 + [
        ("retry", "u", Decimal("5.00"), "failed", "2026-01-01"), ("retry", "u", Decimal("5.00"), "completed", "2026-01-02"),
        ("clash", "u", Decimal("5.00"), "completed", "2026-01-01"), ("clash", None, Decimal("5.00"), "completed", "2026-01-01"),
        ("failed", "u", None, None, "2026-01-01"), ("failed", "u", None, "failed", "2026-01-01"),
        ("once", "u", Decimal("5.00"), "completed", "2026-01-01")]
    got = audits.payment_duplicate_audit(spark.createDataFrame(rows, schemas.RAW_PAYMENTS))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("clash", 2, 2, 2, True), ("copy", 2, 1, 2, False), ("failed", 2, 2, 0, False), ("retry", 2, 2, 1, False)]


def test_later_payments_do_not_change_who_survives(spark):
    payments = builders.payments(spark, [
        ("p", "u1", 10, "completed", "2026-01-05"), ("p", "u2", 10, "completed", "2026-06-05"),
        ("q", "u1", 10, "completed", "2026-06-06"), ("r", "u1", 10, "completed", None), ("r", "u1", 10, "completed", "2026-02-01")])
    kpi = "2026-06-01"
    expected = cohorts.within_dates(cohorts.clean_payments(payments), cohorts.payment_date_bounds(reports.month_list(kpi)))
    got = sorted(map(tuple, reports.clean_for_months(payments, kpi).collect()))
    assert got == sorted(map(tuple, expected.collect())) and [r[:2] for r in got] == [("p", "u1"), ("r", "u1")]


def test_every_users_row_is_listed_and_the_gate_counts_it(spark):
    users = builders.users(spark, [("a", "US", "18-24", "F", "2026-01-01")] * 3)
    latest = builders.forecasts(spark, [("a", 1, "2026-06-30 23:00:00"), ("b", 2, "2026-06-30 23:00:00")])
    listed = scoring.listed_batch(latest, users).collect()
    assert sorted((r.user_id, r.country, r._known) for r in listed) == [("a", "US", True)] * 3 + [("b", None, False)]
    coefficients = builders.coefficients(spark, [("2026-01-01", "", "", "", "0.5", 100)])
    params = Params(now=dt.datetime(2026, 7, 1))
    known = scoring.forecast_batch(latest.where("user_id = 'a'"), users)
    assert quality.require_quality(known, coefficients, params) == 3
    with pytest.raises(quality.GateFailed):
        quality.require_quality(scoring.forecast_batch(latest, users), coefficients, params)


def test_retention_counts_users(spark):
    users = builders.users(spark, [("a", "US", "18-24", "F", "2026-01-01"), ("a", "US", "18-24", "F", "2026-01-20"), ("b", "US", "18-24", "F", "2026-01-02")])
    clean = cohorts.clean_payments(builders.payments(spark, [("p", "a", 10, "completed", "2026-01-25"), ("q", "a", 5, "completed", "2026-02-01")]))
    got = sorted(tuple(r)[1:] for r in audits.cohort_retention_matrix(users, clean).collect())
    assert got == [(0, 2, 1, Decimal("10.00"), 0.5), (1, 2, 1, Decimal("5.00"), 0.5)]
