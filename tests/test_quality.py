"""The quality gate, case by case, on hand-built batches."""

import datetime as dt

import pytest

from cohortcast.operators import quality
from cohortcast.plans import reports
from cohortcast.settings import Params
from tests import builders as b
from tests.test_scoring import SCORED_USERS

BASE_USERS = SCORED_USERS[:5]
NOW = dt.datetime(2026, 7, 1, 0, 0, 0)


@pytest.fixture(scope="module")
def june(spark):
    users, payments = b.users(spark, b.COHORT_USERS), b.payments(spark, b.COHORT_PAYMENTS)
    rows = reports.coefficient_report(users, payments, "2026-06-01").collect()
    return [tuple(str(v) if i == 0 else v for i, v in enumerate(r)) for r in rows]


def gate(spark, june, users=BASE_USERS, forecasts=None, extra_coefficients=(), **params):
    if forecasts is None:
        forecasts = [(u[0], "10.00", "2026-06-30 12:00:00") for u in users]
    coeffs = b.coefficients(spark, [(str(r[0]), r[1], r[2], r[3],
                                     None if r[4] is None else str(r[4]), r[5])
                                    for r in list(june) + list(extra_coefficients)])
    batch = reports.quality_batch(b.users(spark, list(users)), b.forecasts(spark, forecasts))
    p = Params(min_buyers=2, now=NOW).with_(**params)
    rows = quality.gate_report(batch, coeffs, p).collect()
    return {(r.check_name, r.subject): r for r in rows}


def test_clean_batch_passes(spark, june):
    assert gate(spark, june) == {}


def test_empty_batch_reports_only_its_size(spark, june):
    assert set(gate(spark, june, forecasts=[])) == {("batch_size", "")}


def test_small_batch_hides_other_failures(spark, june):
    f = [(u[0], "-1.00", "2026-06-30 12:00:00") for u in BASE_USERS]
    assert set(gate(spark, june, forecasts=f, min_rows=6)) == {("batch_size", "")}


def test_unknown_user_raises_four_nulls_and_an_orphan(spark, june):
    f = [(u[0], "10.00", "2026-06-30 12:00:00") for u in BASE_USERS]
    f.append(("n7", "10.00", "2026-06-30 12:00:00"))
    got = gate(spark, june, forecasts=f)
    assert set(got) == {("nulls", "country"), ("nulls", "age_group"), ("nulls", "gender"),
                        ("nulls", "reg_month"), ("orphans", "")}
    assert got[("orphans", "")].sample_ids == ["n7"]


def test_missing_registration_time_is_an_orphan(spark, june):
    users = [("n1", "US", "25-34", "F", None)] + BASE_USERS[1:]
    assert set(gate(spark, june, users=users)) == {("nulls", "reg_month"), ("orphans", "")}


def test_null_forecast_and_null_times(spark, june):
    f = [(u[0], "10.00", "2026-06-30 12:00:00") for u in BASE_USERS[1:]]
    got = gate(spark, june, forecasts=f + [("n1", None, "2026-06-30 12:00:00")])
    assert set(got) == {("nulls", "forecast_1m_usd")}
    f = [(u[0], "10.00", None) for u in BASE_USERS]
    assert set(gate(spark, june, forecasts=f)) == {("nulls", "calc_dt")}


@pytest.mark.parametrize("value,expected", [("-0.01", {("negative", "")}), ("0", set()),
                                            ("100000.01", {("ceiling", "")}),
                                            ("100000", set())])
def test_strict_bounds(spark, june, value, expected):
    f = [(u[0], "10.00", "2026-06-30 12:00:00") for u in BASE_USERS[1:]]
    assert set(gate(spark, june, forecasts=f + [("n1", value, "2026-06-30 12:00:00")])) == expected


def test_only_the_latest_row_is_checked(spark, june):
    f = [(u[0], "10.00", "2026-06-30 12:00:00") for u in BASE_USERS]
    assert gate(spark, june, forecasts=f + [("n1", "-5", "2026-06-01 00:00:00")]) == {}


def test_freshness_is_strict_to_the_microsecond(spark, june):
    assert set(gate(spark, june, now=dt.datetime(2026, 7, 1, 14, 0, 1))) == {("freshness", "")}
    assert gate(spark, june, now=dt.datetime(2026, 7, 1, 14, 0, 0)) == {}


def test_month_without_coefficients(spark, june):
    got = gate(spark, june, users=BASE_USERS + [SCORED_USERS[5]])
    assert set(got) == {("missing_month", "2026-05-01")}
    assert got[("missing_month", "2026-05-01")].sample_ids == ["n6"]


def test_month_built_from_no_buyers_lacks_a_fallback(spark, june):
    got = gate(spark, june, users=BASE_USERS + [SCORED_USERS[5]],
               extra_coefficients=[("2026-05-01", "", "", "", None, 0)])
    assert set(got) == {("missing_fallback", "2026-05-01")}


def test_higher_floor_removes_the_fallback(spark, june):
    assert set(gate(spark, june, min_buyers=4)) == {("missing_fallback", "2026-06-01")}


def test_samples_are_the_five_smallest_ids(spark, june):
    users = [(f"m{i}", "US", "25-34", "F", "2026-06-02 00:00:00") for i in range(7)]
    f = [(u[0], "-1", "2026-06-30 12:00:00") for u in users]
    got = gate(spark, june, users=users, forecasts=f)
    assert got[("negative", "")].n_bad == 7
    assert got[("negative", "")].sample_ids == ["m0", "m1", "m2", "m3", "m4"]


def test_sample_window_is_limited_before_the_shuffle(spark, june):
    batch = reports.quality_batch(b.users(spark, BASE_USERS),
                                  b.forecasts(spark, [("n1", "-1", "2026-06-30 12:00:00")]))
    coeffs = b.coefficients(spark, [("2026-06-01", "", "", "", "0.5", 500)])
    df = quality.row_checks(batch, coeffs, Params(now=NOW))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_time_differences_ignore_the_session_time_zone(spark):
    from cohortcast.functions.columns import micros_between, ntz_lit
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = spark.range(1).select(
            micros_between(ntz_lit("2026-03-08 04:00:00.250000"),
                           ntz_lit("2026-03-08 01:00:00")).alias("d"),
            micros_between(ntz_lit("2026-01-01 00:00:00"),
                           ntz_lit("2026-01-02 00:00:01")).alias("neg")).first()
        assert row.d == 3 * 3_600_000_000 + 250_000
        assert row.neg == -(86_400_000_000 + 1_000_000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_repeated_users_rows_count_per_copy(spark, june):
    users = BASE_USERS + [BASE_USERS[0]] * 2
    f = [(u[0], "10.00", "2026-06-30 12:00:00") for u in BASE_USERS[1:]]
    got = gate(spark, june, users=users, forecasts=f + [("n1", "-1", "2026-06-30 12:00:00")])
    assert got[("negative", "")].n_bad == 3
    assert got[("negative", "")].sample_ids == ["n1"]
    assert set(gate(spark, june, users=users, min_rows=7)) == set()
    assert set(gate(spark, june, users=users, min_rows=8)) == {("batch_size", "")}


def test_future_newest_time_passes_freshness(spark, june):
    f = [(u[0], "10.00", "2026-07-05 12:00:00") for u in BASE_USERS]
    assert gate(spark, june, forecasts=f) == {}
