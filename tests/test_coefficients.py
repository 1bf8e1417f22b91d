"""Coefficient learning on a hand-worked cohort."""

import datetime as dt
from decimal import Decimal

import pytest

from cohortcast.operators import cohorts
from cohortcast.plans import reports
from tests import builders as b


@pytest.fixture()
def inputs(spark):
    return b.users(spark, b.COHORT_USERS), b.payments(spark, b.COHORT_PAYMENTS)


def _report(df):
    return [(r.country, r.age_group, r.gender,
             None if r.coeff_1m_to_3m is None else str(r.coeff_1m_to_3m), r.buyers)
            for r in df.collect()]


def test_revenue_windows_by_day_offset(spark, inputs):
    users, payments = inputs
    months = reports.month_table(spark, "2026-06-01")
    rev = cohorts.revenue_windows(cohorts.mature_cohorts(users, months),
                                  cohorts.clean_payments(payments))
    got = {r.user_id: (r.rev_1m, r.rev_3m) for r in rev.collect()}
    assert got == {"u1": (Decimal("100.00"), Decimal("180.00")),
                   "u2": (Decimal("50.00"), Decimal("70.00")),
                   "u3": (Decimal("50.00"), Decimal("60.00")),
                   "u4": (None, Decimal("500.00")),
                   "u7": (Decimal("0.00"), Decimal("0.00"))}


def test_report_matches_hand_worked_rows_in_order(spark, inputs):
    users, payments = inputs
    got = _report(reports.coefficient_report(users, payments, "2026-06-01"))
    assert got == [tuple(r) for r in b.COHORT_REPORT]


def test_any_date_in_the_month_names_the_month(spark, inputs):
    users, payments = inputs
    a = _report(reports.coefficient_report(users, payments, "2026-06-17"))
    assert a == [tuple(r) for r in b.COHORT_REPORT]


def test_empty_cohort_yields_the_all_users_row(spark, inputs):
    users, payments = inputs
    rows = reports.coefficient_report(users, payments, "2020-01-01").collect()
    assert [tuple(r) for r in rows] == [(dt.date(2020, 1, 1), "", "", "", None, 0)]


def test_buyer_counts_add_up_at_every_level(spark, inputs):
    users, payments = inputs
    cube = reports.revenue_cube(users, payments, reports.month_table(spark, "2026-06-01"))
    per_level = {}
    for r in cube.collect():
        per_level.setdefault(r.grouping_level, 0)
        per_level[r.grouping_level] += r.buyers
    assert set(per_level) == set(range(8))
    assert set(per_level.values()) == {3}


def test_ratio_of_sums_is_rounded_once(spark):
    users = b.users(spark, [("x", "US", "25-34", "F", "2026-01-10 00:00:00")])
    payments = b.payments(spark, [
        ("a", "x", "100000.00", "completed", "2026-01-10 00:00:00"),
        ("b", "x", "12344.96", "completed", "2026-03-01 00:00:00"),
    ])
    rows = reports.coefficient_report(users, payments, "2026-06-01").collect()
    assert {r.coeff_1m_to_3m for r in rows} == {Decimal("0.1234")}


def test_duplicates_and_row_order_change_nothing(spark, inputs):
    users, payments = inputs
    doubled = payments.unionByName(payments).orderBy("created_at", ascending=False)
    a = _report(reports.coefficient_report(users, doubled, "2026-06-01"))
    assert a == [tuple(r) for r in b.COHORT_REPORT]


def test_payment_bounds_cover_both_cohort_months():
    lo, hi = cohorts.payment_date_bounds([dt.date(2026, 6, 1)])
    assert lo == dt.date(2026, 1, 1)
    assert hi == dt.date(2026, 2, 28) + dt.timedelta(days=89)


def test_coefficients_from_a_clean_table_equal_the_full_build(spark, data_root):
    import os

    from cohortcast.sources.readers import InputFolder
    from tests.compare import rows_of
    t = InputFolder(spark, os.path.join(data_root, "odd"))
    kpis = ["2026-04-01", "2026-06-01"]
    clean = cohorts.clean_payments(t.payments())
    a = reports.coefficients_from_clean(t.users(), clean, kpis)
    b_ = reports.coefficients_for(t.users(), t.payments(), kpis)
    assert rows_of(a) == rows_of(b_)


def test_repeated_users_rows_count_every_payment_per_copy(spark):
    users = b.users(spark, b.COHORT_USERS + [b.COHORT_USERS[0]] * 2)
    payments = b.payments(spark, b.COHORT_PAYMENTS)
    months = reports.month_table(spark, "2026-06-01")
    rev = cohorts.revenue_windows(cohorts.mature_cohorts(users, months),
                                  cohorts.clean_payments(payments))
    got = {r.user_id: (r.rev_1m, r.rev_3m) for r in rev.collect()}
    assert got["u1"] == (Decimal("300.00"), Decimal("540.00"))
    assert got["u3"] == (Decimal("50.00"), Decimal("60.00"))
