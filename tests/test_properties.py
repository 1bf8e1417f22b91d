"""Random small inputs, with NULLs, ties and copies, against brute force."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortcast.operators import cohorts, scoring
from tests import builders as b

IDS = st.sampled_from(["a", "b", "c", None])
DAYS = st.one_of(st.none(), st.integers(0, 3).map(lambda d: f"2026-01-0{d + 1} 1{d}:00:00"))
AMOUNTS = st.one_of(st.none(), st.sampled_from(["-1.00", "0.00", "5.00", "7.50"]))
STATUS = st.sampled_from(["completed", "completed", "Completed", "failed", None])
PAYMENT = st.tuples(st.sampled_from(["p1", "p2", "p3"]), IDS, AMOUNTS, STATUS, DAYS)
FORECAST = st.tuples(st.sampled_from(["u1", "u2"]), AMOUNTS,
                     st.one_of(st.none(), st.sampled_from(["2026-06-01 00:00:00",
                                                           "2026-06-02 00:00:00"])))
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _nulls_last(v):
    return (v is None, v if v is not None else 0)


def _dedupe(rows):
    best = {}
    for pid, uid, amount, status, created in rows:
        if status != "completed":
            continue
        day = None if created is None else dt.date.fromisoformat(created[:10])
        amt = None if amount is None else Decimal(amount)
        key = (_nulls_last(day), (uid is None, uid or ""), _nulls_last(amt))
        if pid not in best or key < best[pid][0]:
            best[pid] = (key, (pid, uid, amt, day))
    return sorted(v for _, v in best.values())


def _latest(rows):
    best = {}
    for uid, amount, calc in rows:
        t = None if calc is None else dt.datetime.fromisoformat(calc)
        f = None if amount is None else Decimal(amount)
        key = (t is None, t or dt.datetime.min, f is not None, f or Decimal(0))
        if uid not in best or key > best[uid][0]:
            best[uid] = (key, (uid, f, t))
    return sorted(v for _, v in best.values())


@SETTINGS
@given(st.lists(PAYMENT, max_size=10))
def test_clean_payments_equal_brute_force(spark, rows):
    got = sorted(tuple(r) for r in cohorts.clean_payments(b.payments(spark, rows)).collect())
    assert got == _dedupe(rows)


@SETTINGS
@given(st.lists(FORECAST, max_size=10))
def test_latest_forecast_equals_brute_force(spark, rows):
    got = sorted(tuple(r) for r in scoring.latest_forecast(b.forecasts(spark, rows)).collect())
    assert got == _latest(rows)
