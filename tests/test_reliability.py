"""Reliability, history, accounts and the revenue model on rows worked out by hand."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from cohortcast.operators import accounts, forecast_versions, reliability
from cohortcast.operators.first_month_model import first_month_revenue
from cohortcast.sources import schemas
from tests import builders as b

JUNE, APRIL = dt.date(2026, 6, 1), dt.date(2026, 4, 1)
BUYERS = "kpi_dt date, country string, age_group string, gender string, rev_1m decimal(28,2), rev_3m decimal(28,2)"


def _buyers(spark, rows):
    return spark.createDataFrame([(k, c, "18-24", "F", Decimal(x), Decimal(y)) for k, c, x, y in rows], BUYERS)


def test_error_and_shift_of_coefficients(spark):
    rows = _buyers(spark, [(JUNE, "US", 10, 10), (JUNE, "US", 30, 50), (JUNE, "DE", 20, 20), (JUNE, "DE", 5, 5), (JUNE, "FR", 7, 9)])
    found = {(r.grouping_level, r.country): r for r in reliability.coefficient_reliability(rows).collect()}
    us, de, fr, total = (found[k] for k in ((0, "US"), (0, "DE"), (0, "FR"), (7, "")))
    # US: ratio 1.5, residuals -5 and 5, so sqrt(2 * 50) / 40; without either buyer the ratio is 5/3 or 1.
    assert (us.buyers, us.coeff_1m_to_3m) == (2, Decimal("0.5000"))
    assert us.std_error == pytest.approx(0.25) and us.max_shift == pytest.approx(0.5)
    assert (de.std_error, de.max_shift) == (0, 0) and (fr.std_error, fr.max_shift) == (None, None)
    assert (total.buyers, total.coeff_1m_to_3m) == (5, Decimal("0.3056"))  # 94 / 72 - 1
    assert len(found) == 16 and reliability.coefficient_reliability(rows.limit(0)).count() == 0


def test_change_of_growth_is_explained_in_full(spark):
    rows = [(APRIL, "US", 60, 90), (APRIL, "DE", 40, 44), (JUNE, "US", 20, 36), (JUNE, "FR", 20, 22), (JUNE, None, 10, 10)]
    found = {r.country: r for r in reliability.coefficient_change(_buyers(spark, rows), "2026-04-01", "2026-06-30").collect()}
    assert {c: (r.old_buyers, r.new_buyers) for c, r in found.items()} == {"US": (1, 1), "DE": (1, 0), "FR": (0, 1), None: (0, 1)}
    assert found["US"].growth_effect == pytest.approx((0.8 - 0.5) * (0.6 + 0.4) / 2)
    assert found["DE"].new_growth == found["DE"].old_growth and found["DE"].new_share == 0
    assert sum(r.mix_effect + r.growth_effect for r in found.values()) == pytest.approx(68 / 50 - 134 / 100)
    assert reliability.coefficient_change(_buyers(spark, rows[:2]), APRIL, JUNE).count() == 0


def test_history_has_no_gaps_and_runs_add_up(spark):
    rows = [("a", "10", "2026-06-01 10:00:00"), ("a", "10", "2026-06-01 10:00:00"), ("a", "12", "2026-06-01 10:00:00"),
            ("a", None, "2026-06-01 10:30:00"), ("a", "8", "2026-06-02 09:00:00"), ("a", "99", None), ("b", "-4", "2026-06-02 09:59:59"),
            ("c", "5", "2026-06-02 09:00:00")]
    best = spark.createDataFrame([("a", Decimal("0.5")), ("b", None)], "user_id string, coeff_1m_to_3m decimal(12,4)")
    time = lambda text: dt.datetime.fromisoformat(f"2026-06-{text}")
    found = forecast_versions.forecast_history(b.forecasts(spark, rows), best).orderBy("user_id", "valid_from").collect()
    assert [(r.user_id, r.valid_from, r.valid_to, r.forecast_3m_usd) for r in found] == [
        ("a", time("01 10:00"), time("01 10:30"), Decimal("18.00")), ("a", time("01 10:30"), time("02 09:00"), None),
        ("a", time("02 09:00"), None, Decimal("12.00")), ("b", time("02 09:59:59"), None, None)]
    runs = forecast_versions.model_run_impact(b.forecasts(spark, rows)).orderBy("run_hour").collect()
    assert [tuple(r) for r in runs] == [(time("01 10:00"), 1, 1, 0, 0, 0, Decimal("12.000000")), (time("02 09:00"), 3, 2, 0, 1, 1, Decimal("-3.000000"))]


def test_one_usable_row_per_account(spark):
    rows = [("a", " us ", "", None, "2026-02-01"), ("a", "DE", "18-24", "F", "2026-01-05T10:00:00"), ("a", "de", "18-24 ", "f", "2026-01-05 10:00:00"),
            ("a", "AT", "45+", "M", None), ("b", "US", "x", "F", None), ("b", "US", "x", "F", None), ("A", " ", "é", "m", "2026-01-01")]
    raw = spark.createDataFrame(rows, schemas.RAW_USERS)
    assert {tuple(r)[:4] for r in accounts.clean_users(raw.union(raw)).collect()} == {("a", "DE", "18-24", "F"), ("A", "UNKNOWN", "É", "M")}
    assert [tuple(r) for r in accounts.unregistered_accounts(raw).collect()] == [rows[4]] * 2


def test_the_revenue_model_learns_only_from_the_past(spark):
    pick = random.Random(9)
    users, paid = [], []
    for i in range(400):
        day = dt.date(2026, 1, 1) + dt.timedelta(days=pick.randrange(150))
        users.append((f"u{i}", pick.choice(["US", "DE"]), "18-24", "F", day.isoformat()))
        paid += [(f"p{i}-{n}", f"u{i}", 5 + i % 40, "completed", (day + dt.timedelta(days=3 * n)).isoformat()) for n in range(11)]
    later = [p for p in paid if p[4] >= "2026-05-01"]
    later += [("p0-0", "u1", 1000, "completed", "2026-05-02"), ("new", "u2", 999, "completed", "2026-05-01")]
    run = lambda rows: {r.user_id: r.forecast_1m_usd for r in first_month_revenue(b.users(spark, users), b.payments(spark, rows), "2026-05-20", trees=5).collect()}
    known = run([p for p in paid if p[4] < "2026-05-01"])
    assert known == run([p for p in paid if p[4] < "2026-05-01"] + later)
    assert set(known) == {u[0] for u in users if u[4][:7] == "2026-04"}
    for user, usd in known.items():  # everybody pays every third day
        actual = 11 * (5 + int(user[1:]) % 40)
        assert actual / 3 < usd < actual * 3
    assert first_month_revenue(b.users(spark, users[:1]), b.payments(spark, []), "2025-01-01").count() == 0
