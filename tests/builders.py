"""Small made-up tables for tests, with the same schemas as the real inputs."""

import datetime as dt
from decimal import Decimal

from cohortcast.sources import schemas
from cohortcast.sources.readers import typed_payments, typed_users


def users(spark, rows):
    """rows: (user_id, country, age_group, gender, registered_at text)."""
    return typed_users(spark.createDataFrame(rows, schemas.RAW_USERS))


def payments(spark, rows):
    """rows: (payment_id, user_id, amount, status, created_at text)."""
    fixed = [(p, u, None if a is None else Decimal(str(a)), s, c) for p, u, a, s, c in rows]
    return typed_payments(spark.createDataFrame(fixed, schemas.RAW_PAYMENTS))


def forecasts(spark, rows):
    """rows: (user_id, forecast text or None, calc_dt text or None)."""
    fixed = [(u, None if f is None else Decimal(str(f)),
              None if t is None else dt.datetime.fromisoformat(t)) for u, f, t in rows]
    return spark.createDataFrame(fixed, schemas.FORECASTS)


def coefficients(spark, rows):
    """rows: (kpi_dt text, country, age_group, gender, coeff text or None, buyers)."""
    fixed = [(dt.date.fromisoformat(k), c, a, g, None if v is None else Decimal(str(v)), b)
             for k, c, a, g, v, b in rows]
    return spark.createDataFrame(fixed, schemas.COEFFICIENTS)


def stored(spark, rows):
    """rows: (user_id, f1, coeff, f3, updated_at text in UTC)."""
    fixed = [(u, None if f1 is None else Decimal(str(f1)), None if c is None else Decimal(str(c)),
              None if f3 is None else Decimal(str(f3)),
              dt.datetime.fromisoformat(t).replace(tzinfo=dt.timezone.utc))
             for u, f1, c, f3, t in rows]
    return spark.createDataFrame(fixed, schemas.USER_FORECASTS)


# Cohort fixture of KPI month 2026-06-01, worked out by hand.
COHORT_USERS = [
    ("u1", "US", "25-34", "F", "2026-01-01 23:59:00"),   # first cohort day
    ("u2", "US", "18-24", "M", "2026-02-28 10:00:00"),   # last cohort day
    ("u3", "DE", "25-34", "F", "2026-01-15 00:00:00"),   # ordinary buyer
    ("u4", "DE", "18-24", "M", "2026-01-20"),            # first pays after day 30
    ("u5", "US", "25-34", "F", "2026-03-01 00:00:00"),   # one day too late
    ("u6", "US", "25-34", "F", "2025-12-31T23:59:00"),   # one day too early
    ("u7", "DE", "18-24", "M", "2026-02-10 00:00:00.000000"),  # first month nets to zero
]

COHORT_PAYMENTS = [
    ("p1", "u1", 60, "completed", "2026-01-01 00:01:00"),    # day 0, before sign-up time
    ("p1", "u1", 60, "completed", "2026-01-01 00:01:00"),    # exact double import
    ("p2", "u1", 40, "completed", "2026-01-31 23:59:00"),    # day 30
    ("p3", "u1", 30, "completed", "2026-02-01 00:00:00"),    # day 31
    ("p4", "u1", 50, "completed", "2026-03-31 23:59:00"),    # day 89
    ("p5", "u1", 999, "completed", "2026-04-01 00:00:00"),   # day 90
    ("p6", "u1", 999, "completed", "2025-12-31 23:59:00"),   # day -1
    ("p7", "u2", 50, "failed", "2026-02-28 11:00:00"),       # failed retry first
    ("p7", "u2", 50, "completed", "2026-02-28 12:00:00"),    # counts
    ("p8", "u2", 20, "completed", "2026-04-09 00:00:00"),    # day 40
    ("p9", "u3", 50, "completed", "2026-01-15 00:00:00"),    # day 0
    ("p10", "u3", 10, "completed", "2026-03-01 00:00:00"),   # day 45
    ("p11", "u3", 999, "failed", "2026-01-16 00:00:00"),     # wrong status
    ("p12", "u4", 500, "completed", "2026-03-01 00:00:00"),  # day 40, not a buyer
    ("p13", "u5", 999, "completed", "2026-03-01 00:00:00"),  # outside the cohort
    ("p14", "u6", 999, "completed", "2025-12-31 23:59:00"),  # outside the cohort
    ("p15", "u7", 25, "completed", "2026-02-10 00:00:00"),   # day 0
    ("p16", "u7", -25, "completed", "2026-02-11 00:00:00"),  # refund
]

# (country, age_group, gender, coefficient, buyers) of the hand-worked report.
COHORT_REPORT = [
    ("", "", "", "0.5500", 3), ("", "", "F", "0.6000", 2), ("", "", "M", "0.4000", 1),
    ("", "18-24", "", "0.4000", 1), ("", "18-24", "M", "0.4000", 1),
    ("", "25-34", "", "0.6000", 2), ("", "25-34", "F", "0.6000", 2),
    ("DE", "", "", "0.2000", 1), ("DE", "", "F", "0.2000", 1), ("DE", "25-34", "", "0.2000", 1),
    ("DE", "25-34", "F", "0.2000", 1), ("US", "", "", "0.6667", 2), ("US", "", "F", "0.8000", 1),
    ("US", "", "M", "0.4000", 1), ("US", "18-24", "", "0.4000", 1),
    ("US", "18-24", "M", "0.4000", 1), ("US", "25-34", "", "0.8000", 1),
    ("US", "25-34", "F", "0.8000", 1),
]
