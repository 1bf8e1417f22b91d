"""Payment cleaning, matured cohorts and per-user revenue windows.

A KPI month K learns from the users who registered in
``[K - 5 months, K - 3 months)``: by K - 3 months + 89 days the youngest of
them has a full 90 days of payments. Revenue is counted on calendar days since
registration: days 0-30 are the first month, days 0-89 the first three.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.functions.columns import month_of
from cohortcast.settings import (COHORT_END_MONTHS, COHORT_START_MONTHS, COMPLETED_STATUS,
                                 DIMENSIONS, FIRST_MONTH_DAYS, THREE_MONTH_DAYS)

ATTRS = list(DIMENSIONS)


def completed_payments(payments: DataFrame) -> DataFrame:
    """Rows whose status is exactly ``completed``, with the payment's calendar date."""
    return (payments
            .where(F.col("status") == F.lit(COMPLETED_STATUS))
            .select("payment_id", "user_id", "amount",
                    F.col("created_at").cast("date").alias("pay_date")))


def dedupe_payments(completed: DataFrame) -> DataFrame:
    """One row per payment_id: the first by (pay_date, user_id, amount), NULLs last.

    Planned as ``row_number() == 1``, which Spark runs as a group limit on
    each map partition before the shuffle and again after it: a payment id
    repeated many times sends at most one row per partition across the
    network. The same function folds a new batch into an already clean
    table, because the survivor rule is a minimum.
    """
    w = Window.partitionBy("payment_id").orderBy(F.col("pay_date").asc_nulls_last(),
                                                 F.col("user_id").asc_nulls_last(),
                                                 F.col("amount").asc_nulls_last())
    return (completed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select("payment_id", "user_id", "amount", "pay_date"))


def clean_payments(payments: DataFrame) -> DataFrame:
    """Completed payments, filtered first and then de-duplicated by payment_id."""
    return dedupe_payments(completed_payments(payments))


def daily_revenue(clean: DataFrame) -> DataFrame:
    """Revenue per (user_id, pay_date). Pre-aggregating before the cohort join
    bounds every user, even an account that owns a large share of all
    payments, to one row per calendar day."""
    return (clean.where(F.col("user_id").isNotNull())
            .groupBy("user_id", "pay_date")
            .agg(F.sum("amount").alias("amount")))


def registrations(users: DataFrame) -> DataFrame:
    """Users with their registration date and month; repeats kept."""
    reg_date = F.col("registered_at").cast("date")
    return users.select("user_id", *ATTRS, reg_date.alias("reg_date"),
                        month_of(reg_date).alias("reg_month"))


def mature_cohorts(users: DataFrame, kpi_months: DataFrame) -> DataFrame:
    """Cohort rows of every KPI month listed in ``kpi_months`` (column kpi_dt).

    A user registered in month M belongs to the cohorts of M + 4 and M + 5
    months, so each users row is expanded to those two candidates and kept
    where the month was requested. ``kpi_months`` holds calendar months (a
    semi join needs no de-duplication); callers hint its broadcast, either
    because it is a literal list or after counting it.
    """
    reg = registrations(users).where(F.col("reg_date").isNotNull())
    candidates = reg.select(
        "user_id", *ATTRS, "reg_date",
        F.explode(F.array(*[F.add_months("reg_month", n)
                            for n in range(COHORT_END_MONTHS + 1, COHORT_START_MONTHS + 1)]))
        .alias("kpi_dt"))
    months = kpi_months.select("kpi_dt")
    return (candidates.join(months, "kpi_dt", "left_semi")
            .select("kpi_dt", "user_id", *ATTRS, "reg_date"))


def payment_date_bounds(kpi_months):
    """The calendar days on which a payment can count for any of the KPI
    months ``kpi_months`` (a list of first days): from the earliest cohort
    start to the last registration day of the latest cohort plus 89 days."""
    lo = min(kpi_months)
    hi = max(kpi_months)
    start = _add_months(lo, -COHORT_START_MONTHS)
    last_reg = _add_months(hi, -COHORT_END_MONTHS) - dt.timedelta(days=1)
    return start, last_reg + dt.timedelta(days=THREE_MONTH_DAYS[1])


def _add_months(d, n):
    m = d.month - 1 + n
    return dt.date(d.year + m // 12, m % 12 + 1, 1)


def dated_up_to(completed: DataFrame, last: dt.date) -> DataFrame:
    """Completed payments up to a day. The earliest date of a payment id wins, so
    this may come before de-duplication: an id loses its survivor only if that
    lies after ``last`` too."""
    return completed.where(F.col("pay_date") <= F.lit(last.isoformat()).cast("date"))


def within_dates(clean: DataFrame, bounds) -> DataFrame:
    """Clean payments dated within ``bounds``. Applied after de-duplication,
    so the survivor of every payment id is unchanged; for buyer-based outputs
    this drops only payments that no revenue window can count."""
    lo, hi = bounds
    return clean.where(F.col("pay_date").between(F.lit(lo.isoformat()).cast("date"),
                                                 F.lit(hi.isoformat()).cast("date")))


def revenue_windows(cohort: DataFrame, clean: DataFrame, how: str = "inner") -> DataFrame:
    """First-month and three-month revenue per (kpi_dt, user_id, attributes).

    Each cohort row counts its payments against its own reg_date, so a users
    row repeated n times counts every payment n times. Identical cohort rows
    are first collapsed into one row with their count ``n``, and amounts are
    weighted by it: however many copies a row has, it joins as one row. A
    window with no payment sums to NULL. ``how="left"`` keeps cohort rows
    without payments.
    """
    daily = daily_revenue(clean)
    offset = F.datediff("pay_date", "reg_date")
    lo1, hi1 = FIRST_MONTH_DAYS
    lo3, hi3 = THREE_MONTH_DAYS
    weighted = cohort.groupBy("kpi_dt", "user_id", *ATTRS, "reg_date").agg(
        F.count("*").alias("_copies"))
    joined = weighted.join(daily, "user_id", how)
    amount = F.col("amount") * F.col("_copies")
    return (joined.groupBy("kpi_dt", "user_id", *ATTRS)
            .agg(F.sum(F.when(offset.between(lo1, hi1), amount)).alias("rev_1m"),
                 F.sum(F.when(offset.between(lo3, hi3), amount)).alias("rev_3m"))
            .select("kpi_dt", "user_id", *ATTRS,
                    F.col("rev_1m").cast("decimal(28,2)").alias("rev_1m"),
                    F.col("rev_3m").cast("decimal(28,2)").alias("rev_3m")))


def buyers_only(revenue: DataFrame) -> DataFrame:
    """Cohort users with positive first-month revenue. NULL, zero and negative
    (refunds cancelling the month) all drop out of both sides of the ratio."""
    return revenue.where(F.col("rev_1m") > 0)
