"""Reports: coefficient learning and forecast scoring as single lazy plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.columns import literal_table, month_lit
from cohortcast.operators import cohorts, quality, scoring
from cohortcast.operators.coefficients import (attribute_subsets, coefficients_from_cube,
                                                segment_cube)
from cohortcast.operators.joins import broadcast_if_small, materialize
from cohortcast.settings import DIMENSIONS, month_start

ATTRS = list(DIMENSIONS)


def month_table(spark: SparkSession, kpis) -> DataFrame:
    """A one-column (kpi_dt) table of the distinct months that ``kpis`` name."""
    months = month_list(kpis)
    # A literal list of months: its size is the caller's, so it is broadcast.
    return F.broadcast(literal_table(spark, "kpi_dt", [m.isoformat() for m in months], "date"))


def month_list(kpis):
    """The distinct first days of the months that ``kpis`` (a date or a list) name."""
    if isinstance(kpis, (str,)) or not hasattr(kpis, "__iter__"):
        kpis = [kpis]
    return sorted({month_start(k) for k in kpis})


def clean_for_months(payments: DataFrame, kpis=None) -> DataFrame:
    """Clean payments, narrowed to the days that can count for ``kpis`` when
    the months are known up front. Later payments are left out before the
    shuffle by payment id, earlier ones after it."""
    completed = cohorts.completed_payments(payments)
    if kpis is None:
        return cohorts.dedupe_payments(completed)
    bounds = cohorts.payment_date_bounds(month_list(kpis))
    return cohorts.within_dates(cohorts.dedupe_payments(cohorts.dated_up_to(completed, bounds[1])), bounds)


def monthly_buyers(users: DataFrame, payments: DataFrame, months: DataFrame,
                   kpis=None, clean: DataFrame = None) -> DataFrame:
    """First-month buyers of every month in ``months``. ``clean`` may pass an
    already de-duplicated payment table (such as the one a payment stream
    maintains) instead of cleaning ``payments`` again."""
    cohort = cohorts.mature_cohorts(users, months)
    if clean is None:
        clean = clean_for_months(payments, kpis)
    elif kpis is not None:
        clean = cohorts.within_dates(clean, cohorts.payment_date_bounds(month_list(kpis)))
    revenue = cohorts.revenue_windows(cohort, clean)
    return cohorts.buyers_only(revenue)


def revenue_cube(users: DataFrame, payments: DataFrame, months: DataFrame,
                 kpis=None) -> DataFrame:
    """Buyer counts and revenue sums per segment for every month in ``months``;
    ``kpis`` lists the same months when they are known up front."""
    return segment_cube(monthly_buyers(users, payments, months, kpis), months)


def coefficient_table(users: DataFrame, payments: DataFrame, months: DataFrame,
                      kpis=None, clean: DataFrame = None) -> DataFrame:
    """Coefficient rows for every month in ``months``, in one pass over the
    payments: one de-duplication (none with a maintained ``clean`` table), one
    join and one eight-way grouping."""
    buyers = monthly_buyers(users, payments, months, kpis, clean)
    return coefficients_from_cube(segment_cube(buyers, months))


def coefficients_from_clean(users: DataFrame, clean: DataFrame, kpis) -> DataFrame:
    """Coefficient rows of the listed months from a maintained clean-payment
    table, which saves the whole-history de-duplication shuffle."""
    return coefficient_table(users, None, month_table(users.sparkSession, kpis), kpis, clean)


def coefficients_for(users: DataFrame, payments: DataFrame, kpis) -> DataFrame:
    """Coefficient rows of the listed months (any dates in them)."""
    months = month_table(users.sparkSession, kpis)
    return coefficient_table(users, payments, months, kpis)


def coefficient_report(users: DataFrame, payments: DataFrame, kpi) -> DataFrame:
    """Coefficients of KPI month ``kpi`` (any date in it), ordered by segment;
    roll-ups sort first because ``''`` does."""
    return coefficients_for(users, payments, kpi).orderBy(*ATTRS)


def cohort_conversion_cube(users: DataFrame, payments: DataFrame, kpi) -> DataFrame:
    """Cohort members, first-month buyers and conversion per segment."""
    months = month_table(users.sparkSession, kpi)
    cohort = cohorts.mature_cohorts(users, months)
    per_member = cohorts.revenue_windows(cohort, clean_for_months(payments, kpi), how="left")
    cube = (per_member.select("kpi_dt", *ATTRS, (F.col("rev_1m") > 0).alias("is_buyer"))
            .groupingSets(attribute_subsets(), "kpi_dt", *ATTRS)
            .agg(F.grouping_id().cast("int").alias("grouping_level"),
                 F.count("*").alias("members"),
                 F.count_if(F.coalesce(F.col("is_buyer"), F.lit(False))).alias("buyers")))
    return cube.select("kpi_dt", "grouping_level",
                       *[F.coalesce(F.col(a), F.lit("")).alias(a) for a in ATTRS],
                       "members", "buyers",
                       (F.col("buyers") / F.col("members")).cast("double").alias("conversion"))


def forecast_attributes(users: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Latest forecast of each known user with attributes and registration month."""
    batch = scoring.forecast_batch(scoring.latest_forecast(forecasts), users)
    return scoring.user_attributes(batch)


def listed_batch(users: DataFrame, forecasts: DataFrame) -> DataFrame:
    """The same rows with every copy of a users row listed."""
    return scoring.listed_batch(scoring.latest_forecast(forecasts), users)


def quality_batch(users: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Every forecast user's latest forecast, with attributes where known."""
    return scoring.forecast_batch(scoring.latest_forecast(forecasts), users)


def score_forecasts(users: DataFrame, forecasts: DataFrame, coefficients: DataFrame,
                    min_buyers: int) -> DataFrame:
    """Three-month forecasts from stored coefficients of each registration month."""
    attrs = forecast_attributes(users, forecasts)
    return scoring.score(attrs, scoring.reliable_segments(coefficients, min_buyers))


def forecast_report(users: DataFrame, payments: DataFrame, forecasts: DataFrame, kpi,
                    min_buyers: int) -> DataFrame:
    """Forecasts of users registered in ``kpi``'s month, scored with that
    month's coefficients computed inline from payments; ordered by user_id.

    The reliable computed segments are materialised once (a few hundred rows
    per month), counted and broadcast, so the user side is never shuffled on
    the segment key, whose all-users value every user shares.
    """
    coeffs = coefficients_for(users, payments, kpi)
    attrs = forecast_attributes(users, forecasts).where(F.col("reg_month") == month_lit(kpi))
    reliable = materialize(scoring.reliable_segments(coeffs, min_buyers))
    return scoring.score(attrs, reliable).orderBy("user_id")


def forecast_report_all_months(users: DataFrame, payments: DataFrame, forecasts: DataFrame,
                               min_buyers: int) -> DataFrame:
    """Every forecast user scored with coefficients recomputed for the user's
    own registration month. All months are learned in one pass.

    The users' latest forecasts are materialised once: they give both the
    list of months to learn and the rows to score, so the forecast history
    is reduced only once.
    """
    attrs = materialize(forecast_attributes(users, forecasts))
    months = broadcast_if_small(materialize(attrs.where(F.col("reg_month").isNotNull()).select(
        F.col("reg_month").alias("kpi_dt")).distinct()))
    coeffs = coefficient_table(users, payments, months)
    reliable = materialize(scoring.reliable_segments(coeffs, min_buyers))
    return scoring.score(attrs, reliable)


def gate_report(users: DataFrame, forecasts: DataFrame, coefficients: DataFrame, params) -> DataFrame:
    """The gate's failures for the latest forecasts of ``forecasts``."""
    return quality.gate_report(quality_batch(users, forecasts), coefficients, params)
