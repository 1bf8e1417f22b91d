"""Every query as a function of ``(spark, data_dir, **parameters)``.

``data_dir`` is a folder holding ``users``, ``payments``, ``forecast_1m``,
``coefficients`` and ``user_forecast_3m`` as Parquet. Parameters default to
the June 2026 KPI month, a run time of 2026-07-01 00:00 and the production
thresholds. Queries that write work on a fresh folder under the session's
shared checkpoint folder, seeded from ``data_dir``, and return what they read
back after the run.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.columns import month_lit
from cohortcast.operators import (audits, cohorts, forecast_versions, outlook, quality,
                                  reliability, scoring, sensitivity)
from cohortcast.operators.coefficients import key_violations
from cohortcast.operators.first_month_model import first_month_revenue
from cohortcast.operators.joins import materialize
from cohortcast.plans import catchup, jobs, reports
from cohortcast.settings import Params, as_datetime
from cohortcast.sources import export, schemas
from cohortcast.sources.readers import InputFolder
from cohortcast.sources.versioned import VersionedTable, new_work_dir

log = logging.getLogger(__name__)

KPI = "2026-06-01"
NOW = "2026-07-01 00:00:00"
# Cleaned tables that stand in for the raw exports where a job has to get past its checks.
VERIFIED = {"users": "verified_users", "forecast_1m": "verified_forecasts"}
BACKFILL_MONTHS = ("2026-01-01", "2026-02-01", "2026-03-01", "2026-04-01", "2026-05-01",
                   "2026-06-01")


def params_from(now=NOW, min_rows=1, max_usd=100_000.0, stale_hours=26.0, min_buyers=100) -> Params:
    """Gate and scoring parameters from plain values."""
    return Params(min_buyers=min_buyers, max_usd=max_usd, stale_hours=stale_hours,
                  min_rows=min_rows, now=as_datetime(now))


# ---------------------------------------------------------------- inputs

def typed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with the registration text parsed as wall-clock time; repeats kept."""
    return InputFolder(spark, data_dir).users()


def typed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with the payment-time text parsed as wall-clock time; copies kept."""
    return InputFolder(spark, data_dir).payments()


# ---------------------------------------------------------------- cohorts

def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed payments, one per payment id, with the payment's calendar date."""
    return cohorts.clean_payments(InputFolder(spark, data_dir).payments())


def mature_cohort(spark: SparkSession, data_dir: str, kpi=KPI) -> DataFrame:
    """Users registered in the two-month cohort that matured for KPI month ``kpi``."""
    months = reports.month_table(spark, kpi)
    return cohorts.mature_cohorts(InputFolder(spark, data_dir).users(), months)


def _revenue(spark, data_dir, kpi):
    t = InputFolder(spark, data_dir)
    cohort = cohorts.mature_cohorts(t.users(), reports.month_table(spark, kpi))
    return cohorts.revenue_windows(cohort, cohorts.clean_payments(t.payments()))


def user_revenue_windows(spark: SparkSession, data_dir: str, kpi=KPI) -> DataFrame:
    """First-month and three-month revenue of each cohort user with clean payments."""
    return _revenue(spark, data_dir, kpi).drop("kpi_dt")


def first_month_buyers(spark: SparkSession, data_dir: str, kpi=KPI) -> DataFrame:
    """Cohort users with positive first-month revenue, the base of every coefficient."""
    return cohorts.buyers_only(_revenue(spark, data_dir, kpi)).drop("kpi_dt")


# ---------------------------------------------------------------- coefficients

def coefficient_report(spark: SparkSession, data_dir: str, kpi=KPI) -> DataFrame:
    """Growth coefficients of KPI month ``kpi`` for every segment of the cube."""
    t = InputFolder(spark, data_dir)
    return reports.coefficient_report(t.users(), t.payments(), kpi)


def segment_revenue_cube(spark: SparkSession, data_dir: str, kpi=KPI) -> DataFrame:
    """Buyers and summed revenues per segment at each of the eight levels."""
    t = InputFolder(spark, data_dir)
    return reports.revenue_cube(t.users(), t.payments(), reports.month_table(spark, kpi), kpi)


def cohort_conversion_cube(spark: SparkSession, data_dir: str, kpi=KPI) -> DataFrame:
    """Cohort members, first-month buyers and conversion per segment."""
    t = InputFolder(spark, data_dir)
    return reports.cohort_conversion_cube(t.users(), t.payments(), kpi)


def coefficient_key_violations(spark: SparkSession, data_dir: str, kpi=KPI) -> DataFrame:
    """Keys that the new coefficient rows of ``kpi`` would repeat."""
    t = InputFolder(spark, data_dir)
    rows = reports.coefficients_for(t.users(), t.payments(), kpi)
    return key_violations(rows, schemas.COEFFICIENT_KEY)


def reliable_segments(spark: SparkSession, data_dir: str, min_buyers=100, month=None) -> DataFrame:
    """Stored coefficient rows with at least ``min_buyers`` buyers."""
    return scoring.reliable_segments(InputFolder(spark, data_dir).coefficients(), min_buyers, month)


# ---------------------------------------------------------------- scoring

def latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest one-month forecast."""
    return scoring.latest_forecast(InputFolder(spark, data_dir).forecasts())


def forecast_user_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest forecast of each known user with attributes and registration month."""
    t = InputFolder(spark, data_dir)
    return scoring.user_attributes(reports.listed_batch(t.users(), t.forecasts()))


def quality_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the gate validates: every forecast user's latest forecast and attributes."""
    t = InputFolder(spark, data_dir)
    return reports.listed_batch(t.users(), t.forecasts()).drop("_known")


def segment_candidates(spark: SparkSession, data_dir: str, min_buyers=100) -> DataFrame:
    """Every reliable stored segment that could score each users row."""
    t = InputFolder(spark, data_dir)
    attrs = scoring.user_attributes(reports.listed_batch(t.users(), t.forecasts()))
    reliable = scoring.reliable_segments(t.coefficients(), min_buyers)
    return scoring.candidates(attrs, reliable).drop("forecast_1m_usd", "_m")


def best_segment(spark: SparkSession, data_dir: str, min_buyers=100) -> DataFrame:
    """The one segment that scores each user."""
    t = InputFolder(spark, data_dir)
    attrs = reports.forecast_attributes(t.users(), t.forecasts())
    reliable = scoring.reliable_segments(t.coefficients(), min_buyers)
    return scoring.best_segments(scoring.candidates(attrs, reliable)).drop("forecast_1m_usd")


def score_forecasts(spark: SparkSession, data_dir: str, min_buyers=100) -> DataFrame:
    """Three-month forecasts from the stored coefficients of each registration month."""
    t = InputFolder(spark, data_dir)
    return reports.score_forecasts(t.users(), t.forecasts(), t.coefficients(), min_buyers)


def forecast_report(spark: SparkSession, data_dir: str, kpi=KPI, min_buyers=100) -> DataFrame:
    """Forecasts of one month's registrants with coefficients computed from payments."""
    t = InputFolder(spark, data_dir)
    return reports.forecast_report(t.users(), t.payments(), t.forecasts(), kpi, min_buyers)


def forecast_report_all_months(spark: SparkSession, data_dir: str, min_buyers=100) -> DataFrame:
    """Forecasts of every user with coefficients recomputed per registration month."""
    t = InputFolder(spark, data_dir)
    return reports.forecast_report_all_months(t.users(), t.payments(), t.forecasts(), min_buyers)


# ---------------------------------------------------------------- quality gate

def _batch(spark, data_dir):
    t = InputFolder(spark, data_dir)
    return reports.quality_batch(t.users(), t.forecasts())


def _row_check(spark, data_dir, check, **kw):
    by_month = check in ("missing_month", "missing_fallback")
    coeffs = InputFolder(spark, data_dir).coefficients() if by_month else None
    return quality.row_checks(_batch(spark, data_dir), coeffs, params_from(**kw), checks=(check,))


def check_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate check: NULLs in the six columns scoring needs."""
    return _row_check(spark, data_dir, "nulls")


def check_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate check: forecast users without a registration month."""
    return _row_check(spark, data_dir, "orphans")


def check_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate check: negative latest forecasts."""
    return _row_check(spark, data_dir, "negative")


def check_ceiling(spark: SparkSession, data_dir: str, max_usd=100_000.0) -> DataFrame:
    """Gate check: latest forecasts above ``max_usd``."""
    return _row_check(spark, data_dir, "ceiling", max_usd=max_usd)


def check_missing_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate check: registration months with no stored coefficients."""
    return _row_check(spark, data_dir, "missing_month")


def check_missing_fallback(spark: SparkSession, data_dir: str, min_buyers=100) -> DataFrame:
    """Gate check: months without a reliable all-users coefficient."""
    return _row_check(spark, data_dir, "missing_fallback", min_buyers=min_buyers)


def check_freshness(spark: SparkSession, data_dir: str, now=NOW, stale_hours=26.0) -> DataFrame:
    """Gate check: the newest forecast is older than ``stale_hours`` at ``now``."""
    batch = _batch(spark, data_dir)
    return quality.freshness_check(batch, params_from(now=now, stale_hours=stale_hours))


def check_batch_size(spark: SparkSession, data_dir: str, min_rows=1) -> DataFrame:
    """Gate check: fewer than ``min_rows`` rows in the batch."""
    batch = _batch(spark, data_dir)
    return quality.batch_size_check(batch, params_from(min_rows=min_rows))


def batch_summary(spark: SparkSession, data_dir: str, now=NOW) -> DataFrame:
    """Size and freshness of the gate's batch."""
    batch = _batch(spark, data_dir)
    return quality.batch_summary(batch, params_from(now=now).now)


def coefficient_coverage(spark: SparkSession, data_dir: str, min_buyers=100) -> DataFrame:
    """Stored coefficient rows and fallback per registration month of the batch."""
    batch, coeffs = _batch(spark, data_dir), InputFolder(spark, data_dir).coefficients()
    return quality.coefficient_coverage(batch, coeffs, min_buyers)


def quality_gate_report(spark: SparkSession, data_dir: str, now=NOW, min_rows=1,
                        max_usd=100_000.0, stale_hours=26.0, min_buyers=100) -> DataFrame:
    """Every failure of the gate; no rows means the hourly job may write."""
    batch, coeffs = _batch(spark, data_dir), InputFolder(spark, data_dir).coefficients()
    return quality.gate_report(batch, coeffs, params_from(now, min_rows, max_usd, stale_hours,
                                                      min_buyers))


def quality_gate(spark: SparkSession, data_dir: str, now=NOW, min_rows=1, max_usd=100_000.0,
                 stale_hours=26.0, min_buyers=100) -> DataFrame:
    """How many users can be forecast; fails with every failure of the gate if there is one."""
    t = InputFolder(spark, data_dir, names=VERIFIED)
    batch = materialize(reports.quality_batch(t.users(), t.forecasts()))
    n = quality.require_quality(batch, t.coefficients(),
                                params_from(now, min_rows, max_usd, stale_hours, min_buyers))
    return spark.range(1).select(F.lit(n).cast("bigint").alias("users_to_forecast"))


# ---------------------------------------------------------------- reliability and history

def coefficient_reliability(spark: SparkSession, data_dir: str, kpi=KPI) -> DataFrame:
    """Standard error and largest single-buyer shift of every segment's coefficient."""
    t = InputFolder(spark, data_dir, names=VERIFIED)
    buyers = reports.monthly_buyers(t.users(), t.payments(), reports.month_table(spark, kpi), kpi)
    return reliability.coefficient_reliability(materialize(buyers))


def coefficient_change_explained(spark: SparkSession, data_dir: str, old="2026-04-01",
                                 new=KPI) -> DataFrame:
    """How much of the all-users growth's change is a new mix of buyers, and how much new growth."""
    t, kpis = InputFolder(spark, data_dir, names=VERIFIED), [old, new]
    buyers = reports.monthly_buyers(t.users(), t.payments(), reports.month_table(spark, kpis), kpis)
    return reliability.coefficient_change(materialize(buyers), old, new)


def forecast_history(spark: SparkSession, data_dir: str, min_buyers=100) -> DataFrame:
    """Every scored user's three-month forecast after each model run, with its period."""
    t = InputFolder(spark, data_dir)
    scores = reports.score_forecasts(t.users(), t.forecasts(), t.coefficients(), min_buyers)
    return forecast_versions.forecast_history(t.forecasts(), scores)


def model_run_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each hour's run of the one-month model changed."""
    return forecast_versions.model_run_impact(InputFolder(spark, data_dir, names=VERIFIED).forecasts())


def revenue_outlook(spark: SparkSession, data_dir: str, as_of="2026-07-01") -> DataFrame:
    """How much of recent users' forecast revenue is earned, and how much is to come."""
    t = InputFolder(spark, data_dir, names=VERIFIED)
    return outlook.revenue_outlook(t.users(), cohorts.clean_payments(t.payments()), t.user_forecasts(), as_of)


def cohort_revenue_projection(spark: SparkSession, data_dir: str, as_of="2026-07-01") -> DataFrame:
    """Each registration month's cumulative revenue, projected to the age of the oldest month."""
    t = InputFolder(spark, data_dir, names=VERIFIED)
    return outlook.cohort_revenue_projection(t.users(), cohorts.clean_payments(t.payments()), as_of)


def first_month_revenue_model(spark: SparkSession, data_dir: str, as_of=KPI) -> DataFrame:
    """First-month revenue of last month's new users, predicted by a model trained before ``as_of``."""
    t = InputFolder(spark, data_dir, names=VERIFIED)
    return first_month_revenue(t.users(), t.payments(), as_of)


# ---------------------------------------------------------------- jobs

def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """One usable row per account; accounts that no cohort can hold are stored apart."""
    work = new_work_dir(spark, "clean-users")
    return jobs.build_clean_users(InputFolder(spark, data_dir).raw_users(),
                                  VersionedTable(spark, f"{work}/clean", schemas.CLEAN_USERS),
                                  VersionedTable(spark, f"{work}/set-aside", schemas.RAW_USERS))


def seeded_history(spark, data_dir):
    """A fresh coefficient history holding the folder's stored coefficients."""
    history = jobs.coefficient_history(spark, new_work_dir(spark, "coefficients"))
    return jobs.install(history, InputFolder(spark, data_dir).coefficients())


def seeded_store(spark, data_dir):
    """A fresh forecast store holding the folder's stored three-month forecasts."""
    store = jobs.forecast_store(spark, new_work_dir(spark, "user_forecast_3m"))
    return jobs.install(store, InputFolder(spark, data_dir).user_forecasts())


def monthly_coefficient_build(spark: SparkSession, data_dir: str, kpi=KPI) -> DataFrame:
    """Rebuilds month ``kpi`` in a copy of the stored history; returns the history."""
    t = InputFolder(spark, data_dir)
    history = seeded_history(spark, data_dir)
    try:
        jobs.monthly_coefficient_build(t.users(), t.payments(), history, kpi)
    except jobs.KeyViolation as e:
        log.warning("monthly build refused: %s", e)
    return history.read()


def coefficient_backfill(spark: SparkSession, data_dir: str, kpis=BACKFILL_MONTHS) -> DataFrame:
    """Rebuilds the months ``kpis`` in one pass in a copy of the history; returns it."""
    t = InputFolder(spark, data_dir)
    history = seeded_history(spark, data_dir)
    try:
        jobs.coefficient_backfill(t.users(), t.payments(), history, kpis)
    except jobs.KeyViolation as e:
        log.warning("back-fill incomplete: %s", e)
    return history.read()


def merge_forecast_scores(spark: SparkSession, data_dir: str, now=NOW, min_buyers=100) -> DataFrame:
    """Upserts the scores into a copy of ``user_forecast_3m``; returns the table."""
    t = InputFolder(spark, data_dir)
    store = seeded_store(spark, data_dir)
    updates = reports.score_forecasts(t.users(), t.forecasts(), t.coefficients(), min_buyers)
    return jobs.merge_scores(store, updates, params_from(now=now).now)


def monthly_rollover(spark: SparkSession, data_dir: str, kpi=KPI, now=NOW, min_rows=1,
                     max_usd=100_000.0, stale_hours=26.0, min_buyers=100) -> DataFrame:
    """The month start on copies of both stored tables; returns the three-month forecasts."""
    t = InputFolder(spark, data_dir, names=VERIFIED)
    store = seeded_store(spark, data_dir)
    params = params_from(now, min_rows, max_usd, stale_hours, min_buyers)
    try:
        jobs.monthly_rollover(t.users(), t.payments(), t.forecasts(),
                              seeded_history(spark, data_dir), store, kpi, params)
    except* (jobs.KeyViolation, quality.GateFailed) as group:
        log.warning("%s: %s", group, group.exceptions)
    return store.read()


def withdraw_model_run(spark: SparkSession, data_dir: str, start="2026-06-30 00:00:00",
                       end="2026-06-30 12:00:00", now=NOW, min_rows=1, max_usd=100_000.0,
                       stale_hours=26.0, min_buyers=100) -> DataFrame:
    """Withdraws a faulty model run from copies of the stored tables; returns the forecasts."""
    t, work = InputFolder(spark, data_dir, names=VERIFIED), new_work_dir(spark, "withdrawal")
    forecasts = jobs.install(VersionedTable(spark, f"{work}/forecasts", schemas.FORECASTS), t.forecasts())
    store = seeded_store(spark, data_dir)
    return jobs.withdraw_model_run(t.users(), forecasts,
                                   VersionedTable(spark, f"{work}/withdrawn", schemas.FORECASTS),
                                   t.coefficients(), store, start, end,
                                   params_from(now, min_rows, max_usd, stale_hours, min_buyers))


def hourly_forecast_refresh(spark: SparkSession, data_dir: str, now=NOW, min_rows=1,
                            max_usd=100_000.0, stale_hours=26.0, min_buyers=100) -> DataFrame:
    """The gated hourly job on a copy of ``user_forecast_3m``; returns the table."""
    t = InputFolder(spark, data_dir)
    store = seeded_store(spark, data_dir)
    params = params_from(now, min_rows, max_usd, stale_hours, min_buyers)
    try:
        jobs.hourly_refresh(t.users(), t.forecasts(), t.coefficients(), store, params)
    except quality.GateFailed as e:
        log.warning("%s", e)
    return store.read()




# ---------------------------------------------------------------- audits

def user_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """User ids with several users rows, and whether those rows differ."""
    return audits.user_key_violations(InputFolder(spark, data_dir).raw_users())


def payment_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment ids with several rows: copies, retries and conflicts."""
    return audits.payment_duplicate_audit(InputFolder(spark, data_dir).raw_payments())


def payment_status_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw payment status with counts and amounts."""
    return audits.payment_status_profile(InputFolder(spark, data_dir).raw_payments())


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean payments of no known user."""
    t = InputFolder(spark, data_dir)
    return audits.orphan_payments(cohorts.clean_payments(t.payments()), t.users())


def pre_registration_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean payments dated before the user registered."""
    t = InputFolder(spark, data_dir)
    return audits.pre_registration_payments(cohorts.clean_payments(t.payments()), t.users())


def forecast_tie_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, calc_dt) pairs with conflicting forecasts."""
    return audits.forecast_tie_audit(InputFolder(spark, data_dir).forecasts())


def forecast_version_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the shape of the model's forecast history."""
    return audits.forecast_version_stats(InputFolder(spark, data_dir).forecasts())


def segment_attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw attribute values with counts, and whether coefficients know them."""
    t = InputFolder(spark, data_dir)
    return audits.segment_attribute_profile(t.raw_users(), t.coefficients())


def coefficient_month_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored coefficient against the same segment a month earlier."""
    return audits.coefficient_month_drift(InputFolder(spark, data_dir).coefficients())


def coefficient_reconciliation(spark: SparkSession, data_dir: str, kpi=KPI) -> DataFrame:
    """Coefficients of ``kpi`` recomputed from payments against the stored ones."""
    t = InputFolder(spark, data_dir)
    computed = reports.coefficients_for(t.users(), t.payments(), kpi)
    stored = t.coefficients().where(F.col("kpi_dt") == month_lit(kpi))
    return audits.coefficient_reconciliation(computed, stored)


def shrinking_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored three-month forecasts below their one-month forecast."""
    return audits.shrinking_forecasts(InputFolder(spark, data_dir).user_forecasts())


def abandoned_forecast_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored forecasts no hourly run can refresh any more."""
    t = InputFolder(spark, data_dir)
    return audits.abandoned_forecast_rows(t.user_forecasts(), t.forecasts(), t.raw_users())


def fallback_rank_distribution(spark: SparkSession, data_dir: str, min_buyers=100) -> DataFrame:
    """Users scored by each fallback rank, per coefficient month."""
    return audits.fallback_rank_distribution(best_segment(spark, data_dir, min_buyers))


def forecast_change_audit(spark: SparkSession, data_dir: str, min_buyers=100) -> DataFrame:
    """What an upsert of today's scores would do to each stored row."""
    t = InputFolder(spark, data_dir)
    scores = reports.score_forecasts(t.users(), t.forecasts(), t.coefficients(), min_buyers)
    return audits.forecast_change_audit(scores, t.user_forecasts())


def unscored_users(spark: SparkSession, data_dir: str, min_buyers=100) -> DataFrame:
    """Forecast users without a score, with the reason."""
    t = InputFolder(spark, data_dir)
    scores = reports.score_forecasts(t.users(), t.forecasts(), t.coefficients(), min_buyers)
    return audits.unscored_users(t.forecasts(), t.users(), t.coefficients(), scores)


def cohort_revenue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative revenue and payers by day since registration, per month."""
    t = InputFolder(spark, data_dir)
    return audits.cohort_revenue_curve(t.users(), cohorts.clean_payments(t.payments()))


def approx_payers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly payments, revenue and an approximate count of payers."""
    clean = cohorts.clean_payments(InputFolder(spark, data_dir).payments())
    return audits.approx_payers_by_month(clean)


def forecast_quantiles_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate forecast percentiles per registration month."""
    t = InputFolder(spark, data_dir)
    return audits.forecast_quantiles_by_month(
        scoring.user_attributes(reports.listed_batch(t.users(), t.forecasts())))


def min_buyers_sensitivity(spark: SparkSession, data_dir: str,
                           floors=(10, 50, 100, 200, 500)) -> DataFrame:
    """Users per fallback rank, and unscored users, for several buyer floors."""
    t = InputFolder(spark, data_dir)
    attrs = reports.forecast_attributes(t.users(), t.forecasts())
    return sensitivity.min_buyers_sensitivity(attrs, t.coefficients(), t.forecasts(), floors)


# ---------------------------------------------------------------- exports

def export_coefficient_csv(spark: SparkSession, data_dir: str, location=None) -> DataFrame:
    """Exports the stored coefficients as CSV and reads the export back."""
    location = location or new_work_dir(spark, "coefficients-csv")
    return export.export_coefficients(InputFolder(spark, data_dir).coefficients(), location)


def hourly_catchup(spark: SparkSession, data_dir: str, first="2026-06-01 01:00:00",
                   last="2026-07-01 00:00:00", min_rows=1, max_usd=100_000.0,
                   stale_hours=26.0, min_buyers=100) -> DataFrame:
    """Replays the gated refresh for every missed hour; returns the table."""
    t = InputFolder(spark, data_dir)
    store = seeded_store(spark, data_dir)
    params = params_from(last, min_rows, max_usd, stale_hours, min_buyers)
    return catchup.hourly_catchup(t.users(), t.forecasts(), t.coefficients(), store,
                                  new_work_dir(spark, "catchup"), params, first, last)


def forecast_backtest(spark: SparkSession, data_dir: str, as_of=NOW) -> DataFrame:
    """Stored three-month forecasts against realised 90-day revenue per month."""
    t = InputFolder(spark, data_dir)
    return audits.forecast_backtest(t.user_forecasts(), t.users(),
                                    cohorts.clean_payments(t.payments()), as_of)


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payers and revenue per registration month and month offset."""
    t = InputFolder(spark, data_dir)
    return audits.cohort_retention_matrix(t.users(), cohorts.clean_payments(t.payments()))
