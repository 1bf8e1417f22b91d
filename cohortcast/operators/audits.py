"""Audits and profiles of the inputs and outputs: where rows are repeated,
conflicting, orphaned, dated before sign-up, or left behind by the upsert.
All are grouped aggregates or joins; none gathers a group in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.functions.columns import month_of, rank_of_weight, wallclock
from cohortcast.operators.cohorts import daily_revenue
from cohortcast.operators.joins import broadcast_if_small
from cohortcast.settings import COMPLETED_STATUS, DIMENSIONS, THREE_MONTH_DAYS, as_datetime

ATTRS = list(DIMENSIONS)


def _distinct_rows(df: DataFrame, key: str, cols) -> DataFrame:
    """Distinct full rows per key, counted by a two-level aggregation: the
    first groups exact copies (map-side combined), the second counts them."""
    return (df.groupBy(*cols).agg(F.count("*").alias("copies"))
            .groupBy(key).agg(F.sum("copies").alias("n_rows"),
                              F.count("*").alias("n_variants")))


def user_key_violations(users_raw: DataFrame) -> DataFrame:
    """User ids with more than one users row, and whether those rows differ."""
    cols = ["user_id", *ATTRS, "registered_at"]
    return (_distinct_rows(users_raw, "user_id", cols).where(F.col("n_rows") > 1)
            .select("user_id", F.col("n_rows").cast("bigint"), F.col("n_variants").cast("bigint"),
                    (F.col("n_variants") > 1).alias("conflicting")))


def payment_duplicate_audit(payments_raw: DataFrame) -> DataFrame:
    """Payment ids with more than one row: copies, retries and conflicts.

    ``completed_conflict`` is true when the completed rows disagree in
    user_id, amount or calendar date (NULLs equal).
    """
    done = F.col("status") == F.lit(COMPLETED_STATUS)
    paid = F.when(done, F.struct("user_id", "amount",
                                 wallclock("created_at").cast("date").alias("pay_date")))
    return (payments_raw.groupBy("payment_id", "user_id", "amount", "status", "created_at")
            .agg(F.count("*").alias("copies")).groupBy("payment_id")
            .agg(F.sum("copies").cast("bigint").alias("n_rows"),
                 F.count("*").cast("bigint").alias("n_variants"),
                 F.coalesce(F.sum(F.when(done, F.col("copies"))), F.lit(0)).cast("bigint")
                 .alias("n_completed"),
                 (~F.min(paid).eqNullSafe(F.max(paid))).alias("completed_conflict"))
            .where(F.col("n_rows") > 1))


def payment_status_profile(payments_raw: DataFrame) -> DataFrame:
    """Every raw status, NULL included, with counts, amounts and whether it counts."""
    return (payments_raw.groupBy("status")
            .agg(F.count("*").alias("n_rows"),
                 F.count_distinct("payment_id").alias("n_payment_ids"),
                 F.sum("amount").cast("decimal(28,2)").alias("amount_sum"))
            .select("status", "n_rows", "n_payment_ids", "amount_sum",
                    F.coalesce(F.col("status") == F.lit(COMPLETED_STATUS), F.lit(False))
                    .alias("counted")))


def orphan_payments(clean: DataFrame, users: DataFrame) -> DataFrame:
    """Clean payments whose user_id is NULL or names no user (exact match)."""
    known = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return clean.join(known, "user_id", "left_anti").select("payment_id", "user_id", "amount",
                                                            "pay_date")


def pre_registration_payments(clean: DataFrame, users: DataFrame) -> DataFrame:
    """Clean payments dated before the user's earliest registration date."""
    first = (users.select("user_id", F.col("registered_at").cast("date").alias("reg_date"))
             .where(F.col("reg_date").isNotNull())
             .groupBy("user_id").agg(F.min("reg_date").alias("reg_date")))
    return (clean.where(F.col("pay_date").isNotNull()).join(first, "user_id")
            .where(F.col("pay_date") < F.col("reg_date"))
            .select("payment_id", "user_id", "amount", "pay_date", "reg_date",
                    F.datediff("reg_date", "pay_date").cast("int").alias("days_before")))


def forecast_tie_audit(forecasts: DataFrame) -> DataFrame:
    """(user_id, calc_dt) groups holding more than one distinct value, NULL a value."""
    per_value = (forecasts.groupBy("user_id", "calc_dt", "forecast_1m_usd")
                 .agg(F.count("*").alias("c")))
    return (per_value.groupBy("user_id", "calc_dt")
            .agg(F.sum("c").cast("bigint").alias("n_rows"), F.count("*").alias("n_values"),
                 F.min("forecast_1m_usd").alias("min_usd"),
                 F.max("forecast_1m_usd").alias("max_usd"))
            .where(F.col("n_values") > 1))


def forecast_version_stats(forecasts: DataFrame) -> DataFrame:
    """Per user: rows, distinct rows, NULL times, time range, NULL forecasts."""
    per_row = (forecasts.groupBy("user_id", "forecast_1m_usd", "calc_dt")
               .agg(F.count("*").alias("c")))
    return (per_row.groupBy("user_id")
            .agg(F.sum("c").cast("bigint").alias("n_rows"),
                 F.count("*").alias("n_distinct"),
                 F.sum(F.when(F.col("calc_dt").isNull(), F.col("c")).otherwise(0))
                 .cast("bigint").alias("n_null_calc_dt"),
                 F.min("calc_dt").alias("first_calc_dt"),
                 F.max("calc_dt").alias("last_calc_dt"),
                 F.sum(F.when(F.col("forecast_1m_usd").isNull(), F.col("c")).otherwise(0))
                 .cast("bigint").alias("n_null_forecast")))


def segment_attribute_profile(users_raw: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Each raw attribute value with its count and whether coefficients know it."""
    stacked = users_raw.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in ATTRS
    ])).alias("x")).select("x.*")
    counts = stacked.groupBy("attribute", "value").agg(F.count("*").alias("n_rows"))
    known = (coefficients.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in ATTRS
    ])).alias("x")).select("x.*").where(F.col("value") != F.lit("")).distinct()
        .withColumn("known", F.lit(True)))
    return (counts.join(known, ["attribute", "value"], "left")
            .select("attribute", "value", "n_rows",
                    F.coalesce(F.col("known"), F.lit(False)).alias("in_coefficients")))


def coefficient_month_drift(coefficients: DataFrame) -> DataFrame:
    """Each stored row with the same segment's row of the previous calendar month."""
    prev = coefficients.select(
        F.add_months("kpi_dt", 1).alias("kpi_dt"), *ATTRS,
        F.col("coeff_1m_to_3m").alias("prev_coeff"), F.col("buyers").alias("prev_buyers"))
    return (coefficients.join(prev, ["kpi_dt", *ATTRS], "left")
            .select("kpi_dt", *ATTRS, "coeff_1m_to_3m", "buyers", "prev_coeff", "prev_buyers",
                    (F.col("coeff_1m_to_3m") - F.col("prev_coeff")).cast("decimal(13,4)")
                    .alias("delta")))


def coefficient_reconciliation(computed: DataFrame, stored: DataFrame) -> DataFrame:
    """Computed coefficient rows of one month against the stored ones, per segment."""
    c = computed.select(*ATTRS, F.col("kpi_dt").alias("c_kpi"),
                        F.col("coeff_1m_to_3m").alias("computed_coeff"),
                        F.col("buyers").alias("computed_buyers"), F.lit(True).alias("_c"))
    s = stored.select(*ATTRS, F.col("kpi_dt").alias("s_kpi"),
                      F.col("coeff_1m_to_3m").alias("stored_coeff"),
                      F.col("buyers").alias("stored_buyers"), F.lit(True).alias("_s"))
    j = c.join(s, ATTRS, "full")
    status = (F.when(F.col("_s").isNull(), F.lit("only_computed"))
              .when(F.col("_c").isNull(), F.lit("only_stored"))
              .when(F.col("computed_coeff").eqNullSafe(F.col("stored_coeff"))
                    & F.col("computed_buyers").eqNullSafe(F.col("stored_buyers")), F.lit("match"))
              .otherwise(F.lit("differs")))
    return j.select(F.coalesce("c_kpi", "s_kpi").alias("kpi_dt"), *ATTRS,
                    "computed_coeff", "stored_coeff", "computed_buyers", "stored_buyers",
                    status.alias("status"))


def shrinking_forecasts(stored: DataFrame) -> DataFrame:
    """Stored rows whose three-month forecast is below the one-month one."""
    return stored.where(F.col("forecast_3m_usd") < F.col("forecast_1m_usd"))


def abandoned_forecast_rows(stored: DataFrame, forecasts: DataFrame, users: DataFrame) -> DataFrame:
    """Stored rows that no hourly run can refresh: no forecast, or unknown user."""
    f = forecasts.select("user_id").distinct().withColumn("_f", F.lit(True))
    u = users.select("user_id").distinct().withColumn("_u", F.lit(True))
    j = stored.join(f, "user_id", "left").join(u, "user_id", "left")
    reason = (F.when(F.col("_f").isNull(), F.lit("no_forecast"))
              .when(F.col("_u").isNull(), F.lit("unknown_user")))
    return (j.select("user_id", reason.alias("reason"), "updated_at")
            .where(F.col("reason").isNotNull()))


def fallback_rank_distribution(best: DataFrame) -> DataFrame:
    """Users won by each fallback rank, per coefficient month."""
    return (best.groupBy("kpi_dt", rank_of_weight(F.col("weight")).alias("rank"))
            .agg(F.count("*").alias("users")))


def forecast_change_audit(scores: DataFrame, stored: DataFrame) -> DataFrame:
    """What an upsert of ``scores`` would do to each stored row."""
    s = scores.select("user_id", F.col("forecast_1m_usd").alias("n1"),
                      F.col("coeff_1m_to_3m").alias("nc"), F.col("forecast_3m_usd").alias("n3"),
                      F.lit(True).alias("_n"))
    o = stored.select("user_id", F.col("forecast_1m_usd").alias("o1"),
                      F.col("coeff_1m_to_3m").alias("oc"), F.col("forecast_3m_usd").alias("o3"),
                      F.lit(True).alias("_o"))
    j = s.join(o, "user_id", "full")
    same = (F.col("n1").eqNullSafe(F.col("o1")) & F.col("nc").eqNullSafe(F.col("oc"))
            & F.col("n3").eqNullSafe(F.col("o3")))
    change = (F.when(F.col("_o").isNull(), F.lit("new"))
              .when(F.col("_n").isNull(), F.lit("kept"))
              .when(same, F.lit("same")).otherwise(F.lit("changed")))
    return j.select("user_id", change.alias("change"),
                    F.col("o3").alias("old_forecast_3m_usd"),
                    F.col("n3").alias("new_forecast_3m_usd"))


def unscored_users(forecasts: DataFrame, users: DataFrame, coefficients: DataFrame,
                   scores: DataFrame) -> DataFrame:
    """Forecast users without a score, with the first reason that holds."""
    fu = forecasts.select("user_id").distinct()
    per_user = (users.select("user_id", month_of(F.col("registered_at")).alias("reg_month"))
                .groupBy("user_id")
                .agg(F.min("reg_month").alias("reg_month"), F.lit(True).alias("_u")))
    months = broadcast_if_small(coefficients.select(F.col("kpi_dt").alias("m")).distinct())
    covered = (users.select("user_id", month_of(F.col("registered_at")).alias("m"))
               .where(F.col("m").isNotNull())
               .join(months, "m", "left_semi")
               .select("user_id").distinct().withColumn("_cov", F.lit(True)))
    j = (fu.join(scores.select("user_id"), "user_id", "left_anti")
         .join(per_user, "user_id", "left").join(covered, "user_id", "left"))
    reason = (F.when(F.col("_u").isNull(), F.lit("unknown_user"))
              .when(F.col("reg_month").isNull(), F.lit("no_reg_month"))
              .when(F.col("_cov").isNull(), F.lit("no_coefficients"))
              .otherwise(F.lit("no_reliable_segment")))
    return j.select("user_id", reason.alias("reason"), "reg_month")


def cohort_revenue_curve(users: DataFrame, clean: DataFrame, days: int = 90) -> DataFrame:
    """Cumulative revenue and payers by day since registration, per month.

    Payments are summed once per (month, user, offset); revenue per (month,
    offset) and each user's first paying offset both come from that one
    aggregate, and running windows over at most ``days`` rows per month
    accumulate them, so every payer is counted once.
    """
    members = (users.select("user_id", F.col("registered_at").cast("date").alias("reg_date"))
               .where(F.col("reg_date").isNotNull()).distinct()
               .withColumn("reg_month", F.trunc("reg_date", "month")))
    n_members = members.groupBy("reg_month").agg(F.count("*").alias("members"))
    daily = daily_revenue(clean).where(F.col("pay_date").isNotNull())
    per_user = (members.join(daily, "user_id")
                .withColumn("day_offset", F.datediff("pay_date", "reg_date"))
                .where(F.col("day_offset").between(0, days - 1))
                .groupBy("reg_month", "user_id", "day_offset")
                .agg(F.sum("amount").alias("rev")))
    revenue = per_user.groupBy("reg_month", "day_offset").agg(F.sum("rev").alias("rev"))
    first_pay = (per_user.groupBy("reg_month", "user_id")
                 .agg(F.min("day_offset").alias("day_offset"))
                 .groupBy("reg_month", "day_offset").agg(F.count("*").alias("new_payers")))
    grid = n_members.select("reg_month", "members",
                            F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("day_offset"))
    w = (Window.partitionBy("reg_month").orderBy("day_offset")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (grid.join(revenue, ["reg_month", "day_offset"], "left")
            .join(first_pay, ["reg_month", "day_offset"], "left")
            .select("reg_month", "day_offset", "members",
                    F.sum(F.coalesce(F.col("new_payers"), F.lit(0))).over(w)
                    .cast("bigint").alias("payers_to_date"),
                    F.sum(F.coalesce(F.col("rev"), F.lit(0))).over(w)
                    .cast("decimal(38,2)").alias("revenue_to_date")))


def approx_payers_by_month(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Monthly payments, exact revenue and a HyperLogLog++ estimate of payers."""
    return (clean.where(F.col("pay_date").isNotNull() & F.col("user_id").isNotNull())
            .groupBy(F.trunc("pay_date", "month").alias("pay_month"))
            .agg(F.count("*").alias("payments"),
                 F.sum("amount").cast("decimal(28,2)").alias("revenue"),
                 F.approx_count_distinct("user_id", rsd).alias("payers_approx")))


def forecast_quantiles_by_month(attrs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50/90/99th percentiles of latest forecasts per registration
    month, counting every users row in ``attrs``."""
    v = F.col("forecast_1m_usd").cast("double")
    q = F.percentile_approx(v, [0.5, 0.9, 0.99], accuracy)
    return (attrs.where(F.col("reg_month").isNotNull() & F.col("forecast_1m_usd").isNotNull())
            .groupBy("reg_month")
            .agg(F.count("*").alias("n"), q.alias("q"), F.max(v).alias("max_usd"))
            .select("reg_month", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"), "max_usd"))


def forecast_backtest(stored: DataFrame, users: DataFrame, clean: DataFrame, as_of) -> DataFrame:
    """Stored three-month forecasts against the revenue the same users earned
    in days 0-89 after registration, per registration month.

    Only users whose 90-day window has ended before ``as_of`` count, each
    once, at the earliest registration date among their users rows.
    ``bias`` is ``sum(forecast) / sum(actual) - 1`` (NULL when nothing was
    earned); ``mean_abs_error`` is the
    mean of ``|forecast - actual|`` per user.
    """
    last_reg = as_datetime(as_of).date() - dt.timedelta(days=THREE_MONTH_DAYS[1] + 1)
    first = (users.select("user_id", F.col("registered_at").cast("date").alias("reg_date"))
             .where(F.col("reg_date").isNotNull())
             .groupBy("user_id").agg(F.min("reg_date").alias("reg_date"))
             .where(F.col("reg_date") <= F.lit(last_reg.isoformat()).cast("date")))
    scored = (stored.where(F.col("forecast_3m_usd").isNotNull())
              .select("user_id", "forecast_3m_usd").join(first, "user_id"))
    offset = F.datediff("pay_date", "reg_date")
    actual = (scored.join(daily_revenue(clean), "user_id", "left")
              .groupBy("user_id", "reg_date", "forecast_3m_usd")
              .agg(F.coalesce(F.sum(F.when(offset.between(*THREE_MONTH_DAYS), F.col("amount"))),
                              F.lit(0)).alias("actual")))
    return (actual.groupBy(F.trunc("reg_date", "month").alias("reg_month"))
            .agg(F.count("*").alias("users"),
                 F.sum("forecast_3m_usd").cast("decimal(38,2)").alias("forecast_3m_sum"),
                 F.sum("actual").cast("decimal(38,2)").alias("actual_3m_sum"),
                 F.avg(F.abs(F.col("forecast_3m_usd") - F.col("actual")).cast("double"))
                 .alias("mean_abs_error"))
            .select("reg_month", "users", "forecast_3m_sum", "actual_3m_sum",
                    (F.try_divide(F.col("forecast_3m_sum").cast("double"),
                                  F.col("actual_3m_sum").cast("double")) - F.lit(1.0)).alias("bias"),
                    "mean_abs_error"))


def cohort_retention_matrix(users: DataFrame, clean: DataFrame) -> DataFrame:
    """Payers and revenue per registration month and calendar-month offset.

    Members are the users who registered in a month, from their first
    registration day in it; a payment counts from that day on, in the calendar month
    ``month_offset`` months after the registration month. ``retention`` is
    payers over members. Per-user sums come first, so the second grouping
    counts payers without a distinct aggregate.
    """
    members = (users.select("user_id", F.col("registered_at").cast("date").alias("reg_date"))
               .where(F.col("reg_date").isNotNull())
               .groupBy("user_id", F.trunc("reg_date", "month").alias("reg_month"))
               .agg(F.min("reg_date").alias("reg_date")))
    n_members = members.groupBy("reg_month").agg(F.count("*").alias("members"))
    month_index = F.year("pay_date") * 12 + F.month("pay_date")
    reg_index = F.year("reg_month") * 12 + F.month("reg_month")
    per_user = (members.join(daily_revenue(clean).where(F.col("pay_date").isNotNull()), "user_id")
                .where(F.col("pay_date") >= F.col("reg_date"))
                .groupBy("reg_month", (month_index - reg_index).cast("int").alias("month_offset"),
                         "user_id")
                .agg(F.sum("amount").alias("revenue")))
    cells = (per_user.groupBy("reg_month", "month_offset")
             .agg(F.count("*").alias("payers"), F.sum("revenue").alias("revenue")))
    return (cells.join(n_members, "reg_month")
            .select("reg_month", "month_offset", "members", "payers",
                    F.col("revenue").cast("decimal(38,2)").alias("revenue"),
                    (F.col("payers") / F.col("members")).cast("double").alias("retention")))
