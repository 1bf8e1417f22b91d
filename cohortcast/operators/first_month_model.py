"""A one-month revenue model: what a new user will have paid after 31 days.

The model learns from users whose first month was over before a date, each seen
as they were at the same age as a user to forecast, and predicts the logarithm of
the month's revenue from what the user has paid so far. Payments dated on or after
that date are dropped before anything else, so they can't leak in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.columns import ntz_lit
from cohortcast.operators import cohorts
from cohortcast.operators.joins import materialize
from cohortcast.settings import DIMENSIONS, FIRST_MONTH_DAYS, month_start

ATTRS = list(DIMENSIONS)
NUMBERS = ["age", "log_paid", "pay_days", "idle_days", "log_last_week", "log_expected"]


def _log_money(c):
    return F.log1p(F.greatest(c.cast("double"), F.lit(0.0)))


def _as_seen(users: DataFrame, daily: DataFrame) -> DataFrame:
    """Per (user_id, attributes, reg_date, age): what was paid in the first ``age`` days,
    when, and ``total``, the revenue of the whole first month as far as it is known."""
    joined = users.join(daily, "user_id", "left")
    day = F.datediff("pay_date", "reg_date")
    seen = day.between(0, F.col("age") - 1)
    grouped = joined.groupBy("user_id", *ATTRS, "reg_date", "age").agg(
        F.coalesce(F.sum(F.when(seen, F.col("amount"))), F.lit(0)).alias("paid"),
        F.coalesce(F.sum(F.when(seen & (day >= F.col("age") - 7), F.col("amount"))), F.lit(0)).alias("last_week"),
        F.count_if(seen).cast("double").alias("pay_days"),
        (F.col("age") - F.coalesce(F.max(F.when(seen, day)), F.lit(-1))).cast("double").alias("idle_days"),
        F.coalesce(F.sum(F.when(day.between(*FIRST_MONTH_DAYS), F.col("amount"))), F.lit(0)).alias("total"))
    share = F.lit(FIRST_MONTH_DAYS[1] + 1) / F.greatest(F.col("age"), F.lit(1))
    return grouped.select("user_id", *[F.coalesce(a, F.lit("")).alias(a) for a in ATTRS],
                          F.col("age").cast("double").alias("age"), "pay_days", "idle_days",
                          _log_money(F.col("paid")).alias("log_paid"),
                          _log_money(F.col("last_week")).alias("log_last_week"),
                          _log_money(F.col("paid") * share).alias("log_expected"),
                          _log_money(F.col("total")).alias("log_total"))


def first_month_revenue(users: DataFrame, payments: DataFrame, as_of, months_back: int = 6,
                        trees: int = 20, depth: int = 4) -> DataFrame:
    """Forecasts first-month revenue for the users who registered in the month before ``as_of``.

    ``users`` has one row per account. Returns user_id, forecast_1m_usd (never NULL or
    negative) and calc_dt. Training takes the users of the last ``months_back`` months whose
    first month ended before ``as_of``, each at one age chosen by a hash of its id. Without
    any of them, what a user has paid so far is the forecast.
    """
    start = month_start(as_of)
    last = start - dt.timedelta(days=1)
    first = last.replace(day=1)
    clean = cohorts.dedupe_payments(cohorts.dated_up_to(cohorts.completed_payments(payments), last))
    daily = cohorts.daily_revenue(clean)
    reg = cohorts.registrations(users).drop("reg_month")
    date = lambda d: F.lit(d.isoformat()).cast("date")
    fresh = reg.where(F.col("reg_date").between(date(first), date(last))).withColumn(
        "age", F.datediff(date(start), F.col("reg_date")))
    oldest = F.add_months(date(first), -months_back)
    over = start - dt.timedelta(days=FIRST_MONTH_DAYS[1] + 1)
    age = F.pmod(F.xxhash64("user_id"), F.lit((start - first).days)).cast("int") + 1
    past = reg.where((F.col("reg_date") >= oldest) & (F.col("reg_date") <= date(over))).withColumn("age", age)

    known, wanted = materialize(_as_seen(past, daily)), _as_seen(fresh, daily)
    if known.isEmpty():
        scored = wanted.withColumn("prediction", F.col("log_paid"))
    else:
        steps = [StringIndexer(inputCols=ATTRS, outputCols=[f"{a}_i" for a in ATTRS], handleInvalid="keep"),
                 OneHotEncoder(inputCols=[f"{a}_i" for a in ATTRS], outputCols=[f"{a}_v" for a in ATTRS]),
                 VectorAssembler(inputCols=[*NUMBERS, *[f"{a}_v" for a in ATTRS]], outputCol="features"),
                 GBTRegressor(labelCol="log_total", maxIter=trees, maxDepth=depth, seed=1)]
        scored = Pipeline(stages=steps).fit(known).transform(wanted)
    usd = F.expm1(F.greatest(F.col("prediction"), F.lit(0.0)))
    return scored.select("user_id", usd.cast("decimal(18,6)").alias("forecast_1m_usd"),
                         ntz_lit(start).alias("calc_dt"))
