"""What users' forecasts were at any time, and what each model run changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.functions.columns import hour_of
from cohortcast.operators.scoring import project


def forecast_history(forecasts: DataFrame, best: DataFrame) -> DataFrame:
    """The three-month forecast of every scored user after each model run.

    ``best`` has one row per scored user with its coefficient. Each calculation
    time opens a period that ends where the user's next one begins, so periods
    neither overlap nor leave gaps. Copies and late rows change nothing, because
    rows are first reduced to one per user and time. Rows without a time are left out.
    """
    versions = (forecasts.where(F.col("calc_dt").isNotNull()).groupBy("user_id", "calc_dt")
                .agg(F.max("forecast_1m_usd").alias("forecast_1m_usd")))
    until = F.lead("calc_dt").over(Window.partitionBy("user_id").orderBy("calc_dt"))
    periods = versions.withColumn("valid_to", until).join(
        best.select("user_id", "coeff_1m_to_3m"), "user_id")
    return project(periods, keep=[F.col("calc_dt").alias("valid_from"), F.col("valid_to")]).select(
        "user_id", "valid_from", "valid_to", "forecast_1m_usd", "coeff_1m_to_3m", "forecast_3m_usd")


def model_run_impact(forecasts: DataFrame) -> DataFrame:
    """Per clock hour with forecasts: users scored, and how their values moved.

    A user's value in an hour is the latest one, the largest among equal times; it
    is compared with the user's value in the latest earlier hour, 0 for a new user.
    A NULL forecast counts as no forecast, and so does one without a time.
    """
    known = forecasts.where(F.col("calc_dt").isNotNull() & F.col("forecast_1m_usd").isNotNull())
    hour = hour_of(F.col("calc_dt"))
    runs = (known.groupBy("user_id", hour.alias("run_hour"))
            .agg(F.max(F.struct("calc_dt", "forecast_1m_usd")).alias("last"))
            .select("user_id", "run_hour", F.col("last.forecast_1m_usd").alias("value")))
    before = F.lag("value").over(Window.partitionBy("user_id").orderBy("run_hour"))
    value, old = F.col("value"), F.col("before")
    change = value.cast("decimal(28,6)") - F.coalesce(old, F.lit(0)).cast("decimal(28,6)")
    return (runs.withColumn("before", before).groupBy("run_hour")
            .agg(F.count("*").alias("users"), F.count_if(old.isNull()).alias("new_users"),
                 F.count_if(value > old).alias("raised"), F.count_if(value < old).alias("lowered"),
                 F.count_if(value < 0).alias("negative"),
                 F.sum(change).cast("decimal(38,6)").alias("net_change_usd")))
