"""Revenue still to come: for recent users, and for whole registration months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.operators import cohorts
from cohortcast.settings import THREE_MONTH_DAYS, as_datetime

PERIOD_DAYS = 30


def revenue_outlook(users: DataFrame, clean: DataFrame, stored: DataFrame, as_of) -> DataFrame:
    """Per registration month and country of the users whose 90 days still run: how much of
    their forecast revenue is earned, and how much is to come.

    What a user earned beyond the forecast doesn't lower what others have to come. Users
    without a forecast are counted and enter no sum. Payments are summed per user and day
    before they meet the users, so an account with very many payments is no hot key.
    """
    day = as_datetime(as_of).date()
    today = F.lit(day.isoformat()).cast("date")
    recent = cohorts.registrations(users).where(
        F.datediff(today, F.col("reg_date")).between(1, THREE_MONTH_DAYS[1]))
    daily = cohorts.daily_revenue(clean.where(F.col("pay_date") < today))
    earned = (recent.select("user_id", "reg_date").join(daily, "user_id")
              .where(F.col("pay_date") >= F.col("reg_date"))
              .groupBy("user_id").agg(F.sum("amount").alias("earned")))
    forecast = F.col("forecast_3m_usd").cast("decimal(28,2)")
    paid = F.when(forecast.isNotNull(), F.coalesce(F.col("earned"), F.lit(0)).cast("decimal(28,2)"))
    nothing = F.lit(0).cast("decimal(28,2)")
    rows = recent.join(stored.select("user_id", "forecast_3m_usd"), "user_id", "left").join(earned, "user_id", "left")

    def total(c):
        return F.coalesce(F.sum(c), nothing).cast("decimal(38,2)")

    return rows.groupBy("reg_month", "country").agg(
        F.count("*").alias("users"), F.count_if(forecast.isNull()).alias("unforecast"),
        total(forecast).alias("forecast_usd"), total(paid).alias("earned_usd"),
        total(F.greatest(forecast - paid, F.when(forecast.isNotNull(), nothing))).alias("remaining_usd"))


def cohort_revenue_projection(users: DataFrame, clean: DataFrame, as_of) -> DataFrame:
    """Cumulative revenue of each registration month after 1, 2, 3, ... periods of 30 days.

    A period is observed once it is over for the month's last user. Later ones grow as
    the months did that have got that far. Everything after the sums per month and period
    is a few rows for each month, however large the inputs are.
    """
    today = F.lit(as_datetime(as_of).date().isoformat()).cast("date")
    reg = cohorts.registrations(users).where(F.col("reg_date").isNotNull())
    periods = F.floor(F.datediff(today, F.last_day("reg_month")) / PERIOD_DAYS).cast("int")
    months = reg.select("reg_month").distinct().withColumn("seen", periods).where(F.col("seen") >= 1)
    period = (F.floor(F.datediff("pay_date", "reg_date") / PERIOD_DAYS) + 1).cast("int")
    sums = (reg.join(cohorts.daily_revenue(clean), "user_id").withColumn("period", period)
            .where(F.col("period") >= 1).groupBy("reg_month", "period").agg(F.sum("amount").alias("usd")))
    most = F.max("seen").over(Window.partitionBy())
    grid = months.withColumn("most", most).withColumn("period", F.explode(F.sequence(F.lit(1), F.col("most"))))
    so_far = Window.partitionBy("reg_month").orderBy("period")
    known = (grid.join(sums, ["reg_month", "period"], "left")
             .withColumn("total", F.coalesce(F.sum("usd").over(so_far), F.lit(0)).cast("double"))
             .withColumn("before", F.lag("total").over(so_far))
             .withColumn("observed", F.col("period") <= F.col("seen")))
    growth = F.when(F.sum("before") != 0, F.sum("total") / F.sum("before"))
    steps = known.where("observed").groupBy("period").agg(growth.alias("growth"))
    # Each projected total is the last observed one times the growth of every period since.
    rows = known.join(steps, "period")
    since = F.sort_array(F.collect_list(F.when(~F.col("observed"), F.struct("period", "growth"))).over(so_far))
    last = F.max_by(F.when(F.col("observed"), F.col("total")), F.when(F.col("observed"), F.col("period"))).over(so_far)
    projected = F.aggregate(since, last, lambda usd, step: usd * step["growth"])
    return rows.select("reg_month", "period", "observed", projected.alias("revenue_usd"))
