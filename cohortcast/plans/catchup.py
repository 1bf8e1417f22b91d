"""Catch-up of the gated hourly refresh after an outage.

Replaying hour by hour means one gated run per missed hour, each rescanning
every forecast. Instead every hour's gate is evaluated in one distributed
pass, and only then are the passing hours applied in ascending order.

* Each forecast row becomes visible at the first whole hour after its
  ``calc_dt`` (a NULL ``calc_dt`` is visible from the first hour). Rows are
  reduced per (user, visible hour) with the latest-forecast rule, so no user
  holds more rows than there are hours, however long its history.
* A running maximum per user gives the user's latest forecast in force from
  each of those hours to the next. Every gate count is a sum over users of
  flags that switch on and off at such hours, so the counts of all hours come
  from one grouped sum of +/- events and a running total over hours.
* Coefficients and users do not change during a catch-up, so a user's
  winning segment is the same at every hour. The upsert at a passing hour
  rewrites every user visible then, and users only ever become visible, so
  the table after the last passing hour H is the table after
  ``hourly_refresh`` at ``now = H``: that one run is applied, with its gate
  re-checked, and it is equal to the hour-by-hour replay.

Each hour's outcome is committed to a gate log before the upsert; a rerun
after a stop reuses the log and skips an upsert that was already applied.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortcast.functions.columns import micros_between, month_of, ntz_lit
from cohortcast.operators import quality
from cohortcast.operators.joins import broadcast_if_small, materialize
from cohortcast.plans import jobs
from cohortcast.settings import DIMENSIONS, Params, as_datetime
from cohortcast.sources.versioned import VersionedTable

HOUR_US = 3_600_000_000

GATE_LOG = T.StructType([
    T.StructField("hour", T.TimestampNTZType()),
    T.StructField("passed", T.BooleanType()),
    T.StructField("failures", T.ArrayType(T.StringType())),
])

PROGRESS = T.StructType([
    T.StructField("applied_hour", T.TimestampNTZType()),
])


def _floor_div(a: F.Column, b: int) -> F.Column:
    """Exact floor division of a bigint column by a positive constant."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("bigint")


def _hour_index(ts: F.Column, first: dt.datetime) -> F.Column:
    """Index of the first whole hour strictly after ``ts`` (0 = ``first``)."""
    d = micros_between(ts, ntz_lit(first))
    return _floor_div(d, HOUR_US) + F.lit(1)


def gate_by_hour(users: DataFrame, forecasts: DataFrame, coefficients: DataFrame,
                 params: Params, first, last) -> DataFrame:
    """Gate outcome of every whole hour in ``[first, last]``: (hour, passed,
    failures), where failures name ``check:subject`` with the count."""
    first, last = as_datetime(first), as_datetime(last)
    n_hours = int((last - first).total_seconds() // 3600) + 1
    spark = users.sparkSession

    # Visible versions: the best row per (user, first hour it is visible).
    vis = F.when(F.col("calc_dt").isNull(), F.lit(0)).otherwise(
        F.greatest(_hour_index(F.col("calc_dt"), first), F.lit(0)))
    rows = forecasts.select("user_id", "forecast_1m_usd", "calc_dt", vis.alias("k"))
    rows = rows.where(F.col("k") < n_hours)
    best = F.struct(F.col("calc_dt").isNull().alias("k1"), F.col("calc_dt"),
                    F.col("forecast_1m_usd").isNotNull().alias("k2"), F.col("forecast_1m_usd"))
    buckets = rows.groupBy("user_id", "k").agg(F.max(best).alias("b"),
                                                F.max(F.col("calc_dt").isNull()).alias("has_null"))
    w_user = Window.partitionBy("user_id").orderBy("k")
    versions = (buckets
                .withColumn("v", F.max("b").over(w_user.rowsBetween(Window.unboundedPreceding, 0)))
                .withColumn("next_k", F.lead("k").over(w_user))
                .withColumn("first_k", F.min("k").over(Window.partitionBy("user_id")))
                .withColumn("user_has_null", F.max("has_null").over(Window.partitionBy("user_id"))))
    # Three branches read the versions; compute them once.
    versions = materialize(versions)

    # Users rows: multiplicity and the flags that do not change over time.
    cov = broadcast_if_small(quality.coverage_by_month(coefficients, params.min_buyers))
    urows = (users.select("user_id", *DIMENSIONS, month_of(F.col("registered_at")).alias("reg_month"))
             .join(cov.withColumnRenamed("kpi_dt", "reg_month"), "reg_month", "left"))
    month_text = F.date_format("reg_month", "yyyy-MM-dd")
    static_conds = [(F.col(c).isNull(), "nulls", F.lit(c))
                    for c in (*DIMENSIONS, "reg_month")]
    static_conds += [
        (F.col("reg_month").isNull(), "orphans", F.lit("")),
        (F.col("reg_month").isNotNull() & F.col("n_rows").isNull(), "missing_month", month_text),
        (F.col("reg_month").isNotNull() & (F.col("n_rows") > 0) & (F.col("n_fallback") == 0),
         "missing_fallback", month_text),
    ]
    static_flags = (urows.select("user_id", F.explode(F.filter(F.array(*[
        F.struct(F.coalesce(c, F.lit(False)).alias("bad"), F.lit(n).alias("check_name"),
                 s.alias("subject")) for c, n, s in static_conds]), lambda x: x["bad"])).alias("x"))
        .groupBy("user_id", "x.check_name", "x.subject").agg(F.count("*").alias("cnt")))
    mult = users.groupBy("user_id").agg(F.count("*").alias("m"))

    firsts = versions.select("user_id", "first_k").distinct()
    known = firsts.join(mult, "user_id", "left")
    unknown_flags = (known.where(F.col("m").isNull()).select(
        "user_id", F.explode(F.array(*[F.struct(F.lit("nulls").alias("check_name"),
                                                 F.lit(c).alias("subject"))
                                       for c in (*DIMENSIONS, "reg_month")]
                                     + [F.struct(F.lit("orphans").alias("check_name"),
                                                 F.lit("").alias("subject"))])).alias("x"))
        .select("user_id", "x.check_name", "x.subject", F.lit(1).cast("bigint").alias("cnt")))
    static_events = (static_flags.unionByName(unknown_flags).join(firsts, "user_id")
                     .select(F.col("first_k").alias("k"), "check_name", "subject",
                             F.col("cnt").alias("delta")))
    size_events = known.select(F.col("first_k").alias("k"), F.lit("batch_size").alias("check_name"),
                               F.lit("").alias("subject"),
                               F.coalesce(F.col("m"), F.lit(1)).alias("delta"))

    # Flags of the version in force, on from k to next_k, times multiplicity.
    f = F.col("v.forecast_1m_usd")
    version_conds = [
        (f.isNull(), "nulls", "forecast_1m_usd"),
        (F.col("v.calc_dt").isNull(), "nulls", "calc_dt"),
        (f < F.lit(0), "negative", ""),
        (f > F.lit(str(params.max_usd)).cast("decimal(38,6)"), "ceiling", ""),
    ]
    vflags = (versions.join(mult, "user_id", "left")
              .select("k", "next_k", F.coalesce(F.col("m"), F.lit(1)).alias("m"),
                      F.explode(F.filter(F.array(*[
                          F.struct(F.coalesce(c, F.lit(False)).alias("bad"),
                                   F.lit(n).alias("check_name"), F.lit(s).alias("subject"))
                          for c, n, s in version_conds]), lambda x: x["bad"])).alias("x")))
    on_events = vflags.select("k", "x.check_name", "x.subject", F.col("m").alias("delta"))
    off_events = (vflags.where(F.col("next_k").isNotNull())
                  .select(F.col("next_k").alias("k"), "x.check_name", "x.subject",
                          (-F.col("m")).alias("delta")))
    seed = spark.range(1).select(F.lit(0).cast("bigint").alias("k"),
                                 F.lit("batch_size").alias("check_name"), F.lit("").alias("subject"),
                                 F.lit(0).cast("bigint").alias("delta"))
    events = (static_events.unionByName(size_events).unionByName(on_events)
              .unionByName(off_events).unionByName(seed)
              .groupBy("k", "check_name", "subject").agg(F.sum("delta").alias("delta")))
    w_key = Window.partitionBy("check_name", "subject").orderBy("k")
    series = (events.withColumn("value", F.sum("delta").over(
                  w_key.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("until", F.coalesce(F.lead("k").over(w_key), F.lit(n_hours))))
    failing = series.where(
        ((F.col("check_name") == "batch_size") & (F.col("value") < F.lit(params.min_rows)))
        | ((F.col("check_name") != "batch_size") & (F.col("value") > 0)))

    # Freshness: newest calc_dt among users whose latest row is dated.
    dated = (versions.where(~F.col("user_has_null"))
             .groupBy("k").agg(F.max("b.calc_dt").alias("newest")))
    # At most one row per hour, so a single ordered partition is bounded.
    w_all = Window.orderBy("k")
    stale_us = int(round(float(params.stale_hours) * HOUR_US))
    newest = (dated.withColumn("newest", F.max("newest").over(
                  w_all.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("until", F.coalesce(F.lead("k").over(w_all), F.lit(n_hours))))
    d_newest = micros_between(F.col("newest"), ntz_lit(first))
    stale_from = _floor_div(d_newest + F.lit(stale_us), HOUR_US) + F.lit(1)
    stale = newest.select(F.greatest(F.col("k"), stale_from).alias("k"), "until",
                          F.lit("freshness").alias("check_name"), F.lit("").alias("subject"),
                          F.lit(1).cast("bigint").alias("value"))

    intervals = failing.select("k", "until", "check_name", "subject", "value").unionByName(stale)
    per_hour = (intervals.where(F.col("k") < F.col("until"))
                .select(F.explode(F.sequence(F.col("k"), F.col("until") - 1)).alias("k"),
                        F.format_string("%s:%s=%d", "check_name", "subject", "value").alias("f"))
                .groupBy("k").agg(F.sort_array(F.collect_list("f")).alias("failures")))
    hours = spark.range(n_hours).select(F.col("id").cast("bigint").alias("k"))
    start = ntz_lit(first)
    # A batch that is too small fails for its size alone, as in the gate.
    by_size = F.filter("failures", lambda f: f.startswith("batch_size:"))
    per_hour = per_hour.select("k", F.when(F.size(by_size) > 0, by_size).otherwise(F.col("failures")).alias("failures"))
    return (hours.join(per_hour, "k", "left")
            .select(F.timestamp_add("HOUR", F.col("k"), start).alias("hour"),
                    F.col("failures").isNull().alias("passed"),
                    F.coalesce(F.col("failures"), F.array().cast("array<string>")).alias("failures")))


def hourly_catchup(users: DataFrame, forecasts: DataFrame, coefficients: DataFrame,
                   store: VersionedTable, state_location: str, params: Params,
                   first="2026-06-01 01:00:00", last="2026-07-01 00:00:00") -> DataFrame:
    """Replays the gated refresh for every whole hour in ``[first, last]``,
    each hour seeing only forecasts made before it, and returns the table.

    The state of a catch-up belongs to its hours and thresholds, so one location
    serves any number of outages, and a repeated call resumes or changes nothing.
    The inputs are copied there first: rows that land meanwhile play no part."""
    spark = users.sparkSession
    request = repr((str(as_datetime(first)), str(as_datetime(last)), params.with_(now=last)))
    run = f"{state_location}/{hashlib.sha256(request.encode()).hexdigest()[:16]}"
    log_table = VersionedTable(spark, f"{run}/gate_log", GATE_LOG)
    progress = VersionedTable(spark, f"{run}/progress", PROGRESS)
    inputs = {"users": users, "forecasts": forecasts, "coefficients": coefficients}
    copies = {name: VersionedTable(spark, f"{run}/{name}", df.schema) for name, df in inputs.items()}
    if log_table.current_version() is None:
        for name, df in inputs.items():
            copies[name].commit(df)
        log_table.commit(gate_by_hour(*(copies[name].read() for name in inputs), params, first, last))
    users, forecasts, coefficients = (copies[name].read() for name in inputs)
    last_pass = log_table.read().where(F.col("passed")).agg(F.max("hour").alias("h")).collect()[0]["h"]
    if last_pass is None:
        return store.read()
    done = progress.read().agg(F.max("applied_hour").alias("h")).collect()[0]["h"]
    if done is not None and done >= last_pass:
        return store.read()
    visible = forecasts.where(F.col("calc_dt").isNull() | (F.col("calc_dt") < ntz_lit(last_pass)))
    jobs.hourly_refresh(users, visible, coefficients, store, params.with_(now=last_pass))
    progress.commit(spark.range(1).select(ntz_lit(last_pass).alias("applied_hour")))
    return store.read()
