"""The quality gate of the hourly refresh, as distributed aggregates.

The batch is each forecast user's latest forecast, left-joined to users. Every
check yields report rows ``(check_name, subject, n_bad, sample_ids, message)``
where ``sample_ids`` are up to five of the smallest distinct offending user
ids. Only the small report ever reaches the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.functions.columns import hours_between, micros_between, ntz_lit
from cohortcast.operators.joins import broadcast_if_small
from cohortcast.settings import DIMENSIONS, Params

NULL_COLUMNS = ["forecast_1m_usd", "calc_dt", "country", "age_group", "gender", "reg_month"]
ROW_CHECKS = ["nulls", "orphans", "negative", "ceiling", "missing_month", "missing_fallback"]
SAMPLE_SIZE = 5


class GateFailed(RuntimeError):
    """Raised by a job when the gate reports failures; nothing was written."""

    def __init__(self, rows):
        self.rows = list(rows)
        lines = [" ".join(filter(None, (r["check_name"], r["subject"], f"({r['n_bad']}):", r["message"])))
                 for r in self.rows]
        super().__init__("\n".join(["the quality gate refuses this batch", *lines]))


def coverage_by_month(coefficients: DataFrame, min_buyers: int) -> DataFrame:
    """Per stored month: number of rows and whether a reliable all-users row exists."""
    all_users = None
    for a in DIMENSIONS:
        term = F.col(a) == F.lit("")
        all_users = term if all_users is None else all_users & term
    return (coefficients.groupBy("kpi_dt")
            .agg(F.count("*").alias("n_rows"),
                 F.count_if(all_users & (F.col("buyers") >= F.lit(min_buyers))).alias("n_fallback")))


def coefficient_coverage(batch: DataFrame, coefficients: DataFrame, min_buyers: int) -> DataFrame:
    """Per registration month of the batch: users, stored rows and fallback."""
    months = (batch.where(F.col("reg_month").isNotNull())
              .groupBy("reg_month").agg(F.sum("_m").cast("bigint").alias("n_users")))
    cov = broadcast_if_small(coverage_by_month(coefficients, min_buyers))
    cov = cov.withColumnRenamed("kpi_dt", "reg_month")
    return (months.join(cov, "reg_month", "left")
            .select("reg_month", "n_users",
                    F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
                    (F.coalesce(F.col("n_fallback"), F.lit(0)) > 0).alias("has_fallback")))


BATCH = "__batch"


def _offenders(batch: DataFrame, coefficients: DataFrame, params: Params, checks,
               with_batch_rows: bool = False) -> DataFrame:
    """One row (check_name, subject, user_id, calc_dt, _m) per failed
    row-level condition, ``_m`` being the number of identical batch rows. ``with_batch_rows`` adds one ``__batch`` row per batch row plus
    one padding row of weight 0, so that a grouped sum over the result always
    holds the batch size and newest calc_dt, even when the batch is empty."""
    rows = batch
    if {"missing_month", "missing_fallback"} & set(checks):  # the others need no coefficients
        cov = broadcast_if_small(coverage_by_month(coefficients, params.min_buyers))
        rows = batch.join(cov.withColumnRenamed("kpi_dt", "reg_month"), "reg_month", "left")
    month_text = F.date_format("reg_month", "yyyy-MM-dd")
    f = F.col("forecast_1m_usd")
    conds = []
    if with_batch_rows:
        conds.append((F.lit(True), BATCH, F.lit("")))
    if "nulls" in checks:
        conds += [(F.col(c).isNull(), "nulls", F.lit(c)) for c in NULL_COLUMNS]
    if "orphans" in checks:
        conds.append((F.col("reg_month").isNull(), "orphans", F.lit("")))
    if "negative" in checks:
        conds.append((f < F.lit(0), "negative", F.lit("")))
    if "ceiling" in checks:
        conds.append((f > F.lit(str(params.max_usd)).cast("decimal(38,6)"), "ceiling", F.lit("")))
    if "missing_month" in checks:
        conds.append((F.col("reg_month").isNotNull() & F.col("n_rows").isNull(),
                      "missing_month", month_text))
    if "missing_fallback" in checks:
        conds.append((F.col("reg_month").isNotNull() & (F.col("n_rows") > 0)
                      & (F.col("n_fallback") == 0), "missing_fallback", month_text))
    flags = F.array(*[F.struct(F.coalesce(c, F.lit(False)).alias("bad"),
                               F.lit(name).alias("check_name"), subj.alias("subject"))
                      for c, name, subj in conds])
    bad = (rows.select("user_id", "calc_dt", "_m",
                       F.explode(F.filter(flags, lambda s: s["bad"])).alias("x"))
           .select("x.check_name", "x.subject", "user_id", "calc_dt", "_m",
                   F.lit(False).alias("_pad")))
    if with_batch_rows:
        pad = batch.sparkSession.range(1).select(
            F.lit(BATCH).alias("check_name"), F.lit("").alias("subject"),
            F.lit(None).cast("string").alias("user_id"),
            F.lit(None).cast("timestamp_ntz").alias("calc_dt"), F.lit(0).cast("bigint").alias("_m"),
            F.lit(True).alias("_pad"))
        bad = bad.unionByName(pad)
    return bad


STALE = "the model has produced nothing within the allowed hours"


def _size_message(n: F.Column, params: Params) -> F.Column:
    return F.format_string("%d rows to forecast where %d are expected", n, F.lit(params.min_rows))


def _messages() -> F.Column:
    c, s, n = F.col("check_name"), F.col("subject"), F.col("n_bad")
    texts = {
        "nulls": F.format_string("column %s is empty in %d rows", s, n),
        "orphans": F.format_string("%d rows belong to no registration month", n),
        "negative": F.format_string("%d latest forecasts lie below zero", n),
        "ceiling": F.format_string("%d latest forecasts lie above the plausible maximum", n),
        "missing_month": F.format_string("month %s was never built, but %d rows need it", s, n),
        "missing_fallback": F.format_string("month %s may leave some of %d rows unscored", s, n),
    }
    return F.coalesce(*[F.when(c == name, text) for name, text in texts.items()], F.lit(""))


def _checked(bad: DataFrame) -> DataFrame:
    """Count, newest calc_dt and samples per (check_name, subject).

    Counts come from a grouped count with map-side partial aggregation. The
    samples use ``dense_rank() <= 5`` per check, which Spark plans as a group
    limit before and after the shuffle, so no check ever gathers more than a
    handful of ids per partition however many rows fail.
    """
    counts = bad.groupBy("check_name", "subject").agg(
        F.sum("_m").cast("bigint").alias("n_bad"), F.max("calc_dt").alias("newest"))
    w = Window.partitionBy("check_name", "subject").orderBy("user_id")
    samples = (bad.where((F.col("check_name") != F.lit(BATCH)) & ~F.col("_pad")
                         & F.col("user_id").isNotNull())
               .withColumn("r", F.dense_rank().over(w)).where(F.col("r") <= SAMPLE_SIZE)
               .groupBy("check_name", "subject")
               .agg(F.sort_array(F.collect_set("user_id")).alias("sample_ids")))
    return counts.join(samples, ["check_name", "subject"], "left")


def row_checks(batch: DataFrame, coefficients: DataFrame, params: Params,
               checks=tuple(ROW_CHECKS)) -> DataFrame:
    """Report rows of the row-level checks only, whatever the batch size."""
    per_check = _checked(_offenders(batch, coefficients, params, checks))
    return per_check.select("check_name", "subject", "n_bad", "sample_ids",
                            _messages().alias("message"))


def batch_summary(batch: DataFrame, now) -> DataFrame:
    """Row count, newest calc_dt, NULL calc_dt count and age in exact hours."""
    return (batch.agg(F.coalesce(F.sum("_m"), F.lit(0)).cast("bigint").alias("n_rows"),
                      F.max("calc_dt").alias("newest_calc_dt"),
                      F.coalesce(F.sum(F.when(F.col("calc_dt").isNull(), F.col("_m"))), F.lit(0))
                      .cast("bigint").alias("n_null_calc_dt"))
            .select("n_rows", "newest_calc_dt", "n_null_calc_dt",
                    hours_between(ntz_lit(now), F.col("newest_calc_dt")).alias("age_hours")))


def freshness_check(batch: DataFrame, params: Params) -> DataFrame:
    """One row when the newest calc_dt is more than ``stale_hours`` old; none
    when all calc_dt are NULL or the newest lies in the future."""
    s = batch.agg(F.max("calc_dt").alias("newest"))
    age_us = micros_between(ntz_lit(params.now), F.col("newest"))
    limit_us = F.lit(int(round(float(params.stale_hours) * 3_600_000_000)))
    return (s.where(age_us > limit_us)
            .select(F.lit("freshness").alias("check_name"), F.lit("").alias("subject"),
                    F.lit(1).cast("bigint").alias("n_bad"),
                    F.array().cast("array<string>").alias("sample_ids"),
                    F.lit(STALE).alias("message")))


def batch_size_check(batch: DataFrame, params: Params) -> DataFrame:
    """One row when the batch has fewer than ``min_rows`` rows."""
    return (batch.agg(F.coalesce(F.sum("_m"), F.lit(0)).cast("bigint").alias("n"))
            .where(F.col("n") < F.lit(params.min_rows))
            .select(F.lit("batch_size").alias("check_name"), F.lit("").alias("subject"),
                    F.col("n").alias("n_bad"), F.array().cast("array<string>").alias("sample_ids"),
                    _size_message(F.col("n"), params).alias("message")))


def gate_report(batch: DataFrame, coefficients: DataFrame, params: Params) -> DataFrame:
    """All failures of the gate. A batch below ``min_rows`` reports only that.

    One grouped aggregate over the flagged rows yields every count together
    with the batch size and newest calc_dt; a window over those few dozen
    grouped rows spreads the batch figures to each of them, and each row then
    becomes zero, one or two report rows.
    """
    per_check = _checked(_offenders(batch, coefficients, params, ROW_CHECKS, with_batch_rows=True))
    everything = Window.partitionBy()
    is_batch = F.col("check_name") == F.lit(BATCH)
    per_check = per_check.select(
        "*", F.max(F.when(is_batch, F.col("n_bad"))).over(everything).alias("_n"),
        F.max(F.when(is_batch, F.col("newest"))).over(everything).alias("_newest"))
    n, newest = F.col("_n"), F.col("_newest")
    limit_us = F.lit(int(round(float(params.stale_hours) * 3_600_000_000)))
    stale = micros_between(ntz_lit(params.now), newest) > limit_us
    ok = n >= F.lit(params.min_rows)
    empty = F.array().cast("array<string>")

    def row(name, subject, n_bad, samples, message):
        return F.struct(F.lit(name).alias("check_name") if isinstance(name, str) else name,
                        subject.alias("subject"), n_bad.cast("bigint").alias("n_bad"),
                        samples.alias("sample_ids"), message.alias("message"))

    size_row = row("batch_size", F.lit(""), n, empty,
                   _size_message(n, params))
    fresh_row = row("freshness", F.lit(""), F.lit(1), empty,
                    F.lit(STALE))
    check_row = row(F.col("check_name"), F.col("subject"), F.col("n_bad"),
                    F.coalesce(F.col("sample_ids"), empty), _messages())
    out = F.when(is_batch, F.array(F.when(~ok, size_row),
                                   F.when(ok & F.coalesce(stale, F.lit(False)), fresh_row))) \
        .otherwise(F.array(F.when(ok, check_row)))
    return (per_check.select(F.explode(F.filter(out, lambda x: x.isNotNull())).alias("r"))
            .select("r.*"))


def require_quality(batch: DataFrame, coefficients: DataFrame, params: Params) -> int:
    """Raises :class:`GateFailed` with every failure, or returns the number of
    users rows to forecast. A caller that reads the batch again passes a
    materialised one."""
    failures = [r.asDict() for r in gate_report(batch, coefficients, params).collect()]
    if failures:
        raise GateFailed(ordered_failures(failures))
    return batch.agg(F.coalesce(F.sum("_m"), F.lit(0)).alias("n")).collect()[0]["n"]


def ordered_failures(report_rows):
    """Report rows in the order a person reads them: size, nulls by column
    order, orphans, negative, ceiling, freshness, then months ascending."""
    order = {"batch_size": 0, "nulls": 1, "orphans": 2, "negative": 3, "ceiling": 4,
             "freshness": 5, "missing_month": 6, "missing_fallback": 6}
    col_order = {c: i for i, c in enumerate(NULL_COLUMNS)}
    return sorted(report_rows, key=lambda r: (order.get(r["check_name"], 9),
                                              col_order.get(r["subject"], 0),
                                              r["subject"], r["check_name"]))
