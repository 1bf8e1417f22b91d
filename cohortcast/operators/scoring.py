"""Latest forecasts, segment matching and three-month projections.

Each user is scored with the coefficients of the *registration* month. The
match is a wildcard join: every attribute of a segment is either ``''`` (any)
or exactly the user's value. It is run as an equi-join by expanding each user
row into its eight key variants, so no nested-loop join is ever planned.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.functions.columns import (month_lit, month_of, priority_weight, round_money,
                                          specificity)
from cohortcast.operators.joins import broadcast_if_small
from cohortcast.settings import DIMENSIONS

ATTRS = list(DIMENSIONS)


def latest_forecast(forecasts: DataFrame) -> DataFrame:
    """One row per user_id: the largest calc_dt, where NULL counts as later
    than any time; ties go to the larger forecast, NULL lowest.

    ``row_number() == 1`` is planned with a group limit before the shuffle,
    so a user with a very long history sends one row per map partition. The
    rule is a maximum, so folding new rows into an earlier result gives the
    same answer.
    """
    w = Window.partitionBy("user_id").orderBy(F.col("calc_dt").desc_nulls_first(),
                                              F.col("forecast_1m_usd").desc_nulls_last())
    return (forecasts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select("user_id", "forecast_1m_usd", "calc_dt"))


def forecast_batch(latest: DataFrame, users: DataFrame) -> DataFrame:
    """Latest forecasts left-joined to users.

    Identical users rows (same id, attributes and registration month) are
    collapsed first and ``_m`` counts them, so a row repeated any number of
    times joins once; counts downstream sum ``_m``, and :func:`listed_batch`
    serves results that must list every users row. ``_known``
    tells a user missing from users (attributes NULL, ``_m`` 1) apart from a
    known user whose attributes are NULL.
    """
    u = (users.select("user_id", *ATTRS, month_of(F.col("registered_at")).alias("reg_month"))
         .groupBy("user_id", *ATTRS, "reg_month").agg(F.count("*").alias("_m"))
         .withColumn("_known", F.lit(True)))
    return (latest.join(u, "user_id", "left")
            .select("user_id", "forecast_1m_usd", "calc_dt", *ATTRS, "reg_month",
                    F.coalesce(F.col("_known"), F.lit(False)).alias("_known"),
                    F.coalesce(F.col("_m"), F.lit(1)).alias("_m")))


def listed_batch(latest: DataFrame, users: DataFrame) -> DataFrame:
    """Latest forecasts with one row for each users row, copies included, and one
    for each unknown user. The known users are an inner join, whose users side
    adaptive execution can split, so the copies of one row need not meet in a task."""
    listed = users.select("user_id", *ATTRS, month_of(F.col("registered_at")).alias("reg_month"))
    known = latest.join(listed, "user_id").withColumn("_known", F.lit(True))
    unknown = latest.join(users.select("user_id").distinct(), "user_id", "left_anti")
    return known.unionByName(unknown.withColumn("_known", F.lit(False)), allowMissingColumns=True)


def user_attributes(batch: DataFrame) -> DataFrame:
    """The batch rows of known users, without the marker column."""
    return batch.where(F.col("_known")).drop("_known")


def reliable_segments(coefficients: DataFrame, min_buyers: int, month=None) -> DataFrame:
    """Coefficient rows with at least ``min_buyers`` buyers (optionally one month)."""
    out = coefficients.where(F.col("buyers") >= F.lit(min_buyers))
    if month is not None:
        out = out.where(F.col("kpi_dt") == month_lit(month))
    return out


def _key_variants():
    """The eight (country, age_group, gender) keys a user can match: each
    attribute is either the user's own value or the wildcard ``''``. A NULL
    or ``''`` own value matches nothing, so it is only met by the wildcard."""
    variants = []
    for mask in product((True, False), repeat=len(ATTRS)):
        fields = [F.col("reg_month").alias("kpi_dt")]
        for concrete, a in zip(mask, ATTRS):
            own = F.when(F.col(a) != F.lit(""), F.col(a))
            fields.append((own if concrete else F.lit("")).alias(a))
        variants.append(F.struct(*fields))
    return F.array(*variants)


def candidates(attrs: DataFrame, segments: DataFrame, small_segments: bool = True) -> DataFrame:
    """Every segment that could score each users row, with specificity and weight.
    ``_m`` carries the number of identical users rows behind each match.

    ``segments`` are the reliable coefficient rows, a few hundred per month.
    They are broadcast after a size check, so the user side is never shuffled
    on the segment key, whose all-users value every user shares. Callers pass
    ``small_segments=False`` for a segment table too costly to count twice;
    adaptive execution then measures it at run time.
    """
    copies = [F.col("_m")] if "_m" in attrs.columns else [F.lit(1).cast("bigint").alias("_m")]
    keyed = attrs.select("user_id", "forecast_1m_usd", *copies,
                         F.explode(_key_variants()).alias("k")).select(
        "user_id", "forecast_1m_usd", "_m", "k.*")
    seg = segments.select("kpi_dt", *ATTRS, "coeff_1m_to_3m", "buyers")
    if small_segments:
        seg = broadcast_if_small(seg)
    matched = keyed.join(seg, ["kpi_dt", *ATTRS])
    return matched.select("user_id", "forecast_1m_usd", "kpi_dt", *ATTRS,
                          "coeff_1m_to_3m", "buyers",
                          specificity().alias("specificity"),
                          priority_weight().alias("weight"), "_m")


def best_segments(cands: DataFrame) -> DataFrame:
    """The winner per user_id: highest specificity, then weight, then buyers,
    then the smallest coefficient with NULL last (then the latest month)."""
    w = Window.partitionBy("user_id").orderBy(
        F.col("specificity").desc(), F.col("weight").desc(), F.col("buyers").desc(),
        F.col("coeff_1m_to_3m").asc_nulls_last(), F.col("kpi_dt").desc())
    return (cands.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select("user_id", "forecast_1m_usd", "kpi_dt", "coeff_1m_to_3m",
                    "buyers", "specificity", "weight"))


def project(best: DataFrame, keep=()) -> DataFrame:
    """``forecast_3m_usd = forecast_1m_usd * (1 + coeff)``, exact in decimals and
    rounded to cents with halves away from zero; NULL if either input is. Columns
    in ``keep`` come along."""
    f3 = F.col("forecast_1m_usd") * (F.lit(1) + F.col("coeff_1m_to_3m"))
    return best.select("user_id", "forecast_1m_usd", "coeff_1m_to_3m",
                       round_money(f3, 2, 18).alias("forecast_3m_usd"), *keep)


def score(attrs: DataFrame, segments: DataFrame, small_segments: bool = True) -> DataFrame:
    """Scores users rows against reliable segments: one row per user_id with a winner."""
    return project(best_segments(candidates(attrs, segments, small_segments)))
