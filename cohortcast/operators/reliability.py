"""How far growth coefficients can be trusted, and why they change."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.columns import growth_coefficient, month_lit
from cohortcast.operators.joins import broadcast_if_small
from cohortcast.settings import DIMENSIONS

ATTRS = list(DIMENSIONS)
KEY = ["kpi_dt", "grouping_level", *ATTRS]


def _in_every_segment(buyers: DataFrame) -> DataFrame:
    """Each buyer once for each of the eight segments it counts in."""
    segments = []
    for kept in product((True, False), repeat=len(ATTRS)):
        level = sum(0 if k else 1 << (len(ATTRS) - 1 - i) for i, k in enumerate(kept))
        labels = [F.coalesce(F.col(a), F.lit("")) if k else F.lit("") for a, k in zip(ATTRS, kept)]
        segments.append(F.struct(F.lit(level).alias("grouping_level"),
                                 *[label.alias(a) for label, a in zip(labels, ATTRS)]))
    return buyers.select("kpi_dt", F.explode(F.array(*segments)).alias("s"), "rev_1m", "rev_3m") \
        .select("kpi_dt", "s.*", "rev_1m", "rev_3m")


def coefficient_reliability(buyers: DataFrame) -> DataFrame:
    """Coefficient, standard error and largest leave-one-out shift per segment.

    The coefficient is a ratio of sums, so its error comes from the residuals
    ``rev_3m - ratio * rev_1m``. They need the ratio first: a second pass over the
    buyers takes the sums of their segments along. Both figures are NULL for a
    single buyer and exactly 0 when nobody paid after the first month. Buyers
    are aggregated before each shuffle, so the all-users segment is no hot key;
    a NULL and an empty attribute are one segment here.
    """
    rows = _in_every_segment(buyers)
    sums = rows.groupBy(*KEY).agg(F.count("*").alias("buyers"), F.sum("rev_1m").alias("x"),
                                  F.sum("rev_3m").alias("y"))
    x, y = F.col("x").cast("double"), F.col("y").cast("double")
    ratio = y / x
    residual = F.col("rev_3m").cast("double") - ratio * F.col("rev_1m").cast("double")
    left_x, left_y = ((F.col(total) - F.col(own)).cast("double")
                      for total, own in (("x", "rev_1m"), ("y", "rev_3m")))
    shift = F.when(F.col("buyers") > 1, F.abs(left_y / left_x - ratio))
    errors = (rows.join(broadcast_if_small(sums), KEY).groupBy(*KEY, "buyers", "x", "y")
              .agg(F.sum(residual * residual).alias("squares"), F.max(shift).alias("max_shift")))
    n = F.col("buyers").cast("double")
    error = F.when(n > 1, F.sqrt(n / F.greatest(n - 1, F.lit(1.0)) * F.col("squares")) / x)
    money = [F.col(c).cast("decimal(38,2)") for c in ("y", "x")]
    return errors.select(*KEY, growth_coefficient(*money).alias("coeff_1m_to_3m"),
                         F.col("buyers").cast("bigint").alias("buyers"),
                         error.alias("std_error"), "max_shift")


def coefficient_change(buyers: DataFrame, old, new) -> DataFrame:
    """Why the all-users growth moved between the KPI months ``old`` and ``new``.

    Per full segment, ``mix_effect`` is what its changed share of first-month
    revenue did and ``growth_effect`` what its own changed growth did; over all
    segments both sum to the change. ``buyers`` holds both months. Without buyers
    in either month there is nothing to compare and no row.
    """
    def of(month, value):
        return F.when(F.col("kpi_dt") == month_lit(month), value)

    sums = [f(of(month, F.col(c))).alias(f"{name}_{label}")
            for label, month in (("old", old), ("new", new))
            for name, c, f in (("x", "rev_1m", F.sum), ("y", "rev_3m", F.sum),
                               ("n", "kpi_dt", F.count))]
    segments = buyers.groupBy(*ATTRS).agg(*sums)
    total = buyers.agg(*sums).first()
    if not (total["n_old"] and total["n_new"]):
        return _change_rows(segments.where(F.lit(False)), {"old": (1.0, 1.0), "new": (1.0, 1.0)})
    return _change_rows(segments, {k: (float(total[f"x_{k}"]), float(total[f"y_{k}"]))
                                   for k in ("old", "new")})


def _change_rows(segments: DataFrame, totals: dict) -> DataFrame:
    own = {k: F.col(f"y_{k}").cast("double") / F.col(f"x_{k}").cast("double") - 1 for k in totals}
    share = {k: F.coalesce(F.col(f"x_{k}").cast("double") / F.lit(x), F.lit(0.0))
             for k, (x, _) in totals.items()}
    growth = {"old": F.coalesce(own["old"], own["new"]), "new": F.coalesce(own["new"], own["old"])}
    overall = sum(y / x - 1 for x, y in totals.values()) / 2
    mix = (share["new"] - share["old"]) * ((growth["old"] + growth["new"]) / 2 - F.lit(overall))
    change = (growth["new"] - growth["old"]) * (share["old"] + share["new"]) / 2
    return segments.select(*ATTRS, F.col("n_old").alias("old_buyers"), F.col("n_new").alias("new_buyers"),
                           share["old"].alias("old_share"), share["new"].alias("new_share"),
                           growth["old"].alias("old_growth"), growth["new"].alias("new_growth"),
                           mix.alias("mix_effect"), change.alias("growth_effect"))
