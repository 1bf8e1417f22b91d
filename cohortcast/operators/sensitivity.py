"""How the buyer floor changes scoring, for several floors in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.columns import literal_table, rank_of_weight
from cohortcast.operators import scoring


def min_buyers_sensitivity(attrs: DataFrame, coefficients: DataFrame, forecasts: DataFrame,
                           floors) -> DataFrame:
    """Users won by each fallback rank at each floor; rank 0 counts forecast
    users left unscored at that floor.

    Candidates are matched once at the lowest floor; each candidate row is
    then repeated for every floor it clears, and one grouped maximum per
    (floor, user_id) picks the winners, instead of one scoring per floor.
    """
    floors = sorted({int(f) for f in floors})
    cands = scoring.candidates(attrs, scoring.reliable_segments(coefficients, floors[0]))
    per_floor = cands.select("*", F.explode(F.filter(
        F.array(*[F.lit(f).cast("bigint") for f in floors]),
        lambda f: F.col("buyers") >= f)).alias("min_buyers"))
    best = (per_floor.groupBy("min_buyers", "user_id")
            .agg(F.max(F.struct("specificity", "weight", "buyers")).alias("b")))
    ranked = (best.groupBy("min_buyers", rank_of_weight(F.col("b.weight")).alias("rank"))
              .agg(F.count("*").alias("users")))
    n_users = forecasts.select("user_id").distinct().agg(F.count("*")).scalar()
    scored = best.groupBy("min_buyers").agg(F.count("*").alias("scored"))
    all_floors = literal_table(forecasts.sparkSession, "min_buyers", floors, "bigint")
    unscored = (all_floors.join(scored, "min_buyers", "left")
                .select("min_buyers", F.lit(0).alias("rank"),
                        (n_users - F.coalesce(F.col("scored"), F.lit(0))).alias("users"))
                .where(F.col("users") > 0))
    return ranked.unionByName(unscored).select(
        F.col("min_buyers").cast("bigint"), F.col("rank").cast("int"),
        F.col("users").cast("bigint"))
