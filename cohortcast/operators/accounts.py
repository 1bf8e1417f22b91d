"""One usable row per account from a raw sign-up export.

The export repeats accounts, sometimes with edited values, and spells attributes
in several ways. A cohort needs one registration time and one segment per
account, and a coefficient's key needs attributes that are never empty, as
``''`` stands for "any".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.settings import DIMENSIONS
from cohortcast.sources.readers import typed_users

UNKNOWN = "UNKNOWN"


def clean_attribute(c: Column) -> Column:
    """Without spaces around it and in upper case; NULL and blank text become ``UNKNOWN``."""
    text = F.upper(F.trim(c))
    return F.when(text != F.lit(""), text).otherwise(F.lit(UNKNOWN))


def clean_users(raw: DataFrame) -> DataFrame:
    """The earliest registration of each account, with clean attributes.

    Of rows with the same time the smallest attributes count, so copies and row
    order change nothing. Accounts without any registration time have no row.
    An account with very many rows sends one per partition across the network.
    """
    rows = typed_users(raw).where(F.col("registered_at").isNotNull()).select(
        "user_id", *[clean_attribute(F.col(a)).alias(a) for a in DIMENSIONS], "registered_at")
    w = Window.partitionBy("user_id").orderBy("registered_at", *DIMENSIONS)
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def unregistered_accounts(raw: DataFrame) -> DataFrame:
    """The unchanged rows of accounts that no row gives a registration time."""
    registered = raw.where(F.col("registered_at").isNotNull()).select("user_id").distinct()
    missing = raw.where(F.col("registered_at").isNull())
    return missing.join(registered, "user_id", "left_anti").select(raw.columns)
