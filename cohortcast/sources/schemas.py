"""Declared schemas of the five tables. Nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# users and payments arrive from a CSV import: their times are text.
RAW_USERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("age_group", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("registered_at", T.StringType()),
])

RAW_PAYMENTS = T.StructType([
    T.StructField("payment_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.StringType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("age_group", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("registered_at", T.TimestampNTZType()),
])

PAYMENTS = T.StructType([
    T.StructField("payment_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

FORECASTS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("forecast_1m_usd", T.DecimalType(18, 6)),
    T.StructField("calc_dt", T.TimestampNTZType()),
])

COEFFICIENTS = T.StructType([
    T.StructField("kpi_dt", T.DateType()),
    T.StructField("country", T.StringType()),
    T.StructField("age_group", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("coeff_1m_to_3m", T.DecimalType(12, 4)),
    T.StructField("buyers", T.LongType()),
])

USER_FORECASTS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("forecast_1m_usd", T.DecimalType(18, 6)),
    T.StructField("coeff_1m_to_3m", T.DecimalType(12, 4)),
    T.StructField("forecast_3m_usd", T.DecimalType(18, 2)),
    T.StructField("updated_at", T.TimestampType()),
])

# One row per failed check of the quality gate.
GATE_REPORT = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("n_bad", T.LongType()),
    T.StructField("sample_ids", T.ArrayType(T.StringType())),
    T.StructField("message", T.StringType()),
])

COEFFICIENT_KEY = ["kpi_dt", "country", "age_group", "gender"]

CLEAN_PAYMENTS = T.StructType([
    T.StructField("payment_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("pay_date", T.DateType()),
])

USER_REVENUE = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("age_group", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("rev_1m", T.DecimalType(28, 2)),
    T.StructField("rev_3m", T.DecimalType(28, 2)),
])

CLEAN_USERS = T.StructType([T.StructField(c, T.StringType()) for c in
                            ("user_id", "country", "age_group", "gender")]
                           + [T.StructField("registered_at", T.TimestampNTZType())])

# The state behind a stream of payments: each user's revenue rows after a batch.
USER_REVENUE_VERSIONS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("batch", T.LongType()),
    T.StructField("rows", T.ArrayType(T.StructType(USER_REVENUE.fields[1:]))),
])

TOUCHED_USERS = T.StructType([T.StructField("batch", T.LongType()),
                              T.StructField("user_id", T.StringType())])
