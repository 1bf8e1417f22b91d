"""Approximate profiles against exact brute force, exports and typed reads."""

import os

import pytest
from pyspark.sql import functions as F

from cohortcast.operators import audits, cohorts, scoring
from cohortcast.plans import catalog, reports
from cohortcast.sources import export
from cohortcast.sources.readers import InputFolder
from tests import builders as b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_payers_within_five_percent(spark, data_root, scale):
    t = InputFolder(spark, os.path.join(data_root, scale))
    clean = cohorts.clean_payments(t.payments()).where(
        F.col("pay_date").isNotNull() & F.col("user_id").isNotNull())
    exact = {r.m: (r.n, r.rev, r.payers) for r in clean.groupBy(
        F.trunc("pay_date", "month").alias("m")).agg(
        F.count("*").alias("n"), F.sum("amount").alias("rev"),
        F.count_distinct("user_id").alias("payers")).collect()}
    got = audits.approx_payers_by_month(cohorts.clean_payments(t.payments())).collect()
    assert {r.pay_month for r in got} == set(exact)
    for r in got:
        n, rev, payers = exact[r.pay_month]
        assert (r.payments, r.revenue) == (n, rev)
        assert abs(r.payers_approx - payers) <= 0.05 * payers


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_quantiles_have_rank_error_below_one_percent(spark, data_root, scale):
    t = InputFolder(spark, os.path.join(data_root, scale))
    attrs = scoring.user_attributes(reports.listed_batch(t.users(), t.forecasts()))
    values = {}
    for r in attrs.where(F.col("reg_month").isNotNull() & F.col("forecast_1m_usd").isNotNull()) \
                  .select("reg_month", F.col("forecast_1m_usd").cast("double").alias("v")).collect():
        values.setdefault(r.reg_month, []).append(r.v)
    got = audits.forecast_quantiles_by_month(attrs).collect()
    assert {r.reg_month for r in got} == set(values)
    for r in got:
        vs = sorted(values[r.reg_month])
        n = len(vs)
        assert r.n == n and r.max_usd == vs[-1]
        assert r.p50 <= r.p90 <= r.p99 <= r.max_usd
        for p, q in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert q in vs
            below = sum(1 for v in vs if v < q)
            at_most = sum(1 for v in vs if v <= q)
            tol = 0.01 * n + 1
            assert below <= p * n + tol and at_most >= p * n - tol, (r.reg_month, p, n)


def test_coefficient_csv_round_trip_keeps_wildcards_and_nulls(spark, scratch):
    rows = b.coefficients(spark, [("2026-06-01", "", "", "", None, 0),
                                  ("2026-06-01", "US", "", "F", "0.4000", 12),
                                  ("2026-05-01", 'say "hi", ok', "18-24", "", "-0.0100", 3)])
    location = scratch + "/export"
    first = export.export_coefficients(rows, location)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, rows.collect()))
    second = export.export_coefficients(rows.limit(1), location)
    assert second.count() == 1
    text = open([os.path.join(d, f) for d, _, fs in os.walk(location + "/0000000001")
                 for f in fs if f.endswith(".csv")][0]).read()
    assert text.startswith("kpi_dt,country,age_group,gender,coeff_1m_to_3m,buyers")


def test_export_query_equals_stored_coefficients(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = catalog.export_coefficient_csv(spark, folder)
    expected = InputFolder(spark, folder).coefficients()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_unparseable_dates_fail_the_read(spark):
    # deliberately malformed registration text, made up for the test
    users = b.users(spark, [("x", "US", "25-34", "F", "yesterday at noon")])
    with pytest.raises(Exception) as err:
        users.collect()
    assert "unparseable registered_at" in str(err.value)


def test_all_text_forms_parse_to_wall_clock(spark):
    users = b.users(spark, [("a", None, None, None, "2026-01-05 13:04:59"),
                            ("b", None, None, None, "2026-01-05T13:04:59"),
                            ("c", None, None, None, "2026-01-05 13:04:59.000000"),
                            ("d", None, None, None, "2026-01-05"),
                            ("e", None, None, None, None)])
    got = {r.user_id: r.registered_at for r in users.collect()}
    assert str(got["a"]) == str(got["b"]) == str(got["c"]) == "2026-01-05 13:04:59"
    assert str(got["d"]) == "2026-01-05 00:00:00" and got["e"] is None


def test_shuffle_partitions_follow_input_size(spark, data_root):
    from cohortcast.session import input_bytes, shuffle_partitions_for
    folder = os.path.join(data_root, "sf0.1")
    size = input_bytes(spark, [folder + "/payments.parquet", folder + "/missing.parquet"])
    assert size == os.path.getsize(folder + "/payments.parquet")
    assert shuffle_partitions_for(size) == 8
    assert shuffle_partitions_for(100 << 40) == 409600


def test_csv_inputs_keep_empty_attributes(spark, scratch):
    from cohortcast.sources.readers import read_users
    # two made-up users with an empty and a NULL attribute
    raw = spark.createDataFrame(
        [("u1", "", "25-34", None, "2026-01-05"), ("u2", "US", "", "F", "2026-01-05T10:00:00")],
        "user_id string, country string, age_group string, gender string, registered_at string")
    raw.write.option("header", True).option("nullValue", "\\N").csv(scratch + "/users.csv")
    got = {r.user_id: r for r in read_users(spark, scratch + "/users.csv", "csv",
                                            nullValue="\\N").collect()}
    assert (got["u1"].country, got["u1"].gender) == ("", None)
    assert got["u2"].age_group == "" and str(got["u2"].registered_at) == "2026-01-05 10:00:00"


def test_command_line_writes_a_query_result(spark, data_root, scratch):
    from cohortcast.__main__ import main
    out = scratch + "/report"
    main(["coefficient_report", os.path.join(data_root, "sf0.001"), "kpi='2026-05-01'",
          "--out", out])
    rows = spark.read.parquet(out).collect()
    assert rows and {str(r.kpi_dt) for r in rows} == {"2026-05-01"}
