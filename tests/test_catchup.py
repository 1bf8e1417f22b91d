"""The one-pass catch-up equals replaying the gated refresh hour by hour."""

import datetime as dt

import pytest
from cohortcast.plans import catchup, reports
from cohortcast.settings import Params
from tests import builders as b
from tests.compare import rows_of
from tests.test_scoring import SCORED_USERS

# Made-up forecast deliveries over one afternoon; the gate passes at some
# hours and fails at others (empty batch, a negative value, an unknown user).
FORECASTS = [
    ("n1", "10", "2026-06-30 09:30:00"), ("n1", "12", "2026-06-30 11:00:00"),
    ("n1", "-5", "2026-06-30 12:10:00"), ("n1", "15", "2026-06-30 13:20:00"),
    ("n2", "20", "2026-06-30 09:00:00"),
    ("n3", "30", "2026-06-30 10:59:59"), ("n3", "31", "2026-06-30 10:59:59"),
    ("n4", "40", "2026-06-30 11:30:00"), ("n4", "41", "2026-06-30 08:00:00"),
    ("n5", "50", "2026-06-30 14:30:00"),
    ("n8", "80", "2026-06-30 15:10:00"),
]
FIRST, LAST = dt.datetime(2026, 6, 30, 9), dt.datetime(2026, 6, 30, 17)


def test_gate_log_agrees_with_the_gate_report(spark):
    users = b.users(spark, SCORED_USERS[:5])
    forecasts = b.forecasts(spark, FORECASTS)
    coeffs = b.coefficients(spark, [("2026-06-01", "", "", "", "0.5", 500)])
    params = Params(now=dt.datetime(2026, 7, 1), stale_hours=1.0)
    log = {r.hour: r.passed for r in
           catchup.gate_by_hour(users, forecasts, coeffs, params, FIRST, LAST).collect()}
    for h, passed in log.items():
        visible = forecasts.where((forecasts.calc_dt < h) | forecasts.calc_dt.isNull())
        report = reports.gate_report(users, visible, coeffs, params.with_(now=h)).collect()
        assert passed == (len(report) == 0), h


def test_catalog_catchup_equals_its_sql_on_a_folder_with_passing_hours(spark, scratch):
    from cohortcast.plans import catalog, sql_statements
    from cohortcast.sources import schemas
    from tests.compare import duck_rows
    folder = scratch + "/tables"
    # the made-up afternoon above, stored as a table folder
    spark.createDataFrame(SCORED_USERS[:5] + [("n2", "US", "18-24", "M", "2026-06-03 00:00:00")],
                          schemas.RAW_USERS).write.parquet(folder + "/users.parquet")
    spark.createDataFrame([], schemas.RAW_PAYMENTS).write.parquet(folder + "/payments.parquet")
    b.forecasts(spark, FORECASTS).write.parquet(folder + "/forecast_1m.parquet")
    b.coefficients(spark, [("2026-06-01", "", "", "", "0.5", 500),
                           ("2026-06-01", "US", "", "", "0.25", 500)]) \
        .write.parquet(folder + "/coefficients.parquet")
    b.stored(spark, [("old", "1", "0.1", "1.10", "2026-06-01 00:00:00"),
                     ("n2", "2", "0.1", "2.20", "2026-06-01 00:00:00")]) \
        .write.parquet(folder + "/user_forecast_3m.parquet")
    got = catalog.hourly_catchup(spark, folder)
    names, expected = duck_rows(folder, sql_statements.HOURLY_CATCHUP)
    assert got.columns == names
    assert rows_of(got) == expected
    assert {str(r.updated_at) for r in got.collect() if r.user_id.startswith("n")} == {
        "2026-06-30 15:00:00"}
