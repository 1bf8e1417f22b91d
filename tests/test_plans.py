"""No registered query plans Python evaluation, a Cartesian product or a
nested-loop join."""

import os

import pytest

from cohortcast.plans import catalog

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin")
LAZY = ["coefficient_report", "forecast_report", "forecast_report_all_months", "score_forecasts",
        "segment_candidates", "best_segment", "quality_gate_report", "cohort_conversion_cube",
        "segment_revenue_cube", "cohort_revenue_curve", "cohort_retention_matrix",
        "min_buyers_sensitivity", "unscored_users", "forecast_change_audit",
        "payment_duplicate_audit", "coefficient_reconciliation", "forecast_backtest",
        "approx_payers_by_month", "forecast_quantiles_by_month", "check_nulls"]


@pytest.mark.parametrize("name", LAZY)
def test_plan_stays_in_the_jvm(spark, data_root, name):
    df = getattr(catalog, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, (name, word)
