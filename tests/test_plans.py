"""Physical-plan properties: column pruning, no Python in reports, partial aggregation."""

import pytest

from orderlens.plans import reports


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [reports.business_totals, reports.market_scorecard_fixed, reports.monthly_trend,
                                 reports.top_three_products_per_category, reports.churn_by_year,
                                 reports.metric_box_stats])
def test_reports_have_no_python_and_aggregate_partially(spark, sf_dir, job):
    df = job(spark, sf_dir)
    text = df._jdf.queryExecution().optimizedPlan().toString() + plan_text(df)
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    formatted = df._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in formatted


def test_business_totals_scan_is_pruned(spark, sf_dir):
    df = reports.business_totals(spark, sf_dir)
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line]
    assert scans
    for line in scans:
        assert "customer_street" not in line and "product_description" not in line
