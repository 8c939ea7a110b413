"""Plan checks: filters reach the scan, no Python in reports, no one-task windows."""

from __future__ import annotations

import re

import pytest

from saffron.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_filter_reaches_the_scan(spark, small):
    plan = _plan(jobs.monthly_summary(spark, small))
    assert "PushedFilters: [IsNotNull(cancelled), EqualTo(cancelled,No)]" in plan


def test_reports_stay_in_the_jvm(spark, small):
    for name in ("monthly_summary", "product_sentiment", "daily_timeseries", "request_sales_kpis"):
        plan = _plan(getattr(jobs, name)(spark, small))
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(jobs.revenue_by_hour(spark, small))
    scan = [ln for ln in plan.splitlines() if "ReadSchema" in ln][0]
    assert "item_name" not in scan and "payment" not in scan


def test_rfm_ranks_do_not_use_a_single_partition_window(spark, small):
    # the only one-task exchange allowed is the table of partition sizes
    lines = _plan(jobs.rfm_scores(spark, small)).splitlines()
    for i, ln in enumerate(lines):
        if "Exchange SinglePartition" in ln:
            assert "_size" in lines[i + 1], lines[i + 1]


def test_results_do_not_depend_on_partitioning(spark, small):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = sorted(map(tuple, jobs.rfm_scores(spark, small).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = sorted(map(tuple, jobs.rfm_scores(spark, small).collect()))
    assert a == b


@pytest.mark.parametrize("report", [
    "request_sales_kpis",
    "request_category_revenue",
    "request_daily_trend",
    "request_monthly_summary",
    "request_revenue_by_hour",
    "request_revenue_by_weekday",
    "request_monthly_by_order_type",
    "request_order_type_share",
    "request_heatmap",
])
def test_no_table_with_a_row_for_each_request_is_broadcast(spark, small, report):
    plan = getattr(jobs, report)(spark, small)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    sent = re.findall(r"\) BroadcastExchange\s*\nInput \[\d+\]: (.*)", plan)
    assert sent and not [columns for columns in sent if "request_id" in columns]
