"""Physical plan shapes that matter at scale."""

import os

from tripyard.operators import reports
from tripyard.operators.enrich import enrich_distances
from tripyard.plans import reports as report_plans
from tripyard.sources.tables import read_trips


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_enrichment_has_no_python_and_is_codegen(spark, data_root):
    df = enrich_distances(read_trips(spark, os.path.join(data_root, "sf0.001")))
    plan = _plan(df)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "WholeStageCodegen" in df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    ) or "*(" in plan


def test_sql_distance_functions_have_no_python(spark, data_root):
    df = report_plans.sql_distance_functions(spark, os.path.join(data_root, "sf0.001"))
    assert "Python" not in _plan(df)


def test_vendor_filter_reaches_the_scan(spark, data_root):
    df = reports.daily_stats(read_trips(spark, os.path.join(data_root, "sf0.001")))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(vendor_id), EqualTo(vendor_id,1)]" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    df = reports.busiest_hours(read_trips(spark, os.path.join(data_root, "sf0.001")))
    plan = _plan(df)
    assert "ReadSchema: struct<pickup_datetime:timestamp_ntz>" in plan


def test_current_trips_filter_trips_without_shuffling_them(spark, data_root):
    from tripyard.operators import versions

    df = versions.current_trips(read_trips(spark, os.path.join(data_root, "sf0.001")))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan
    assert "BroadcastHashJoin" in plan
