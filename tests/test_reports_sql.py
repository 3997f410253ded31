"""Every report with a SQL statement of its result equals that SQL run in DuckDB."""

import os

import pytest

from helpers import bag, duckdb_rows
from tripyard.plans import batch_jobs, raw_files, reports, streams
from tripyard.plans.expected_sql import EXPECTED_SQL

STREAMING = {name for name in EXPECTED_SQL if name.startswith("streaming_")}


def _plan(name):
    for module in (reports, raw_files, streams, batch_jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(set(EXPECTED_SQL) - STREAMING))
def test_report_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{folder} not present")
    got = [tuple(r) for r in _plan(name)(spark, data_dir).collect()]
    expected = duckdb_rows(data_dir, EXPECTED_SQL[name])
    assert bag(got) == bag(expected)


@pytest.mark.parametrize("name", sorted(STREAMING))
def test_streaming_report_matches_batch_sql(spark, data_root, name):
    data_dir = os.path.join(data_root, "odd")
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(data_root, "sf0.001")
    got = [tuple(r) for r in _plan(name)(spark, data_dir).collect()]
    assert bag(got) == bag(duckdb_rows(data_dir, EXPECTED_SQL[name]))


def test_sorted_reports_keep_their_order(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    hours = [r.pickup_hour for r in reports.hourly_stats(spark, data_dir).collect()]
    assert hours == sorted(hours, key=lambda h: (h is not None, h))
    busy = [(r["count"], r.pickup_hour) for r in reports.busiest_hours(spark, data_dir).collect()]
    assert busy == sorted(busy, key=lambda x: (-x[0], x[1] is None, x[1]))
