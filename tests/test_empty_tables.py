"""Jobs and streams over landed tables without rows, or with placeholder objects only."""

from datetime import datetime

import pytest
from tripyard.plans import batch_jobs, streams
from tripyard.sources.tables import TABLE_SCHEMAS

JOBS = [batch_jobs.distance_enrichment_job, batch_jobs.csv_scan_inferred, streams.file_arrival_ingest, streams.refresh_on_arrival]


@pytest.fixture(scope="module", params=["empty", "placeholders"])
def landed(spark, tmp_path_factory, request):
    folder = str(tmp_path_factory.mktemp(request.param))
    placeholder = [("raw/placeholder.txt", 1, datetime(2025, 1, 1), 1, "keep")]
    for name, schema in TABLE_SCHEMAS.items():
        rows = placeholder if name == "trip_csv_lines" and request.param == "placeholders" else []
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS)
def test_nothing_landed_gives_no_rows(spark, landed, job):
    assert job(spark, landed).collect() == []
