"""Streams fed in several arrivals, with restarts between them, equal the batch results."""

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from helpers import bag
from tripyard.operators import reports, versions
from tripyard.schema import TRIP_SCHEMA
from tripyard.streaming import trips as trip_streams


def _arrivals(table: pa.Table, order_col: str, parts: int) -> list[pa.Table]:
    """Split rows into `parts` arrival chunks in `order_col` order."""
    table = table.sort_by(order_col)
    size = -(-table.num_rows // parts)
    return [table.slice(i, size) for i in range(0, table.num_rows, size)]


def _write(chunk: pa.Table, folder, name: str):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(chunk, os.path.join(folder, name))


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(folder))


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_repeated_delivery_is_emitted_once_by_dedup(spark, data_root, tmp_path):
    pdf = pq.read_table(os.path.join(data_root, "sf0.001", "taxi_trips.parquet")).slice(0, 300)
    landing = tmp_path / "landing"
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _write(pdf, landing, "a.parquet")
    _run(trip_streams.stream_trip_dedup(_stream(spark, landing, TRIP_SCHEMA), out, ckpt))
    _write(pdf, landing, "b.parquet")
    _run(trip_streams.stream_trip_dedup(_stream(spark, landing, TRIP_SCHEMA), out, ckpt))
    got = spark.read.schema(TRIP_SCHEMA).parquet(out)
    _write(pdf, tmp_path / "once", "a.parquet")
    assert got.count() == spark.read.schema(TRIP_SCHEMA).parquet(str(tmp_path / "once")).distinct().count()


def test_refresh_on_arrival_equals_batch_over_processed_trips(spark, data_root):
    from tripyard.plans import batch_jobs, streams
    from tripyard.plans.jobs import as_trips

    data_dir = os.path.join(data_root, "odd")
    got = streams.refresh_on_arrival(spark, data_dir)
    processed = as_trips(batch_jobs.distance_enrichment_job(spark, data_dir))
    assert bag(got.collect()) == bag(reports.daily_stats(processed).collect())


def test_file_arrival_ingest_equals_enrichment_job(spark, data_root):
    from tripyard.plans import batch_jobs, streams

    data_dir = os.path.join(data_root, "odd")
    a = streams.file_arrival_ingest(spark, data_dir)
    b = batch_jobs.distance_enrichment_job(spark, data_dir)
    assert bag(a.collect()) == bag(b.collect())
