"""Raw CSV parsing compared with a brute-force per-line parser."""

import datetime as dt
import os

import pandas as pd
import pytest

from brute_force_csv import KNOWN, parse_uploads, same_value
from tripyard.schema import CSV_LINES_SCHEMA
from tripyard.sources import raw_csv

HEADER = ",".join(KNOWN)
T0 = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)


def made_up_lines():
    """Made-up uploads exercising the parsing rules (not real trips)."""
    rows = []

    def upload(key, uid, lines, at=T0):
        for i, text in enumerate(lines, start=1):
            rows.append((key, uid, at, i, text))

    upload(
        "raw/2025/05/01/a.csv",
        1,
        [
            "﻿" + HEADER + "\r",
            'id1,1.9,2025-05-01 08:00:00,2025-05-01 08:10:00,1,-73.98,40.75,-73.97,40.76,"N",600\r',
            "",
            "id2, 2,2025-05-01T09:00:00.25,2025-05-01 09:05:00,x,NA,40.75,abc,40.76,Y,300",
            "id3,1,2025-02-30 01:00:00,,2,-73.9,40.7",
        ],
    )
    upload("raw/2025/05/01/a.csv", 2, [HEADER, "id4,2,2025-05-01 10:00:00,,1,1,2,3,4,N,60"], T0 + dt.timedelta(hours=1))
    upload("raw/2025/05/02/a.csv", 3, [HEADER])
    upload("raw/2025/05/03/b.csv", 4, ["id,vendor_id,pickup_datetime", "id5,1,2025-05-03 00:00:00"])
    upload(
        "raw/2025/05/04/c.csv",
        5,
        [
            "pickup_datetime,id,vendor_id,dropoff_datetime,passenger_count,pickup_latitude,pickup_longitude,"
            "dropoff_latitude,dropoff_longitude,store_and_fwd_flag,trip_duration,trip_note",
            '2025-05-04 11:00:00,id6,2,,3,40.7,-74.0,40.8,-74.0,N,100,"late, ""quiet"" ride"',
        ],
    )
    upload("raw/placeholder.txt", 6, ["folder marker"])
    rows.append(rows[1])  # a repeated delivery of one line
    return rows


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(made_up_lines(), CSV_LINES_SCHEMA)


def _compare(spark, lines_df):
    pdf = lines_df.toPandas()
    rows, status, unparseable = parse_uploads(pdf)
    got = {(r.upload_id, r.line_no): tuple(r[c] for c in KNOWN) for r in raw_csv.parse_trip_lines(lines_df).collect()}
    assert set(got) == set(rows)
    for k, exp in rows.items():
        assert all(same_value(a, b) for a, b in zip(exp, got[k])), (k, exp, got[k])
    st = {r.upload_id: (r.data_rows, r.malformed_rows, r.unparseable_values, r.status) for r in raw_csv.ingest_status(lines_df).collect()}
    assert st == status
    un = {(r.upload_id, r.column_name): r.unparseable for r in raw_csv.unparseable_value_counts(lines_df).collect()}
    assert un == unparseable


def test_made_up_uploads_match_brute_force(spark, lines):
    _compare(spark, lines)


def test_made_up_upload_details(spark, lines):
    got = {(r.upload_id, r.line_no): r for r in raw_csv.parse_trip_lines(lines).collect()}
    r = got[(1, 2)]
    assert (r.vendor_id, r.store_and_fwd_flag, r.trip_duration) == (1, "N", 600)
    assert got[(5, 2)].pickup_latitude == 40.7 and got[(5, 2)].pickup_longitude == -74.0
    assert not any(k[0] in (4, 6) for k in got)
    status = {r.upload_id: r for r in raw_csv.ingest_status(lines).collect()}
    assert status[4].status == "error" and status[4].unparseable_values is None
    assert 6 not in status
    headers = {r.upload_id: r for r in raw_csv.header_report(lines).collect()}
    assert headers[5].extra_columns == ["trip_note"] and headers[5].header_ok
    assert headers[4].missing_required == sorted(
        ["passenger_count", "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude", "trip_duration"]
    )


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_landed_lines_match_brute_force(spark, data_root, folder):
    path = os.path.join(data_root, folder, "trip_csv_lines.parquet")
    df = spark.read.schema(CSV_LINES_SCHEMA).parquet(path)
    pdf = pd.read_parquet(path)
    rows, status, unparseable = parse_uploads(pdf)
    got = {(r.upload_id, r.line_no): tuple(r[c] for c in KNOWN) for r in raw_csv.parse_trip_lines(df).collect()}
    assert set(got) == set(rows)
    assert all(all(same_value(a, b) for a, b in zip(rows[k], got[k])) for k in rows)
    st = {r.upload_id: (r.data_rows, r.malformed_rows, r.unparseable_values, r.status) for r in raw_csv.ingest_status(df).collect()}
    assert st == status
