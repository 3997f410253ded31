"""A slow, obviously-correct parser of raw trip CSV lines, for comparison in tests.

It applies the parsing rules one line at a time with Python's csv module and
plain string tests, over pandas frames small enough for one process.
"""

import csv
import datetime as dt
import math
import re

KNOWN = [
    "id",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "store_and_fwd_flag",
    "trip_duration",
]
REQUIRED = [
    "vendor_id",
    "pickup_datetime",
    "passenger_count",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "trip_duration",
]
KIND = {
    "id": "text",
    "vendor_id": "decimal_int",
    "pickup_datetime": "timestamp",
    "dropoff_datetime": "timestamp",
    "passenger_count": "int",
    "pickup_longitude": "double",
    "pickup_latitude": "double",
    "dropoff_longitude": "double",
    "dropoff_latitude": "double",
    "store_and_fwd_flag": "text",
    "trip_duration": "int",
}
MISSING = {"", "NA", "N/A", "NAN", "NULL"}
INT32 = (-(2**31), 2**31 - 1)


def clean(line):
    if line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def split(line):
    return next(csv.reader([line]))


def missing(v):
    return v is None or v.strip(" ").upper() in MISSING


def _int(text):
    n = int(text)
    return n if INT32[0] <= n <= INT32[1] else None


def parse(v, kind):
    """(value, unparseable) for a raw field."""
    if kind == "text":
        return (None if missing(v) else v), False
    if missing(v):
        return None, False
    s = v.strip(" ")
    out = None
    if kind == "int" and re.fullmatch(r"[+-]?[0-9]+", s):
        out = _int(s)
    elif kind == "decimal_int" and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s):
        whole = s.split(".")[0]
        out = 0 if whole in ("", "+", "-") else _int(whole)
    elif kind == "double":
        if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", s) or re.fullmatch(
            r"(?i)[+-]?inf(inity)?", s
        ):
            out = float(s)
    elif kind == "timestamp":
        m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?", s)
        if m:
            try:
                frac = (m.group(7) or ".")[1:].ljust(6, "0")
                out = dt.datetime(*(int(m.group(i)) for i in range(1, 7)), int(frac))
            except ValueError:
                out = None
    return out, out is None


def parse_uploads(lines_pdf):
    """(rows, status) from a pandas frame of trip_csv_lines.

    rows: dict (upload_id, line_no) -> tuple of the eleven typed values.
    status: dict upload_id -> (data_rows, malformed_rows, unparseable_values, status).
    """
    pdf = lines_pdf[lines_pdf.object_key.str.startswith("raw/") & lines_pdf.object_key.str.endswith(".csv")]
    pdf = pdf.drop_duplicates(["upload_id", "line_no"])
    rows, status, unparseable = {}, {}, {}
    for upload_id, g in pdf.groupby("upload_id"):
        g = g.sort_values("line_no")
        header_line = g[g.line_no == 1]
        header = [h.strip() for h in split(clean(header_line.line.iloc[0]))] if len(header_line) else []
        ok = all(c in header for c in REQUIRED)
        data = [(n, clean(t)) for n, t in zip(g.line_no, g.line) if n > 1 and clean(t).strip() != ""]
        malformed = bad = 0
        for n, text in data:
            fields = split(text)
            malformed += len(fields) != len(header)
            values = []
            for c in KNOWN:
                pos = header.index(c) if c in header else None
                raw = fields[pos] if pos is not None and pos < len(fields) else None
                val, failed = parse(raw, KIND[c])
                if failed and (c in REQUIRED or c == "dropoff_datetime"):
                    bad += 1
                if failed and ok:
                    unparseable[(upload_id, c)] = unparseable.get((upload_id, c), 0) + 1
                values.append(val)
            if ok:
                rows[(upload_id, n)] = tuple(values)
        status[upload_id] = (len(data), malformed, bad if ok else None, "ok" if ok else "error")
    return rows, status, unparseable


def same_value(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b
