"""Raw trip CSV files stored as text lines, parsed by header name.

The landed table holds one row per line of an uploaded object: object_key,
upload_id, uploaded_at, line_no and the line's text. A file is its lines in
line_no order; line 1 is the header. Parsing is done per line with native
expressions: the header of each upload is split once, the positions of the
known columns are looked up in it, and every data line is joined to its
upload's header on upload_id. That join is the only shuffle; the header side
has one small row per upload, so adaptive execution broadcasts it when its
measured size allows and falls back to a sort-merge join (with skew splitting)
otherwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.parse import (
    clean_line,
    is_blank,
    is_unparseable,
    parse_value,
    split_fields,
    split_header,
)
from tripyard.schema import (
    CSV_COLUMN_TYPES,
    CSV_TRIP_COLUMNS,
    REQUIRED_CSV_COLUMNS,
    STATUS_CHECKED_COLUMNS,
)

RAW_PREFIX = "raw/"


def is_raw_csv_key(key="object_key") -> Column:
    """Object keys of raw trip files: under raw/ and ending in .csv, case as written."""
    k = F.col(key) if isinstance(key, str) else key
    return k.startswith(RAW_PREFIX) & k.endswith(".csv")


def raw_upload_lines(lines: DataFrame) -> DataFrame:
    """Lines of raw CSV uploads, one row per (upload_id, line_no), cleaned.

    Repeated deliveries of a line are equal in every column, so removing exact
    copies keeps one per (upload_id, line_no). Grouping on the whole row keeps
    it a hash aggregate (no per-key text buffer to sort), and the partial
    aggregate drops copies before the shuffle.
    """
    return (
        lines.where(is_raw_csv_key("object_key"))
        .select("object_key", "upload_id", "uploaded_at", "line_no", "line")
        .distinct()
        .withColumn("line", clean_line("line"))
    )


def upload_headers(lines: DataFrame) -> DataFrame:
    """One row per upload with its header: names, positions of known columns, checks.

    `lines` are the output of `raw_upload_lines`.
    """
    header = lines.where(F.col("line_no") == 1).select(
        "upload_id", "object_key", "uploaded_at", split_header("line").alias("header_columns")
    )
    cols = F.col("header_columns")
    missing = F.filter(
        F.array(*[F.lit(c) for c in sorted(REQUIRED_CSV_COLUMNS)]),
        lambda c: ~F.array_contains(cols, c),
    )
    extra = F.filter(cols, lambda c: ~c.isin(CSV_TRIP_COLUMNS))
    positions = {f"pos_{c}": F.array_position(cols, F.lit(c)).cast("int") for c in CSV_TRIP_COLUMNS}
    return (
        header.withColumn("missing_required", missing)
        .withColumn("extra_columns", extra)
        .withColumn("header_ok", F.size("missing_required") == 0)
        .withColumn("header_width", F.size(cols))
        .withColumns(positions)
    )


def _field(fields: Column, position: Column) -> Column:
    """The field at a 1-based header position; NULL if absent or the line is short."""
    return F.when(position > 0, F.try_element_at(fields, position))


def bound_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Non-blank data lines joined to their upload's header, fields split.

    Adds `fields` (the split line), `raw_<col>` for each known column (its text or
    NULL), and `malformed` (field count differs from the header's).
    """
    body = lines.where((F.col("line_no") > 1) & ~is_blank("line")).select(
        "upload_id", "line_no", split_fields("line").alias("fields")
    )
    joined = body.join(headers, "upload_id")
    raw = {f"raw_{c}": _field(F.col("fields"), F.col(f"pos_{c}")) for c in CSV_TRIP_COLUMNS}
    return joined.withColumns(raw).withColumn("malformed", F.size("fields") != F.col("header_width"))


def typed_columns() -> list[Column]:
    """The eleven trip columns parsed from `raw_<col>` fields."""
    return [parse_value(F.col(f"raw_{c}"), CSV_COLUMN_TYPES[c]).alias(c) for c in CSV_TRIP_COLUMNS]


def extra_columns_json() -> Column:
    """Extra header columns of a line as a JSON object (name -> text), or NULL if none.

    Where a header repeats a name, the second and later ones carry their column's number.
    """
    header = F.col("header_columns")
    named = F.transform(
        header,
        lambda n, i: F.struct(
            F.when(F.array_position(header, n) == i + 1, n).otherwise(F.concat(n, F.lit("#"), (i + 1).cast("string"))).alias("k"),
            F.get(F.col("fields"), i).alias("v"),
            n.alias("name"),
        ),
    )
    extra = F.filter(named, lambda c: F.array_contains(F.col("extra_columns"), c["name"]))
    pairs = F.transform(extra, lambda c: F.struct(c["k"], c["v"]))
    return F.when(F.size("extra_columns") > 0, F.to_json(F.map_from_entries(pairs)))


def parse_trip_lines(lines: DataFrame, keep_extra: bool = False) -> DataFrame:
    """Typed trip rows of every raw CSV upload whose header has the required columns.

    One row per non-blank data line: object_key, upload_id, line_no and the eleven
    trip columns; bad values are NULL. With `keep_extra`, uploaded_at and an
    `extra_columns` JSON text of the line's non-standard columns are added.
    """
    return parse_cleaned_lines(raw_upload_lines(lines), keep_extra)


def parse_cleaned_lines(cleaned: DataFrame, keep_extra: bool = False, first_lines: DataFrame | None = None) -> DataFrame:
    """As `parse_trip_lines`, for lines of which there is one per (upload_id, line_no), cleaned.

    `first_lines` may give the headers where finding them among all lines is costly.
    """
    headers = upload_headers(cleaned if first_lines is None else first_lines).where("header_ok")
    out = bound_data_lines(cleaned, headers.select("upload_id", "object_key", "uploaded_at", *_header_cols(keep_extra)))
    cols = [F.col("object_key"), F.col("upload_id"), F.col("line_no")] + typed_columns()
    if keep_extra:
        cols += [F.col("uploaded_at"), extra_columns_json().alias("extra_columns")]
    return out.select(*cols)


def _header_cols(keep_extra: bool) -> list[str]:
    base = ["header_width"] + [f"pos_{c}" for c in CSV_TRIP_COLUMNS]
    if keep_extra:
        base += ["header_columns", "extra_columns"]
    return base


def header_report(lines: DataFrame) -> DataFrame:
    """Per raw CSV upload: header names, required names missing, extra names, ok flag."""
    headers = upload_headers(raw_upload_lines(lines))
    return headers.select(
        "upload_id", "object_key", "header_columns", "missing_required", "extra_columns", "header_ok"
    )


def ingest_status(lines: DataFrame) -> DataFrame:
    """Per raw CSV upload: data rows, malformed rows, unparseable values and status.

    status is 'error' when the header lacks a required column, else 'ok'.
    unparseable_values counts present, non-missing values of the required
    columns and dropoff_datetime that fail to parse; it is NULL on error.
    """
    cleaned = raw_upload_lines(lines)
    is_data = (F.col("line_no") > 1) & ~is_blank("line")
    uploads = cleaned.groupBy("upload_id", F.col("object_key").alias("source_file"), "uploaded_at").agg(
        F.count_if(is_data).alias("data_rows")
    )
    headers = upload_headers(cleaned)
    bound = bound_data_lines(cleaned, headers.select("upload_id", "header_width", *[f"pos_{c}" for c in CSV_TRIP_COLUMNS]))
    bad = sum(
        (is_unparseable(F.col(f"raw_{c}"), CSV_COLUMN_TYPES[c]).cast("int") for c in STATUS_CHECKED_COLUMNS),
        F.lit(0),
    )
    per_upload = bound.groupBy("upload_id").agg(
        F.count("*").alias("bound_rows"),
        F.count_if("malformed").alias("malformed_rows"),
        F.sum(bad).cast("bigint").alias("unparseable_values"),
    )
    # Data lines are counted per upload independently of the header, so an
    # upload with no line 1 still reports its rows.
    ok = F.coalesce(F.col("header_ok"), F.lit(False))
    return (
        uploads.join(headers.select("upload_id", "header_ok"), "upload_id", "left")
        .join(per_upload, "upload_id", "left")
        .select(
            "upload_id",
            "source_file",
            "uploaded_at",
            F.col("data_rows").cast("bigint").alias("data_rows"),
            F.coalesce("malformed_rows", F.lit(0)).cast("bigint").alias("malformed_rows"),
            F.when(ok, F.coalesce("unparseable_values", F.lit(0))).cast("bigint").alias("unparseable_values"),
            F.when(ok, F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        )
    )


def unparseable_value_counts(lines: DataFrame) -> DataFrame:
    """Per processable upload and known column: values turned into NULL because unparseable.

    Counts are summed per upload in one aggregate (one column per known column),
    then unpivoted, so no line is exploded.
    """
    cleaned = raw_upload_lines(lines)
    headers = upload_headers(cleaned).where("header_ok")
    bound = bound_data_lines(cleaned, headers.select("upload_id", "header_width", *[f"pos_{c}" for c in CSV_TRIP_COLUMNS]))
    checked = [c for c in CSV_TRIP_COLUMNS if CSV_COLUMN_TYPES[c] != "text"]
    sums = bound.groupBy("upload_id").agg(
        *[F.count_if(is_unparseable(F.col(f"raw_{c}"), CSV_COLUMN_TYPES[c])).alias(c) for c in checked]
    )
    long = sums.unpivot("upload_id", checked, "column_name", "unparseable")
    return (
        long.where(F.col("unparseable") > 0)
        .join(headers.select("upload_id", "object_key"), "upload_id")
        .select("object_key", "upload_id", "column_name", F.col("unparseable").cast("bigint"))
    )


def current_raw_uploads(lines: DataFrame) -> DataFrame:
    """Per raw CSV key, its current upload: greatest uploaded_at, then greatest upload_id."""
    uploads = lines.where(is_raw_csv_key("object_key")).groupBy("object_key", "upload_id").agg(
        F.max("uploaded_at").alias("uploaded_at")
    )
    return uploads.groupBy("object_key").agg(
        F.max(F.struct("uploaded_at", "upload_id")).getField("upload_id").alias("upload_id")
    )


def superseded_raw_uploads(lines: DataFrame) -> DataFrame:
    """upload_id of every raw CSV upload that a later upload of the same key replaced."""
    uploads = lines.where(is_raw_csv_key("object_key")).groupBy("object_key", "upload_id").agg(
        F.max("uploaded_at").alias("uploaded_at")
    )
    current = uploads.groupBy("object_key").agg(
        F.max(F.struct("uploaded_at", "upload_id")).getField("upload_id").alias("upload_id")
    )
    return uploads.join(current, ["object_key", "upload_id"], "left_anti").select("upload_id")


def first_raw_uploads(lines: DataFrame) -> DataFrame:
    """Per raw CSV key, its first upload: least uploaded_at, then least upload_id."""
    uploads = lines.where(is_raw_csv_key("object_key")).groupBy("object_key", "upload_id").agg(
        F.max("uploaded_at").alias("uploaded_at")
    )
    return uploads.groupBy("object_key").agg(
        F.min(F.struct("uploaded_at", "upload_id")).getField("upload_id").alias("upload_id")
    )
