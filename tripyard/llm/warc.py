"""Web archives (WARC 1.1): writing captures, reading records, and putting transactions together.

Every capture has a request, a response (or a revisit, where the payload equals that of
another capture) and a metadata record, the first and last concurrent to the second.
Records are written as text whose lines end where records end, and read back by splitting
at the start of a record. All records of an archive name the same archive id, new for every
archive, right behind the version; no payload can hold it, so none is cut in two.
"""

import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n"
VERSION = "WARC/1.1"
MOST = 2**31 - 1
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a string's UTF-8 bytes in upper-case base 32: five hex digits make four characters."""
    hexed = F.sha1(payload.cast("binary"))
    fours = [F.lpad(F.conv(F.substring(hexed, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*fours), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def _id(page: Column, kind: str) -> Column:
    return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(f":{kind}>"))


def _record(archive: str, date: str, kind: str, page: str, content_type: str, block: list[Column], more: dict[str, Column]) -> Column:
    content = F.concat(*block)
    fields = {
        "WARC-Record-ID": _id(F.col(page), "response" if kind == "revisit" else kind),
        "WARC-Target-URI": F.col("url"),
        "Content-Length": F.octet_length(content).cast("string"),
        **more,
    }
    first = f"{VERSION}{END}WARC-Warcinfo-ID: {archive}{END}WARC-Type: {kind}{END}WARC-Date: {date}{END}Content-Type: {content_type}"
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    return F.concat(F.concat_ws(END, F.lit(first), *lines), F.lit(END + END), content)


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0) -> str:
    """Write `pages` (page_id, url, html) as gzipped archive files to the new folder `folder`; returns the archive id.

    Of captures with equal payloads of at least `least_bytes` bytes, the one with the largest
    page_id has the response; the others are revisits that refer to it, without payload. A
    null html is empty; line ends in a URL are removed. Other columns are ignored; page_id
    must be unique and not null.
    """
    archive, date = f"<urn:uuid:{uuid.uuid4()}>", datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    known = pages.select("page_id", base32_sha1(html).alias("digest"), F.octet_length(html).alias("size"))
    groups = known.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
    repeats = known.where(F.col("size") >= least_bytes).join(groups.where("n > 1"), "digest").where("page_id != original")
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")
    rows = pages.select("page_id", url.alias("url"), html.alias("html"), base32_sha1(html).alias("digest"))
    rows = rows.join(repeats.select("page_id", "original"), "page_id", "left")

    to_main = {"WARC-Concurrent-To": _id(F.col("page_id"), "response")}
    digest = {"WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest"))}
    answer = F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}{END}")
    http = "application/http; msgtype="
    ask = [F.lit("GET "), F.col("url"), F.lit(f" HTTP/1.1{END}{END}")]
    about = [F.lit("page: "), F.col("page_id").cast("string"), F.lit(END)]
    response = _record(archive, date, "response", "page_id", f"{http}response", [answer, F.col("html")], digest)
    referral = {"WARC-Refers-To": _id(F.col("original"), "response")}
    revisit = _record(archive, date, "revisit", "page_id", f"{http}response", [answer], digest | referral)
    records = F.array(
        _record(archive, date, "request", "page_id", f"{http}request", ask, to_main),
        F.when(F.col("original").isNull(), response).otherwise(revisit),
        _record(archive, date, "metadata", "page_id", "application/warc-fields", about, to_main),
    )
    rows.select(F.explode(records).alias("value")).write.option("compression", "gzip").option("lineSep", END + END).text(folder)
    return archive


def read_archive(spark: SparkSession, folder: str, archive: str) -> DataFrame:
    """All records of an archive by `write_archive`: header fields, `content`, and for responses the payload.

    payload_bytes and payload_digest are those of the payload that was read. `complete` is
    false for a record whose content is not as long as its header says.
    """
    start = f"{VERSION}{END}WARC-Warcinfo-ID: {archive}{END}"
    records = spark.read.option("lineSep", start).text(folder).where("value != ''").select(
        F.concat(F.lit(END), F.substring_index("value", END + END, 1)).alias("head"),
        F.substring("value", F.instr("value", END + END) + 4, F.lit(MOST)).alias("content"),
    )

    def field(name: str) -> Column:
        return F.nullif(F.regexp_extract("head", rf"\r\n{name}: ([^\r\n]*)", 1), F.lit(""))

    size = field("Content-Length").cast("long")
    content = F.substring("content", F.lit(1), F.char_length("content") - 4)
    records = records.select(
        field("WARC-Record-ID").alias("record_id"),
        field("WARC-Type").alias("record_type"),
        field("WARC-Target-URI").alias("url"),
        field("WARC-Concurrent-To").alias("concurrent_to"),
        field("WARC-Refers-To").alias("refers_to"),
        size.alias("size"),
        content.alias("content"),
    )
    payload = F.when(F.col("record_type") == "response", F.substring("content", F.instr("content", END + END) + 4, F.lit(MOST)))
    return records.withColumn("payload", payload).select(
        "*",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        (F.octet_length("content") == F.col("size")).alias("complete"),
    )


def captures(records: DataFrame) -> DataFrame:
    """One row per capture: capture_id, url and the nested request, response and metadata records.

    Requests and metadata are joined to the response or revisit that they are concurrent to.
    The fields of parts that are missing are null; a record concurrent to a missing response still gives a row.
    `records` may come without payloads where only their sizes and digests are wanted.
    """
    nested = {"response": ["record_type", "refers_to", "payload", "payload_bytes", "payload_digest", "complete"]}
    nested["response"] = [c for c in nested["response"] if c in records.columns]
    found = records.where("record_type in ('response', 'revisit')").select(
        F.col("record_id").alias("capture_id"), "url", *[F.col(c).alias(f"response_{c}") for c in nested["response"]]
    )
    for kind in ("request", "metadata"):
        nested[kind] = ["record_id", "content", "complete"]
        part = records.where(F.col("record_type") == kind).select(
            F.col("concurrent_to").alias("capture_id"), *[F.col(c).alias(f"{kind}_{c}") for c in nested[kind]]
        )
        found = found.join(part, "capture_id", "full")
    parts = [F.struct(*[F.col(f"{kind}_{c}").alias(c) for c in fields]).alias(kind) for kind, fields in nested.items()]
    return found.select("capture_id", "url", *parts)
