"""Archive web pages as WARC records, deduplicating large payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    equal_null,
    format_string,
    isnotnull,
    length,
    lit,
    md5,
    regexp_replace,
    sha1,
    sha2,
    substring_index,
    when,
)

from tripmart.llm.warc import read_warc, write_warc
from tripmart.operators.frames import broadcast_if_small
from tripmart.session import scratch_table

MIN_REVISIT_BYTES = 1000

# Standard WARC profile URI for a revisit record whose payload is identical to another record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    fetched_at: datetime | None = None,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row, dated now by default.

    The payload is the UTF-8 encoded HTML, or empty if null. Among pages with identical payloads of
    at least ``min_revisit_bytes``, the one with the largest id is written as a response and the
    rest as revisits. Null ids sort first, duplicate rows produce duplicate records, and null URLs
    are written as ``about:blank``. Headers identify the page and, for revisits, the original page.
    Payloads are never truncated, empty input writes no files, and other columns are ignored.
    """
    payload = coalesce(col("html"), lit("")).cast("binary")
    pages = pages.select(
        "page_id",
        coalesce("url", lit("about:blank")).alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    originals = (
        pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    pages = pages.join(
        broadcast_if_small(scratch_table(originals, "originals")), "content", "left"
    )

    is_revisit = isnotnull("original") & ~equal_null("original", "page_id")
    http_header = format_string(_HTTP_HEADER_TEMPLATE, length("payload")).cast("binary")
    date = (fetched_at or datetime.now(UTC)).astimezone(UTC)
    columns = {
        "record_type": when(is_revisit, "revisit").otherwise("response"),
        "record_id": _make_record_id(col("page_id")),
        "date": lit(f"{date:%Y-%m-%dT%H:%M:%SZ}"),
        "target_uri": col("url"),
        "payload_digest": concat(lit("sha1:"), sha1("payload")),
        "profile": when(is_revisit, REVISIT_PROFILE),
        "refers_to": when(is_revisit, _make_record_id(col("original"))),
        "page_id": col("page_id").cast("string"),
        "refers_to_page_id": when(is_revisit, col("original").cast("string")),
        "content_type": lit("application/http; msgtype=response"),
        "block": when(is_revisit, http_header).otherwise(
            concat(http_header, "payload")
        ),
    }
    write_warc(
        pages.select([value.alias(name) for name, value in columns.items()]), folder
    )


def read_archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read archives written by ``archive_pages``, returning one row per record.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1), ``record_type`` and
    ``refers_to`` (the original page's id). For responses, the size and digest are computed from the
    stored payload. Revisits store no payload, so these values come from their headers.
    """
    response_columns = ["page_id", "record_type", "payload"]
    responses = read_warc(
        spark, folder, response_columns, "record_type = 'response'"
    ).select(
        col("page_id").cast("long"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
    )
    revisit_columns = [
        "page_id",
        "record_type",
        "payload_digest",
        "refers_to_page_id",
        "http_headers",
    ]
    revisits = read_warc(
        spark, folder, revisit_columns, "record_type = 'revisit'"
    ).select(
        col("page_id").cast("long"),
        col("http_headers")["content-length"].cast("long").alias("payload_bytes"),
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        col("refers_to_page_id").cast("long").alias("refers_to"),
    )
    return responses.unionByName(revisits, allowMissingColumns=True)


def _make_record_id(page_id: Column) -> Column:
    """Derive a name-based UUID from page id and content so a revisit can reference its response."""
    hex_digest = md5(concat_ws(":", page_id, "content"))
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
