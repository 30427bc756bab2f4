"""WARC sink and source for ``.warc.gz`` files with one gzip member per record.

I/O goes through Spark's text data source, so archives can be stored on any file system that Spark supports,
failed tasks leave no partial files, and archives of any size are streamed record by record.
"""

import gzip
import hashlib
import json
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from comeback.llm.expressions import null_to_empty
from comeback.llm.frames import look_up, set_default_arrow_batch_size
from comeback.llm.warc_format import (
    MAGIC,
    format_record,
    header,
    parse_records,
    sha1_base32,
    target_uri,
)
from comeback.sources.folders import change_suffixes

ARCHIVE_SUFFIX = ".warc.gz"
COMPRESSION_LEVEL = 6
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Captures the host and request target of a URI. Matches any string.
URI_PATTERN = re.compile(
    r"(?:[^:/?#]+:)?(?://(?:[^/?#]*@)?(?P<host>[^/?#]*))?/?(?P<target>[^#]*)"
)

RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ["archive", "record_id", "record_type", "date", "target_uri"], pa.string()
        ),
        "concurrent_to": pa.list_(pa.string()),
        **dict.fromkeys(
            ["refers_to", "content_type", "declared_digest", "http_header"], pa.string()
        ),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)

# Target size of an output batch. Each record's size is estimated as its payload plus a fixed overhead in bytes.
BATCH_BYTES = 4 << 20
RECORD_OVERHEAD = 512


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
) -> None:
    """Write request, response and metadata records for each page to a new directory, one archive per task.

    The payload is the full ``html`` in UTF-8, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest ``page_id`` (nulls rank lowest, ties go to the largest ``url``) stores
    the payload, and the others get a revisit record referring to its response. The metadata record preserves the
    exact ID and URL as JSON, even if they are null or invalid in a header. ``fetched_at`` sets the record date
    and defaults to now.

    Record IDs are derived from the page ID, URL and payload, so duplicate rows produce identical records. Other
    columns are ignored, and an empty DataFrame produces an archive with no records.
    """
    spark = pages.sparkSession
    set_default_arrow_batch_size(spark)
    df = pages.select(
        col("page_id").cast("long"),
        "url",
        null_to_empty("html").cast("binary").alias("payload"),
    )
    df = df.withColumn("content", unhex(sha2("payload", 256)))
    by_digest = df.where(length("payload") >= min_revisit_bytes).groupBy("content")
    by_digest = by_digest.agg(
        F.max(struct("page_id", "url")).alias("original"), count("*").alias("n_rows")
    )
    df = look_up(
        df, by_digest.where(col("n_rows") > 1), "content", spread_by=col("page_id")
    )

    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    members = df.mapInArrow(partial(_compress_captures, date), "members BINARY")
    members.select(col("members").cast("string")).write.text(
        output_dir, compression="none", lineSep="\0"
    )
    change_suffixes(spark, output_dir, ".txt", ARCHIVE_SUFFIX)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the ``.warc.gz`` files at ``path`` into one ``RECORD_SCHEMA`` row per record, without a shuffle.

    HTTP blocks are split into ``http_header`` and the raw, undecoded ``payload``. ``payload_bytes`` and
    ``payload_digest`` are computed from the bytes read, so payloads can be verified against ``declared_digest``.
    A corrupt archive fails the job with an error that names the file.
    """
    set_default_arrow_batch_size(spark)
    chunks = spark.read.text(
        path,
        lineSep=MAGIC.decode(),
        pathGlobFilter=f"*{ARCHIVE_SUFFIX}",
        recursiveFileLookup=True,
    )
    chunks = chunks.select(
        col("_metadata.file_path").alias("archive"), col("value").cast("binary")
    )
    return chunks.mapInArrow(_parse_archives, from_arrow_schema(RECORD_SCHEMA))


def _compress_captures(
    date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = [
            _encode_gzip_members(_format_capture_records(page, date))
            for page in batch.to_pylist()
        ]
        yield pa.record_batch({"members": pa.array(members, pa.binary())})


def _encode_gzip_members(records: Iterable[bytes]) -> bytes:
    """Gzip each record and drop the final zero byte, which the text writer restores as its line separator.

    That byte is the most significant byte of the last record's length. If the record is large enough to make it
    nonzero, an empty gzip member is appended first.
    """
    members = b"".join(
        gzip.compress(record, COMPRESSION_LEVEL, mtime=0) for record in records
    )
    return (members + gzip.compress(b"", mtime=0) if members[-1] else members)[:-1]


def _record_id(record_type: str, page: dict, content_hash: bytes) -> str:
    digest = hashlib.sha1(
        json.dumps([record_type, page["page_id"], page["url"]]).encode() + content_hash
    ).digest()
    return f"<{uuid.UUID(bytes=digest[:16], version=5).urn}>"


def _format_capture_records(page: dict, date: str) -> Iterator[bytes]:
    """Yield a page's request, response (or revisit) and metadata records.

    The request and metadata records link to the response through ``WARC-Concurrent-To``.
    """
    payload = page["payload"]
    content_hash = page["content"]
    original = page["original"] or page
    response_id, original_id = (
        _record_id("response", source, content_hash) for source in (page, original)
    )
    common_fields = {"WARC-Date": date, "WARC-Target-URI": target_uri(page["url"])}

    def format_concurrent_record(
        record_type: str, content_type: str, block: bytes
    ) -> bytes:
        fields = {
            **common_fields,
            "WARC-Concurrent-To": response_id,
            "Content-Type": content_type,
        }
        return format_record(
            record_type, _record_id(record_type, page, content_hash), fields, block
        )

    uri_parts = URI_PATTERN.match(common_fields["WARC-Target-URI"])
    request_header = header(
        f"GET /{uri_parts['target']} HTTP/1.1", {"Host": uri_parts["host"] or ""}
    )
    yield format_concurrent_record(
        "request", "application/http; msgtype=request", request_header
    )

    response_header = header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        **common_fields,
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if response_id == original_id:
        yield format_record("response", response_id, fields, response_header + payload)
    else:
        revisit_fields = {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
            "WARC-Refers-To-Target-URI": target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
        yield format_record(
            "revisit", response_id, fields | revisit_fields, response_header
        )
    yield format_concurrent_record(
        "metadata",
        "application/json",
        json.dumps({key: page[key] for key in ("page_id", "url")}).encode(),
    )


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse archive chunks into batches of records.

    Spark never splits a gzip file, so all chunks of an archive reach the same task in order.
    """
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    buffer, buffered_bytes = [], 0
    for archive, archive_rows in groupby(rows, itemgetter(0)):
        for record in parse_records(map(itemgetter(1), archive_rows), archive):
            buffer.append(record)
            buffered_bytes += record["payload_bytes"] + RECORD_OVERHEAD
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
                buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
