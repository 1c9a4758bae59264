"""Archive web pages as WARC files with large payloads deduplicated, and restore them."""

import base64
import hashlib
import re
import uuid
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.llm.corpus import broadcast_if_small, materialise
from clientela.llm.warc_records import pack_record
from clientela.llm.warc_source import read_warc
from clientela.plans.joins import lookup_join, union_by_name
from clientela.sources.task_files import Batches, TaskFolder, write_files

MIN_REVISIT_BYTES = 1000
FILE_BYTES = 256 << 20
COMPRESSION_LEVEL = 3
ROWS_PER_BATCH = 256
PAGE_HEADER = "X-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html;charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: rows with the largest
    ``page_id`` are written as responses and the rest as revisit records that reference them.

    Null html is treated as empty, null IDs sort lowest, a missing URL becomes ``about:blank``, and
    spaces and control characters in URLs are percent-encoded. Other columns are ignored, and empty
    input produces an empty folder. Records are timestamped with ``captured_at`` (default: now).
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    archive_id = uuid.uuid4()
    is_large = F.length("payload") >= min_revisit_bytes
    hashed_pages = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit(""))
        .cast("binary")
        .alias("payload"),
    ).withColumn("content", F.when(is_large, F.sha2("payload", 256)))
    duplicates = (
        hashed_pages.groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .filter((F.col("copies") > 1) & F.col("content").isNotNull())
    )

    def write_partition(target: TaskFolder, batches: Batches) -> Batches:
        chunks = (
            batch.slice(start, ROWS_PER_BATCH)
            for batch in batches
            for start in range(0, batch.num_rows, ROWS_PER_BATCH)
        )
        records = (
            _build_record(page, archive_id, warc_date)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        for file_index, first_record in enumerate(records):
            temp_file, stream = target.create_draft()
            with stream:
                for record in chain([first_record], records):
                    stream.write(record)
                    if stream.tell() >= file_bytes:
                        break
            file_name = (
                f"part-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
            )
            yield pa.record_batch({"draft": [temp_file], "name": [file_name]})

    write_files(
        lookup_join(hashed_pages, broadcast_if_small(duplicates), ["content"], "left"),
        folder,
        write_partition,
    )


def restore_pages(
    spark: SparkSession, folder: str, **payload_exprs: Column
) -> DataFrame:
    """Read :func:`archive_pages` output as ``page_id``, ``url``, ``record_type`` and ``payload``.

    Each revisit is resolved to the payload of its original response, whose page ID is returned in
    ``refers_to``. Keyword arguments define columns derived from ``payload``; if given, they replace
    it before any shuffle.
    """
    payload_exprs = payload_exprs or {"payload": F.col("payload")}
    page_columns = [
        F.col("headers")[PAGE_HEADER.lower()].cast("bigint").alias("page_id"),
        F.col("target_uri").alias("url"),
        "record_type",
    ]

    def read_by_type(record_type: str, *columns: str) -> DataFrame:
        required_columns = ["record_type", "target_uri", "headers", *columns]
        return read_warc(
            spark, folder, F.col("record_type") == record_type, required_columns
        )

    payload_columns = (expr.alias(name) for name, expr in payload_exprs.items())
    responses = read_by_type("response", "record_id", "payload").select(
        *page_columns, "record_id", *payload_columns
    )
    responses = materialise(responses)
    revisits = read_by_type("revisit", "refers_to").select(
        *page_columns, F.col("refers_to").alias("record_id")
    )
    originals = responses.select(
        "record_id", F.col("page_id").alias("refers_to"), *payload_exprs
    )
    resolved = lookup_join(revisits, originals.distinct(), ["record_id"], "left")
    return union_by_name(resolved, responses).drop("record_id")


def _build_record(page: dict, archive_id: uuid.UUID, warc_date: str) -> bytes:
    payload = page["payload"]
    has_duplicates = page["copies"] is not None
    is_revisit = has_duplicates and page["page_id"] != page["original"]
    # Use a deterministic response ID for duplicated payloads so revisits can derive it independently.
    response_id = (
        uuid.uuid5(archive_id, page["content"]) if has_duplicates else uuid.uuid4()
    )
    url = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{(uuid.uuid4() if is_revisit else response_id).urn}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers[PAGE_HEADER] = str(page["page_id"])
    if is_revisit:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{response_id.urn}>",
        }
    http_header = HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    return pack_record(
        headers, http_header if is_revisit else http_header + payload, COMPRESSION_LEVEL
    )
