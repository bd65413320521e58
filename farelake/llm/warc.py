"""Write web pages to WARC 1.1 archives, and read gzipped archives in parallel by byte range."""

from __future__ import annotations

import base64
import gzip
import uuid
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelake.llm.batches import SLICE_BYTES, slice_batches
from farelake.llm.files import create_output_folder, task_file_name
from farelake.llm.screening import prefilter_by_key
from farelake.llm.warc_members import WarcMember, iter_members_in_range
from farelake.operators.lookup import broadcast_if_small, enable_skew_join
from farelake.storage import materialize, scratch_folder
from farelake.tasks import Batches, map_batches, open_file, whole_file

RECORD_SCHEMA = """
    file string, offset bigint, record_type string, record_id string, refers_to string, page_id bigint,
    url string, date string, payload_digest string, http_headers string, payload binary
"""

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:invalid"


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> int:
    """Write one gzip member per (``page_id``, ``url``, ``html``) row to a new folder and return the record count.

    The payload is the UTF-8 HTML, or empty if null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the largest ``page_id`` is written as a response and the others as revisits that refer to it.
    Null ids rank lowest. Rows tied for the largest id, such as duplicate rows, are all responses with the same
    record id. A null URL is written as ``about:invalid``; spaces, control and non-ASCII characters in a URL
    are percent-encoded. Other columns are ignored, and empty input produces an empty folder.

    Duplicates are detected by digest, so the HTML of a revisit is never shuffled.
    """
    spark = pages.sparkSession
    output_dir = create_output_folder(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Batches) -> Batches:
        rows = (
            row
            for batch in slice_batches(batches, "payload", SLICE_BYTES)
            for row in batch.to_pylist()
        )
        record_count = 0
        if first_row := next(rows, None):
            with whole_file(output_dir, task_file_name(".warc.gz")) as archive:
                for row in chain([first_row], rows):
                    archive.write(
                        gzip.compress(
                            _serialize_record(date, **row), compresslevel=6, mtime=0
                        )
                    )
                    record_count += 1
        yield pa.record_batch({"records": [record_count]})

    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        F.unhex(F.sha1(payload)).alias("sha1"),
        F.octet_length(payload).alias("size"),
        payload.alias("payload"),
    )
    with scratch_folder(spark, "warc") as scratch:
        capture_metadata = materialize(
            captures.drop("payload").where(F.col("size") >= min_revisit_bytes),
            "heads",
            scratch,
        )
        revisits = materialize(_find_revisits(capture_metadata), "revisits", scratch)
        revisit_keys = broadcast_if_small(
            revisits.select("page_id", "sha1").toDF("copy_id", "copy_sha1")
        )
        is_revisit = F.col("page_id").eqNullSafe(F.col("copy_id")) & (
            F.col("sha1") == F.col("copy_sha1")
        )
        candidates, non_candidates = prefilter_by_key(
            captures, "page_id", revisits, "page_id", scratch
        )
        responses = candidates.join(revisit_keys, is_revisit, "left_anti").union(
            non_candidates
        )
        records = responses.unionByName(revisits, allowMissingColumns=True)
        return (
            map_batches(records, write_partition, "records bigint")
            .agg(F.sum("records"))
            .first()[0]
            or 0
        )


def _find_revisits(capture_metadata: DataFrame) -> DataFrame:
    """Return captures that share a payload digest with a larger page id, with the largest as ``original_id``."""
    originals = capture_metadata.groupBy("sha1").agg(
        F.max("page_id").alias("original_id"), F.count("*").alias("copies")
    )
    duplicate_digests = originals.where("copies > 1").drop("copies")
    return capture_metadata.join(enable_skew_join(duplicate_digests), "sha1").where(
        "NOT page_id <=> original_id"
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{digest}/{page_id}').urn}>"


def _serialize_record(
    date: str,
    page_id: int | None,
    url: str | None,
    sha1: bytes,
    size: int,
    payload: bytes | None,
    original_id: int | None,
) -> bytes:
    digest = "sha1:" + base64.b32encode(sha1).decode()
    is_revisit = original_id is not None
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    block = http_headers.encode() + (payload or b"")
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or _PLACEHOLDER_URL, safe=punctuation),
        "WARC-Payload-Digest": digest,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(original_id, digest) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_headers = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{warc_headers}\r\n".encode() + block + b"\r\n\r\n"


def read_warc(spark: SparkSession, path: str, split_bytes: int = 32 << 20) -> DataFrame:
    """Read all ``.warc.gz`` files under ``path`` into a DataFrame with ``RECORD_SCHEMA``.

    Files are divided into splits of ``split_bytes``, and each task reads the records that start in its split,
    so a large archive can be read in parallel without an index. Each record must be a separate gzip member;
    a corrupt archive fails the read rather than dropping records. The payload is the raw body for HTTP
    records and the whole content block otherwise. Missing headers are returned as null.
    """
    file_reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    split_starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = (
        file_reader.load(path)
        .where("length > 0")
        .select("path", F.explode(split_starts).alias("start"))
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            with open_file(split["path"]) as archive:
                for member in iter_members_in_range(
                    archive, split["start"], split["start"] + split_bytes
                ):
                    rows.append(_member_to_row(split["path"], member))
                    buffered_bytes += len(member.block) + member.end - member.start
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return map_batches(
        splits.repartition(max(splits.count(), 1)), read_partition, RECORD_SCHEMA
    )


def _member_to_row(file_path: str, member: WarcMember) -> dict:
    get_field = member.fields.get
    http_headers = None
    payload = member.block
    if get_field("content-type", "").startswith("application/http"):
        header_bytes, _, payload = member.block.partition(b"\r\n\r\n")
        http_headers = header_bytes.decode("latin-1")
    return {
        "file": file_path,
        "offset": member.start,
        "record_type": get_field("warc-type"),
        "record_id": get_field("warc-record-id"),
        "refers_to": get_field("warc-refers-to"),
        "page_id": int(get_field("page-id")) if get_field("page-id") else None,
        "url": get_field("warc-target-uri"),
        "date": get_field("warc-date"),
        "payload_digest": get_field("warc-payload-digest"),
        "http_headers": http_headers,
        "payload": payload,
    }
