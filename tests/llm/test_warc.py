import base64
import gzip
import hashlib
from datetime import UTC, datetime
from itertools import accumulate
from random import Random

import pyarrow as pa
import pytest

from farelake.llm.queries import warc_round_trip
from farelake.llm.tables import read_corpus_table
from farelake.llm.warc import read_warc, write_warc
from farelake.llm.warc_members import iter_members_in_range
from farelake.operators.frames import local_rows
from tests.llm.corpus import sort_rows, make_text, with_conflicting_columns
from tests.support import data_folder, collect_sorted_rows


def make_pages_df(spark, rows):
    return local_rows(
        spark, rows, "page_id bigint, url string, html string"
    ).repartition(3)


def make_gzip_member(block: bytes, level: int = 6) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nX-Note: folded\r\n line\r\nContent-Length: {len(block)}\r\n\r\n"
    return gzip.compress(header.encode() + block + b"\r\n\r\n", level)


def read_in_ranges(content: bytes, size: int) -> list:
    archive = pa.BufferReader(content)
    return [
        member
        for start in range(0, len(content), size)
        for member in iter_members_in_range(archive, start, start + size)
    ]


def expected_records(rows):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    for page_id, payload in payloads:
        canonical_id = max(
            (
                other_id
                for other_id, other_payload in payloads
                if other_payload == payload and other_id is not None
            ),
            default=None,
        )
        type_and_ref = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


@pytest.mark.parametrize("size", [1, 7, 100, 1000, 10**6])
def test_every_record_belongs_to_exactly_one_range(size):
    # These blocks are stored uncompressed, so gzip magic bytes and complete records appear inside another record.
    false_positives = [
        b"\x1f\x8b\x08" * 20,
        gzip.compress(b"no record"),
        make_gzip_member(b"inner") * 3,
    ]
    blocks = [b"", b"first", *false_positives, Random(1).randbytes(3000), b"last"]
    members = [
        make_gzip_member(block, 0 if block in false_positives else 6)
        for block in blocks
    ]
    records = read_in_ranges(b"".join(members), size)
    assert [(record.start, record.block) for record in records] == list(
        zip(accumulate(map(len, members), initial=0), blocks)
    )
    assert records[0].fields["x-note"] == "folded line"


def test_large_nested_archive_is_not_parsed_as_records():
    nested_archive = b"".join(
        make_gzip_member(Random(seed).randbytes(2000)) for seed in range(120)
    )
    assert [
        record.block
        for record in read_in_ranges(
            make_gzip_member(nested_archive, 0) + make_gzip_member(b"next"), 30_000
        )
    ] == [nested_archive, b"next"]


@pytest.mark.parametrize("size", [50, 10**6])
@pytest.mark.parametrize("damage", [slice(0, 1), slice(200, 204), slice(-3, None)])
def test_reading_corrupt_archive_raises(size, damage):
    # Deliberately corrupt the archive by deleting a byte range.
    content = bytearray(
        b"".join(make_gzip_member(make_text(seed, 10).encode()) for seed in range(5))
    )
    del content[damage]
    with pytest.raises(ValueError, match="damaged"):
        read_in_ranges(bytes(content), size)


def test_archives_are_standard_warc_and_splittable(spark, tmp_path):
    rows = [
        (i, f"http://example.com/{i}", f"<p>{make_text(i, 200)}</p>") for i in range(40)
    ]
    output_dir = tmp_path / "an archive 100%"
    assert (
        write_warc(
            make_pages_df(spark, rows).coalesce(1),
            str(output_dir),
            captured_at=datetime(2021, 1, 31, tzinfo=UTC),
        )
        == 40
    )
    (archive,) = output_dir.iterdir()
    assert (
        gzip.decompress(archive.read_bytes()).count(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        )
        == 40
    )
    records_df = read_warc(spark, str(output_dir), split_bytes=5000)
    assert records_df.selectExpr("spark_partition_id()").distinct().count() > 5
    assert collect_sorted_rows(records_df, "page_id", "url", "payload", "date") == [
        (page_id, url, html.encode(), "2021-01-31T00:00:00Z")
        for page_id, url, html in rows
    ]
    with pytest.raises(FileExistsError):
        write_warc(make_pages_df(spark, rows), str(output_dir))


def test_small_payloads_are_not_deduplicated_and_urls_are_escaped(spark, tmp_path):
    rows = [
        (1, None, "tiny"),
        (2, "a\r\nb: é", "tiny"),
        (3, "c", "longer"),
        (4, "d", "longer"),
    ]
    write_warc(make_pages_df(spark, rows), str(tmp_path), min_revisit_bytes=5)
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path)), "page_id", "url", "record_type", "payload"
    ) == [
        (1, "about:invalid", "response", b"tiny"),
        (2, "a%0D%0Ab:%20%C3%A9", "response", b"tiny"),
        (3, "c", "revisit", b""),
        (4, "d", "response", b"longer"),
    ]


EDGE_CASE_ROWS = [
    *[
        (1, None, None),
        (2, "u", ""),
        (3, "u", "é\r\n\r\nWARC/1.1"),
        (4, "u", "same"),
        (5, "u", "same"),
    ],
    *[
        (5, "u", "same"),
        (None, "u", "same"),
        (None, "u", "alone"),
        (None, "u", "alone"),
        (4, "u", "other"),
    ],
    *[
        (6, "u", make_text("long", 500_000)),
        *((page_id, "u", "hot") for page_id in range(100, 400)),
    ],
]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_round_trip_with_edge_case_rows_and_conflicting_columns(spark, tmp_path, rows):
    pages_df = with_conflicting_columns(make_pages_df(spark, rows)).selectExpr(
        "*", "1 AS payload", "1 AS size", "1 AS sha1"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    assert collect_sorted_rows(warc_round_trip(spark, str(tmp_path))) == sort_rows(
        expected_records(rows)
    )


def test_round_trip_query_restores_every_page(spark):
    tables_dir = data_folder("sf0.01")
    rows = collect_sorted_rows(read_corpus_table(spark, tables_dir, "pages"))
    assert collect_sorted_rows(warc_round_trip(spark, tables_dir)) == list(
        expected_records(rows)
    )
