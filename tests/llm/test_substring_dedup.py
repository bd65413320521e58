import hashlib
import re
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm import suffix_arrays
from farelake.llm.queries import repeated_substrings
from farelake.llm.substring_dedup import remove_repeated_substrings
from farelake.llm.suffix_arrays import MergedShards, build_lcp_array, build_suffix_array
from farelake.llm.tables import read_corpus_table
from tests.llm.corpus import (
    documents,
    mutate_text,
    sort_rows,
    make_text,
    with_conflicting_columns,
)
from tests.support import data_folder, collect_sorted_rows

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"b", b"\xff", b"ab" * 9, b"\0" * 7]), min_size=1
).map(b"".join)


def brute_force_substring_dedup(rows, min_length):
    """Compute the expected rows by mapping every byte window to the first document that contains it."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in sort_rows(rows)]
    first_id_by_window, results = {}, []
    for doc_id, data in encoded_rows:
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - min_length + 1 if doc_id is not None else 0):
            if (
                first_id_by_window.setdefault(
                    data[offset : offset + min_length], doc_id
                )
                < doc_id
            ):
                duplicate_mask[offset : offset + min_length] = b"\1" * min_length
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results.append(
            (
                doc_id,
                len(data),
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
                spans,
            )
        )
    return sort_rows(results)


def collect_results(df):
    rows = df.select("doc_id", "n_bytes", "kept", "removed_spans").collect()
    return sort_rows(
        (*row[:2], bytes(row.kept), [tuple(span) for span in row.removed_spans])
        for row in rows
    )


@given(REPETITIVE_BYTES, st.integers(1, 200))
@settings(deadline=None, database=None)
def test_suffix_array_is_sorted_and_lcp_array_is_exact(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[offset : offset + depth] for offset in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected = [0, *(len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:]))]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected


def test_merged_shards_find_first_occurrence_across_search_blocks(monkeypatch):
    monkeypatch.setattr(suffix_arrays, "_SEARCH_BLOCK", 16)
    text = bytes(Random(3).choices(b"\0a", k=900))
    merged = MergedShards(np.frombuffer(text, np.uint8), 9)
    first_id_by_window = {}
    for start in range(0, 900, 100):
        offsets = np.arange(start, start + 100)
        duplicate_offsets = merged.add(start, offsets // 50, offsets % 50 <= 41)
        full_window_offsets = [offset for offset in offsets if offset % 50 <= 41]
        assert sorted(duplicate_offsets) == [
            offset
            for offset in full_window_offsets
            if first_id_by_window.setdefault(text[offset : offset + 9], offset // 50)
            < offset // 50
        ]
    assert [text[offset : offset + 9] for offset in merged.positions] == sorted(
        first_id_by_window
    )


@pytest.mark.parametrize(
    ("length", "sizes"),
    [
        (50, {"bucket_bytes": 6000}),
        (50, {"shard_bytes": 300, "bucket_bytes": 900}),
        (8, {}),
        (131, {}),
    ],
)
def test_dedup_matches_brute_force(spark, length, sizes):
    rng = Random(length)
    texts = [
        mutate_text(make_text(i % 6, 120), rng.randint(0, 9), rng) for i in range(60)
    ]
    texts += [
        f"{make_text(('a', i), i % 7)} {make_text('passage', 55)} {make_text(('b', i), 20)}"
        for i in range(40)
    ]
    texts += [make_text(("own", i), 50) for i in range(10)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert collect_results(
        remove_repeated_substrings(documents(spark, rows), length, **sizes)
    ) == brute_force_substring_dedup(rows, length)


def test_removes_only_duplicates_of_at_least_50_bytes(spark):
    shared_text = "".join(chr(0x30 + i) for i in range(50))
    rows = [
        (3, f"~{shared_text}~"),
        (1, f"!{shared_text}!"),
        (2, f"#{shared_text[:49]}#"),
        (4, shared_text[:25]),
        (5, shared_text[25:]),
    ]
    actual = collect_sorted_rows(
        remove_repeated_substrings(documents(spark, rows)), "doc_id", "kept"
    )
    assert actual == [
        (doc_id, b"~~" if doc_id == 3 else text.encode())
        for doc_id, text in sorted(rows)
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    short_text = make_text("own", 20)
    long_text = make_text("long", 40_000)
    passage = make_text("passage", 20)
    rows = [
        (1, None),
        (2, ""),
        (3, short_text * 3),
        (None, short_text),
        (None, passage),
        (4, passage),
        (4, passage),
    ]
    rows += [
        (5, passage + "é"),
        (5, "other " + short_text),
        (6, passage + "è"),
        (7, long_text),
        (8, f"<{long_text}>"),
    ]
    rows += [
        (9, "\0" * 150_000),
        (10, "\0" * 60),
        (-(2**63), "x" * 50),
        (2**63 - 1, "x" * 51),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = remove_repeated_substrings(docs, keep=docs.columns)
    assert collect_results(deduped_df) == brute_force_substring_dedup(rows, 50)
    assert len(deduped_df.columns) == len(docs.columns) + 1


def test_handles_empty_input(spark):
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark):
    data_dir = data_folder("sf0.001")
    rows = collect_sorted_rows(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(repeated_substrings(spark, data_dir)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, n_bytes, deduped_bytes, spans in brute_force_substring_dedup(
            rows, 50
        )
    ]
