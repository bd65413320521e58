import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farelake.llm import byte_bpe
from farelake.llm.plane_format import PLANE_BITS, ShardReader, ShardWriter, to_planes
from farelake.llm.queries import token_file_round_trip
from farelake.llm.tables import read_corpus_table, read_vocabulary_file
from farelake.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import documents, make_text, with_conflicting_columns
from tests.support import data_folder, collect_sorted_rows

TOKENIZER_DEFINITION = read_vocabulary_file(None, "byte_bpe_50k.json")
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0  　\0a1.é€語😀",
    "  ",
    "'s",
    "'",
    "ll",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def plain_ids():
    """Return a reference encoder that tokenizes a whole text in a single ``tokenizers`` call."""
    tokenizer = Tokenizer.from_buffer(TOKENIZER_DEFINITION)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def shard_bytes(ids, chunk_ids, plane_bits):
    stream = pa.BufferOutputStream()
    writer = ShardWriter(stream, chunk_ids, plane_bits)
    for doc_id, doc_tokens in enumerate(np.array_split(ids, 3)):
        writer.add(pa.array([doc_id]), np.array([len(doc_tokens)]), doc_tokens)
    writer.finish()
    return stream.getvalue().to_pybytes()


@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
@settings(deadline=None, database=None, max_examples=400)
def test_per_word_encoding_matches_whole_text_encoding(plain_ids, texts):
    ids, offsets = byte_bpe.encoder_for(TOKENIZER_DEFINITION).encode(
        pa.array(texts, pa.string())
    )
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == list(
        map(plain_ids, texts)
    )


def test_word_cache_resets_when_full(plain_ids, monkeypatch):
    monkeypatch.setattr(byte_bpe, "_MEMO_BYTES", 1000)
    encoder = byte_bpe.ByteBpeEncoder(TOKENIZER_DEFINITION)
    for text in (make_text(1, 2000), make_text(2, 2000), make_text(1, 30)):
        assert encoder.encode(pa.array([text]))[0].tolist() == plain_ids(text)
    assert len(encoder._words) == 30


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    definition = read_vocabulary_file(None, "word_bpe_49k.json")
    text = "Two  WORDS\nmore"
    ids, _ = byte_bpe.ByteBpeEncoder(definition).encode(pa.array([text, None]))
    assert (
        ids.tolist()
        == Tokenizer.from_buffer(definition).encode(text, add_special_tokens=False).ids
    )


def test_to_planes_splits_ids_into_byte_or_bit_planes():
    ids = np.array([0x0102, 0x0301])
    assert to_planes(ids, 8).tolist() == [[2, 1], [1, 3], [0, 0], [0, 0]]
    assert to_planes(ids, 1)[:10, 0].tolist() == [
        0x40,
        0x80,
        0,
        0,
        0,
        0,
        0,
        0,
        0xC0,
        0x40,
    ]


@pytest.mark.parametrize("plane_bits", PLANE_BITS)
@pytest.mark.parametrize("count", [0, 1, 64, 1001])
def test_shard_supports_arbitrary_range_reads(plane_bits, count):
    rng = np.random.default_rng(count)
    ids = rng.integers(0, 2**32, count, np.uint32)
    reader = ShardReader(pa.BufferReader(shard_bytes(ids, 64, plane_bits)))
    for start, end in [(0, count), *np.sort(rng.integers(0, count + 1, (30, 2)))]:
        assert reader.read(start, end).tolist() == ids[start:end].tolist()


@pytest.mark.parametrize("plane_bits", PLANE_BITS)
def test_unused_high_bits_do_not_inflate_shard_size(plane_bits):
    ids = np.random.default_rng(1).integers(0, 2**12, 200_000, np.uint32)
    assert len(shard_bytes(ids, 1 << 16, plane_bits)) < 1.55 * len(ids)


def test_corruption_is_detected_and_other_chunks_stay_readable():
    # Deliberately corrupt the first chunk.
    content = bytearray(shard_bytes(np.arange(1000, dtype=np.uint32), 100, 8))
    content[40] ^= 1
    reader = ShardReader(pa.BufferReader(content))
    assert reader.read(100, 102).tolist() == [100, 101]
    with pytest.raises(Exception, match="checksum"):
        reader.read(0, 1)
    with pytest.raises(ValueError, match="not a whole file"):
        ShardReader(pa.BufferReader(content[:-1]))


@pytest.mark.parametrize("plane_bits", PLANE_BITS)
def test_round_trip_with_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, configure, plain_ids, plane_bits
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rows = [
        (-5, "first"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, make_text("long", 60_000)),
    ]
    rows += [(5, "x" * 100_000), (2**63 - 1, "<|endoftext|>"), (None, "last")]
    docs_df = with_conflicting_columns(documents(spark, rows[::-1]))
    write_token_files(
        docs_df, str(tmp_path), 70_000, chunk_ids=1000, plane_bits=plane_bits
    )
    assert len(list(tmp_path.glob("*.ids"))) > 1
    expected_ids = [np.array([*plain_ids(text), 70_000], "<u4") for _, text in rows]
    assert collect_sorted_rows(
        read_token_files(spark, str(tmp_path)), "start", "doc_id", "n_tokens", "ids"
    ) == [
        (start, row[0], len(tokens), tokens.tobytes())
        for start, row, tokens in zip(
            accumulate(map(len, expected_ids), initial=0), rows, expected_ids
        )
    ]


def test_round_trip_with_empty_table(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), 2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_round_trip_query_matches_reference_tokenizer(spark, plain_ids):
    tables_dir = data_folder("sf0.001")
    rows = collect_sorted_rows(
        read_corpus_table(spark, tables_dir, "documents"), "doc_id", "text"
    )
    expected_ids = [np.array([*plain_ids(text), 2], "<u4") for _, text in rows]
    assert collect_sorted_rows(token_file_round_trip(spark, tables_dir)) == [
        (row[0], start, len(tokens), zlib.crc32(tokens))
        for start, row, tokens in zip(
            accumulate(map(len, expected_ids), initial=0), rows, expected_ids
        )
    ]
