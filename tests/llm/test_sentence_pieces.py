import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from farelake.llm.piece_lattice import PieceLattice, lattice_for
from farelake.llm.queries import piece_segmentations
from farelake.llm.sentence_pieces import decode_pieces, encode_pieces, segment_n_best
from farelake.llm.tables import read_corpus_table, read_vocabulary_file
from farelake.operators.frames import local_rows
from tests.llm.corpus import documents, make_text, with_conflicting_columns
from tests.support import data_folder, collect_sorted_rows

MODEL = read_vocabulary_file(None, "piece_bpe_32k.model")
REFERENCE_PROCESSOR = SentencePieceProcessor(model_proto=MODEL)
FRAGMENTS = [*"ate. \n\0é語𐍈1", "th", "ing", "<s>"]


def all_segmentations(text):
    """Yield every segmentation of a normalized text, using SentencePiece's own vocabulary lookup."""
    if not text:
        yield ()
        return
    prefixes = [
        (size, (REFERENCE_PROCESSOR.piece_to_id(text[:size]),))
        for size in range(1, len(text) + 1)
    ]
    prefixes = [
        (size, ids)
        for size, ids in prefixes
        if not REFERENCE_PROCESSOR.is_unknown(*ids)
        and not REFERENCE_PROCESSOR.is_control(*ids)
    ]
    if 1 not in dict(prefixes):
        prefixes.append(
            (
                1,
                tuple(
                    REFERENCE_PROCESSOR.piece_to_id(f"<0x{byte:02X}>")
                    for byte in text[0].encode()
                ),
            )
        )
    yield from (
        ids + suffix_ids
        for size, ids in prefixes
        for suffix_ids in all_segmentations(text[size:])
    )


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=5).map("".join), min_size=1),
    st.integers(1, 9),
)
@settings(deadline=None, database=None)
def test_n_best_matches_brute_force(texts, n):
    lattice = lattice_for(MODEL)
    for text, paths in zip(
        texts, segment_n_best(lattice, pa.array(texts), n), strict=True
    ):
        costs = {
            ids: lattice.costs[list(ids)].sum()
            for ids in all_segmentations(REFERENCE_PROCESSOR.normalize(text))
        }
        assert [cost for cost, _ in paths] == sorted(costs.values())[:n]
        assert [costs.pop(tuple(ids)) for _, ids in paths] == [
            cost for cost, _ in paths
        ]


@pytest.mark.parametrize(
    "text",
    [make_text("whole", 300), "the same words " * 40, "inter" * 200, "=" * 500 + " x"],
)
def test_searching_only_ambiguous_units_matches_full_lattice_search(text):
    lattice = lattice_for(MODEL)
    (paths,) = segment_n_best(lattice, pa.array([text]), 12)
    assert [cost for cost, _ in paths] == [
        path.cost for path in lattice.n_best([f" {text}".encode()], 12)
    ]
    assert len({tuple(ids) for _, ids in paths}) == 12
    assert all(
        REFERENCE_PROCESSOR.decode(ids.tolist()) == text
        and lattice.costs[ids].sum() == cost
        for cost, ids in paths
    )
    assert paths[0][0] <= lattice.costs[REFERENCE_PROCESSOR.encode(text)].sum()


def test_search_uses_model_scores_when_they_are_log_probabilities(monkeypatch):
    # Fake scores that make single characters the most likely pieces. The word boundary marker costs only 1.
    def fake_get_score(processor, piece_id):
        piece = processor.id_to_piece(piece_id)
        return 0.0 if piece == "▁" else -0.5 * len(piece) ** 2

    monkeypatch.setattr(SentencePieceProcessor, "get_score", fake_get_score)
    [[(cost, ids)]] = segment_n_best(PieceLattice(MODEL), pa.array(["the cab"]), 1)
    assert cost == 6 * 500_000 + 2 and REFERENCE_PROCESSOR.id_to_piece(
        ids.tolist()
    ) == list("▁the▁cab")


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, "a▁b"),
        (5, make_text("long", 200_000)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (6, "a" * 50_000), (None, "  x\r\n")])
    )
    encoded_df = encode_pieces(docs, keep=docs.columns)
    assert len(encoded_df.columns) == len(docs.columns) + 1
    actual = collect_sorted_rows(
        encoded_df, "doc_id", "segmentations", "scores", "round_trip"
    )
    assert (
        actual[:2] == [(1, [[]], [0], True), (2, [[]], [0], True)]
        and actual[2] == actual[3]
    )
    assert [row[0] for row in actual if not row[3]] == [4]
    assert all(
        len(scores) == 3 and scores == sorted(scores, reverse=True)
        for _, _, scores, _ in actual[2:]
    )
    assert encode_pieces(documents(spark, [])).isEmpty()


def test_decodes_sentencepiece_ids_and_skips_control_and_invalid_ids(spark):
    text = "  Héllo 𐍈\n世界 "
    rows = [
        (1, REFERENCE_PROCESSOR.encode(text)),
        (2, None),
        (3, []),
        (4, [1, None, -1, 10**6, *REFERENCE_PROCESSOR.encode("x"), 2]),
    ]
    rows.append((5, [REFERENCE_PROCESSOR.piece_to_id("<0xFF>")]))
    decoded_df = decode_pieces(
        with_conflicting_columns(
            local_rows(spark, rows, "doc_id bigint, ids array<int>")
        )
    )
    assert collect_sorted_rows(decoded_df) == [
        (1, text),
        (2, None),
        (3, ""),
        (4, "x"),
        (5, "�"),
    ]


def test_query_segmentations_round_trip_through_sentencepiece(spark):
    data_dir = data_folder("sf0.001")
    rows = collect_sorted_rows(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    segmentations_df = (
        piece_segmentations(spark, data_dir)
        .filter("round_trip")
        .select("doc_id", F.explode("segmentations"))
    )
    assert [
        (doc_id, REFERENCE_PROCESSOR.decode(ids))
        for doc_id, ids in collect_sorted_rows(segmentations_df)
    ] == sorted(rows * 3)
