import re
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from farelake.llm import jaccard_blocks, jaccard_join
from farelake.llm.jaccard_join import drop_near_duplicates, similarity_classes
from farelake.llm.partenum import PartEnum
from farelake.llm.queries import near_duplicate_components
from farelake.llm.tables import read_corpus_table
from tests.llm.corpus import (
    documents,
    mutate_text,
    sort_rows,
    make_text,
    with_conflicting_columns,
    make_words,
)
from tests.support import data_folder, collect_sorted_rows


def make_shingles(text, width):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_pairs(rows, width, threshold_percent):
    """Compute the expected connected components and link counts by comparing all document pairs."""
    shingle_sets = [make_shingles(text, width) for _, text in rows]
    link_counts = [0] * len(rows)
    parent = {doc_id: doc_id for doc_id, _ in rows}

    def find_root(node):
        return node if parent[node] == node else find_root(parent[node])

    for a, b in combinations(
        [i for i, row in enumerate(rows) if row[0] is not None and shingle_sets[i]], 2
    ):
        overlap = (
            len(shingle_sets[a] & shingle_sets[b])
            if len(shingle_sets[a])
            < 2 * len(shingle_sets[b])
            < 4 * len(shingle_sets[a])
            else 0
        )
        if 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            min_root, max_root = sorted((find_root(rows[a][0]), find_root(rows[b][0])))
            parent[max_root] = min_root
    return sort_rows(
        (row[0], len(shingles), find_root(row[0]), count)
        for row, shingles, count in zip(rows, shingle_sets, link_counts)
    )


@pytest.fixture(scope="module")
def families():
    """Return exact and near-duplicate clusters of varying sizes, a chain of edits, and texts sharing a passage."""
    rng, texts = Random(5), []
    for size, n_copies in [
        (3, 3),
        (9, 4),
        (30, 12),
        (70, 12),
        (200, 60),
        (600, 40),
        (3000, 5),
    ]:
        texts += [
            mutate_text(make_text(size, size), rng.randint(0, 1 + size // 60), rng)
            for _ in range(n_copies)
        ]
    edited_text = make_text("chain", 150)
    for _ in range(25):
        texts.append(edited_text := mutate_text(edited_text, 2, rng))
    texts += [
        f"{make_text(('own', i), i)} {make_text('passage', 60)}" for i in range(40)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("similarity", ["1/2", "4/5", "17/20", "99/100", "1"])
def test_similar_sets_share_more_signatures_than_can_be_pruned(similarity):
    threshold = Fraction(similarity)
    rng = np.random.default_rng(1)
    scheme = PartEnum(threshold)
    for union_size in [*range(1, 260), *rng.integers(260, 5000, 60)]:
        for _ in range(6):
            features = rng.integers(0, 2**64, union_size, np.uint64)
            n_differences = int(union_size * (1 - threshold))
            n_first_only = rng.choice([0, rng.integers(n_differences + 1)])
            first, second = (
                features[: union_size - n_differences + n_first_only],
                features[n_first_only:],
            )
            shared_signatures = np.intersect1d(
                *(
                    scheme.signatures(np.sort(feature_set))
                    for feature_set in (first, second)
                )
            )
            assert shared_signatures.size > scheme.expendable(
                max(len(first), len(second))
            )


def test_unrelated_sets_rarely_share_signatures():
    scheme = PartEnum(Fraction(4, 5))
    rng = np.random.default_rng(2)
    feature_sets = [
        np.sort(rng.integers(0, 2**64, size, np.uint64))
        for size in rng.integers(1, 300, 5000)
    ]
    signatures = np.concatenate(
        [np.unique(scheme.signatures(feature_set)) for feature_set in feature_sets]
    )
    assert len(signatures) - len(np.unique(signatures)) < 50


@pytest.mark.parametrize(
    ("width", "percent", "tile_sets"), [(4, 85, 512), (4, 85, 7), (5, 80, 16)]
)
def test_components_and_link_counts_match_brute_force(
    spark, families, width, percent, tile_sets
):
    result_df = similarity_classes(
        documents(spark, families), width, percent / 100, tile_sets
    )
    assert collect_sorted_rows(result_df) == brute_force_pairs(families, width, percent)


def test_dedup_keeps_min_id_per_component(spark, families):
    deduped_df = drop_near_duplicates(documents(spark, families), tile_sets=7)
    assert collect_sorted_rows(deduped_df, "doc_id") == sorted(
        {(row[2],) for row in brute_force_pairs(families, 5, 80)}
    )


@pytest.mark.parametrize("operator", [similarity_classes, drop_near_duplicates])
def test_large_near_duplicate_cluster_avoids_tiling(spark, monkeypatch, operator):
    assign_tiles = jaccard_blocks._deal
    tiled_row_counts = []
    monkeypatch.setattr(
        jaccard_blocks,
        "_deal",
        lambda entries: tiled_row_counts.append(assign_tiles(entries).count())
        or assign_tiles(entries),
    )
    page = make_text("page", 300)
    result_df = operator(
        documents(spark, [(i, f"{page} visit {i}") for i in range(1500)]), tile_sets=50
    )
    assert tiled_row_counts[0] < 1500
    if operator is similarity_classes:
        assert set(collect_sorted_rows(result_df, "component_id", "n_links")) == {
            (0, 1499)
        }
    else:
        assert collect_sorted_rows(result_df, "doc_id") == [(0,)]


def test_boilerplate_line_generates_no_candidates(spark, monkeypatch):
    def spy_with_shingles(members, *args, original=jaccard_join._with_shingles):
        candidate_counts.append(members.count())
        return original(members, *args)

    candidate_counts = []
    monkeypatch.setattr(jaccard_join, "_with_shingles", spy_with_shingles)
    rows = [(i, f"{make_text('footer', 10)} {make_text(i, 250)}") for i in range(2000)]
    assert drop_near_duplicates(
        documents(spark, rows)
    ).count() == 2000 and candidate_counts == [0]


def test_similarity_threshold_is_inclusive(spark):
    words = make_words("tie", 23)
    rows = [(1, " ".join(words)), (2, " ".join(words[:20])), (3, " ".join(words[4:]))]
    assert collect_sorted_rows(similarity_classes(documents(spark, rows), 4, 0.85)) == [
        (1, 20, 1, 1),
        (2, 17, 1, 1),
        (3, 16, 3, 0),
    ]


LONG_TEXT = make_text("long", 200_000)
EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, None),
        (3, ""),
        (4, " \t\n"),
        (5, "One two"),
        (6, "one\x0bTWO "),
        (7, "É"),
        (8, "é"),
    ],
    *[
        (None, "one two"),
        (None, "one two"),
        (9, "same row"),
        (9, "same row"),
        (10, "left"),
        (10, "right"),
    ],
    *[
        (11, "right"),
        (12, LONG_TEXT),
        (13, LONG_TEXT + " tail"),
        (-(2**63), "far apart"),
        (2**63 - 1, "far apart"),
    ],
]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    result_df = similarity_classes(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), 4, 0.85
    )
    assert result_df.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert collect_sorted_rows(result_df) == brute_force_pairs(EDGE_CASE_ROWS, 4, 85)


def test_dedup_preserves_columns_and_removes_duplicate_rows(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id") == list(
        zip([-(2**63), 1, 2, 3, 4, 5, 7, 8, 9, 10, 10, 12, None, None])
    )


def test_handles_empty_input(spark):
    assert similarity_classes(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark):
    data_dir = data_folder("sf0.001")
    rows = collect_sorted_rows(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        near_duplicate_components(spark, data_dir)
    ) == brute_force_pairs(rows, 4, 85)
