import re
from fractions import Fraction
from random import Random

import pytest

from farelake.llm.columns import with_text_key
from farelake.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_candidate_pairs,
    sketch_items,
)
from farelake.llm.queries import benchmark_leaks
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


def make_benchmark_df(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def brute_force_overlaps(docs, items, width=5, min_containment=Fraction(4, 5)):
    def iter_ngram_sets(rows):
        for key, text in set(rows):
            tokens = re.findall(r"[^\W_]+", (text or "").lower())
            if tokens:
                yield key, {
                    tuple(tokens[i : i + width])
                    for i in range(max(len(tokens) - width + 1, 1))
                }

    item_sets = list(iter_ngram_sets(items))
    overlaps = (
        (doc_id, item_id, len(item_ngrams), len(item_ngrams & doc_ngrams))
        for doc_id, doc_ngrams in iter_ngram_sets(docs)
        for item_id, item_ngrams in item_sets
    )
    return sort_rows(
        (*row, row[3] / row[2])
        for row in overlaps
        if row[3] >= min_containment * row[2]
    )


@pytest.mark.parametrize(("width", "share"), [(5, "4/5"), (3, "1/2"), (8, "1")])
def test_finds_all_contained_items_regardless_of_size(spark, width, share):
    rng = Random(width)
    items = [
        (size, make_text(("item", size), size))
        for size in (5, 8, 9, 12, 13, 19, 20, 35, 36, 70, 300)
    ]
    excerpts = [
        mutate_text(text, rng.randint(0, 1 + size // 20), rng)
        for size, text in items * 12
    ]
    docs = [
        (i, f"{make_text(i, rng.choice([0, 30, 900]))} {excerpt}. End")
        for i, excerpt in enumerate(excerpts)
    ]
    result_df = find_contamination(
        documents(spark, docs),
        make_benchmark_df(spark, items),
        width,
        float(Fraction(share)),
    )
    expected = brute_force_overlaps(docs, items, width, Fraction(share))
    assert collect_sorted_rows(result_df) == expected and 20 < len(expected) < len(docs)


def test_threshold_is_inclusive_and_matching_ignores_case_and_punctuation(spark):
    item_words = make_words("tie", 14)
    docs = [
        (1, ", ".join(item_words[:12]).upper()),
        (2, " ".join(item_words[:11])),
        (3, " ".join(item_words[:11] * 5)),
    ]
    result_df = find_contamination(
        documents(spark, docs), make_benchmark_df(spark, [(7, " ".join(item_words))])
    )
    assert collect_sorted_rows(result_df) == [(1, 7, 10, 8, 0.8)]


def test_boilerplate_phrase_generates_no_candidate_pairs(spark):
    rows = [(i, f"which of the following is {make_text(i, 30)}") for i in range(200)]
    item_sketches = sketch_items(
        make_benchmark_df(spark, rows[:100]), 5, Fraction(4, 5)
    )
    assert collect_sorted_rows(
        find_candidate_pairs(
            with_text_key(documents(spark, rows[99:])), item_sketches, 5
        ),
        "doc_id",
    ) == [(99,)]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    item = make_text("item", 20)
    long_text = make_text("long", 200_000)
    items = [
        (1, item),
        (1, item),
        (1, "other text"),
        (None, item),
        (2, None),
        (3, "?!"),
        (4, "yes"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "Yes!"),
        (4, "yes it is"),
        (5, item),
        (5, item),
        (5, "clean"),
        (None, item),
    ]
    rows += [(None, "clean"), (6, f"{long_text} {item}"), (7, long_text)]
    docs = with_conflicting_columns(documents(spark, rows))
    benchmark_df = with_conflicting_columns(make_benchmark_df(spark, items))
    assert collect_sorted_rows(
        find_contamination(docs, benchmark_df)
    ) == brute_force_overlaps(rows, items)
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        *rows[:2],
        rows[3],
        (5, "clean"),
        (7, long_text),
        (None, "clean"),
    ]


def test_handles_empty_inputs(spark):
    rows = [(1, make_text(1, 9))]
    assert find_contamination(
        documents(spark, []), make_benchmark_df(spark, rows)
    ).isEmpty()
    assert (
        collect_sorted_rows(
            drop_contaminated(documents(spark, rows), make_benchmark_df(spark, []))
        )
        == rows
    )


def test_query_matches_brute_force(spark):
    data_dir = data_folder("sf0.01")
    docs = collect_sorted_rows(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = brute_force_overlaps(
        docs, collect_sorted_rows(read_corpus_table(spark, data_dir, "benchmark"))
    )
    assert (
        expected and collect_sorted_rows(benchmark_leaks(spark, data_dir)) == expected
    )
