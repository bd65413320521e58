from random import Random

import pytest

from farelake.llm.columns import with_text_key
from farelake.llm.line_dedup import remove_repeated_runs, winnow
from farelake.llm.queries import deduplicated_lines
from farelake.llm.tables import read_corpus_table
from tests.llm.corpus import documents, make_text, with_conflicting_columns
from tests.support import data_folder, collect_sorted_rows


def brute_force_line_dedup(rows, min_run, min_chars=100):
    """Yield the expected rows by tracking every run of lines in a set. Assumes unique document IDs."""
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        non_blank_lines = [
            (line_number, line.strip(" \t\r"))
            for line_number, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for size in range(1, min_run + 1):
            for start in range(len(non_blank_lines) - size + 1):
                line_numbers, run = zip(*non_blank_lines[start : start + size])
                if size == min_run or len("".join(run)) >= min_chars:
                    removed.update(
                        range(line_numbers[0], line_numbers[-1] + 1)
                        if run in seen
                        else ()
                    )
                    seen.add(run)
        deduped_text = "\n".join(
            line for line_number, line in enumerate(lines) if line_number not in removed
        )
        yield doc_id, deduped_text, len(lines), len(removed), sorted(removed)


@pytest.mark.parametrize(("min_run", "variety"), [(1, 400), (2, 40), (3, 10), (5, 4)])
def test_dedup_matches_brute_force(spark, min_run, variety):
    rng = Random(min_run)
    lines = [f"line {i}" for i in range(variety)] + ["", " \r", "\tline 0\r"]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(25)))) for i in range(80)]
    assert collect_sorted_rows(
        remove_repeated_runs(documents(spark, rows), min_run)
    ) == list(brute_force_line_dedup(rows, min_run))


@pytest.mark.parametrize("min_run", [2, 3, 5])
def test_dedup_matches_brute_force_with_mixed_line_lengths(spark, min_run):
    rng = Random(min_run)
    lines = [
        letter * size for letter in "aé" for size in (1, 30, 49, 50, 99, 100, 400)
    ] + ["", " " * 200]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(9)))) for i in range(120)]
    assert collect_sorted_rows(
        remove_repeated_runs(documents(spark, rows), min_run)
    ) == list(brute_force_line_dedup(rows, min_run))


def test_removes_one_or_two_line_duplicates_only_when_long_enough(spark):
    paragraph = make_text("shared", 60)
    repeated_line = make_text("refrain", 60)
    short_line = "a " * 24
    cjk_line = "字" * 100
    original_texts = [
        f"one\n{paragraph}\ntwo",
        f"{short_line}b\n{short_line}c d",
        cjk_line,
        "home\ncontact",
    ]
    expected_by_input = {
        f"three\n{paragraph}\nfour": "three\nfour",
        paragraph: "",
        f"five\n{short_line}b\n\n{short_line}c d": "five",
        f"{cjk_line}\nsix": "six",
        f"{repeated_line}\n{repeated_line}": repeated_line,
        f"seven\n{short_line}b": f"seven\n{short_line}b",
        "eight\nhome\ncontact": "eight\nhome\ncontact",
    }
    deduped_df = remove_repeated_runs(
        documents(spark, enumerate([*original_texts, *expected_by_input]))
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == list(
        enumerate([*original_texts, *expected_by_input.values()])
    )


def test_detects_duplicate_run_when_its_lines_first_appear_elsewhere(spark):
    scattered_text = "\n".join(f"{line}\n{line}\n{line}" for line in "dcba")
    rows = [
        (1, scattered_text),
        (2, "a\nb\nc\nd"),
        (3, "x\na\nb\n\nc\nd\ny"),
        (4, "x\nb\nc\ny"),
    ]
    deduped_df = remove_repeated_runs(documents(spark, rows))
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        rows[0],
        rows[1],
        (3, "x\ny"),
        rows[3],
    ]


def test_winnowing_selects_small_fraction_of_lines(spark):
    text = "\n".join(map(str, range(9000)))
    assert winnow(
        with_text_key(documents(spark, [(1, text)])), 8
    ).count() == pytest.approx(2000, rel=0.1)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = "\n".join(map(str, range(60_000)))
    run = "a\nb\nc"
    rows = [
        (1, None),
        (2, ""),
        (3, "\n\n\n\n"),
        (4, run),
        (4, run),
        (5, run),
        (5, "other"),
        (6, long_text),
    ]
    rows += [(7, f"top\n{long_text}\nend"), (8, "z\n" * 5000), (None, run)]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = remove_repeated_runs(docs, keep=docs.columns)
    assert len(deduped_df.columns) == len(docs.columns) + 2
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "n_lines") == [
        *[
            (1, None, 0),
            (2, "", 1),
            (3, "\n\n\n\n", 5),
            (4, run, 3),
            (4, run, 3),
            (5, "", 3),
            (5, "other", 1),
        ],
        *[
            (6, long_text, 60_000),
            (7, "top\nend", 60_002),
            (8, "z\n", 5001),
            (None, run, 3),
        ],
    ]


def test_shared_run_is_kept_once_across_texts_with_same_id(spark):
    deduped_df = remove_repeated_runs(
        documents(spark, [(1, "a\nb\nc\nx"), (1, "a\nb\nc\ny")])
    )
    assert collect_sorted_rows(deduped_df, "n_removed_lines") == [(0,), (3,)]


def test_handles_empty_input(spark):
    assert remove_repeated_runs(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark):
    data_dir = data_folder("sf0.01")
    rows = collect_sorted_rows(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(deduplicated_lines(spark, data_dir)) == list(
        brute_force_line_dedup(rows, 3)
    )
