from pathlib import Path

import pytest

import corpus_pipeline
from farelake.llm.tables import read_corpus_table
from farelake.operators.frames import local_rows
from tests.llm.corpus import make_text, with_conflicting_columns
from tests.support import data_folder, collect_sorted_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ITEM = make_text("item", 30)
FOOTER = "about us\nprivacy\ncontact"
parametrize_stages = pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))


@pytest.fixture
def folder(spark, tmp_path):
    local_rows(spark, [(1, ITEM)], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, folder, monkeypatch
):
    texts = {
        1: f"{make_text(1, 200)}\n{FOOTER}",
        2: "12345 !!!",
        3: f"{make_text(3, 50)}\n{FOOTER}",
        4: FOOTER,
        5: f"{make_text(1, 200)} again",
        6: f"{make_text(6, 300)} {ITEM}",
        7: make_text(7, 40),
    }
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()]
    local_rows(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    monkeypatch.setattr(
        "farelake.storage.shared_folder", lambda spark: f"{folder}/shared"
    )
    result_df = corpus_pipeline.run(spark, folder)
    row_without_footer = (3, make_text(3, 50), "en", "web", len(make_text(3, 50)))
    assert collect_sorted_rows(
        result_df.filter("round_trip"), *result_df.columns[:5]
    ) == [rows[0], row_without_footer, rows[6]]
    assert not any(Path(folder, "shared").glob("corpus_pipeline*"))


def test_duplicate_paragraph_is_kept_only_in_first_document(spark, folder):
    paragraph = make_text("shared", 60)
    texts = [
        f"{make_text(1, 200)}\n{paragraph}",
        f"{paragraph}\n{make_text(2, 200)}",
        paragraph,
    ]
    rows = [
        (doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts, 1)
    ]
    deduped_df = corpus_pipeline.delete_repeated_lines(
        spark, local_rows(spark, rows, DOCUMENT_SCHEMA), folder
    )
    assert collect_sorted_rows(deduped_df) == [
        rows[0],
        (2, make_text(2, 200), "en", "web", len(make_text(2, 200))),
    ]


@parametrize_stages
def test_handles_edge_case_rows_and_conflicting_columns(spark, folder, name):
    rows = [
        (1, None, "en", "web", None),
        (2, "", None, None, 0),
        (None, "no id", None, None, None),
    ]
    rows += [(3, "twice", "en", "web", 5)] * 2 + [
        (4, make_text("long", 100_000), "en", None, 1)
    ]
    docs = with_conflicting_columns(local_rows(spark, rows, DOCUMENT_SCHEMA))
    dict(corpus_pipeline.STAGES)[name](spark, docs, folder).write.parquet(
        f"{folder}/kept"
    )
    result_df = spark.read.parquet(f"{folder}/kept")
    expected_ids = {
        "language_id": [3, 3, 4, None],
        "near_duplicates": [1, 2, 3, 4, None],
    }.get(name, [1, 2, 3, 3, 4, None])
    rows_by_id = {row[0]: row for row in rows}
    assert collect_sorted_rows(result_df, *docs.columns[:5]) == [
        rows_by_id[doc_id] for doc_id in expected_ids
    ]
    assert name == "sentence_pieces" or result_df.dtypes == docs.dtypes


def test_handles_empty_input(spark, folder):
    local_rows(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()


def test_pipeline_retains_most_of_mixed_corpus_without_duplicates(spark):
    data_dir = data_folder("sf0.01")
    texts = collect_sorted_rows(corpus_pipeline.run(spark, data_dir), "text")
    assert (
        len(set(texts))
        == len(texts)
        > 0.8 * read_corpus_table(spark, data_dir, "documents").count()
    )
