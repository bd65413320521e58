"""Tests for the passage store. All documents here are synthetic."""

import math
import re
from random import Random

import pytest

from farelake.operators.frames import local_rows
from farelake.plans.retrieval import passages
from farelake.sources.tables import SCHEMAS
from tests.support import data_folder, collect_sorted_rows, write_table

QUESTIONS_SCHEMA = "question_id int, question string"


def test_split_passages_preserves_full_document_text(spark):
    text = " ".join(
        f"Sentence {number} ends{'.!?'[number % 3]}" for number in range(100)
    )
    documents_df = local_rows(
        spark, [(1, text), (2, ""), (3, None), (4, "no end")], SCHEMAS["documents"]
    )
    passage_rows = collect_sorted_rows(passages.split_passages(documents_df))
    assert (
        " ".join(
            " ".join(sentences) for doc_id, _, sentences in passage_rows if doc_id == 1
        )
        == text
    )
    assert passage_rows[-1] == (4, 0, ["no end"]) and len(passage_rows) == 18


@pytest.mark.parametrize("pushed_terms", [passages.MAX_PUSHED_TERMS, 1])
def test_retrieval_matches_brute_force_scoring(
    spark, tmp_path, monkeypatch, pushed_terms
):
    monkeypatch.setattr(passages, "MAX_PUSHED_TERMS", pushed_terms)
    rng = Random(6)
    words = ["the", "the", "the", "Cab", "fare", "zone", "été", "toll", "7", "night"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 9))) for _ in range(60)]
    term_sets = [set(re.findall(r"\w+", text.lower())) for text in texts]
    doc_freq = {
        term: sum(term in terms for terms in term_sets) for term in ("the", "été", "7")
    } | {"unheard": 1}
    idf = {term: math.log1p(len(texts) / count) for term, count in doc_freq.items()}
    query_norm = math.hypot(*idf.values())
    scores = [
        sum(idf.get(term, 0) for term in terms) / query_norm / math.sqrt(len(terms))
        for terms in term_sets
    ]

    store = passages.PassageStore(spark, str(tmp_path))
    store.replace(local_rows(spark, [(99, "the été 7")], SCHEMAS["documents"]))
    store.replace(local_rows(spark, enumerate(texts), SCHEMAS["documents"]))
    results_df = store.retrieve(
        local_rows(spark, [(1, "The Été, 7 unheard?")], QUESTIONS_SCHEMA), top=10
    )
    top_doc_ids = sorted(
        range(len(texts)), key=lambda doc_id: -round(scores[doc_id], 9)
    )[:10]
    expected = [
        (rank, doc_id, pytest.approx(scores[doc_id]))
        for rank, doc_id in enumerate(top_doc_ids, 1)
    ]
    assert collect_sorted_rows(results_df, "rank", "doc_id", "score") == expected


def test_extracts_answer_from_anywhere_in_document_or_returns_no_answer(
    spark, tmp_path
):
    fact = "The night surcharge starts at eight."
    documents = [
        (1, "The cab waits. " * 5000 + fact),
        (2, "The night is long."),
        (3, "!"),
        (4, "WHAT!! Point."),
    ]
    write_table(tmp_path, "documents", documents)
    questions = [
        "When does the night surcharge start?",
        "Zeppelins?",
        "",
        "What is the boiling point of xenon?",
    ]
    answers_df = passages.document_question_answering(spark, str(tmp_path), questions)
    unanswered = [(question_id, passages.NO_ANSWER, None) for question_id in (2, 3, 4)]
    assert collect_sorted_rows(answers_df, "question_id", "answer", "doc_id") == [
        (1, fact, 1),
        *unanswered,
    ]


def test_default_questions_retrieve_licence_lines(spark):
    answers_df = passages.document_question_answering(
        spark, data_folder("sf0.01")
    ).orderBy("question_id")
    for row, licence in zip(
        answers_df.collect(), ("Apache", "GNU", "MIT"), strict=True
    ):
        assert licence in row.answer and row.answer in row.passage
