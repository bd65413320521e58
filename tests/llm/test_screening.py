"""Tests for the query plans used on large corpora, where decision tables are too large to broadcast."""

from random import Random

import pytest
from pyspark.sql import functions as F

from farelake.llm import screening
from farelake.llm.columns import join_decisions, with_text_key
from farelake.llm.decontamination import drop_contaminated
from farelake.llm.jaccard_join import drop_near_duplicates
from farelake.llm.line_dedup import remove_repeated_runs
from farelake.llm.screening import prefilter_by_key
from farelake.llm.substring_dedup import remove_repeated_substrings
from farelake.llm.warc import read_warc, write_warc
from farelake.storage import materialize, new_scratch_path
from tests.llm.corpus import documents, mutate_text, make_text, with_conflicting_columns

ITEM = make_text("item", 30)
FOOTER = "about us\nprivacy\ncontact"
EDGE_CASE_ROWS = [
    (None, ITEM),
    (None, "no id"),
    (1, None),
    (2, ""),
    (3, ITEM),
    (3, ITEM),
    (3, "other"),
    (4, "plain"),
]


@pytest.fixture
def grow_large(monkeypatch, configure):
    """Return a function that makes every table appear too large to broadcast."""

    def disable_broadcast():
        monkeypatch.setattr(
            "farelake.operators.lookup.estimated_bytes", lambda df: 1 << 40
        )
        configure({"spark.sql.autoBroadcastJoinThreshold": -1})

    return disable_broadcast


def test_prefilter_finds_all_matches_with_few_false_positives_and_no_shuffle(
    spark, grow_large
):
    grow_large()
    df = spark.range(-50_000, 50_000).selectExpr(
        "int(id) AS id", "'a' AS page", "'b' AS words"
    )
    candidates_df, unmatched_df = prefilter_by_key(
        df, "id", spark.range(-50_000, 50_000, 100), "id"
    )
    assert candidates_df.columns == unmatched_df.columns == df.columns
    assert candidates_df.filter("id % 100 = 0").count() == 1000
    assert candidates_df.count() == 100_000 - unmatched_df.count() < 5000
    assert (
        "Exchange hashpartitioning"
        not in unmatched_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(
    ("keys", "clears_some"), [(0, True), (1024, True), (1025, False)]
)
def test_bitmap_is_bounded_and_has_no_false_negatives(
    spark, grow_large, monkeypatch, tmp_path, keys, clears_some
):
    grow_large()
    monkeypatch.setattr(screening, "MAX_BITS", 2048)
    candidates_df, unmatched_df = prefilter_by_key(
        spark.range(5000), "id", spark.range(keys), "id", str(tmp_path)
    )
    assert (
        candidates_df.filter(F.col("id") < keys).count() == keys
        and unmatched_df.isEmpty() != clears_some
    )
    assert all(
        spark.read.parquet(str(bitmap_path)).count() <= 2
        for bitmap_path in tmp_path.iterdir()
    )


def test_prefilter_skips_bitmap_for_small_lookup_table(spark):
    df = spark.range(10)
    assert prefilter_by_key(df, "id", spark.range(3), "id").suspects is df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_decisions_returns_same_rows_without_broadcast(spark, grow_large, how):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    decisions_df = materialize(
        with_text_key(docs).filter(F.col("text") == ITEM).drop("text").distinct(),
        "decisions",
    )
    expected = sorted(map(repr, join_decisions(docs, decisions_df, how).collect()))
    grow_large()
    assert (
        sorted(map(repr, join_decisions(docs, decisions_df, how).collect())) == expected
    )
    assert len(expected) == {"left": 8, "left_anti": 5}.get(how, 3)


def without_leaks(docs):
    return drop_contaminated(
        docs, documents(docs.sparkSession, [(1, ITEM)]).toDF("item_id", "text")
    )


def archived(docs):
    warc_dir = new_scratch_path(docs.sparkSession, "warc")
    write_warc(
        docs.selectExpr(
            "doc_id AS page_id", "'http://example.org' AS url", "text AS html"
        ),
        warc_dir,
    )
    return read_warc(docs.sparkSession, warc_dir).drop("file", "offset", "date")


@pytest.mark.parametrize(
    "operator",
    [
        remove_repeated_runs,
        drop_near_duplicates,
        without_leaks,
        remove_repeated_substrings,
        archived,
    ],
)
def test_operator_returns_same_rows_without_broadcast(spark, grow_large, operator):
    rng = Random(1)
    texts = [
        f"{make_text(i, 40)} {ITEM * (i % 9 == 0)}\n{FOOTER * (i % 5 == 0)}"
        for i in range(40)
    ]
    texts += [mutate_text(make_text("page", 200), i % 3, rng) for i in range(9)]
    docs = materialize(
        documents(spark, [*EDGE_CASE_ROWS, *enumerate(texts, 10)]), "documents"
    )
    expected = sorted(map(repr, operator(docs).collect()))
    grow_large()
    assert sorted(map(repr, operator(docs).collect())) == expected
