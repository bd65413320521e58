import math
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from farelake.llm import fingerprints
from farelake.llm.fingerprints import (
    fingerprint_to_hex,
    compute_fingerprints,
    estimate_similarity,
)
from tests.llm.corpus import documents, make_text, with_conflicting_columns, make_words
from tests.support import get_executed_plan, collect_sorted_rows, evaluate_expression


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1] * 300, [1] * 150 + [0] * 150),
        ([1, 1], [1, 2]),
        ([9, 1, 0], [1, 9, 5]),
        ([400, 3, 1], [250, 3, 1]),
        ([1, 2, 3, 4] * 30, [4, 3, 2, 1] * 30),
        ([5, 0], [0, 5]),
    ],
)
def test_collision_rate_matches_weighted_jaccard_similarity(spark, first, second):
    def make_fingerprints_df(weights):
        rows = [
            (i, " ".join(f"w{i}x{term} " * count for term, count in enumerate(weights)))
            for i in range(1000)
        ]
        return compute_fingerprints(documents(spark, rows), samples=8)

    pairs_df = make_fingerprints_df(first).join(
        make_fingerprints_df(second).toDF("doc_id", "other"), "doc_id"
    )
    estimates_df = pairs_df.select(
        estimate_similarity(F.col("fingerprint"), F.col("other")).alias("estimate")
    )
    collision_rate, variance = estimates_df.agg(
        F.avg("estimate"), F.variance("estimate")
    ).first()
    similarity = sum(map(min, first, second)) / sum(map(max, first, second))
    assert collision_rate == pytest.approx(similarity, abs=0.02)
    assert variance == pytest.approx(similarity * (1 - similarity) / 8, rel=0.2)


def test_optimized_sampling_matches_published_formula(spark):
    text = " ".join(
        Random(1).choices(
            make_words("zipf", 900), [1 / rank for rank in range(1, 901)], k=3000
        )
    )
    terms_df = fingerprints._weighted_terms(documents(spark, [(1, text)]))
    assert collect_sorted_rows(terms_df, "weight") == sorted(
        (count,) for count in Counter(text.split()).values()
    )

    def reference_sample_value(weight, u1, u2, u3, u4):
        r, c = -math.log(u1 * u2), -math.log(u3 * u4)
        beta = -math.log(u1) / r
        return c / math.exp(r * (math.floor(math.log(weight) / r + beta) - beta + 1))

    for sample_index in range(4):
        draws = terms_df.selectExpr(
            "weight", *fingerprints._uniforms_sql(sample_index)
        ).collect()
        (min_value,) = terms_df.selectExpr(
            f"min({fingerprints._sample_value_sql(sample_index)})"
        ).first()
        assert min_value == pytest.approx(
            min(reference_sample_value(*row) for row in draws), rel=1e-9
        )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = make_text("long", 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "b A a"),
        (4, "b A a"),
        (None, "a\tb  a "),
        (4, "c"),
    ]
    docs = with_conflicting_columns(
        documents(
            spark, [*rows, (5, long_text), (6, f"{long_text} {'tail ' * 150_000}")]
        )
    )
    key_columns = docs.drop("text").columns
    fingerprints_df = compute_fingerprints(docs, keys=key_columns)
    assert sorted(fingerprints_df.columns) == sorted(key_columns)
    ids_by_fingerprint = defaultdict(list)
    for doc_id, fingerprint in collect_sorted_rows(
        fingerprints_df, "doc_id", "fingerprint"
    ):
        ids_by_fingerprint[tuple(fingerprint)].append(doc_id)
    assert sorted(ids_by_fingerprint.values()) == [
        [1, 2, 3],
        [4],
        [4, 4, None],
        [5],
        [6],
    ] and set(map(len, ids_by_fingerprint)) == {64}
    assert compute_fingerprints(documents(spark, []), samples=1).isEmpty()


def test_plan_aggregates_before_shuffle_and_has_no_python_udfs(spark):
    plan = get_executed_plan(
        compute_fingerprints(documents(spark, [(1, "a b"), (2, "c")]), samples=2)
    )
    _, pre_shuffle_plan = plan.split("Exchange hashpartitioning")
    assert "partial_min" in pre_shuffle_plan and "Python" not in plan


def test_hex_encoding_has_eight_digits_per_sample(spark):
    assert evaluate_expression(
        spark, fingerprint_to_hex(F.col("value")), [[0, -1, 171]], "array<int>"
    ) == ["00000000ffffffff000000ab"]
