"""Helpers that build small synthetic corpora for the corpus operator tests."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.frames import local_rows

# Names the operators use for output or intermediate columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "text_key decision kept others row lines removed words keys holders leader col count key0 c0 at end data "
    "N_Lines n_bytes fingerprint secrets lang_pred score scores segmentations component_id item_id a.b back`tick"
).split()


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    return local_rows(spark, rows, "doc_id bigint, text string").repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def make_words(seed: object, count: int) -> list[str]:
    """Generate deterministic random words, with negligible overlap between seeds."""
    rng = Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéñ", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def make_text(seed: object, count: int) -> str:
    return " ".join(make_words(seed, count))


def mutate_text(text: str, num_edits: int, rng: Random) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(tokens) + 1)
        tokens[index : index + 1] = make_words(rng.random(), rng.randint(0, 2))
    return " ".join(tokens)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, matching the order of ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
