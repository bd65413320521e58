"""Corpus pipeline: language filtering, line and near-duplicate deduplication, decontamination, tokenization.

Each stage takes the session, the previous stage's output, and the directory of corpus tables. Every stage
but the last preserves its input columns. Intermediate results are materialized in the shared folder.
All stages accept empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.decontamination import drop_contaminated
from farelake.llm.jaccard_join import drop_near_duplicates
from farelake.llm.language_id import fit_language_model, filter_by_language_score
from farelake.llm.line_dedup import remove_repeated_runs
from farelake.llm.sentence_pieces import encode_pieces
from farelake.llm.tables import read_corpus_table
from farelake.storage import materialize, scratch_folder


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the labelled documents and drop documents with no confident prediction.

    Texts that are null or contain no letters are dropped. Null labels, null ids and duplicate rows are allowed.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove runs of at least three lines or 100 characters that duplicate an earlier occurrence.

    ``n_chars`` is recomputed for modified texts, and documents with no remaining lines are dropped. Null texts,
    rows with a null id and duplicate rows are kept.
    """
    deduped_df = remove_repeated_runs(
        docs.select("doc_id", "text", F.struct("*").alias("row")), keep=["row"]
    )
    is_modified = F.col("n_removed_lines") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars")),
        )
    return (
        deduped_df.filter(~is_modified | F.col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard threshold 0.8 over five-word shingles).

    Duplicate rows are reduced to one. Rows with a null id or no words never match and are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain 80% of a benchmark item, including rows with a null id. Null texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Append the ``encode_pieces`` output columns, replacing existing columns of the same name."""
    return encode_pieces(docs, keep=docs.columns)


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", delete_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Only the final stage's output is retained in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (final_name, final_stage) = STAGES
    with scratch_folder(spark, "corpus_pipeline") as scratch_dir:
        for name, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir), name, scratch_dir)
        return materialize(final_stage(spark, docs, sf_dir), final_name)
