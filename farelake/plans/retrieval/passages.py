"""Passage retrieval and extractive question answering.

Passages are embedded as sparse, L2-normalised term vectors and stored in an inverted index, so a search
joins on the query terms and never compares full vectors. Inverse document frequency (IDF) weights are
applied on the query side, so each document can be embedded independently. No external model is called.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.operators.dedup import count_by_key, deduplicate_by_key
from farelake.operators.frames import (
    with_pushdown_barrier,
    local_rows,
    repartition_if_small,
)
from farelake.operators.lookup import broadcast_if_small
from farelake.sources.tables import read_table
from farelake.storage import materialize, new_scratch_path

SENTENCES_PER_PASSAGE = 6
MAX_PUSHED_TERMS = 500
NO_ANSWER = "The documents do not say."

# Minimum fraction of a question's squared term weights that a sentence must match to qualify as an answer.
MIN_COVERAGE = 0.5

# Stop words removed from questions, since answers are not expected to contain them.
QUESTION_WORDS = (
    "what",
    "which",
    "who",
    "whom",
    "whose",
    "when",
    "where",
    "why",
    "how",
    "do",
    "does",
    "did",
)

DEFAULT_QUESTIONS = (
    "Which version of the Apache License applies?",
    "Which version of the GNU General Public License applies?",
    "Was anything released under the MIT License?",
)

_PASSAGE_KEY = ["doc_id", "passage_no"]

_SCHEMAS = {
    "passages": "doc_id bigint, passage_no int, sentences array<string>",
    "postings": "term string, doc_id bigint, passage_no int, weight double",
}


def extract_terms(text: Column | str) -> Column:
    """Tokenise text into distinct lower-case words and numbers."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def split_passages(documents: DataFrame) -> DataFrame:
    """Chunk each document's full text into consecutive passages: ``doc_id``, ``passage_no`` and ``sentences``."""
    size = SENTENCES_PER_PASSAGE
    sentences = F.array_remove(F.split("text", r"(?<=[.!?])\s+|\n+"), "")
    passage_indices = F.sequence(
        F.lit(0), F.expr(f"int((size(sentences) - 1) div {size})")
    )
    passages = F.transform(
        passage_indices, lambda i: F.slice("sentences", i * size + 1, size)
    )
    return (
        with_pushdown_barrier(documents.select("doc_id", "text"), sentences=sentences)
        .filter(F.array_size("sentences") > 0)
        .select("doc_id", F.posexplode(passages).alias("passage_no", "sentences"))
    )


def build_postings(passages: DataFrame) -> DataFrame:
    """Return one posting per passage and distinct ``term``, with weights L2-normalised per passage."""
    weight = F.try_divide(F.lit(1.0), F.sqrt(F.size("terms")))
    return (
        with_pushdown_barrier(
            passages, terms=extract_terms(F.array_join("sentences", " "))
        )
        .select(*_PASSAGE_KEY, weight.alias("weight"), "terms")
        .select(F.explode("terms").alias("term"), *_PASSAGE_KEY, "weight")
    )


class PassageStore:
    """Passages and their inverted index, stored as Parquet under ``folder``. Each postings file is sorted by term."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def replace(self, documents: DataFrame) -> None:
        """Overwrite the store with the passages and postings of ``documents`` (``doc_id``, ``text``)."""
        split_passages(repartition_if_small(documents)).write.parquet(
            f"{self.folder}/passages", mode="overwrite"
        )
        postings_df = build_postings(self._read("passages")).sortWithinPartitions(
            "term"
        )
        postings_df.write.parquet(f"{self.folder}/postings", mode="overwrite")

    def retrieve(self, questions: DataFrame, top: int = 5) -> DataFrame:
        """Return the ``top`` passages for each ``question_id`` and ``question``, with cosine similarity and rank."""
        return self._search(self._weighted_terms(questions), top)

    def answer(self, questions: DataFrame, top: int = 5) -> DataFrame:
        """Answer each question with the retrieved sentence that has the highest term coverage, citing its passage.

        The answer is ``NO_ANSWER`` if no sentence reaches ``MIN_COVERAGE``.
        """
        terms = self._weighted_terms(questions)
        sentences_df = self._search(terms, top).select(
            "question_id",
            *_PASSAGE_KEY,
            "score",
            F.array_join("sentences", " ").alias("passage"),
            F.explode(F.array_distinct("sentences")).alias("answer"),
        )
        candidates_df = (
            sentences_df.withColumn("term", F.explode(extract_terms("answer")))
            .join(terms, ["question_id", "term"])
            .groupBy(*sentences_df.columns)
            .agg(F.round(F.sum(F.col("rarity") ** 2), 9).alias("coverage"))
            .filter(F.col("coverage") >= MIN_COVERAGE)
        )
        answers_df = deduplicate_by_key(
            candidates_df, ["question_id"], ["coverage", "score"]
        )
        return (
            questions.join(answers_df, "question_id", "left")
            .fillna(NO_ANSWER, ["answer"])
            .select(
                "question_id", "question", "answer", *_PASSAGE_KEY, "score", "passage"
            )
        )

    def _read(self, dataset: str) -> DataFrame:
        return self.spark.read.schema(_SCHEMAS[dataset]).parquet(
            f"{self.folder}/{dataset}"
        )

    def _postings_for(self, query_terms_df: DataFrame) -> DataFrame:
        """Return a superset of the postings for each query ``term``.

        With at most ``MAX_PUSHED_TERMS`` terms, the filter is pushed down so the scan skips other Parquet pages.
        """
        terms = [
            row.term
            for row in query_terms_df.select("term")
            .distinct()
            .take(MAX_PUSHED_TERMS + 1)
        ]
        postings_df = self._read("postings")
        return (
            postings_df.filter(F.col("term").isin(terms))
            if len(terms) <= MAX_PUSHED_TERMS
            else postings_df
        )

    def _weighted_terms(self, questions: DataFrame) -> DataFrame:
        """Return each question's terms with L2-normalised IDF weights. Unindexed terms get the maximum IDF."""
        terms = F.array_except(extract_terms("question"), F.lit(list(QUESTION_WORDS)))
        query_terms_df = questions.select("question_id", F.explode(terms).alias("term"))
        postings_df = self._postings_for(query_terms_df).join(
            broadcast_if_small(query_terms_df), "term", "left_semi"
        )
        idf = F.log1p(
            max(self._read("passages").count(), 1) / F.coalesce("copies", F.lit(1))
        )
        l2_norm = F.sqrt(F.sum(idf * idf).over(Window.partitionBy("question_id")))
        doc_freq_df = query_terms_df.join(
            count_by_key(postings_df, ["term"]), "term", "left"
        )
        return materialize(
            doc_freq_df.select("question_id", "term", (idf / l2_norm).alias("rarity")),
            "terms",
        )

    def _search(self, terms: DataFrame, top: int) -> DataFrame:
        rank_window = Window.partitionBy("question_id").orderBy(
            F.desc("score"), *_PASSAGE_KEY
        )
        top_hits_df = (
            self._postings_for(terms)
            .join(broadcast_if_small(terms), "term")
            .groupBy("question_id", *_PASSAGE_KEY)
            .agg(F.round(F.sum(F.col("weight") * F.col("rarity")), 9).alias("score"))
            .withColumn("rank", F.row_number().over(rank_window))
            .filter(F.col("rank") <= top)
        )
        return self._read("passages").join(
            broadcast_if_small(materialize(top_hits_df, "hits")), _PASSAGE_KEY
        )


def document_question_answering(
    spark: SparkSession, tables: str, questions: Sequence[str] = DEFAULT_QUESTIONS
) -> DataFrame:
    """Index all documents in a new passage store, and answer the questions from it."""
    store = PassageStore(spark, new_scratch_path(spark, "passages"))
    store.replace(read_table(spark, tables, "documents"))
    return store.answer(
        local_rows(spark, enumerate(questions, 1), "question_id int, question string")
    )
