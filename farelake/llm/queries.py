"""Queries that run each operator on a full corpus table and return compact results for comparison across runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.decontamination import find_contamination
from farelake.llm.fingerprints import fingerprint_to_hex, compute_fingerprints
from farelake.llm.jaccard_join import similarity_classes
from farelake.llm.language_id import fit_language_model, identify_languages
from farelake.llm.line_dedup import remove_repeated_runs
from farelake.llm.sentence_pieces import encode_pieces
from farelake.llm.substring_dedup import remove_repeated_substrings
from farelake.llm.tables import read_corpus_table
from farelake.llm.token_files import read_token_files, write_token_files
from farelake.llm.warc import read_warc, write_warc
from farelake.operators.lookup import enable_skew_join
from farelake.storage import materialize, new_scratch_path

END_OF_DOCUMENT_ID = 2


def warc_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write pages to WARC and read them back, returning each page's payload size, digest and revisit target.

    Size and digest are computed from the bytes read back. Revisit records use those of the referenced response.
    """
    output_dir = new_scratch_path(spark, "warc")
    write_warc(read_corpus_table(spark, tables, "pages"), output_dir)
    payload_stats = read_warc(spark, output_dir).select(
        "page_id",
        "record_type",
        F.coalesce("refers_to", "record_id").alias("response_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        _hex_to_base32(F.sha1("payload")).alias("payload_digest"),
    )
    records = materialize(payload_stats, "warc_records")
    responses = records.filter("record_type = 'response'")
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = records.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "response_id"
    )
    resolved = responses.unionByName(
        revisits.join(enable_skew_join(originals), "response_id"),
        allowMissingColumns=True,
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 base32, 40 bits at a time."""
    groups = F.regexp_extract_all(sha1, F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(groups, lambda group: F.lpad(F.conv(group, 16, 32), 8, "0")), ""
    )
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Remove repeated runs of at least three lines or 100 characters, and report each document's removed lines."""
    return remove_repeated_runs(read_corpus_table(spark, tables, "documents"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's consistent weighted sampling fingerprint as a hex string."""
    fingerprints = compute_fingerprints(read_corpus_table(spark, tables, "documents"))
    return fingerprints.withColumn(
        "fingerprint", fingerprint_to_hex(F.col("fingerprint"))
    )


def near_duplicate_components(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's connected component and links at a Jaccard threshold of 0.85 on four-word shingles."""
    return similarity_classes(
        read_corpus_table(spark, tables, "documents"), shingle_words=4, similarity=0.85
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document contains 80% of the item's five-word shingles."""
    return find_contamination(
        *(read_corpus_table(spark, tables, name) for name in ("documents", "benchmark"))
    )


def repeated_substrings(spark: SparkSession, tables: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, returning removal counts and a digest of the remaining text."""
    return remove_repeated_substrings(
        read_corpus_table(spark, tables, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_file_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write token files and read them back, returning each document's start offset, token count and checksum."""
    output_dir = new_scratch_path(spark, "token_files")
    write_token_files(
        read_corpus_table(spark, tables, "documents"), output_dir, END_OF_DOCUMENT_ID
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training to measure accuracy."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = read_corpus_table(spark, tables, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    return identify_languages(
        docs,
        fit_language_model(docs.filter("NOT held_out")),
        keep=["doc_id", "held_out"],
    )


def piece_segmentations(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's three best segmentations, their scores, and whether decoding restores the text."""
    return encode_pieces(read_corpus_table(spark, tables, "documents"))
