"""Detect benchmark contamination in training documents using only DataFrame functions.

A short benchmark item has near-zero Jaccard similarity to a long document that quotes it, so the metric is
containment: the fraction of the item's shingles present in the document. No single MinHash length suits all
item sizes. As in LSH Ensemble (Zhu et al., 2016), items are partitioned by size and each partition is tuned
to its upper bound.

The sketches are bottom-k MinHashes (the k smallest shingle hashes). A partition's k exceeds the number of
shingles a matching document may be missing, so there are no false negatives. A document's sketch includes all
its hashes up to the maximum hash of the partitions it is large enough to contain, so it grows with the document.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.columns import join_decisions, with_text_key
from farelake.llm.screening import prefilter_by_key
from farelake.operators.frames import with_pushdown_barrier
from farelake.operators.lookup import broadcast_if_small
from farelake.storage import materialize, scratch_folder

# Sketch hashes beyond the number a document may be missing. A candidate must match at least this many,
# so a single boilerplate phrase is not enough to produce one.
_MIN_GUARANTEED_HITS = 2
_DOCUMENT_KEY = ("doc_id", "text_key")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Return one row per (document, item) pair whose shingle containment is at least ``min_containment``.

    The output columns are ``doc_id``, ``item_id``, ``item_shingles``, ``shared_shingles`` and ``containment``.
    Words are lowercased runs of letters and digits. A text with fewer than ``shingle_words`` words is treated
    as a single shingle, so a very short item only matches an equally short document. Null texts and texts
    without words match nothing, and the result is empty if either input is empty.

    Rows with the same id and text are reported once; different texts with the same id are evaluated separately.
    Null ids are reported as null. Columns other than ``doc_id``, ``item_id`` and ``text`` are ignored.
    """
    return _find_matches(docs, benchmark, shingle_words, min_containment).drop(
        "text_key"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_contamination`` does not flag, preserving all columns."""
    return join_decisions(
        docs,
        _find_matches(docs, benchmark, shingle_words, min_containment),
        "left_anti",
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, width: int, min_containment: float
) -> DataFrame:
    if width < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "shingle_words must be positive, and min_containment above 0 and at most 1"
        )
    threshold = Fraction(min_containment).limit_denominator(10**6)
    texts = with_text_key(docs)
    with scratch_folder(docs.sparkSession, "decontamination") as scratch:
        items = materialize(sketch_items(benchmark, width, threshold), "items", scratch)
        candidates = materialize(
            find_candidate_pairs(texts, items, width, scratch), "candidates", scratch
        )
        return materialize(
            _verify_candidates(texts, items, candidates, width), "contamination"
        )


def _with_words(df: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return (
        with_pushdown_barrier(df, words=words).filter(F.size("words") > 0).drop("text")
    )


def _shingles(width: int, hashed: bool) -> Column:
    """Build the ordered array of shingles from the ``words`` column, as strings or hashes."""
    slice_sql = f"slice(words, start, {width})"
    shingle_sql = (
        f"xxhash64({slice_sql})" if hashed else f"array_join({slice_sql}, ' ')"
    )
    return F.expr(
        f"transform(sequence(1, greatest(size(words) - {width - 1}, 1)), start -> {shingle_sql})"
    )


def sketch_items(benchmark: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return each distinct item with its shingles, its size partition and a MinHash sized for that partition."""

    def max_missing(size_col: str) -> Column:
        return F.expr(
            f"{size_col} * {threshold.denominator - threshold.numerator} DIV {threshold.denominator}"
        )

    items = _with_words(benchmark.select("item_id", "text")).distinct()
    shingle_sets = items.select(
        "item_id",
        F.xxhash64(
            F.col("item_id").cast("string"), F.col("item_id").isNull(), "words"
        ).alias("item_key"),
        F.array_distinct(_shingles(width, hashed=False)).alias("shingles"),
        F.sort_array(F.array_distinct(_shingles(width, hashed=True))).alias("hashes"),
    )
    with_size = shingle_sets.withColumn(
        "item_shingles", F.size("shingles").cast("bigint")
    )
    partitioned = with_size.withColumn(
        "partition_bound", F.expr("shiftleft(1L, length(bin(item_shingles))) - 1")
    )
    minhash = F.slice(
        "hashes", 1, (max_missing("partition_bound") + _MIN_GUARANTEED_HITS).cast("int")
    )
    return partitioned.withColumns(
        {
            "minhash": minhash,
            "needed_hits": F.size(minhash) - max_missing("item_shingles"),
            "needed_shingles": F.col("item_shingles") - max_missing("item_shingles"),
        }
    ).drop("hashes")


def find_candidate_pairs(
    texts: DataFrame, items: DataFrame, width: int, scratch: str | None = None
) -> DataFrame:
    """Return the (document, ``item_key``) pairs whose MinHashes overlap enough to allow containment."""
    # Partition bounds grow in powers of two, so at most 31 rows are collected to the driver.
    partitions = items.groupBy("partition_bound").agg(
        F.min("needed_shingles"), F.max(F.array_max("minhash"))
    )
    n_shingles = F.greatest(F.size("words") - (width - 1), F.lit(1))
    limits = [
        F.when(n_shingles >= min_size, F.lit(max_hash))
        for _, min_size, max_hash in partitions.collect()
    ]
    bounded = with_pushdown_barrier(
        _with_words(texts), ceiling=F.array_max(F.array(*limits).cast("array<bigint>"))
    )
    hashes = bounded.select(
        *_DOCUMENT_KEY,
        "ceiling",
        F.explode(_shingles(width, hashed=True)).alias("hash"),
    )
    minhashes = prefilter_by_key(
        hashes.filter("hash <= ceiling"), "hash", items, F.explode("minhash"), scratch
    ).suspects
    item_index = broadcast_if_small(items).select(
        "item_key", "needed_hits", F.explode("minhash").alias("hash")
    )
    grouped_hits = minhashes.join(item_index, "hash").groupBy(
        *_DOCUMENT_KEY, "item_key", "needed_hits"
    )
    hit_counts = grouped_hits.agg(F.count_distinct("hash").alias("hits"))
    return hit_counts.filter("hits >= needed_hits").select(*_DOCUMENT_KEY, "item_key")


def _verify_candidates(
    texts: DataFrame, items: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Verify candidate pairs by counting their shared shingles, compared as strings.

    The join key includes the document, so a frequent item or phrase cannot become a hot key.
    """
    docs = _with_words(join_decisions(texts, candidates, "left_semi"))
    doc_shingles = docs.select(
        F.struct(*_DOCUMENT_KEY).alias("document"),
        F.explode(_shingles(width, hashed=False)),
    )
    item_cols = ("item_key", "item_id", "item_shingles", "needed_shingles")
    pairs = candidates.join(broadcast_if_small(items), "item_key")
    item_shingles = pairs.select(
        F.struct(*_DOCUMENT_KEY).alias("document"), *item_cols, F.explode("shingles")
    )
    matched = item_shingles.join(
        doc_shingles.hint("merge"), ["document", "col"], "left_semi"
    )
    match_counts = matched.groupBy("document", *item_cols).agg(
        F.count("*").alias("shared_shingles")
    )
    return match_counts.filter("shared_shingles >= needed_shingles").selectExpr(
        "document.*",
        "item_id",
        "item_shingles",
        "shared_shingles",
        "shared_shingles / item_shingles AS containment",
    )
