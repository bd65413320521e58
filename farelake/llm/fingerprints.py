"""Fingerprint documents with consistent weighted sampling (Ioffe, 2010) using only DataFrame functions.

Each document is a bag of words weighted by term frequency. The probability that two fingerprints match in a
given sample equals the generalised Jaccard similarity of the bags: the sum of the per-term minimum weights
divided by the sum of the per-term maximum weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.columns import passthrough_columns
from farelake.operators.frames import with_pushdown_barrier

# A document's minimum sample value is exponentially distributed with rate equal to its total weight. It exceeds
# this multiple of the mean with probability e**-40, so terms known to exceed it can be pruned.
_SAMPLE_PRUNE_THRESHOLD = 40.0


def compute_fingerprints(
    docs: DataFrame, samples: int = 64, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keys`` columns and a ``fingerprint`` of the full ``text``, an array of ``samples`` integers.

    Text is lowercased and split on whitespace. All texts without words, including null, get the same
    fingerprint. There is one output row per input row, including null keys and duplicates, and the fingerprint
    depends only on the text. Empty input gives empty output. A key column named ``fingerprint`` is replaced.

    Terms are counted within each row and partially aggregated to minima, so only the results are shuffled.
    Every term is grouped by the keys, so keys should be short, and ``text`` is not allowed as one.
    """
    if samples < 1 or "text" in keys:
        raise ValueError("samples must be at least 1, and text cannot be a key")
    key_cols = passthrough_columns(keys, ["fingerprint"])
    aliases = [f"key{i}" for i in range(len(key_cols))]
    texts = docs.select(*key_cols, F.xxhash64("text"), "text").toDF(
        *aliases, "text_key", "text"
    )
    min_exprs = [
        F.expr(f"min({_sample_value_sql(i)}) AS least{i}") for i in range(samples)
    ]
    minima = (
        _weighted_terms(texts)
        .groupBy(*aliases, "text_key")
        .agg(F.expr("count_if(at = 0) AS copies"), *min_exprs)
    )
    # A sample value depends only on the term and its step, so it identifies that (term, step) pair.
    fingerprint = F.array(*(F.hash(f"least{i}") for i in range(samples)))
    result = minima.select(
        *aliases,
        fingerprint.alias("fingerprint"),
        F.explode(F.sequence(F.lit(1), "copies")),
    )
    return result.drop("col").toDF(*docs.select(*key_cols).columns, "fingerprint")


def estimate_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples in two fingerprints, an unbiased estimate of their similarity."""
    return F.size(
        F.filter(
            F.zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match
        )
    ) / F.size(left)


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Encode a fingerprint as a hex string with eight digits per sample."""
    digits = F.transform(
        fingerprint,
        lambda sample: F.right(F.hex(sample.cast("bigint") + 2**33), F.lit(8)),
    )
    return F.lower(F.array_join(digits, ""))


def _weighted_terms(texts: DataFrame) -> DataFrame:
    """Return one row per distinct term in each text, indexed by ``at``. A text without words gets one empty term."""
    words = F.array_remove(F.split(F.lower("text"), r"\s+"), "")
    tokens = with_pushdown_barrier(texts, words=words).drop("text")
    hashed = with_pushdown_barrier(
        tokens,
        hashes=F.expr(
            "transform(IF(size(words) > 0, words, array('')), w -> xxhash64(w))"
        ),
    )
    sorted_terms = with_pushdown_barrier(
        hashed.drop("words"), terms=F.sort_array("hashes")
    ).drop("hashes")
    run_ends_sql = "filter(sequence(1, size(terms)), end -> NOT terms[end - 1] <=> get(terms, end))"
    runs = with_pushdown_barrier(
        sorted_terms,
        ends=F.expr(run_ends_sql),
        cutoff=_SAMPLE_PRUNE_THRESHOLD / F.size("terms"),
    )
    # Build the (term, weight) pairs before exploding so the document's arrays are not copied to every row.
    pairs_sql = "transform(ends, (end, at) -> (terms[end - 1] AS term, end - coalesce(get(ends, at - 1), 0D) AS weight))"
    exploded = runs.select("*", F.posexplode(F.expr(pairs_sql)).alias("at", "pair"))
    return exploded.select(*texts.drop("text").columns, "cutoff", "at", "pair.*")


def _sample_value_sql(sample_index: int) -> str:
    """Build the SQL for a term's value in one sample of Ioffe's scheme. The term with the minimum value is selected.

    With r and c drawn from Gamma(2, 1) and a uniform b, the step is t = floor(ln(weight) / r + b) and the
    value is c / exp(r * (t - b + 1)). Here r = -ln(u1 * u2), c = -ln(u3 * u4) and b = -ln(u1) / r, which is
    uniform and independent of r. The value simplifies to c * u2 * (u1 * u2) ** t, and t is 0 whenever
    weight * u2 < 1. Since c >= 1 - u3 * u4, most terms are pruned without evaluating a logarithm.
    """
    u1, u2, u3, u4 = _uniforms_sql(sample_index)
    step = f"floor(log({u1} * {u2}, {u1} / weight))"
    return f"""CASE
        WHEN weight * {u2} >= 1 THEN -ln({u3} * {u4}) * {u2} * pow({u1} * {u2}, {step})
        WHEN (1 - {u3} * {u4}) * {u2} < cutoff THEN -ln({u3} * {u4}) * {u2}
    END"""


def _uniforms_sql(sample_index: int) -> list[str]:
    """Build the SQL for four uniform values in the open interval (0, 1), seeded only by the term and sample index."""
    return [
        f"((double(hash(term, {4 * sample_index + i})) + {2**31 + 0.5}D) * {2.0**-32}D)"
        for i in range(4)
    ]
