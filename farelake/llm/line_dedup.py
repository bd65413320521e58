"""Deduplicate runs of lines across a corpus, keeping the first occurrence, using only DataFrame functions.

Runs are detected by winnowing (Schleimer, Wilkerson and Aiken, 2003). A window is ``min_run`` lines, or fewer
lines totalling at least ``min_chars`` characters. The minimum line hash in each window is its fingerprint, so
two copies of such a run are guaranteed to share a fingerprint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.columns import passthrough_columns, join_decisions, with_text_key
from farelake.operators.frames import with_pushdown_barrier
from farelake.operators.lookup import enable_skew_join
from farelake.storage import materialize, scratch_folder

# Any passage over fifty words is at least this long. Counting characters also works for scripts without word spacing.
MIN_CHARS = 100

_RESULT_COLUMNS = ("text", "n_lines", "n_removed_lines", "removed_lines")


def remove_repeated_runs(
    docs: DataFrame,
    min_run: int = 3,
    keep: Sequence[str] = ("doc_id",),
    min_chars: int = MIN_CHARS,
) -> DataFrame:
    """Return the ``keep`` columns, deduplicated ``text``, ``n_lines``, ``n_removed_lines`` and ``removed_lines``.

    A line is removed if it belongs to a run that also starts earlier, either in a document with a smaller
    ``doc_id`` or earlier in the same text. A run must have at least ``min_run`` lines or at least ``min_chars``
    characters, so a single-line paragraph can qualify. Lines are split on line feeds, numbered from 0, and
    trimmed of spaces, tabs and carriage returns before being compared and measured. Blank lines neither count
    towards a run nor break it, and are only removed from inside one. Runs are detected on the original input,
    not on the text remaining after removal.

    There is one output row per input row. A null text stays null and has zero lines. Rows with a null id are
    excluded from matching and keep their text. Duplicate rows are treated as one document and get the same
    result; different texts with the same id are ordered by hash. Output columns replace any ``keep`` columns
    with the same names.
    """
    if min_run < 1:
        raise ValueError("min_run must be at least 1")
    with scratch_folder(docs.sparkSession, "line_dedup") as scratch:
        texts = with_text_key(docs).filter(F.col("doc_id").isNotNull())
        fingerprints = materialize(
            winnow(texts, min_run, min_chars), "fingerprints", scratch
        )
        runs = materialize(
            _extend_matches(_find_shared_positions(fingerprints), min_run, min_chars),
            "runs",
            scratch,
        )
        removals = materialize(_find_duplicate_lines(runs), "removed_lines")

    packed = docs.select(
        "doc_id",
        "text",
        F.struct(*passthrough_columns(keep, _RESULT_COLUMNS)).alias("kept"),
    )
    with_removals = with_pushdown_barrier(
        join_decisions(packed, removals, "left"),
        lines=F.split("text", "\n"),
        removed=F.coalesce("decision.removed", F.array().cast("array<int>")),
    )
    remaining_sql = "transform(array_except(sequence(0, size(lines) - 1), removed), at -> lines[at])"
    return with_removals.select(
        "kept.*",
        F.when(F.size("removed") > 0, F.array_join(F.expr(remaining_sql), "\n"))
        .otherwise(F.col("text"))
        .alias("text"),
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.size("removed").cast("bigint").alias("n_removed_lines"),
        F.col("removed").alias("removed_lines"),
    )


def winnow(texts: DataFrame, window_size: int, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return one row per line that is the leftmost minimum of a window, with the ``nearby`` lines of its windows."""
    lines_sql = r"""
        filter(
            transform(
                transform(split(text, '\n'), line -> btrim(line, ' \t\r')),
                (line, number) -> IF(
                    line = '', NULL, struct(xxhash64(line) AS hash, number AS number, length(line) AS chars))),
            line -> line IS NOT NULL)"""
    indexed_sql = "transform(lines, (line, at) -> struct(line.hash AS hash, at AS at, line.chars AS chars))"
    minima_sql = f"array_distinct(transform({_windows('placed', window_size, min_chars)}, run -> array_min(run).at))"
    nearby_sql = f"slice(lines, greatest(at - {window_size - 1}, 0) + 1, least(at, {window_size - 1}) + {window_size})"
    fingerprints_sql = f"transform({minima_sql}, at -> struct(lines[at].hash AS fingerprint, {nearby_sql} AS nearby))"
    with_lines = with_pushdown_barrier(
        with_pushdown_barrier(texts, lines=F.expr(lines_sql)),
        placed=F.expr(indexed_sql),
    )
    return with_lines.select("doc_id", "text_key", F.inline(F.expr(fingerprints_sql)))


def _windows(lines_col: str, min_run: int, min_chars: int) -> str:
    """Build the SQL for all slices of ``lines_col`` with ``min_run`` lines, or fewer lines that reach ``min_chars``."""
    return f"""
        flatten(transform({lines_col}, (line, start) -> filter(
            transform(sequence(1, least({min_run}, size({lines_col}) - start)), n -> slice({lines_col}, start + 1, n)),
            run -> size(run) = {min_run} OR aggregate(run.chars, 0, (total, n) -> total + n) >= {min_chars})))"""


def _find_shared_positions(fingerprints: DataFrame) -> DataFrame:
    """Return the positions whose fingerprint occurs more than once."""
    duplicates = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    return fingerprints.join(enable_skew_join(duplicates), "fingerprint")


def _extend_matches(positions: DataFrame, min_run: int, min_chars: int) -> DataFrame:
    """Expand each position into every surrounding window in which it has the minimum hash.

    A longer match is a union of these windows. Positions are then matched on window content, which avoids
    pairwise comparison of all occurrences of a very common line, such as one found on a third of all pages.
    """
    windows_sql = _windows("nearby", min_run, min_chars)
    runs = positions.select("*", F.explode(F.expr(windows_sql)).alias("run"))
    return runs.filter(F.array_min("run.hash") == F.col("fingerprint")).select(
        F.col("run.hash").alias("content"),
        F.struct(
            "doc_id", "text_key", F.array_min("run.number").alias("first_line")
        ).alias("place"),
        F.array_max("run.number").alias("last_line"),
    )


def _find_duplicate_lines(runs: DataFrame) -> DataFrame:
    """Return each document's ``removed`` line numbers, covering every run that has an earlier occurrence."""
    first_seen = runs.groupBy("content").agg(
        F.min("place").alias("origin"), F.count("*").alias("places")
    )
    duplicates = runs.join(
        enable_skew_join(first_seen.filter("places > 1")), "content"
    ).filter("place > origin")
    lines = duplicates.select(
        "place.doc_id",
        "place.text_key",
        F.explode(F.sequence("place.first_line", "last_line")),
    )
    return lines.groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_set("col")).alias("removed")
    )
