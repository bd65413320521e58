"""CLI entry point for corpus queries, e.g. ``python -m farelake.llm secret-spans --tables corpus``."""

from farelake.cli import main
from farelake.llm import queries

JOBS = (
    queries.secret_spans,
    queries.warc_round_trip,
    queries.deduplicated_lines,
    queries.document_fingerprints,
    queries.near_duplicate_components,
    queries.benchmark_leaks,
    queries.repeated_substrings,
    queries.token_file_round_trip,
    queries.predicted_languages,
    queries.piece_segmentations,
)

if __name__ == "__main__":
    main(commands={job.__name__.replace("_", "-"): job for job in JOBS})
