"""Data quality tests and audits for the raw feeds, source files and models."""
