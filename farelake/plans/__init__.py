"""Batch jobs, with one package per pipeline stage."""
