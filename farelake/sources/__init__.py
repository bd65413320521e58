"""Readers for raw tables, incoming CSV and JSON files, the data lake and relational databases."""
