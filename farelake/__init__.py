"""Taxi trip pipelines on PySpark: data lake, batch loads, warehouse, reporting and streaming."""
