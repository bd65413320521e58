"""Batch reports computed directly from the data lake, a database or JSON documents."""
