"""Producers and Structured Streaming consumers for the ride topics."""
