"""Analyses of revenue, demand and routes."""
