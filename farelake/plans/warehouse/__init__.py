"""Warehouse models: lookups, staging, intermediate views and marts."""
