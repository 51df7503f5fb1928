"""Queries that audit archived topics in batch."""
