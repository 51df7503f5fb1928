"""Queries that replay an archived topic through a streaming job."""
