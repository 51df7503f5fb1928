"""Queries that train, tune and apply models."""
