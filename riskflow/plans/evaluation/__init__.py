"""Queries that evaluate stored model predictions."""
