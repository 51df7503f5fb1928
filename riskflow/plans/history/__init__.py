"""Queries that profile and prepare the labelled history."""
