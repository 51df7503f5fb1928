"""Queries that compute model features."""
