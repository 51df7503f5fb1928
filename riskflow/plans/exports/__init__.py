"""Queries over archived CSV exports."""
