"""Readers and writers for tables, CSV exports, message topics and job outputs."""
