"""Predefined queries that take ``(spark, data_dir)`` and read a directory of the standard Parquet tables.

Queries that write or stream use a new directory under ``spark.checkpoint.dir`` and return the written
output. If a query has a plain SQL equivalent, it is stored alongside the query as ``<query>.sql``.
"""
