"""Ingestion and validation of the CSV files archived line by line in ``export_lines``."""

from pyspark.sql import DataFrame, SparkSession

from riskflow.jobs import ingest
from riskflow.jobs.history import merge_export, initialize_history
from riskflow.operators.records import infer_column_types
from riskflow.runtime import new_scratch_dir
from riskflow.sources.exports import read_export, restore_export
from riskflow.sources.tables import read_table


def ingest_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export's CSV files into a typed table, handling each file's date format."""
    scratch_dir = new_scratch_dir(spark, "ingest")
    restore_export(read_table(spark, data_dir, "export_lines"), f"{scratch_dir}/export")
    lines = read_export(spark, f"{scratch_dir}/export")
    return ingest.ingest_export(
        lines, f"{scratch_dir}/payments", f"{scratch_dir}/quarantine"
    )


def quarantine_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines with the wrong field count or an invalid numeric value, and record the reason."""
    return ingest.quarantine(
        read_table(spark, data_dir, "export_lines"),
        new_scratch_dir(spark, "quarantine"),
    )


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per file where schema inference would silently make a date or numeric column categorical."""
    return infer_column_types(read_table(spark, data_dir, "export_lines"))


def merge_export_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export's new and corrected payments into the history, marking rows as kept, inserted or updated."""
    scratch_dir = new_scratch_dir(spark, "merge")
    history_path = f"{scratch_dir}/history"
    quarantine_path = f"{scratch_dir}/quarantine"
    initialize_history(
        read_table(spark, data_dir, "card_transactions"), history_path, quarantine_path
    )
    merged = merge_export(
        read_table(spark, data_dir, "export_lines"), history_path, quarantine_path
    )
    return merged.select(
        "trans_num", "cc_num", "merchant", "amt", "unix_time", "is_fraud", "outcome"
    )
