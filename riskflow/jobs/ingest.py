"""Ingest CSV exports into a typed table."""

import logging

from pyspark.sql import DataFrame

from riskflow.operators.records import parse_payment_dates
from riskflow.sources.exports import (
    RECORD_SCHEMA,
    ROW_NUMBER,
    bad_lines,
    parse_valid_records,
)
from riskflow.sources.versioned import write_snapshot

log = logging.getLogger(__name__)


def quarantine(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Write invalid lines and their rejection reasons to the ``bad_lines`` table, and log the count."""
    quarantined = write_snapshot(bad_lines(lines), f"{quarantine_path}/bad_lines")
    count = quarantined.count()
    log.log(
        logging.WARNING if count else logging.INFO,
        "%d bad lines were set aside in %s",
        count,
        quarantine_path,
    )
    return quarantined


def ingest_export(lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write the export's valid records to a typed table and quarantine invalid lines. Reruns overwrite both."""
    quarantine(lines, quarantine_path)
    return write_snapshot(parse_payment_dates(parse_valid_records(lines)), table_path)


def load_payments(lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Like ``ingest_export``, but with the training history schema: the row number is ``row_id``, dates are strings."""
    quarantine(lines, quarantine_path)
    return write_snapshot(
        parse_valid_records(lines)
        .select(*RECORD_SCHEMA)
        .withColumnRenamed(ROW_NUMBER, "row_id"),
        table_path,
    )
