"""The training history table: one row per ``trans_num``, upserted from CSV exports.

The table is partitioned by ``cohort``, the payment's transaction month as of its first insert. An updated
payment stays in its original partition, and a merge rewrites only the affected partitions. ``inserted_in`` and
``changed_in`` hold the table versions in which a payment was first inserted and last upserted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.functions.times import utc_month
from riskflow.jobs.ingest import quarantine
from riskflow.operators.joins import broadcast_if_small
from riskflow.operators.records import get_latest_payments
from riskflow.runtime import collect_bounded, materialize, temporary_checkpoints
from riskflow.sources.exports import parse_valid_records
from riskflow.sources.versioned import VersionedTable, WriteMode, write_snapshot

_PRIMARY_KEY = "trans_num"

# Payments with a null or out-of-range timestamp share one cohort, which bounds the partition count.
_FIRST_YEAR, _LAST_YEAR = 1970, 2199
_MAX_COHORTS = 12 * (_LAST_YEAR - _FIRST_YEAR + 1) + 1


def _cohort() -> Column:
    month = utc_month(F.col("unix_time"))
    return F.when(
        F.year(month).between(_FIRST_YEAR, _LAST_YEAR), month.cast("string")
    ).otherwise("undated")


def initialize_history(
    payments: DataFrame, history_path: str, quarantine_path: str
) -> None:
    """Overwrite the history with deduplicated payments, keeping the highest ``row_id`` per ``trans_num``."""
    write_snapshot(
        payments.filter(F.isnull(_PRIMARY_KEY)),
        f"{quarantine_path}/unidentified_payments",
    )
    history = VersionedTable(payments.sparkSession, history_path)
    version = history.last_version() + 1
    metadata_cols = {
        "inserted_in": F.lit(version),
        "changed_in": F.lit(version),
        "cohort": _cohort(),
    }
    history.write(
        get_latest_payments(payments, "row_id").withColumns(metadata_cols),
        version,
        partition_by="cohort",
    )


@temporary_checkpoints()
def merge_export(
    lines: DataFrame, history_path: str, quarantine_path: str
) -> DataFrame:
    """Upsert the export's payments into the history table and return it, with each row's ``outcome``.

    The last line for a payment replaces its entire row. Re-merging an export leaves the payment data unchanged,
    and the previous version stays current until the merge commits. Only the history's keys are shuffled,
    provided the updated keys are small enough to broadcast.
    """
    history = VersionedTable(lines.sparkSession, history_path)
    existing = history.read()
    version = history.last_version() + 1
    records = materialize(parse_valid_records(lines))
    quarantine(lines, quarantine_path)
    write_snapshot(
        records.filter(F.isnull(_PRIMARY_KEY)),
        f"{quarantine_path}/unidentified_records",
    )

    metadata_cols = {
        "inserted_in": F.coalesce("inserted_in", F.lit(version)),
        "changed_in": F.lit(version),
        "cohort": F.coalesce("cohort", _cohort()),
    }
    existing_keys = existing.select(_PRIMARY_KEY, "inserted_in", "cohort")
    upserts = materialize(
        get_latest_payments(records, "line_id")
        .join(existing_keys, _PRIMARY_KEY, "left")
        .withColumns(metadata_cols)
    )
    affected_cohorts = [
        row.cohort
        for row in collect_bounded(
            upserts.select("cohort").distinct(), _MAX_COHORTS, "cohorts"
        )
    ]
    updated_keys = broadcast_if_small(
        upserts.filter(F.col("inserted_in") < version).select(_PRIMARY_KEY)
    )
    unchanged = existing.filter(F.col("cohort").isin(affected_cohorts)).join(
        updated_keys, _PRIMARY_KEY, "anti"
    )
    merged = unchanged.unionByName(upserts).select(*existing.columns)
    history.write(merged, version, WriteMode.REPLACE_PARTITIONS, partition_by="cohort")

    outcome = F.when(F.col("inserted_in") == version, "inserted").when(
        F.col("changed_in") == version, "updated"
    )
    return history.read().withColumn("outcome", outcome.otherwise("kept"))
