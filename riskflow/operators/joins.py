"""Join helpers that handle tables of unknown size and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

BROADCAST_BYTES_SETTING = "spark.riskflow.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_FIXED_WIDTH_TYPES = (BooleanType, NumericType, DateType, TimestampType)
_BYTES_PER_FIELD = 16
_TIME_BUCKETS = 256


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Scan the DataFrame to estimate its size and add a broadcast hint only if it is within the configured limit."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    variable_width_cols = [
        F.col(field.name).cast("string")
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    row_bytes = F.octet_length(
        F.concat_ws("", *variable_width_cols)
    ) + _BYTES_PER_FIELD * len(df.columns)
    estimated_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if estimated_bytes <= max_bytes else df


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join a lookup table using null-safe equality on the join keys.

    Null-safe keys also force a separate shuffle of the lookup table, even if it was just aggregated by
    those keys. Adaptive query execution needs that shuffle to split skewed partitions.
    """
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, "left").drop(
        *aliases.values()
    )


def join_intervals(
    df: DataFrame, time_col: str, intervals_df: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Range join rows to intervals on ``start_col <= time_col < end_col``, treating a null end as unbounded.

    The span from the earliest to the latest start is split into a fixed number of buckets, and later timestamps
    are hashed into the same number of overflow buckets. This turns the range join into an equi-join and bounds
    how many times an interval is replicated, regardless of its duration.
    """
    lower, upper = (
        intervals_df.agg(
            F.min(F.unix_micros(start_col)), F.max(F.unix_micros(start_col))
        )
        .fillna(0)
        .first()
    )
    bucket_width = (upper - lower) // _TIME_BUCKETS + 1

    def to_bucket(column: str, overflow_id: Column | int = _TIME_BUCKETS - 1) -> Column:
        micros = F.unix_micros(column)
        return F.when(
            micros <= upper, F.floor((micros - lower) / bucket_width)
        ).otherwise(_TIME_BUCKETS + overflow_id)

    def is_in_interval(column: str) -> Column:
        return (F.col(start_col) <= F.col(column)) & (
            F.isnull(end_col) | (F.col(column) < F.col(end_col))
        )

    covered_buckets = F.explode(F.sequence(to_bucket(start_col), to_bucket(end_col)))
    lookup_df = broadcast_if_small(
        intervals_df.filter(is_in_interval(start_col)).withColumn(
            "_bucket", covered_buckets
        )
    )
    bucketed_df = df.withColumn(
        "_bucket",
        to_bucket(time_col, F.pmod(F.xxhash64(time_col), F.lit(_TIME_BUCKETS))),
    )
    return (
        bucketed_df.join(lookup_df, "_bucket")
        .filter(is_in_interval(time_col))
        .drop("_bucket")
    )
