"""Transformations for CSV export records: date parsing, type inference and deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.functions.text import parse_strict_number
from riskflow.functions.times import (
    birth_date,
    parse_iso_date,
    parse_iso_timestamp,
    parse_payment_time,
)
from riskflow.operators.grouping import last_per_key
from riskflow.schemas import PAYMENT_SCHEMA, TRAINING_COLUMNS
from riskflow.sources.exports import RECORD_SCHEMA, ROW_NUMBER, split_fields


def parse_payment_dates(records: DataFrame) -> DataFrame:
    """Parse the timestamps and birth dates of valid records. Unparseable values become null; no rows are dropped."""
    parsed_columns = {
        "trans_date_trans_time": parse_payment_time(
            F.col("trans_date_trans_time")
        ).alias("trans_time"),
        "dob": birth_date(F.col("dob")).alias("dob"),
    }
    columns = [parsed_columns.get(name, name) for name in PAYMENT_SCHEMA]
    return records.select("file_name", F.col(ROW_NUMBER).alias("row_no"), *columns)


def _narrowest_type(text: Column) -> Column:
    # A range check is much cheaper than a failed cast to int.
    fits_int = parse_strict_number(text, "bigint").between(-(2**31), 2**31 - 1)
    integer_type = F.get(F.array(F.lit("bigint"), F.lit("int")), fits_int.cast("int"))
    fallbacks = {
        "double": parse_strict_number(text, "double"),
        "date": parse_iso_date(text),
        "timestamp": parse_iso_timestamp(text),
        "string": text,
    }
    return F.coalesce(
        integer_type,
        *(F.when(value.isNotNull(), name) for name, value in fallbacks.items())
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values per file and column, mirroring schema inference."""
    values = (
        split_fields(lines)
        .filter("has_all_fields")
        .select("file_name", "fields.*")
        .unpivot("file_name", list(RECORD_SCHEMA), "column_name", "text")
    )
    type_counts = values.groupBy(
        "file_name", "column_name", _narrowest_type(F.col("text")).alias("type")
    ).agg(F.count("text").alias("value_count"))

    def all_types_in(*types: str) -> Column:
        return F.bool_and(F.col("type").isin(*types))

    inferred_type = (
        F.when(all_types_in("int"), "int")
        .when(all_types_in("int", "bigint"), "bigint")
        .when(all_types_in("int", "bigint", "double"), "double")
        .when(all_types_in("date"), "date")
        .when(all_types_in("timestamp"), "timestamp")
        .otherwise("string")
    )
    is_categorical = (F.col("inferred_type") == "string") & F.col("column_name").isin(
        *TRAINING_COLUMNS
    )
    return (
        type_counts.groupBy("file_name", "column_name")
        .agg(
            F.sum("value_count").alias("value_count"),
            inferred_type.alias("inferred_type"),
        )
        .withColumn("becomes_categorical", is_categorical)
    )


def get_latest_payments(payments: DataFrame, arrival_col: str) -> DataFrame:
    """Return the payment columns of the latest row by ``arrival_col`` for each non-null ``trans_num``."""
    keyed_payments = payments.filter(F.isnotnull("trans_num")).select(
        arrival_col, *PAYMENT_SCHEMA
    )
    return last_per_key(keyed_payments, "trans_num", [arrival_col]).drop(arrival_col)
