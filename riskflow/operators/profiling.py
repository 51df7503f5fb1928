"""Training data profiling. Each report scans its input once, regardless of the number of columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.functions.numbers import finite_or_null, finite_sum, coalesce_zero
from riskflow.functions.payments import is_fraud, is_labelled, is_legit, is_scorable
from riskflow.operators.grouping import coalesce_for_sketching
from riskflow.operators.preparation import with_stable_split
from riskflow.runtime import materialize
from riskflow.schemas import LABEL_COLUMN, NUMERIC_FEATURES, CATEGORICAL_FEATURES

# 2^14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_QUANTILE_ACCURACY = 10_000


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str], dict[str, Column]],
) -> DataFrame:
    """Return one row per column with ``column_name`` and its aggregates, computed in a single aggregation."""
    column_stats = [
        F.struct(
            F.lit(column).alias("column_name"),
            *(agg.alias(name) for name, agg in build_aggs(column).items()),
        )
        for column in columns
    ]
    return df.agg(F.array(*column_stats).alias("reports")).select(F.inline("reports"))


def class_distribution(payments_df: DataFrame) -> DataFrame:
    """Compute the count and share of each label value, including null and invalid labels."""
    return _with_shares(
        materialize(
            payments_df.groupBy(LABEL_COLUMN).agg(F.count("*").alias("row_count"))
        )
    )


def _with_shares(counts_df: DataFrame) -> DataFrame:
    total = counts_df.agg(F.sum("row_count")).scalar()
    return counts_df.withColumn("share", F.col("row_count") / total).orderBy(
        LABEL_COLUMN
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Compute the count and share of nulls in each column. NaN and empty strings do not count as null."""

    def build_aggs(column: str) -> dict[str, Column]:
        null_count = F.count("*") - F.count(column)
        return {
            "null_count": null_count,
            "null_share": F.try_divide(null_count, F.count("*")),
        }

    return _aggregate_per_column(df, df.columns, build_aggs)


def training_profile(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute both ``class_distribution`` and ``null_counts`` in a single pass over the payments."""
    null_aggs = F.array(*(F.count("*") - F.count(name) for name in df.columns))
    counts_df = materialize(
        df.groupBy(LABEL_COLUMN).agg(
            F.count("*").alias("row_count"), null_aggs.alias("nulls")
        )
    )

    def build_aggs(column: str) -> dict[str, Column]:
        null_count = coalesce_zero(F.sum(F.col("nulls")[df.columns.index(column)]))
        return {
            "null_count": null_count,
            "null_share": F.try_divide(null_count, F.sum("row_count")),
        }

    return _with_shares(counts_df.drop("nulls")), _aggregate_per_column(
        counts_df, df.columns, build_aggs
    )


def feature_profile(payments_df: DataFrame) -> DataFrame:
    """Report each column's role, inferred from its data type, and the width it would add to the feature vector."""
    data_types = dict(payments_df.dtypes)

    def build_aggs(column: str) -> dict[str, Column]:
        distinct_count = F.count_distinct(column)
        if column == LABEL_COLUMN:
            role, width = "label", F.lit(0)
        elif data_types[column] == "string":
            role, width = "categorical", distinct_count
        else:
            role, width = "numeric", F.lit(1)
        return {
            "data_type": F.lit(data_types[column]),
            "feature_role": F.lit(role),
            "distinct_count": distinct_count,
            "vector_width": width.cast("bigint"),
        }

    return _aggregate_per_column(payments_df, payments_df.columns, build_aggs)


def approximate_cardinality(df: DataFrame) -> DataFrame:
    """Compute each column's non-null count and HyperLogLog distinct count estimate, without a full shuffle."""

    def build_aggs(column: str) -> dict[str, Column]:
        sketch = F.hll_sketch_agg(column, _HLL_LG_CONFIG_K)
        return {
            "non_null_count": F.count(column),
            "approx_distinct": coalesce_zero(F.hll_sketch_estimate(sketch)),
        }

    # Hash the values first because the HLL sketch does not support doubles and ignores empty strings.
    hashed_df = df.select(
        *(
            F.when(F.isnotnull(name), F.xxhash64(name)).alias(name)
            for name in df.columns
        )
    )
    return _aggregate_per_column(
        coalesce_for_sketching(hashed_df), df.columns, build_aggs
    )


def bin_edges(
    df: DataFrame, cols: Sequence[str] = NUMERIC_FEATURES, n_bins: int = 32
) -> DataFrame:
    """Compute the inner edges of approximately equal-frequency bins over each column's finite values."""
    quantiles = [edge / n_bins for edge in range(1, n_bins)]

    def build_aggs(column: str) -> dict[str, Column]:
        edges = F.percentile_approx(column, quantiles, _QUANTILE_ACCURACY)
        return {"value_count": F.count(column), "edges": edges}

    valid_df = df.select(
        *(finite_or_null(name).cast("double").alias(name) for name in cols)
    )
    edges = _aggregate_per_column(
        coalesce_for_sketching(valid_df), cols, build_aggs
    ).select("*", F.posexplode("edges"))
    return edges.select(
        F.col("column_name").alias("feature"),
        (F.col("pos") + 1).alias("edge_no"),
        "value_count",
        F.col("col").alias("edge_value"),
    )


def training_summary(payments_df: DataFrame) -> DataFrame:
    """Return a one-row summary counting each payment as unlabelled, skipped, train or test under the stable split."""
    split_status = F.when(
        is_labelled(), F.when(is_scorable(), F.col("split")).otherwise("skipped")
    )
    n_legit = F.count_if(is_legit())
    n_fraud = F.count_if(is_fraud())
    return (
        with_stable_split(payments_df)
        .withColumn("fate", split_status)
        .agg(
            F.count("*").alias("total_count"),
            n_legit.alias("legit_count"),
            n_fraud.alias("fraud_count"),
            (F.count("*") - n_legit - n_fraud).alias("unlabelled_count"),
            F.try_divide(n_legit, n_fraud).alias("class_weight"),
            (F.count("trans_num") - F.count_distinct("trans_num")).alias(
                "repeat_count"
            ),
            *(
                F.count_if(F.col("fate") == name).alias(f"{name}_count")
                for name in ("skipped", "train", "test")
            ),
        )
    )


def fraud_rate_by_segment(
    payments_df: DataFrame,
    dimensions: Sequence[str] = (*CATEGORICAL_FEATURES, "merchant"),
) -> DataFrame:
    """Compute fraud count, rate, amount and lift over the overall rate for each value of each dimension."""
    segments_df = materialize(
        payments_df.filter(is_labelled())
        .unpivot([LABEL_COLUMN, "amt"], list(dimensions), "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_fraud()).alias("fraud_count"),
            finite_sum("amt", where=is_fraud()).alias("fraud_amount"),
        )
    )
    single_dimension_df = segments_df.filter(F.col("dimension") == dimensions[0])
    overall_rate = single_dimension_df.agg(
        F.try_divide(F.sum("fraud_count"), F.sum("row_count"))
    ).scalar()
    fraud_rate = F.col("fraud_count") / F.col("row_count")
    return segments_df.select(
        "dimension",
        "segment",
        "row_count",
        "fraud_count",
        fraud_rate.alias("fraud_rate"),
        F.try_divide(fraud_rate, overall_rate).alias("lift"),
        "fraud_amount",
    )
