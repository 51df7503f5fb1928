"""String indexing and one-hot encoding of categorical features, using plain columns that any tool can read.

Vocabularies are kept in a distributed table, so indexing scales to billions of distinct values. The
vector layout matches the model's feature vector.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.operators.joins import broadcast_if_small
from riskflow.operators.ordered import running_totals
from riskflow.runtime import materialize
from riskflow.schemas import NUMERIC_FEATURES, CATEGORICAL_FEATURES


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` per ``column_name`` and non-null ``text_value`` in a single pass."""
    return (
        df.unpivot([], list(columns), "column_name", "text_value")
        .filter(F.isnotnull("text_value"))
        .groupBy("column_name", "text_value")
        .agg(F.count("*").alias("row_count"))
    )


def rank_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return value counts with a zero-based ``value_index`` per column, by descending frequency, then code point."""
    counts_df = value_counts(df, columns).withColumn("values", F.lit(1))
    ranked_df = running_totals(
        counts_df, ["column_name"], [F.desc("row_count"), "text_value"], ["values"]
    )
    index = F.col("running_values") - 1
    return ranked_df.select(
        "column_name", "text_value", "row_count", index.alias("value_index")
    )


@dataclass(frozen=True)
class TextEncoding:
    """Index lookups for categorical features, fitted once and then applied to batches or streams."""

    lookups: dict[str, DataFrame]
    sizes: dict[str, int]

    @classmethod
    def learn(
        cls, history_df: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES
    ) -> "TextEncoding":
        """Fit the encoding on historical data. Each column's lookup table is broadcast if it is small enough."""
        ranks_df = materialize(rank_values(history_df, columns).drop("row_count"))
        sizes_df = ranks_df.agg(
            *(F.count_if(F.col("column_name") == name).alias(name) for name in columns)
        )

        def build_lookup(name: str) -> DataFrame:
            df = ranks_df.filter(F.col("column_name") == name)
            return df.select(
                F.col("text_value").alias(name),
                F.col("value_index").cast("int").alias(f"{name}_index"),
            )

        return cls(
            {name: broadcast_if_small(build_lookup(name)) for name in columns},
            sizes_df.first().asDict(),
        )

    @property
    def vector_size(self) -> int:
        """The feature vector length: one element per numeric feature and per indexed categorical value."""
        return len(NUMERIC_FEATURES) + sum(self.sizes.values())

    def with_indexes(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_index`` for each encoded column. Null and unseen values map to the vocabulary size."""
        for name, size in self.sizes.items():
            df = df.join(self.lookups[name], name, "left").fillna(
                {f"{name}_index": size}
            )
        return df

    def dense_vector(self) -> Column:
        """Concatenate the numeric features and the one-hot categorical features. Requires ``with_indexes``."""
        one_hot_vectors = [
            _one_hot(F.col(f"{name}_index"), size) for name, size in self.sizes.items()
        ]
        return F.concat(
            F.array(*(F.col(name).cast("double") for name in NUMERIC_FEATURES)),
            *one_hot_vectors,
        )

    def hot_positions(self) -> Column:
        """Return the ascending vector positions of the active one-hot elements. Requires ``with_indexes``."""
        positions, offset = [], len(NUMERIC_FEATURES)
        for name, size in self.sizes.items():
            index = F.col(f"{name}_index")
            positions.append(F.when(index < size, offset + index))
            offset += size
        return F.array_compact(F.array(*positions))


def _one_hot(index: Column, size: int) -> Column:
    """Build a one-hot vector by slicing ``size`` elements from a constant array with a single 1 in the middle."""
    zeros = F.array_repeat(F.lit(0.0), size)
    return F.slice(F.concat(zeros, F.array(F.lit(1.0)), zeros), size - index + 1, size)
