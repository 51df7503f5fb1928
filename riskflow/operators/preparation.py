"""Training data preparation for labelled payments: filtering, class weights, splits and resampling."""

from collections.abc import Hashable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.errors import TrainingDataError
from riskflow.functions.payments import is_fraud, is_labelled, is_legit, is_scorable
from riskflow.functions.sampling import SEED, weighted_choice, md5_bucket, uniform
from riskflow.runtime import collect_bounded, task_slots
from riskflow.schemas import LABEL_COLUMN, TRAINING_COLUMNS

TRAIN_PERCENT = 80
TRAIN_TEST = {"train": TRAIN_PERCENT, "test": 100 - TRAIN_PERCENT}
LEGIT_PER_FRAUD = 10

_COPIES_PER_CHUNK = 1000


def filter_usable_payments(payments_df: DataFrame) -> DataFrame:
    """Keep the labelled, scorable payments that can be used for training or evaluation."""
    return payments_df.filter(is_labelled() & is_scorable())


def drop_identifying_columns(payments_df: DataFrame) -> DataFrame:
    """Keep only ``row_id`` and the training columns. New columns are excluded until they are allowlisted."""
    return payments_df.select(
        *(name for name in ("row_id", *TRAINING_COLUMNS) if name in payments_df.columns)
    )


class ClassCounts(NamedTuple):
    """Row counts for the legitimate (0) and fraud (1) classes."""

    legit: int
    fraud: int

    @classmethod
    def of(cls, payments_df: DataFrame) -> "ClassCounts":
        """Count both classes in a single pass."""
        return cls(
            *payments_df.agg(F.count_if(is_legit()), F.count_if(is_fraud())).first()
        )

    @classmethod
    def by(
        cls, payments_df: DataFrame, column: str, max_values: int
    ) -> dict[Hashable, "ClassCounts"]:
        """Count both classes for each value of a low-cardinality column in a single pass."""
        counts_df = payments_df.groupBy(column).agg(
            F.count_if(is_legit()), F.count_if(is_fraud())
        )
        rows = collect_bounded(counts_df, max_values, f"values of {column}")
        return {value: cls(n_legit, n_fraud) for value, n_legit, n_fraud in rows}

    @classmethod
    def total(cls, counts: Iterable["ClassCounts"]) -> "ClassCounts":
        """Sum multiple ``ClassCounts`` by class."""
        return cls(*map(sum, zip((0, 0), *counts)))

    @property
    def has_both(self) -> bool:
        """Whether both classes have at least one row."""
        return self.legit > 0 and self.fraud > 0

    def require_fraud(self) -> None:
        """Raise ``TrainingDataError`` if there are no fraud rows."""
        if self.fraud == 0:
            raise TrainingDataError(
                f"no row has {LABEL_COLUMN} = 1, so there is no fraud to learn from"
            )

    def fraud_weight(self) -> float:
        """Return the weight per fraud row that balances the two classes."""
        self.require_fraud()
        return self.legit / self.fraud


def with_class_weight(payments_df: DataFrame, fraud_weight: float) -> DataFrame:
    """Add ``class_weight``: the given weight for fraud and 1 for every other row."""
    return payments_df.withColumn(
        "class_weight", F.when(is_fraud(), float(fraud_weight)).otherwise(1.0)
    )


def with_random_split(
    payments_df: DataFrame,
    weights: Mapping[str | int, float] = TRAIN_TEST,
    split_col: str = "split",
    seed: int = SEED,
) -> DataFrame:
    """Randomly assign each ``row_id`` to a split. Different ``split_col`` names give independent assignments."""
    return payments_df.withColumn(
        split_col, weighted_choice(uniform("row_id", split_col, seed), weights)
    )


def with_stable_split(payments_df: DataFrame) -> DataFrame:
    """Add ``bucket_no`` and ``split`` by hashing ``trans_num``, so duplicate payments fall in the same split."""
    bucket = md5_bucket(F.coalesce("trans_num", F.col("row_id").cast("string")))
    split = F.when(F.col("bucket_no") < TRAIN_PERCENT, "train").otherwise("test")
    return payments_df.withColumn("bucket_no", bucket).withColumn("split", split)


def undersample(
    payments_df: DataFrame, legit_per_fraud: float = LEGIT_PER_FRAUD
) -> DataFrame:
    """Keep all fraud rows and randomly sample legitimate rows, adding an inverse-probability ``sample_weight``."""
    counts = ClassCounts.of(payments_df)
    fraction = min(1.0, legit_per_fraud * counts.fraud / max(counts.legit, 1))
    sampled_df = payments_df.filter(
        is_fraud() | (is_legit() & (uniform("row_id", "undersample") < fraction))
    )
    return sampled_df.withColumn(
        "sample_weight",
        F.when(is_fraud(), 1.0).otherwise(1 / fraction if fraction else None),
    )


def oversample(payments_df: DataFrame) -> DataFrame:
    """Keep legitimate rows and replicate fraud rows to roughly balance the classes, numbered by ``copy_no``."""
    counts = ClassCounts.of(payments_df)
    n_copies = F.lit(max(1, counts.legit // max(counts.fraud, 1))).cast("bigint")
    # Rare fraud needs many copies per row, so repartition in chunks before the full explode to avoid skew.
    chunks_df = (
        payments_df.filter(is_fraud())
        .withColumn(
            "copy_no",
            F.explode(F.sequence(F.lit(1), n_copies, F.lit(_COPIES_PER_CHUNK))),
        )
        .repartition(task_slots(payments_df.sparkSession), "row_id", "copy_no")
    )
    chunk_end = F.least(F.col("copy_no") + _COPIES_PER_CHUNK - 1, n_copies)
    fraud_df = chunks_df.withColumn(
        "copy_no", F.explode(F.sequence("copy_no", chunk_end))
    )
    return (
        payments_df.filter(is_legit())
        .withColumn("copy_no", F.lit(1).cast("bigint"))
        .unionByName(fraud_df)
    )
