"""Row-level predicates for payments."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskflow.functions.numbers import is_finite
from riskflow.schemas import LABEL_COLUMN, NUMERIC_FEATURES


def is_scorable() -> Column:
    """Whether the row can be scored: all numeric features are finite. Text features are not checked."""
    return reduce(and_, map(is_finite, NUMERIC_FEATURES))


def is_labelled() -> Column:
    """Whether the label is 0 or 1."""
    return F.col(LABEL_COLUMN).isin(0, 1)


def is_fraud() -> Column:
    """Whether the row is labelled as fraud."""
    return F.col(LABEL_COLUMN) == 1


def is_legit() -> Column:
    """Whether the row is labelled as legitimate."""
    return F.col(LABEL_COLUMN) == 0
