"""Card-fraud model training, evaluation and stream scoring on Apache Spark."""

__version__ = "0.1.0"
