"""Corpus preparation for language-model training: extraction, filtering, deduplication, mixing and sharding.

Operators take and return DataFrames. Those that add columns preserve all other columns, and an output column
overwrites an input column of the same name.
"""

from pyspark import cloudpickle

import riskflow

# Pickle the package by value so its code ships with tasks and does not need to be installed on executors.
cloudpickle.register_pickle_by_value(riskflow)
