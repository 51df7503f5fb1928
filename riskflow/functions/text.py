"""Strict string parsers. Unlike Spark's casts, these do not trim whitespace or accept ``1.5`` as an int."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"[+-]?\d++"
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN"


def is_full_match(text: Column, pattern: str) -> Column:
    """Whether the entire string matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_strict_number(text: Column, data_type: str) -> Column:
    """Parse a string as an int, bigint or double, returning null if it is malformed or out of range."""
    pattern = DECIMAL_PATTERN if data_type == "double" else INTEGER_PATTERN
    return F.when(is_full_match(text, pattern), text.try_cast(data_type))
