"""Strict text-to-value parsers, written as Column expressions (no Python UDFs).

Every parser takes an already stripped text column and returns null when the text
does not follow its rule, so callers can tell parse failures from missing values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'yyyy-MM-dd HH:mm:ss' with a space or 'T', optionally a dot and 1 to 6 fraction digits.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
# Optionally signed run of digits.
INTEGER_PATTERN = r"^[+-]?\d+$"
# Finite decimal: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def parse_timestamp(text: Column) -> Column:
    """Strict timestamp parse to timestamp_ntz; impossible calendar instants give null."""
    normalized = F.regexp_replace(text, "T", " ")
    return F.when(text.rlike(TIMESTAMP_PATTERN), normalized.try_cast("timestamp_ntz"))


def parse_integer(text: Column, spark_type: str = "bigint") -> Column:
    """Signed digits only, within the range of the target type."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(spark_type))


def parse_decimal(text: Column) -> Column:
    """A finite decimal number as double; overflow to infinity gives null."""
    value = text.try_cast("double")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(text.rlike(DECIMAL_PATTERN) & finite, value)
