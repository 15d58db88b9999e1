"""Null-safe flags and ratios, and strict parsing of numbers and timestamps."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats. Spark's casts alone would also accept "NaN", "1d", hexadecimal or a bare year.
DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
INTEGER_PATTERN = r"\A[+-]?\d++\z"
TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def null_to_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return sum(
        (null_to_false(condition).cast("int") for condition in conditions), F.lit(0)
    )


def is_finite(number: Column) -> Column:
    """Return false for infinities and NaN (which Spark sorts above infinity), and null for null."""
    return F.abs(number) < math.inf


def simple_return(start_price: Column, end_price: Column) -> Column:
    """Return the relative change between two prices, or null unless ``start_price`` is positive."""
    return F.when(start_price > 0, F.try_divide(end_price, start_price) - 1)


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with optional sign and exponent; return null if invalid."""
    number = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    # Modulo infinity leaves finite values unchanged and turns an overflow into NaN.
    return F.nanvl(number % math.inf, F.lit(None))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer; return null if invalid."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def parse_time(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string as ``TIMESTAMP_NTZ``; return null if invalid."""
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))
