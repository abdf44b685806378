"""Type changes that keep every value, or fail."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def can_change(given: T.DataType, wanted: T.DataType) -> bool:
    """Whether values of one type may hold values of the other: equal types, and numbers from numbers or text."""
    return given == wanted or isinstance(wanted, T.NumericType) and isinstance(given, (T.NumericType, T.StringType))


def exactly(c: Column, given: T.DataType, wanted: T.DataType, name: str) -> Column:
    """The column in the wanted type; a value that it can't hold exactly fails the run, null stays null."""
    if given == wanted:
        return c
    value = c.try_cast(wanted)
    lost = value.isNull() if isinstance(given, T.StringType) else value.isNull() | (value.try_cast(given) != c)
    message = F.concat(F.lit(f"{name} is not of type {wanted.simpleString()}: "), c.cast("string"))
    return F.when(c.isNotNull() & lost, F.raise_error(message).cast(wanted)).otherwise(value)
