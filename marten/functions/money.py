"""Column expressions for numbers: NaN-aware tests and exact decimal sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money and miles are summed exactly as decimals with six places; an input of
# decimal(18,6) makes Spark's sum come out as decimal(28,6).
EXACT_SCALE = 6
EXACT_INPUT_TYPE = "decimal(18,6)"


def is_number(c: Column) -> Column:
    """True when the value is present and not NaN (Spark orders NaN above all numbers)."""
    return c.isNotNull() & ~F.isnan(c)


def as_exact(c: Column) -> Column:
    """Double -> decimal(18,6), rounded half up to six places; NaN becomes null.

    NaN is mapped to null before the cast so the expression behaves the same
    under ANSI and non-ANSI casting.
    """
    return F.when(F.isnan(c), F.lit(None)).otherwise(c).cast(EXACT_INPUT_TYPE)


def exact_sum(c: Column) -> Column:
    """Exact decimal(28,6) sum of a double column; nulls (and NaN) are ignored."""
    return F.sum(as_exact(c))
