"""Number formatting for report columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def thousands(c: Column) -> Column:
    """Whole number as text with comma thousands separators ('1,234,567'); null stays null."""
    return F.format_number(c.cast("bigint"), 0)
