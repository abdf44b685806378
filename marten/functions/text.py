"""Column expressions for raw chart text: CSV null words, Unicode strip, tolerant dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that a CSV reader with default settings turns into missing
# values.  They are compared exactly: case-sensitive and before any strip.
NULL_WORDS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Characters removed from both ends of names: every Unicode white-space
# character (tab, line breaks, space, no-break, the en/em family, line and
# paragraph separators, narrow no-break, medium mathematical and ideographic
# space) plus the four ASCII information separators that a text strip also
# treats as white space.  Written as an explicit class so every regex engine
# (Java, RE2) reads it the same way.
STRIP_CLASS = (
    r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def null_word(c: Column) -> Column:
    """The text, or null when it is exactly one of the CSV null words."""
    return F.when(c.isin(*NULL_WORDS), F.lit(None).cast("string")).otherwise(c)


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner text is untouched."""
    return F.regexp_replace(c, f"^{STRIP_CLASS}+|{STRIP_CLASS}+$", "")


def parse_iso_date(c: Column) -> Column:
    """yyyy-MM-dd text -> date; any other text, an impossible day or year 0 -> null.

    The shape is checked first so that single-digit months or trailing text
    never parse, and try_to_date keeps impossible days such as 02-30 from
    failing the job under ANSI mode.
    """
    shaped = c.rlike(ISO_DATE_PATTERN) & (F.substring(c, 1, 4) != F.lit("0000"))
    return F.when(shaped, F.try_to_date(c, "yyyy-MM-dd"))


def whole_number_or_zero(c: Column) -> Column:
    """Missing or NaN -> 0, otherwise truncated toward zero to a bigint."""
    filled = F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)
    return filled.cast("bigint")
