"""Text cleaning expressions.

All functions take and return ``pyspark.sql.Column`` objects, so they compile into the
surrounding whole-stage code and run on the executors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware edge whitespace: tabs, no-break spaces and the like, not only ASCII blanks.
_EDGE_WHITESPACE = r"(?U)^\s+|\s+$"


def edge_trim(col: Column) -> Column:
    """Strip leading and trailing whitespace of any kind (Spark's ``trim`` only strips blanks)."""
    return F.regexp_replace(col, _EDGE_WHITESPACE, "")


def trimmed_length(col: Column) -> Column:
    """Length in characters after stripping edge whitespace; NULL stays NULL."""
    return F.length(edge_trim(col))


def blank_to_null(col: Column) -> Column:
    """Turn the empty string into NULL."""
    return F.nullif(col, F.lit(""))


def number_text_to_decimal(col: Column, precision: int = 38, scale: int = 9) -> Column:
    """Keep only digits and '.', then read as a decimal; empty or unreadable text gives NULL.

    Thousands separators, '±', '%' and markers such as '(X)' disappear. So does a minus sign,
    which is what the census cleaning requires.
    """
    digits = blank_to_null(F.regexp_replace(col, r"[^0-9.]", ""))
    return digits.try_cast(f"decimal({precision},{scale})")


def split_city_state(col: Column) -> tuple[Column, Column]:
    """Split 'city, state' text into (city, state) without losing rows.

    With a comma, city is the text before the first comma and state the text between the first
    and second comma, both kept untrimmed. Without a comma (or NULL), city is NULL and state is
    the input.
    """
    has_comma = F.coalesce(F.instr(col, ",") > 0, F.lit(False))
    parts = F.split(col, ",")
    city = F.when(has_comma, F.get(parts, 0))
    state = F.when(has_comma, F.get(parts, 1)).otherwise(col)
    return city, state


def identifier_safe(name: str) -> str:
    """Replace every character other than ASCII letters, digits and '_' by '_'."""
    return re.sub(r"[^A-Za-z0-9_]", "_", name)
