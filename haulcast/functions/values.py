"""Column expressions for missing values, rounding and unit conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL, so that comparisons treat it as missing.

    Spark orders NaN above every number, so ``NaN > 0`` holds; the jobs read
    NaN as "no value" instead.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def to_tonnes(col: Column | str, per: float = 1000.0) -> Column:
    """kg divided by ``per``: 1,000 gives tonnes, 1,000,000 thousands of tonnes."""
    c = F.col(col) if isinstance(col, str) else col
    return c / F.lit(float(per))


def number_label(col: Column | str, digits: int = 0, grouped: bool = False) -> Column:
    """Text of a number rounded half-to-even from its exact value.

    ``grouped`` puts ',' between thousands.  NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.format_number(c.cast("double"), digits)
    return text if grouped else F.regexp_replace(text, ",", "")
