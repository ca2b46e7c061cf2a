"""Number formatting for report and alert texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_text(c) -> Column:
    """Plain base-10 digits of a count."""
    return _col(c).cast("long").cast("string")


def two_decimals(c, missing: str = "n/a") -> Column:
    """Two decimals, rounded half up (0.125 gives 0.13); NULL or NaN gives ``missing``."""
    v = _col(c).cast("double")
    rounded = F.floor(v * 100.0 + 0.5) / 100.0
    return F.when(v.isNull() | F.isnan(v), F.lit(missing)).otherwise(F.format_string("%.2f", rounded))


def percent_two_decimals(c, missing: str = "n/a") -> Column:
    """A fraction as a percentage with two decimals and a '%' sign (0.21345 gives 21.35%)."""
    v = _col(c).cast("double")
    text = F.concat(two_decimals(v * 100.0, missing), F.lit("%"))
    return F.when(v.isNull() | F.isnan(v), F.lit(missing)).otherwise(text)
