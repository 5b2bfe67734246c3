"""Missing-value and numeric helpers as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """NaN is a value in Spark but missing in the source tools; make it NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c.cast("double"))


def finite_or_null(c: Column | str) -> Column:
    """NULL for NaN and for plus or minus infinity."""
    c = F.col(c) if isinstance(c, str) else c
    d = c.cast("double")
    return F.when(F.isnan(d) | (F.abs(d) == float("inf")), F.lit(None).cast("double")).otherwise(d)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL (never an ANSI error)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def zero_ratio(num: Column, den: Column) -> Column:
    """num / den as double, 0 when den is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))
