"""Normalization of categorical spellings to a comparable code.

Strip surrounding white space, apply full Unicode upper-casing, decompose (NFKD), drop
combining marks and keep only A-Z and 0-9; an empty result is NULL.  Upper-casing comes
first, so a character whose decomposition is lower case (such as ``ª``) vanishes.

Spark has no Unicode normalization function.  Pure-ASCII values (the vast majority) are
normalized by built-in expressions inside whole-stage code generation; only the other
values go through a vectorized pandas UDF.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

ASCII_ONLY = r"^[\x00-\x7F]*$"


def normalized_codes(values: pd.Series) -> pd.Series:
    """Comparable code of each text; combining marks fall to the last step like other signs."""
    upper = values.str.strip().str.upper()
    return upper.str.normalize("NFKD").str.replace("[^A-Z0-9]+", "", regex=True)


def _normalize_batch(c: Column) -> Column:
    # Built on call: executors import this module without a Spark session.
    return pandas_udf(normalized_codes, StringType())(c)


def _empty_to_null(code: Column) -> Column:
    return F.when(code == "", F.lit(None).cast("string")).otherwise(code)


def ascii_code(c: Column) -> Column:
    """Normalized code of a pure-ASCII value with built-in expressions."""
    return _empty_to_null(F.regexp_replace(F.upper(c), "[^A-Z0-9]", ""))


def with_normalized(df: DataFrame, value: str, out: str = "normalized") -> DataFrame:
    """Add the normalized code of text column ``value`` as ``out``.

    Rows are split: ASCII values stay on the JVM; only the others are sent, in Arrow
    batches, to Python.  A Python UDF inside a conditional would run on every row.
    """
    c = F.col(value)
    is_ascii = c.isNull() | c.rlike(ASCII_ONLY)
    plain = df.where(is_ascii).withColumn(out, ascii_code(c))
    other = df.where(~is_ascii).withColumn(out, _empty_to_null(_normalize_batch(c)))
    return plain.unionByName(other)
