"""Values of any column as comparable text, for long-format profiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def value_text(c: Column, dtype: T.DataType) -> Column:
    """Whole numbers in decimal, doubles in shortest round-trip form ('12.5', 'NaN'), timestamps as
    'yyyy-MM-dd HH:mm:ss' with a fraction only when it is non-zero, text unchanged, NULL kept."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    return c.cast("string")
