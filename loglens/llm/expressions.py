"""Column expressions that several native operators build on."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def long(value: int | Column) -> Column:
    return (value if isinstance(value, Column) else F.lit(value)).cast("long")
