"""Numeric column helpers: text to number, missing values, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(c: Column | str) -> Column:
    """NaN and +-infinity become null; Spark's avg would otherwise propagate NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


# Plain decimal text, optionally signed, with an optional exponent.  Anything
# else ("None", "NA", "-", "NaN", "", "abc") is not a number.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_number(c: Column | str) -> Column:
    """Trimmed numeric text to a finite double, else null.

    JSON numbers read as strings arrive as their text, so this handles both
    ``20.5`` and ``"20.5"``; zero is a value, not a missing marker.
    """
    c = F.col(c) if isinstance(c, str) else c
    t = F.trim(c)
    return finite_or_null(F.when(t.rlike(_NUMBER), t.try_cast("double")))


def round2(c: Column | str) -> Column:
    """Round half to even at two decimals, as NumPy does: rint(x * 100) / 100."""
    c = F.col(c) if isinstance(c, str) else c
    return F.rint(c * 100.0) / 100.0
