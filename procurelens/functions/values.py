"""Reading typed values from text without losing the ones that don't fit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PLAIN = {
    T.IntegerType: r"[+-]?\d+", T.LongType: r"[+-]?\d+", T.DecimalType: r"[+-]?(\d+\.?\d*|\.\d+)", T.DateType: r"\d{4}-\d{2}-\d{2}",
}


def read_value(text: Column, target: T.DataType) -> Column:
    """The value that ``text`` spells, white space around it aside; null if it is blank or broken."""
    if isinstance(target, T.StringType):
        return text
    if isinstance(target, T.DateType):
        return F.try_to_date(F.btrim(text, F.lit(" \t\r\n")), "yyyy-MM-dd")
    return text.try_cast(target)


def is_broken(text: Column, target: T.DataType) -> Column:
    """Whether ``text`` is neither blank nor a plain value of the type: no separators, units, exponents or digits too many."""
    if isinstance(target, T.StringType):
        return F.lit(False)
    fits = read_value(text, target).isNotNull()
    if type(target) in _PLAIN:
        fits &= text.rlike(rf"\A\s*({_PLAIN[type(target)]})\s*\z")
    if isinstance(target, T.DecimalType):
        fits &= text.try_cast(target).eqNullSafe(text.try_cast("decimal(38,18)"))
    return F.coalesce(text.rlike(r"\S"), F.lit(False)) & ~fits
