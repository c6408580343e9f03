"""Decimal rounding of doubles judged on their exact binary value, ties to even.

Spark's ``round`` and ``bround`` work on the shortest decimal text of a double,
so 14.95 (stored as 14.9499999...) rounds up to 15.0, while the exact value
rounds down to 14.9.  A tier boundary sits at 15.0, so the difference matters.
``format_number`` rounds the exact value half-to-even through Java's
DecimalFormat, except that it misjudges magnitudes below one unit of the last
place; those can only round to zero or to one unit, which is decided here by
comparing with the double nearest to half a unit, whose side of the true half
is fixed per number of places.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def _half_is_above(places: int) -> bool:
    """Whether the double nearest to half a unit lies above the true half."""
    return Fraction(0.5 / 10**places) > Fraction(1, 2 * 10**places)


def round_exact(x: Column | str, places: int) -> Column:
    """Round a double to ``places`` decimals: nearest on the exact value, ties to even.

    A column name is rounded through one SQL expression (a single call to
    build); any other column expression through the same steps as columns.
    """
    if not 0 <= places <= 8:
        raise ValueError("places must lie in 0..8")
    unit = 1.0 / 10**places
    half = 0.5 / 10**places
    half_is_above = _half_is_above(places)
    if isinstance(x, str):
        v = f"CAST(`{x}` AS DOUBLE)"
        u = f"CAST('{unit!r}' AS DOUBLE)"
        h = f"CAST('{half!r}' AS DOUBLE)"
        return F.expr(
            f"CASE WHEN abs({v}) < {u} THEN "
            f"CASE WHEN abs({v}) > {h} OR (abs({v}) = {h} AND {str(half_is_above).upper()}) "
            f"THEN signum({v}) * {u} ELSE 0.0D END "
            f"ELSE CAST(regexp_replace(format_number({v}, {places}), ',', '') AS DOUBLE) END + 0.0D"
        )
    value = x.cast("double")
    magnitude = F.abs(value)
    rounds_up = (magnitude > F.lit(half)) | ((magnitude == F.lit(half)) & F.lit(half_is_above))
    below_unit = F.when(rounds_up, F.signum(value) * F.lit(unit)).otherwise(F.lit(0.0))
    formatted = F.regexp_replace(F.format_number(value, places), ",", "").cast("double")
    # Adding 0.0 turns a negative zero into zero.
    return F.when(magnitude < F.lit(unit), below_unit).otherwise(formatted) + F.lit(0.0)


def round_money(x: Column | str) -> Column:
    """Round an exact decimal amount to cents, ties to even."""
    value = F.col(x) if isinstance(x, str) else x
    return F.bround(value, 2).cast("decimal(38,2)")


def round_quotient(numerator: Column, denominator: Column, places: int, numerator_scale: int) -> Column:
    """Exact ``numerator / denominator`` rounded to ``places`` decimals, ties to even.

    ``numerator`` is an exact decimal with ``numerator_scale`` decimals and
    ``denominator`` a positive whole count; both become whole numbers so the
    quotient and remainder are exact.  Averages of money use this instead of
    Spark's decimal average, which rounds at six places before any second
    rounding.  Returns decimal(38, places); null when the denominator is not positive.
    """
    units = (numerator * F.lit(10**numerator_scale)).cast("decimal(38,0)") * F.lit(10**places)
    units = units.cast("decimal(38,0)")
    divisor = denominator.cast("decimal(38,0)") * F.lit(10**numerator_scale)
    divisor = divisor.cast("decimal(38,0)")
    magnitude = F.abs(units)
    guess = F.floor(magnitude / divisor).cast("decimal(38,0)")
    rest = magnitude - guess * divisor
    whole = guess - F.when(rest < 0, 1).otherwise(0) + F.when(rest >= divisor, 1).otherwise(0)
    rest = magnitude - whole * divisor
    bump = F.when(
        (rest * 2 > divisor) | ((rest * 2 == divisor) & (whole % 2 == 1)), 1
    ).otherwise(0)
    signed = F.when(units < 0, -(whole + bump)).otherwise(whole + bump)
    result = (signed.cast("decimal(38,0)") / F.lit(10**places)).cast(f"decimal(38,{places})")
    return F.when(denominator > 0, result)
