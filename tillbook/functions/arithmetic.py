"""Sums, ratios and percentages with explicit rounding modes and division-by-zero handling.

Values are rounded as decimals, never as doubles, so 3.845 is an exact tie. Financial reports round
ties away from zero (``HALF_UP``); statistical reports round to even (``HALF_EVEN``). Division by zero
returns null regardless of the session's ANSI mode. Wrap the result in ``zero_if_null`` to return 0
instead, or wrap the denominator in ``at_least_one`` to clamp it to a minimum of 1.
"""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, lit, try_divide, when

from tillbook.functions import ColumnOrName, as_column

Rounding = Callable[[Column, int], Column]
HALF_UP: Rounding = F.round
HALF_EVEN: Rounding = bround


def to_exact_decimal(number: float) -> Decimal:
    """Convert a float to a Decimal via its string form, so 0.1 has no binary representation error."""
    return Decimal(str(number))


def cast_money(value: ColumnOrName) -> Column:
    """Cast to the decimal type used for all derived monetary amounts."""
    return as_column(value).cast("decimal(22,2)")


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def zero_if_null(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def at_least_one(count: ColumnOrName) -> Column:
    """Clamp a denominator to a minimum of 1, preserving nulls."""
    count = as_column(count)
    return when(count < 1, 1).otherwise(count)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded ratio as a double."""
    return try_divide(as_column(numerator).cast("double"), denominator)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded percentage. Multiplying first makes 1 in 5 exactly 20, keeping threshold checks accurate."""
    return try_divide(as_column(numerator) * 100.0, denominator)


def decimal_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio of counts or amounts as a decimal with scale 16; equivalent fractions give equal results.

    The operands are cast to a lower precision first because Spark reduces the scale to 6 when dividing
    two high-precision sums.
    """
    return try_divide(cast_money(numerator), cast_money(denominator))


def rounded_ratio(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    rounding: Rounding,
    places: int = 2,
) -> Column:
    """Return the rounded ratio of counts or amounts as a decimal."""
    return rounding(decimal_ratio(numerator, denominator), places).cast(
        f"decimal(22,{places})"
    )


def rounded_mean(value: ColumnOrName, rounding: Rounding, places: int = 2) -> Column:
    """Aggregate function: return the rounded mean of the non-null values as a decimal.

    Using ``avg`` would round twice, first to six places, giving the wrong result for means just below a tie.
    """
    return rounded_ratio(F.sum(value), F.count(value), rounding, places)


def decimal_percent(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    rounding: Rounding,
    places: int = 2,
) -> Column:
    """Return the rounded percentage as a decimal, for downstream aggregation."""
    return (rounding(decimal_ratio(numerator, denominator), places + 2) * 100).cast(
        f"decimal(22,{places})"
    )


def rounded_percent(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    rounding: Rounding,
    places: int = 2,
) -> Column:
    """Return the rounded percentage as a double, for reporting."""
    return decimal_percent(numerator, denominator, rounding, places).cast("double")


def growth_percent(
    current: ColumnOrName, baseline: ColumnOrName, rounding: Rounding
) -> Column:
    """Return the percentage change from ``baseline`` to ``current``, rounded to 2 decimal places."""
    return rounded_percent(as_column(current) - as_column(baseline), baseline, rounding)


def round_denoised(value: Column, rounding: Rounding, places: int = 2) -> Column:
    """Round a double computed from several ratios to a decimal, removing floating-point error first.

    Sums such as 1/3 + 1/6 are exact ties that finite-precision arithmetic can miss. Casting to 11 decimal
    places first removes the error and restores the tie.
    """
    return rounding(value.cast("decimal(38,11)"), places)
