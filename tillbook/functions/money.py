"""Revenue measures for orders and order lines."""

from decimal import Decimal

from pyspark.sql import Column

from tillbook.functions import ColumnOrName, as_column
from tillbook.functions.arithmetic import Rounding, cast_money


def line_total(quantity: ColumnOrName, unit_amount: ColumnOrName) -> Column:
    """Multiply quantity by a unit price or cost. Amounts have 2 decimal places, so no rounding is needed."""
    return cast_money(as_column(quantity) * as_column(unit_amount))


def apply_discount(
    gross: ColumnOrName, discount_pct: ColumnOrName, rounding: Rounding
) -> Column:
    """Apply a percentage discount to ``gross`` and round to 2 decimal places.

    Multiplying by 0.01 is exact, and several times cheaper per row than a decimal division by 100.
    """
    return cast_money(
        rounding(
            as_column(gross) * (100 - as_column(discount_pct)) * Decimal("0.01"), 2
        )
    )
