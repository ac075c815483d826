"""Bin numeric values into labelled intervals, such as buckets, tiers and red/amber/green statuses."""

import math
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import lit, try_element_at, when

from tillbook.functions import ColumnOrName, as_column


@dataclass(frozen=True)
class Bands:
    """Consecutive intervals between ascending ``edges``, one per label.

    ``closed`` selects which bound is inclusive. An infinite outer edge leaves that side unbounded; values
    beyond a finite outer edge map to null. Null inputs also map to null, unless ``null_label`` assigns a band.
    """

    edges: tuple[float, ...]
    labels: tuple[str, ...]
    closed: Literal["upper", "lower"] = "upper"
    null_label: str | None = None

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1 or list(self.edges) != sorted(
            set(self.edges)
        ):
            raise ValueError(
                "bands need strictly ascending edges, one more than labels"
            )
        if self.null_label not in (None, *self.labels):
            raise ValueError(f"{self.null_label!r} is not one of the labels")

    def position(self, value: ColumnOrName) -> Column:
        """Return the 1-based index of the value's band, for use as a sort key."""
        value = as_column(value)
        null_position = (
            None if self.null_label is None else self.labels.index(self.null_label) + 1
        )
        case_expr = when(value.isNull(), null_position)
        for position, edge in enumerate(self.edges):
            if math.isfinite(edge):
                case_expr = case_expr.when(
                    value <= edge if self.closed == "upper" else value < edge,
                    position or None,
                )
        return (
            case_expr
            if math.isfinite(self.edges[-1])
            else case_expr.otherwise(len(self.labels))
        )

    def label_at(self, position: ColumnOrName) -> Column:
        return try_element_at(lit(list(self.labels)), as_column(position))

    def label(self, value: ColumnOrName) -> Column:
        return self.label_at(self.position(value))
