"""Column arithmetic that propagates nulls and never raises."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null when `total` is zero."""
    return F.try_divide(part * 100.0, total)


def clip(value: Column, lower: float | None, upper: float | None) -> Column:
    """Clip a value to the given bounds. Unlike `least` and `greatest`, this preserves nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def zero_below(value: Column, threshold: float) -> Column:
    """Replace a probability or density below `threshold` with 0."""
    return F.when(value < threshold, 0.0).otherwise(value)


@dataclass(frozen=True)
class Bins:
    """Labelled intervals between consecutive edges, open on the left and closed on the right."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if not self.labels or len(self.edges) != len(self.labels) + 1:
            raise ValueError("bins need one label for each pair of neighbouring edges")
        if any(low >= high for low, high in pairwise(self.edges)):
            raise ValueError(f"bin edges must increase: {self.edges}")

    def number(self, value: Column) -> Column:
        """Return the 1-based bin index for sorting, or null if the value is out of range."""
        return self._pick(value, range(1, len(self.edges)))

    def label(self, value: Column) -> Column:
        """Return the bin label, or null if the value is out of range."""
        return self._pick(value, self.labels)

    def _pick(self, value: Column, bin_values: Sequence[int | str]) -> Column:
        case_expr = F.when(value <= self.edges[0], None)
        for edge, bin_value in zip(self.edges[1:], bin_values):
            case_expr = case_expr.when(value <= edge, bin_value)
        return case_expr
