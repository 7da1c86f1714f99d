"""Sums of products of numeric columns, kept apart by which of the columns are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cross_products_by_missing_pattern(numbers: DataFrame) -> DataFrame:
    """One row per pattern of `gaps`, with the matrix of `products` summed over its rows.

    `numbers` has double columns x1, x2, ... with null for gaps, centred on their means. In both
    arrays position 0 stands for a constant 1, so `products[0]` holds the row count and the sums.
    """
    terms = ["1d", *(f"coalesce({name}, 0d)" for name in numbers.columns)]

    def product(i: int, j: int) -> str:
        # Written the same way on both sides of the diagonal, it is computed only once.
        return f"sum({terms[min(i, j)]} * {terms[max(i, j)]})"

    positions = range(len(terms))
    rows = (", ".join(product(i, j) for j in positions) for i in positions)
    products = F.array(*(F.expr(f"array({row})") for row in rows)).alias("products")
    flags = {f"_gap_{name}": F.isnull(name) for name in numbers.columns}
    gaps = F.array(F.lit(False), *flags).alias("gaps")
    return numbers.withColumns(flags).groupBy(*flags).agg(gaps, products).drop(*flags)
