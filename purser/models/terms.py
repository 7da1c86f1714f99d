"""Named model terms. All indicators of a categorical feature share a single column of codes."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purser.functions.columns import column, constant_array


class Indicator(NamedTuple):
    """A term that is 1 where `codes` equals `code`. Codes start at 1; 0 means no level."""

    codes: Column
    code: int


Terms = dict[str, Column | Indicator]


@dataclass(frozen=True)
class TermLayout:
    """A mapping from terms to their source columns.

    Term `i` is `sources[source[i]]` itself if `code[i]` is 0, else the indicator for that code.
    """

    sources: list[Column]
    source: list[int]
    code: list[int]

    @classmethod
    def of(cls, terms: Terms) -> TermLayout:
        """Build the layout, deduplicating source columns that are shared between terms."""
        pairs = [
            term if isinstance(term, Indicator) else (term, 0)
            for term in terms.values()
        ]
        sources_by_id = {id(expr): expr for expr, _ in pairs}
        index_by_id = {
            source_id: index for index, source_id in enumerate(sources_by_id)
        }
        source_indices = [index_by_id[id(expr)] for expr, _ in pairs]
        return cls(
            list(sources_by_id.values()), source_indices, [code for _, code in pairs]
        )

    def terms_by_code(self, source: int) -> dict[int, int]:
        """Map each code of the given source column to its term index."""
        return {
            code: term
            for term, code in enumerate(self.code)
            if self.source[term] == source
        }


def to_wide_matrix(df: DataFrame, key: str, terms: Terms) -> DataFrame:
    """Return the design matrix in wide format: the key and one double column per term."""
    layout = TermLayout.of(terms)
    sources = (expr.alias(f"x{i}") for i, expr in enumerate(layout.sources))
    exprs = (
        f"x{i} = {code}" if code else f"x{i}"
        for i, code in zip(layout.source, layout.code)
    )
    sources_df = df.select(column(key).alias("key"), *sources)
    return sources_df.selectExpr("key", *(f"double({expr})" for expr in exprs)).toDF(
        key, *terms
    )


def to_long_matrix(
    df: DataFrame, key: str, terms: Terms, value_type: str = "double"
) -> DataFrame:
    """Return one row per key and `term`, with its zero-based `position` and its `value`."""
    layout = TermLayout.of(terms)
    term_specs = zip(terms, layout.source, layout.code)
    entries = [
        {"term": term, "source": source, "code": code}
        for term, source, code in term_specs
    ]
    entries = constant_array(entries, "struct<term: string, source: int, code: int>")
    sources = F.array(*(expr.cast("double") for expr in layout.sources)).cast(
        "array<double>"
    )
    sources_df = df.select(column(key).alias("key"), sources.alias("sources"))
    long_df = sources_df.select("*", F.posexplode(entries).alias("position", "entry"))
    raw_value = F.get("sources", F.col("entry.source"))
    code = F.col("entry.code")
    value = (
        F.when(code == 0, raw_value)
        .otherwise((raw_value == code).cast("double"))
        .cast(value_type)
    )
    return long_df.select(
        F.col("key").alias(key), "entry.term", "position", value.alias("value")
    )
