"""Extract article text from web pages using a wrapper (page template) inferred for each host."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from functools import lru_cache, partial, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purser.llm.article_slots import Slot
from purser.llm.frames import iter_chunks, sanitize_utf8
from purser.llm.html_tokens import parse_page
from purser.llm.wrappers import Term
from purser.operators.joins import Lookup

WRAPPER_CACHE_SIZE = 256
PAGES_PER_PART = 128
BYTES_PER_PART = 8 << 20
PARTS_PER_MERGE = 64

_PART_SCHEMA = "host string, part long, wrapper string"


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer each `host`'s wrapper, returned as JSON (`wrapper`) and readable text (`expression`).

    A wrapper is aligned with every distinct page of its host, counting each once. Pages are
    hash-partitioned and the partial wrappers combined by tree reduction, which handles arbitrary
    skew across hosts. A host with only one distinct page has nothing to align and gets no wrapper.
    """
    html_size = F.octet_length("html")
    host_pages = pages.select(
        _extract_host().alias("host"), sanitize_utf8("html").alias("html")
    )
    host_pages = host_pages.filter((F.col("host") != "") & (html_size > 0))
    n_parts = F.ceil(
        F.greatest(F.count("*") / PAGES_PER_PART, F.sum(html_size) / BYTES_PER_PART)
    )
    part_counts = Lookup.of(
        host_pages.groupBy("host").agg(n_parts.alias("n_parts")).toDF("site", "n_parts")
    )
    part = F.pmod(F.xxhash64("html"), F.col("n_parts")).alias("part")
    salted_pages = part_counts.join(host_pages, {"site": F.col("host")}).select(
        "host", part, "html"
    )

    def parse_distinct_pages(sorted_html: Iterator[str]) -> Iterator[Term]:
        return (Term.literal(parse_page(html)) for html, _ in groupby(sorted_html))

    def finalize_wrappers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "wrapper"):
            terms = list(map(_deserialize_term, chunk["wrapper"].to_pylist()))
            with_expression = chunk.append_column(
                "expression", pa.array(map(str, terms), pa.string())
            )
            yield with_expression.drop_columns("part").filter(
                [term.seen > 1 for term in terms]
            )

    wrappers = _merge_partial_wrappers(salted_pages, "html", parse_distinct_pages)
    max_parts = part_counts.table.agg(F.max("n_parts")).first()[0] or 1
    while max_parts > 1:
        wrappers = wrappers.withColumn("part", F.expr(f"part DIV {PARTS_PER_MERGE}"))
        wrappers = _merge_partial_wrappers(
            wrappers, "wrapper", partial(map, _deserialize_term)
        )
        max_parts = math.ceil(max_parts / PARTS_PER_MERGE)
    return wrappers.mapInArrow(
        finalize_wrappers, "host string, wrapper string, expression string"
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return `page_id`, `url` and the article `text` (one block per line) for each row of `pages`.

    The full `html` is matched against its host's wrapper, computed by `infer_wrappers` if not
    provided. A page that does not match is first aligned with the wrapper. A page with no wrapper
    or no valid URL is used as its own wrapper. Null or empty HTML produces empty text.
    Duplicate rows and null ids are preserved, and other columns are ignored.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    df = pages.select(
        "page_id",
        sanitize_utf8("url").alias("url"),
        sanitize_utf8("html").alias("html"),
    )
    df = Lookup.of(wrappers.select("host", "wrapper")).join(
        df, {"host": _extract_host()}
    )

    def extract_articles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(WRAPPER_CACHE_SIZE)
        def load_wrapper(stored: str | None) -> Slot | None:
            return Slot(_deserialize_term(stored)) if stored else None

        for chunk in iter_chunks(batches, "html"):
            slots = (load_wrapper(stored.as_py()) for stored in chunk["wrapper"])
            texts = pa.array(
                map(article_text, chunk["html"].to_pylist(), slots), pa.string()
            )
            yield chunk.select(["page_id", "url"]).append_column("text", texts)

    return df.mapInArrow(
        extract_articles, df.select("page_id", "url").schema.add("text", "string")
    )


def article_text(html: str | None, wrapper: Slot | None = None) -> str:
    """Extract one page's article text, generalizing the wrapper if the page does not match it."""
    page = parse_page(html or "")
    if wrapper is None:
        wrapper = Slot(Term.literal(page))
    elif not wrapper.term.matches(page):
        wrapper = Slot(wrapper.term.merged(Term.literal(page)))
    return "\n".join(wrapper.article(page))


def _merge_partial_wrappers(
    df: DataFrame, name: str, parse_terms: Callable[[Iterator[str]], Iterator[Term]]
) -> DataFrame:
    """Parse the sorted values of column `name` and merge them into one wrapper per (host, part)."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for chunk in iter_chunks(batches, name)
            for record in chunk.to_pylist()
        )
        for (host, part), group in groupby(records, itemgetter("host", "part")):
            wrapper = reduce(Term.merged, parse_terms(map(itemgetter(name), group)))
            wrapper_json = json.dumps(wrapper.to_lists())
            yield pa.record_batch(
                {"host": [host], "part": [part], "wrapper": [wrapper_json]}
            )

    sorted_df = df.repartition("host", "part").sortWithinPartitions(
        "host", "part", name
    )
    return sorted_df.mapInArrow(merge_partition, _PART_SCHEMA)


def _deserialize_term(stored: str) -> Term:
    return Term.from_lists(json.loads(stored))


def _extract_host() -> Column:
    pattern = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
    return F.lower(F.regexp_extract(sanitize_utf8("url"), pattern, 1))
