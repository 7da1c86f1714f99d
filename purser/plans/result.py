"""The result type returned by batch jobs."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from purser.sources.output import SUMMARY_DOCUMENT, OutputFolder

log = logging.getLogger(__name__)


class JobResult(NamedTuple):
    """A job's main output table, summary metrics, and report tables keyed by name."""

    table: DataFrame
    summary: Mapping[str, Any]
    reports: Mapping[str, DataFrame]

    def after(self, upstream: JobResult) -> JobResult:
        """Return this result merged with the summary and reports of an upstream job."""
        summary = {**upstream.summary, **self.summary}
        reports = {**upstream.reports, **self.reports}
        return JobResult(self.table, summary, reports)


def finish(
    output: OutputFolder,
    table: DataFrame,
    summary: Mapping[str, Any],
    reports: Mapping[str, DataFrame] | None = None,
) -> JobResult:
    """Log the summary and save it as `summary.json`, the last thing that a job writes."""
    output.write_document(SUMMARY_DOCUMENT, summary)
    log.info("wrote %s: %s", output.root, summary)
    return JobResult(table, summary, reports or {})
