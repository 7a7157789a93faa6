"""The result type returned by jobs, and logging of its row counts."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, struct, to_json

from sensorcast.runtime import run_concurrently

MAX_LOGGED_EXAMPLES = 10

log = logging.getLogger("sensorcast")


@dataclass(frozen=True)
class JobResult:
    """A job's output ``rows``, named ``reports`` of processed and skipped records, and row ``counts`` per report."""

    rows: DataFrame
    reports: Mapping[str, DataFrame]
    counts: Mapping[str, int]


def finish(
    job_name: str,
    rows: DataFrame,
    warning_reports: Mapping[str, DataFrame] | None = None,
    **info_reports: DataFrame,
) -> JobResult:
    """Count all reports in one Spark action and log the counts; warn with samples of non-empty ``warning_reports``."""
    warning_reports = warning_reports or {}
    reports = {**info_reports, **warning_reports}
    report_labels = reduce(
        DataFrame.union,
        (report.select(lit(name).alias("name")) for name, report in reports.items()),
    )
    report_counts = report_labels.agg(
        *(count_if(col("name") == name).alias(name) for name in reports)
    )
    sample_actions = (
        report.select(to_json(struct("*"))).limit(MAX_LOGGED_EXAMPLES).collect
        for report in warning_reports.values()
    )
    counts, *samples = run_concurrently(
        rows.sparkSession, report_counts.first, *sample_actions
    )
    log.info(
        "%s: %s", job_name, ", ".join(f"{counts[name]} {name}" for name in reports)
    )
    for name, sample_rows in zip(warning_reports, samples):
        if sample_rows:
            log.warning(
                "%s: %d %s, among them %s",
                job_name,
                counts[name],
                name,
                " ".join(row[0] for row in sample_rows),
            )
    return JobResult(rows, reports, counts.asDict())
