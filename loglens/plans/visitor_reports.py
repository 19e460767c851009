"""Jobs about what visitors do: their visits, ways through the site, returns and retries.

Each takes ``(spark, data_dir)`` plus its own parameters and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import approx, retries, visits
from loglens.operators.store import parsed_store_rows
from loglens.plans.data import deliveries, store
from loglens.plans.workspace import materialize
from loglens.sources.cells import read_cells
from loglens.sources.lines import read_log_lines


def host_sessions(
    spark: SparkSession, data_dir: str, gap_ms: int = visits.DEFAULT_GAP_MS
) -> DataFrame:
    """Each stored host's visits, separated by more than ``gap_ms`` of inactivity."""
    cells = read_cells(spark, *store(data_dir))
    return visits.host_visits(parsed_store_rows(cells, ("host", "date_ms", "bytes")), gap_ms)


def page_transitions(
    spark: SparkSession, data_dir: str, gap_ms: int = visits.DEFAULT_GAP_MS
) -> DataFrame:
    """Which page visitors ask for after which, over all visits of the store."""
    cells = read_cells(spark, *store(data_dir))
    return visits.page_transitions(parsed_store_rows(cells, ("host", "date_ms", "path")), gap_ms)


def returning_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated hosts per day, and how many of them came the day before.

    Writes one summary per day; only these are compared.
    """
    rows = parsed_store_rows(read_cells(spark, *store(data_dir)), ("host", "date_ms"))
    return approx.returning_hosts(materialize(spark, approx.daily_host_sketches(rows), "daily-hosts"))


def retries_after_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each server error of both deliveries with the host's next request for the path."""
    return retries.retries_after_errors(read_log_lines(spark, *deliveries(data_dir)))
