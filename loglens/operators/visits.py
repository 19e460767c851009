"""Visits: a host's requests, split where it pauses for longer than a given gap.

Time is cut into slices as long as the gap. Requests of one host in one slice always
belong to one visit, so a slice becomes a single row in a grouped aggregate that is
combined map-side, and only those rows are put in order. A host that makes most of
all requests has no more of them than the logged time has slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.totals import checked_byte_sum

DEFAULT_GAP_MS = 30 * 60 * 1000


def _slice(gap_ms: int) -> Column:
    return F.col("date_ms") - F.pmod(F.col("date_ms"), F.lit(max(gap_ms, 1)))


def _dated(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("host").isNotNull() & F.col("date_ms").isNotNull())


def host_visits(rows: DataFrame, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """The visits of parsed rows: ``host, first_ms, last_ms, requests, total_bytes``.

    A visit ends where a host's next request comes more than ``gap_ms`` later; a pause
    of exactly the gap does not end it. Fails on a size beyond 64 bits, or a sum.
    """
    slices = _dated(rows).groupBy("host", _slice(gap_ms).alias("slice")).agg(
        F.min("date_ms").alias("first_ms"),
        F.max("date_ms").alias("last_ms"),
        F.count(F.lit(1)).alias("requests"),
        checked_byte_sum().alias("total_bytes"),
    )
    return join_visits(with_visit_start(slices.drop("slice"), gap_ms))


def with_visit_start(parts: DataFrame, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Parts of visits, which may overlap, with ``visit_ms``: when the visit of each begins.

    Parts within ``gap_ms`` of each other belong to one visit.
    """
    in_order = Window.partitionBy("host").orderBy("first_ms", "last_ms")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opens = F.col("first_ms") - F.max("last_ms").over(earlier) > gap_ms
    opened = parts.withColumn("opened_ms", F.when(F.coalesce(opens, F.lit(True)), F.col("first_ms")))
    return opened.withColumn("visit_ms", F.max("opened_ms").over(so_far)).drop("opened_ms")


def join_visits(parts: DataFrame, *more: Column) -> DataFrame:
    """The visits that parts with the start of their visit add up to.

    ``more`` are further aggregates over the parts of each visit.
    """
    joined = parts.groupBy("host", "visit_ms").agg(
        F.max("last_ms").alias("last_ms"),
        F.sum("requests").alias("requests"),
        checked_byte_sum("total_bytes").alias("total_bytes"),
        *more,
    )
    return joined.withColumnRenamed("visit_ms", "first_ms")


def page_transitions(rows: DataFrame, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """How often visitors go from one page to another: ``from_page, to_page, transitions, next_share``.

    A page is a path without its query. Each request of a visit but the last one leads
    to the next, in order of time and then key; ``next_share`` is a transition's share
    of all that leave the same page. Requests are put in order within each slice, and
    the slices of a host by their first and last requests alone.
    """
    page = F.substring_index("path", "?", 1).alias("page")
    requests = _dated(rows).select("host", _slice(gap_ms).alias("slice"), "date_ms", "row_key", page)
    request = F.struct("date_ms", "row_key", "page")
    inside = requests.select(
        F.col("page").alias("from_page"),
        F.lead(request).over(Window.partitionBy("host", "slice").orderBy("date_ms", "row_key")).alias("next"),
    )
    ends = requests.groupBy("host", "slice").agg(F.min(request).alias("first"), F.max(request).alias("last"))
    next_slice = F.lead("first").over(Window.partitionBy("host").orderBy("slice"))
    across = ends.select("last", next_slice.alias("next")).where(
        F.col("next.date_ms") - F.col("last.date_ms") <= gap_ms
    )
    steps = inside.where("next IS NOT NULL").unionByName(
        across.select(F.col("last.page").alias("from_page"), "next")
    )
    counted = steps.groupBy("from_page", F.col("next.page").alias("to_page")).agg(
        F.count(F.lit(1)).alias("transitions")
    )
    from_page = F.sum("transitions").over(Window.partitionBy("from_page"))
    return counted.withColumn("next_share", F.col("transitions") / from_page)
