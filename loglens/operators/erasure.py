"""Erasing hosts from the log store, older cell versions and raw lines included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.operators.store import cell_is
from loglens.sources.cells import FIELD_CELLS, LINE_CELL

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def folded_names(hosts: list[str] | tuple[str, ...]) -> list[str]:
    """The distinct names with ASCII letters in small, sorted."""
    return sorted({host.translate(str.maketrans(_CAPITALS, _SMALL)) for host in hosts})


def keys_of_hosts(cells: DataFrame, hosts: list[str] | tuple[str, ...]) -> DataFrame:
    """The ``row_key`` of everything stored about listed hosts, with the ``host`` as listed in small letters.

    A key belongs to a host when any version of its host cell names it, or any version
    of its line is the host alone or begins with it before a space or tab, which also
    finds lines that were never parsed. ASCII letters compare without case. A key that
    several listed hosts own has a row for each.
    """
    wanted = folded_names(hosts)
    if any(not host or set(host) & {" ", "\t"} for host in wanted):
        raise ValueError("a host name is not empty and has no spaces or tabs")
    is_host, is_line = cell_is(*FIELD_CELLS["host"]), cell_is(*LINE_CELL)
    text = F.translate(F.col("value").cast("string"), _CAPITALS, _SMALL)
    name: Column = F.when(is_host, text).otherwise(F.substring_index(F.translate(text, "\t", " "), " ", 1))
    named = cells.where(is_host | is_line).select("row_key", name.alias("host"))
    return named.where(F.col("host").isin(wanted)).distinct()


def without_keys(cells: DataFrame, erased: DataFrame) -> DataFrame:
    """The other cells in all their versions; exported repeats count once."""
    version = ["row_key", "family", "qualifier", "ts"]
    left = cells.join(erased.select("row_key"), "row_key", "left_anti")
    return left.groupBy(*version).agg(F.any_value("value").alias("value"))
