"""Operators over the log store's cell versions.

Reads of the store take the newest version of each cell. Grouping is done on
the 16-byte binary key, which is cheaper to hash and shuffle than its hex
text; hex is produced once per output row. MD5 keys spread evenly, so these
shuffles do not skew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions import key_hex, ntz_literal, utf8_text
from loglens.operators.lines import LOG_ROW_COLUMNS, parse_lines
from loglens.sources.cells import FIELD_CELLS


def cell_is(family: str, qualifier: str) -> Column:
    """True for versions of one cell."""
    return (F.col("family") == family) & (F.col("qualifier") == qualifier)


def latest_cell_versions(cells: DataFrame) -> DataFrame:
    """Newest version of every ``(row_key, family, qualifier)``.

    ``max`` over ``struct(ts, value)`` picks the greatest ``ts``; exported
    repeats are equal, so they collapse to one row.
    """
    newest = cells.groupBy("row_key", "family", "qualifier").agg(
        F.max(F.struct("ts", "value")).alias("v")
    )
    return newest.select(
        key_hex("row_key").alias("row_key"),
        "family",
        "qualifier",
        F.col("v.ts").alias("ts"),
        F.col("v.value").alias("value"),
    )


def as_of(cells: DataFrame, instant: dt.datetime | str) -> DataFrame:
    """Only the cell versions written at or before ``instant`` (a zone-free time).

    The filter is on a plain column, so it reaches the Parquet scan.
    """
    return cells.where(F.col("ts") <= ntz_literal(instant))


def store_rows(
    cells: DataFrame,
    columns: list[str] | tuple[str, ...] = tuple(LOG_ROW_COLUMNS[1:]),
    with_last_ts: bool = False,
) -> DataFrame:
    """The store as flat log rows: ``row_key`` plus the requested columns.

    Each column comes from the newest version of its cell, decoded: text as
    UTF-8 (invalid bytes become U+FFFD), ``date_ms`` and ``bytes`` as decimal
    integers (``bytes`` NULL beyond 64 bits). Only the needed cells are read,
    a filter that reaches the Parquet scan; so asking for parsed fields alone
    skips the raw lines, the bulk of the store. A key appears when it has any
    of the requested cells. One shuffle, on the binary key. Few keys have several
    versions, so cells with raw lines are not combined before it, which would sort
    the text of whole input splits.
    """
    wanted = [FIELD_CELLS[c] for c in columns]
    keep = F.lit(False)
    for fam, qual in wanted:
        keep = keep | cell_is(fam, qual)
    column = F.coalesce(*[F.when(cell_is(*cell), F.lit(i)) for i, cell in enumerate(wanted)])
    kept = cells.where(keep).select("row_key", column.alias("column"), "ts", "value")
    if "line" in columns:
        kept = kept.repartition("row_key")
    newest = [
        F.max(F.when(F.col("column") == i, F.struct("ts", "value"))).alias(c)
        for i, c in enumerate(columns)
    ]
    if with_last_ts:
        newest.append(F.max("ts").alias("last_ts"))
    grouped = kept.groupBy("row_key").agg(*newest)
    out = [key_hex("row_key").alias("row_key")]
    for c in columns:
        text = utf8_text(F.col(c)["value"])
        if c in ("date_ms", "bytes"):
            out.append(text.try_cast("bigint").alias(c))
        else:
            out.append(text.alias(c))
    if with_last_ts:
        out.append("last_ts")
    return grouped.select(*out)


def flatten_log_cells(cells: DataFrame) -> DataFrame:
    """One flat log row per stored key, from the newest cell versions."""
    return store_rows(cells)


def parsed_store_rows(cells: DataFrame, columns=("host", "bytes")) -> DataFrame:
    """Stored keys that have parsed fields (host not NULL), with the given columns."""
    return store_rows(cells, columns).where(F.col("host").isNotNull())


def scan_parsed(cells: DataFrame) -> DataFrame:
    """Parsed keys with ``row_key, host, date_ms, path, bytes``; raw lines are not read."""
    return parsed_store_rows(cells, ("host", "date_ms", "path", "bytes"))


def store_raw_only(cells: DataFrame) -> DataFrame:
    """Keys that hold only a raw line: ``row_key, line``.

    Reads the line and the host cell; a key with a host cell has parsed fields.
    """
    rows = store_rows(cells, ("line", "host"))
    return rows.where(F.col("host").isNull() & F.col("line").isNotNull()).select(
        "row_key", "line"
    )


def version_history(cells: DataFrame, family: str = "struct", qualifier: str = "date") -> DataFrame:
    """Keys whose cell was written more than once, with first and newest values.

    Columns ``row_key, versions, first_ts, last_ts, first_date_ms,
    last_date_ms, shift_ms`` for the date cell. Exact duplicate rows count
    once because versions are distinct write times.
    """
    one_cell = cells.where(cell_is(family, qualifier))
    per_key = one_cell.groupBy("row_key").agg(
        F.count_distinct("ts").alias("versions"),
        F.min(F.struct("ts", "value")).alias("first"),
        F.max(F.struct("ts", "value")).alias("last"),
    )
    first_ms = utf8_text(F.col("first.value")).try_cast("bigint")
    last_ms = utf8_text(F.col("last.value")).try_cast("bigint")
    return per_key.where(F.col("versions") >= 2).select(
        key_hex("row_key").alias("row_key"),
        "versions",
        F.col("first.ts").alias("first_ts"),
        F.col("last.ts").alias("last_ts"),
        first_ms.alias("first_date_ms"),
        last_ms.alias("last_date_ms"),
        (last_ms - first_ms).alias("shift_ms"),
    )


STORE_RULES = ["no_line", "partial_struct", "bad_key", "bad_date", "bad_bytes", "unknown_cell"]


def integrity_violations(cells: DataFrame) -> DataFrame:
    """``(row_key, rule)`` for every key that breaks a store rule.

    Rules, on the newest version of each cell: ``no_line`` (no raw line),
    ``partial_struct`` (some but not all four struct cells), ``bad_key`` (the
    key is not the MD5 of the raw line's bytes), ``bad_date`` (date cell not a
    decimal integer), ``bad_bytes`` (size cell not all digits) and
    ``unknown_cell`` (a cell outside the five known ones). One shuffle.
    """
    known = F.lit(False)
    for fam, qual in FIELD_CELLS.values():
        known = known | cell_is(fam, qual)
    struct_cells = [c for c in FIELD_CELLS if c != "line"]
    per_key = cells.groupBy("row_key").agg(
        *[
            F.max(F.when(cell_is(*FIELD_CELLS[c]), F.struct("ts", "value"))).alias(c)
            for c in FIELD_CELLS
        ],
        F.max(F.when(~known, F.lit(1))).alias("unknown"),
    )
    present = [F.col(c).isNotNull().cast("int") for c in struct_cells]
    n_struct = present[0] + present[1] + present[2] + present[3]
    date_text = utf8_text(F.col("date_ms.value"))
    bytes_text = utf8_text(F.col("bytes.value"))
    checks = {
        "no_line": F.col("line").isNull(),
        "partial_struct": (n_struct > 0) & (n_struct < 4),
        "bad_key": F.col("line").isNotNull()
        & (F.md5(F.col("line.value")) != key_hex("row_key")),
        "bad_date": F.col("date_ms").isNotNull() & ~date_text.rlike(r"^-?[0-9]+$"),
        "bad_bytes": F.col("bytes").isNotNull() & ~bytes_text.rlike(r"^[0-9]+$"),
        "unknown_cell": F.col("unknown").isNotNull(),
    }
    broken = F.array_compact(
        F.array(*[F.when(cond, F.lit(rule)) for rule, cond in checks.items()])
    )
    return per_key.select(
        key_hex("row_key").alias("row_key"), F.explode(broken).alias("rule")
    )


def reparse_diff(rows: DataFrame, tz: str = "UTC") -> DataFrame:
    """Stored keys whose fields differ from reading their line again.

    Columns ``row_key, stored_date_ms, reparsed_date_ms, fields``; ``fields``
    names the differing columns, comma-joined in the order host, date_ms,
    path, bytes. NULL equals NULL only.
    """
    stored = rows.select(
        "row_key", "line",
        *[F.col(c).alias(f"stored_{c}") for c in ("host", "date_ms", "path", "bytes")],
    )
    fresh = parse_lines(stored, tz)
    names = ["host", "date_ms", "path", "bytes"]
    differs = F.concat_ws(
        ",",
        *[F.when(~F.col(f"stored_{c}").eqNullSafe(F.col(c)), F.lit(c)) for c in names],
    )
    return fresh.select(
        "row_key",
        F.col("stored_date_ms"),
        F.col("date_ms").alias("reparsed_date_ms"),
        differs.alias("fields"),
    ).where(F.col("fields") != "")
