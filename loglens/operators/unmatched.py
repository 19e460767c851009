"""Lines that do not fit the log form: where they break, and what shapes they have."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import (
    LOG_LINE_PARTS,
    epoch_millis,
    matched_beginning,
    matches_log_form,
    with_local_millis,
)
from loglens.operators.lines import distinct_lines


# A request in a looser form than the accepted one: any identity and user, any white space, a method
# in any case, a path with spaces, any or no protocol, "-" for no size, and quoted fields at the end.
# Groups: 1 host, 2 date text, 3 path, 6 size.
LOOSE_LINE_PATTERN = (
    r'(?s)^(\S+)\s+\S+\s+\S+\s+\[(\S+)\s+[+-]\d+\]\s+"[A-Za-z]+\s+(\S.*?)(\s+HTTP/\d+(\.\d+)?)?"'
    r'\s+\d+\s+(\d+|-)(\s+".*")?\s*\z'
)


def recovered_requests(rows: DataFrame, tz: str = "UTC") -> DataFrame:
    """The requests among keyed lines that the accepted form rejected but a looser one reads.

    Columns ``row_key, line, host, date_ms, path, size_text``; the size is in digits, 0
    where none was logged. Lines whose date cannot be read are left out.
    """
    loose = rows.where(F.col("line").rlike(LOOSE_LINE_PATTERN))
    fields = {"host": 1, "date_text": 2, "path": 3, "size_text": 6}
    loose = loose.select("row_key", "line", *(
        F.regexp_extract("line", LOOSE_LINE_PATTERN, group).alias(name) for name, group in fields.items()
    ))
    dated = with_local_millis(loose, "date_text", "local_ms").where("local_ms IS NOT NULL")
    size = F.when(F.col("size_text") == "-", "0").otherwise(F.col("size_text"))
    return dated.select(
        "row_key", "line", "host", epoch_millis(F.col("local_ms"), tz).alias("date_ms"), "path",
        size.alias("size_text"),
    )


def unmatched_line_causes(lines: DataFrame) -> DataFrame:
    """Per log file and part of the log form, the input rows that break there: ``source, part, rows``.

    A line breaks at the first part that its beginning does not match; ``end`` means
    that something follows the size. Each line is matched once, and rows are counted
    map-side. Lines that fit the form are not counted, whatever their date.
    """
    # Every part before the size takes its space along, and no part holds another one.
    begun = F.col("begun")
    spaces = F.length(begun) - F.length(F.replace(begun, F.lit(" "), F.lit("")))
    names = F.array(*[F.lit(name) for name, _ in LOG_LINE_PARTS])
    has_size = (begun != "") & ~begun.endswith(" ")
    broken = matched_beginning(lines.where(F.col("line").isNotNull()).select("source", "line"), "begun")
    broken = broken.where(~(has_size & (F.length(begun) == F.length("line"))))
    part = F.when(has_size, F.lit("end")).otherwise(F.get(names, spaces))
    return broken.groupBy("source", part.alias("part")).agg(F.count(F.lit(1)).alias("rows"))


def line_templates(lines: DataFrame, share: float = 0.5) -> DataFrame:
    """The common shapes of lines that do not fit the log form: ``template, lines, example``.

    Lines are compared with those of equally many words. A word that at least ``share``
    of them have at the same place is fixed; the others become ``*``. Distinct lines
    count once each; an empty or blank line has the empty template.

    Words are counted per place with map-side sums. What is joined back is one row per
    number of words, holding the fixed words of each place.
    """
    unmatched = distinct_lines(lines.where(~matches_log_form("line")))
    split = unmatched.select("line", F.regexp_extract_all("line", F.lit(r"(\S+)"), 1).alias("words"))
    split = split.withColumn("size", F.size("words"))
    counted = (
        split.select("size", F.posexplode("words").alias("place", "word"))
        .groupBy("size", "place", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    sizes = split.groupBy("size").agg(F.count(F.lit(1)).alias("of_size"))
    is_fixed = F.col("n") >= F.lit(share) * F.col("of_size")
    places = counted.join(sizes, "size").groupBy("size", "place").agg(
        F.collect_set(F.when(is_fixed, F.col("word"))).alias("fixed")
    )
    forms = places.groupBy("size").agg(
        F.array_sort(F.collect_list(F.struct("place", "fixed"))).alias("places")
    )
    shape = F.transform(
        "words",
        lambda word, i: F.when(
            F.array_contains(F.get("places", i)["fixed"], word), word
        ).otherwise("*"),
    )
    shaped = split.join(forms, "size", "left").select("line", shape.alias("shape"))
    return shaped.groupBy(F.array_join("shape", " ").alias("template")).agg(
        F.count(F.lit(1)).alias("lines"), F.min("line").alias("example")
    )
