"""Column expressions that read one access-log line.

Everything here is a plain ``pyspark.sql.functions`` expression, so parsing runs
inside whole-stage code generation on the executors: no Python per row.

A line is accepted when it wholly matches ``LOG_LINE_PATTERN`` (Java regex with
ASCII character classes). Its date text is then read leniently: the six numbers
are taken as they are and out-of-range values roll over into the next unit, the
way a lenient calendar does (``32/Jul`` is 1 August, hour 25 is 01:00 next day).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The accepted access-log line. Groups: 1 host, 2 date text, 3 path, 4 size.
# Identity and user must be "-", the method upper-case letters, the protocol
# HTTP/d.d, and the size digits ending the line. The zone offset is required
# but not kept.
LOG_LINE_PATTERN = r'^(\S+) - - \[(\S+) [+-]\d+\] "[A-Z]+ (\S+) HTTP/\d\.\d" \d+ (\d+)$'

# The parts of the accepted line in order, each with the space that follows it.
LOG_LINE_PARTS = [
    ("host", r"\S+ "),
    ("identity", "- "),
    ("user", "- "),
    ("time", r"\[\S+ "),
    ("offset", r"[+-]\d+\] "),
    ("method", '"[A-Z]+ '),
    ("path", r"\S+ "),
    ("protocol", r'HTTP/\d\.\d" '),
    ("status", r"\d+ "),
    ("size", r"\d+"),
]

# The readable date text: day/month/year:hour:minute:second, numbers of one to
# four digits, a month word; anything after the seconds that starts with a
# non-digit (such as ".250") is ignored.
DATE_TEXT_PATTERN = r"^(\d{1,4})/([A-Za-z]+)/(\d{1,4}):(\d{1,4}):(\d{1,4}):(\d{1,4})(?:\D\S*)?$"

# English month names; the three-letter short forms are their first letters.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]

# The status code of a line that matches LOG_LINE_PATTERN: the number between
# the closing quote of the request and the size that ends the line.
STATUS_PATTERN = r'" (\d+) \d+\z'

# The first segment of a request path: after any leading slashes, up to the
# next slash, "?" or "#". The root path "/" has the empty segment.
PATH_SEGMENT_PATTERN = r"^/*([^/?#]*)"

MILLIS_PER_DAY = 86_400_000


def _whole_match(pattern: str) -> str:
    # "$" in Java also matches before a final line terminator; the line must
    # match as a whole, so anchor on the true end of input.
    return pattern[:-1] + r"\z"


def _once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Adds ``expr`` as column ``name``, evaluated exactly once per row.

    A one-element generator is a barrier the optimizer does not inline
    through, so later expressions and pushed-down filters read the column
    instead of repeating the regular expression behind it.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def _with_groups(df: DataFrame, text: str, pattern: str, groups: int, out: str) -> DataFrame:
    """Adds ``out``: the array of the pattern's groups, or NULL when ``text`` does not match.

    One regex pass per row: the match is rewritten to its groups joined by
    spaces. The groups of both patterns are free of white space, so splitting
    on a space gives them back. A text that does not match comes back
    unchanged, while no rewrite of a matching text equals the text (the
    rewrite has fewer fields), which tells the two apart.
    """
    joined = " ".join(f"${i}" for i in range(1, groups + 1))
    rewritten = f"{out}_rewritten"
    df = _once(df, rewritten, F.regexp_replace(F.col(text), _whole_match(pattern), joined))
    parts = F.when(F.col(rewritten) != F.col(text), F.split(F.col(rewritten), " ", groups))
    return _once(df, out, parts).drop(rewritten)


def matches_log_form(line: Column | str) -> Column:
    """True when the line wholly matches the accepted form."""
    line = F.col(line) if isinstance(line, str) else line
    return line.rlike(_whole_match(LOG_LINE_PATTERN))


def matched_beginning(df: DataFrame, out: str, line: str = "line") -> DataFrame:
    """Adds ``out``: how far the line matches the parts of the accepted form, as text.

    No part can end in two places, so the longest match of optional parts, each inside
    the one before, is the only one, found in one pass.
    """
    pattern = ""
    for _, part in reversed(LOG_LINE_PARTS):
        pattern = f"(?:{part}{pattern})?"
    return _once(df, out, F.regexp_extract(F.col(line), f"^{pattern}", 0))


def with_log_fields(df: DataFrame, line: str = "line") -> DataFrame:
    """Adds ``host, date_text, path, size_text``; all NULL for an unmatched line."""
    df = _with_groups(df, line, LOG_LINE_PATTERN, 4, "_fields")
    parts = F.col("_fields")
    return df.withColumns(
        {
            "host": parts[0],
            "date_text": parts[1],
            "path": parts[2],
            "size_text": parts[3],
        }
    ).drop("_fields")


def month_number(word: Column) -> Column:
    """1-12 for an English month name, full or three-letter, in any case; else NULL."""
    pairs = []
    for i, name in enumerate(MONTH_NAMES, start=1):
        pairs += [F.lit(name), F.lit(i)]
        if name[:3] != name:
            pairs += [F.lit(name[:3]), F.lit(i)]
    return F.try_element_at(F.create_map(*pairs), F.lower(word))


def with_local_millis(df: DataFrame, date_text: str = "date_text", out: str = "local_ms") -> DataFrame:
    """Adds ``out``: milliseconds since 1970-01-01T00:00 of the clock time the date text names.

    The clock time is the first day of the named month plus ``day - 1`` days,
    hours, minutes and seconds, so out-of-range numbers roll over. NULL when
    the text cannot be read. The result is zone-free; see ``epoch_millis``.
    """
    df = _with_groups(df, date_text, DATE_TEXT_PATTERN, 6, "_date")
    p = F.col("_date")
    df = _once(df, "_month", month_number(p[1]))
    day, month, year = p[0].cast("bigint"), F.col("_month"), p[2].cast("int")
    hour, minute, second = p[3].cast("bigint"), p[4].cast("bigint"), p[5].cast("bigint")
    first_of_month = F.unix_date(F.make_date(year, month, F.lit(1))).cast("bigint")
    days = first_of_month + day - 1
    seconds = hour * 3600 + minute * 60 + second
    local = F.when(month.isNotNull(), days * MILLIS_PER_DAY + seconds * 1000)
    return df.withColumn(out, local).drop("_date", "_month")


def epoch_millis(local_millis: Column, tz: str = "UTC") -> Column:
    """Instant, in epoch milliseconds, that a zone-free clock time names in ``tz``.

    In a repeated daylight-saving hour the earlier instant is taken. UTC needs
    no conversion; other zones go through ``to_utc_timestamp``, which does not
    depend on the session time zone.
    """
    if tz.upper() in ("UTC", "Z", "ETC/UTC", "GMT"):
        return local_millis
    return F.unix_millis(F.to_utc_timestamp(F.timestamp_millis(local_millis), tz))


def status_class(line: Column | str = "line") -> Column:
    """``2xx`` to ``5xx`` for a matched line's three-digit status, ``other`` for any other code.

    Meant for lines already known to match the accepted form; the pattern
    reads only the end of the line.
    """
    line = F.col(line) if isinstance(line, str) else line
    code = F.regexp_extract(line, STATUS_PATTERN, 1)
    return F.when(code.rlike("^[2-5]..$"), F.concat(F.substring(code, 1, 1), F.lit("xx"))).otherwise(
        F.lit("other")
    )


def path_segment(path: Column | str = "path") -> Column:
    """The first segment of a request path (``/images/a.gif`` gives ``images``)."""
    path = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(path, PATH_SEGMENT_PATTERN, 1)
