"""Column helpers for line text, content keys and stored cell bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOM = "\ufeff"


def strip_bom(line: Column | str = "line", offset: Column | str = "offset") -> Column:
    """The line without one leading U+FEFF when it is the first line of its file.

    Log writers put a byte-order mark only at the start of a file, so only a
    line at byte offset 0 loses it; elsewhere the character is kept.
    """
    line = F.col(line) if isinstance(line, str) else line
    offset = F.col(offset) if isinstance(offset, str) else offset
    at_start = (offset == 0) & line.startswith(BOM)
    return F.when(at_start, F.substring(line, 2, 1 << 30)).otherwise(line)


def row_key(line: Column | str = "line") -> Column:
    """Content key of a line: 32 lower-case hex digits of the MD5 of its UTF-8 bytes.

    MD5 spreads keys evenly, so hash partitioning on the key never skews.
    """
    line = F.col(line) if isinstance(line, str) else line
    return F.md5(line)


def key_hex(binary_key: Column | str = "row_key") -> Column:
    """The 16 stored digest bytes as 32 lower-case hex digits."""
    binary_key = F.col(binary_key) if isinstance(binary_key, str) else binary_key
    return F.lower(F.hex(binary_key))


def utf8_text(value: Column | str) -> Column:
    """Stored bytes decoded as UTF-8, each invalid sequence replaced by U+FFFD."""
    value = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(value.cast("string"))


def with_java_double_text(df: DataFrame, value: str, out: str) -> DataFrame:
    """Adds ``out``: the shortest text that reads back to double ``value``, as Java prints it.

    Plain decimals with at least one fractional digit for 1e-3 <= |x| < 1e7,
    otherwise ``d.dddE<n>``; ``NaN`` and ``Infinity`` spelled out. The
    shortest digits are found by formatting with 1 to 17 significant digits
    and keeping the first that reads back exactly. It runs in the JVM, in
    steps so that each generated method stays small.
    """
    v = F.col(value)
    a = F.abs(v)
    candidates = [F.format_string(f"%.{p}e", a) for p in range(17)]
    sci = F.coalesce(*[F.when(c.cast("double") == a, c) for c in candidates])

    def nonempty(text: Column, default: str) -> Column:
        return F.coalesce(F.nullif(text, F.lit("")), F.lit(default))

    step = df.withColumn("_sci", sci)
    mantissa = F.regexp_replace(F.substring_index(F.col("_sci"), "e", 1), r"\.", "")
    step = step.withColumns(
        {
            "_digits": nonempty(F.regexp_replace(mantissa, "0+$", ""), "0"),
            "_exp": F.substring_index(F.col("_sci"), "e", -1).try_cast("int"),
        }
    )
    digits, exp = F.col("_digits"), F.col("_exp")
    whole = F.rpad(F.substring(digits, 1, exp + 1), exp + 1, "0")
    frac = nonempty(F.substring(digits, exp + 2, 1 << 30), "0")
    plain = F.when(exp >= 0, F.concat(whole, F.lit("."), frac)).otherwise(
        F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    )
    rest = nonempty(F.substring(digits, 2, 1 << 30), "0")
    scientific = F.concat(
        F.substring(digits, 1, 1), F.lit("."), rest, F.lit("E"), exp.cast("string")
    )
    body = F.when((a >= 1e-3) & (a < 1e7), plain).otherwise(scientific)
    sign = F.when(v < 0, F.lit("-")).otherwise(F.lit(""))
    text = (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(v), F.lit("NaN"))
        .when(v == float("inf"), F.lit("Infinity"))
        .when(v == float("-inf"), F.lit("-Infinity"))
        .when(v == 0, F.when(v.cast("string").startswith("-"), "-0.0").otherwise("0.0"))
        .otherwise(F.concat(sign, body))
    )
    return step.withColumn(out, text).drop("_sci", "_digits", "_exp")


def ntz_literal(value) -> Column:
    """A zone-free timestamp literal from a naive ``datetime`` or its ISO text.

    Built from text, so the value does not shift with the Python process's or
    the session's time zone.
    """
    text = value if isinstance(value, str) else value.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def fold_case(text: Column | str) -> Column:
    """Text in lower case, character by character.

    ``lower`` alone looks at the place of a capital sigma in its word, and turns a
    dotted capital I into two characters.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.lower(F.translate(text, "\u03a3\u0130", "\u03c3i"))
