"""Pseudonyms for personal data that keep its format, by a keyed Feistel network.

Card, phone and social security numbers, network addresses and dates that pass
their own validity rules are permuted among all valid values of the same kind.
A permutation never maps two values to one, and equal values get equal
pseudonyms in every document, so records stay linked. Dates are permuted as days and
written in their own format; where that can be read day first or month first, two of
them may look alike. E-mail addresses have no
numbering to permute and get an address derived from a keyed digest.

Everything is built-in column functions. A text is split at what looks like
personal data, and put together again with the pseudonyms in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.expressions import let, long

ROUNDS = 10

#: What each kind looks like. None may begin or end inside a longer number or word.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "address": r"(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![\w]|\.[0-9])",
    "date": r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}([./])[0-9]{2}\1[0-9]{4})(?![\w/-]|\.[0-9])",
    "security": r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "card": r"(?<![\w-])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![\w-])",
    "phone": r"(?<![\w+])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
    "world_phone": r"(?<![\w+])\+[0-9](?:[ .()-]{0,2}[0-9]){7,14}(?![\w-])",
}
_EMAIL, *_NUMBERS = PATTERNS.values()
ANY = f"{_EMAIL}|(?=[0-9+(])(?:{'|'.join(_NUMBERS)})"
#: Dates from 1900 to 2099: 17 * 4297 days.
FIRST_DAY, DAYS = "1900-01-01", (17, 4297)
DATE_FORMATS = ("yyyy-MM-dd", "dd.MM.yyyy", "dd/MM/yyyy", "MM/dd/yyyy", "MM.dd.yyyy")


def _digest(key: str, *parts: Column) -> Column:
    """A number below 2**60 that depends on the key and the parts."""
    text = F.concat_ws("|", F.lit(key), *(p.cast("string") for p in parts))
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")


def permute(value: Column, sizes: tuple[int | Column, int | Column], key: str) -> Column:
    """A keyed permutation of the numbers from 0 to ``sizes[0] * sizes[1] - 1``.

    The number is split into a digit for each size. In turn, each digit is moved
    on by an amount that the key and the other digit determine; every step can
    be undone, so the whole is one to one.
    """
    high, low = map(long, sizes)

    def step(state: Column, i: Column) -> Column:
        even = i % 2 == 0
        moved_high = (state["high"] + _digest(key, i, low, state["low"])) % high
        moved_low = (state["low"] + _digest(key, i, high, state["high"])) % low
        return F.struct(
            F.when(even, moved_high).otherwise(state["high"]).alias("high"),
            F.when(even, state["low"]).otherwise(moved_low).alias("low"),
        )

    return let(
        long(value),
        lambda v: F.aggregate(
            F.sequence(F.lit(1), F.lit(2 * ROUNDS)),
            F.struct(F.floor(v / low).alias("high"), (v % low).alias("low")),
            step,
            lambda s: s["high"] * low + s["low"],
        ),
    )


def check_digit(payload: Column) -> Column:
    """The digit that completes a card number."""
    digits = F.reverse(F.regexp_extract_all(payload, F.lit("[0-9]"), F.lit(0)))
    doubled = F.transform(
        digits, lambda d, i: F.when(i % 2 == 0, 2 * d.cast("int") - F.when(d > "4", 9).otherwise(0)).otherwise(d.cast("int"))
    )
    total = F.aggregate(doubled, F.lit(0), lambda a, b: a + b)
    return ((10 - total % 10) % 10).cast("string")


def fill(format_: Column, digits: Column) -> Column:
    """``format_`` with its digits replaced by ``digits``, one by one."""
    characters = F.regexp_extract_all(format_, F.lit("(?s)."), F.lit(0))
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def add(state: Column, c: Column) -> Column:
        number = c.rlike("[0-9]")
        digit = F.substring(digits, state["next"], F.lit(1))
        return F.struct(
            F.concat(state["text"], F.when(number, digit).otherwise(c)).alias("text"),
            (state["next"] + number.cast("int")).alias("next"),
        )

    return F.aggregate(characters, start, add, lambda s: s["text"])


def permute_digits(digits: Column, key: str) -> Column:
    """Permutes all digit strings of the same length, up to 18 digits."""
    low = F.floor(F.length(digits) / 2).cast("int")
    sizes = (F.rpad(F.lit("1"), n + 1, "0") for n in (F.length(digits) - low, low))
    moved = permute(digits, tuple(sizes), key)
    return F.lpad(moved.cast("string"), F.length(digits), "0")


def _card(value: Column, digits: Column, key: str) -> Column:
    payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
    moved = let(permute_digits(payload, f"{key} card"), lambda p: F.concat(p, check_digit(p)))
    return F.when(check_digit(payload) == F.right(digits, F.lit(1)), fill(value, moved))


def _phone(value: Column, digits: Column, key: str, kept: Column) -> Column:
    """Keeps the country code, ``kept`` digits long."""
    rest = permute_digits(F.substring(digits, kept + 1, F.length(digits)), f"{key} phone")
    return fill(value, F.concat(F.substring(digits, F.lit(1), kept), rest))


def _national_phone(value: Column, digits: Column, key: str) -> Column:
    """Permutes the last ten digits; area and exchange codes that are valid, from 200 up, stay so."""
    at = F.length(digits) - 9
    area, exchange, line = (
        F.substring(digits, at + start, F.lit(size)).cast("long") for start, size in ((0, 3), (3, 3), (6, 4))
    )
    least = [F.when(code >= 200, 200).otherwise(0) for code in (area, exchange)]
    codes = [F.when(code >= 200, 800).otherwise(200) for code in (area, exchange)]
    number = ((area - least[0]) * codes[1] + exchange - least[1]) * 10_000 + line
    text = let(
        permute(number, (codes[0] * codes[1], 10_000), f"{key} phone"),
        lambda v: F.format_string(
            "%03d%03d%04d",
            F.floor(v / (codes[1] * 10_000)) + least[0],
            F.floor(v / 10_000) % codes[1] + least[1],
            v % 10_000,
        ),
    )
    return fill(value, F.concat(F.substring(digits, F.lit(1), at - 1), text))


def _security(value: Column, digits: Column, key: str) -> Column:
    """Areas run from 001 to 899 without 666, groups from 01, serial numbers from 0001."""
    area, group, serial = (
        F.substring(digits, at, size).cast("long") for at, size in ((1, 3), (4, 2), (6, 4))
    )
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    row = (area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1
    moved = let(
        permute(row * 9999 + serial - 1, (898 * 99, 9999), f"{key} security"),
        lambda v: F.struct(F.floor(v / (99 * 9999)).alias("area"), v.alias("all")),
    )
    text = let(
        moved,
        lambda m: F.format_string(
            "%03d-%02d-%04d",
            m["area"] + F.when(m["area"] >= 665, 2).otherwise(1),
            F.floor(m["all"] / 9999) % 99 + 1,
            m["all"] % 9999 + 1,
        ),
    )
    return F.when(valid, text)


def _address(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("long"))
    number = F.aggregate(octets, long(0), lambda a, b: a * 256 + b)
    text = let(
        permute(number, (1 << 16, 1 << 16), f"{key} address"),
        lambda v: F.concat_ws(".", *(F.shiftright(v, n) % 256 for n in (24, 16, 8, 0))),
    )
    return F.when(F.array_max(octets) < 256, text)


def _date(value: Column, key: str) -> Column:
    """Reads and writes the first format in which the text is a date from 1900 to 2099."""
    first = F.lit(FIRST_DAY).cast("date")
    read = F.filter(
        F.array(*map(F.lit, DATE_FORMATS)),
        lambda f: F.year(F.try_to_timestamp(value, f)).between(1900, 2099),
    )

    def moved(format_: Column) -> Column:
        number = F.datediff(F.try_to_timestamp(value, format_).cast("date"), first)
        new = F.date_add(first, permute(number, DAYS, f"{key} date").cast("int"))
        return F.call_function("date_format", new, format_)

    return F.get(F.transform(F.slice(read, 1, 1), moved), F.lit(0))


def _email(value: Column, key: str) -> Column:
    number = F.conv(_digest(f"{key} email", F.lower(value)).cast("string"), 10, 36)
    return F.concat(F.lit("person."), F.lower(number), F.lit("@example.com"))


def pseudonym(value: Column, key: str) -> Column:
    """Kind and pseudonym of a text that looks like personal data; nulls if it isn't valid."""

    def of(kind: str, digits: Column) -> Column:
        return {
            "email": lambda: _email(value, key),
            "address": lambda: _address(value, key),
            "date": lambda: _date(value, key),
            "security": lambda: _security(value, digits, key),
            "card": lambda: _card(value, digits, key),
            "phone": lambda: _national_phone(value, digits, key),
            "world_phone": lambda: _phone(value, digits, key, F.lit(3)),
        }[kind]()

    def choose(digits: Column) -> Column:
        chosen = F.when(F.lit(False), None)
        for kind, pattern in PATTERNS.items():
            new = of(kind, digits)
            chosen = chosen.when(
                value.rlike(f"^(?:{pattern})$"),
                F.struct(F.when(new.isNotNull(), kind).alias("kind"), new.alias("text")),
            )
        return chosen

    return let(F.regexp_replace(value, "[^0-9]", ""), choose)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and the kinds replaced in ``replaced``.

    ``replaced`` lists the kind of every replacement in the order of the text; a
    column of that name is replaced itself. What only looks like personal data,
    such as a card number with a wrong check digit, stays. A null text stays null
    and has no replacements. The same key gives the same pseudonyms in every run;
    whoever knows it can undo them, so keep it secret.
    """
    text = F.coalesce("text", F.lit(""))
    found = F.transform(
        F.regexp_extract_all(text, F.lit(ANY), F.lit(0)),
        lambda m: F.struct(m.alias("old"), pseudonym(m, key).alias("new")),
    )
    none = F.array().cast("array<struct<old:string,new:struct<kind:string,text:string>>>")
    docs = docs.withColumn("replaced", F.when(text.rlike("[0-9@]") & text.rlike(ANY), found).otherwise(none))
    between = F.split(text, ANY)
    joined = F.zip_with(
        between,
        F.transform("replaced", lambda r: F.coalesce(r["new"]["text"], r["old"])),
        lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))),
    )
    return docs.withColumns(
        {
            "text": F.when(F.size("replaced") > 0, F.array_join(joined, "")).otherwise(F.col("text")),
            "replaced": F.array_compact(F.col("replaced")["new"]["kind"]),
        }
    )
