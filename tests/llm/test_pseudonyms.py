"""Pseudonyms keep the format, are valid again, one to one, and equal for equal values."""

from __future__ import annotations

import datetime
import re

from pyspark.sql import functions as F

from loglens.llm import pseudonyms

# Made-up personal data.
TEXTS = [
    "Call +1 (614) 555-8001 or 614-555-8001, card 4637089055456426 or 4637-0890-5545-6426.",
    "From 224.228.19.86, born 1985-02-28, that is 28.02.1985; ssn 123-45-6789; +44 20 7946 0958",
    "Write to Jo.7@mail3.example.net or jo.7@MAIL3.example.net!",
    "Stays: 4637089055456427 300.1.1.1 1985-02-30 000-12-3456 v2.0.1 12345 a4637089055456426 x@y",
    None,
    "",
]


def luhn(number: str) -> bool:
    digits = [int(d) for d in reversed(number)]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_replacements(spark):
    docs = spark.createDataFrame([(i % 4, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, replaced int")
    got = pseudonyms.pseudonymise(docs, "k").collect()
    again = pseudonyms.pseudonymise(docs, "k").collect()
    other = pseudonyms.pseudonymise(docs, "other").collect()
    assert got == again and got[0].text != other[0].text
    for row, old in list(zip(got, TEXTS))[:2]:
        assert re.sub("[0-9]+", "9", row.text) == re.sub("[0-9]+", "9", old)
    long, short, card, spaced = re.fullmatch(r"Call (.*) or (.*), card (.*) or (.*)\.", got[0].text).groups()
    digits = lambda s: re.sub(r"\D", "", s)
    assert digits(long) == "1" + digits(short) and len(long) == len("+1 (614) 555-8001")
    assert card == digits(spaced) and luhn(card) and card != "4637089055456426"
    address, day, same, rest = re.fullmatch(r"From (.*), born (.*), that is (.*); ssn (.*); .*", got[1].text).groups()
    assert all(int(o) < 256 for o in address.split(".")) and address != "224.228.19.86"
    assert datetime.date.fromisoformat(day).strftime("%d.%m.%Y") == same and day != "1985-02-28"
    assert rest != "123-45-6789"
    first, second = re.fullmatch(r"Write to (\S+@example\.com) or (\S+@example\.com)!", got[2].text).groups()
    assert first == second
    assert [r.text for r in got[3:]] == TEXTS[3:]
    assert [r.replaced for r in got] == [["phone", "phone", "card", "card"], ["address", "date", "date", "security", "world_phone"], ["email"] * 2, [], [], []]
    assert pseudonyms.pseudonymise(docs.limit(0), "k").count() == 0


def test_permutations_are_one_to_one(spark):
    days = spark.range(17 * 4297).select(pseudonyms.permute(F.col("id"), pseudonyms.DAYS, "k").alias("v"))
    low, high, distinct = days.agg(F.min("v"), F.max("v"), F.count_distinct("v")).first()
    assert (low, high, distinct) == (0, 17 * 4297 - 1, 17 * 4297)
    numbers = spark.range(1000).select(pseudonyms.permute_digits(F.format_string("%03d", "id"), "k").alias("v"))
    assert sorted(r.v for r in numbers.collect()) == [f"{i:03d}" for i in range(1000)]
    valid = spark.range(2000).select(F.format_string("%03d-%02d-%04d", F.col("id") % 665 + 1, F.col("id") % 99 + 1, F.col("id") + 1).alias("s"))
    moved = valid.select(pseudonyms.pseudonym(F.col("s"), "k")["text"].alias("v")).distinct().collect()
    assert len(moved) == 2000
    assert all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", r.v) for r in moved)


def test_runs_no_python(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = pseudonyms.pseudonymise(docs, "k")._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_phone_numbers_stay_valid(spark):
    codes = F.format_string("%03d-%03d-%04d", F.col("id") % 1000, F.floor(F.col("id") / 7) % 1000, F.col("id") % 5)
    moved = spark.range(5000).select(codes.alias("old")).distinct().select("old", pseudonyms.pseudonym(F.col("old"), "k").alias("new")).collect()
    assert len({r.new.text for r in moved}) == len(moved) > 4000
    for old, new in ((r.old.split("-"), r.new.text.split("-")) for r in moved):
        assert [len(part) for part in new] == [3, 3, 4]
        assert [code >= "200" for code in new[:2]] == [code >= "200" for code in old[:2]]


def test_long_texts(spark):
    # Made-up text: an address with 100,000 parts, and one that never ends.
    texts = ["x@" + "a." * 100_000 + "b", "x@" + "a" * 1_000_000, "1." * 500_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.replaced for r in pseudonyms.pseudonymise(docs, "k").orderBy("doc_id").collect()]
    assert got == [["email"], [], []]
