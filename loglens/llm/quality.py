"""Quality rules whose thresholds follow each language and source.

Texts are measured with built-in functions alone. Quantile sketches of the
measures, merged over all tasks, give every language and source its own upper
fences: the upper quartile plus a multiple of the interquartile range. A text
beyond a fence is unlike the rest of its group and is rejected, so a source
that is full of tables or formulas isn't held to the standard of plain prose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.expressions import let, long

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Rates that have fences: what each is a rate of, and the least distance from quartile to fence.
RATES = {
    "symbol_rate": (("n_symbols", "word_chars"), 0.05),
    "dup_line_rate": (("n_dup_lines", "n_lines"), 0.5),
    "word_length": (("word_chars", "n_words"), 1.0),
}
#: Interquartile ranges between the upper quartile and the fence.
SPREAD = 4.0
#: Groups of language and source that are joined by broadcast, about 100 bytes each.
BROADCAST_GROUPS = 10_000


def _repeated(words: Column) -> Column:
    """Words that lie in a window of ``WINDOW`` words found twice or more."""
    hashes = let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.transform(
            F.sequence(F.lit(0), F.size(h) - WINDOW),
            lambda i: F.xxhash64(*(h[i + k] for k in range(WINDOW))),
        ),
    )
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("covered"))

    def add(state: Column, at: Column) -> Column:
        return F.struct(
            (at + WINDOW).alias("end"),
            (state["covered"] + F.least(F.lit(WINDOW), at + WINDOW - state["end"])).alias("covered"),
        )

    def covered(windows: Column) -> Column:
        """Sorts the windows, so that equal ones are neighbours, and adds up the words they cover."""
        ordered = F.array_sort(
            F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        )
        twice = let(
            ordered,
            lambda o: F.filter(
                o,
                lambda x, i: x["hash"].eqNullSafe(F.get(o, i - 1)["hash"])
                | x["hash"].eqNullSafe(F.get(o, i + 1)["hash"]),
            ),
        )
        return F.aggregate(F.array_sort(twice["at"]), start, add, lambda s: s["covered"])

    some = let(
        hashes,
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)),
    )
    return F.when(F.size(words) > WINDOW, some).otherwise(0)


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``MEASURES`` of each whole text, as numbers of words, characters or lines.

    Words are runs of anything but white space. Line repeats are lines with a
    word that equal an earlier one. A null text measures 0 throughout; columns of
    ``docs`` with these names, or named ``n_lines``, are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    by_word = let(
        words,
        lambda w: F.struct(
            long(F.size(w)).alias("n_words"),
            long(F.length(F.array_join(w, ""))).alias("word_chars"),
            long(_repeated(w)).alias("n_repeat_words"),
        ),
    )
    by_line = let(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        lambda lines: F.struct(
            long(F.size(lines)).alias("n_lines"),
            long(F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
        ),
    )
    symbols = long(F.length(text) - F.length(F.translate(text, SYMBOLS, "")))
    docs = docs.withColumns({"n_words": by_word, "n_lines": by_line, "n_symbols": symbols})
    return docs.withColumns(
        {
            "n_words": F.col("n_words.n_words"),
            "word_chars": F.col("n_words.word_chars"),
            "n_repeat_words": F.col("n_words.n_repeat_words"),
            "n_lines": F.col("n_lines.n_lines"),
            "n_dup_lines": F.col("n_lines.n_dup_lines"),
        }
    )


def rate(name: str) -> Column:
    """A rate of a measured text; null where there is nothing to divide by."""
    part, whole = RATES[name][0]
    return F.try_divide(F.col(part).cast("double"), F.col(whole))


def fences(measured: DataFrame) -> DataFrame:
    """The upper fence of every rate for each ``lang`` and ``source``, nulls being a group too."""
    sketches = measured.groupBy("lang", "source").agg(
        *(F.kll_sketch_agg_double(rate(name)).alias(name) for name in RATES)
    )

    def fence(name: str) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
        value = high + F.greatest(F.lit(RATES[name][1]), SPREAD * (high - low))
        return F.when(F.kll_sketch_get_n_double(name) > 0, value).alias(name)

    return sketches.select("lang", "source", *map(fence, RATES))


def judge(measured: DataFrame) -> DataFrame:
    """A measured frame with ``base_failed`` and ``kept``; columns with these names are replaced.

    ``base_failed`` is true for texts of fewer than 20 words, or with more than
    30 percent of their words in repeated windows. ``kept`` is true for the rest,
    unless a rate lies beyond the fence of the row's language and source. A rate
    that is null, for want of anything to divide by, rejects nothing.
    """
    table = fences(measured).checkpoint()
    if table.count() <= BROADCAST_GROUPS:
        table = F.broadcast(table)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    within = F.lit(True)
    for name in RATES:
        within &= F.coalesce(rate(name) <= F.col(f"fence.{name}"), F.lit(True))
    same_group = F.col("doc.lang").eqNullSafe(F.col("fence.lang")) & F.col(
        "doc.source"
    ).eqNullSafe(F.col("fence.source"))
    columns = [f"doc.{c}" for c in measured.columns if c not in ("base_failed", "kept")]
    return (
        measured.alias("doc")
        .join(table.alias("fence"), same_group, "left")
        .select(*columns, failed.alias("base_failed"), (~failed & within).alias("kept"))
    )


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns unchanged.

    Texts are measured twice, once for the fences and once to apply them, which
    costs less than storing or shuffling them.
    """
    packed = docs.select(F.struct("*").alias("row"), "text", "lang", "source")
    return judge(measure(packed)).where("kept").select("row.*")
