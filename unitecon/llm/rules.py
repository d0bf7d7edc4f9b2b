"""Quality rules: a threshold table compiled into one Spark projection.

Each text is measured once (length, symbols, stop words, repeated lines and
passages) with built-in functions; :data:`RULES` then says which measures a kept
text must meet.  The whole job is one scan with no shuffle.

A word is a run of characters other than space and tab to carriage return.  A
null or empty text has no words: every measure is 0 and the text is not kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unitecon.sources.tables import table_path

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 8

# The most common function words of English, German, Spanish and French.
STOP_WORDS = (
    "a and as be by for in is it of on or that the this to was with "
    "das dem den der des die ein eine im ist mit nicht sich und von zu "
    "con de del el en es la las los no para por que se un una y "
    "au ce dans des du est et il la le les ne pas pour qui sur un une"
).split()

# (name, measure, divided by, least, most); None: no bound.  A text is kept if it
# passes the base test and every row.
RULES: tuple[tuple[str, str, str, float | None, float | None], ...] = (
    ("mean word length", "word_chars", "n_words", 3, 10),
    ("symbols per word", "n_symbols", "n_words", None, 0.1),
    ("share of capitals", "n_capitals", "word_chars", None, 0.3),
    ("distinct stop words", "n_stop_words", "1", 1, None),
    ("repeated lines", "n_dup_lines", "n_lines", None, 0.4),
)
BASE_FAILED = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"


def compile_rules(rules: tuple = RULES) -> Column:
    """One boolean column: true if every measure lies within its bounds.

    A measure that cannot be computed (no words, no lines) fails its rule.
    """
    tests = [
        F.coalesce(F.expr(f"try_divide({value}, {per}) {sign} {bound}"), F.lit(False))
        for _, value, per, least, most in rules
        for sign, bound in ((">=", least), ("<=", most))
        if bound is not None
    ]
    return reduce(Column.__and__, tests, F.lit(True))


def without(text: str, characters: str) -> Column:
    return F.translate(text, characters, "")


def measure(documents: DataFrame) -> DataFrame:
    """One row per row: doc_id and the measures.

    ``n_repeat_words`` counts the words lying in a window of :data:`WINDOW` words
    that occurs twice or more in its text.  Windows are compared by 64-bit hash.
    Only a text with a repeated window pays for finding the places: sort (hash,
    place), keep those next to an equal hash, and add up what each window covers
    before the next one starts.  Every step is linear or a sort in the text's length.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = texts.select(
        "*",
        F.filter(F.split("text", f"[{SPACES}]+"), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: F.translate(x, SPACES, "") != "").alias("lines"),
    )
    windows = parts.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(without("text", SPACES)).cast("long").alias("word_chars"),
        (F.length("text") - F.length(without("text", SYMBOLS))).cast("long").alias("n_symbols"),
        (F.length("text") - F.length(without("text", CAPITALS))).alias("n_capitals"),
        F.size(F.array_intersect("words", F.array(*map(F.lit, STOP_WORDS)))).alias("n_stop_words"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(
            f"""CASE WHEN size(words) >= {WINDOW} THEN
                transform(sequence(1, size(words) - {WINDOW - 1}), i -> xxhash64(slice(words, i, {WINDOW})))
            ELSE array() END"""
        ).alias("windows"),
    )
    sorted_places = windows.withColumn(
        "windows",
        F.expr(
            """CASE WHEN size(array_distinct(windows)) < size(windows)
            THEN sort_array(transform(windows, (h, i) -> struct(h, i))) ELSE array() END"""
        ),
    )
    places = sorted_places.withColumn(
        "windows",
        F.expr(
            """sort_array(transform(filter(windows, (x, k) ->
                coalesce(get(windows, k - 1).h = x.h, false) OR coalesce(get(windows, k + 1).h = x.h, false)), x -> x.i))"""
        ),
    )
    covered = f"transform(windows, (p, k) -> least({WINDOW}, coalesce(get(windows, k + 1) - p, {WINDOW})))"
    total = F.expr(f"aggregate({covered}, 0L, (a, x) -> a + x)").alias("n_repeat_words")
    return places.select(*[c for c in places.columns if c != "windows"], total)


def judge(measures: DataFrame, rules: tuple = RULES) -> DataFrame:
    """``base_failed`` and ``kept`` added to the measures."""
    failed = F.expr(BASE_FAILED)
    return measures.withColumns({"base_failed": failed, "kept": ~failed & compile_rules(rules)})


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    return judge(measure(spark.read.parquet(table_path(data_dir, "documents"))))
