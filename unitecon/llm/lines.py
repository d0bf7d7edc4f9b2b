"""Drop lines that repeat an earlier line of the corpus, up to one changed word.

A line goes if an equal line comes earlier (by doc_id, then line number), or one that
differs by a single word replaced, added or left out.  Only built-in functions run.

Lines that differ by one word are found through their deletion neighbourhood: every
line is keyed once for each word left out and once for each gap between words.  Two
lines share a key exactly if one edit turns one into the other at that place, so the
earliest line of a key settles all others, and no pairs are formed.

Keys are only made for lines that can have a neighbour.  One edit leaves the first or
the last half of a line alone, so lines that share neither half with another drop out.
Equal lines are one line from the start, which keeps boilerplate cheap.  Most keys are
unique: a small bitmap of the shared ones drops the others before a join moves them.

Words stand between single spaces or tabs, so a doubled space is one more, empty word.
A line of fewer than ``NEAR`` words, where one word is much of what it says, is dropped
only for an equal line, a blank line never.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unitecon.llm.storage import numbered, stored
from unitecon.sources.tables import table_path

NEAR = 4
BITMAP = 18  # a bitmap has at most 2 ** BITMAP numbers of 64 bits, whatever the corpus size


def _lines(documents: DataFrame) -> DataFrame:
    """(at, line): ``at`` orders lines; rows without doc_id come last."""
    at = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "__row", "k").alias("at")
    return documents.select("doc_id", "__row", F.posexplode(F.split("text", "\n")).alias("k", "line")).select(at, F.trim("line").alias("line"))


def _words(line: str) -> Column:
    return F.split(_spaced(line), " ")


def _spaced(line: str) -> Column:
    return F.replace(F.col(line), F.lit("\t"), F.lit(" "))


def _halves() -> Column:
    """Keys of both halves of a ``spaced`` line of ``n`` words.

    Two lines that differ by one edit are halved at the length of the shorter, so each
    line has keys as the shorter (or equal) one, which come first, and as the longer
    one of such a pair.
    """
    sides = ((0, "{0} DIV 2"), (1, "{0} DIV 2 - {0}"))
    return F.array(*[F.expr(f"xxhash64({side}, {m}, substring_index(spaced, ' ', CAST({words.format(m)} AS INT)))") for m in ("n", "(n - 1)") for side, words in sides])


def _one_edit(a: str, b: str) -> Column:
    """True if one word replaced, added or left out turns array ``a`` into ``b``."""
    same = f"coalesce(nullif(array_position(zip_with({a}, {b}, (x, y) -> x <=> y), false), 0) - 1, least(size({a}), size({b})))"
    rest = "slice({0}, CAST({2} + 1 + IF(size({0}) >= size({1}), 1, 0) AS INT), greatest(size({0}), 1))"
    return F.expr(f"abs(size({a}) - size({b})) <= 1 AND {rest.format(a, b, same)} = {rest.format(b, a, same)}")


def _likely(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """All ``rows`` whose ``key`` is in ``wanted``, and few others.

    The hashed keys of ``wanted`` are broadcast as a bitmap, so that a join with it need not
    shuffle the rows without a match.
    """
    word, bit = F.expr(f"shiftrightunsigned(xxhash64({key}), {64 - BITMAP})"), F.expr(f"shiftleft(1L, CAST(xxhash64({key}) & 63 AS INT))")
    bitmap = wanted.select(word.alias("__word"), bit.alias("__bit")).groupBy("__word").agg(F.bit_or("__bit").alias("__bits"))
    marked = rows.withColumns({"__word": word, "__bit": bit}).join(F.broadcast(bitmap), "__word")
    return marked.where("__bits & __bit <> 0").select(*rows.columns)


def _near(documents: DataFrame, kinds: DataFrame) -> DataFrame:
    """(a, b): lines that differ by one word from an earlier one."""
    halves = kinds.where(f"n >= {NEAR}").select("at", F.posexplode("halves").alias("side", "half"))
    # Without a line that has the key as the shorter one, those that share it are no pair.
    shared = stored(halves.groupBy("half").agg(F.count("*").alias("n"), F.min("side").alias("side")).where("n > 1 AND side < 2").select("half"), "lines")
    open_ = _likely(halves, shared, "half").join(shared, "half").groupBy("at.__row").agg(F.collect_set("at.k").alias("__open"))
    open_ = stored(open_, "lines")
    texts = _likely(documents, open_, "__row").join(open_, "__row")
    lines = stored(_lines(texts.select("doc_id", "__row", _only("text", "__open").alias("text"))).where("line <> ''").withColumn("words", _words("line")).drop("line"), "lines")

    # Running identifiers of what stands before each word and from it to the end.
    word = lines.select("at", F.size("words").alias("n"), F.posexplode("words").alias("i", "w"))
    word = word.withColumns({"l": F.xxhash64("w", "i"), "r": F.xxhash64("w", F.col("i") - F.col("n"))})
    sofar = "OVER (PARTITION BY at ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    word = word.selectExpr("at", "n", "i", "l", "r", f"bit_xor(l) {sofar} AS left", f"bit_xor(r) {sofar} AS right", "bit_xor(r) OVER (PARTITION BY at) AS whole")
    without = F.expr("xxhash64(i, n - 1, left ^ l, whole ^ right)")
    gap = F.expr("xxhash64(i, n, left ^ l, whole ^ right ^ r)")
    last = F.expr("CASE WHEN i = n - 1 THEN xxhash64(n, n, left, 0L) END")
    keys = stored(word.select("at", F.explode(F.array_compact(F.array(without, gap, last))).alias("key")), "lines")
    first = stored(keys.groupBy("key").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").select("key", "first"), "lines")
    pairs = _likely(keys, first, "key").join(first, "key").where("first < at").groupBy("at").agg(F.min("first").alias("first"))
    a, b = lines.select("at", F.col("words").alias("a")), lines.select(F.col("at").alias("first"), F.col("words").alias("b"))
    return pairs.join(a, "at").join(b, "first").where(_one_edit("a", "b")).select("at")


def _only(text: str, open_: str) -> Column:
    """The text with all lines emptied but those of the given numbers."""
    return F.array_join(F.transform(F.split(text, "\n"), lambda x, k: F.when(F.array_contains(open_, k), x).otherwise("")), "\n")


def repeated_lines(documents: DataFrame) -> DataFrame:
    """(__row, dropped): numbers of the lines to drop, from 0, for rows that lose any.

    ``documents`` are numbered by ``__row``.
    """
    documents = documents.select("__row", "doc_id", "text")
    size = F.expr("octet_length(spaced) - octet_length(replace(spaced, ' ', '')) + 1")
    lines = _lines(documents).where(F.col("line").rlike(r"(?U)\S")).withColumn("spaced", _spaced("line")).withColumn("n", size)
    same = (F.xxhash64("line").alias("h"), F.xxhash64(F.lit(7), "line").alias("h2"))
    rows = stored(lines.select("at", *same, "n", _halves().alias("halves")), "lines")
    kinds = stored(rows.groupBy("h", "h2").agg(F.min(F.struct("at", "n", "halves")).alias("one"), F.count("*").alias("times")), "lines")
    again = stored(kinds.where("times > 1").select("h", "h2", F.col("one.at").alias("first")), "lines")
    equal = _likely(rows, again, "h").join(again, ["h", "h2"]).where("at <> first").select("at")
    # A line near an earlier one goes with all its copies, which `equal` holds already.
    gone = equal.unionByName(_near(documents, kinds.select("one.*")))
    return gone.groupBy("at.__row").agg(F.sort_array(F.collect_set("at.k")).alias("dropped"))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """The table with repeated lines taken out of ``text``.

    Rows and other columns stay as they are; a null text stays null, and a text that
    loses every line is empty.  The rows must come from stored files.
    """
    rows = numbered(documents)
    gone = repeated_lines(rows).withColumnRenamed("dropped", "__gone")
    kept = F.filter(F.split("text", "\n"), lambda x, k: ~F.array_contains("__gone", k))
    text = F.when(F.col("__gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return rows.join(gone, "__row", "left").withColumn("text", text).select(*documents.columns)


def lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document has, and the numbers of those that repeat earlier ones."""
    documents = numbered(spark.read.parquet(table_path(data_dir, "documents")))
    count = F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines")
    sizes = documents.select("__row", "doc_id", F.when(F.col("text").isNull(), 0).otherwise(count).alias("n_lines"))
    found = sizes.join(repeated_lines(documents), "__row", "left")
    return found.select("doc_id", "n_lines", F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped_lines"))
