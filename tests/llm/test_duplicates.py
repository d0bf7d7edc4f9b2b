"""Repeated passages, near-duplicates and repeated lines against plain versions."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from unitecon.llm import lines, near_duplicates, repeats, warc
from unitecon.llm.components import components


def test_repeated_passages_match_brute_force(documents):
    rows = documents.collect()
    texts = [(r.text or "").encode() for r in rows]
    size = repeats.LENGTH
    times = Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    expected = Counter()
    for row, text in zip(rows, texts):
        gone = {j for i in range(len(text) - size + 1) if times[text[i : i + size]] > 1 for j in range(i, i + size)}
        expected[row.doc_id, bytes(b for i, b in enumerate(text) if i not in gone)] += 1
    found = repeats.remove_repeats(documents).select("doc_id", "kept", "label").collect()
    assert Counter((r.doc_id, bytes(r.kept)) for r in found) == expected
    assert repeats.texts_without_repeats(documents).columns == documents.columns
    assert repeats.remove_repeats(documents.limit(0)).count() == 0


def test_passages_are_cut_in_one_python_step(documents):
    """Each further step in a task would hold another Python process in memory."""
    plan = repeats.texts_without_repeats(documents)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_searching_a_slice_for_passages_takes_little_memory():
    """Every core of an executor has a Python worker that holds one slice."""
    body = np.random.default_rng(1).integers(97, 123, repeats.SLICE, dtype=np.uint8)
    tracemalloc.start()
    repeats.runs(body, np.array([0, len(body)]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20


def _set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_groups_match_all_pairs(documents):
    rows = [(r.doc_id, _set(r.text)) for r in documents.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((d for (d, _), h in zip(rows, group) if h == g and d is not None), default=None) for g in group}
    expected = Counter((d, len(s), least[g]) for (d, s), g in zip(rows, group))
    found = near_duplicates.near_duplicate_groups(documents).select("doc_id", "n_shingles", "component_id")
    assert Counter(map(tuple, found.collect())) == expected
    kept = near_duplicates.one_of_each_group(documents)
    assert kept.count() == sum(not s for _, s in rows) + len({g for g, (_, s) in zip(group, rows) if s})
    assert near_duplicates.near_duplicate_groups(documents.limit(0)).count() == 0


def test_edited_copies_of_a_text_are_not_all_paired(spark, tmp_path, monkeypatch):
    """Copies with up to four changed words each are alike only by way of the least edited ones."""
    rng, text, texts = random.Random(8), [f"w{k}" for k in range(150)], []
    for copy in range(150):
        words = list(text)
        for at in rng.sample(range(5, 145), min(copy, 4)):
            words[at] = f"new{copy}x{at}"
        texts.append((copy, " ".join(words)))
    path = str(tmp_path / "copies")
    spark.createDataFrame(texts, "doc_id long, text string").coalesce(1).write.parquet(path)
    made, plausible = [], near_duplicates._plausible

    def counted(sketches, pairs):
        made.append(pairs.count())
        return plausible(sketches, pairs)

    monkeypatch.setattr(near_duplicates, "_plausible", counted)
    found = near_duplicates.near_duplicate_groups(spark.read.parquet(path)).collect()
    assert {r.component_id for r in found} == {0}
    assert sum(made) < 3 * len(texts)


def test_postings_meet_the_groups_found_so_far_only_once(documents, monkeypatch):
    """The postings are the largest table of the search, and that join moves all of them."""
    joined, labelled = [], near_duplicates._labelled

    def counted(rows, labels):
        joined.append("shingle" in rows.columns)
        return labelled(rows, labels)

    monkeypatch.setattr(near_duplicates, "_labelled", counted)
    near_duplicates.near_duplicate_groups(documents)
    assert sum(joined) == 1


def test_sketches_never_overstate_how_far_sets_are_apart():
    rng = np.random.default_rng(5)
    for size in (1, 3, 40, 900):
        for other in (1, size, size * 4 // 3 + 1, 9 * size):
            pool = np.unique(rng.integers(0, 2**63, 2 * size + other, dtype=np.uint64))
            a, b = pool[:size], pool[size // 5 : size // 5 + other]
            assert near_duplicates.apart(near_duplicates.sketch(a), near_duplicates.sketch(b)) <= len(np.setxor1d(a, b))
            assert near_duplicates.apart(near_duplicates.sketch(a), near_duplicates.sketch(a)) == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 103), (102, 103)]
    found = {tuple(r) for r in components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == {(i, 0) for i in range(41)} | {(i, 100) for i in (100, 102, 103)}


def test_lines_within_one_word_of_an_earlier_line_go(spark, tmp_path):
    base = "one two three four five six seven eight nine ten eleven"
    texts = {
        1: f"{base}\nshort line\nshort line",
        2: f"{base}\nkeep this line here",
        3: base.replace("six", "6"),  # a word replaced
        4: f"{base} twelve\n{base.replace('two ', '')}",  # one added, one left out
        5: base.replace("two", "2").replace("ten", "10"),  # two changes
        6: None,
        7: "keep this line now\nkeep this line\nkeep a line",  # the last two are too short for near matches
        8: f"{base.replace(' ', chr(9))} twelve thirteen\n{base.replace(' ', chr(9)).replace('six', '6')} twelve thirteen",
    }
    path = str(tmp_path / "lines")
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1).write.parquet(path)
    found = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.read.parquet(path)).collect()}
    assert found == {**texts, 1: f"{base}\nshort line", 2: "keep this line here", 3: "", 4: "", 7: "keep this line\nkeep a line", 8: ""}


def test_equal_lines_go_whatever_their_number_of_words(spark, tmp_path):
    texts = {1: "yes\n\n\t\na\tb\tc\td\te\n没有空格的一行", 2: "no\n\n\t\nyes\na\tb\tc\td\te\n没有空格的一行\n \u00a0\n \u00a0"}
    path = str(tmp_path / "short")
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1).write.parquet(path)
    found = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.read.parquet(path)).collect()}
    assert found == {1: texts[1], 2: "no\n\n\t\n \u00a0\n \u00a0"}


def _one_edit_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def test_repeated_lines_match_all_pairs(spark, tmp_path):
    rng = random.Random(3)
    texts = []
    for _ in range(60):
        text = []
        for _ in range(4):
            words = [f"w{k}" for k in range(rng.choice([0, 1]), rng.choice([3, 4, 5, 9, 10, 11, 12]))]
            for _ in range(rng.randrange(3)):
                at = rng.randrange(len(words))
                words[at : at + rng.randrange(2)] = rng.choice([[], ["new"], ["", "w1"], ["w5"]])
            text.append(" ".join(words).strip(" "))
        texts.append("\n".join(text))
    path = str(tmp_path / "pairs")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(path)
    found = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.read.parquet(path)).collect()}
    earlier, expected = [], {}
    for doc_id, text in enumerate(texts):
        kept = []
        for line in text.split("\n"):
            words = line.split(" ")
            near = len(words) >= lines.NEAR and any(len(x) >= lines.NEAR and _one_edit_apart(words, x) for x in earlier)
            if not line or not (near or words in earlier):
                kept.append(line)
            earlier.append(words)
        expected[doc_id] = "\n".join(kept)
    assert found == expected


def test_rows_without_a_match_go_before_a_join(spark):
    rows, wanted = spark.range(200_000).withColumnRenamed("id", "key"), spark.range(0, 400_000, 100).withColumnRenamed("id", "key")
    found = lines._likely(rows, wanted, "key")
    assert found.columns == rows.columns
    assert found.join(wanted, "key").count() == 2000
    assert found.count() < 2500


def test_odd_rows_keep_their_columns(documents):
    assert lines.drop_repeated_lines(documents).columns == documents.columns
    assert lines.drop_repeated_lines(documents).count() == documents.count()


def test_results_do_not_depend_on_how_files_are_split(spark, documents, tmp_path):
    """Rows keep their numbers when executors come or go between building and reading a result."""
    rows = documents.where("doc_id IS NOT NULL").select("doc_id", "text")
    path = str(tmp_path / "many.parquet")
    for k in range(6):
        rows.withColumns({"doc_id": F.col("doc_id") + 100 * k, "text": F.concat("text", F.lit(f"\n{k}"))}).coalesce(1).write.mode("append").parquet(path)
    pages = spark.read.parquet(path).select(F.col("doc_id").alias("page_id"), F.lit("http://a").alias("url"), F.col("text").alias("html"))
    pages.unionByName(pages.withColumn("page_id", F.col("page_id") + 5000)).repartition(6).write.parquet(str(tmp_path / "pages.parquet"))

    def results(before: int, after: int) -> list:
        found = []
        for job in (
            lambda: lines.drop_repeated_lines(spark.read.parquet(path)),
            lambda: near_duplicates.one_of_each_group(spark.read.parquet(path)),
            lambda: warc.decide(spark.read.parquet(str(tmp_path / "pages.parquet"))).select("page_id", "__id", "__refers_to"),
        ):
            spark.conf.set("spark.sql.leafNodeDefaultParallelism", before)
            result = job()
            spark.conf.set("spark.sql.leafNodeDefaultParallelism", after)
            # A new plan, which splits the files for the present number of cores.
            found.append(sorted(map(tuple, result.select("*").collect()), key=str))
        return found

    try:
        assert results(1, 1) == results(1, 16)
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
