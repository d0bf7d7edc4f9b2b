"""Classifiers, rules, encoding, packing, archives and vector search on small rows."""

import io
import os
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from unitecon.llm import linear, neighbours, packing, pieces, quality, rules, toxicity, warc


def test_classifiers_learn_on_other_rows_than_they_are_tested_on(spark, root):
    for job, label in ((quality.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")):
        scored = job(spark, os.path.join(root, "sf0.01"))
        labels = spark.read.parquet(os.path.join(root, "sf0.01", "labels.parquet"))
        held = scored.where("held_out").join(labels, "doc_id")
        assert held.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] > 0.9


def test_odd_texts_get_a_score_and_keep_their_columns(documents):
    weights = np.zeros((1 << linear.BITS) + 1)
    found = linear.score(documents, weights, quality.FEATURES)
    assert set(found.columns) == set(documents.columns)
    assert {r.score for r in found.collect()} == {0.5}
    empty = documents.limit(0)
    assert linear.score(empty, weights, toxicity.FEATURES).count() == 0


def test_rules_on_odd_texts(documents):
    found = rules.judge(rules.measure(documents)).collect()
    assert len(found) == documents.count()
    by_id = {r.doc_id: r for r in found}
    assert (by_id[1].n_words, by_id[1].base_failed, by_id[1].kept) == (0, True, False)
    assert by_id[5].n_repeat_words == by_id[5].n_words  # one sentence, five times


def test_encoding_restores_every_text_and_scores_best(documents, tokenizers):
    with open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as f:
        coder = pieces.Pieces(f.read())
    assert all(r.restored for r in pieces.encode_texts(documents, os.path.join(tokenizers, "piece_bpe_32k.model")).collect())
    text = "unbelievable  streams of Größe 🙂 " * 30
    whole = coder.encode(text)
    coder.by_word = False  # one search over the whole text, in parts
    assert coder.encode(text) == whole and coder.decode(whole) == text


def test_words_are_searched_once(tokenizers, monkeypatch):
    with open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as f:
        coder = pieces.Pieces(f.read())
    search, words = coder._search, []
    monkeypatch.setattr(coder, "_search", lambda window, *rest: words.append(window) or search(window, *rest))
    text = "unbelievable streams of streams"
    first = coder.encode_to_array(text)
    assert first.dtype == np.int32 and coder.encode_to_array(text).tolist() == first.tolist() == coder.encode(text)
    assert len(words) == 3 and coder.decode(first.tolist()) == text


def test_long_words_are_encoded_in_a_short_window(tokenizers, monkeypatch):
    with open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as f:
        coder = pieces.Pieces(f.read())
    search, windows = coder._search, []
    monkeypatch.setattr(coder, "_search", lambda window, *rest: windows.append(len(window)) or search(window, *rest))
    for word in ("unbelievablestreams" * 1000, "没有空格的一行" * 3000, "a" * 5000 + "b"):
        windows.clear()
        found = coder.encode(word)
        assert word[0] == "a" or max(windows) < 3 * pieces.PART
        whole, size = pieces.SPACE + word, len(word) + 1
        back = [(0, 0)] * (size + 1)
        search(whole, 0, size, [0.0] + [-np.inf] * size, back)
        assert found == coder._path(whole, back, size)


def test_the_linear_program_places_most_pieces_tightly():
    counts = np.bincount(np.random.default_rng(2).gamma(2, 90, 6000).astype(int).clip(1, 512), minlength=513)
    plan, left = packing.linear_program(counts)
    placed = np.zeros_like(counts)
    for combination, times in plan:
        assert 512 - packing.SPARE <= sum(length * n for length, n in combination.items()) <= 512
        for length, n in combination.items():
            placed[length] += n * times
    assert (placed + left == counts).all() and (left >= 0).all()
    by_program, total = (sum(times for _, times in p) for p in (plan, packing.solve(counts)))
    assert by_program >= 0.8 * total and total <= 1.005 * (counts * np.arange(513)).sum() / 512 + 1
    assert packing.solve(np.zeros(513, np.int64)) == []


def test_packing_holds_every_piece_once(documents, tokenizers):
    from tokenizers import Tokenizer

    file = os.path.join(tokenizers, "byte_bpe_50k.json")
    cut = packing.tokenize(documents, file, 64).withColumn("length", (F.octet_length("ids") / 4).cast("long"))
    found = sorted(packing.pack(cut, 64).collect(), key=lambda r: (r.sequence_id, r.offset))
    room = {}
    for r in found:
        assert r.offset == room.get(r.sequence_id, 0)
        room[r.sequence_id] = r.offset + r.length
    assert max(room.values()) <= 64 and len(room) <= sum(r.length for r in found) / 64 * 1.05 + 1
    reference = Tokenizer.from_file(file)
    expected = sum(len(reference.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in documents.collect())
    assert sum(r.length for r in found) == expected


@pytest.mark.parametrize("parts", [packing.PARTS, 0])
def test_packing_numbers_pieces_without_moving_them(spark, monkeypatch, parts):
    """Pieces of few lengths in several parts; without the broadcast, rows meet the counts of their part by a shuffle."""
    monkeypatch.setattr(packing, "PARTS", parts)
    pieces_ = spark.range(0, 3000, 1, 7).select("id", (F.col("id") * 7919 % 13 + 20).alias("length"), F.lit(b"ids").alias("ids"))
    packed = packing.pack(pieces_, 64)
    plan = packed._jdf.queryExecution().executedPlan().toString()
    if parts:
        assert "Exchange" not in plan[: plan.index("FileScan")]
    room, found = {}, sorted(packed.collect(), key=lambda r: (r.sequence_id, r.offset))
    for r in found:
        assert r.offset == room.get(r.sequence_id, 0)
        room[r.sequence_id] = r.offset + r.length
    assert max(room.values()) <= 64 and sorted(r.id for r in found) == list(range(3000))


def test_stages_get_large_texts_in_small_batches(spark, tmp_path, monkeypatch):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes], "rows": [batch.num_rows]})

    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 2000).alias("text"))
    rows.coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", lambda spark, docs, _: docs.mapInArrow(sizes, "size long, rows long"))])
    before = {name: spark.conf.get(name) for name in corpus_pipeline.SETTINGS}
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sum(r.rows for r in found) == 3000 and max(r.size for r in found) < 8 << 20
    assert before == {name: spark.conf.get(name) for name in corpus_pipeline.SETTINGS}


def test_a_quoted_special_token_has_its_single_id(spark, tokenizers):
    from tokenizers import Tokenizer

    file = os.path.join(tokenizers, "byte_bpe_50k.json")
    # Made up for the test: a text that quotes the mark between documents.
    texts = ["Texts are joined by <|endoftext|> in the corpus.", "<|endoftext|>", "no <|mark|> here"]
    cut = packing.tokenize(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), file)
    found = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in cut.collect()}
    reference = Tokenizer.from_file(file)
    assert found == {i: [*reference.encode(t, add_special_tokens=False).ids, packing.SEPARATOR] for i, t in enumerate(texts)}
    assert len(found[1]) == 2


def test_archives_keep_equal_pages_once(spark, tmp_path):
    html = "<p>" + "same " * 400
    rows = [(1, "http://a/ü", html), (2, "http://b\n", html), (2, "http://b", html), (3, None, None), (4, "http://c", "x"), (5, "http://d", "x"), (None, "http://e", html)]
    spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1).write.parquet(str(tmp_path / "pages.parquet"))
    found = warc.archived_pages(spark, str(tmp_path)).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to) for r in found if r.payload_bytes > 1) == [(0, "revisit", 2), (1, "revisit", 2), (2, "response", None), (2, "revisit", 2)]
    assert all(r.record_type == "response" for r in found if r.payload_bytes <= 1) and len(found) == 7


def test_a_damaged_archive_is_refused():
    good = warc.record_bytes("urn:page:1:0", "http://a", "2024-01-01T00:00:00Z", b"hello", None)
    assert [r.payload for r in warc.read_records(io.BytesIO(good + good))] == [b"hello"] * 2
    changed = zlib.decompress(good, warc.GZIP).replace(b"hello", b"hallo")
    press = zlib.compressobj(6, zlib.DEFLATED, warc.GZIP)
    for bad in (good[:-20], press.compress(changed) + press.flush()):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(bad)))


def test_nearest_vectors_against_all_pairs(spark, tmp_path):
    random = np.random.default_rng(3)
    vectors = [(i, random.normal(size=16).tolist()) for i in range(900)]
    odd = [(900, None), (901, [9.0]), (920, [0.0] * 16), (940, [float("nan")] * 16), (960, [None] * 16), (980, vectors[7][1])]
    spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").coalesce(1).write.parquet(str(tmp_path / "embeddings.parquet"))
    found, result = {}, neighbours.nearest_vectors(spark, str(tmp_path))
    assert result.count() == 20 * 46
    for r in result.collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    rows = vectors + odd[-1:]
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    hits = 0
    for q in np.flatnonzero(ids % 20 == 0):
        score = x @ x[q]
        score[q] = -np.inf
        hits += len(found[ids[q]] & set(ids[np.argsort(-score)[:20]]))
    assert set(found) == {i for i in ids if i % 20 == 0} and hits >= 0.9 * 20 * len(found)


def test_of_many_equal_vectors_the_smallest_ids_are_nearest(spark, tmp_path):
    random = np.random.default_rng(5)
    x = random.normal(size=(12000, 16))
    equal = random.permutation(12000)[:4000]
    x[equal] = x[equal[0]]
    ids = random.permutation(12000)
    rows = [(int(i), v.tolist()) for i, v in zip(ids, x)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = {}
    for r in neighbours.nearest_vectors(spark, str(tmp_path)).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    copies = sorted(ids[equal].tolist())
    asked = [i for i in copies if i % 20 == 0]
    hits = 0
    for query_id, near in found.items():
        theirs = [i for i in near if i in set(copies)]
        assert theirs == [i for i in copies if i != query_id][: len(theirs)]
        score = (x * x[ids == query_id]).sum(axis=1)
        score[ids == query_id] = -np.inf
        hits += len(set(near) & set(ids[np.lexsort((ids, -score))[:20]].tolist()))
    assert asked and hits >= 0.9 * 20 * len(found)


def test_fitting_makes_no_second_copy_of_the_rows():
    i, x = np.arange(5000, dtype=np.int32), np.ones(5000, np.float32)
    tracemalloc.start()
    try:
        weights = linear.fit_rows(((i, x, k % 2) for k in range(2000)), linear.Ftrl(epochs=1))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(weights) == (1 << linear.BITS) + 1
    assert peak < 120e6  # 2,000 copies would take 160 MB
