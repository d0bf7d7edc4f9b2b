"""Token id files, vector codes and whitening against plain versions on small rows."""

import io
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from unitecon.llm import id_coder, id_files, vector_codes, whitening


@pytest.fixture(scope="module")
def vectors(spark, tmp_path_factory):
    """Vectors with odd rows among them, stored with a column of a clashing name."""
    random = np.random.default_rng(7)
    rows = [(int(i), random.normal(size=16).tolist(), int(i % 3)) for i in random.permutation(400)]
    rows += [(400, None, 1), (401, [None] * 16, 1), (402, [float("nan")] * 16, None), (403, [1.0] * 4, 2), (404, [], 2)]
    rows += [(405, rows[0][1], None), (405, rows[1][1], None), (None, rows[2][1], 0)]
    path = str(tmp_path_factory.mktemp("vectors") / "embeddings.parquet")
    schema = "vec_id long, embedding array<double>, label int"
    spark.createDataFrame(rows, schema).withColumn("code", F.lit("x")).repartition(3).write.parquet(path)
    kept = [(i, v, label) for i, v, label in rows if v and len(v) == 16 and all(c is not None and np.isfinite(c) for c in v)]
    return os.path.dirname(path), sorted(kept, key=lambda r: (r[0] is None, r[0] or 0, np.floor(np.array(r[1]) * 4096).astype("<i4").tobytes()))


@pytest.mark.parametrize("size", [0, 1, 63, 5000])
def test_blocks_of_ids_decode_alone_and_together(size):
    random = np.random.default_rng(size)
    ids = np.minimum(random.pareto(0.5, size) * 20, 60000).astype(np.int64)
    ids[size // 3 : size // 2] = 7
    parts = id_coder.encode(ids, 60001, 64)
    sizes = [min(64, size - at) for at in range(0, size, 64)]
    assert np.array_equal(np.concatenate([[], *id_coder.decode(parts, sizes, 60001)]), ids)
    for k in range(0, len(parts), 20):
        assert np.array_equal(id_coder.decode(parts[k : k + 1], sizes[k : k + 1], 60001)[0], ids[k * 64 : k * 64 + sizes[k]])


def test_repeated_ids_take_less_room():
    once = np.random.default_rng(1).integers(0, 50000, 200)
    assert len(id_coder.encode(np.tile(once, 10), 50000)[0]) < 0.4 * len(id_coder.encode(np.random.default_rng(2).integers(0, 50000, 2000), 50000)[0])


def test_ids_of_the_whole_range_survive():
    ids = np.array([id_coder.LARGEST - 1, 0, 1, id_coder.LARGEST // 2] * 9)
    assert np.array_equal(id_coder.decode(id_coder.encode(ids, id_coder.LARGEST), [36], id_coder.LARGEST)[0], ids)
    with pytest.raises(ValueError):
        id_files.section_bytes([1], [np.array([id_coder.LARGEST], "<u4")])


def test_a_damaged_id_file_is_refused():
    good = id_files.section_bytes([5, None], [np.arange(300, dtype="<u4"), np.zeros(1, "<u4")])
    (doc_ids, texts), again = id_files.read_sections(io.BytesIO(good + good))
    assert doc_ids == again[0] == [5, None] and [len(t) for t in texts] == [300, 1]
    for at in (2, 20, 30, len(good) - 150):
        bad = bytearray(good)
        bad[at] ^= 64
        with pytest.raises(ValueError):
            list(id_files.read_sections(io.BytesIO(bytes(bad))))
    with pytest.raises(ValueError):
        list(id_files.read_sections(io.BytesIO(good[:10])))


def test_id_files_keep_every_document_in_order(spark, documents, tokenizers, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(tokenizers, "byte_bpe_50k.json")
    reference = Tokenizer.from_file(file)
    files = id_files.write_documents(documents.repartition(3), str(tmp_path / "ids"), file)
    found = id_files.read_documents(files).orderBy("start").collect()
    rows = sorted(documents.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    start = 0
    for got, row in zip(found, rows, strict=True):
        ids = [*reference.encode(row.text or "", add_special_tokens=False).ids, 0]
        assert (got.doc_id, got.start, np.frombuffer(got.ids, "<u4").tolist()) == (row.doc_id, start, ids)
        start += len(ids)


def test_id_files_of_no_documents(spark, documents, tokenizers, tmp_path):
    documents.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert id_files.stored_documents(spark, str(tmp_path)).count() == 0


def test_stored_documents_give_checksums(spark, documents, tmp_path):
    documents.where("doc_id = 4").write.parquet(str(tmp_path / "documents.parquet"))
    (row,) = id_files.stored_documents(spark, str(tmp_path)).collect()
    assert (row.doc_id, row.start, row.n_tokens) == (4, 0, 2)  # "one" and the end
    assert row.ids_crc32 == zlib.crc32(np.array([505, 0], "<u4"))


def test_codes_equal_those_of_full_scans(spark, vectors):
    folder, rows = vectors
    x = np.floor(np.array([v for _, v, _ in rows]) * 4096).astype(int).reshape(-1, 8, 2)
    book = x[:16].transpose(1, 0, 2).copy()
    for k in range(7):
        far = ((x[:, :, None] - book[None]) ** 2).sum(-1)
        code = far.argmin(-1)
        for p, e in np.ndindex(8, 16) if k < 6 else ():
            if (code[:, p] == e).any():
                book[p, e] = x[code[:, p] == e, p].sum(0) // (code[:, p] == e).sum()
    error = far.min(-1).sum(-1)
    labels = [label for _, _, label in rows]
    expected = [(i, "".join(f"{c:02x}" for c in cs), e, sum(o for o, other in zip(error, labels) if other == label)) for (i, _, label), cs, e in zip(rows, code, error)]
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    found = [tuple(r)[:4] for r in vector_codes.compressed_vectors(spark, folder).collect()]
    assert sorted(found, key=key) == sorted(expected, key=key)


def test_reassigning_looks_only_where_it_must():
    random = np.random.default_rng(4)
    parts, entries = random.integers(-4, 5, (500, 2)), random.integers(-4, 5, (9, 2))  # many ties
    codes, far = np.zeros(500, int), np.zeros(500, int)
    moved = np.ones(9, bool)
    for _ in range(20):
        vector_codes.reassign(parts, codes, far, entries, moved)
        every = vector_codes.distances(parts, entries)
        assert np.array_equal(codes, every.argmin(axis=1)) and np.array_equal(far, every.min(axis=1))
        new = np.where(random.random((9, 1)) < 0.3, random.integers(-4, 5, (9, 2)), entries)
        moved, entries = (new != entries).any(axis=1), new


def test_bit_planes_give_exact_products():
    random = np.random.default_rng(6)
    for x in (random.integers(-50, 50, (130, 5)), random.integers(0, 2**50, (70, 3)), np.full((3, 2), 9)):
        assert (whitening.products(x) == x.astype(object).T @ x.astype(object)).all()


def test_whitened_vectors_are_uncorrelated(spark, vectors):
    folder, rows = vectors
    found = whitening.whitened_vectors(spark, folder).collect()
    assert len(found) == 16 * len(rows) and {r.n for r in found} == {len(rows)} and found[0].identity_error < 1e-9
    x = np.floor(np.array([v for _, v, _ in rows]) * 64).astype(int)
    variance, direction = np.linalg.eigh(np.cov(x.T, bias=True))
    by_id = {}
    for r in found:
        by_id.setdefault((r.vec_id, r.deviation), [None] * 16)[r.component - 1] = r
    for (i, _, _), v in zip(rows, x):
        mine = by_id[i, int(((len(x) * v - x.sum(0)) ** 2).sum())]
        expected = (v - x.mean(0)) @ direction / np.sqrt(variance)
        assert np.allclose(np.abs([r.whitened for r in mine]), np.abs(expected[::-1]), atol=1e-8)
        assert np.allclose([r.explained for r in mine], variance[::-1] / variance.sum())


def test_few_or_no_vectors(spark, tmp_path):
    schema = "vec_id long, embedding array<float>, label int"
    for name, rows in (("none", []), ("bad", [(1, None, 1)]), ("equal", [(1, [0.5] * 8, 1), (2, [0.5] * 8, None)])):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / name / "embeddings.parquet"))
        codes = vector_codes.compressed_vectors(spark, str(tmp_path / name)).collect()
        white = whitening.whitened_vectors(spark, str(tmp_path / name)).collect()
        if name == "equal":
            assert {(r.code, r.error, r.label_error) for r in codes} == {("00" * 8, 0, 0)}
            assert len(white) == 16 and all(r.whitened is None and r.explained is None and r.deviation == 0 for r in white)
        else:
            assert codes == white == []
