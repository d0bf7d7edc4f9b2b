import os

import pytest

# Rows as a careless crawl might give them, all made up for the tests.
SENTENCE = "the quick brown fox jumps over the lazy dog while a patient cat watches from the old wooden fence near the river "


@pytest.fixture(scope="session")
def odd_texts() -> list:
    long = " ".join(f"w{i}" for i in range(9000))
    near = SENTENCE * 3 + "and then it all ends here for good tonight"
    return [None, "", " \n\t ", "one", SENTENCE * 5, SENTENCE * 5, near, near.replace("patient", "sleepy", 1), long, long + " end", "aaaa" * 300, "Größe 🙂 " * 80]


@pytest.fixture(scope="session")
def documents(spark, odd_texts, tmp_path_factory):
    """The odd texts as a stored table with a null and a repeated id and clashing column names."""
    ids = [1, 2, 3, 4, 5, 5, 7, 8, None, 10, 11, 12]
    path = str(tmp_path_factory.mktemp("documents") / "documents.parquet")
    rows = [(i, t, 0.5, "x", k) for k, (i, t) in enumerate(zip(ids, odd_texts))]
    spark.createDataFrame(rows, "doc_id long, text string, score double, label string, n long").coalesce(2).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
