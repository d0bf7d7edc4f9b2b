"""Toxic text: logistic regression on hashed word n-grams and skip-grams.

A feature counts once per text, whatever the text's length, because a few
abusive words make a long text toxic.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from unitecon.llm.linear import Features, Ftrl, scored_with_fold
from unitecon.llm.words import grams, inside_text, utf8, word_hashes

# Words also count by their first bytes, so that all inflected forms of an abusive
# word share evidence.
STEMS = (4, 5, 7)
SETTINGS = Ftrl(alpha=1.0, l1=0.055, l2=0.1, epochs=4)
THRESHOLD = 0.7


def find(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, word pairs, and pairs with one word between them; letter case and punctuation are ignored."""
    text = utf8(texts)
    words, _, counts = word_hashes(*text, as_="plain")
    stems = [(word_hashes(*text, as_="plain", most=k)[0], 1, 0) for k in STEMS]
    rows, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for source, n, skip in (*stems, (words, 1, 0), (words, 2, 0), (words, 2, 1)):
        h = grams(source, n, skip)
        owner = inside_text(counts, n + skip, len(h))
        rows.append(owner[owner >= 0])
        hashes.append(h[owner >= 0])
    return np.concatenate(rows), np.concatenate(hashes), np.diff(counts)


FEATURES = Features(find, lambda count, words: np.ones(len(count)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, held_out, score (1: toxic) and predicted for every document."""
    return scored_with_fold(spark, data_dir, "toxic", 3, 1, THRESHOLD, FEATURES, SETTINGS)
