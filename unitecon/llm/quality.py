"""Text quality: logistic regression on hashed word n-grams.

Besides the words themselves, the n-grams run over each word's *shape* (capitals,
small letters, digits and symbols, repeats shortened), since junk text shows in how
words are written and repeated more than in which words occur.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from unitecon.llm.linear import Features, Ftrl, scored_with_fold
from unitecon.llm.words import U64, grams, inside_text, mix, utf8, word_hashes

SETTINGS = Ftrl(alpha=0.5, l1=0.0036, l2=0.1, epochs=5)
THRESHOLD = 0.3

# Bit of each byte's class: small letter (or beyond ASCII), capital, digit, and
# one bit for each group of symbols.
_CLASS = np.full(256, 1, np.uint16)
_CLASS[65:91] = 2
_CLASS[48:58] = 4
for _bit, _marks in enumerate((b".,;:'\"()-", b"!?", b"#*$%&", b"|<>{}[]=/\\_~^@+"), 3):
    _CLASS[list(_marks)] = 1 << _bit


def find(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-grams of words (1, 2) and of word shapes (1 to 3)."""
    body, at = utf8(texts)
    words, starts, counts = word_hashes(body, at)
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, U64), np.diff(counts)
    shape = np.bitwise_or.reduceat(np.where(body <= 32, 0, _CLASS[body]), starts).astype(U64)
    same = np.zeros(len(words), U64)
    same[1:] = words[1:] == words[:-1]
    shape = mix(shape * U64(2) + same + U64(977))
    rows, hashes = [], []
    for source, lengths in ((words, (1, 2)), (shape, (1, 2, 3))):
        for n in lengths:
            h = grams(source, n)
            owner = inside_text(counts, n, len(h))
            rows.append(owner[owner >= 0])
            hashes.append(h[owner >= 0])
    return np.concatenate(rows), np.concatenate(hashes), np.diff(counts)


def share(count: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A feature weighs by its share of the text, so length alone decides nothing."""
    return 4 * np.sqrt(count / words)


FEATURES = Features(find, share)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, held_out, score (1: good text) and predicted for every document."""
    return scored_with_fold(spark, data_dir, "quality", 5, 0, THRESHOLD, FEATURES, SETTINGS)
