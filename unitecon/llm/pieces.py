"""Encode text to SentencePiece ids and back.

The best segmentation maximises the sum of the pieces' scores in the model file.
A Viterbi search runs along the text and keeps only the positions that a piece may
still start from or end at, which is at most the longest piece.  As soon as every
surviving path passes through one boundary, the ids before it are final and leave
the window, so a text of any length is encoded in constant memory.  Only where paths
never meet, as in a long run of one character, the window lasts as long as the run.

If no piece spans two words, words are searched one by one, and the short ones, which
come again and again, are looked up.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitecon.llm.words import slices
from unitecon.sources.tables import table_path

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
PART = 256
REMEMBERED = 500_000
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall


class Pieces:
    """Vocabulary of a SentencePiece model with byte fallback."""

    def __init__(self, model: bytes):
        import sentencepiece

        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(source.get_piece_size())
        normal = [i for i in every if not (source.is_control(i) or source.is_unknown(i) or source.is_byte(i) or source.is_unused(i))]
        self.score = {source.id_to_piece(i): (source.get_score(i), i) for i in normal}
        self.piece = {i: source.id_to_piece(i) for i in normal}
        self.byte = {int(source.id_to_piece(i)[3:5], 16): i for i in every if source.is_byte(i)}
        self.value = {i: b for b, i in self.byte.items()}
        self.longest = max(map(len, self.score))
        self.unknown = min(s for s, _ in self.score.values()) - UNKNOWN_PENALTY
        # A search goes from character to character: each leads to the next ones, the score
        # of the piece that ends there (or -inf) and its id.
        following: dict[str, dict] = {"": {}}
        for piece in sorted(self.score):
            for k in range(1, len(piece) + 1):
                if piece[:k] not in following:
                    following[piece[:k]] = {}
                    following[piece[: k - 1]][piece[k - 1]] = (following[piece[:k]], *self.score.get(piece[:k], (-inf, -1)))
        self.first = following[""]
        # Usually no piece has a space after another character.  Then every word
        # start is a boundary of all paths, and words can be remembered.
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in self.score)
        self.bytes_of = {i: p.replace(SPACE, " ").encode() for i, p in self.piece.items()} | {i: bytes([b]) for i, b in self.value.items()}
        self.words = _Words(self)

    def _search(self, window: str, at: int, until: int, best: list[float], back: list[tuple[int, int]]) -> None:
        """Extend the best paths by every piece that starts from ``at`` up to ``until``."""
        first, unknown, longest = self.first, self.unknown, self.longest
        for start in range(at, until):
            sofar, after, end = best[start], first, start
            for character in window[start : start + longest]:
                if character not in after:
                    break
                after, score, piece = after[character]
                end += 1
                if sofar + score > best[end]:
                    best[end], back[end] = sofar + score, (start, piece)
            if sofar + unknown > best[start + 1]:
                best[start + 1], back[start + 1] = sofar + unknown, (start, -1)

    def stream(self, parts: Iterable[str]) -> Iterator[list[int]]:
        """Ids of a text that comes in parts, in runs that are final when they come."""
        window, at = "", 0  # the text since the last final boundary, and how far it is searched
        best: list[float] = [0.0]  # score of the best path to each boundary
        back: list[tuple[int, int]] = [(0, 0)]  # where its last piece starts, and the piece
        retry = 0  # after a vain look for a final boundary, the size from which the next one pays
        more, parts = True, iter(parts)
        while more:
            part = next(parts, None)
            more = part is not None
            window += part or ""
            size = len(window)
            best += [-inf] * (size + 1 - len(best))
            back += [(0, 0)] * (size + 1 - len(back))
            until = size if not more else max(at, size - self.longest)
            self._search(window, at, until, best, back)
            at = until
            final = 0 if more else size
            if more and size >= retry:
                final = self._meeting(back, best, at)
                retry = 0 if final else 2 * size
            if final:
                yield self._path(window, back, final)
                window, at, base = window[final:], at - final, best[final]
                best = [b - base for b in best[final:]]
                back = [(start - final, piece) for start, piece in back[final:]]

    def _meeting(self, back: list, best: list, at: int) -> int:
        """The last boundary that the best paths to all boundaries still in play share."""
        live = {at} | {end for end in range(at, len(best)) if best[end] > -inf}
        while len(live) > 1:
            last = max(live)
            live.remove(last)
            live.add(back[last][0])
        return live.pop()

    def _path(self, window: str, back: list, end: int) -> list[int]:
        ids: list[int] = []
        while end > 0:
            start, piece = back[end]
            if piece >= 0:
                ids.append(piece)
            else:
                ids += [self.byte[b] for b in reversed(window[start:end].encode("utf-8", "surrogatepass"))]
            end = start
        return ids[::-1]

    def _streamed(self, text: str, start: int, end: int) -> list[int]:
        parts = (text[k : min(k + PART, end)] for k in range(start, end, PART))
        return [i for run in self.stream(parts) for i in run]

    def _word(self, word: str) -> list[int]:
        """Ids of a word, searched whole unless it is longer than a part of a stream."""
        size = len(word)
        if size > PART:
            return self._streamed(word, 0, size)
        back = [(0, 0)] * (size + 1)
        self._search(word, 0, size, [0.0] + [-inf] * size, back)
        return self._path(word, back, size)

    def encode_to_array(self, text: str) -> np.ndarray:
        """Ids of a text as 32-bit numbers; an empty text has none."""
        if not text:
            return np.zeros(0, "<i4")
        text = SPACE + text.replace(" ", SPACE)
        if not self.by_word:
            return np.array(self._streamed(text, 0, len(text)), "<i4")
        return np.frombuffer(b"".join(map(self.words.__getitem__, WORD(text))), "<i4")

    def encode(self, text: str) -> list[int]:
        return self.encode_to_array(text).tolist()

    def decode(self, ids: Iterable[int]) -> str:
        """The text that gives these ids."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")[1:]


class _Words(dict):
    """Ids of each word, as the bytes of 32-bit numbers; short words are remembered."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces = pieces

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.pieces._word(word), "<i4").tobytes()
        if len(word) <= 40:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids


@lru_cache(maxsize=1)
def vocabulary(model: bytes) -> Pieces:
    """The vocabulary of a model, kept with the words it remembers for later tasks of a worker."""
    return Pieces(model)


def encode_texts(documents: DataFrame, model_file: str) -> DataFrame:
    """doc_id, ids, and whether decoding the ids gives the text back.

    A null text has no ids.  Texts that hold the model's own space mark come back
    with a plain space in its place, and so do not match.
    """
    with open(model_file, "rb") as f:
        model = documents.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model.value)
        for batch in batches:
            for a, b in slices(batch["text"]):
                texts = [t or "" for t in batch["text"][a:b].to_pylist()]
                ids = [pieces.encode_to_array(t) for t in texts]
                same = [pieces.decode(i.tolist()) == t for i, t in zip(ids, texts)]
                lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)]).astype(np.int32), np.concatenate(ids))
                yield pa.RecordBatch.from_arrays([batch["doc_id"][a:b], lists, pa.array(same)], ["doc_id", "ids", "restored"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>, restored boolean")


def encoded_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """The SentencePiece ids of every document."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = encode_texts(spark.read.parquet(table_path(data_dir, "documents")), model_file)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", "restored")
