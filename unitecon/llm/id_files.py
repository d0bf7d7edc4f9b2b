"""Store tokenised documents in compressed files of token ids, and read them back.

A file holds sections, and a section whole documents: a table of their ids and lengths,
then their token ids end to end in blocks of the range coder in ``id_coder``.  Each
block carries its size and a checksum of its ids, so a damaged one is noticed.  Files
and the documents in them follow the order of the document ids.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unitecon.llm import id_coder, packing
from unitecon.llm.storage import stored
from unitecon.sources.files import file_system
from unitecon.sources.tables import table_path
from unitecon.sources.workspace import new_work_dir

MARK = b"IDS1"
HEAD = struct.Struct("<4sIIII")  # mark, documents, blocks, vocabulary, checksum of both tables
DOCUMENTS = np.dtype([("doc_id", "<i8"), ("known", "u1"), ("ids", "<u8")])
BLOCKS = np.dtype([("bytes", "<u4"), ("ids", "<u4"), ("crc32", "<u4")])
SECTION = 4096 * id_coder.BLOCK  # ids after which a section ends with its document


def section_bytes(doc_ids: list[int | None], texts: list[np.ndarray]) -> bytes:
    """A section of documents, given their ids and the token ids of each."""
    ids = np.concatenate(texts).astype("<u4")
    vocabulary = int(ids.max(initial=0)) + 1
    if vocabulary > id_coder.LARGEST:
        raise ValueError(f"token ids must be below {id_coder.LARGEST}, not {vocabulary - 1}")
    documents = np.array([(i or 0, i is not None, len(t)) for i, t in zip(doc_ids, texts)], DOCUMENTS)
    parts = [p for at in range(0, len(ids), SECTION) for p in id_coder.encode(ids[at : at + SECTION], vocabulary)]
    runs = [ids[at : at + id_coder.BLOCK] for at in range(0, len(ids), id_coder.BLOCK)]
    blocks = np.array([(len(p), len(r), crc32(r)) for p, r in zip(parts, runs)], BLOCKS)
    tables = documents.tobytes() + blocks.tobytes()
    return HEAD.pack(MARK, len(documents), len(blocks), vocabulary, crc32(tables)) + tables + b"".join(parts)


def read_sections(stream: BinaryIO) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    """Document ids and their token ids, section by section.

    A file that ends early or whose content does not match its checksums raises ValueError.
    """
    while head := stream.read(HEAD.size):
        if len(head) < HEAD.size or not head.startswith(MARK):
            raise ValueError("not a section of token ids")
        _, n_documents, n_blocks, vocabulary, check = HEAD.unpack(head)
        size = n_documents * DOCUMENTS.itemsize
        tables = stream.read(size + n_blocks * BLOCKS.itemsize)
        if crc32(tables) != check:
            raise ValueError("the tables of a section do not match their checksum")
        documents, blocks = np.frombuffer(tables[:size], DOCUMENTS), np.frombuffer(tables[size:], BLOCKS)
        found: list[np.ndarray] = []
        for first in range(0, n_blocks, SECTION // id_coder.BLOCK):
            some = blocks[first : first + SECTION // id_coder.BLOCK]
            parts = [stream.read(n) for n in some["bytes"].tolist()]
            for ids, block in zip(id_coder.decode(parts, some["ids"].tolist(), vocabulary), some):
                found.append(ids.astype("<u4"))
                if crc32(found[-1]) != block["crc32"]:
                    raise ValueError("a block does not match its checksum")
        doc_ids = [i if known else None for i, known in zip(documents["doc_id"].tolist(), documents["known"])]
        yield doc_ids, np.split(np.concatenate(found), np.cumsum(documents["ids"].astype(np.int64))[:-1])


def write_documents(documents: DataFrame, folder: str, tokenizer_file: str) -> DataFrame:
    """Write the token ids of every document to files in ``folder``.

    Returns (part, path, ids) per file; ``part`` gives the order of the files.  A null
    text is an empty one, and every document ends with ``packing.SEPARATOR``.  Documents
    without an id come first; those that share an id are ordered by text.  Each attempt
    of a task writes a file of its own name, and only those that succeed are listed, so
    a lost executor leaves no false file.
    """
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids: list[int | None] = []
        texts: list[np.ndarray] = []
        waiting = total = 0
        system, base = file_system(folder)
        system.create_dir(base, recursive=True)
        name = f"{uuid.uuid4().hex}.ids"
        with system.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in batches:
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                    doc_ids.append(doc_id)
                    texts.append(np.frombuffer(ids.as_py(), "<u4"))
                    waiting += len(texts[-1])
                    if waiting >= SECTION:
                        out.write(section_bytes(doc_ids, texts))
                        doc_ids, texts, waiting, total = [], [], 0, total + waiting
            if texts:
                out.write(section_bytes(doc_ids, texts))
        yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "path": [f"{folder}/{name}"], "ids": [total + waiting]})

    whole = packing.tokenize(ordered, tokenizer_file, capacity=2**62)
    return stored(whole.select("doc_id", "ids").mapInArrow(write, "part int, path string, ids long"), "id-files")


def read_documents(files: DataFrame) -> DataFrame:
    """(doc_id, start, ids) of every document in the files that ``write_documents`` lists.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    32-bit numbers.
    """
    before = F.sum("ids").over(Window.orderBy("part")) - F.col("ids")
    listed = files.select("path", before.alias("start")).repartition(max(1, min(files.count(), 10_000)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in ((r["path"], r["start"]) for batch in batches for r in batch.to_pylist()):
            system, name = file_system(path)
            with system.open_input_stream(name, compression=None) as stream:
                for doc_ids, texts in read_sections(stream):
                    ends = start + np.cumsum([len(t) for t in texts])
                    starts = np.concatenate([[start], ends[:-1]])
                    start = ends[-1]
                    yield pa.RecordBatch.from_pydict({"doc_id": pa.array(doc_ids, pa.int64()), "start": starts, "ids": pa.array([t.tobytes() for t in texts], pa.binary())})

    return listed.mapInArrow(read, "doc_id long, start long, ids binary")


def stored_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write every document's token ids, read the files back and list what they hold."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    files = write_documents(documents, new_work_dir(spark, "ids"), tokenizer_file or packing.default_tokenizer())
    length = (F.octet_length("ids") / 4).cast("long")
    return read_documents(files).select("doc_id", "start", length.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
