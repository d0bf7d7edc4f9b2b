"""Pack tokenised documents into as few fixed-length training sequences as possible.

Which pieces share a sequence depends only on their lengths, so the packing is
planned on the histogram of lengths (at most ``capacity`` numbers, whatever the
corpus size) and then carried out on the pieces in parallel:

1. The configuration linear program (how often to use each combination of lengths
   that fits a sequence) is solved approximately by multiplicative weights.  A length
   is worth its size times a weight, which grows while the length lags behind the
   others; knapsack dynamic programming finds the best combinations at these prices.
   Each round uses them for whole sequences only, so its steps are rounded at once.
2. Best-fit takes what no full combination covers any more, handling equal lengths and
   equal sequences in groups.
3. Every piece is numbered among those of its length, and its number leads to its
   sequence and offset.  Pieces are stored by length, so counts for each stored part
   give the numbers, and the token ids stay where they are.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unitecon.llm.words import slices
from unitecon.sources.tables import table_path
from unitecon.sources.workspace import new_work_dir

CAPACITY = 2048
SEPARATOR = 0
ROUNDS = 400
STEP = 0.5  # of what is left of a length, how much one round may place
RATE = 0.02  # how fast the weight of a lagging length grows
SPARE = 2  # tokens that a sequence of the linear program may leave empty
PARTS = 1 << 13  # for so many stored parts the counts are broadcast (16 bytes for each length of a part)

# A combination of lengths {length: how many}, and for how many sequences it is used.
Plan = list[tuple[dict[int, int], int]]

# How the tokenizer splits text before it merges bytes, written so that no match is tried twice.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def byte_ranks(tokenizer_file: str) -> dict[bytes, int]:
    """Token id of each byte string in a byte-level BPE ``tokenizer.json``.

    The file writes bytes as printable characters: the printable ones of Latin-1
    stand for themselves, the others follow from code point 256 on.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = json.load(f)["model"]["vocab"]
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    return {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if all(c in byte for c in token) and not token.startswith("<|")}


def added_tokens(tokenizer_file: str) -> list[str]:
    """Strings that the tokenizer turns into one id wherever they stand in a text."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return [token["content"] for token in json.load(f).get("added_tokens") or []]


def tokenize(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: doc_id, piece, start and ids (little-endian 32-bit numbers).

    A document is its tokens and a separator; a null text is only the separator.
    A document longer than ``capacity`` is cut so that all pieces but the first are
    full.  A text that holds the string of an added token is left to the tokenizer
    itself, which gives that string its single id; all others take a faster way.
    """
    context = documents.sparkSession.sparkContext
    ranks, added = context.broadcast(byte_ranks(tokenizer_file)), added_tokens(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = context.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken
        from tokenizers import Tokenizer

        coder = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        tokenizer = None

        def ids_of(text: str) -> np.ndarray | list[int]:
            nonlocal tokenizer
            if not any(token in text for token in added):
                return coder.encode_to_numpy(text, disallowed_special=())
            tokenizer = tokenizer or Tokenizer.from_str(definition.value)
            return tokenizer.encode(text, add_special_tokens=False).ids

        for batch in (b.slice(i, j - i) for b in batches for i, j in slices(b["text"])):
            out: tuple[list, ...] = ([], [], [], [])
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(ids_of(text.as_py() or ""), SEPARATOR).astype("<u4")
                first = len(ids) % capacity or capacity
                for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, end - capacity)
                    for column, value in zip(out, (doc_id, piece, start, ids[start:end].tobytes())):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out, (pa.int64(), pa.int32(), pa.int64(), pa.binary()))], ["doc_id", "piece", "start", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, piece int, start long, ids binary")


def best_choices(worth: np.ndarray) -> np.ndarray:
    """For each room, a length that the best filling of it holds (``worth`` by length);
    0 where the best filling leaves a place empty."""
    capacity = len(worth) - 1
    best, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        total = worth[1 : room + 1] + best[room - 1 :: -1][:room]
        k = int(total.argmax())
        if total[k] > best[room - 1]:
            best[room], choice[room] = total[k], k + 1
        else:
            best[room] = best[room - 1]
    return choice


def combination_with(length: int, choice: list[int]) -> dict[int, int] | None:
    """The best combination that holds ``length``, or None if it is not full."""
    found, room, spare = {length: 1}, len(choice) - 1 - length, SPARE
    while room > 0 and spare >= 0:
        other = choice[room]
        if other:
            found[other] = found.get(other, 0) + 1
        else:
            spare -= 1
        room -= other or 1
    return found if spare >= 0 else None


def linear_program(counts: np.ndarray, rounds: int = ROUNDS) -> tuple[Plan, np.ndarray]:
    """Combinations with the number of their sequences, and what is left of ``counts``."""
    left, weight = counts.copy(), np.ones(len(counts))
    used: dict[tuple, int] = {}
    for _ in range(rounds):
        lengths = np.flatnonzero(left)
        worth = np.full(len(counts), -np.inf)
        worth[lengths] = lengths * weight[lengths]
        choice, taken, scarce = best_choices(worth).tolist(), set(), set()
        for length in lengths[::-1].tolist():
            # Each length serves one combination a round, then the prices are set anew.
            combination = None if length in taken else combination_with(length, choice)
            if not combination or not taken.isdisjoint(combination):
                continue
            if lacking := [k for k, n in combination.items() if left[k] < n]:
                scarce.update(lacking)
                continue
            times = max(1, int(STEP * min(left[k] / n for k, n in combination.items())))
            key = tuple(sorted(combination.items(), reverse=True))
            used[key] = used.get(key, 0) + times
            for k, n in combination.items():
                left[k] -= n * times
            taken |= combination.keys()
        if not taken and not scarce:
            break
        share = left[lengths] / counts[lengths]
        weight[lengths] *= np.exp(RATE * (share - left.sum() / counts.sum()))
        weight[list(scarce)] *= np.exp(-RATE)
    return [(dict(key), times) for key, times in used.items()], left


def solve(counts: np.ndarray) -> Plan:
    """Every piece in a sequence: by the linear program, and by best-fit for the rest."""
    plan, left = linear_program(counts)
    return plan + best_fit(left)


def best_fit(counts: np.ndarray) -> Plan:
    """Longest first, each piece into the fullest sequence that still has room.

    Sequences of equal content are one group, so the work follows the number of
    different lengths, not of pieces.
    """
    capacity = len(counts) - 1
    open_: dict[int, list[tuple[dict[int, int], int]]] = {}
    for length in map(int, np.flatnonzero(counts)[::-1]):
        todo = int(counts[length])
        while todo:
            room = min((r for r in open_ if r >= length), default=None)
            if room is None:
                fit = capacity // length
                groups = [(fit, todo // fit), (todo % fit, 1)]
                for n, times in groups:
                    if n and times:
                        open_.setdefault(capacity - n * length, []).append(({length: n}, times))
                break
            held, times = open_[room].pop()
            fit = room // length
            n, take = (fit, min(times, todo // fit)) if todo >= fit else (todo, 1)
            if take < times:
                open_[room].append((held, times - take))
            if not open_[room]:
                del open_[room]
            open_.setdefault(room - n * length, []).append(({**held, length: n}, take))
            todo -= n * take
    return [group for groups in open_.values() for group in groups]


def slots(plan: Plan) -> np.ndarray:
    """Rows (length, first number, sequence, per sequence, offset), sorted: where the
    pieces of each length go, in the order of their numbers."""
    rows, sequence, given = [], 0, {}
    for combination, times in plan:
        offset = 0
        for length, n in combination.items():
            rows.append((length, given.get(length, 0), sequence, n, offset))
            given[length] = given.get(length, 0) + n * times
            offset += n * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``sequence_id`` and ``offset`` added to rows that have a ``length`` of 1 to
    ``capacity``; columns of these names are replaced.

    The rows are stored once, since the histogram and the result both read them.
    Each part is sorted by length first: what its row numbers lack to be numbers within
    a length is then the same for all rows of that part and length.
    """
    spark = pieces.sparkSession
    folder = new_work_dir(spark, "packing")
    keep = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    numbered = pieces.select(*keep).sortWithinPartitions("length")
    numbered.select(*keep, F.spark_partition_id().alias("__part"), F.monotonically_increasing_id().alias("__row")).write.option("compression", "zstd").parquet(folder)
    stored = spark.read.parquet(folder)

    per_part = stored.groupBy("length", "__part").agg(F.count("*").alias("n"), F.min("__row").alias("first"))
    histogram = per_part.groupBy("length").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(capacity + 1, np.int64)
    counts[histogram["length"].to_numpy(int)] = histogram["n"]
    where = spark.sparkContext.broadcast(slots(solve(counts)))

    before = F.sum("n").over(Window.partitionBy("length").orderBy("__part")) - F.col("n")
    shifts = per_part.select("__part", F.struct("length", before - F.col("first")).alias("shift"))
    shifts = shifts.groupBy("__part").agg(F.map_from_entries(F.collect_list("shift")).alias("__shifts"))
    ranked = stored.join(F.broadcast(shifts) if len(stored.inputFiles()) <= PARTS else shifts, "__part")
    ranked = ranked.select(*keep, (F.col("__row") + F.element_at("__shifts", F.col("length"))).alias("__number"))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = where.value
        for batch in batches:
            length, number = (batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "__number"))
            # One sorted key: numbers stay below 2**50, lengths take the bits above.
            row = table[np.searchsorted((table[:, 0] << 50) + table[:, 1], (length << 50) + number, "right") - 1]
            nth = number - row[:, 1]
            found = (row[:, 2] + nth // row[:, 3], row[:, 4] + nth % row[:, 3] * length)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, found)], [*keep, "sequence_id", "offset"])

    schema = ranked.select(*keep, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return ranked.mapInArrow(assign, schema)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every piece of every document with its sequence, its ids given as a checksum."""
    pieces = tokenize(spark.read.parquet(table_path(data_dir, "documents")), tokenizer_file or default_tokenizer())
    length = (F.octet_length("ids") / 4).cast("long")
    return pack(pieces.select("doc_id", "piece", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32")))
