"""Packing of tokenized documents into training sequences of one length.

Each sequence is filled with the set of pieces whose total length comes closest to its
capacity (minimum bin slack). Reachable totals are the set bits of one integer, so adding a
piece is a shift and an or. Walking back through the sums gives how many pieces of each length to
take. Documents longer than a sequence are first cut into full ones and a remainder.

Tasks pack the documents they read, a bounded number of tokens at a time, and carry over what
does not fill a sequence yet. Nothing is shuffled, and a task that is repeated packs the same way.
"""

from __future__ import annotations

import json
import os
from bisect import insort
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadcast.llm.batches import bounded_batches
from leadcast.llm.byte_bpe import PATTERN

CAPACITY = 1024
END_OF_DOCUMENT = 0
VOCABULARY = "byte_bpe_50k.json"

#: Tokens that a task holds before it packs them.
TOKENS_AT_ONCE = 2_000_000

PIECES = ("id bigint, start bigint, length bigint, tokens binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")
_SCHEMA = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("tokens", pa.binary()),
                     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE vocabulary in ``tokenizers`` JSON, without special tokens.

    Such files write each byte as one printable character: Latin-1 letters and marks stand for
    themselves, the other bytes for U+0100 and up, in order.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    content = json.loads(Path(path).read_text(encoding="utf-8"))
    special = {t["content"] for t in content["added_tokens"]}
    return {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}


def closest_fill(counts: dict[int, int], capacity: int, longest_first: Iterable[int] | None = None) -> dict[int, int]:
    """How many pieces of each length to take for the largest total within ``capacity``.

    Long pieces are offered first, and the walk back prefers totals that need none of the
    short ones, so that those stay for later sequences.
    """
    full = (1 << capacity + 1) - 1
    reach, steps = 1, []
    for length in longest_first or sorted(counts, reverse=True):
        left, take = min(counts[length], capacity // length), 1
        while left and not reach >> capacity:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= reach << length * take & full
            left, take = left - take, take * 2
        if reach >> capacity:
            break
    total, taken = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            taken[length] = taken.get(length, 0) + take
    return taken


class _Packer:
    """Packs the documents of one task; sequence ids count up from ``first``."""

    def __init__(self, capacity: int, first: int):
        self.capacity, self.next = capacity, first
        self.open: dict[int, list[tuple]] = {}  # remainders (id, start, tokens, tokens of the document) by length
        self.counts: dict[int, int] = {}
        self.lengths: list[int] = []  # of the open remainders, ascending
        self.left = 0  # tokens in them

    def add(self, doc_id: int, tokens: np.ndarray) -> Iterator[tuple]:
        """Cut off full sequences and keep the remainder for later."""
        rest = len(tokens) % self.capacity
        cut = len(tokens) - rest
        for start in range(0, cut, self.capacity):
            yield from self._sequence([(doc_id, start, tokens[start:start + self.capacity], len(tokens))])
        if rest:
            if rest not in self.open:
                self.open[rest], self.counts[rest] = [], 0
                insort(self.lengths, rest)
            self.open[rest].append((doc_id, cut, tokens[cut:], len(tokens)))
            self.counts[rest] += 1
            self.left += rest

    def _sequence(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, tokens, total in pieces:
            yield doc_id, start, len(tokens), tokens.tobytes(), total, self.next, offset
            offset += len(tokens)
        self.next += 1

    def pack(self, last: bool = False) -> Iterator[tuple]:
        """Fill sequences as long as the open remainders can fill one exactly.

        What cannot waits for the next documents. After the last one, or if too much waits, it is cut.
        """
        while self.open:
            taken = closest_fill(self.counts, self.capacity, reversed(self.lengths))
            if sum(length * n for length, n in taken.items()) < self.capacity:
                if last or self.left > TOKENS_AT_ONCE:
                    yield from self._cut()
                return
            yield from self._sequence([self._take(length) for length, n in taken.items() for _ in range(n)])

    def _take(self, length: int) -> tuple:
        piece = self.open[length].pop()
        self.counts[length] -= 1
        self.left -= length
        if not self.counts[length]:
            del self.open[length], self.counts[length]
            self.lengths.remove(length)
        return piece

    def _cut(self) -> Iterator[tuple]:
        """Cut the open remainders to fill whole sequences, then ones whose lengths are powers of two."""
        room, sequence = 0, []
        while self.lengths:
            doc_id, start, tokens, total = self._take(self.lengths[-1])
            left = self.left + len(tokens)
            while len(tokens):
                room = room or min(self.capacity, 1 << left.bit_length() - 1)
                part, tokens = tokens[:room], tokens[room:]
                sequence.append((doc_id, start, part, total))
                start, room, left = start + len(part), room - len(part), left - len(part)
                if not room:
                    yield from self._sequence(sequence)
                    sequence = []


def pack_documents(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: its document, place there, token ids (little-endian 32-bit) and place in a sequence.

    Every document ends with token 0, so an empty or null text is one token long. ``capacity``
    must be a power of two. Sequences shorter than it have a power of two as length too and
    need no padding. Other columns of ``docs`` are ignored; repeated or null ids stay as they are.
    """
    if capacity < 1 or capacity & capacity - 1:
        raise ValueError(f"capacity must be a power of two, not {capacity}")
    spark = docs.sparkSession
    bounded_batches(spark)
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(vocabulary_file))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tiktoken.Encoding("pack", pat_str=PATTERN, mergeable_ranks=vocabulary.value,
                                   special_tokens={}).encode_ordinary
        packer = _Packer(capacity, TaskContext.get().partitionId() << 40)
        rows: list[tuple] = []
        held = 0

        def batch() -> pa.RecordBatch:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), _SCHEMA)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, schema=_SCHEMA)

        for texts in batches:
            for doc_id, text in zip(texts.column(0).to_pylist(), texts.column(1)):
                tokens = np.array([*encode(text.as_py() or ""), END_OF_DOCUMENT], "<u4")
                rows.extend(packer.add(doc_id, tokens))
                held += len(tokens)
                if held > TOKENS_AT_ONCE:
                    rows.extend(packer.pack())
                    held = 0
                    yield batch()
        rows.extend(packer.pack(last=True))
        if rows:
            yield batch()

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(task, PIECES)


def packed_pieces(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Packed pieces of documents, with a checksum in place of their tokens."""
    return pack_documents(docs, vocabulary_file).select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def pack_all_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack every document into sequences of 1024 tokens.

    ``tokenizer_dir`` holds the vocabulary and defaults to the folder that TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return packed_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.path.join(folder, VOCABULARY))
