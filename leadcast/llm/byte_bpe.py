"""Byte-level BPE encoding and decoding with a public rank file.

A text is split into pre-tokens by the vocabulary's pattern. Each one is looked up in two
tiers. A minimal perfect hash over the vocabulary answers pre-tokens that are tokens
themselves. The others start as single bytes in a linked list, and a heap of neighbouring
pairs merges the lowest rank first. Words repeat, so each task remembers those it has met.

The vocabulary file is a parameter. The driver reads it, and the tasks get it as a broadcast
of about 2 MB.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import cached_property
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadcast.llm.batches import bounded_batches, list_array

#: Split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

#: Words that a task remembers before it starts afresh: about 120 MB, and 210 MB at most.
REMEMBERED_WORDS = 600_000
#: Longer parts, such as texts without blanks, are encoded each time.
LONGEST_REMEMBERED = 24

_MASK = (1 << 64) - 1
_MIX = 0x9E3779B97F4A7C15
#: A blank before white space: only there can a word's tokens depend on the word before it.
_BLANK_RUN = re.compile(r" (?:\s|$)")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a ``.tiktoken`` file (base64 token and rank in each line)."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class MinimalPerfectHash:
    """Hash and displace: n keys fill n slots, each key its own.

    A key's hash picks a bucket; the bucket's stored displacement is mixed into the hash to
    give the slot. Displacements are searched for large buckets first, while most slots are free.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.buckets = max(1, self.size // 2)
        hashes = np.array([xxhash.xxh64_intdigest(k) for k in keys], np.uint64)
        if len(np.unique(hashes)) != self.size:
            raise ValueError("repeated keys")
        self.slots = np.zeros(self.size, np.int64)  # slot -> index of its key
        displacements = np.zeros(self.buckets, np.int64)
        bucket = (hashes % np.uint64(self.buckets)).astype(np.int64) if self.size else np.zeros(0, np.int64)
        order = np.argsort(bucket, kind="stable")
        counts = np.bincount(bucket, minlength=self.buckets)
        starts = np.cumsum(counts) - counts
        free = np.ones(self.size, bool)
        for b in np.argsort(-counts, kind="stable"):
            if not counts[b]:
                break
            members = order[starts[b]:starts[b] + counts[b]]
            first = 0
            while True:
                tries = np.arange(first, first + 256)
                at = self._slots(hashes[members][:, None], tries[None, :])
                good = free[at].all(axis=0)
                for i in range(len(members)):
                    for j in range(i):
                        good &= at[i] != at[j]
                if good.any():
                    t = int(np.argmax(good))
                    displacements[b] = tries[t]
                    self.slots[at[:, t]] = members
                    free[at[:, t]] = False
                    break
                first += 256
        self.displacements = displacements.tolist()

    def _slots(self, hashes: np.ndarray, displacement: np.ndarray) -> np.ndarray:
        mixed = (hashes ^ (displacement.astype(np.uint64) + np.uint64(1))) * np.uint64(_MIX)
        return ((mixed >> np.uint64(32)) % np.uint64(self.size)).astype(np.int64)

    def slot(self, key: bytes) -> int:
        """The slot of a key; any other string gets an arbitrary slot, so compare what it holds."""
        h = xxhash.xxh64_intdigest(key)
        d = self.displacements[h % self.buckets]
        return (((h ^ (d + 1)) * _MIX & _MASK) >> 32) % self.size


class _Words(dict):
    """Ids (little-endian 32-bit) of text parts, encoded when first asked for. Long parts are not kept."""

    def __init__(self, encode, lead: str):
        super().__init__()
        self.encode, self.lead = encode, lead

    def __missing__(self, part: str) -> bytes:
        ids = self.encode(part, self.lead)
        if len(part) <= LONGEST_REMEMBERED:
            self[part] = ids
        return ids


class ByteBPE:
    """Encoder and decoder of one rank table (token bytes -> id, where lower ids merge first)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.tokens, self.ids = list(ranks), list(ranks.values())
        self.pattern = pattern
        self.whole = MinimalPerfectHash(self.tokens)
        self.byte_ids = [ranks[bytes([b])] for b in range(256)]
        self.shift = max(self.ids).bit_length()
        self.pairs = {ranks[t[:i]] << self.shift | ranks[t[i:]]: r for t, r in ranks.items()
                      for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("_split", "_by_slot", "_words", "_blob")}

    @cached_property
    def _split(self):
        return regex.compile(self.pattern).findall

    @cached_property
    def _by_slot(self) -> list[tuple[bytes, int]]:
        return [(self.tokens[k], self.ids[k]) for k in self.whole.slots.tolist()]

    @cached_property
    def _words(self) -> tuple[_Words, _Words]:
        return _Words(self._encode_part, ""), _Words(self._encode_part, " ")

    @cached_property
    def _blob(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths, starts = np.zeros((2, max(self.ids) + 1), np.int64)
        at = 0
        for token, i in zip(self.tokens, self.ids):
            starts[i], lengths[i] = at, len(token)
            at += len(token)
        return np.frombuffer(b"".join(self.tokens), np.uint8), starts, lengths

    def encode_pretoken(self, piece: bytes) -> list[int]:
        token, i = self._by_slot[self.whole.slot(piece)]
        return [i] if token == piece else self._merge(piece)

    def _merge(self, piece: bytes) -> list[int]:
        """Merge the neighbouring pair of the lowest rank (then the leftmost) until none is left."""
        pair, shift = self.pairs.get, self.shift
        ids = [self.byte_ids[b] for b in piece]
        n = len(ids)
        heap = [r << 32 | i for i in range(n - 1) if (r := pair(ids[i] << shift | ids[i + 1])) is not None]
        heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while heap:
            entry = heappop(heap)
            rank, i = entry >> 32, entry & 0xFFFFFFFF
            j = after[i]
            if ids[i] < 0 or j >= n or pair(ids[i] << shift | ids[j]) != rank:
                continue  # one of the two has merged since
            ids[i], ids[j] = rank, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := pair(rank << shift | ids[k])) is not None:
                    heappush(heap, r << 32 | i)
            if (k := before[i]) >= 0 and (r := pair(ids[k] << shift | rank)) is not None:
                heappush(heap, r << 32 | k)
        return [i for i in ids if i >= 0]

    def _encode_part(self, part: str, lead: str) -> bytes:
        pieces = [lead + part] if part.isalpha() else self._split(lead + part)
        if len(pieces) == 1:
            return array("I", self.encode_pretoken(pieces[0].encode())).tobytes()
        first, rest = self._words
        return b"".join([rest[p[1:]] if p[0] == " " else first[p] for p in pieces])

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text.

        A pre-token always starts at a blank that a visible character follows, so the parts
        between blanks are encoded, and remembered, one by one.
        """
        first, rest = self._words
        if len(first) + len(rest) > REMEMBERED_WORDS:
            first.clear()
            rest.clear()
        if _BLANK_RUN.search(text):
            ids = b"".join(map(first.__getitem__, self._split(text)))
        else:
            head, *tail = text.split(" ")
            ids = first[head] + b"".join(map(rest.__getitem__, tail))
        return np.frombuffer(ids, "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        blob, starts, lengths = self._blob
        size = lengths[ids]
        ends = np.cumsum(size)
        total = int(ends[-1]) if len(ids) else 0
        return blob[np.repeat(starts[ids] - (ends - size), size) + np.arange(total)].tobytes()


def encoder(spark: SparkSession, ranks_file: str, pattern: str = PATTERN):
    """A function from a text column to its array of token ids. Nulls count as empty texts."""
    shared = spark.sparkContext.broadcast(ByteBPE(read_ranks(ranks_file), pattern))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return list_array([shared.value.encode(t.as_py() or "").view("<i4") for t in texts], pa.int32())

    def column(text: Column) -> Column:
        return encode(text)

    return column, shared


def decoder(shared):
    """A function from an array of token ids to the bytes of the text. A null array gives no bytes."""

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array([shared.value.decode(np.asarray(x.values) if x.is_valid else np.zeros(0, int)) for x in ids],
                        pa.binary())

    return decode


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, for every whole document.

    ``tokenizer_dir`` holds the rank file and defaults to the folder that TOKENIZER_DIR names.
    A null text counts as an empty one.
    """
    bounded_batches(spark)
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    encode, shared = encoder(spark, os.path.join(folder, MULTILINGUAL_RANKS))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    encoded = docs.select("doc_id", encode(F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decoder(shared)(F.col("ids")), 256).alias("decoded_sha256"),
    )
