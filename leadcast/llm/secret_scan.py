"""Secrets in texts: credential patterns, and random strings exposed by their token count.

A tokenizer's vocabulary holds the character sequences that people write, so ordinary words
take few tokens for their length. Keys and tokens are random and fall apart into many short
ones. A long string with few characters per token is therefore reported, unless its format
is that of a public identifier: a common digest length in hex, a UUID, or a plain number.
Words joined to a key, as in addresses and settings, would hide it in the average. So a string
that passes is taken apart at its separators, and the parts are judged on their own.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadcast.llm.batches import bounded_batches, list_array, struct_array
from leadcast.llm.byte_bpe import PATTERN, read_ranks

#: Kinds of span in the order that breaks ties of position.
KINDS = ["assign", "access", "hex", "random"]
PATTERN_KINDS = KINDS[:3]
RANKS = "byte_bpe_50k.tiktoken"

#: An untokenizable string: at least this long, with fewer characters per token than this.
MIN_RANDOM_CHARS = 20
MAX_CHARS_PER_TOKEN = 2.0

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_RANDOM_CHARS},}}")
#: Where a string is taken apart, outermost first: a setting's value may hold a path, and a key may hold dashes.
_SEPARATORS = [re.compile(r"[^=]+"), re.compile(r"[^/]+"), re.compile(r"[^+_-]+")]
_DIGEST = re.compile(r"(?:[0-9a-f]+|[0-9A-F]+)")
_DIGEST_CHARS = {32, 40, 56, 64, 96, 128}  # MD5, SHA-1 and the SHA-2 family in hex
_UUID = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")

SPANS = "array<struct<kind:string,start:int,end:int>>"


def is_known_identifier(value: str) -> bool:
    """Digests, UUIDs and plain numbers look random but are no secrets."""
    return bool(value.isdigit() or _UUID.fullmatch(value)
                or len(value) in _DIGEST_CHARS and _DIGEST.fullmatch(value))


def is_random(value: str, encoding: tiktoken.Encoding) -> bool:
    """True if a string mixes letters and digits and takes many tokens for its length."""
    if value.isalpha() or not any(map(str.isdigit, value)) or not any(map(str.isalpha, value)):
        return False
    return not is_known_identifier(value) and len(value) < MAX_CHARS_PER_TOKEN * len(encoding.encode_ordinary(value))


def random_parts(text: str, start: int, end: int, encoding: tiktoken.Encoding, free: Callable[[int, int], bool],
                 level: int = 0) -> Iterator[tuple[int, int]]:
    """The largest random strings within a span that are ``free``: the span itself, or else parts between separators."""
    value = text[start:end]
    if free(start, end) and is_random(value, encoding):
        yield start, end
    elif level < len(_SEPARATORS) and not is_known_identifier(value):
        for part in _SEPARATORS[level].finditer(text, start, end):
            if part.end() - part.start() >= MIN_RANDOM_CHARS:
                yield from random_parts(text, *part.span(), encoding, free, level + 1)


def secret_spans(text: str, encoding: tiktoken.Encoding) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all secrets in a text, in order; kinds index :data:`KINDS`."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    known = sorted((start, end) for start, _, end in found)
    starts, reach = [start for start, _ in known], list(accumulate((end for _, end in known), max))

    def free(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return not before or reach[before - 1] <= start

    for m in _CANDIDATE.finditer(text):
        found += [(start, 3, end) for start, end in random_parts(text, *m.span(), encoding, free)]
    return sorted(found)


def secrets(spark: SparkSession, text: Column, ranks_file: str) -> Column:
    """Spans (kind, start, end in code points, end exclusive) of the secrets in a text column.

    Null and empty texts have none. Spans that a pattern found are never replaced; random
    strings are added only where no pattern matched.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_file))
    encodings: list[tiktoken.Encoding] = []

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        if not encodings:
            encodings.append(tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks.value, special_tokens={}))
        spans = [secret_spans(t.as_py() or "", encodings[0]) for t in texts]
        flat = struct_array([(KINDS[k], a, b) for row in spans for a, k, b in row], ["kind", "start", "end"],
                            [pa.string(), pa.int32(), pa.int32()])
        offsets = list_array([range(len(row)) for row in spans], pa.int32()).offsets
        return pa.ListArray.from_arrays(offsets, flat)

    return scan(text)


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def scan_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Secrets of every document: counts and a digest of the pattern matches, and all spans.

    ``tokenizer_dir`` holds the rank file and defaults to the folder that TOKENIZER_DIR names.
    """
    bounded_batches(spark)
    ranks_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", secrets(spark, F.col("text"), ranks_file).alias("found"))
    by_pattern = F.filter("found", lambda s: s["kind"].isin(PATTERN_KINDS))
    return found.select(
        "doc_id", *[count_kind(F.col("found"), k).alias(f"n_{k}") for k in PATTERN_KINDS],
        F.sha2(span_list(by_pattern), 256).alias("base_sha256"), span_list(F.col("found")).alias("spans"))
