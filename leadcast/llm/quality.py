"""Line-first cleaning: judge each line, drop the bad ones, then judge what is left.

A page of good prose with a menu on top loses the menu and stays. A page that is mostly
menus, shouting or symbol noise loses most of its words, and is then rejected as a whole.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadcast.llm.batches import bounded_batches, struct_array

#: Texts with fewer words are rejected.
MIN_WORDS = 50
#: So are texts with more than this share (%) of words inside repeated three-word windows ...
MAX_REPEATED_PERCENT = 50
#: ... or that lose more than this share of their words with the lines that fail.
MAX_LOST = 0.5
#: A line fails if this share of its words is noise: punctuation runs, or menu separators.
NOISE_SHARE = 0.2

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"

#: Runs of marks that prose does not use: symbols, or repeated exclamation and question marks.
_MARK_RUN = re.compile(r"[#*$%&|<>~^=_]{2,}|[!?]{2,}")
_SEPARATOR = re.compile(r"(?:^|\s)[|>»•·/](?=\s|$)")
#: Phrases of legal and site notices. A short line that holds one is boilerplate.
_BOILERPLATE = re.compile(
    r"all rights reserved|terms of (?:use|service)|privacy policy|accept cookies|enable javascript|"
    r"sign up for our newsletter|is licensed under|copyright \(c\)|©", re.I)
BOILERPLATE_WORDS = 30

COLUMNS = {"n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
           "n_repeat_words": pa.int64(), "base_failed": pa.bool_(), "lost_words": pa.int64(), "kept": pa.bool_(),
           "cleaned": pa.string()}
RESULT = ("struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
          "base_failed:boolean,lost_words:bigint,kept:boolean,cleaned:string>")


def line_fails(line: str, n_words: int) -> bool:
    """True for a line of punctuation noise, a navigation menu or a legal notice."""
    marks = len(_MARK_RUN.findall(line))
    return (marks > NOISE_SHARE * n_words
            or len(_SEPARATOR.findall(line)) > NOISE_SHARE * n_words
            or n_words <= BOILERPLATE_WORDS and bool(_BOILERPLATE.search(line)))


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more, first occurrences included."""
    n = len(words)
    if n < 4:
        return 0
    h = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    windows = h[:-2] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:]
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    if not same.any():
        return 0
    covered = np.zeros(n, bool)
    at = np.concatenate([order[:-1][same], order[1:][same]])
    for k in range(3):
        covered[at + k] = True
    return int(covered.sum())


def judge(text: str | None) -> tuple:
    """The values of :data:`COLUMNS` for a text. A null text counts as an empty one."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    n = len(words)
    repeated = repeated_words(words)
    seen: set[str] = set()
    lines, copies, lost = [], 0, 0
    for line in text.split("\n"):
        inside = len(line.encode("utf-8", "surrogatepass").split())
        if inside:
            copies += line in seen
            seen.add(line)
            if line_fails(line, inside):
                lost += inside
                continue
        lines.append(line)
    failed = n < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n
    return (n, len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)), copies, repeated, failed,
            lost, not failed and lost <= MAX_LOST * n, "\n".join(lines))


def quality(text: Column) -> Column:
    """Counts, verdict and cleaned text (without the lines that fail) of a text column."""

    @F.arrow_udf(RESULT)
    def measure(texts: pa.Array) -> pa.Array:
        return struct_array([judge(t.as_py()) for t in texts], list(COLUMNS), list(COLUMNS.values()))

    return measure(text)


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    bounded_batches(spark)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    judged = docs.select("doc_id", quality(F.col("text")).alias("judged"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_words"]
    return judged.select("doc_id", *[f"judged.{n}" for n in names])
