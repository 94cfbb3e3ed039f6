"""Spelling variants: words that one edit apart from a much more frequent word.

One inserted, deleted or replaced letter changes the counts of a word's letters by two at most.
So words are points in the space of letter counts, and those near a word lie in a small box
around it. K-d trees find them: each node splits its words by the count of one letter, and a word
looks only into the nodes that it can reach with one letter more and one fewer. What it finds
there is then compared letter by letter.

The upper levels of the tree are cut with Spark, until a cell holds few enough words for a task.
Each word is stored in one cell, and asks its questions in every cell that it can reach, among
the words of its own length and of one letter more. Tasks return counts and the best form per
word, never pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadcast.llm.batches import bounded_batches
from leadcast.session import materialize

#: Runs of Latin letters, including those from À to ÿ.
LETTERS = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
#: A form is at least so many times as frequent as its variant.
FORM_RATIO = 2

#: Distinct words that a task counts before it passes them on.
WORDS_AT_ONCE = 200_000
#: Words that one task holds in its part of the tree. Cells with more are cut further.
CELL_WORDS = 40_000
#: Words in a leaf of a task's tree.
LEAF_WORDS = 24
#: Questions put to one leaf at once.
ASKED_AT_ONCE = 100_000


def ascii_lower(text: str) -> str:
    """The text with A-Z lower-cased, and no other letter."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    find, counts = re.compile(LETTERS).finditer, Counter()

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                          ["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            counts.update(m[0] for m in find(ascii_lower(text.as_py() or "")))
            if len(counts) >= WORDS_AT_ONCE:
                yield out()
                counts.clear()
    yield out()


def count_words(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n): every run of letters in the texts with A-Z lower-cased, and how often it occurs."""
    bounded_batches(texts.sparkSession)
    return (texts.select(text_col).mapInArrow(_count_batches, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _count_of(letter: str) -> Column:
    return F.length("word") - F.length(F.replace(F.col("word"), F.col(letter)))


def _cut_cells(words: DataFrame, cell_words: int) -> tuple[DataFrame, list[DataFrame]]:
    """Words with their cell of the tree, and the splits (cell, letter, at) of each level.

    The tree begins with one cell per length. The lower half of a split has at most ``at`` times the letter.
    Large cells and splits are broadcast: there is at most one per ``cell_words`` words.
    """
    cells, levels = words.withColumn("cell", F.length("word").cast("string")), []
    while True:
        cells = materialize(cells)
        large = cells.groupBy("cell").agg(F.count("*").alias("size")).where(F.col("size") > cell_words)
        letters = cells.join(F.broadcast(large), "cell").select("cell", "size", "word", F.posexplode(F.split("word", "")).alias(
            "at", "letter")).where("letter != ''")
        before = F.substring(F.col("word"), F.lit(1), F.col("at"))
        nth = F.length(before) - F.length(F.replace(before, F.col("letter")))
        above = letters.groupBy("cell", "size", "letter", nth.alias("nth")).agg(F.count("*").alias("above"))
        splits = materialize(above.where("above < size").groupBy("cell").agg(F.min(F.struct(
            F.abs(2 * F.col("above") - F.col("size")), "letter", "nth")).alias("best")).select(
            "cell", "best.letter", F.col("best.nth").alias("at")))
        if splits.isEmpty():  # words with the same letters stay in one cell
            return cells, levels
        levels.append(splits)
        half = F.when(F.col("at").isNull(), "").when(_count_of("letter") > F.col("at"), "1").otherwise("0")
        cells = cells.join(F.broadcast(splits), "cell", "left").select("word", "n", F.concat("cell", half).alias("cell"))


def _questions(words: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Each word with every cell that may hold words near it: (cell, word, n, longer).

    ``more`` and ``fewer`` are the letters that it may still gain and lose on the way down.
    """
    def reach(cell: Column, more: Column, fewer: Column) -> Column:
        return F.struct(cell.alias("cell"), more.alias("more"), fewer.alias("fewer"))

    cell, more, fewer = F.col("cell"), F.col("more"), F.col("fewer")
    length, one = F.length("word"), F.lit(1)
    own = words.select("word", "n", F.lit(False).alias("longer"), reach(length.cast("string"), one, one).alias("to"))
    next_ = words.select("word", "n", F.lit(True), reach((length + 1).cast("string"), one, F.lit(0)))
    asked = own.union(next_).select("word", "n", "longer", "to.*")
    for splits in levels:
        lose, gain = _count_of("letter") - F.col("at"), F.col("at") + 1 - _count_of("letter")
        halves = F.array(reach(F.concat(cell, F.lit("0")), more, fewer - F.greatest(lose, F.lit(0))),
                         reach(F.concat(cell, F.lit("1")), more - F.greatest(gain, F.lit(0)), fewer))
        halves = F.filter(halves, lambda h: (h["more"] >= 0) & (h["fewer"] >= 0))
        to = F.when(F.col("at").isNull(), F.array(reach(cell, more, fewer))).otherwise(halves)
        asked = asked.join(F.broadcast(splits), "cell", "left").select("word", "n", "longer", F.explode(to).alias("to")).select(
            "word", "n", "longer", "to.*")
    return asked.select("cell", "word", "n", "longer")


def _one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words of equal length differ in one place. One row per place, one column per word."""
    differ = np.zeros((a.shape[1], b.shape[1]), np.uint8)
    for x, y in zip(a, b):
        differ += x[:, None] != y
    return differ == 1


def _one_inserted(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words ``b`` are the words ``a`` with one more letter."""
    same = np.ones((a.shape[1], b.shape[1]), bool)  # so far, without the additional letter
    shifted = same.copy()  # so far, with it
    for i, x in enumerate(a):
        same &= x[:, None] == b[i]
        shifted &= x[:, None] == b[i + 1]
        shifted |= same
    return shifted


def near_pairs(stored: np.ndarray, asked: np.ndarray, longer: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (asked, stored) of words one edit apart, by range searches in a k-d tree.

    Both have one row per place and one column per word, as codes below 256. The stored words
    have the same length as the asked ones, or one letter more.
    """
    letters = np.unique(stored)
    count, wanted = (np.stack([(words == c).sum(axis=0, dtype=np.uint8 if len(words) < 256 else np.int32) for c in letters]).astype(np.int32)
                     for words in (stored, asked))
    compare = _one_inserted if longer else _one_replaced
    fewer = np.full(asked.shape[1], 0 if longer else 1, np.int8)
    nodes = [(np.arange(stored.shape[1]), np.arange(asked.shape[1]), np.ones_like(fewer), fewer)]
    while nodes:
        own, query, more, fewer = nodes.pop()
        if not len(query):
            continue
        best = None
        if len(own) > LEAF_WORDS:
            inside = count[:, own]
            above = np.stack([(inside > at).sum(axis=1) for at in range(3)])
            balance = np.where((above > 0) & (above < len(own)), np.abs(2 * above - len(own)), len(own) + 1)
            best = np.unravel_index(balance.argmin(), balance.shape)
        if best is None or balance[best] > len(own):  # a leaf, or words with the same letters
            step = max(1, ASKED_AT_ONCE // len(own) * LEAF_WORDS)
            for i in range(0, len(query), step):
                part = query[i:i + step]
                a, b = np.nonzero(compare(asked[:, part], stored[:, own]))
                if len(a):
                    yield part[a], own[b]
            continue
        at, letter = best
        high, has = count[letter, own] > at, wanted[letter, query]
        lose, gain = np.maximum(has - at, 0), np.maximum(at + 1 - has, 0)
        down, up = lose <= fewer, gain <= more
        nodes.append((own[~high], query[down], more[down], (fewer - lose)[down]))
        nodes.append((own[high], query[up], (more - gain)[up], fewer[up]))


def _codes(words: np.ndarray) -> np.ndarray:
    """Latin-1 codes of words of one length: one row per place."""
    joined = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    return np.ascontiguousarray(joined.reshape(len(words), -1).T)


def _search_cell(cell: pa.Table) -> pa.Table:
    """Near words of one cell: (word, n_near, form_n, form) for each word that has some."""
    words, n = np.asarray(cell["word"], object), np.asarray(cell["n"])
    role = np.asarray(cell["role"])  # 0: stored here, 1: asks for its own length, 2: asks for longer words
    order = np.lexsort((np.asarray(cell["word"].cast(pa.binary()), object), -n))
    rank = np.empty(len(order), np.int64)  # the best form first
    rank[order] = np.arange(len(order))
    near, form = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    stored = np.flatnonzero(role == 0)
    for kind in (1, 2):
        asked = np.flatnonzero(role == kind)
        if not len(asked) or not len(stored):
            continue
        for a, b in near_pairs(_codes(words[stored]), _codes(words[asked]), kind == 2):
            a, b = asked[a], stored[b]
            for one, other in ((a, b), (b, a))[:kind]:  # a longer word does not ask itself
                np.add.at(near, one, 1)
                np.minimum.at(form, one, rank[other])
    found = np.flatnonzero(near)
    best = order[form[found]]
    return pa.table({"word": pa.array(words[found], pa.string()), "n_near": near[found], "form_n": n[best],
                     "form": pa.array(words[best], pa.string())})


def near_words(words: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """(word, n_near, form_n, form): for each word with near words, their number and the most frequent one.

    ``words`` has distinct words of letters up to ÿ, with their counts ``n``. Of equally
    frequent near words, the first in code-point order counts.
    """
    cells, levels = _cut_cells(words.select("word", "n"), cell_words)
    asked = _questions(cells, levels).withColumn("role", F.when(F.col("longer"), 2).otherwise(1))
    rows = cells.select("cell", "word", "n", F.lit(0).alias("role")).union(asked.select("cell", "word", "n", "role"))
    found = rows.groupBy("cell").applyInArrow(_search_cell, "word string, n_near bigint, form_n bigint, form string")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(
        (-F.col("form_n")).alias("rank"), "form")).alias("best"))
    return best.select("word", "n_near", (-F.col("best.rank")).alias("form_n"), "best.form")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of forms (word, form) ends. Each round doubles the steps taken."""
    chains = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        on = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        chains = materialize(chains.join(on, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if chains.where("moved").isEmpty():
            return chains.select("word", "root")
        chains = chains.drop("moved")


def spelling_variants(texts: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH,
                      min_count: int = MIN_COUNT, cell_words: int = CELL_WORDS) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word with enough letters and occurrences.

    A word's form is the most frequent word that is one edit away, if that is at least
    :data:`FORM_RATIO` times as frequent; else null. The root is the last form of the chain, or
    the word itself. ``n_near`` counts all words one edit away.
    Null and empty texts have no words, repeated rows count each time, and other columns are
    ignored. A very long text is read in one piece, but its words are counted one by one. An empty
    table gives an empty result.
    """
    words = materialize(count_words(texts, text_col).where(
        (F.length("word") >= min_length) & (F.col("n") >= min_count)))
    joined = materialize(words.join(near_words(words, cell_words), "word", "left").withColumn(
        "has_form", F.coalesce(F.col("form_n") >= FORM_RATIO * F.col("n"), F.lit(False))))
    roots = _roots(joined.where("has_form"))
    return joined.join(roots, "word", "left").select(
        "word", F.when(F.col("has_form"), F.col("form")).alias("form"), F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("has_form"), F.col("form_n")).alias("form_n"))
