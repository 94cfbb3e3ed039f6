"""Document scores from a bidirectional window network.

The network predicts each byte of a text from the bytes on both sides of it. The summed log
probabilities (masked pseudo-likelihood) tell how well a text fits the corpus: fluent text in
the corpus's languages scores high, noise scores low.

The corpus enters training as the counts of its distinct windows. Spark gathers them over all
documents. Tasks then train copies of the network on their share of the windows, and the copies
are averaged after each round. Only the weights, about 40,000 numbers, ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadcast.llm.batches import bounded_batches, struct_array
from leadcast.session import materialize

#: Bytes seen on each side. A window with its target takes 2 * SIDE + 1 bytes of a 64-bit code.
SIDE = 2
HIDDEN = 32
ROUNDS = 5
BATCH = 2048
LEARNING_RATE = 0.01
#: Distinct windows that a task holds while counting.
WINDOWS_AT_ONCE = 4_000_000

_SHAPES = {"inputs": (2 * SIDE, 256, HIDDEN), "hidden": (HIDDEN,), "outputs": (HIDDEN, 256), "bias": (256,)}


def windows(texts: list[bytes]) -> np.ndarray:
    """Code of the window around each byte of the texts: the neighbours, then the byte itself.

    Zero bytes stand beyond both ends of a text.
    """
    gap = bytes(SIDE)
    data = np.frombuffer(gap + gap.join(texts) + gap, np.uint8)
    n = len(data) - 2 * SIDE
    codes = np.zeros(n, np.int64)
    for k in [*range(SIDE), *range(SIDE + 1, 2 * SIDE + 1), SIDE]:
        codes <<= 8
        codes |= data[k:k + n]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    inside = np.repeat(np.arange(len(texts)) * SIDE, sizes) + np.arange(sizes.sum())
    return codes[inside]


class WindowNetwork:
    """One hidden layer over the neighbours' embeddings, softmax over the 256 byte values."""

    def __init__(self, weights: np.ndarray | None = None):
        size = sum(int(np.prod(s)) for s in _SHAPES.values())
        if weights is None:
            weights = np.random.default_rng(0).normal(0, 0.1, size)
        self.weights = weights.astype(np.float32)
        at = 0
        for name, shape in _SHAPES.items():
            n = int(np.prod(shape))
            setattr(self, name, self.weights[at:at + n].reshape(shape))
            at += n

    def _forward(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Neighbour bytes, hidden layer and log probabilities for context codes."""
        near = np.stack([context >> 8 * k & 255 for k in range(2 * SIDE - 1, -1, -1)])
        hidden = np.tanh(sum(self.inputs[k][near[k]] for k in range(2 * SIDE)) + self.hidden)
        scores = hidden @ self.outputs + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
        return near, hidden, scores

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Log probability of each window's byte. Each distinct context is computed once."""
        distinct, place = np.unique(codes, return_inverse=True)
        context, row = np.unique(distinct >> 8, return_inverse=True)
        out = np.zeros(len(distinct), np.float32)
        for at in range(0, len(context), 4096):
            lo, hi = np.searchsorted(row, [at, at + 4096])
            scores = self._forward(context[at:at + 4096])[2]
            out[lo:hi] = scores[row[lo:hi] - at, distinct[lo:hi] & 255]
        return out[place]

    def train(self, codes: np.ndarray, counts: np.ndarray, seed: int) -> None:
        """One pass of Adam over distinct windows, weighted by their counts."""
        order = np.random.default_rng(seed).permutation(len(codes))
        first, second = np.zeros((2, len(self.weights)), np.float32)
        for t, at in enumerate(range(0, len(order), BATCH), 1):
            part = order[at:at + BATCH]
            slope = self._slope(codes[part], counts[part] / counts[part].sum())
            first += 0.1 * (slope - first)
            second += 0.01 * (slope * slope - second)
            self.weights -= LEARNING_RATE * first / (1 - 0.9 ** t) / (np.sqrt(second / (1 - 0.99 ** t)) + 1e-8)

    def _slope(self, codes: np.ndarray, share: np.ndarray) -> np.ndarray:
        near, hidden, scores = self._forward(codes >> 8)
        slope = WindowNetwork(np.zeros(len(self.weights)))
        error = np.exp(scores)
        error[np.arange(len(codes)), codes & 255] -= 1
        error *= share[:, None].astype(np.float32)
        slope.outputs[:] = hidden.T @ error
        slope.bias[:] = error.sum(axis=0)
        inner = (error @ self.outputs.T) * (1 - hidden * hidden)
        slope.hidden[:] = inner.sum(axis=0)
        for k in range(2 * SIDE):
            np.add.at(slope.inputs[k], near[k], inner)
        return slope.weights


def _merge(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    every, n = np.concatenate(codes), np.concatenate(counts)
    order = np.argsort(every, kind="stable")
    every, n = every[order], n[order]
    starts = np.flatnonzero(np.diff(every, prepend=-1))
    return every[starts], np.add.reduceat(n, starts) if len(n) else n


def count_windows(texts: DataFrame) -> DataFrame:
    """(code, n): how often each distinct window occurs in the only column of ``texts``."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts, held = [], [], 0
        for batch in batches:
            code, n = np.unique(windows(_as_bytes(batch.column(0))), return_counts=True)
            codes, counts, held = [*codes, code], [*counts, n], held + len(code)
            if held > WINDOWS_AT_ONCE:
                code, n = _merge(codes, counts)
                if len(code) > WINDOWS_AT_ONCE // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(n)], ["code", "n"])
                    code, n = code[:0], n[:0]
                codes, counts, held = [code], [n], len(code)
        if codes:
            code, n = _merge(codes, counts)
            yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(n)], ["code", "n"])

    return texts.mapInArrow(task, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n"))


def _as_bytes(texts: pa.Array) -> list[bytes]:
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def train_network(texts: DataFrame, rounds: int = ROUNDS) -> WindowNetwork:
    """Train on every text of a one-column table. Nulls count as empty; without text it stays untrained."""
    spark = texts.sparkSession
    counted = materialize(count_windows(texts))
    network = WindowNetwork()

    def share(seed: int, weights):
        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, seen = WindowNetwork(weights.value.copy()), 0
            for batch in batches:
                codes, counts = (np.asarray(batch.column(i)) for i in range(2))
                if len(codes):
                    own.train(codes, counts, seed)
                    seen += len(codes)
            if seen:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(own.weights))), pa.array(own.weights * float(seen), pa.float64()),
                     pa.array(np.full(len(own.weights), seen))], ["i", "w", "n"])
        return task

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "200000")
    for r in range(rounds):
        sent = spark.sparkContext.broadcast(network.weights)
        averaged = (counted.mapInArrow(share(r, sent), "i bigint, w double, n bigint")
                    .groupBy("i").agg((F.sum("w") / F.sum("n")).alias("w")).toPandas())
        if averaged.empty:
            break
        network = WindowNetwork(averaged.sort_values("i")["w"].to_numpy())
        sent.destroy()
    return network


def pseudo_likelihood(spark: SparkSession, text: Column, network: WindowNetwork) -> Column:
    """Struct of a text's length in bytes and its summed log probability. Null counts as empty."""
    shared = spark.sparkContext.broadcast(network.weights)

    @F.arrow_udf("struct<n_tokens:bigint,log_likelihood:double>")
    def score(texts: pa.Array) -> pa.Array:
        data = _as_bytes(texts)
        each = WindowNetwork(shared.value).log_probabilities(windows(data)).astype(np.float64)
        ends = np.cumsum([0, *map(len, data)])
        total = np.concatenate([[0.0], np.cumsum(each)])
        return struct_array([(len(d), s) for d, s in zip(data, total[ends[1:]] - total[ends[:-1]])],
                            ["n_tokens", "log_likelihood"], [pa.int64(), pa.float64()])

    return score(text)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a network trained on all of them.

    ``mean_log_likelihood`` (per byte) compares texts of different lengths; it is null for empty ones.
    """
    bounded_batches(spark)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    network = train_network(docs.select("text"))
    bounded_batches(spark)
    scored = docs.select("doc_id", pseudo_likelihood(spark, F.col("text"), network).alias("s")).select("doc_id", "s.*")
    return scored.withColumn("mean_log_likelihood", F.col("log_likelihood") / F.nullif("n_tokens", F.lit(0)))
