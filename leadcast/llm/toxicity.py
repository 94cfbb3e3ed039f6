"""Toxicity by a chain of linear classifiers.

Categories of unwanted text overlap, so they are predicted in order, and each model sees the
probabilities of the categories before it. In training these come from models that did not see
the text (out-of-fold predictions). Otherwise later models would trust them too much.

Features are the presence of words and of word beginnings, which catch inflected forms. Spark
counts them over the labelled sample and keeps those that tell a category best. The models
over them are small enough for numpy, and every text is then judged in the tasks.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadcast.llm.batches import bounded_batches, list_array
from leadcast.session import materialize

#: Most labelled texts that the models are fitted on, picked by a hash of their id.
MAX_LABELLED = 10_000
#: Features kept per category at most, and the texts that must contain one.
FEATURES_PER_CATEGORY = 300
MIN_TEXTS = 5
#: The category's share among texts with a feature must be this far from its share among all, since
#: common words tell little but add up in long texts ...
MIN_SHIFT = 0.25
#: ... and by so many standard errors, since among many rare words some stand out by chance.
MIN_ERRORS = 3
FOLDS = 5
PREFIXES = (4, 5)
TOXIC_PROBABILITY = 0.5

_WORD = re.compile(r"[^\W\d_]+")


def text_features(text: str | None) -> set[str]:
    """Lower-cased words of a text, and word beginnings marked with a trailing ``*``."""
    words = set(_WORD.findall((text or "").lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in PREFIXES))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.3, rounds: int = 200) -> np.ndarray:
    """Weights (the last one is the bias) of a ridge logistic regression, by accelerated gradient descent."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    w = np.zeros(x.shape[1], x.dtype)
    if not len(x):
        w[-1] = -30
        return w
    v = np.random.default_rng(0).standard_normal(len(w)).astype(x.dtype)
    for _ in range(15):  # the largest curvature sets the step
        v = x.T @ (x @ v)
        v /= np.linalg.norm(v)
    step = 1 / (0.3 * np.linalg.norm(x @ v) ** 2 + penalty)
    ahead = w
    for t in range(rounds):
        slope = x.T @ (sigmoid(x @ ahead) - y) + penalty * np.append(ahead[:-1], 0)
        after = (ahead - step * slope).astype(x.dtype)
        ahead = after + t / (t + 3) * (after - w)
        w = after
    return w


@dataclass
class ClassifierChain:
    """Weights per category over the shared features, then the earlier categories, then a bias."""

    categories: list[str]
    features: dict[str, int]
    weights: list[np.ndarray]

    @classmethod
    def fit(cls, categories: list[str], features: list[str], x: np.ndarray, labels: np.ndarray) -> ClassifierChain:
        """``x`` has a row per text and a column per feature; ``labels`` a 0/1 column per category."""
        fold = np.arange(len(x)) % FOLDS
        weights = []
        for k in range(len(categories)):
            y = labels[:, k]
            weights.append(fit_logistic(x, y))
            if k + 1 < len(categories):
                unseen = np.zeros((len(x), 1), x.dtype)
                for f in range(FOLDS):
                    held = fold == f
                    w = fit_logistic(x[~held], y[~held])
                    unseen[held, 0] = sigmoid(x[held] @ w[:-1] + w[-1])
                x = np.hstack([x, unseen])
        return cls(categories, {name: i for i, name in enumerate(features)}, weights)

    def active(self, text: str | None) -> list[int]:
        """Indexes of the features that a text has."""
        return [self.features[f] for f in text_features(text) & self.features.keys()]

    def probabilities(self, active: list[int]) -> np.ndarray:
        """Probability of each category, each fed to the ones after it."""
        n, found = len(self.features), np.zeros(len(self.weights))
        for k, w in enumerate(self.weights):
            found[k] = sigmoid(w[active].sum() + w[n:n + k] @ found[:k] + w[-1])
        return found


def fit_chain(labelled: DataFrame, categories: list[str], id_col: str = "doc_id", text_col: str = "text",
              max_labelled: int = MAX_LABELLED) -> ClassifierChain:
    """Fit a chain on labelled texts, with a 0/1 column per category in the order of the chain.

    Rows with a null label are skipped. Without labelled rows, every probability is near 0.
    """
    spark = labelled.sparkSession
    bounded_batches(spark)

    @F.arrow_udf("array<string>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(text_features(t.as_py())) for t in texts], pa.list_(pa.string()))

    labels = [F.col(c).cast("int").alias(f"label_{i}") for i, c in enumerate(categories)]
    sample = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *labels).dropna(
        subset=[f"label_{i}" for i in range(len(categories))])
    sample = materialize(sample.orderBy(F.xxhash64("id"), "id").limit(max_labelled))
    totals = sample.agg(F.count("*"), *[F.sum(f"label_{i}") for i in range(len(categories))]).first()
    counts = (sample.select(F.explode(features(F.col("text"))).alias("feature"), *[f"label_{i}" for i in range(len(
        categories))]).groupBy("feature").agg(F.count("*").alias("n"), *[F.sum(f"label_{i}").alias(f"n_{i}")
                                                                       for i in range(len(categories))]))
    counts = materialize(counts.where(F.col("n") >= MIN_TEXTS))
    chosen: set[str] = set()
    for i in range(len(categories)):
        share = (totals[i + 1] or 0) / max(totals[0], 1)
        shift = F.abs(F.col(f"n_{i}") / F.col("n") - share)
        error = max(share * (1 - share), 1e-9) ** 0.5 / F.sqrt("n")
        telling = counts.where((shift >= MIN_SHIFT) & (shift >= MIN_ERRORS * error))
        best = telling.orderBy((shift * F.sqrt("n")).desc(), "feature").limit(FEATURES_PER_CATEGORY)
        chosen |= {r.feature for r in best.select("feature").collect()}
    names = sorted(chosen)
    seen = ClassifierChain(categories, {name: i for i, name in enumerate(names)}, [])

    @F.arrow_udf("array<int>")
    def active(texts: pa.Array) -> pa.Array:
        return list_array([np.array(seen.active(t.as_py()), np.int32) for t in texts], pa.int32())

    rows = sample.select(active(F.col("text")).alias("active"), *[f"label_{i}" for i in range(len(categories))]).collect()
    x = np.zeros((len(rows), len(names)), np.float32)
    for i, row in enumerate(rows):
        x[i, row.active] = 1
    y = np.array([row[1:] for row in rows], np.float32).reshape(len(rows), len(categories))
    return ClassifierChain.fit(categories, names, x, y)


def category_probabilities(spark: SparkSession, text: Column, chain: ClassifierChain) -> Column:
    """Array of the chain's category probabilities for a text column. Null counts as empty."""
    shared = spark.sparkContext.broadcast(chain)

    @F.arrow_udf("array<double>")
    def judge(texts: pa.Array) -> pa.Array:
        chain = shared.value
        return list_array([chain.probabilities(chain.active(t.as_py())) for t in texts], pa.float64())

    return judge(text)


#: Chain of the document queries: junk text first, since it is hardly ever toxic.
CATEGORIES = ["low_quality", "toxic"]


def fit_document_chain(spark: SparkSession, tables_dir: str) -> ClassifierChain:
    """Fit the chain on the documents that the labels table covers."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select(
        "doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    # pick the sample before the join, so that only its texts travel
    picked = labels.dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    return fit_chain(documents.join(picked, "doc_id"), CATEGORIES)


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category probabilities of every document, and whether it is toxic."""
    chain = fit_document_chain(spark, tables_dir)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    judged = docs.select("doc_id", category_probabilities(spark, F.col("text"), chain).alias("p"))
    return judged.select("doc_id", *[F.col("p")[i].alias(f"p_{c}") for i, c in enumerate(CATEGORIES)],
                         (F.col("p")[len(CATEGORIES) - 1] >= TOXIC_PROBABILITY).alias("toxic"))
