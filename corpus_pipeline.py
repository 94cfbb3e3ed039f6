"""From raw documents to packed training sequences, in five stages.

Toxic documents and poor texts go first. Of each group of near-duplicates one document stays.
Personal data is then masked, and what is left is packed into sequences of tokens. Each stage is
written as a Parquet table and the next one reads it. A run that is started again in the same folder
goes on after the last finished stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadcast.llm import packing, personal_data, quality, simhash, toxicity
from leadcast.llm.batches import bounded_batches, unused_name
from leadcast.session import fresh_store


def _with_text(docs: DataFrame, text: Column) -> list[Column]:
    """The columns of ``docs`` with a new text, and its length where the table has one."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return [new[c].alias(c) if c in new else docs[c] for c in docs.columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the classifier chain does not find toxic."""
    chain = toxicity.fit_document_chain(spark, tables_dir)
    p = toxicity.category_probabilities(spark, docs["text"], chain)
    return docs.where(p[len(toxicity.CATEGORIES) - 1] < toxicity.TOXIC_PROBABILITY)


def clean_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove menus, notices and noise line by line, and drop documents that are mostly that."""
    bounded_batches(spark)
    name = unused_name(docs, "judged")
    judged = docs.withColumn(name, quality.quality(docs["text"])).where(F.col(name)["kept"])
    return judged.select(*_with_text(docs, F.col(name)["cleaned"]))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id.

    A document without an id stays only if its whole group has none. Rows that share an id but
    not a text are different documents; rows that repeat both are kept once.
    """
    # repeated rows go before the shuffle, and the join then reuses its layout: texts travel once
    key = unused_name(docs, "document")
    keyed = docs.withColumn(key, F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash")))
    found = simhash.near_duplicate_texts(keyed, id_col=key)
    copies = found.where("id != component").select(F.col("id").alias(key)).distinct()
    return keyed.dropDuplicates([key]).join(copies, key, "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace e-mail addresses, card numbers and other personal data by their kind."""
    masked = personal_data.mask_personal_data(docs)
    return masked.select(*_with_text(masked, F.col("text")))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1024 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    return packing.pack_documents(docs, vocabulary).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", clean_lines),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def _finished(spark: SparkSession, folder: str) -> str | None:
    """The output of a stage that some run has written whole, if any."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    return min(status.getPath().getParent().toString() for status in found) if found else None


def run(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages over the documents table and return the packed pieces.

    ``folder`` keeps the output of each stage; without it, the run gets a new one. Stages that an
    earlier run in this folder has finished are not repeated, so take a new folder for new documents.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = folder or fresh_store(spark, "corpus_pipeline")
    for name, stage in STAGES:
        output = _finished(spark, f"{folder}/{name}")
        if output is None:
            output = f"{folder}/{name}/{uuid.uuid4().hex[:12]}"
            stage(spark, docs, tables_dir).write.parquet(output)
        docs = spark.read.parquet(output)
    return docs
