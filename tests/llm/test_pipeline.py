"""The corpus pipeline stage by stage. Its documents are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_stages_keep_clean_documents_and_act_on_the_rest(spark, tmp_path, monkeypatch):
    rng = random.Random(1)

    def prose(n: int = 120) -> str:
        return " ".join("".join(rng.choices("aeiourstln", k=5)) for _ in range(n)) + "."

    clean = {i: prose() for i in range(40)}
    toxic = {i: prose(60) + " zorgish " + prose(60) for i in range(100, 130)}
    noisy = {200: " ".join(f"{w}!!" for w in prose().split()), 201: None, 202: ""}
    copies = {300: clean[0], 301: clean[1].upper()}
    private = {400: prose() + " write to some.one@mail.example"}
    every = clean | toxic | noisy | copies | private
    rows = [(i, t, "en", None, len(t or "")) for i, t in every.items()] + [(2, clean[2], "en", None, 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in [*clean, *toxic]]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    everything = sorted([*every, 2])
    assert kept[0] == [i for i in everything if i not in toxic]
    assert kept[1] == [i for i in kept[0] if i not in noisy]
    assert kept[2] == kept[3] == [*clean, *private]
    texts = dict(docs.select("doc_id", "text").collect())
    assert texts[400].endswith("write to <EMAIL>") and texts[5] == clean[5]

    # a run that stopped at the third stage goes on there
    folder, calls = f"{tmp_path}/run", []

    def watched(name, stage, broken):
        def call(*args):
            calls.append(name)
            if name == broken:
                raise RuntimeError("stopped")
            return stage(*args)
        return name, call

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*s, "near_duplicates") for s in stages])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, str(tmp_path), folder)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*s, None) for s in stages])
    pieces = corpus_pipeline.run(spark, str(tmp_path), folder).collect()
    assert calls == ["toxicity", "quality_rules", "near_duplicates", "near_duplicates", "personal_data", "packing"]
    assert {r.doc_id for r in pieces} == set(kept[3])
    assert sum(len(np.frombuffer(r.tokens, "<u4")) for r in pieces) == sum({r.doc_id: r.doc_tokens for r in pieces}.values())


def test_one_document_of_each_group_stays_whatever_its_id(spark, tmp_path):
    rng = random.Random(2)
    a, b, c, d = (" ".join("".join(rng.choices("aeiourstln", k=5)) for _ in range(80)) for _ in range(4))
    # made-up rows: ids that repeat with other texts, and rows without an id
    rows = [(1, a), (2, b), (2, a), (2, b), (3, b), (None, a), (None, c), (None, c), (5, None), (6, ""), (None, None), (7, d)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, copy string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    found = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    assert found == sorted([(1, a), (2, b), (None, c), (5, None), (7, d)], key=str)


def test_stages_keep_columns_with_any_name(spark, tmp_path):
    names = ["judged", "document", "found_0", "Gaps_0", "personal_data"]
    text = "Some words that end in a sentence, and they go on for a while. " * 8 + "Write to some.one@mail.example today."  # made up
    docs = spark.createDataFrame([(1, text, *names)], "doc_id bigint, text string, " + ", ".join(f"{n} string" for n in names))
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.mask_personal_data):
        row, = stage(spark, docs, str(tmp_path)).collect()
        assert list(row[2:]) == names
    assert "<EMAIL>" in row.text
    assert corpus_pipeline.clean_lines(spark, docs, str(tmp_path)).columns == docs.columns


def test_stages_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
