"""The pipeline's steps and their combination, on documents, labels and secrets that are made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from advisor.llm import secret_scan, weights

SCHEMA = "doc_id long, text string, source string, secrets string, toxicity int, copies string, d int, h int, rows int"
NASTY, KEY = "blarg snorkwit", "token=abcd1234efgh"


def rows():
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 8))) for _ in range(900)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    texts = [(text(60), 0) for _ in range(300)] + [(f"{text(8)} {NASTY} {text(3)} {NASTY}", 1) for _ in range(150)]
    texts[:3] = [(None, 0), ("", 0), (f"{text(20)} {KEY} {text(20)}", 0)]
    texts += [(texts[5][0] + f" {w}", 0) for w in words[:9]]  # near copies
    return [(i, t, "ab"[i % 2], "own", 7, "own", 1, 2, 3, y) for i, (t, y) in enumerate(texts)]


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, tmp_path):
    table = spark.createDataFrame(rows(), SCHEMA + ", y int")
    table.drop("y").write.parquet(f"{tmp_path}/documents.parquet")
    table.select("doc_id", F.col("y").alias("toxic")).write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, apply in corpus_pipeline.STAGES:
        after = apply(spark, docs, str(tmp_path))
        if name != "packing":
            assert after.columns == docs.columns
        after.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = docs
    toxic = {r[0] for r in rows() if r[-1]}
    ids = {name: {r["doc_id"] for r in t.select("doc_id").collect()} for name, t in kept.items()}
    assert len(ids["toxicity"] & toxic) <= 0.05 * len(toxic) and len(ids["toxicity"] - toxic) >= 0.98 * 309
    copies = {5, *range(450, 459)}
    assert len(ids["near_duplicates"] & copies) == 1 and ids["toxicity"] - copies == ids["near_duplicates"] - copies
    assert kept["secrets"].filter(F.col("text").contains(KEY)).isEmpty() and ids["secrets"] == ids["near_duplicates"]
    assert ids["packing"] == ids["source_mix"] <= ids["secrets"]


@pytest.mark.parametrize("equal", [1, 6])
def test_equal_rows_share_their_copies(spark, equal):
    docs = spark.createDataFrame([(1, "one two three", "a")] * equal + [(2, "four five", "b"), (3, None, None)],
                                 "doc_id long, text string, source string")
    due = weights.mix_sources(docs).groupBy("doc_id").agg(F.sum("copies")).collect()
    got = weights.mixed_documents(docs).groupBy("doc_id").count().collect()
    assert {tuple(r) for r in got} == {tuple(r) for r in due if r[1]}


def test_other_columns_stay_as_they_are(spark):
    docs = spark.createDataFrame([r[:-1] for r in rows()[:20]], SCHEMA)
    for after in (secret_scan.redact_secrets(docs), weights.mixed_documents(docs)):
        assert after.columns == docs.columns and {r["secrets"] for r in after.collect()} == {"own"}
