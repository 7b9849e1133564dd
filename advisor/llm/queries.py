"""One function of (spark, data_dir) per training-data operator, over the whole tables of a data folder.

The operators return texts, spans or matrices; these queries derive digests
and counts from them, so that results are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advisor.llm import forest, language, matrices, mixture, repeats, secret_scan, shards, similar, toxicity, weights
from advisor.llm.common import table


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of 5-word n-grams and its group of near duplicates (Jaccard similarity of 0.75 or more)."""
    return similar.similar_groups(table(spark, data_dir, "documents"), size=5, percent=75)


def token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token-id matrices with rows of 2048 ids, with segment bounds and positions."""
    return matrices.pack_matrices(table(spark, data_dir, "documents"), row_length=2048)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every vector whose id is divisible by 20."""
    rows = table(spark, data_dir, "embeddings")
    return forest.nearest(rows, rows.filter(F.col("vec_id") % 20 == 0), k=20)


def mixed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens that each mirror the corpus's mixture of sources."""
    return mixture.pack_mixture(table(spark, data_dir, "documents"), length=2048)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of two thirds of the ids."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").filter(~toxicity.is_held_out())
    model = toxicity.fit_toxicity(docs.filter(~toxicity.is_held_out()), labels)
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", toxicity.is_held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document enter a mix of one and a half times the corpus with weighted sources."""
    return weights.mix_sources(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of those with a known form, and all spans."""
    found = secret_scan.find_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))
    of = lambda kind: F.filter("secrets", lambda x: x["kind"] == kind)
    known = F.filter("secrets", lambda x: x["kind"] != "entropy")
    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in secret_scan.FORMS],
                        F.sha2(secret_scan.listed(known), 256).alias("base_sha256"),
                        secret_scan.listed(F.col("secrets")).alias("spans"))


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shuffled place for every document in one of 24 shards whose row counts differ by one at most."""
    placed = shards.shuffled_shards(table(spark, data_dir, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once in the corpus."""
    left = repeats.remove_repeats(table(spark, data_dir, "documents"), length=200)
    return left.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled texts of three quarters of the ids."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language.fit_languages(docs.filter(~held_out))
    return language.predict_language(docs.drop("lang"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
