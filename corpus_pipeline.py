"""From raw documents to packed training sequences.

Each stage takes what the stage before it kept: toxic documents go, one
document of each group of near duplicates stays, secrets are blanked out,
sources are mixed to their target weights, and the result is packed into
sequences of tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from advisor.llm.common import stage, table
from advisor.llm.mixture import pack_mixture
from advisor.llm.secret_scan import redact_secrets
from advisor.llm.similar import one_of_each_group
from advisor.llm.toxicity import fit_toxicity, is_held_out, without_toxic
from advisor.llm.weights import mixed_documents

#: Documents with this score or more are rejected.
TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the language models do not take for toxic; labels of a third of the ids stay unseen."""
    labels = table(spark, data_dir, "labels").filter(~is_held_out())
    model = fit_toxicity(docs.filter(~is_held_out()), labels)
    return without_toxic(docs, model, TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that links of near duplicates connect."""
    return one_of_each_group(docs, size=5, percent=75)


def blank_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return redact_secrets(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in as many copies as their sources' target weights ask for."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of the documents in sequences of 2048 tokens that all mirror the mixture."""
    return pack_mixture(docs, length=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", blank_secrets),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each stage's result is written and read again."""
    docs = table(spark, data_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), f"pipeline-{name}")
    return docs
