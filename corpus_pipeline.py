"""Cleaning a document table for training, stage by stage.

Each stage takes the session, the documents that the stage before kept and the folder of the
other tables. What it returns is written as Parquet and read again by the next one, so a lost
executor never costs more than a stage. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm import decontamination, jaccard_join, sentencepiece_codec, surrogates, toxicity
from pluvio.llm.queries import SURROGATE_KEY
from pluvio.session import run_dir
from pluvio.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not more likely toxic than clean."""
    grammar = toxicity.learn(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score(docs, grammar, keep=0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies."""
    linked = jaccard_join.similar_documents(docs)
    return docs.join(linked.where("component_id <> doc_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no notable part of the benchmark."""
    found = decontamination.contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with made-up data in place of personal data."""
    # The operator lists what it found as ``entities``; a column of that name steps aside under a longer name than any.
    aside = f"own {max(docs.columns, key=len)}"
    found = surrogates.replace_personal_data(docs.withColumnRenamed("entities", aside), SURROGATE_KEY)
    out = found.drop("entities").withColumnRenamed(aside, "entities").select(docs.columns)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents."""
    model = sentencepiece_codec.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return sentencepiece_codec.encode(docs.select("doc_id", "text"), model).select("doc_id", F.size("tokens").alias("n_tokens"), "tokens")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark", drop_contaminated),
    ("personal data", replace_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; gives the token ids of what remains."""
    folder, docs = run_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
