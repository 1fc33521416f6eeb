"""Queries that apply the operators to whole stored tables.

Each takes the session and the folder that holds one Parquet dataset per table. Digests
(lowercase hex) stand for long results, so that two runs can be compared cheaply.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm import (decontamination, filter_audit, jaccard_join, language_id, secret_scan, sentencepiece_codec, substring_dedup,
                        suffix_dedup, surrogates, topk_search, toxicity, url_filter)
from pluvio.llm import hard_negatives as hard_negative_mining
from pluvio.session import run_dir
from pluvio.sources.tables import read_table

# Set SURROGATE_KEY to a secret to get the same surrogates in every run; otherwise each run draws its own key.
SURROGATE_KEY = os.environ.get("SURROGATE_KEY", "").encode() or secrets.token_bytes(32)


def unrepeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of each document without byte strings that an earlier one has."""
    kept = suffix_dedup.drop_repeated_bytes(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def unrepeated_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of each document without word sequences that an earlier one has."""
    kept = substring_dedup.drop_repeated_words(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def linked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are near copies of each other, directly or through others."""
    return jaccard_join.similar_documents(read_table(spark, sf_dir, "documents"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats the benchmark, and whether that spoils it."""
    found = decontamination.benchmark_overlap(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def _remainder(of: int) -> Column:
    """A fixed split of documents by their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How toxic each document is, learnt from four fifths of the labelled ones."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    scores = toxicity.score(docs, toxicity.learn(docs, labels.where(_remainder(5) != 0)))
    return scores.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def text_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learnt from two thirds of them."""
    docs = read_table(spark, sf_dir, "documents")
    found = language_id.identify(docs, language_id.learn(docs.where(_remainder(3) != 1)))
    return found.select("doc_id", (_remainder(3) == 1).alias("held_out"), "lang_pred", "score")


def token_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of each document and the text they decode to, as digests."""
    model = sentencepiece_codec.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return sentencepiece_codec.round_trips(read_table(spark, sf_dir, "documents"), model)


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """Vectors in whole steps of 1/256, without those that hold a null or no finite number."""
    def whole(x: Column) -> Column:
        return F.floor(256 * x.cast("double"))

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return (embeddings.where(F.col("embedding").isNotNull() & F.forall("embedding", finite))
            .withColumn("vector", F.transform("embedding", whole)).drop("embedding"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth one."""
    vectors = whole_vectors(read_table(spark, sf_dir, "embeddings"))
    return topk_search.largest_products(vectors, vectors.where("vec_id % 50 = 0"), 5)


# Which parts of the web to take pages from; true allows.
PAGE_RULES = {"com/": True, "example.com/en/": False, "www.example.com/en/": True, "net/es/": False, "net/fr/": False}


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page may be taken, by its url."""
    found = url_filter.judge(read_table(spark, sf_dir, "pages"), PAGE_RULES)
    return found.select("page_id", "host", "path", "rule", F.when(F.col("allowed"), "allow").otherwise("block").alias("verdict"))


def documents_without_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document with personal data replaced, and what was replaced."""
    found = surrogates.replace_personal_data(read_table(spark, sf_dir, "documents"), SURROGATE_KEY)
    return found.select("doc_id", "text", F.size("entities").alias("n_entities"), "entities")


def hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Near rows of other labels for every fiftieth vector and each of its five nearest of its own label."""
    vectors = whole_vectors(embeddings)
    return hard_negative_mining.mine(vectors, vectors.where("vec_id % 50 = 0"))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five text filters remove from each source, alone and after others, in every order."""
    return filter_audit.audit(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


# Kinds whose places are part of the digest, in the order in which they are listed.
BASE_KINDS = ["assign", "access", "hex"]


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passwords, access keys and other secrets in each document, and where they stand."""
    found = secret_scan.scan(spark, read_table(spark, sf_dir, "documents"), run_dir(spark, "secrets"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"].cast("string"), s["finish"].cast("string"))), ",")

    base = F.filter("spans", lambda s: s["kind"].isin(BASE_KINDS))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
