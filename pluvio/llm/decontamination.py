"""Finding benchmark passages in documents with DataFrame functions alone.

Every run of 13 benchmark words is an n-gram of a hash table that each task holds. It is
filed under its longest word, so a document's words are looked up one by one, and only a word
that is found has its surrounding window compared with the n-gram.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NGRAM_WORDS = 13
# A document is contaminated from one hit word in so many on.
ONE_IN = 20
# Up to so many distinct n-grams (some 100 bytes each) go to every task; beyond, digests are shuffled.
BROADCAST_NGRAMS = 250_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_APART = "".join(map(chr, [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def normalised_words(text: str) -> Column:
    """Words of digits, letters and anything beyond ASCII, with A-Z lower-cased."""
    plain = F.translate(F.coalesce(text, F.lit("")), _UPPER + _APART, _UPPER.lower() + " " * len(_APART))
    return F.array_remove(F.split(plain, " "), "")


def benchmark_ngrams(benchmark: DataFrame, n: int = NGRAM_WORDS) -> DataFrame:
    """Distinct n-grams of the items: ``longest`` word, its ``place``, ``ngram`` and ``items``.

    An item with fewer words is one n-gram as a whole; one without words has none.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), normalised_words("text").alias("words"))
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - (n - 1), F.lit(1))))
    grams = (items.where(F.size("words") > 0).withColumn("start", starts)
             .groupBy(F.slice("words", F.col("start"), n).alias("ngram")).agg(F.collect_set("item_id").alias("items")))
    longest = F.array_max(F.transform("ngram", lambda w, i: F.struct(F.length(w).alias("size"), (-i).alias("back"), w.alias("word"))))
    return grams.withColumn("at", longest).select(F.col("at.word").alias("longest"), (-F.col("at.back")).alias("place"), "ngram", "items")


def _hits_by_word(texts: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Occurring n-grams, where every task holds all of them."""
    # The outer form keeps the optimiser from computing the words once more for a filter.
    each = texts.select("*", F.posexplode_outer("words").alias("at", "word"))
    start = F.col("at") - F.col("place")
    window = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("ngram"))
    span = F.struct(start.alias("start"), (start + F.size("ngram")).alias("stop")).alias("span")
    return (each.join(F.broadcast(ngrams), (F.col("word") == F.col("longest")) & (start >= 0) & (window == F.col("ngram")))
            .select("doc_id", "items", span, F.size("words").alias("n_words")))


def _digest(words: Column) -> Column:
    """128 bits for a list of words: two hashes that start differently."""
    return F.struct(F.xxhash64(words).alias("one"), F.xxhash64(F.lit("other"), words).alias("other"))


def _hits_by_digest(texts: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Occurring n-grams of any number: documents and n-grams meet by digest.

    What travels of a document is one digest for each place and length of n-gram (13 words, and fewer
    where items are shorter), never the text around it.
    """
    sizes = sorted(r[0] for r in ngrams.select(F.size("ngram")).distinct().collect())

    def windows(size: int) -> Column:
        starts = F.when(F.size("words") >= size, F.sequence(F.lit(0), F.size("words") - size)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda start: F.struct(_digest(F.slice("words", start + 1, F.lit(size))).alias("digest"),
                                                          F.struct(start.alias("start"), (start + size).alias("stop")).alias("span")))

    each = texts.select("doc_id", F.size("words").alias("n_words"), F.inline(F.concat(*map(windows, sizes))))
    return each.join(ngrams.select(_digest(F.col("ngram")).alias("digest"), "items"), "digest").select("doc_id", "items", "span", "n_words")


def _covered(texts: DataFrame, benchmark: DataFrame, n: int) -> DataFrame:
    """Per document with hits: ``items`` found and ``n_hit`` words. ``texts`` has ``doc_id`` and ``words``."""
    ngrams = benchmark_ngrams(benchmark, n)
    hits = (_hits_by_word if ngrams.count() <= BROADCAST_NGRAMS else _hits_by_digest)(texts, ngrams)

    def cover(sofar: Column, span: Column) -> Column:
        new = F.greatest(span["stop"] - F.greatest(sofar["far"], span["start"]), F.lit(0))
        return F.struct(F.greatest(sofar["far"], span["stop"]).alias("far"), (sofar["hit"] + new).alias("hit"))

    found = hits.groupBy("doc_id").agg(F.sort_array(F.collect_set("span")).alias("spans"), F.max("n_words").alias("n_words"),
                                       F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("far"), F.lit(0).alias("hit")), cover)["hit"]
    return found.select("doc_id", "items", "n_words", covered.alias("n_hit"))


def _spoilt() -> Column:
    return (F.col("n_hit") > 0) & (ONE_IN * F.col("n_hit") >= F.col("n_words"))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, n: int = NGRAM_WORDS) -> DataFrame:
    """The ``doc_id`` of each document that ``benchmark_overlap`` calls contaminated."""
    return _covered(docs.select("doc_id", normalised_words("text").alias("words")), benchmark, n).where(_spoilt()).select("doc_id")


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, n: int = NGRAM_WORDS) -> DataFrame:
    """How much of each document stands in n-grams of the benchmark.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence), ``items`` (ids of
    items with occurring n-grams as text, in text order) and ``contaminated`` (a twentieth of the
    words or more are hit), one row per row of ``docs``; other columns are ignored.

    Null and empty texts have no words and are clean. Rows that repeat a ``doc_id`` count as one
    document. A row without ``doc_id`` is returned with its words and no hits. An item without
    ``item_id`` marks words but is not listed.
    """
    texts = docs.select("doc_id", normalised_words("text").alias("words"))
    sizes = texts.select("doc_id", F.size("words").cast("long").alias("n_words"))
    out = sizes.join(_covered(texts, benchmark, n).drop("n_words"), "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    return out.withColumn("contaminated", _spoilt())
