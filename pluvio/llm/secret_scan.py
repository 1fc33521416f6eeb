"""Finding secrets in texts, each text and rule once.

Texts are known by the digest of their content. A ledger says which rules have read which content,
and what they found. A scan reads only content that a rule has not read in its present version, and
adds that to the ledger. Findings are then joined back to every row with the same content, so copies
and old versions of a file cost nothing more.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators.writers import table_exists

# Rows with equal content are dealt to so many tasks when findings return to them.
SALTS = 32
SPANS = "array<struct<begin: int, kind: string, finish: int>>"


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of secret. Raise ``version`` with every change, so that texts are read again.

    Of a match, ``group`` must have ``least`` characters; shorter ones are passed over whole.
    """

    kind: str
    version: int
    pattern: str
    least: int = 1
    group: int = 0
    any_case: bool = False

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = [
    Rule("assign", 1, r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2, any_case=True),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 20),
    # A run starts where the character before is no part of one, which keeps long runs cheap.
    Rule("hex", 1, r"(?<![0-9a-f])[0-9a-f]{24,}", 24),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]*", 60),
    Rule("web_token", 1, r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("url_password", 1, r"://[^\s/:@]+:([^\s/@]+)@", 3, 1),
]


def find(text: str, rules: list[Rule]) -> list[dict]:
    """Leftmost, non-overlapping matches of each rule; places count characters, the end is exclusive."""
    found = []
    for rule in rules:
        for match in re.finditer(rule.pattern, text, re.ASCII | (re.IGNORECASE if rule.any_case else 0)):
            if match.end(rule.group) - match.start(rule.group) >= rule.least:
                found.append({"begin": match.start(), "kind": rule.name, "finish": match.end()})
    return found


def _address(text: str = "text") -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)).alias("content")


def _read_unseen(texts: DataFrame, rules: list[Rule]) -> DataFrame:
    """Apply to each text the rules listed in its ``unseen`` column."""
    by_name = {rule.name: rule for rule in rules}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unseen = batch["unseen"].to_pylist()
            found = [find(text.as_py() or "", [by_name[n] for n in names]) for text, names in zip(batch["text"], unseen)]
            yield pa.record_batch({"content": batch["content"], "rules": batch["unseen"],
                                   "spans": pa.array(found, pa.list_(pa.struct([("begin", pa.int32()), ("kind", pa.string()),
                                                                                ("finish", pa.int32())])))})

    return texts.mapInArrow(read, f"content binary, rules array<string>, spans {SPANS}")


def update_ledger(spark: SparkSession, versions: DataFrame, ledger: str, key: str, rules: list[Rule]) -> None:
    """Read what the ledger lacks for the present rules and append it.

    Texts travel only where much is new: Spark joins the list of unseen content without a shuffle
    while it is small. A failed run leaves the ledger as it was.
    """
    names = F.array(*[F.lit(rule.name) for rule in rules])
    unseen = versions.groupBy(_address()).agg(F.min(key).alias("holder"))
    if table_exists(spark, ledger):
        seen = spark.read.parquet(ledger).groupBy("content").agg(F.flatten(F.collect_set("rules")).alias("seen"))
        unseen = unseen.join(seen, "content", "left").withColumn("unseen", F.array_except(names, F.coalesce("seen", F.array().cast("array<string>"))))
    else:
        unseen = unseen.withColumn("unseen", names)
    unseen = unseen.where(F.size("unseen") > 0).select(F.col("content").alias("wanted"), "holder", "unseen")
    # One holder of each content is read; its id alone does not tell versions of one file apart.
    texts = versions.select(key, "text", _address()).join(unseen, F.col(key).eqNullSafe(F.col("holder")) & (F.col("content") == F.col("wanted")))
    _read_unseen(texts.select("content", "text", "unseen"), rules).write.mode("append").parquet(ledger)


def scan(spark: SparkSession, versions: DataFrame, ledger: str, key: str = "doc_id", rules: list[Rule] = RULES) -> DataFrame:
    """Secrets in every row of ``versions``, with the help of the ledger stored at ``ledger``.

    ``versions`` has the column ``key`` (a document, or a path of which several versions exist) and
    ``text``. Returns ``key`` and ``spans``, an array of ``begin``, ``finish`` (exclusive, in characters) and
    ``kind``, by begin and then in the order of ``rules``. Every row is returned, repeated ones too; a
    null or empty text has no spans, and other columns are ignored.
    """
    versions = versions.select(key, "text")
    update_ledger(spark, versions, ledger, key, rules)
    current = F.array(*[F.lit(rule.name) for rule in rules])
    # Most content holds nothing and needs no partner.
    found = (spark.read.parquet(ledger).select("content", F.filter("spans", lambda s: F.array_contains(current, s["kind"])).alias("spans"))
             .where(F.size("spans") > 0).groupBy("content").agg(F.array_distinct(F.flatten(F.collect_list("spans"))).alias("found")))
    place = F.transform("found", lambda s: F.struct(s["begin"].alias("begin"), F.array_position(current, s["kind"]).alias("place"),
                                                    s["finish"].alias("finish"), F.substring_index(s["kind"], "@", 1).alias("kind")))
    found = found.select("content", F.transform(F.array_sort(place), lambda s: s.dropFields("place")).alias("found"),
                         F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    rows = versions.select(key, _address(), F.pmod(F.xxhash64(key), F.lit(SALTS)).cast("int").alias("salt"))
    return rows.join(found, ["content", "salt"], "left").select(
        key, F.coalesce("found", F.array().cast("array<struct<begin: int, finish: int, kind: string>>")).alias("spans"))
