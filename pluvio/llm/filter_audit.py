"""How text filters act on each other: what each removes, alone and after others, in every order.

Documents that fail the same filters behave alike, so only counts per source and set of failed
filters are kept, at most 32 cells a source. Each cell is folded over all orders of the filters,
and the cells of a source are added up place by place.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
SPACES = " \t\n\x0b\f\r"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]

# A cell's documents at each step of each order: five structs an order, all orders in a row.
FOLD = f"""
flatten(transform(orders, o -> aggregate(
  transform(sequence(1, length(o)), i -> substr(o, i, 1)),
  named_struct('gone', false, 'steps', cast(array() as array<struct<{", ".join(f"{c}: bigint" for c in COUNTS)}>>)),
  (s, f) -> named_struct(
    'gone', s.gone or contains(cell.failed, f),
    'steps', array_append(s.steps, named_struct(
      'kept', if(s.gone or contains(cell.failed, f), 0L, cell.docs),
      'removed', if(not s.gone and contains(cell.failed, f), cell.docs, 0L),
      'redundant', if(s.gone and contains(cell.failed, f), cell.docs, 0L),
      'unique_fails', if(cell.failed = f, cell.docs, 0L),
      'good_lost', if(not s.gone and contains(cell.failed, f), cell.good, 0L),
      'toxic_lost', if(not s.gone and contains(cell.failed, f), cell.toxic, 0L)))),
  s -> s.steps)))
"""

MERGE = f"""
aggregate(transform(cells, cell -> {FOLD}),
  array_repeat(named_struct({", ".join(f"'{c}', 0L" for c in COUNTS)}), {len(ORDERS) * len(FILTERS)}),
  (total, steps) -> zip_with(total, steps, (a, b) -> named_struct({", ".join(f"'{c}', a.{c} + b.{c}" for c in COUNTS)})))
"""


def text_failures(text: Column) -> Column:
    """The letters of the filters A to D that a text fails.

    A: under 50 words. B: under 65 percent of the words differ. C: over 5 percent capital letters
    (A-Z). D: any of ``#$%&*|``. Words lie between white space and keep their case.
    """
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.split(trimmed, f"[{SPACES}]+")
    n_words = F.when(trimmed == "", 0).otherwise(F.size(words)).cast("long")
    n_distinct = F.when(trimmed == "", 0).otherwise(F.size(F.array_distinct(words))).cast("long")
    n_capitals = F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long")
    failures = {"A": n_words < 50, "B": 100 * n_distinct < 65 * n_words, "C": 100 * n_capitals > 5 * F.length(text),
                "D": text.rlike("[#$%&*|]")}
    return F.concat(*[F.when(failed, letter).otherwise("") for letter, failed in failures.items()])


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Numbers of documents, good and toxic ones per ``part`` and set of ``failed`` filters.

    Filter E fails a text that a smaller ``doc_id`` has too. Copies are counted per text and source
    before they are compared, so a text that many documents share costs no task more than another.
    """
    text = F.coalesce("text", F.lit(""))
    judged = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
                         text_failures(text).alias("failed"))
    marks = labels.groupBy("doc_id").agg(F.bool_or(F.col("quality") == 1).cast("long").alias("good"),
                                         F.bool_or(F.col("toxic") == 1).cast("long").alias("toxic"))
    marked = judged.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    # Ids that are null come last.
    smallest = F.min(F.struct(F.isnull("doc_id"), "doc_id", "part", "good", "toxic")).alias("smallest")
    copies = (marked.groupBy("digest", "failed", "part")
              .agg(F.count(F.lit(1)).alias("docs"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"), smallest)
              .withColumn("first", F.min("smallest").over(Window.partitionBy("digest"))))

    def cell(failed: Column, *counts: Column) -> Column:
        return F.struct(failed.alias("failed"), *[c.alias(n) for n, c in zip(("docs", "good", "toxic"), counts)])

    repeated, first = F.concat("failed", F.lit("E")), F.col("first")
    counts = [F.col(c) for c in ("docs", "good", "toxic")]
    one = [F.lit(1).cast("long"), first["good"], first["toxic"]]
    cells = F.when(first == F.col("smallest"), F.array(cell(F.col("failed"), *one), cell(repeated, *[a - b for a, b in zip(counts, one)])))
    return (copies.select("part", F.inline(cells.otherwise(F.array(cell(repeated, *counts)))))
            .groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in ("docs", "good", "toxic")]))


def interactions(cells: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, from the cells of ``failure_cells``.

    One row per ``part``, ``filter_order`` and ``step``, zeros included: documents ``kept`` after the
    step and ``removed`` by it; ``redundant`` ones fail its filter but had gone before;
    ``unique_fails`` fail no other filter; ``good_lost`` and ``toxic_lost`` are removed ones with that
    label; ``shapley`` adds up what the filter removes over all orders.
    """
    parts = (cells.groupBy("part").agg(F.collect_list(F.struct("failed", "docs", "good", "toxic")).alias("cells"))
             .withColumn("orders", F.array(*map(F.lit, ORDERS))))
    steps = parts.select("part", "orders", F.posexplode(F.expr(MERGE)).alias("place", "counts"))
    steps = steps.select("part", F.expr("orders[place div 5]").alias("filter_order"), F.expr("place % 5 + 1").alias("step"), "counts.*")
    same_filter = Window.partitionBy("part", F.expr("substr(filter_order, step, 1)"))
    return steps.withColumn("shapley", F.sum("removed").over(same_filter))


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply the five filters to ``docs`` in every order; see ``text_failures`` and ``interactions``.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``labels`` has ``doc_id``, ``quality`` and ``toxic``,
    1 meaning yes. A null text counts as empty, a null source as the empty string, a missing or null
    label as no. Ids should be unique; of rows that share the smallest id of a text, one counts as the
    first. An empty table gives no rows, and other columns are ignored.
    """
    return interactions(failure_cells(docs.select("doc_id", "text", "source"), labels.select("doc_id", "quality", "toxic")))
