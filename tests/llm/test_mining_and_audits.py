"""Hard negatives, filter audits and secret scans on small made-up rows, against plain loops."""

from __future__ import annotations

import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pluvio.llm import filter_audit, hard_negatives, queries, secret_scan


def plain_negatives(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    out = set()
    for anchor, label, vector in rows:
        if anchor not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, kind) for i, kind, other in rows if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [s for s in scored if s[2] != label and 50 * -minus <= 100 * -s[0] <= 95 * -minus][:3]
            out |= {(anchor, positive, rank, i, -minus, -score) for rank, (score, i, _) in enumerate(fit, 1)}
    return out


VECTORS = "vec_id long, label int, vector array<long>, rank string"


def vectors(kind: str) -> list[tuple]:
    """Directions at random; clustered ones of very different lengths; or mostly copies."""
    draw = np.random.default_rng(5)
    if kind == "random":
        points = draw.normal(0, 40, (400, 8))
    elif kind == "clustered":
        points = (np.eye(8)[draw.integers(0, 8, 400)] * 300 + draw.normal(0, 6, (400, 8))) * draw.lognormal(0, 1, (400, 1))
    else:
        points = np.ones((400, 8)) * 30 + (np.arange(400) % 9 == 0)[:, None] * draw.normal(0, 9, (400, 8))
    return [(i, int(draw.integers(0, 3)), [int(x) for x in p]) for i, p in enumerate(points)]


@pytest.mark.parametrize("kind", ["random", "clustered", "copies"])
def test_hard_negatives(spark, monkeypatch, kind):
    # Small parts and buckets, so that several of each meet.
    for name, value in {"PART": 150, "BUCKET": 32, "BLOCK": 20, "AT_ONCE": 7}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    monkeypatch.setattr(hard_negatives, "FEW", 0.5)
    rows = vectors(kind)
    df = spark.createDataFrame([(*r, "other") for r in rows] + [(900, None, [1] * 8, ""), (901, 1, None, ""), (902, 1, [1, None], ""), (903, 1, [5, 5], "")],
                               VECTORS)
    found = hard_negatives.mine(df, df.where("vec_id % 10 = 0 or vec_id > 900"))
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == sorted(plain_negatives(rows, {i for i, *_ in rows if i % 10 == 0}))


def test_focus_coordinates_spare_vectors_but_no_result():
    points = np.array([v for *_, v in vectors("clustered")])
    bucket = hard_negatives.Bucket(np.arange(400), np.zeros(400, int), points)
    exact = points @ points[:50].T
    floors = np.sort(exact, axis=0)[-5].astype(float)
    scores = bucket.scores(points[:50], floors)
    assert (scores == hard_negatives.NONE).mean() > 0.3
    assert ((scores == exact.T) | (exact.T < floors[:, None])).all()


def test_no_vectors_no_negatives(spark):
    none = spark.createDataFrame([], VECTORS)
    assert hard_negatives.mine(none, none).count() == 0


def test_hard_negatives_leave_out_broken_vectors(spark):
    # Only whole steps of 1/256 count, rounded down.
    rows = [(0, [0.5, 0.0039], 1), (1, [0.5, -0.001], 1), (2, [0.3, 0.0], 2), (3, [float("nan"), 1.0], 2), (4, [None, 1.0], 2), (5, None, 2), (6, [0.4, 0.1], None)]
    found = queries.hard_negatives(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 128 * 128, 128 * 76)]


# Invented texts: repeated, short, shouting, with symbols, empty and missing.
LONG = " ".join(f"word{i}" for i in range(60))
TEXTS = [(1, LONG, "a"), (2, LONG, "b"), (3, LONG, "a"), (4, LONG.upper(), "a"), (5, LONG + " $", None), (6, "same " * 70, ""), (7, None, "a"), (8, "", "b"),
         (9, " x y\n", "b"), (10, LONG + " new", "b"), (11, "A B", "a"), (12, "\t\x0b ", "a"), (13, LONG, None)]


def test_filter_audit(spark):
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(1, 12)] + [(99, 1, 1), (12, None, None)]
    docs = spark.createDataFrame([(*t, 7) for t in TEXTS], "doc_id long, text string, source string, step int")
    found = filter_audit.audit(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()

    failed = {}
    for i, text, _ in TEXTS:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        rules = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": re.search(r"[#$%&*|]", text), "E": any((t or "") == text for j, t, _ in TEXTS if j < i)}
        failed[i] = {letter for letter, fails in rules.items() if fails}
    good, toxic = ({i for i, *marks in labels if marks[k] == 1} for k in (0, 1))
    expected = {}
    for part in ("a", "b", ""):
        total = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = {i for i, _, source in TEXTS if (source or "") == part}
            gone: set[int] = set()
            for step, letter in enumerate(order, 1):
                fails = {i for i in left | gone if letter in failed[i]}
                removed = fails & left
                alone = sum(failed[i] == {letter} for i in fails)
                redundant, gone, left = fails & gone, gone | removed, left - removed
                total[letter] += len(removed)
                expected[part, order, step] = [len(left), len(removed), len(redundant), alone, len(removed & good), len(removed & toxic)]
        for (p, order, step), row in expected.items():
            if p == part:
                row.append(total[order[step - 1]])
    assert {(r[0], r[1], r[2]): list(r[3:]) for r in found} == expected and len(found) == 1800


def test_filter_audit_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_audit.audit(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


# Invented credentials.
KEY = "AKIA" + "Q7" * 9
SECRETS = [(1, f"é password = 'hunter22' {KEY}"), (2, "token: abc token:abcdef"), (3, "password=token:abcdefgh"), (4, "a" * 23 + " " + "b" * 24 + "G" + "0f" * 30), (5, None),
           (6, ""), (7, f"é password = 'hunter22' {KEY}"), (8, "API_KEY==abcdefg apikey: \"x1x2x3x4\""), (9, "paſſword=abcdefgh toKen=abcdefgh"),
           (10, "see https://me:hidden77@host/ and nothing else"), (11, "SECRET" * 3000 + "  :  " + "=" * 6)]


def plain_secrets(text: str) -> list[tuple]:
    assign = re.compile(r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"""
                        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_secrets(spark, scratch):
    docs = spark.createDataFrame([(*t, "") for t in SECRETS], "doc_id long, text string, spans string").repartition(3)
    found = {r.doc_id: r.spans for r in secret_scan.scan(spark, docs, f"{scratch}/ledger").collect()}
    kinds = ["assign", "access", "hex"]
    assert {i: [(s.begin, kinds.index(s.kind), s.finish) for s in spans if s.kind in kinds] for i, spans in found.items()} == {
        i: plain_secrets(text or "") for i, text in SECRETS}
    assert [s.kind for s in found[10]] == ["url_password"] and [s.kind for s in found[7]] == ["assign", "access"]


def test_only_unseen_texts_and_rules_are_read(spark, scratch):
    ledger, (assign, access, *_) = f"{scratch}/ledger", secret_scan.RULES
    versions = spark.createDataFrame([("a", "token=abcdef"), ("a", f"{KEY}"), ("b", "token=abcdef"), (None, "x")], "path string, text string")

    def read(rows, rules):
        before = spark.read.parquet(ledger).count() if secret_scan.table_exists(spark, ledger) else 0
        found = sorted((str(r.path), [s.kind for s in r.spans]) for r in secret_scan.scan(spark, rows, ledger, "path", rules).collect())
        done = spark.read.parquet(ledger)
        return found, done.count() - before

    assert read(versions, [assign]) == ([("None", []), ("a", []), ("a", ["assign"]), ("b", ["assign"])], 3)
    assert read(versions, [assign]) == ([("None", []), ("a", []), ("a", ["assign"]), ("b", ["assign"])], 0)
    more = versions.union(spark.createDataFrame([("c", "new token=abcdefg")], "path string, text string"))
    assert read(more, [assign])[1] == 1
    # A further rule reads every content once; a new version replaces what the old one found.
    assert read(more, [assign, access]) == ([("None", []), ("a", ["access"]), ("a", ["assign"]), ("b", ["assign"]), ("c", ["assign"])], 4)
    longer = secret_scan.Rule("assign", 2, assign.pattern, 7, 2, any_case=True)
    assert read(more, [longer, access]) == ([("None", []), ("a", []), ("a", ["access"]), ("b", []), ("c", ["assign"])], 4)
    ledger_rows = spark.read.parquet(ledger).select(F.explode("rules").alias("rule")).groupBy("rule").count().collect()
    assert {r.rule: r["count"] for r in ledger_rows} == {"assign@1": 4, "access@1": 4, "assign@2": 4}


def test_no_texts_no_secrets(spark, scratch):
    assert secret_scan.scan(spark, spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/ledger").count() == 0


def test_long_texts_without_secrets_are_read_quickly():
    # Made up to provoke rules that start anew at every character.
    for text in ("eyJ" * 300_000, "password " * 100_000, "-----BEGIN " * 100_000, "://a:" * 200_000, "f" * 23 + "g" + "token" + " " * 900_000):
        assert secret_scan.find(text, secret_scan.RULES) == []
