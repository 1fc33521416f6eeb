"""Whole queries on stored tables, nulls and repeated rows included, against plain loops."""

from __future__ import annotations

import hashlib
import re
from itertools import permutations

import duckdb
import pytest

from pluvio.llm import queries
from tests.llm.test_mining_and_audits import plain_secrets


def stored(folder: str, table: str, columns: str) -> list[tuple]:
    return duckdb.connect().execute(f"select {columns} from read_parquet('{folder}/{table}.parquet')").fetchall()


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_document_secrets(spark, folder):
    kinds = ["assign", "access", "hex"]
    expected = {}
    for i, text in stored(folder, "documents", "doc_id, text"):
        spans = plain_secrets(text or "")
        listed = ",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in spans)
        expected[i] = (*[sum(k == n for _, k, _ in spans) for n in range(3)], hashlib.sha256(listed.encode()).hexdigest())
    found = queries.document_secrets(spark, folder)
    assert found.columns == ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    rows = found.collect()
    assert {r.doc_id: tuple(r)[1:5] for r in rows} == expected and len(rows) == len(expected)
    assert any(n for n, *_ in expected.values())


def test_filter_interactions(spark, folder):
    docs = [(i, t or "", s or "") for i, t, s in stored(folder, "documents", "doc_id, text, source")]
    marks = {i: (quality == 1, toxic == 1) for i, quality, toxic in stored(folder, "labels", "doc_id, quality, toxic")}
    first: dict[str, int] = {}
    for i, text, _ in docs:
        first[text] = min(i, first.get(text, i))
    cells: dict[tuple, list[int]] = {}
    for i, text, part in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = "".join(letter for letter, fails in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < i}.items() if fails)
        cell = cells.setdefault((part, failed), [0, 0, 0])
        for k, one in enumerate((True, *marks.get(i, (False, False)))):
            cell[k] += one
    expected: dict[tuple, list[int]] = {}
    for (part, failed), (n, good, toxic) in cells.items():
        for order in map("".join, permutations("ABCDE")):
            for step, letter in enumerate(order, 1):
                before, fails = any(x in failed for x in order[:step - 1]), letter in failed
                removed = fails and not before
                row = expected.setdefault((part, order, step), [0] * 6)
                for k, count in enumerate((0 if before or fails else n, removed * n, (fails and before) * n, (failed == letter) * n, removed * good, removed * toxic)):
                    row[k] += count
    shapley: dict[tuple, int] = {}
    for (part, order, step), row in expected.items():
        shapley[part, order[step - 1]] = shapley.get((part, order[step - 1]), 0) + row[1]
    rows = queries.filter_interactions(spark, folder).collect()
    assert {tuple(r)[:3]: list(r[3:]) for r in rows} == {k: [*v, shapley[k[0], k[1][k[2] - 1]]] for k, v in expected.items()}
    assert len(rows) == len(expected)
