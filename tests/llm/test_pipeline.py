"""The corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import pytest
import sentencepiece

import corpus_pipeline

DRAW = random.Random(8)
VOCABULARY = [f"{a}{b}{c}" for a in "bdfgkl" for b in "aeiou" for c in ("n", "ra", "sti")]


def prose(words: int) -> str:
    return " ".join(DRAW.choice(VOCABULARY) for _ in range(words))


PLAIN, COPIED, TESTED = prose(80), prose(120), prose(60)
DOCS = [(1, PLAIN), (2, COPIED), (3, COPIED + " end"), (4, COPIED), (5, None), (6, ""), (7, ""), (8, f"{prose(30)} {TESTED}"),
        (9, "Write to b.miller@mail.example.com " + prose(40)), (10, "You are a moron. You stupid idiot! I will kill you, you worthless scum."), (11, prose(30_000))]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, entities string"


@pytest.fixture()
def folder(spark, scratch):
    def write(docs):
        rows = [(i, t, None, "s", None if t is None else len(t), "own", "own") for i, t in docs]
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
        spark.createDataFrame([("q1", TESTED), (None, None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
        return scratch
    return write


def test_every_stage_takes_effect(spark, folder):
    root, kept = folder(DOCS), {}
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, root).write.parquet(f"{root}/after {name}")
        docs = spark.read.parquet(f"{root}/after {name}")
        kept[name] = {r.doc_id: r for r in docs.collect()}
        assert docs.columns == columns or name == "tokens"
    left = {1, 2, 5, 6, 7, 9, 11}
    assert set(kept["toxicity"]) == left | {3, 4, 8}
    assert set(kept["near copies"]) == left | {8} and set(kept["benchmark"]) == set(kept["tokens"]) == left
    clean = kept["personal data"]
    assert "b.miller" not in clean[9].text and clean[9].n_chars == len(clean[9].text) and clean[9].entities == clean[9].words == "own"
    assert clean[1].text == PLAIN and clean[5].text is None
    model = sentencepiece.SentencePieceProcessor(model_file=f"{corpus_pipeline.os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    assert all(r.tokens == model.encode(clean[i].text or "") for i, r in kept["tokens"].items())


def test_no_documents(spark, folder):
    assert corpus_pipeline.run(spark, folder([])).count() == 0
