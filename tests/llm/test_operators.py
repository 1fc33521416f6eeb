"""Operators on small invented rows, against plain Python versions of the same rule."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece

from pluvio.llm import (decontamination, jaccard_join, language_id, sentencepiece_codec, substring_dedup, suffix_dedup, surrogates,
                        topk_search, toxicity, url_filter)

SCHEMA = "doc_id long, text string, start string"


def texts() -> list[tuple[int, str | None]]:
    """Random words with copies, edited copies, shared passages, repeats and odd rows; all made up."""
    draw = random.Random(7)
    vocabulary = ["lorem", "ipsum", "Dolor", "sit", "amet,", "été", "x", "consectetur", "über", "a" * 30]
    base = [" ".join(draw.choice(vocabulary) + str(draw.randrange(40)) for _ in range(draw.randrange(3, 90))) for _ in range(25)]
    rows: list[str | None] = [*base, base[3], base[3], None, "", " \n\t ", "one", "one", "same " * 200, "same " * 90, "z" * 400, "z" * 130]
    for text in base[:12]:
        words = text.split()
        words[draw.randrange(len(words))] = "edited"
        rows += [" ".join(words), f"{draw.choice(base)}\n{text} {draw.random()}"]
    order = list(range(len(rows)))
    draw.shuffle(order)
    return [(10 * i, rows[k]) for i, k in enumerate(order)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "other") for i, t in texts()], SCHEMA).repartition(3)


def left_over(split, join, width: int) -> dict:
    """What stays of each text without windows that start in a smaller document."""
    units = [(i, split((t or "").encode())) for i, t in texts()]
    first: dict = {}
    for i, unit in units:
        for k in range(len(unit) - width + 1):
            first.setdefault(tuple(unit[k:k + width]), i)
    out = {}
    for i, unit in units:
        gone = {k + j for k in range(len(unit) - width + 1) if first[tuple(unit[k:k + width])] < i for j in range(width)}
        out[i] = (len(gone), join([x for k, x in enumerate(unit) if k not in gone]))
    return out


def test_repeated_words_go(docs):
    found = {r.doc_id: (r.n_removed, r.kept.encode()) for r in substring_dedup.drop_repeated_words(docs).collect()}
    assert found == left_over(bytes.split, b" ".join, 13)


def test_repeated_bytes_go(docs):
    found = {r.doc_id: (r.n_removed, bytes(r.kept)) for r in suffix_dedup.drop_repeated_bytes(docs).collect()}
    assert found == left_over(list, bytes, 50)


def test_linked_documents(docs):
    sets = {}
    for i, text in texts():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs).collect()}
    assert found == {i: (len(s), component[i]) for i, s in sets.items()}


def test_links_within_a_group(spark, monkeypatch):
    # Made-up words. All three texts share the two rarest shingles, and only the last two are similar.
    rows = [(1, "a x c d e f g h i j k"), (2, "a b c d e f g h i j k"), (3, "a b c d e f g h i j y")]
    rare, _ = jaccard_join.shingle_sets(np.frombuffer(b"c d e f g h", np.uint8), np.array([0, 11]), 5)
    order = np.ones(1 << 16, dtype=np.int32)
    order[(rare % np.uint64(len(order))).astype(np.int64)] = 0
    monkeypatch.setattr(jaccard_join, "_frequencies", lambda docs, n: order)
    found = jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {1: 1, 2: 2, 3: 2}


def test_benchmark_overlap(spark, docs):
    source = next(t for _, t in texts() if t and len(t.split()) > 40)
    items = spark.createDataFrame([(1, " ".join(source.split()[5:30])), (2, "one"), (3, None), (4, "never seen here")], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.benchmark_overlap(docs, items).collect()}
    for i, text in texts():
        assert ("2" in found[i].items) == ((text or "").strip() == "one")
        if text == source:
            assert "1" in found[i].items and found[i].n_hit >= 25 and found[i].contaminated
    assert len(found) == len(texts())


def test_empty_tables(spark, docs):
    none = docs.where("doc_id < 0")
    assert substring_dedup.drop_repeated_words(none).count() == suffix_dedup.drop_repeated_bytes(none).count() == 0
    assert jaccard_join.similar_documents(none).count() == 0
    assert language_id.identify(docs, {}).where("lang_pred <> 'und'").count() == 0


@pytest.fixture(scope="module")
def model() -> bytes:
    return sentencepiece_codec.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_codec_equals_library(model):
    library, own, draw = sentencepiece.SentencePieceProcessor(model_proto=model), sentencepiece_codec.Codec(model), random.Random(3)
    samples = [t or "" for _, t in texts()] + ["".join(draw.choice("abtheinr  ▁\n\té€😀中1.,#\0ﬁ") for _ in range(draw.randrange(24))) for _ in range(2000)]
    for text in samples:
        ids = library.encode(text)
        assert own.encode(text) == ids and own.decode(ids) == library.decode(ids)
    for _ in range(2000):
        ids = [draw.randrange(draw.choice([300, 32000])) for _ in range(6)]
        assert own.decode(ids) == library.decode(ids)


def test_tokens_round_trip(docs, model):
    encoded = sentencepiece_codec.encode(docs, model)
    back = sentencepiece_codec.decode(encoded.select("doc_id", "tokens"), model)
    assert {r.doc_id: r.text for r in back.collect()} == {i: t or "" for i, t in texts()}


def test_largest_products(spark):
    draw = np.random.default_rng(5)
    values = np.vstack([draw.integers(-200, 200, (900, 6)), np.zeros((3, 6), int), np.full((4, 6), 90)])
    table = spark.createDataFrame([(i, v) for i, v in enumerate(values.tolist())] + [(5000, None)], "vec_id long, vector array<long>")
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in topk_search.largest_products(table, table.where("vec_id % 50 = 0"), 5).collect()}
    for q in range(0, len(values), 50):
        scores = values @ values[q]
        best = [i for i in np.lexsort((np.arange(len(values)), -scores)) if i != q][:5]
        assert [found[q, k + 1] for k in range(5)] == [(i, scores[i]) for i in best]


def test_url_rules(spark):
    urls = {1: "https://Www.Example.com/en/a?b", 2: "http://m.example.com/en/", 3: "http://a.net/es/x", 4: "http://b.org/", 5: None,
            6: "example.com/en/", 7: "http://example.com", 8: "http://notexample.com/en/"}
    rules = {"com/": True, "example.com/en/": False, "www.example.com/en/": True, "net/es/": False}
    found = url_filter.judge(spark.createDataFrame(list(urls.items()), "page_id long, url string"), rules).collect()
    assert {r.page_id: r.rule for r in found} == {1: "www.example.com/en/", 2: "example.com/en/", 3: "net/es/", 4: None, 5: None, 6: None, 7: None, 8: "com/"}
    assert {r.page_id for r in found if not r.allowed} == {2, 3}


def test_surrogates(spark):
    # Invented personal data.
    own = surrogates.Surrogates(b"key")
    text = "Mrs Anna Miller, anna.m7@mail.example.com, +1 (017) 555-7713, 97.51.17.173, 4111 1111 1111 1111; again anna.m7@mail.example.com"
    new, kinds = own.replace(text)
    assert kinds == ["name", "email", "phone", "ip", "card", "email"] and len(new.split(",")) == 5
    assert new.split()[1] in surrogates.GIVEN["f", "Latin"] and new.count(new.split(",")[1].strip()) == 2
    card = "".join(c for c in new.split(",")[4].split(";")[0] if c.isdecimal())
    assert surrogates.check_digit(card[:-1]) == int(card[-1])
    assert len({own.of("phone", f"555-{i:04d}") for i in range(10_000)}) == 10_000
    table = spark.createDataFrame([(1, text, "x"), (2, None, "y"), (3, "nothing to hide", "z")], "doc_id long, text string, entities string")
    found = {r.doc_id: (r.text, r.entities) for r in surrogates.replace_personal_data(table, b"key").collect()}
    assert found == {1: (new, kinds), 2: (None, []), 3: ("nothing to hide", [])}


@pytest.mark.parametrize("number", [
    # Invented numbers in the usual English, French, German and Spanish forms.
    "+14155552671", "(415) 555-2671", "415-555-2671", "+44 20 7946 0958", "07700 900123",
    "+33 6 12 34 56 78", "+33612345678", "06 12 34 56 78", "06.12.34.56.78", "0612345678",
    "+49 171 1234567", "+49 (0)30 12345678", "030 12345678", "030/12345678", "0171 23 45 678", "01711234567",
    "+34 612 34 56 78", "612 34 56 78", "612 345 678", "91 123 45 67",
])
def test_phone_forms(number):
    new, kinds = surrogates.Surrogates(b"key").replace(f"Tel. {number}, 12 h")
    assert kinds == ["phone"] and number not in new
    assert [c for c in new if not c.isdecimal()] == [c for c in f"Tel. {number}, 12 h" if not c.isdecimal()]
    assert new.endswith(", 12 h") and (number[0] != "+" or new[5:7] == number[:2])


def test_numbers_that_are_no_phones():
    text = "On 05.06.2019 10:30, 2019-12-31 and 05-06-2019: 12 34 56 of 1234567890"
    assert surrogates.Surrogates(b"key").replace(text) == (text, [])


def test_names_without_title():
    # Invented people.
    own = surrogates.Surrogates(b"key")
    new, kinds = own.replace("Miller came. Mrs Anna Miller sat; Anna Miller said, Miller's and Annas. Dr. Miller, Millerton")
    given, family = own.of("name", "Anna"), own.of("name", "Miller")
    assert new == f"{family} came. Mrs {given} {family} sat; {given} {family} said, {family}'s and {given}s. Dr. {family}, Millerton"
    assert kinds == ["name"] * 6 and given != "Anna" and family != "Miller"
    for title in ("Dr", "M.", "Frau Dr.", "Herrn", "Mlle", "Sra."):
        assert own.replace(f"{title} Miller")[0] == f"{title} {family}"


def test_symbols_have_no_language(spark):
    texts = ["…", "★ ★", "😀", "12 €", "", "é", "да …", "a …"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = language_id.identify(table, {"en": b"the cat sat on the mat", "fr": "un été passé".encode()}).collect()
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {0, 1, 2, 3, 4}
    assert all(r.score == 0 for r in found if r.lang_pred == "und")


def test_languages_with_short_texts_only(spark):
    rows = [(1, "a long text " * 5, "en"), (2, "short", "en"), (3, "kurz", "de"), (4, "", "fr"), (5, None, "fr")]
    found = language_id.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert found == {"en": b"a long text " * 5 + b"\n", "de": b"kurz\n"}


def test_held_out_accuracy(spark, data_dir):
    from pluvio.llm import queries

    folder = os.path.join(data_dir, "sf0.1")
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    tried = [r for r in queries.text_languages(spark, folder).collect() if r.held_out]
    assert sum(r.lang_pred == known[r.doc_id] for r in tried) > 0.99 * len(tried)
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    tried = [r for r in queries.toxicity_scores(spark, folder).collect() if r.held_out and r.doc_id in toxic]
    assert sum(r.predicted == toxic[r.doc_id] for r in tried) > 0.96 * len(tried)


def test_grammar_reads_clauses():
    grammar = toxicity.Grammar({"moron ": 3.0}, np.zeros(13))
    said, denied = (grammar.features(t) for t in ("You are a moron.", "You are not a moron."))
    assert toxicity.READINGS[int(said.argmax())] == ("insult", True, "said")
    assert toxicity.READINGS[int(denied.argmax())] == ("insult", True, "denied")
    assert not grammar.features("").any() and not grammar.features("Oxymorons aside.").any()
    assert list(grammar.clauses("well. a moron.moron! so, moron")) == [" a moron.", "moron!", " so, moron"]
