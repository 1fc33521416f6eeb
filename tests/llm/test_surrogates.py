"""Surrogates for invented personal data: none keeps its value, and one person stays one person."""

from __future__ import annotations

import time

import pytest

from pluvio.llm import surrogates
from pluvio.llm.surrogates import GIVEN, Surrogates


def test_no_listed_name_keeps_its_value():
    for k in range(1000):
        own = Surrogates(f"key {k}".encode())
        for names in GIVEN.values():
            new = [own.of("name", name) for name in names]
            assert sorted(new) == sorted(names) and not any(map(str.__eq__, new, names))


@pytest.mark.parametrize("kind, values", [
    ("phone", ["12", "34", "7"]), ("name", ["Li", "Xu", "Ло", "Ñu", "Öz"]), ("ip", ["1.2.3.4", "999.1.1.1"]), ("ipv6", ["::1", "fe80::1", "1:2:3:4:5:6:7:8"])])
def test_no_short_value_stays(kind, values):
    for k in range(50):
        own = Surrogates(bytes([k]))
        assert all(own.of(kind, v) != v for v in values)


def test_one_number_in_several_forms():
    own = Surrogates(b"key")
    new = [own.replace(t)[0] for t in ("+1 415 555 2671", "(415) 555-2671", "+14155552671", "415-555-2671")]
    assert len({"".join(c for c in n.removeprefix("+1") if c.isdecimal()) for n in new}) == 1 and "415" not in new[1][:5]
    german = [own.replace(t)[0] for t in ("+49 (0)30 12345678", "030 12345678", "+49 30 12345678")]
    assert len({"".join(c for c in n if c.isdecimal())[-10:] for n in german}) == 1


def test_unlisted_names_become_names_of_the_same_gender_and_script():
    own = Surrogates(b"key")
    text = "Mrs Brigitte Miller met Mr Torsten Kohl and Dr. Gudrune Kohl; Brigitte left. Госпожа Зинаида Белова"
    new, kinds = own.replace(text.replace("Госпожа", "госпожа"))
    words = new.replace(";", "").replace(".", "").split()
    assert words[1] in GIVEN["f", "Latin"] and words[5] in GIVEN["m", "Latin"] and words[9] in GIVEN["f", "Latin"] and words[9] != words[1]
    assert words[11] == words[1] and words[6] == words[10] == own.of("name", "Kohl") and words[-2] in GIVEN["f", "Cyrillic"]
    assert kinds == ["name"] * 5
    # With more people than listed names, all stay apart.
    crowd = [f"Mr {a}{b}olf Kohl" for a in "BDFGHK" for b in "aeiou"]
    assert len(set(own.replace(", ".join(crowd))[0].split(", "))) == len(crowd)


def test_accounts_and_keys():
    own = Surrogates(b"key")
    account, key = "GB82 WEST 1234 5698 7654 32", "AKIA" + "Q7" * 8
    new, kinds = own.replace(f"{account}, {key}, fe80::12ab:1 at 12:30:45")
    assert kinds == ["iban", "key", "ipv6"] and new.endswith(" at 12:30:45")
    found = new.split(", ")[0]
    assert [len(w) for w in found.split(" ")] == [4, 4, 4, 4, 4, 2] and found[:2] == "GB" and not any(a == b for a, b in zip(found.split()[1:], account.split()[1:]))
    plain = found.replace(" ", "")
    assert surrogates.iban_check("GB", plain[4:]) == int(plain[2:4])
    assert new.split(", ")[1][:4] == "AKIA" and new.split(", ")[1] != key


@pytest.mark.parametrize("word", ["a" * 1_000_000, "a" * 1_000_000 + "@", "7" * 1_000_000, "A" * 1_000_000, "ab:" * 300_000])
def test_long_words_take_no_time(word):
    began = time.monotonic()
    new, kinds = Surrogates(b"key").replace(f"b.c@mail.example.com {word}")
    assert kinds == ["email"] and new.endswith(f" {word}")
    assert time.monotonic() - began < 2


def test_a_key_is_required(spark):
    with pytest.raises(ValueError, match="secret"):
        surrogates.replace_personal_data(spark.createDataFrame([(1, "x")], "doc_id long, text string"), b"")
