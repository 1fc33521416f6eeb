"""Replacing personal data by made-up data of the same kind and form.

An entity's surrogate follows from a secret key and the entity alone, so the same person or
number gets the same surrogate in every document, wherever that is processed. All strings of one
form stand in a circle in a keyed order, and each is replaced by the next: none keeps its value, two
never get the same, and lengths, signs, letter case, script and check digits stay right. Vowels
replace vowels, so that words can be read aloud.

Given names change within lists of the same gender and script. Other given names get one of the list
that the text doesn't use yet; persons of different texts are then told apart by their family names.
"""

from __future__ import annotations

import hmac
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

ROUNDS = 6
REMEMBERED = 100_000

# Titles that announce a name, those of women, of men and of both.
TITLES = {
    "f": "Mrs|Ms|Miss|Frau|Fräulein|Mme|Mlle|Madame|Mademoiselle|Señora|Señorita|Sra|Srta|Dra|Doctora|Profesora|г-жа|госпожа",
    "m": "Mr|Herrn?|Monsieur|M(?=\\.)|Señor|Sr|г-н|господин",
    "": "Dr|Doctor|Prof|Professor|Doktor|Docteur|Profesor",
}
_TITLE = "|".join(TITLES.values())
# Given names that replace each other, by gender and script.
GIVEN = {
    ("f", "Latin"): "Alice Anna Carla Clara Claire Diana Elena Emma Helen Ines Julia Laura Lena Maria Marie Mary Nina Nora Paula Sara Sofia Susan".split(),
    ("m", "Latin"): "Adam Alan Bruno Carlos David Emil Erik Felix Hugo Jack James John Juan Karl Leon Louis Lucas Marco Martin Oscar Paul Peter".split(),
    ("f", "Cyrillic"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга София Юлия".split(),
    ("m", "Cyrillic"): "Антон Борис Виктор Денис Иван Олег Павел Роман Сергей Юрий".split(),
}

# Country codes have one to three digits, which the first ones tell.
_COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}|\d{1,2}(?=\D))"
# Usual forms of phone numbers, those that say most about where a number ends first.
_PHONES = [
    r"\+[1-9]\d{6,14}",
    r"(?:\+\d{1,3}[ .-]?(?:\(0\)[ .-]?)?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}",
    # Pairs of digits, behind a country code or the 0 of calls within a country.
    r"(?:\+\d{1,3}[ .-]?(?:\(0\)[ .-]?)?|0)[1-9](?P<gap>[ .-]?)\d\d(?:(?P=gap)\d\d){3}\d?",
    r"(?:\+\d{1,3}[ .-]?)?(?:[6-9]\d\d(?:[ .-]\d\d){3}|9\d[ .-]\d{3}(?:[ .-]\d\d){2})",
    r"0[1-9]\d{1,3}[ /-](?:\d[ -]?){4,7}\d",
    r"\+[1-9](?:[ ./()-]{0,2}\d){6,14}",
]

_PATTERNS = {
    # An address starts where a word does; to look for it at every letter would take long words too long.
    "email": r"(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+",
    "iban": r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "key": r"(?<!\w)AKIA[A-Z0-9]{16,}+(?!\w)",
    "ipv6": r"(?<![\w:])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)",
    "card": r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "phone": rf"(?<![\w.])(?:{'|'.join(_PHONES)})(?!\w)",
    "name": rf"(?P<titles>\b(?:(?:{_TITLE})\.? )+)(?P<who>[^\W\d_a-zа-я][^\W\d_]+(?: [^\W\d_a-zа-я][^\W\d_]+)?)",
}
_ENTITY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _PATTERNS.items()))
# Every entity has one of these; most texts have none and are passed on at once.
_HINT = re.compile(rf"@|AKIA|:[0-9A-Fa-f]{{0,4}}:|\d[\d .()/-]{{5,}}\d|\b(?:{_TITLE})\.? ")

# Characters replace each other within a line.
ALPHABETS = ["0123456789", "aeiou", "AEIOU", "bcdfghjklmnpqrstvwxyz", "BCDFGHJKLMNPQRSTVWXYZ", "äöüéèêíáóúà", "ÄÖÜÉÈÊÍÁÓÚÀ", "ñçßšž", "ÑÇŠŽ",
             "аеиоуыэюя", "АЕИОУЫЭЮЯ", "бвгджзйклмнпрстфхцчшщ", "БВГДЖЗЙКЛМНПРСТФХЦЧШЩ"]
HEX = ["0123456789abcdef", "0123456789ABCDEF"]


class Surrogates:
    """Keyed, reversible replacements that keep the form of what they replace."""

    def __init__(self, key: bytes):
        self.key = key
        self.of = lru_cache(REMEMBERED)(self._of)

    def _number(self, use: str, size: int) -> int:
        digest = hmac.digest(self.key, use.encode(), "sha256")
        return int.from_bytes(digest, "big") % size

    def permute(self, value: int, size: int, use: str, back: bool = False) -> int:
        """One of ``size`` numbers for another: keyed rounds on two halves, again while out of range."""
        half = 1
        while half * half < size:
            half += half if half < 64 else half >> 3
        while True:
            high, low = divmod(value, half)
            for turn in range(ROUNDS):
                if back:
                    turn = ROUNDS - 1 - turn
                    high, low = (low - self._number(f"{use}|{turn}|{high}", half)) % half, high
                else:
                    high, low = low, (high + self._number(f"{use}|{turn}|{low}", half)) % half
            value = high * half + low
            if value < size:
                return value

    def distinct(self, value: int, size: int, use: str) -> int:
        """The next of ``size`` numbers in their keyed order, checked to be that of no other one."""
        place = self.permute(value, size, use)
        new = self.permute((place + 1) % size, size, use, back=True)
        if (self.permute(new, size, use) - 1) % size != place:
            raise ArithmeticError("two values share a surrogate")
        return new

    def _spelt(self, text: str, use: str, alphabets: list[str] = ALPHABETS) -> str:
        """Another text with characters of the same ``alphabets`` at every place; all else stays."""
        lines = [next((n for n, line in enumerate(alphabets) if c in line), -1) for c in text]
        value, size = 0, 1
        for c, n in zip(text, lines):
            if n >= 0:
                value, size = value * len(alphabets[n]) + alphabets[n].index(c), size * len(alphabets[n])
        if size == 1:
            return text
        # Texts of one form share their order. Lines are told apart by letter.
        form = "".join(chr(97 + n) if n >= 0 else c for c, n in zip(text, lines))
        value, out = self.distinct(value, size, f"{use} {form}"), []
        for c, n in zip(reversed(text), reversed(lines)):
            if n >= 0:
                value, place = divmod(value, len(alphabets[n]))
                c = alphabets[n][place]
            out.append(c)
        return "".join(reversed(out))

    def _digits(self, text: str, use: str) -> str:
        """Other digits in the same places; how they are grouped doesn't matter."""
        return _filled(text, self._spelt("".join(c for c in text if c.isdecimal()), use), str.isdecimal)

    def _of(self, kind: str, text: str) -> str:
        if kind == "email":
            # One address in two spellings of case is one person.
            name, _, host = text.lower().rpartition("@")
            host, _, top = host.rpartition(".")
            return f"{self._spelt(name, 'name')}@{self._spelt(host, 'host')}.{top}"
        if kind == "ip" and max(map(int, text.split("."))) < 256:
            new = self.distinct(int.from_bytes(map(int, text.split("."))), 1 << 32, "ip4")
            return ".".join(map(str, new.to_bytes(4)))
        if kind == "ipv6":
            return self._spelt(text, "ip6", HEX)
        if kind == "key":
            return text[:4] + self._spelt(text[4:], "key", ["ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"])
        if kind == "iban":
            plain = text.replace(" ", "")
            body = self._spelt(plain[4:], f"iban {plain[:2]}", ["0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"])
            # The distance from valid check digits stays, so that distinct numbers stay distinct.
            check = (iban_check(plain[:2], body) + int(plain[2:4]) - iban_check(plain[:2], plain[4:]) - 2) % 97 + 2
            return _filled(text, f"{plain[:2]}{check:02d}{body}", str.isalnum)
        if kind == "card":
            digits = "".join(c for c in text if c.isdecimal())
            body = self._digits(digits[:-1], "card")
            last = (check_digit(body) + int(digits[-1]) - check_digit(digits[:-1])) % 10
            return _filled(text, f"{body}{last}", str.isdecimal)
        if kind == "phone":
            # Without the country's code or the 0 before it, one number is the same in all its forms.
            start = re.match(rf"{_COUNTRY}(?:[ .-]?\(0\))?|0", text)
            kept = start.end() if start else 0
            return text[:kept] + self._digits(text[kept:], "phone")
        return " ".join(map(self._name, text.split(" "))) if kind == "name" else self._digits(text, kind)

    def _name(self, word: str) -> str:
        """The surrogate of one word of a name, the same wherever in a name it stands."""
        for (gender, script), names in GIVEN.items():
            if word in names:
                return names[self.distinct(names.index(word), len(names), f"{gender}{script}")]
        return self._spelt(word, "word")

    def _people(self, entities: list[re.Match]) -> dict[str, str]:
        """The surrogate of each word in the names behind titles."""
        people, unlisted = {}, {}
        for found in entities:
            first, *family = (found["who"] or "").split()[:2] or [""]
            for word in filter(None, (first, *family)):
                people.setdefault(word, self.of("name", word))
            if family and not any(first in names for names in GIVEN.values()):
                # Titles such as Dr don't tell; most women's names here end in a or e.
                gender = next((g for g in "fm" if re.search(rf"\b(?:{TITLES[g]})\.? ", found["titles"])), "f" if first[-1] in "aeая" else "m")
                unlisted.setdefault(first, GIVEN[gender, "Cyrillic" if "Ѐ" <= first[0] <= "ӿ" else "Latin"])
        for word, names in unlisted.items():
            start, taken = self._number(f"given {word}", len(names)), {*people.values(), *people}
            free = (names[(start + i) % len(names)] for i in range(len(names)))
            # With more people than names in one text, the spelt surrogate stays.
            people[word] = next((name for name in free if name not in taken), people[word])
        return people

    def replace(self, text: str) -> tuple[str, list[str]]:
        """``text`` with surrogates, and the kinds of the entities found, in order.

        A name behind a title is also replaced where it, or a word of it, stands without one.
        """
        kinds: list[str] = []
        if not _HINT.search(text):
            return text, kinds

        def mention(found: re.Match) -> str:
            kinds.append("name")
            return " ".join(people[word] for word in found[0].split(" "))

        entities = list(_ENTITY.finditer(text))
        people = self._people(entities)
        named = "|".join(sorted(map(re.escape, people)))
        # An s may follow, as in the German genitive.
        again = re.compile(rf"(?<!\w)(?:{named})(?: (?:{named}))*(?=s?(?!\w))") if named else None
        out, done = [], 0
        for found in entities:
            between = text[done:found.start()]
            out.append(again.sub(mention, between) if again else between)
            kind, start = ("name", found.start("who")) if found["who"] else (found.lastgroup, found.start())
            kinds.append(kind)
            new = " ".join(people[word] for word in found["who"].split(" ")) if found["who"] else self.of(kind, found[0])
            out += [text[found.start():start], new]
            done = found.end()
        out.append(again.sub(mention, text[done:]) if again else text[done:])
        return "".join(out), kinds


def _filled(text: str, new: str, replaced: Callable[[str], bool]) -> str:
    chars = iter(new)
    return "".join(next(chars) if replaced(c) else c for c in text)


def check_digit(body: str) -> int:
    """The digit that makes a card number valid."""
    total = sum(sum(divmod(2 * int(c), 10)) if i % 2 == 0 else int(c) for i, c in enumerate(reversed(body)))
    return -total % 10


def iban_check(country: str, body: str) -> int:
    """The two digits that make an account number valid."""
    return 98 - int("".join(str(int(c, 36)) for c in f"{body}{country}00")) % 97


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with surrogates in ``text`` and the kinds of what was replaced in ``entities``.

    Finds e-mail and IP addresses, card, account and phone numbers, access keys, and names behind a
    title with their further mentions in the text. Whoever knows ``key`` can undo the surrogates, so an
    empty one is an error. Digits without any gap count as a phone number only
    behind ``+`` or with a leading 0. All other columns stay (one named ``entities`` is
    replaced). Texts without such data stay as they are; null stays null with no entities.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    docs = docs.drop("entities")
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Surrogates(key)
        for batch in batches:
            texts, kinds = [], []
            for text in batch.column(at):
                new, found = own.replace(text.as_py()) if text.is_valid else (None, [])
                texts.append(new)
                kinds.append(found)
            columns = [*batch.columns[:at], pa.array(texts, pa.string()), *batch.columns[at + 1:], pa.array(kinds, pa.list_(pa.string()))]
            yield pa.record_batch(columns, names=[*batch.schema.names, "entities"])

    return docs.mapInArrow(run, StructType([*docs.schema, StructField("entities", ArrayType(StringType()))]))
