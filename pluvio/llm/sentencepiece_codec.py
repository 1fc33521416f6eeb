"""SentencePiece encoding and decoding for merge-type (BPE) models, by backtracking.

Merging pairs of symbols one at a time is replaced by a search from left to right: take the
longest piece that starts here, and accept it if it can stand beside the piece before it,
which is so when merging the two pieces' characters anew yields exactly these two. If no piece
fits, go back one piece and remember in a bitfield that nothing leads on from this position.
The pieces at all positions come from one pass of an Aho-Corasick automaton.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

SPACE = "▁"
# Texts are encoded part by part, and so many different parts are remembered.
REMEMBERED = 400_000


class _Neighbours(dict):
    """Whether a piece can stand behind another one (or in front), found out when asked for."""

    def __init__(self, codec: Codec, left: str):
        self.codec, self.left = codec, left

    def __missing__(self, right: int) -> bool:
        pair = [p for p in (self.left, self.codec.pieces[right]) if p]
        self[right] = fits = self.codec.merged("".join(pair)) == pair
        return fits


class Codec:
    """Encodes and decodes as the sentencepiece library does, without begin and end ids.

    Serves BPE models that keep texts as they are (identity normalisation, one space put in
    front, white space neither removed nor moved behind words); others raise ValueError.
    """

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        self.pieces = [library.id_to_piece(i) for i in ids]
        probe = " Aﬁ  b\n½ "
        if library.decode(library.encode(probe)) != probe or not library.encode("a", out_type=str)[0].startswith(SPACE):
            raise ValueError("the model changes texts before it encodes them")
        self.bytes = {i: int(p[3:5], 16) for i, p in enumerate(self.pieces) if library.is_byte(i)}
        self.byte_ids = {b: i for i, b in self.bytes.items()}
        self.unknown = library.unk_id()
        self.silent = {i for i in ids if library.is_control(i)}
        normal = [i for i in ids if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))]
        self.ids = {self.pieces[i]: i for i in normal}
        self.score = {self.pieces[i]: library.get_score(i) for i in normal}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        self.sizes = [len(p) for p in self.pieces]
        # For each piece the next shorter one that it starts with.
        self.shorter = [next((self.ids[p[:k]] for k in range(len(p) - 1, 0, -1) if p[:k] in self.ids), -1) for p in self.pieces]
        self.plain = [None if i in self.bytes or i in self.silent or i == self.unknown else p for i, p in enumerate(self.pieces)]
        self.fits = [_Neighbours(self, p) for p in [*self.pieces, ""]]
        self.parts = self._parts()

    def _parts(self) -> re.Pattern:
        """Splits a text where no piece reaches across, so that parts can be encoded one by one.

        That is before spaces, around characters that only stand alone, and before marks (such
        as a comma) that no piece has behind a letter.
        """
        longer = [p for p in self.ids if len(p) > 1]
        if any(SPACE in p.lstrip(SPACE) for p in longer):
            return re.compile(r"(?s).+")
        used = {c for p in longer for c in p} - {SPACE}
        marks = {c for c in used if not c.isalnum()}
        while behind := {b for p in longer for a, b in zip(p, p[1:]) if b in marks and a not in marks and a != SPACE}:
            marks -= behind
        mark, other = ("".join(map(re.escape, sorted(x))) for x in (marks, used - marks))
        parts = [f"{SPACE}*[{mark}]*[{other}]+", f"{SPACE}*[{mark}]+"] if marks else [f"{SPACE}*[{other}]+"]
        return re.compile("|".join([*parts, f"{SPACE}+", f"[^{mark}{other}]"]))

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging: the best pair first, the left one of equals."""
        parts = list(text)
        while True:
            best, at = None, -1
            for k in range(len(parts) - 1):
                score = self.score.get(parts[k] + parts[k + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, k
            if at < 0:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _encode_part(self, part: str) -> list[int]:
        if len(part) == 1 and part not in self.ids:
            return [self.byte_ids.get(b, self.unknown) for b in part.encode("utf-8", "surrogatepass")] if self.byte_ids else [self.unknown]
        size = len(part)
        longest, sizes, shorter = [-1] * (size + 1), self.sizes, self.shorter
        for end, (length, piece) in self.automaton.iter(part):
            longest[end + 1 - length] = piece
        out, at, dead = [], 0, 0
        piece, fits = longest[0], self.fits[-1]
        while at < size:
            while piece >= 0:
                if fits[piece] and not (dead and dead >> at + sizes[piece] & 1):
                    break
                piece = shorter[piece]
            if piece >= 0:
                out.append(piece)
                at += sizes[piece]
                fits, piece = self.fits[piece], longest[at]
            elif out:
                dead |= 1 << at
                piece = out.pop()
                at -= sizes[piece]
                fits, piece = self.fits[out[-1] if out else -1], shorter[piece]
            else:
                # A character that no piece holds stands between pieces: encode around it.
                return self._around(part)
        return out

    def _around(self, part: str) -> list[int]:
        out, known = [], ""
        for char in part:
            if char in self.ids:
                known += char
                continue
            out += (self._encode_part(known) if known else []) + self._encode_part(char)
            known = ""
        return out + (self._encode_part(known) if known else [])

    def split(self, text: str) -> list[str]:
        return self.parts.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def encode(self, text: str) -> list[int]:
        return [i for part in self.split(text) for i in self._encode_part(part)]

    def decode(self, ids: list[int], inside: bool = False) -> str:
        """The text of some ids. ``inside`` keeps a space in front, as ids amid a text need."""
        try:
            text = "".join([self.plain[i] for i in ids])
        except TypeError:
            text = self._decode_mixed(ids)
        return (text if inside else text.removeprefix(SPACE)).replace(SPACE, " ")

    def _decode_mixed(self, ids: list[int]) -> str:
        """Pieces joined as they are, with bytes put together to characters."""
        out, raw = [], bytearray()
        for i in ids:
            if i in self.bytes:
                raw.append(self.bytes[i])
                continue
            if raw:
                out.append(_characters(raw))
                raw = bytearray()
            if i not in self.silent:
                out.append(" ⁇ " if i == self.unknown else self.pieces[i])
        return "".join([*out, _characters(raw)])


def _characters(raw: bytearray) -> str:
    """Bytes as text; each byte that is no part of a character becomes U+FFFD."""
    out, at = "", 0
    while at < len(raw):
        for size in (1, 2, 3, 4):
            try:
                out += raw[at:at + size].decode()
                at += size
                break
            except UnicodeDecodeError:
                continue
        else:
            out += "�"
            at += 1
    return out


class _Parts(dict):
    """What is known of each part met so far, in any task of this process; starts anew when full."""

    def __init__(self, codec: Codec, describe):
        self.codec, self.describe = codec, describe

    def __missing__(self, part: str):
        if len(self) >= REMEMBERED:
            self.clear()
        out = self.describe(self.codec, self.codec._encode_part(part))
        if len(part) < 64:
            self[part] = out
        return out


_CODECS: dict[bytes, Codec] = {}
_PARTS: dict[tuple[bytes, str], _Parts] = {}


def _known(model: bytes, kind: str) -> tuple[Codec, _Parts]:
    """One codec and memory per model and process, so that tasks share what they have learnt."""
    key = sha256(model).digest()
    own = _CODECS.get(key) or _CODECS.setdefault(key, Codec(model))
    return own, _PARTS.setdefault((key, kind), _Parts(own, _DESCRIPTIONS[kind]))


_DESCRIPTIONS = {
    "ids": lambda own, ids: np.array(ids, np.int32).tobytes(),
    "digests": lambda own, ids: (len(ids), ",".join(map(str, ids)), own.decode(ids, inside=True)),
}


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _texts(column: pa.Array) -> Iterator[str]:
    return (x.as_py() or "" for x in column)


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with the ids of each whole text in a new column ``tokens``.

    A column of that name is replaced; all others stay. Null and empty texts have no ids.
    """
    docs = docs.drop("tokens")
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, parts = _known(model, "ids")
        for batch in batches:
            rows = [b"".join([parts[p] for p in own.split(text)]) for text in _texts(batch.column(at))]
            ends = np.cumsum([0, *(len(x) // 4 for x in rows)]).astype(np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(rows), np.int32)))
            yield pa.record_batch([*batch.columns, tokens], names=[*batch.schema.names, "tokens"])

    return docs.mapInArrow(run, StructType([*docs.schema, StructField("tokens", ArrayType(IntegerType()))]))


def decode(tokens: DataFrame, model: bytes) -> DataFrame:
    """``tokens`` with the text of its column ``tokens`` in ``text``; null ids give a null text."""
    tokens = tokens.drop("text")
    at = tokens.columns.index("tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, _ = _known(model, "ids")
        for batch in batches:
            texts = [None if x is None else own.decode(x) for x in batch.column(at).to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"])

    return tokens.mapInArrow(run, StructType([*tokens.schema, StructField("text", StringType())]))


def round_trips(docs: DataFrame, model: bytes) -> DataFrame:
    """Digests of each text's ids and of the text decoded from them, without storing either.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (decimal ids joined by commas) and
    ``decoded_sha256`` (UTF-8), one row per row of ``docs``. A null text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, parts = _known(model, "digests")
        for batch in batches:
            count, ids, decoded = [], [], []
            for text in _texts(batch.column(1)):
                found = [parts[p] for p in own.split(text)]
                sizes, numbers, texts = zip(*found) if found else ((), (), ())
                count.append(sum(sizes))
                ids.append(sha256(",".join(numbers).encode()).hexdigest())
                decoded.append(sha256("".join(texts)[1:].encode()).hexdigest())
            yield pa.record_batch([batch.column(0), pa.array(count, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                                  names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
