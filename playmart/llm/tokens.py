"""Encoding whole texts with a public tokenizer inside Spark tasks."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: A blank that does not start a word.
LOOSE_BLANK = re.compile(r" (?:\s|\Z)")
#: How byte-level vocabularies spell a blank.
BLANK = "\u0120"
#: Where byte-level vocabularies cut a text before merging.
UNITS = regex.compile(r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Characters beyond Latin ones are left to the tokenizer, whose Unicode tables may differ from ours.
LATIN = re.compile(r"[\x00-\u024F]*\Z")
#: Most text pieces whose ids one Python worker remembers; it changes speed only.
REMEMBERED_PIECES = 1_000_000


def byte_letters() -> list[str]:
    """How byte-level vocabularies spell each byte: visible Latin-1 characters as themselves, others from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in visible else next(others)) for b in range(256)]


class KnownPieces(dict):
    """Ids of text pieces as bytes; an unknown piece is encoded when it is looked up.

    When half of ``REMEMBERED_PIECES`` are held, a new generation starts, and pieces of the
    one before are taken over as they occur again: frequent ones stay known.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self._tokenizer, self._merge = tokenizer, tokenizer.model.tokenize
        self._letters = dict(enumerate(byte_letters()))
        self._before: dict[str, bytes] = {}

    def next_generation(self) -> None:
        self._before = dict(self)
        self.clear()

    def __missing__(self, piece: str) -> bytes:
        ids = self._before.get(piece)
        if ids is None:
            ids = self._encode(piece)
        self[piece] = ids
        return ids

    def _encode(self, piece: str) -> bytes:
        if piece.isascii():
            if piece[:1] == " " and piece[1:].isalpha():  # one word, as most pieces are
                return array("I", [token.id for token in self._merge(BLANK + piece[1:])]).tobytes()
        elif not LATIN.match(piece):
            return array("I", self._tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        units = UNITS.findall(piece)
        if len(units) != 1:
            return b"".join([self[unit] for unit in units])
        spelled = piece.encode().decode("latin-1").translate(self._letters)
        return array("I", [token.id for token in self._merge(spelled)]).tobytes()


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, remembering pieces.

    Byte-level BPE never merges across the blank that starts a word, so a text
    is cut before each blank followed by a visible character and each distinct
    piece is encoded once.  A text that spells a special token is encoded as a whole.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._special = re.compile("|".join(re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()) or r"(?!)")
        self._known = KnownPieces(self._tokenizer)

    @property
    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size()

    @staticmethod
    def _pieces(text: str) -> list[str]:
        if "\0" in text:
            return [text]
        pieces = text.replace(" ", "\0 ").split("\0")
        if not LOOSE_BLANK.search(text):
            return pieces
        joined = pieces[:1]
        for piece in pieces[1:]:
            if len(piece) == 1 or piece[1].isspace():
                joined[-1] += piece
            else:
                joined.append(piece)
        return joined

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        if len(self._known) > REMEMBERED_PIECES // 2:
            self._known.next_generation()
        ids_of, out = self._known.__getitem__, []
        for text in texts:
            if text and self._special.search(text):
                out.append(array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes())
            else:
                out.append(b"".join(map(ids_of, self._pieces(text))) if text else b"")
        return out


@lru_cache(maxsize=2)
def encoder(definition: str) -> TextEncoder:
    """The encoder of this Python worker, kept between batches and tasks."""
    return TextEncoder(definition)


def tokenizer_definition(path: str) -> str:
    """The tokenizer file's content, to be sent to the tasks: executors need no such file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def token_ids(spark: SparkSession, text: Column, tokenizer_path: str, end_id: int) -> Column:
    """Binary column of a text's ids (little-endian unsigned 32-bit), ``end_id`` last.

    A null text encodes like an empty one: only the end id.
    """
    shared = spark.sparkContext.broadcast(tokenizer_definition(tokenizer_path))
    end = array("I", [end_id]).tobytes()

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        out = []
        ready = encoder(shared.value)
        for first in range(0, len(texts), 1000):
            out += [ids + end for ids in ready.encode(texts.slice(first, 1000).to_pylist())]
        return pa.array(out, pa.binary())

    return encode(text)
