"""Reuse of tokenizer results for the pieces of text between single spaces."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import chain
from typing import Any

import regex

#: What byte-level BPE vocabularies encode by itself, as their split pattern has it.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Results that a worker keeps; when there are more, only those of the texts at hand stay.
KEPT_PIECES = 200_000
#: Encodings of pieces that a worker keeps before it starts anew.
KEPT_ENCODINGS = 600_000
#: Words whose tokens a worker keeps, the last used ones.
KEPT_WORDS = 100_000
#: A space next to other white space.
_WHITE_RUN = re.compile(r" (?:\s|(?<=\s ))")
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def cut(text: str) -> list[str]:
    """Pieces of a text that byte-level BPE tokenizers encode independently.

    The text is cut at single spaces between other characters.  Each space belongs
    to the piece after it but is left out; the first piece has none before it.
    """
    return _LONE_SPACE.split(text) if _WHITE_RUN.search(text) else text.split(" ")


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b if b in shown else 0x100 + hidden.index(b)) for b in range(256)]


def words(piece: str) -> list[str]:
    """The words of a text, as :data:`WORDS` has them."""
    return [piece] if piece.removeprefix(" ").isalpha() else WORDS.findall(piece)


class PieceResults:
    """Results of a function of pieces, worked out once for each distinct piece."""

    def __init__(self, compute: Callable[[list[str]], Iterable[Any]], kept: int = KEPT_PIECES):
        self._compute, self._kept = compute, kept
        self._later: dict[str, Any] = {}

    def of(self, texts: list[str]) -> list[list[Any]]:
        """For each text the results of its pieces, in order."""
        pieces = [cut(text) for text in texts]
        firsts = list(self._compute([own[0] for own in pieces]))
        needed = set(chain.from_iterable(own[1:] for own in pieces))
        ordered = list(needed.difference(self._later))
        if len(self._later) + len(ordered) > self._kept:
            self._later = {piece: self._later[piece] for piece in needed.intersection(self._later)}
        self._later.update(zip(ordered, self._compute([" " + piece for piece in ordered]), strict=True))
        result = self._later.__getitem__
        return [[first, *map(result, own[1:])] for first, own in zip(firsts, pieces, strict=True)]


class EncodedPieces(dict):
    """Encodings of pieces that follow a space, each made when it first occurs.

    A word that follows a space is a piece too, so each is encoded once, whether it
    occurs alone or with punctuation.
    """

    def __init__(self, encode_word: Callable[[str], bytes], kept: int = KEPT_ENCODINGS):
        super().__init__()
        self._encode_word, self._kept = encode_word, kept
        self._other_word = lru_cache(KEPT_WORDS)(encode_word)

    def __missing__(self, piece: str) -> bytes:
        if piece.isalpha():
            found = self[piece] = self._encode_word(f" {piece}")
        else:
            found = self[piece] = self._encode(f" {piece}")
        return found

    def _encode(self, text: str) -> bytes:
        found = []
        for word in WORDS.findall(text):
            later = word[1:]
            found.append(self[later] if word[0] == " " and later.isalpha() else self._other_word(word))
        return b"".join(found)

    def encode(self, text: str) -> bytes:
        """The encoding of a whole text."""
        first, *later = cut(text)
        if len(self) > self._kept:
            self.clear()
        return b"".join([self._encode(first), *map(self.__getitem__, later)])
