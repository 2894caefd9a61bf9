"""Token ids of whole texts, encoding each distinct piece of a word once per Python worker.

Sub-word vocabularies encode the pieces between certain boundaries on their own,
so a text's ids are those of its words in a row, and a word's ids those of its runs of
letters, digits and punctuation.  Each worker keeps the ids of words and pieces it has met and
hands only new pieces to the tokenizer.  Texts whose white space could join two words are encoded whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache

import numpy as np
from tokenizers import Tokenizer

#: Words and pieces that a worker remembers, about 200 bytes each; later ones are worked out whenever they come.
_WORDS, _PIECES = 600_000, 1_000_000

#: White space next to white space, or white space and control characters that libraries class differently.
_UNEVEN = ["  ", " \n", "\n ", "\n\n", *map(chr, [0, 9, *range(11, 14), *range(28, 32), 0x85, 0xA0, 0x1680])]
_UNEVEN += map(chr, [*range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])

#: Letters that every version of Unicode classes as such and that need no composing.
_LETTER = "A-Za-zÀ-ÖØ-öø-ɏ"
_PLAIN = re.compile(f"[!-~{_LETTER}]+")
_BARE_PIECE = re.compile(f"'(?:s|t|re|ve|m|ll|d)|[{_LETTER}]+|[0-9]|[^{_LETTER}0-9]+")
_SPACED_PIECE = re.compile(f"'(?:s|t|re|ve|m|ll|d)| ?[{_LETTER}]+| ?[0-9]+| ?[^ {_LETTER}0-9]+")


class _Remembered(dict):
    """Ids by text, worked out when first asked for."""

    def __init__(self, ids_of: Callable[[str], bytes], most: int) -> None:
        self.ids_of, self.most = ids_of, most

    def __missing__(self, text: str) -> bytes:
        ids = self.ids_of(text)
        if len(self) < self.most:
            self[text] = ids
        return ids


class WordEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, without special tokens."""

    def __init__(self, vocabulary: str, *, keeps_spaces: bool) -> None:
        """``keeps_spaces`` tells that the vocabulary has a word's leading space in its tokens."""
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.words_of = _spaced_words if keeps_spaces else _bare_words
        self.pieces_of = _spaced_pieces if keeps_spaces else _bare_pieces
        self.pieces = _Remembered(lambda p: self._ids([p])[0], _PIECES)
        self.words = _Remembered(lambda w: b"".join(map(self.pieces.__getitem__, self.pieces_of(w))), _WORDS)

    def encode(self, texts: list[str]) -> list[bytes]:
        return [
            self._ids([t])[0] if any(u in t for u in _UNEVEN) else b"".join(map(self.words.__getitem__, self.words_of(t)))
            for t in texts
        ]

    def _ids(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in encoded]


def _bare_words(text: str) -> list[str]:
    """Words of a vocabulary that drops white space and case."""
    return (text.lower() if text.isascii() else text).replace("\n", " ").split(" ")


def _bare_pieces(word: str) -> list[str]:
    lower = word.lower()
    return _BARE_PIECE.findall(lower) if _PLAIN.fullmatch(lower) else [word]


def _spaced_words(text: str) -> list[str]:
    """Words between spaces; a line break begins a word, and the first word, which no space precedes, is marked."""
    return ("\0" + text).replace("\n", " \n").split(" ")


def _spaced_pieces(word: str) -> list[str]:
    """Pieces of the text that a word of ``_spaced_words`` stands for."""
    text = word[1:] if word[:1] == "\0" else word if word[:1] == "\n" else " " + word
    return _SPACED_PIECE.findall(text) if _PLAIN.fullmatch(word) else [text]


@cache
def encoder(vocabulary: str, keeps_spaces: bool) -> Callable[[list[str]], list[bytes]]:
    """One encoder per Python worker and vocabulary file."""
    return WordEncoder(vocabulary, keeps_spaces=keeps_spaces).encode
