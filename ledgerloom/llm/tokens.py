"""Token ids of whole texts, as little-endian unsigned 32-bit numbers."""

from __future__ import annotations

import re
from array import array

import numpy as np
from tokenizers import Tokenizer

from ledgerloom.llm.worker_memory import keep

SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
WORD = "A-Za-zÀ-ÖØ-öø-ɏ"
# After single spaces and line feeds are taken for separators: a word with other white space, or none.
UNEVEN = re.compile(f"\\n?$|.[^{SPACE}]*[{SPACE}]|(?!\\n)[{SPACE}]", re.DOTALL)
# A piece is white space and what follows it; letters end before an ASCII character of another kind.
PIECE = re.compile(f"[{SPACE}]*[{WORD}]+(?=[!-@\\[-`{{-~])|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
STEM = re.compile(f"([{WORD}]+)([!-@\\[-`{{-~][^{SPACE}]*)?")


def _byte_letters() -> dict[int, str]:
    """Byte-level BPE writes visible Latin-1 bytes as themselves, others as letters from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = (b for b in range(0x100) if b not in visible)
    return {b: chr(0x100 + n) for n, b in enumerate(hidden)}


class _Pieces(dict):
    """The ids of the pieces of text seen lately; the tokenizer is asked for others.

    When `most` pieces are held they become `older`, from which those that recur come back.
    """

    def __init__(self, tokenizer: Tokenizer, most: int):
        super().__init__()
        self.tokenizer, self.most, self.older = tokenizer, most, {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece) or self.ids(piece)
        if len(piece) <= 64:
            self[piece] = ids
            self.age()
        return ids

    def age(self) -> None:
        if len(self) > self.most:
            self.older = dict(self)
            self.clear()

    def ids(self, piece: str) -> bytes:
        return array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()


class _Words(_Pieces):
    """The same for words cut at single spaces, each standing for itself and the space before it.

    Letters need no normalising and no cutting, so the tokenizer's model alone gives their ids.
    """

    def __init__(self, tokenizer: Tokenizer, most: int):
        super().__init__(tokenizer, most)
        ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        self.one_case, self.tokenize, self.letters = ids("A") == ids("a"), tokenizer.model.tokenize, _byte_letters()
        self.before = "" if ids(" a") == ids("a") else self.letters[ord(" ")]
        self.rest = _Pieces(tokenizer, most)

    def ids(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():  # most words by far
            return array("I", [t.id for t in self.tokenize(self.before + (word.lower() if self.one_case else word))]).tobytes()
        parts = STEM.fullmatch(word)
        if parts is None:
            if UNEVEN.match(word):
                raise LookupError(word)
            return self.rest[word if word[0] == "\n" else f" {word}"]
        stem, rest = parts.groups()
        if rest:
            return self[stem] + self.rest[rest]
        if self.one_case:
            word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.tokenize(self.before + word)]).tobytes()


class TextEncoder:
    """Encodes texts with a tokenizers file, remembering the pieces that recur.

    Meant for byte-level BPE that never joins characters across the start of
    white space: there the ids of a text are those of its pieces in order.
    Texts with an added token of the file, such as <|endoftext|>, are encoded
    whole, as such a token also changes what stands beside it; if `plain`, it is
    text like any other. `most` bounds the pieces remembered, and so the memory.
    """

    def __init__(self, path: str, most: int = 400_000, plain: bool = False):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.added = [] if plain else [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = _Words(self.tokenizer, most)

    def encode(self, text: str | None, end: int) -> np.ndarray:
        """The ids of text (null: empty), then the id `end`."""
        text = text or ""
        if any(token in text for token in self.added):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return np.array([*ids, end], dtype="<u4")
        first, *words = text.replace("\n", " \n").split(" ")
        try:
            known = self.words.rest[first] + b"".join(map(self.words.__getitem__, words))
        except LookupError:  # runs of white space, or rare kinds of it
            known = b"".join(map(self.words.rest.__getitem__, PIECE.findall(text)))
        return np.frombuffer(known + end.to_bytes(4, "little"), dtype="<u4")


def encoder(path: str) -> TextEncoder:
    """The encoder of a Python worker, which keeps it from task to task until it does other work."""
    return keep(TextEncoder, path)
