"""Two tokenizations of the same texts, side by side.

Byte-level BPE (A) and a sentencepiece model (B) cut a text at different bytes.
Tokens that overlap, directly or through others, form a group; the groups show
which tokens of one vocabulary stand for which of the other.

Groups are found by pointer jumping. Every token points to the token that
overlaps it and reaches farthest to the right, itself included. Then every
pointer is replaced by the pointer of its target, again and again, which doubles
its reach each time. In the end all tokens of a group point to its last one.
This runs on whole batches of texts at once, as no token reaches across texts.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType
from sentencepiece import SentencePieceProcessor

from ledgerloom.llm.tokens import TextEncoder, _byte_letters, _Pieces
from ledgerloom.session import materialize

SPACE = "▁"  # how sentencepiece writes a space
SPACED = re.compile(r" +[^ \n]*|\n[^ \n]*")
BATCH_ROWS, BATCH_TOKENS = 500, 500_000  # texts, and tokens of A, that are handled at once
REMEMBERED = 150_000  # words or pieces by each encoder
ALIGNED = ["a", "b", "a_ends", "b_ends"]
NUMBERS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


class _SpacedPieces(_Pieces):
    """The ids of a word with one more space before it; a word that starts with a line feed has none."""

    def ids(self, word: str) -> bytes:
        return self.packed(word, self.tokenizer.encode(word) if word else [self.tokenizer.piece_to_id(SPACE)])

    def packed(self, word: str, found: list[int]) -> bytes:
        return array("I", found[1:] if word[:1] == "\n" else found).tobytes()


class PieceEncoder:
    """Encodes texts with a sentencepiece model, remembering the words that recur.

    If no piece has a space after another character, or a line feed, the ids of a
    text are those of its words in order, each with the spaces before it. Other
    models encode texts whole.
    """

    def __init__(self, path: str, most: int = REMEMBERED):
        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.by_word = SPACE in pieces and not any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in pieces)
        self.words = _SpacedPieces(self.model, most)
        self.bytes = [self._bytes(i, piece) for i, piece in enumerate(pieces)]

    def _bytes(self, i: int, piece: str) -> bytes:
        if self.model.is_control(i) or self.model.is_unknown(i):
            return b""
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace(SPACE, " ").encode()

    def _split(self, text: str) -> list[str]:
        if text[:1] == " " or "  " in text:
            return [word.removeprefix(" ") for word in SPACED.findall(f" {text}")]
        return text.replace("\n", " \n").split(" ")

    def learn(self, texts: list[str]) -> None:
        """Encodes the new words of some texts together, which takes half the time."""
        if self.by_word:
            words = dict.fromkeys(chain.from_iterable(map(self._split, texts)))
            new = [word for word in words if 0 < len(word) <= 64 and word not in self.words and word not in self.words.older]
            for word, found in zip(new, self.model.encode(new, num_threads=1), strict=True):
                self.words[word] = self.words.packed(word, found)
            self.words.age()

    def encode(self, text: str) -> np.ndarray:
        if not self.by_word or not text or SPACE in text:
            return np.array(self.model.encode(text), dtype="<u4")
        return np.frombuffer(b"".join(map(self.words.__getitem__, self._split(text))), dtype="<u4")


def token_bytes(encoder: TextEncoder) -> list[bytes]:
    """What each id of a byte-level BPE stands for."""
    letters = {ord(letter): byte for byte, letter in _byte_letters().items()}
    found = [b""] * encoder.tokenizer.get_vocab_size()
    for token, i in encoder.tokenizer.get_vocab(with_added_tokens=False).items():
        found[i] = token.translate(letters).encode("latin-1", "replace")
    return found


class Aligner:
    """Both encoders, and the bytes of their tokens."""

    def __init__(self, a: str, b: str):
        self.a, self.b = TextEncoder(a, REMEMBERED, plain=True), PieceEncoder(b)
        self.bytes = token_bytes(self.a), self.b.bytes
        self.doubtful = [1] if self.a.tokenizer.normalizer is None else [0, 1]  # byte-level BPE alone changes nothing
        self.sizes = [np.array([len(token) for token in known], dtype=np.int64) for known in self.bytes]
        # Every token of A, then of B, as it is written within a group and at the end of its side of the group.
        self.written = [b"%d%c" % (i, c) for known, marks in zip(self.bytes, (b",|", b",;"), strict=True) for i in range(len(known)) for c in marks]

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a space and the text, by A and by B; none if a tokenizer changes the text."""
        if text:
            spaced = f" {text}"
            found = self.a.encode(spaced, 0)[:-1], self.b.encode(text)
            if all(b"".join(map(self.bytes[side].__getitem__, found[side].tolist())) == spaced.encode() for side in self.doubtful):
                return found
        return np.zeros(0, "<u4"), np.zeros(0, "<u4")


@cache
def aligner(a: str, b: str) -> Aligner:
    """The aligner of a Python worker, which keeps it from task to task."""
    return Aligner(a, b)


def last_tokens(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in A and in B of each group's last tokens, from the byte lengths of all tokens."""
    a_end, b_end = a_sizes.cumsum(), b_sizes.cumsum()
    count, others = len(a_end), np.arange(len(b_end), dtype=np.int32)
    # The farthest token that overlaps another one holds its last byte. Of two that end together, the one of B counts as farther.
    to_b = count + np.repeat(others, b_sizes)[a_end - 1]
    to_a = np.repeat(np.arange(count, dtype=np.int32), a_sizes)[b_end - 1]
    points = np.concatenate([to_b, np.where(a_end[to_a] > b_end, to_a, count + others)])
    while ((farther := points[points]) != points).any():
        points = farther
    ends = lambda labels: np.flatnonzero(np.append(labels[1:] != labels[:-1], True)) if len(labels) else labels
    return ends(points[:count]), ends(points[count:])


@dataclass
class Aligned:
    """The tokens of some texts in a row, by A and by B, with how many of them and of groups each text has."""

    ids: list[np.ndarray]
    tokens: list[np.ndarray]
    ends: list[np.ndarray]  # for each group, how many tokens of its text stand up to its end
    groups: np.ndarray

    @classmethod
    def of(cls, both: Aligner, found: list[tuple[np.ndarray, np.ndarray]]) -> Aligned:
        ids = [np.concatenate(side) for side in zip(*found, strict=True)]
        tokens = [np.array([len(own) for own in side]) for side in zip(*found, strict=True)]
        last = last_tokens(*(sizes[own] for sizes, own in zip(both.sizes, ids, strict=True)))
        text = np.searchsorted(tokens[0].cumsum(), last[0], side="right")
        ends = [places + 1 - (own.cumsum() - own)[text] for places, own in zip(last, tokens, strict=True)]
        return cls(ids, tokens, ends, np.bincount(text, minlength=len(found)))

    def links(self) -> np.ndarray:
        """Each group's last token of A and of B, which end together, as one number."""
        a, b = (
            ids[ends - 1 + np.repeat(own.cumsum() - own, self.groups)].astype("<u8")
            for ids, ends, own in zip(self.ids, self.ends, self.tokens, strict=True)
        )
        return a << np.uint64(32) | b

    def lines(self, written: list[bytes], vocabulary: int) -> Iterator[bytes]:
        """The groups of each text, written as a1,a2|b1;a3|b2,b3. `vocabulary` is the number of tokens of A."""
        count = [len(ids) for ids in self.ids]
        first = [np.repeat(own.cumsum() - own, self.groups) for own in self.tokens]  # of each group's text
        ends = [own + start for own, start in zip(self.ends, first, strict=True)]
        line, before = np.empty(sum(count), dtype=np.int64), np.append(0, ends[1][:-1])
        for side, others in ((0, before), (1, ends[0])):  # a token of B comes after those of A in its group too
            codes = 2 * (self.ids[side].astype(np.int64) + side * vocabulary)
            codes[ends[side] - 1] += 1
            line[np.arange(count[side]) + np.repeat(others, np.diff(ends[side], prepend=0))] = codes
        until = (self.tokens[0] + self.tokens[1]).cumsum().tolist()
        for start, end in zip([0, *until], until, strict=False):
            yield b"".join(map(written.__getitem__, line[start:end].tolist()))[:-1]


def _batches(source: Iterator[pa.RecordBatch], both: Aligner) -> Iterator[tuple[pa.Array, Aligned]]:
    """The keys and aligned texts of a few rows (key, text) at a time."""
    for whole in source:
        for at in range(0, len(whole), BATCH_ROWS):
            batch = whole.slice(at, BATCH_ROWS)
            texts, start, size, found = batch.column(1).to_pylist(), 0, 0, []
            both.b.learn([text for text in texts if text])
            for n, text in enumerate(texts, 1):
                found.append(both.encode(text))
                size += len(found[-1][0])
                if size >= BATCH_TOKENS or n == len(batch):
                    yield batch.column(0).slice(start, n - start), Aligned.of(both, found)
                    start, size, found = n, 0, []


def _keyed(docs: DataFrame, key: str, *others: str) -> tuple[DataFrame, StructType]:
    rows = docs.select(F.col(key).alias("key"), *others)
    return rows, StructType([rows.schema["key"]])


def align_tokens(docs: DataFrame, a: str, b: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, a, b, a_ends, b_ends) for every row of docs.

    a and b: files of a byte-level BPE and of a sentencepiece model, and in the
    result the ids they give a space and the text. a_ends and b_ends: for each
    group in order, how many tokens of a and b stand up to its end. Null and
    empty texts have no tokens, nor have texts that a tokenizer changes. Repeated
    rows and null keys stay; other columns are ignored.
    """

    def lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(np.append(0, sizes.cumsum()).astype(np.int32)), pa.array(values.astype(np.int32)))

    def aligned(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, found in _batches(source, aligner(a, b)):
            columns = [*map(lists, found.ids, found.tokens), *(lists(ends, found.groups) for ends in found.ends)]
            yield pa.RecordBatch.from_arrays([keys, *columns], ["key", *ALIGNED])

    rows, schema = _keyed(docs, key, text)
    for name in ALIGNED:
        schema = schema.add(name, ArrayType(IntegerType()))
    return rows.mapInArrow(aligned, schema).withColumnRenamed("key", key)


def link_counts(linked: DataFrame) -> DataFrame:
    """(a, b, n): how often a token of A and one of B end together, over all rows of linked (links).

    Of two tokens that end together one is the end of the other. So a token of
    either vocabulary meets at most as many others as it has bytes, and the
    vocabularies bound the number of rows, however many texts there are.
    """

    def counted(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            links, n = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u8"), return_counts=True)
            a, b = (links >> np.uint64(32)).astype(np.int64), (links & np.uint64(0xFFFFFFFF)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(n)], ["a", "b", "n"])

    found = linked.select("links").mapInArrow(counted, "a bigint, b bigint, n bigint")
    return found.groupBy("a", "b").agg(F.sum("n").alias("n"))


@dataclass
class LinkTable:
    """The counts of all links, in order, and whether no other token of A is linked with the one of B more often."""

    links: np.ndarray
    counts: np.ndarray
    best: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame) -> LinkTable:
        """From link_counts, whose size the vocabularies bound."""
        a, b, n = (column.to_numpy().astype(np.int64) for column in counts.select("a", "b", "n").toArrow().columns)
        most = np.zeros(int(b.max(initial=0)) + 1, dtype=np.int64)
        np.maximum.at(most, b, n)
        links = (a << 32 | b).astype("<u8")
        order = np.argsort(links)
        return cls(links[order], n[order], (n == most[b])[order])


def describe_alignment(docs: DataFrame, a: str, b: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for every row of docs; see align_tokens.

    The last tokens of a group are linked. A link counts as often as its two ids
    are linked in all texts. n_best: links whose count is the highest that their
    token of B has; count_sum: the counts of all links of the row; groups_sha256:
    the digest of the groups as text, empty without any.
    """

    def linked(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(a, b)
        for keys, found in _batches(source, both):
            links, until = found.links(), found.groups.cumsum()
            own = [links[end - n : end].tobytes() for end, n in zip(until.tolist(), found.groups.tolist(), strict=True)]
            digests = [hashlib.sha256(line).hexdigest() if line else "" for line in found.lines(both.written, len(both.bytes[0]))]
            columns = [*map(pa.array, found.tokens), pa.array(digests, pa.string()), pa.array(own, pa.binary())]
            yield pa.RecordBatch.from_arrays([keys, *columns], ["key", "n_a", "n_b", "groups_sha256", "links"])

    rows, schema = _keyed(docs, key, text)
    schema = schema.add("n_a", "long").add("n_b", "long").add("groups_sha256", "string").add("links", "binary")
    texts = materialize(rows.mapInArrow(linked, schema), "linked-tokens")
    table = LinkTable.of(link_counts(texts))

    def ranked(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            found = []
            for links in batch.column(4):
                place = np.searchsorted(table.links, np.frombuffer(links.as_py(), "<u8"))
                found.append((len(place), len(place), int(table.best[place].sum()), int(table.counts[place].sum())))
            numbers = [pa.array(column, pa.int64()) for column in zip(*found, strict=True)] or [pa.array([], pa.int64())] * 4
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *numbers, batch.column(3)], ["key", *NUMBERS, "groups_sha256"])

    rows, schema = _keyed(texts, "key", "n_a", "n_b", "groups_sha256", "links")
    for name in NUMBERS:
        schema = schema.add(name, "long")
    return rows.mapInArrow(ranked, schema.add("groups_sha256", "string")).withColumnRenamed("key", key)
