"""Near-duplicate detection: SimHash fingerprints found through a Golay code.

A 64-bit fingerprint is cut into three segments of at most 23 bits, the length
of the binary Golay code. Every 23-bit word lies within three bits of exactly
one of its 4,096 codewords. A segment gets the codeword of itself and of each
word one bit away, usually six different ones. Two segments at most two bits
apart have such a word in common, and therefore a codeword.

Two fingerprints at most two bits apart agree entirely in one of the three
segments (pigeonhole), and the next segment differs in two bits at most. So
they share a key made of the one segment and a codeword of the other. Joining
on these keys finds every such pair; the exact bit distance confirms it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.row_sets import keep_rows, numbered
from ledgerloom.llm.worker_memory import forget
from ledgerloom.operators.graph import connected_components
from ledgerloom.session import materialize

SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width of each segment
CODE_BITS, CHECK_BITS = 23, 11
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
MAX_BITS = 2


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles as an unsigned 64-bit number, 0 without words."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in joined), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):  # a very long text is unpacked piece by piece
        bits = np.unpackbits(hashes[at : at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """(key, fingerprint bigint) for every row; the bigint holds the 64 bits, so it may be negative."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in source:
            prints = np.fromiter((fingerprint(t, shingle) for t in batch.column(1).to_pylist()), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], [key, "fingerprint"])

    rows = docs.select(key, text)
    return rows.mapInArrow(batches, f"{rows.schema[key].name} {rows.schema[key].dataType.simpleString()}, fingerprint bigint")


def _remainders() -> np.ndarray:
    """The remainder of every power x^0 .. x^22 divided by the generator."""
    out = [1]
    while len(out) < CODE_BITS:
        shifted = out[-1] << 1
        out.append(shifted ^ GENERATOR if shifted >> CHECK_BITS else shifted)
    return np.array(out, dtype=np.int64)


def _syndromes(words: np.ndarray, powers: np.ndarray) -> np.ndarray:
    found = np.zeros_like(words)
    for bit, remainder in enumerate(powers):
        found ^= ((words >> bit) & 1) * remainder
    return found


class GolayCode:
    """Nearest codewords of 23-bit words, as 12-bit indices."""

    def __init__(self) -> None:
        self.powers = _remainders()
        self.errors = np.zeros(1 << CHECK_BITS, dtype=np.int64)  # by syndrome: the at most three wrong bits
        for wrong in range(1, 4):
            for bits in combinations(range(CODE_BITS), wrong):
                self.errors[np.bitwise_xor.reduce(self.powers[list(bits)])] = sum(1 << b for b in bits)

    def nearest(self, words: np.ndarray) -> np.ndarray:
        return (words ^ self.errors[_syndromes(words, self.powers)]) >> CHECK_BITS

    def keys(self, words: np.ndarray) -> np.ndarray:
        """One row per word: the codewords of it and of the words one bit away; repeats are -1."""
        flips = np.concatenate([[0], 1 << np.arange(CODE_BITS)])
        found = np.sort(self.nearest(words[:, None] ^ flips[None, :]), axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        return found


def segment_keys(prints: DataFrame) -> DataFrame:
    """(fingerprint) -> (bucket bigint, fingerprint), one row per key of each fingerprint."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = GolayCode()
        for whole in source:
            for at in range(0, len(whole), 8192):
                values = whole.column(0).slice(at, 8192).to_numpy(zero_copy_only=False).view(np.uint64)
                parts = [((values >> np.uint64(a)) & np.uint64((1 << n) - 1)).astype(np.int64) for a, n in SEGMENTS]
                for i, exact in enumerate(parts):
                    near = code.keys(parts[(i + 1) % len(parts)])
                    row, column = np.nonzero(near >= 0)
                    buckets = (i << 36) | (exact[row] << 12) | near[row, column]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(buckets), pa.array(values[row].view(np.int64))], ["bucket", "fingerprint"]
                    )

    return prints.select("fingerprint").mapInArrow(batches, "bucket bigint, fingerprint bigint")


def similar_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(fingerprint), distinct -> (src, dst) for every two at most max_bits apart, src below dst.

    A key may find the same pair several times; repeats are kept, as they do no harm to grouping.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the code finds fingerprints up to {MAX_BITS} bits apart")
    keys = segment_keys(prints)
    left = keys.withColumnRenamed("fingerprint", "src")
    right = keys.withColumnRenamed("fingerprint", "dst")
    near = F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits
    return left.join(right, "bucket").where((F.col("src") < F.col("dst")) & near).select("src", "dst")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = MAX_BITS
) -> DataFrame:
    """(key, fingerprint bigint, component_id) for every row of docs.

    component_id is the smallest key reachable over links between fingerprints
    at most max_bits apart. Equal fingerprints are joined into one before any
    pair is formed, so a group of copies costs one fingerprint. Texts without
    words (null, empty, only white space) have fingerprint 0 and link like any
    other; rows with a null key get a group but never name one, unless all of
    its keys are null. Repeated rows stay, an empty table gives an empty result,
    and other columns are ignored.
    """
    rows = materialize(fingerprints(docs, key, text, shingle), "fingerprints")
    distinct = materialize(rows.groupBy("fingerprint").agg(F.min(key).alias("first")), "distinct-fingerprints")
    groups = connected_components(similar_pairs(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    named = distinct.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("component", "fingerprint"))
    names = named.groupBy("group").agg(F.min("first").alias("component_id"))
    return rows.join(named.join(names, "group").select("fingerprint", "component_id"), "fingerprint").select(
        key, "fingerprint", "component_id"
    )


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of docs for each group of near-duplicates: one with the smallest key; null keys come last."""
    rows, number = numbered(docs)
    order = F.struct(F.col(key).isNull().alias("missing"), F.col(key).alias("id"), F.col(number).alias("number"))
    groups = near_duplicates(rows.select(order.alias("order"), F.col(text).alias("text")), "order", "text")
    return keep_rows(rows, number, groups.select("component_id.number")).select(docs.columns)
