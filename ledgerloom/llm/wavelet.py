"""Token files that answer questions without being unpacked: one wavelet matrix per shard.

Documents are tokenized in ascending order of their ids and cut into shards. A
shard is one compressed Parquet file with a single row: the document ids, their
token counts, and the tokens as bit planes. Plane by plane, from the highest
bit, the tokens are stably split into those without and those with the bit. So
a few counts of ones find the token at a place, the number of times a token
occurs before a place, and the place where it occurs the n-th time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.tokens import encoder

SHARD_TOKENS = 4_000_000
SHARD_SCHEMA = "part int, shard int, doc_ids array<bigint>, doc_tokens array<bigint>, planes array<binary>"


def _width(levels: int) -> type[np.unsignedinteger]:
    """Tokens are split and merged as short numbers if they fit."""
    return np.uint16 if levels <= 16 else np.uint32


@dataclass
class WaveletMatrix:
    """Bit planes of `size` tokens, highest bit first; each plane is packed, eight tokens a byte."""

    size: int
    planes: list[bytes]

    @classmethod
    def of(cls, tokens: np.ndarray) -> WaveletMatrix:
        planes, levels = [], int(tokens.max()).bit_length() if len(tokens) else 0
        tokens = tokens.astype(_width(levels))
        for bit in reversed(range(levels)):
            ones = (tokens & tokens.dtype.type(1 << bit)).astype(bool)
            planes.append(np.packbits(ones).tobytes())
            tokens = np.concatenate([np.compress(~ones, tokens), np.compress(ones, tokens)])  # faster than tokens[ones]
        return cls(len(tokens), planes)

    def bits(self, level: int) -> np.ndarray:
        return np.unpackbits(np.frombuffer(self.planes[level], np.uint8), count=self.size).view(bool)

    @cached_property
    def ranks(self) -> list[np.ndarray]:
        """Per plane: the number of ones before each byte, and in all."""
        counts = [np.bitwise_count(np.frombuffer(p, np.uint8)).cumsum(dtype=np.int64) for p in self.planes]
        return [np.concatenate([[0], c]) for c in counts]

    def _ones(self, level: int, place: int) -> int:
        """Ones before `place`."""
        whole, rest = divmod(place, 8)
        return int(self.ranks[level][whole]) + (self.planes[level][whole] >> (8 - rest)).bit_count() if rest else int(
            self.ranks[level][whole]
        )

    def _zeros(self, level: int) -> int:
        return self.size - int(self.ranks[level][-1])

    def access(self, place: int) -> int:
        """The token at `place`."""
        token = 0
        for level, plane in enumerate(self.planes):
            one = plane[place // 8] >> (7 - place % 8) & 1
            ones = self._ones(level, place)
            place = self._zeros(level) + ones if one else place - ones
            token = token << 1 | one
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of token before `end` lie behind the last plane."""
        start = 0
        if token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            before, until = self._ones(level, start), self._ones(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, end = self._zeros(level) + before, self._zeros(level) + until
            else:
                start, end = start - before, end - until
        return start, end

    def rank(self, token: int, end: int | None = None) -> int:
        """How often token occurs before `end` (by default: at all)."""
        start, stop = self._range(token, self.size if end is None else end)
        return stop - start

    def occurrences(self, token: int) -> np.ndarray:
        """All places of token, ascending."""
        places = np.arange(*self._range(token, self.size))
        for level in reversed(range(len(self.planes))):
            one = token >> (len(self.planes) - 1 - level) & 1
            if len(places):
                places = np.flatnonzero(self.bits(level) == one)[places - (self._zeros(level) if one else 0)]
        return places

    def tokens(self) -> np.ndarray:
        """All tokens in order: the splits are undone from the last plane to the first."""
        found = np.zeros(self.size, dtype=_width(len(self.planes)))
        for level in reversed(range(len(self.planes))):
            ones, merged = self.bits(level), np.empty_like(found)
            zeros = self._zeros(level)
            merged[~ones], merged[ones] = found[:zeros], found[zeros:] | found.dtype.type(1 << (len(self.planes) - 1 - level))
            found = merged
        return found.astype("<u4")


def write_shards(
    docs: DataFrame, path: str, tokenizer: str, end: int, key: str = "doc_id", text: str = "text",
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenizes docs in ascending order of key, each closed by the id `end`, and writes shards below path.

    A shard is closed by the document that fills it, so none is split and a
    shard is at most shard_tokens and one document long. Null texts count as
    empty; null keys come first; rows with equal keys stay, in any order.
    """

    def shards(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part, number = encoder(tokenizer), TaskContext.get().partitionId(), 0
        ids, parts, held = [], [], 0

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.of(np.concatenate(parts))
            row = {"part": part, "shard": number, "doc_ids": ids, "doc_tokens": [len(p) for p in parts], "planes": matrix.planes}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in source:
            for doc, words in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                parts.append(tokens.encode(words.as_py(), end))
                ids.append(doc)
                held += len(parts[-1])
                if held >= shard_tokens:
                    yield shard()
                    ids, parts, held, number = [], [], 0, number + 1
        if parts:
            yield shard()

    schema = pa.schema([
        ("part", pa.int32()), ("shard", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
        ("doc_tokens", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())),
    ])
    ordered = docs.select(F.col(key).cast("bigint"), text).repartitionByRange(key).sortWithinPartitions(key)
    rows = ordered.mapInArrow(shards, SHARD_SCHEMA)
    rows.write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the shards below path.

    start counts the tokens of all documents before it; ids_crc32 is taken over
    its tokens as little-endian unsigned 32-bit numbers.
    """

    def decoded(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for row in batch.to_pylist():
                sizes = np.array(row["doc_tokens"], dtype=np.int64)
                ends = sizes.cumsum()
                tokens = memoryview(WaveletMatrix(int(ends[-1]), row["planes"]).tokens())
                sums = [zlib.crc32(tokens[e - n : e]) for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)]
                columns = [np.full(len(sizes), row["part"], np.int32), np.full(len(sizes), row["shard"], np.int32),
                           pa.array(row["doc_ids"], pa.int64()), ends - sizes, sizes, np.array(sums, dtype=np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in columns], ["part", "shard", "doc_id", "inside", "n_tokens", "ids_crc32"]
                )

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    docs = shards.mapInArrow(
        decoded, "part int, shard int, doc_id bigint, inside bigint, n_tokens bigint, ids_crc32 bigint"
    )
    size = F.aggregate("doc_tokens", F.lit(0).cast("bigint"), lambda total, n: total + n)
    sizes = shards.select("part", "shard", size.alias("size"))
    # One row per write task is summed in one place, the shards of a task in its own.
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size"))
    earlier = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(earlier, F.lit(0)).alias("parts_before"))
    inside = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("shards_before", F.coalesce(F.sum("size").over(inside), F.lit(0))).drop("size")
    starts = starts.join(parts, "part")
    start = F.col("parts_before") + F.col("shards_before") + F.col("inside")
    return docs.join(starts, ["part", "shard"]).select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")
