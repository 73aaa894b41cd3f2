"""Packing documents into sequences of fixed length: a configuration linear program.

A configuration is a set of piece lengths that fits into one sequence. The
program covers the histogram of lengths with as few configurations as possible.
It is solved by multiplicative weights: a length counts for more the less of it
is covered yet, and a knapsack over the lengths, by dynamic programming, finds
the configuration that is worth most. The solution is rounded down to whole
sequences; what remains is filled longest piece first, each time with the best
fit. All this works on the histogram, whose size the sequence length bounds.
Spark counts the lengths, numbers the pieces of each length and gives every
piece the place that the plan holds for its number.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.tokens import encoder
from ledgerloom.session import materialize

PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part int, number bigint, ids binary"
)


@dataclass
class Plan:
    """Runs of equal sequences. `slots` has (length, first piece number, sequence, offset, pieces a sequence)."""

    sequences: int
    slots: dict[int, np.ndarray]

    def places(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence and offset of the pieces with these lengths and numbers among their length."""
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        for length in np.unique(lengths):
            own, slots = lengths == length, self.slots[int(length)]
            run = slots[np.searchsorted(slots[:, 0], numbers[own], side="right") - 1]
            across, down = np.divmod(numbers[own] - run[:, 0], run[:, 3])
            sequence[own], offset[own] = run[:, 1] + across, run[:, 2] + down * length
        return sequence, offset


def best_configuration(worth: np.ndarray, size: int) -> np.ndarray:
    """How often each length goes into the configuration of at most `size` that is worth most."""
    best, last = np.zeros(size + 1), np.zeros(size + 1, dtype=np.int64)
    for room in range(1, size + 1):
        value = worth[1 : room + 1] + best[room - 1 :: -1][:room]
        pick = int(value.argmax())
        best[room], last[room] = (value[pick], pick + 1) if value[pick] > best[room - 1] else (best[room - 1], 0)
    counts, room = np.zeros(size + 1, dtype=np.int64), size
    while room > 0:
        counts[last[room]] += last[room] > 0
        room -= max(1, int(last[room]))
    return counts


def solve(histogram: np.ndarray, size: int, rounds: int = 400) -> list[tuple[np.ndarray, float]]:
    """Configurations and how often to use each.

    With many different lengths, `rounds` end long before the histogram is
    covered; `fill` then packs most of the pieces.
    """
    present = histogram > 0
    covered, found = np.zeros(size + 1), []
    share = np.where(present, histogram, 1)
    for n in range(rounds):
        if (covered[present] >= 1).all():
            break
        open_ = present & (covered < 1)
        weight = np.where(open_, np.exp(-8.0 * covered), 0.0)
        counts = best_configuration(weight * np.arange(size + 1), size)
        used = counts > 0
        if not used.any():
            break
        # Short steps keep the weights honest; the last piece of a length is taken whole.
        room = ((1 - covered[used]) * share[used] / counts[used]).min()
        step = min(room, max(0.1 * (share[used] / counts[used]).min(), 1.0))
        covered[used] += step * counts[used] / share[used]
        covered[covered > 1 - 1e-9] = np.maximum(covered[covered > 1 - 1e-9], 1.0)
        found.append((counts, step))
    return found


def plan(histogram: np.ndarray, size: int) -> Plan:
    """A place for every piece; histogram[n] is the number of pieces of length n."""
    left, runs = histogram.astype(np.int64).copy(), []
    full = int(left[size])
    if full:
        whole = np.zeros(size + 1, dtype=np.int64)
        whole[size] = 1
        runs.append((whole, full))
        left[size] = 0
    uses: dict[bytes, float] = {}
    for counts, times in solve(left, size):
        uses[counts.tobytes()] = uses.get(counts.tobytes(), 0.0) + times
    for key, times in sorted(uses.items(), key=lambda item: -item[1]):
        counts = np.frombuffer(key, dtype=np.int64)
        used = counts > 0
        times = min(int(times + 1e-6), int((left[used] // counts[used]).min()))
        if times:
            left -= times * counts
            runs.append((counts, times))
    while left.any():
        counts = fill(left, size)
        times = int((left[counts > 0] // counts[counts > 0]).min())
        left -= times * counts
        runs.append((counts, times))
    return _placed(runs, size)


def fill(left: np.ndarray, size: int) -> np.ndarray:
    """One sequence: the longest piece left, and with it the set of others that leaves least room."""
    counts = np.zeros(size + 1, dtype=np.int64)
    longest = int(np.flatnonzero(left)[-1])
    counts[longest] = 1
    room, lengths = size - longest, [int(n) for n in np.flatnonzero(left)[::-1]]
    reach, by = 1, {}  # the bits of reach are the sums that pieces can have; by has the last length of each
    for length in lengths:
        if length > room:
            continue
        for _ in range(min(int(left[length]) - (length == longest), room // length)):
            new = (reach << length) & ((1 << (room + 1)) - 1) & ~reach
            if not new:
                break
            reach |= new
            by[length] = by.get(length, []) + [new]
        if reach >> room & 1:
            break
    total = reach.bit_length() - 1
    for length in reversed(list(by)):  # back from the last length that added sums
        for new in reversed(by[length]):
            if new >> total & 1:
                counts[length] += 1
                total -= length
    return counts


def _placed(runs: list[tuple[np.ndarray, int]], size: int) -> Plan:
    slots: dict[int, list[tuple[int, int, int, int]]] = {}
    taken, sequences = np.zeros(size + 1, dtype=np.int64), 0
    for counts, times in runs:
        offset = 0
        for length in np.flatnonzero(counts)[::-1].tolist():
            each = int(counts[length])
            slots.setdefault(length, []).append((int(taken[length]), sequences, offset, each))
            taken[length] += each * times
            offset += each * length
        sequences += times
    return Plan(sequences, {length: np.array(rows, dtype=np.int64) for length, rows in slots.items()})


def cut_pieces(
    docs: DataFrame, tokenizer: str, end: int, size: int, key: str = "doc_id", text: str = "text", keep_ids: bool = False
) -> DataFrame:
    """Tokenizes docs and cuts those longer than `size`; only the first piece may be shorter.

    `part` is the task that made a piece and `number` its place among the pieces of its length there.
    """

    def pieces(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part, seen = encoder(tokenizer), TaskContext.get().partitionId(), [0] * (size + 1)
        for batch in source:
            rows = []
            for doc, words in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = tokens.encode(words.as_py(), end)
                first = len(ids) % size or size
                cuts = [0, *range(first, len(ids) + 1, size)]
                for n, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    kept = ids[a:b].tobytes()
                    rows.append((doc, n, a, b - a, zlib.crc32(kept), part, seen[b - a], kept if keep_ids else None))
                    seen[b - a] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    schema = pa.schema([
        ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
        ("ids_crc32", pa.int64()), ("part", pa.int32()), ("number", pa.int64()), ("ids", pa.binary()),
    ])
    return docs.select(F.col(key).cast("bigint"), text).mapInArrow(pieces, PIECE_SCHEMA)


def pack(
    docs: DataFrame, tokenizer: str, end: int = 0, size: int = 2048, key: str = "doc_id", text: str = "text",
    keep_ids: bool = False,
) -> DataFrame:
    """One row per piece of a document with its sequence_id and offset there.

    Each document is its ids and the id `end`, so a null or empty text is one
    piece of length 1. Repeated rows are packed each for itself, null keys too;
    an empty table gives no rows. With keep_ids, `ids` holds the tokens of a
    piece as little-endian unsigned 32-bit numbers.
    """
    pieces = materialize(cut_pieces(docs, tokenizer, end, size, key, text, keep_ids), "pieces")
    counts = materialize(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "piece-lengths")
    histogram = np.zeros(size + 1, dtype=np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most `size` rows
        histogram[row["length"]] = row["n"]
    chosen = plan(histogram, size)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def placed(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            lengths, numbers = (batch.column(c).to_numpy() for c in ("length", "number"))
            places = [pa.array(c) for c in chosen.places(lengths, numbers)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *places], [*batch.schema.names[:-1], "sequence_id", "offset"])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    numbered = pieces.join(before, ["part", "length"]).select(*columns, (F.col("number") + F.col("before")).alias("number"))
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, " + "ids binary, " * keep_ids
    return numbered.mapInArrow(placed, f"{schema}sequence_id bigint, offset bigint")


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the token ids of each sequence, from pack(..., keep_ids=True)."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # at most `size` pieces
    joined = F.aggregate(parts, F.lit(b""), lambda all_, part: F.concat(all_, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
