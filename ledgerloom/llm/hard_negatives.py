"""Hard negatives for contrastive training: rows of another label that lie close to an anchor, but not too close.

Rows are found through an inverted multi-index. Vectors are cut in two halves,
each with its own codebook; two codewords make a cell. No row of a cell scores
higher with an anchor than the two codewords do, plus what their radii allow. A
heap visits the cells in the order of this bound. A search ends when no cell
left could change its result, so results are exact whatever the codebooks are.

All rows take part for each anchor. Rows are dealt into blocks, anchors into
chunks; a task searches one block for one chunk, and the best of all blocks are
merged. Both are bounded, so no task grows with the data.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import materialize

BLOCK_ROWS = (8_192, 500_000)  # least and most rows of a block; between them it has as many as there are queries
CHUNK_ROWS = 100_000  # queries
AT_ONCE, WAVE_ROWS = 512, 4_096  # queries searched together, and rows looked at before their results are sorted
EXACT = 1 << 24  # 32-bit floats hold all whole numbers up to here


def cells_by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """(sum, i, j) for all places in two descending rows, the highest sum first."""
    heap = [(-(first[0] + second[0]), 0, 0)]
    while heap:
        bound, i, j = heappop(heap)
        yield -bound, i, j
        if j + 1 < len(second):
            heappush(heap, (-(first[i] + second[j + 1]), i, j + 1))
        if j == 0 and i + 1 < len(first):
            heappush(heap, (-(first[i + 1] + second[0]), i + 1, 0))


def codebook(vectors: np.ndarray, words: int, rounds: int = 8) -> np.ndarray:
    """Centers of k-means that starts with evenly spaced rows."""
    centers = vectors[np.linspace(0, len(vectors) - 1, min(words, len(vectors))).astype(int)] if len(vectors) else np.zeros((1, vectors.shape[1]))
    for _ in range(rounds if len(vectors) else 0):
        nearest = _nearest(vectors, centers)
        used = np.unique(nearest)
        centers = np.vstack([vectors[nearest == word].mean(axis=0) for word in used])
    return centers


def _nearest(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return (vectors @ centers.T - (centers**2).sum(axis=1) / 2).argmax(axis=1)


@dataclass
class MultiIndex:
    """Rows ordered by cell; a cell is a codeword of each half."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    books: list[np.ndarray]
    radii: list[np.ndarray]
    starts: np.ndarray  # of each cell, and the number of rows

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: list[np.ndarray]) -> MultiIndex:
        cell, radii, at = np.zeros(len(ids), dtype=np.int64), [], 0
        for book in books:
            half = vectors[:, at : at + book.shape[1]]
            at += book.shape[1]
            word = _nearest(half, book)
            radius = np.zeros(len(book))
            np.maximum.at(radius, word, np.linalg.norm(half - book[word], axis=1))
            radii.append(radius)
            cell = cell * len(book) + word
        order = np.argsort(cell, kind="stable")
        starts = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1))
        return cls(ids[order], labels[order], vectors[order], books, radii, starts)

    def _walks(self, vectors: np.ndarray) -> list[Iterator[tuple[float, int]]]:
        """For each vector the cells that have rows, with the bound of their scores, the highest first."""
        bounds, orders, at = [], [], 0
        for book, radius in zip(self.books, self.radii, strict=True):
            half = vectors[:, at : at + book.shape[1]].astype(np.float64)
            at += book.shape[1]
            upper = half @ book.T + np.linalg.norm(half, axis=1, keepdims=True) * radius
            orders.append(np.argsort(-upper, axis=1))
            bounds.append(np.take_along_axis(upper, orders[-1], axis=1))

        def walk(first: list, second: list, i_word: list, j_word: list) -> Iterator[tuple[float, int]]:
            for bound, i, j in cells_by_bound(first, second):
                cell = i_word[i] * len(self.books[1]) + j_word[j]
                if sizes[cell]:
                    yield bound + 0.5, cell  # more than rounding can take away; scores are whole numbers

        sizes = np.diff(self.starts).tolist()
        return [walk(*rows) for rows in zip(*(m.tolist() for m in (*bounds, *orders)), strict=True)]

    def search(self, queries: dict[str, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place in queries, row, score) of the k best rows of each query; equal scores by the smaller id."""
        vectors, count = queries["vector"], len(queries["vector"])
        walks = self._walks(vectors)
        ahead = [next(walk, None) for walk in walks]
        least = np.full(count, -np.inf)  # the k-th best score so far
        best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        open_ = [q for q in range(count) if ahead[q]]
        while open_:
            asked, found = defaultdict(list), [best]
            for q in open_:
                rows, enough = 0, least[q]
                while ahead[q] and ahead[q][0] >= enough and rows < WAVE_ROWS:
                    cell = ahead[q][1]
                    asked[cell].append(q)
                    rows += self.starts[cell + 1] - self.starts[cell]
                    ahead[q] = next(walks[q], None)
            for cell, who in asked.items():
                own, who = slice(self.starts[cell], self.starts[cell + 1]), np.array(who)
                scores = vectors[who] @ self.vectors[own].T
                column = lambda name: queries[name][who][:, None]
                fits = (scores >= np.maximum(column("least"), least[who][:, None])) & (scores <= column("most"))
                fits &= ((self.labels[own] == column("label")) == column("same")) & (self.ids[own] != column("anchor_id"))
                at, row = np.nonzero(fits)
                found.append((who[at], own.start + row, scores[at, row]))
            query, row, score = (np.concatenate(parts) for parts in zip(*found, strict=True))
            order = np.lexsort((self.ids[row], -score, query))
            query, row, score = query[order], row[order], score[order]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            least[query[rank == k - 1]] = score[rank == k - 1]
            best = query[rank < k], row[rank < k], score[rank < k]
            open_ = [q for q in open_ if ahead[q] and ahead[q][0] >= least[q]]
        return best


def _matrix(column: pa.ChunkedArray, count: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(count, -1)


def best_rows(queries: DataFrame, rows: DataFrame, books: list[np.ndarray], k: int) -> DataFrame:
    """(query, found_id, score, rank) of the k best rows of each query.

    rows: id, label, vector. queries: query (a number), anchor_id (which is never
    found itself), label, vector, same (whether the label must be this one or
    another), least and most (between which scores lie).
    """
    count, asked = rows.count(), queries.count()
    blocks = -(-count // min(max(asked, BLOCK_ROWS[0]), BLOCK_ROWS[1])) or 1
    chunks = -(-asked // CHUNK_ROWS) or 1
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("chunk", numbers(chunks))
    right = queries.withColumn("chunk", F.pmod(F.xxhash64("query"), F.lit(chunks)).cast("int")).withColumn("block", numbers(blocks))

    def searched(own: pa.Table, wanted: pa.Table) -> pa.Table:
        vectors, ids = _matrix(own["vector"], len(own)), own["id"].to_numpy()
        asked = {name: wanted[name].to_numpy() for name in ("query", "anchor_id", "label", "same", "least", "most")}
        asked["vector"] = _matrix(wanted["vector"], len(wanted)) if len(wanted) else np.zeros((0, vectors.shape[1] if len(own) else 0))
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(own) and len(wanted):
            longest = [np.linalg.norm(v.astype(np.float64), axis=1).max() for v in (vectors, asked["vector"])]
            kind = np.float32 if longest[0] * longest[1] < EXACT else np.float64  # no sum on the way is longer than this product
            asked["vector"] = asked["vector"].astype(kind)
            index = MultiIndex.of(ids, own["label"].to_numpy(), vectors.astype(kind), books)
            for at in range(0, len(wanted), AT_ONCE):
                some = {name: column[at : at + AT_ONCE] for name, column in asked.items()}
                query, row, score = index.search(some, k)
                found.append((some["query"][query], index.ids[row], score))
        query, row, score = (np.concatenate(parts) for parts in zip(*found, strict=True))
        return pa.table({"query": query, "found_id": row, "score": score.astype(np.int64)})

    found = left.groupBy("block", "chunk").cogroup(right.groupBy("block", "chunk")).applyInArrow(
        searched, "query bigint, found_id bigint, score bigint"
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), "found_id")  # k rows of each block at most
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def whole_vectors(rows: DataFrame, key: str, label: str, vector: str, scale: int) -> DataFrame:
    """(id, label, vector array<int>): floor(scale * x) of every component.

    Rows without id, label or vector, or with a null or non-finite component, are
    left out. Of rows with equal ids one stays. Shorter vectors are filled with zeros.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull()).where(finite)
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    found = usable.select(F.col(key).cast("bigint").alias("id"), F.struct(F.col(label).cast("int").alias("label"), whole.alias("vector")).alias("row"))
    one = materialize(found.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "whole-vectors")
    longest = one.agg(F.max(F.size("vector"))).first()[0] or 0
    filled = F.slice(F.concat("vector", F.array_repeat(F.lit(0), longest)), 1, max(longest, 1))
    return one.withColumn("vector", F.when(F.size("vector") == longest, F.col("vector")).otherwise(filled))


def mine_hard_negatives(
    rows: DataFrame, anchors: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding", *, positives: int = 5,
    negatives: int = 10, window: tuple[int, int] = (30, 90), scale: int = 256, words: int = 8, sample: int = 10_000,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A score is the inner product of two vectors in whole steps of 1/scale.
    Anchors are the rows for which the condition `anchors` on `id` holds. Their
    positives are the `positives` best other rows of the same label. For each
    positive the `negatives` best rows of other labels are returned whose score
    lies within `window`, in hundredths of the positive's score. Equal scores go
    by the smaller id. See whole_vectors for rows that take no part.

    The codebooks, of `words` codewords for each half, are fitted on `sample`
    rows; they only decide how much has to be looked at.
    """
    known = whole_vectors(rows, key, label, vector, scale)
    drawn = known.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toArrow()["vector"]  # `sample` rows
    some = _matrix(drawn, len(drawn)).astype(np.float64) if len(drawn) else np.zeros((0, 2))
    books = [codebook(half, words) for half in np.array_split(some, 2, axis=1)]

    any_score = F.lit(1 << 62)
    own = known.where(anchors).select(
        F.col("id").alias("query"), F.col("id").alias("anchor_id"), "label", F.lit(True).alias("same"),
        (-any_score).alias("least"), any_score.alias("most"), "vector",
    )
    pairs = best_rows(own, known, books, positives).select(
        F.col("query").alias("anchor_id"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    pairs = materialize(pairs.withColumn("query", F.monotonically_increasing_id()), "positives")  # written, so numbers stay
    low, high = (F.col("positive_score") * share / 100 for share in window)
    asked = pairs.join(known.select(F.col("id").alias("anchor_id"), "label", "vector"), "anchor_id").select(
        "query", "anchor_id", "label", F.lit(False).alias("same"), F.ceil(low).alias("least"), F.floor(high).alias("most"), "vector"
    )
    found = best_rows(materialize(asked, "negative-queries"), known, books, negatives)
    return found.join(pairs, "query").select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
