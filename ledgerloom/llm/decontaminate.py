"""Benchmark decontamination by winnowing.

Every span of k words is hashed, and of each w neighbouring hashes the smallest
is kept. A span of k + w - 1 words always keeps one, and the same one wherever
it stands. So documents that share such a span with a benchmark item share a
kept hash. Joining on these finds them all; around each hit the spans are then
compared in full.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import materialize

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # ASCII letters (lower-cased), digits and everything beyond ASCII
WINDOW, GRAM = 13, 5


def lower_ascii(text: Column) -> Column:
    """Lower-cases A-Z only."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def digest(text: Column) -> Column:
    """What stands for a text; equal texts share their hits."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def words(text: Column) -> Column:
    return F.regexp_extract_all(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def _places(count: Column) -> Column:
    """1 .. count, empty if there are none."""
    return F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))


def gram_hashes(tokens: Column, length: int) -> Column:
    """The hash of every span of `length` words, by its place."""
    return F.transform(_places(F.size(tokens) - length + 1), lambda i: F.xxhash64(F.slice(tokens, i, length)))


def _gram(window: int) -> int:
    return min(GRAM, window)


def winnowed(hashes: Column, window: int) -> Column:
    """The smallest of each neighbouring hashes that a span of `window` words has, each once."""
    near = window - _gram(window) + 1
    if near == 1:
        return F.array_distinct(hashes)
    return F.array_distinct(F.transform(_places(F.size(hashes) - near + 1), lambda i: F.array_min(F.slice(hashes, i, near))))


def _span(tokens: Column, place: Column, window: int | Column) -> Column:
    return F.sha2(F.array_join(F.slice(tokens, place, window), " "), 256)


def _matches(prints: DataFrame, texts: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """(digest of the text as key, place, window, item_id) for each span of `window` words that documents share with items.

    prints: hash, prints (the winnowed hashes); texts: hash, text; items: item_id, tokens, _g and a length (the hashes of its spans).
    """
    gram = _gram(window)
    near = window - gram
    item_prints = items.select(F.explode(winnowed(F.col(f"_g{gram}"), window)).alias("print")).distinct()
    prints = prints.select("hash", F.explode("prints").alias("print"))
    # One row per text with a hit, which has no more of them than words. If two texts have one hash, more places are compared.
    hits = prints.join(materialize(item_prints, "item-prints"), "print").groupBy("hash").agg(F.collect_set("print").alias("hits"))
    found = texts.join(materialize(hits, "print-hits"), "hash").select(digest(F.col("text")).alias("key"), "hits", words(F.col("text")).alias("tokens"))
    found = found.withColumn("hashes", gram_hashes(F.col("tokens"), gram))
    at = F.filter(_places(F.size("hashes")), lambda i: F.array_contains(F.col("hits"), F.element_at("hashes", i)))
    starts = F.transform(
        at, lambda i: F.sequence(F.greatest(i - near, F.lit(1)), F.greatest(F.least(i, F.size("tokens") - window + 1), F.lit(1)))
    )
    found = found.withColumn("starts", F.array_distinct(F.flatten(starts)))
    spans = F.transform("starts", lambda i: F.struct(i.alias("place"), _span(F.col("tokens"), i, window).alias("span")))
    found = found.select("key", F.inline(spans))
    all_of = F.transform(_places(F.size("tokens") - window + 1), lambda i: _span(F.col("tokens"), i, window))
    item_spans = items.select("item_id", F.explode(F.array_distinct(all_of)).alias("span")).distinct()
    return found.join(materialize(item_spans, "item-spans"), "span").select("key", "place", F.lit(window).alias("window"), "item_id")


def _covered(spans: Column) -> Column:
    """Words in any of the (place, window) spans."""
    start = F.struct(F.lit(0).alias("covered"), F.lit(1).alias("next"))

    def add(total: Column, span: Column) -> Column:
        end = span["place"] + span["window"]
        new = F.greatest(end - F.greatest(span["place"], total["next"]), F.lit(0))
        return F.struct((total["covered"] + new).alias("covered"), F.greatest(total["next"], end).alias("next"))

    return F.aggregate(F.array_sort(spans), start, add, lambda total: total["covered"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, n_hit, items, contaminated) for every row of docs.

    n_hit counts the words inside any span of WINDOW words that an item of
    benchmark (item_id, text) has too; an item of fewer words is one span.
    `items` are the sorted ids of these items, as strings. A document is
    contaminated if at least a twentieth of its words are hit.

    Null and empty texts have no words; items without words or id are not
    looked for. Repeated rows and null keys stay, each with the hits of its own
    text. Empty tables and other columns do no harm.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("tokens"))
    # The hashes are written, as each place of a long item looks at several of them.
    hashes = [gram_hashes(F.col("tokens"), n).alias(f"_g{n}") for n in range(1, GRAM + 1)]
    items = materialize(items.where((F.size("tokens") > 0) & F.col("item_id").isNotNull()).select("*", *hashes), "benchmark-words")
    short = items.where(F.size("tokens") < WINDOW).select(F.size("tokens").alias("n")).distinct().collect()  # at most 12
    windows = [WINDOW, *sorted(row["n"] for row in short)]

    own = F.xxhash64(F.coalesce(text, F.lit("")))
    tokens = docs.select(F.col(key).alias("id"), own.alias("hash"), digest(F.col(text)).alias("key"), words(F.col(text)).alias("tokens"))
    tokens = tokens.select("id", "hash", "key", F.size("tokens").alias("n_words"), "tokens", *[
        gram_hashes(F.col("tokens"), n).alias(f"_g{n}") for n in sorted({_gram(w) for w in windows})
    ])
    prints = materialize(
        tokens.select("id", "hash", "key", "n_words", *[winnowed(F.col(f"_g{_gram(w)}"), w).alias(f"_w{w}") for w in windows]), "text-prints"
    )
    texts = docs.select(own.alias("hash"), F.col(text).alias("text"))
    spans = None
    for w in windows:
        found = _matches(prints.select("hash", F.col(f"_w{w}").alias("prints")), texts, items if w == WINDOW else items.where(F.size("tokens") == w), w)
        spans = found if spans is None else spans.unionByName(found)
    per_doc = spans.groupBy("key").agg(
        F.collect_set(F.struct("place", "window")).alias("spans"), F.array_sort(F.collect_set("item_id")).alias("items")
    ).select(F.col("key").alias("_key"), _covered(F.col("spans")).alias("hit"), "items")
    n_hit = F.coalesce("hit", F.lit(0)).cast("bigint")
    return prints.select("id", "key", "n_words").join(per_doc, F.col("key").eqNullSafe(F.col("_key")), "left").select(
        F.col("id").alias(key), F.col("n_words").cast("bigint"), n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )
