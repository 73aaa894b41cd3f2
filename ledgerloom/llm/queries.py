"""Ready-to-run jobs over a corpus: each takes a session and the folder with its tables.

<root>/documents.parquet (doc_id, text, lang), pages.parquet (page_id, url,
html), benchmark.parquet (item_id, text) and labels.parquet (doc_id, quality).
Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import alignment, decontaminate, language, main_text, packing, quality, secret_scan, simhash, toxicity, url_rules, wavelet
from ledgerloom.session import scratch_path
from ledgerloom.sources.tables import read_input

URL_RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]
WORD_END, SEQUENCE_END, SEQUENCE_TOKENS = 1, 0, 2048


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    return main_text.extract_main_text(read_input(spark, root, "pages")).select("page_id", "url", "text", "n_chars")


def train_language(spark: SparkSession, root: str) -> language.Centroids:
    """Learned from the documents whose id is not held out."""
    return language.learn(read_input(spark, root, "documents").where(~_held_out()))


def _held_out() -> Column:
    """A fifth of the documents, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    found = language.identify(read_input(spark, root, "documents"), train_language(spark, root))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "rejected")


def token_shards(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as token shards and lists them from these files."""
    path = scratch_path(spark, "token-shards")
    wavelet.write_shards(read_input(spark, root, "documents"), path, tokenizer_file("word_bpe_49k.json"), WORD_END)
    return wavelet.read_documents(spark, path)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts and places of the basic kinds, and all places.

    The scan writes a new ledger and takes the findings from there.
    """
    found = secret_scan.scan_documents(read_input(spark, root, "documents"), scratch_path(spark, "secret-ledger"))
    basic = F.filter("spans", lambda s: s["rank"] <= 3)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(basic), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = decontaminate.find_contamination(read_input(spark, root, "documents"), read_input(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """A place in a training sequence for every piece of every document."""
    return packing.pack(
        read_input(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), SEQUENCE_END, SEQUENCE_TOKENS
    )


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the URL of every page is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = url_rules.judge_urls(read_input(spark, root, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept."""
    judged = quality.judge(read_input(spark, root, "documents"), read_input(spark, root, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(read_input(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    docs = read_input(spark, root, "documents")
    return alignment.describe_alignment(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is toxic, learned from the labelled documents that are not held out."""
    docs = read_input(spark, root, "documents")
    learned = toxicity.learn(docs, read_input(spark, root, "labels").where(~_held_out()))
    scored = toxicity.score_texts(docs, learned)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
