"""From raw documents to packed training sequences.

STAGES lists the steps in order. Each takes a session, the documents that the
step before it kept, and the folder of the tables. `run` writes each result as
Parquet and reads it again for the next step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import decontaminate, language, packing, queries, secret_scan, simhash
from ledgerloom.llm.row_sets import free_name, keep_rows, numbered
from ledgerloom.session import materialize
from ledgerloom.sources.tables import read_input


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and those far from every known language."""
    # Whole rows, as ids may repeat or be missing; texts stand beside the others, so that each is sent only once.
    others = F.struct(*[name for name in docs.columns if name != "text"]).alias("others")
    found = language.identify(docs, queries.train_language(spark, sf_dir), others, with_text=True)
    return found.where(~F.col("rejected")).select("others.*", "text").select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold benchmark items."""
    rows, number = numbered(docs)
    found = decontaminate.find_contamination(rows, read_input(spark, sf_dir, "benchmark"), number)
    return keep_rows(rows, number, found.where(~F.col("contaminated")).select(number)).select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks secrets; all documents stay."""
    found = materialize(secret_scan.find_secrets(docs), "secrets")  # by text, as ids may repeat or be missing
    spans, blob = free_name(docs, "spans"), free_name(docs, "blob")
    found = found.select(F.col("spans").alias(spans), F.col("blob").alias(blob))
    # Texts in which no rule finds anything are not joined, so they need not move.
    suspicious = secret_scan.may_hold_secrets(F.col("text"))
    joined = docs.where(suspicious).join(found, secret_scan.blob(F.col("text")) == F.col(blob), "left")
    masked = F.when(F.col(spans).isNull(), F.col("text")).otherwise(secret_scan.redact(F.col("text"), F.col(spans)))
    changed = joined.withColumn("text", masked)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.where(~suspicious).unionByName(changed.select(docs.columns))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A place in a training sequence for every piece of every document."""
    return packing.pack(
        docs, queries.tokenizer_file("byte_bpe_50k.json"), queries.SEQUENCE_END, queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("known language", known_language),
    ("near-duplicates", without_copies),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents below sf_dir."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
