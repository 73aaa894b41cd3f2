"""Estimates, samples, outliers and coding suggestions over the stored ledgers."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.jobs import LedgerInputs
from ledgerloom.operators.recurring import recurring_series
from ledgerloom.operators.stats import group_median

QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000   # rank error at most n / 10000
DISTINCT_RSD = 0.01          # relative standard deviation of the distinct estimate
SAMPLE_SIZE = 50
SAMPLE_SEED = 20240101
OUTLIER_MADS = 10.0


def approx_distinct_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Per entity, an estimate of its distinct descriptions, and its exact row count."""
    return LedgerInputs(spark, root).clientraw.groupBy("talos_name").agg(
        F.approx_count_distinct("description", DISTINCT_RSD).alias("distinct_descriptions"),
        F.count(F.lit(1)).alias("rows"),
    )


def recurring_payments(spark: SparkSession, root: str) -> DataFrame:
    """Bank payments that recur, when each is next due, and which have stopped."""
    return recurring_series(LedgerInputs(spark, root).bankraw)


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per ledger and month, estimated 50th, 90th and 99th percentile of amounts."""
    inputs = LedgerInputs(spark, root)
    parts = []
    for name in ("bankraw", "clientraw"):
        df = inputs.table(name)
        parts.append(df.select(F.lit(name).alias("ledger"), F.date_format("date", "yyyy-MM").alias("month"), "amount"))
    rows = parts[0].unionByName(parts[1])
    q = F.percentile_approx("amount", list(QUANTILES), QUANTILE_ACCURACY)
    return rows.groupBy("ledger", "month").agg(F.count("amount").alias("rows"), q.alias("_q")).select(
        "ledger", "month", "rows",
        F.get("_q", 0).alias("p50"), F.get("_q", 1).alias("p90"), F.get("_q", 2).alias("p99"),
    )


def sample_entries_for_review(spark: SparkSession, root: str, k: int = SAMPLE_SIZE,
                              seed: int = SAMPLE_SEED) -> DataFrame:
    """Up to k client rows per entity, uniformly at random without replacement.

    Rows are ranked by a seeded hash of their id; the rank filter runs before
    the shuffle, so a large entity sends only k rows per task.
    """
    rows = LedgerInputs(spark, root).clientraw.where(F.col("talos_name").isNotNull())
    w = Window.partitionBy("talos_name").orderBy(F.xxhash64(F.lit(seed), F.col("id")), "id")
    return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def flag_unusual_amounts(spark: SparkSession, root: str, mads: float = OUTLIER_MADS) -> DataFrame:
    """Client rows more than `mads` median absolute deviations from their entity's median."""
    rows = LedgerInputs(spark, root).clientraw.where(
        F.col("talos_name").isNotNull() & F.col("amount").isNotNull()
        & ~F.isnan("amount") & (F.abs("amount") != float("inf"))
    ).select("id", "talos_name", "amount")
    med = group_median(rows, ["talos_name"], "amount", out="median")
    dev = rows.join(med, "talos_name").withColumn("_dev", F.abs(F.col("amount") - F.col("median")))
    mad = group_median(dev.select("talos_name", "_dev", "id"), ["talos_name"], "_dev", out="mad")
    return dev.join(mad, "talos_name").where(
        (F.col("mad") > 0) & (F.col("_dev") > mads * F.col("mad"))
    ).select("id", "talos_name", "amount", "median", "mad")


def coding_features(df: DataFrame) -> DataFrame:
    """Text the coding model reads: description words without digits, the
    entity name and the sign of the amount."""
    sign = F.when(F.col("amount") < 0, F.lit("sign_neg")).when(F.col("amount") > 0, F.lit("sign_pos")) \
        .otherwise(F.lit("sign_none"))
    text = F.concat_ws(
        " ",
        F.lower(F.regexp_replace(F.coalesce(F.col("description"), F.lit("")), "[0-9]+", " ")),
        F.concat(F.lit("entity_"), F.regexp_replace(F.coalesce(F.col("talos_name"), F.lit("none")), "\\s+", "_")),
        sign,
    )
    return df.withColumn("_text", text)


def suggest_counterpart_coding(spark: SparkSession, root: str, holdout_mod: int = 5) -> DataFrame:
    """Suggest a counterpart coding for held-out and uncoded client rows.

    A multinomial naive Bayes model over the words of the description, the
    entity and the amount's sign is trained on coded rows whose id is not a
    multiple of holdout_mod; held-out coded rows measure it.
    """
    rows = coding_features(LedgerInputs(spark, root).clientraw)
    coded = F.col("counterpart_coding").isNotNull() & (F.col("counterpart_coding") != "nan")
    held = coded & (F.col("id") % holdout_mod == 0)
    train = rows.where(coded & ~held)
    score = rows.where(held | ~coded).withColumn("held_out", held)
    indexer = StringIndexer(inputCol="counterpart_coding", outputCol="_label").fit(train)
    words = RegexTokenizer(inputCol="_text", outputCol="_words", pattern="[^\\p{L}_&]+")
    tf = HashingTF(inputCol="_words", outputCol="_tf", numFeatures=1 << 18)
    featurize = Pipeline(stages=[words, tf]).fit(train)
    model = NaiveBayes(featuresCol="_tf", labelCol="_label", predictionCol="_pred", smoothing=1.0) \
        .fit(featurize.transform(indexer.transform(train)))
    predicted = model.transform(featurize.transform(score))
    to_text = IndexToString(inputCol="_pred", outputCol="suggested_coding", labels=indexer.labels)
    return to_text.transform(predicted).select("id", "suggested_coding", "held_out")


def coding_drift(client: DataFrame) -> DataFrame:
    """Per entity and month: coded rows, and those coded unlike most rows of their description.

    Codings that tie for most rows are all usual. The text `nan` counts as
    missing, in codings and in entities. Rows are counted per entity, month,
    description and coding before anything is joined, so a very frequent
    description costs one row per such combination.
    """
    known = lambda name: F.when(F.col(name) != "nan", F.col(name))
    counts = client.select(
        known("talos_name").alias("entity"), F.date_format("date", "yyyy-MM").alias("month"), "description",
        known("counterpart_coding").alias("coding"),
    ).where(F.col("coding").isNotNull()).groupBy("entity", "month", "description", "coding").count()
    codings = counts.groupBy("description", "coding").agg(F.sum("count").alias("n"))
    most = codings.groupBy("description").agg(F.max("n").alias("n"))
    usual = codings.join(most, ["description", "n"]).select("description", "coding", F.lit(True).alias("usual"))
    drifted = F.sum(F.when(F.col("usual").isNull(), F.col("count")).otherwise(0))
    return counts.join(usual, ["description", "coding"], "left").groupBy("entity", "month").agg(
        F.sum("count").alias("coded_rows"), drifted.alias("drifted_rows")
    ).withColumn("drift_share", F.col("drifted_rows") / F.col("coded_rows"))


def client_coding_drift(spark: SparkSession, root: str) -> DataFrame:
    """Share of client rows per entity and month whose coding is unusual for their description."""
    return coding_drift(LedgerInputs(spark, root).clientraw)
