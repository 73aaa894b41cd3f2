"""Secret scans over an incremental ledger of text versions.

A text is known by its SHA-256 digest, so all copies and all later deliveries
of it are one blob. The ledger holds which rules, in which version, have been
run over which blob, and what they found. A scan reads only blobs that lack a
rule, and runs only the rules they lack. Findings are then joined back to every
document that has the blob.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import materialize


@dataclass(frozen=True)
class Rule:
    """A pattern, and how long its `group` must be for a match to count. A changed rule needs a new version."""

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


# A private key up to its END line, or without one to the end of its base64 lines, the last of which may be short.
# Breaks between lines may be written as \n. Possessive loops keep long texts off the matcher's stack.
KEY_BLOCK = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:(?:\s|\\[nr])++(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
    r"(?:(?:(?:\s|\\[nr])++[A-Za-z0-9+/]{16,}+=*+)++(?:(?:\s|\\[nr])++[A-Za-z0-9+/]++=*+(?=[ \t]*+(?:[\r\n\\]|$)))?+)?+)"
)
RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2, 6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
    Rule("key_block", KEY_BLOCK, 0, 1, version=2),
)
LEDGER_SCHEMA = "blob string, rules array<string>, findings array<struct<kind:string,start:bigint,end:bigint>>"


def blob(text: Column) -> Column:
    """The digest that stands for a text; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _found(text: Column, rule: Rule) -> Column:
    """Per match, in order: the characters since the match before, its own, and those that must reach `least`."""
    pattern = F.lit(rule.pattern)
    sizes = lambda parts: F.transform(parts, F.length)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    told = matches if rule.group == 0 else F.regexp_extract_all(text, pattern, F.lit(rule.group))
    gaps = sizes(F.split(text, rule.pattern, -1))
    rows = F.transform(
        F.arrays_zip(gaps.alias("gap"), sizes(matches).alias("size"), sizes(told).alias("told")),
        lambda row, i: F.struct(F.lit(rule.kind).alias("kind"), F.lit(rule.least).alias("least"), i.alias("n"),
                                row["gap"].alias("gap"), row["size"].alias("size"), row["told"].alias("told")),
    )
    return F.filter(rows, lambda row: row["size"].isNotNull())  # the last gap has no match


def scan_new(docs: DataFrame, ledger: DataFrame | None, key: str, text: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Rows for the ledger: each blob of docs that lacks a rule, with the rules run now and what they found."""
    versions = docs.select(F.col(key).alias("key"), blob(F.col(text)).alias("blob"))
    todo = versions.groupBy("blob").agg(F.min("key").alias("key"))  # one document to read each blob from
    names = F.array(*[F.lit(rule.name) for rule in rules])
    if ledger is None:
        todo = todo.withColumn("rules", names)
    else:
        done = ledger.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("done"))
        lacking = F.array_except(names, F.coalesce("done", F.array().cast("array<string>")))
        todo = todo.join(done, "blob", "left").withColumn("rules", lacking).where(F.size("rules") > 0).drop("done")
    todo = materialize(todo.select("blob", F.col("key").alias("_key"), "rules"), "unseen-blobs")
    texts = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    # The digest is compared again because rows with equal keys may hold different texts.
    read = texts.join(todo, F.col("key").eqNullSafe(F.col("_key"))).where(blob(F.col("text")) == F.col("blob"))
    nothing = F.array().cast("array<struct<kind:string,least:int,n:int,gap:int,size:int,told:int>>")
    each = [
        F.when(F.array_contains("rules", rule.name) & F.col("text").rlike(_hint(rule)), _found(F.col("text"), rule)).otherwise(nothing)
        for rule in rules
    ]
    rows = read.select("blob", F.inline(F.concat(*each))).distinct()
    before = Window.partitionBy("blob", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.col("size")).over(before)
    spans = rows.withColumn("end", end).where("told >= least")
    found = spans.groupBy("blob").agg(
        F.collect_list(F.struct("kind", (F.col("end") - F.col("size")).alias("start"), "end")).alias("findings")
    )
    findings = F.coalesce("findings", F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>"))
    return todo.select("blob", "rules").join(found, "blob", "left").select("blob", "rules", findings.alias("findings"))


def _hint(rule: Rule) -> str:
    """Matches wherever the rule can count: a run of the last characters is as long as it must be."""
    return rule.pattern[:-1] + "{%d,}" % rule.least if rule.kind == "hex" else rule.pattern


def may_hold_secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a rule matches anywhere in text; never null."""
    matched = F.lit(False)
    for rule in rules:
        matched = matched | text.rlike(_hint(rule))
    return F.coalesce(matched, F.lit(False))


def find_secrets(
    docs: DataFrame, ledger_path: str | None = None, key: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """(blob, spans array<struct<start, rank, end, kind>>): one row for each text of docs with findings.

    Positions count characters from 0, end exclusive; rank is the place of the
    kind in rules. With ledger_path, blobs and rules recorded there are not read
    again, and new ones are added; without it every blob is new. The ledger's
    other texts are listed too.
    """
    spark = docs.sparkSession
    ledger = None
    if ledger_path:
        spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(ledger_path)
        ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    fresh = materialize(scan_new(docs, ledger, key, text, rules), "scanned-blobs")
    if ledger_path:
        fresh.write.mode("append").parquet(ledger_path)
        fresh = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    run = F.array_intersect("rules", F.array(*[F.lit(rule.name) for rule in rules]))  # not what older versions found
    current = F.filter("findings", lambda f: F.array_contains(F.transform(run, lambda r: F.substring_index(r, "@", 1)), f["kind"]))
    known = fresh.where(F.size("findings") > 0).withColumn("findings", current).groupBy("blob").agg(F.flatten(F.collect_list("findings")).alias("findings"))
    spans = F.transform("findings", lambda f: F.struct(
        f["start"].alias("start"), F.array_position(kinds, f["kind"]).alias("rank"), f["end"].alias("end"), f["kind"].alias("kind")
    ))
    spans = F.array_sort(F.array_distinct(F.filter(spans, lambda s: s["rank"] > 0)))
    return known.select("blob", spans.alias("spans")).where(F.size("spans") > 0)


def scan_documents(
    docs: DataFrame, ledger_path: str | None = None, key: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """(key, spans) for every row of docs, sorted; spans and ledger_path are those of find_secrets.

    Null and empty texts have no findings; repeated rows and null keys stay;
    other columns are ignored.
    """
    known = find_secrets(docs, ledger_path, key, text, rules)
    rows = docs.select(key, blob(F.col(text)).alias("blob"))
    none = F.array().cast("array<struct<start:bigint,rank:bigint,end:bigint,kind:string>>")
    return rows.join(known, "blob", "left").select(key, F.coalesce("spans", none).alias("spans"))


def redact(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """text with each span, or run of overlapping spans, replaced by mask."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("bigint").alias("at"))

    def cut(done: Column, span: Column) -> Column:
        ahead = span["start"] >= done["at"]
        clear = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        masked = F.when(ahead, F.concat(done["text"], clear, F.lit(mask))).otherwise(done["text"])
        return F.struct(masked.alias("text"), F.greatest(done["at"], span["end"]).alias("at"))

    rest = lambda done: F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, cut, rest))
