"""Find secrets in a history of texts, scanning every distinct text once per rule version.

Texts are addressed by their SHA-256. A ledger table records which rules, at which version, have
seen which text and what they found. A run scans only pairs of text and rule version that the
ledger lacks, and joins findings back to every row that holds the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.columns import bound
from mercato.llm.storage import kept_folder, read_table, stored


@dataclass(frozen=True)
class Rule:
    """Leftmost non-overlapping matches of `pattern` whose `group` has `least` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: Rules in the order in which findings at the same place are listed.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", group=2, least=8),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]{32,}", least=32),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
BASE_KINDS = ("assign", "access", "hex")
PLACES = "array<struct<start:int, end:int, rule:string>>"
LEDGER_SCHEMA = f"blob binary, scanned array<string>, found {PLACES}"
FOUND = "array<struct<start:int, rank:int, end:int, kind:string>>"


def _found(text: Column, rule: Rule) -> Column:
    """Places of one rule's matches. The text between matches gives their offsets."""
    pattern = F.lit(rule.pattern)
    sizes = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("hit"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("part"))
    none = F.array().cast(PLACES)

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.coalesce(x["hit"], F.lit(0))
        here = F.array(F.struct(start.alias("start"), end.alias("end"), F.lit(rule.key).alias("rule")))
        return F.struct(end.alias("at"),
                        F.when(x["part"] >= rule.least, F.concat(state["found"], here))
                        .otherwise(state["found"]).alias("found"))

    walked = F.aggregate(sizes, F.struct(F.lit(0).alias("at"), none.alias("found")), step)
    return F.when(text.rlike(rule.pattern), walked["found"]).otherwise(none)


def _blob(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def update_ledger(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES,
                  text: str = "text") -> DataFrame:
    """Scan the texts that the ledger at this path lacks, append the outcome, return the ledger.

    A missing ledger is created. Rules with a new version are run on known texts again, the others
    are not. NULL texts count as empty. The returned frame has one row per text of the ledger with
    findings of just the given rules at their versions, each once, however many runs have scanned it.
    """
    spark = versions.sparkSession
    keys = F.array(*(F.lit(r.key) for r in rules))
    blobs = (versions.select(_blob(F.col(text)).alias("blob"),
                             F.coalesce(F.col(text), F.lit("")).alias("text"))
             .groupBy("blob").agg(F.first("text").alias("text")))
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(ledger)
    known = spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    if known.isEmpty():
        due = blobs.withColumn("due", keys)
    else:
        seen = known.groupBy("blob").agg(F.flatten(F.collect_list("scanned")).alias("seen"))
        due = (blobs.join(seen, "blob", "left")
               .withColumn("due", F.array_except(keys, F.coalesce("seen", F.array().cast(
                   "array<string>"))))
               .where(F.size("due") > 0))
    found = F.flatten(F.array(*(
        F.when(F.array_contains("due", r.key), _found(F.col("text"), r)).otherwise(
            F.array().cast(PLACES)) for r in rules)))
    (due.select("blob", F.col("due").alias("scanned"), found.alias("found"))
     .write.mode("append").parquet(ledger))
    kinds = F.array(*(F.lit(r.kind) for r in rules))

    def ranked(x: Column) -> Column:
        place = F.array_position(keys, x["rule"]).cast("int")
        return F.struct(x["start"].alias("start"), (place - 1).alias("rank"), x["end"].alias("end"),
                        F.element_at(kinds, place).alias("kind"))

    asked = F.filter("found", lambda x: F.array_contains(keys, x["rule"]))
    # A text has one ledger row per run that scanned it: few, however many rows hold the text.
    return (spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
            .select("blob", asked.alias("found")).where(F.size("found") > 0)
            .groupBy("blob").agg(F.array_sort(F.array_distinct(F.transform(
                F.flatten(F.collect_list("found")), ranked))).alias("found")))


def scan_versions(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES,
                  text: str = "text") -> DataFrame:
    """Every row of `versions` with `found`: its secrets as (start, rank, end, kind).

    Offsets count code points, the end is exclusive. Rows without secrets, with an empty or with a
    NULL text have an empty list. Copies of a text are scanned once and all get its findings. Texts
    of any length are scanned whole. A column of `versions` named found is replaced.
    """
    # Written, as it is small and a join can then split the rows of a text with very many copies.
    found = stored(update_ledger(versions, ledger, rules, text))
    return (versions.drop("found").withColumn("_blob", _blob(F.col(text)))
            .join(found.select(F.col("blob").alias("_blob"), "found"), "_blob", "left").drop("_blob")
            .withColumn("found", F.coalesce("found", F.array().cast(FOUND))))


def _listed(found: Column) -> Column:
    return F.array_join(F.transform(
        found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def redact(text: Column, found: Column, mark: str = "[SECRET]") -> Column:
    """The text with every found place, overlaps merged, replaced by the mark."""
    def step(state: Column, x: Column) -> Column:
        gap = F.substr(text, state["at"] + 1, x["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], x["end"]).alias("at"),
            F.when(x["start"] >= state["at"], F.concat(state["out"], gap, F.lit(mark)))
            .otherwise(state["out"]).alias("out"))

    walked = F.aggregate(found, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step)
    whole = bound(walked, lambda s: F.concat(s["out"], F.substr(text, s["at"] + 1)))
    return F.when(F.size(found) > 0, whole).otherwise(text)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: counts per kind, a digest of the basic kinds' places, all places.

    The ledger stays in the shared folder, so a later run scans only texts that no run has seen.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scanned = scan_versions(docs, kept_folder(spark, "secret-ledger"))
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")
    base = F.filter("found", lambda x: x["kind"].isin(*BASE_KINDS))
    return scanned.select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
