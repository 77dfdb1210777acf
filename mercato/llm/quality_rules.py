"""Learn an ordered list of readable rules that reject poor texts, and apply it as SQL conditions.

Sequential covering: grow a conjunction of threshold conditions that separates poor texts from good
ones, prune it on held-back rows, keep it if it is precise there, drop what it covers, go on. All
counts behind these choices are Spark aggregations over every labelled row; the Spark driver only
sees one count per statistic, threshold and label.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.columns import SPACE, bound, total, words
from mercato.llm.storage import read_table, stored

FEATURES = ("word_length", "symbol_share", "duplicate_line_share", "repeat_share",
            "distinct_share", "upper_share", "n_words")


@dataclass(frozen=True)
class Condition:
    feature: str
    below: bool
    value: float

    def column(self) -> Column:
        c = F.col(self.feature)
        return c <= self.value if self.below else c > self.value

    def __str__(self) -> str:
        return f"{self.feature} {'<=' if self.below else '>'} {self.value:g}"


Rule = tuple[Condition, ...]


def _repeat_words(hashes: Column) -> Column:
    """Words inside a three-word window that the text holds twice or more."""
    windows = F.when(F.size(hashes) >= 3, F.transform(
        F.slice(hashes, 3, F.greatest(F.size(hashes) - 2, F.lit(0))),
        lambda h, i: F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1), h))).otherwise(
        F.array().cast("array<bigint>"))

    def covered(own: Column) -> Column:
        placed = F.array_sort(F.transform(own, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = bound(placed, lambda s: F.array_sort(F.filter(F.transform(s, lambda x, k: F.when(
            (x["h"] == F.get(s, k + 1)["h"]) | (x["h"] == F.get(s, k - 1)["h"]), x["i"])),
            lambda i: i.isNotNull())))
        # Each such window adds the words that the next one does not start before.
        return bound(twice, lambda p: total(F.transform(p, lambda i, k: F.least(
            F.lit(3), F.coalesce(F.get(p, k + 1) - i, F.lit(3))).cast("long"))))

    return bound(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0))
                 .otherwise(covered(w)).cast("long"))


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and FEATURES.

    NULL and empty texts have zeros throughout.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.transform(F.filter(F.split(body, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
                        lambda x: F.xxhash64(x))

    def counts(w: Column) -> Column:
        return bound(F.transform(w, lambda x: F.xxhash64(x)), lambda h: F.struct(
            F.size(h).cast("long").alias("n_words"),
            F.size(F.array_distinct(h)).alias("n_distinct"),
            _repeat_words(h).alias("n_repeat_words")))

    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0)).cast("double")
    return (docs.select(
        F.col(key), bound(words(body), counts).alias("c"),
        F.length(F.regexp_replace(body, SPACE + "+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(body, r"\P{Lu}+", "")).alias("n_upper"),
        bound(lines, lambda x: F.struct(
            F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("again")))
        .alias("l"))
        .select(
            key, "c.n_words", "word_chars", "n_symbols",
            F.col("l.again").cast("long").alias("n_dup_lines"), "c.n_repeat_words",
            share(F.col("word_chars"), F.col("c.n_words")).alias("word_length"),
            share(F.col("n_symbols"), F.col("c.n_words")).alias("symbol_share"),
            share(F.col("l.again"), F.col("l.n")).alias("duplicate_line_share"),
            share(F.col("c.n_repeat_words"), F.col("c.n_words")).alias("repeat_share"),
            share(F.col("c.n_distinct"), F.col("c.n_words")).alias("distinct_share"),
            share(F.col("n_upper"), F.col("word_chars")).alias("upper_share")))


def _all(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, (c.column() for c in rule), F.lit(True))


def _best(rows: DataFrame, rule: Rule, cuts: dict[str, list[float]]) -> Condition | None:
    """The condition that, added to the rule, separates its rows best."""
    bins = F.array(*(F.struct(F.lit(f).alias("feature"), sum(
        (F.col(f) > v).cast("int") for v in cuts[f]).alias("bin")) for f in cuts))
    counts = (rows.where(_all(rule)).select("poor", F.explode(bins).alias("x"))
              .groupBy("x.feature", "x.bin").agg(F.sum("poor").alias("poor"),
                                                 F.count("*").alias("n")).collect())
    best, choice = 0.0, None
    for feature, values in cuts.items():
        own = {r["bin"]: (r["poor"], r["n"]) for r in counts if r["feature"] == feature}
        poor, n = (sum(x[i] for x in own.values()) for i in (0, 1))
        if not poor or poor == n:
            continue
        p = q = 0
        for k, value in enumerate(values):
            p, q = p + own.get(k, (0, 0))[0], q + own.get(k, (0, 0))[1]
            for below, a, b in ((True, p, q), (False, poor - p, n - q)):
                # Poor rows kept, times what the share of poor rows gains.
                gain = a * (a / b - poor / n) if b else 0
                if gain > best:
                    best, choice = gain, Condition(feature, below, value)
    return choice


def learn_rules(labelled: DataFrame, precision: float = 0.9, least: int = 5, max_rules: int = 12,
                max_conditions: int = 4, cuts: int = 40) -> list[Rule]:
    """Rules for poor texts, most useful first.

    `labelled` has FEATURES, `poor` (0 or 1) and `pruning` (true for about a third of the rows, on
    which rules are pruned and judged). A rule stays if it covers at least `least` of those rows
    and this share of them is poor. Without labelled rows, or without poor ones, there are none.
    """
    points = [i / cuts for i in range(1, cuts)] + [0.99, 0.995]
    quantiles = labelled.approxQuantile(list(FEATURES), points, 0.001)
    values = {f: sorted(set(q)) for f, q in zip(FEATURES, quantiles, strict=True) if q}
    if not values:
        return []
    rules: list[Rule] = []
    left = labelled
    while len(rules) < max_rules:
        rule: Rule = ()
        while len(rule) < max_conditions:
            more = _best(left.where(~F.col("pruning")), rule, values)
            if more is None:
                break
            rule += (more,)
        if not rule:
            break
        held = left.where("pruning").agg(*(x for k in range(1, len(rule) + 1) for x in (
            F.sum(F.when(_all(rule[:k]), F.col("poor")).otherwise(0)).alias(f"p{k}"),
            F.sum(_all(rule[:k]).cast("int")).alias(f"n{k}")))).first()
        good = [k for k in range(1, len(rule) + 1)
                if (held[f"n{k}"] or 0) >= least and held[f"p{k}"] >= precision * held[f"n{k}"]]
        if not good:
            break
        # Of the precise enough beginnings of the rule, the one that rejects most poor texts.
        rules.append(rule[:max(good, key=lambda k: (held[f"p{k}"], -k))])
        left = left.where(~_all(rules[-1]))
    return rules


def rejecting_rule(rules: list[Rule]) -> Column:
    """The first rule that holds, as text; NULL where none does."""
    chain = F.lit(None).cast("string")
    for rule in reversed(rules):
        chain = F.when(_all(rule), " and ".join(map(str, rule))).otherwise(chain)
    return chain


def rate_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of every document with `kept` and, where a learned rule rejects it, that rule.

    `labels` has doc_id and quality (1 good, 0 poor; NULL unknown); repeated ones count once each.
    """
    stats = stored(text_statistics(docs))
    labelled = stored(
        stats.join(labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
                   .select("doc_id", (F.col("quality") == 0).cast("int").alias("poor")), "doc_id")
        .select(*FEATURES, "poor", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("pruning")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    # Texts that fail the fixed limits need no rule; the rules are for the others.
    limits = (F.col("n_words") < 50) | (F.col("repeat_share") > 0.5)
    rules = learn_rules(labelled.where(~limits))
    rated = stats.withColumn("base_failed", failed).withColumn("rule", rejecting_rule(rules))
    return rated.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics of all documents and whether each is kept."""
    return rate_quality(read_table(spark, folder, "documents"),
                        read_table(spark, folder, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "rule")
