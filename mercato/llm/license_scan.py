"""Recognise licences by the digest of a canonical form of entire texts and entire lines.

Known licences are few and fixed, so their digests are a small broadcast table. Every text, and
every line of it, is brought to the same canonical form and looked up by digest; only matches are
ever shuffled.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.storage import read_table

#: Spellings that mean the same in a licence, each with the form that replaces it.
EQUIVALENT = {
    "licence": "license", "sub license": "sublicense", "non commercial": "noncommercial",
    "non infringement": "noninfringement", "copyright owner": "copyright holder",
    "per cent": "percent", "favour": "favor", "organisation": "organization",
    "merchantibility": "merchantability", "whilst": "while", "https": "http",
}

#: Lines that say whose work it is. A line of a licence may begin with the word copyright, too.
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\n©(]*(copyright\b(?![.,;]|\s+(holder|owner|notice|law|and|or|on|of|if|are|interest"
    r"|disclaimer|resulting|treaty|statement|permission|licen[sc]e|doctrine|the (software|library|program))"
    r")|\(c\)(?!\s+(you|under|representations)\b)|©|all rights reserved(?=[^\p{L}\n]*$)).*$")
END = "END OF TERMS AND CONDITIONS"


def canonical(text: Column) -> Column:
    """Lower case without copyright lines, with single spaces for punctuation and one spelling.

    NULL becomes the empty text.
    """
    lower = F.lower(F.coalesce(text, F.lit("")))
    kept = F.regexp_replace(lower, COPYRIGHT_LINE, "")
    out = F.trim(F.regexp_replace(kept, r"[^\p{L}\p{N}]+", " "))
    for spelling, common in EQUIVALENT.items():
        out = F.replace(out, F.lit(spelling), F.lit(common))
    return out


def _forms(body: str) -> list[str]:
    """The text with and without its title and the advice that follows its terms."""
    whole = [body.strip()]
    if END in body:
        terms = body[:body.index(END)].strip()
        whole += [terms, f"{terms}\n\n{END}"]
    parts = [x.partition("\n\n") for x in whole]
    return whole + [rest for title, _, rest in parts if rest and not title.rstrip().endswith(".")]


def known_licenses(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """Digest and name of each known licence; by default those that come with the library."""
    if texts is None:
        folder = Path(__file__).parent / "licenses"
        # What follows a plus sign in a file's name tells versions of the same licence apart.
        texts = [(p.stem.partition("+")[0], form) for p in sorted(folder.glob("*.txt"))
                 for form in _forms(p.read_text())]
        texts += [tuple(line.split("\t", 1))
                  for line in (folder / "notices.tsv").read_text().splitlines()]
    known = spark.createDataFrame(texts, "license string, body string")
    return (known.select(F.sha2(canonical(F.col("body")), 256).alias("digest"), "license")
            .groupBy("digest").agg(F.min("license").alias("license")))


def scan_licenses(docs: DataFrame, known: DataFrame, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Rows that are, or carry, a known licence: key, license, notices.

    `license` names the licence whose text the whole document is, else NULL; `notices` lists the
    licences named by entire lines, sorted. Documents without either, such as empty and NULL ones,
    are left out.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    # Only lines with a letter can be notices, and one-line texts are looked up once.
    units = F.concat(F.array(F.struct(F.lit(True).alias("whole"), body.alias("body"))),
                     F.transform(F.filter(F.split(body, "\n", -1), lambda x: x.rlike(r"\p{L}")),
                                 lambda x: F.struct(F.lit(False).alias("whole"), x.alias("body"))))
    found = (docs.select(F.col(key), F.explode(units).alias("unit"))
             .select(key, "unit.whole", F.sha2(canonical(F.col("unit.body")), 256).alias("digest"))
             .join(F.broadcast(known), "digest"))
    return found.groupBy(key).agg(
        F.min(F.when(F.col("whole"), F.col("license"))).alias("license"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("notices"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are a known licence text or carry a known licence notice on a line."""
    return scan_licenses(read_table(spark, folder, "documents"), known_licenses(spark))
