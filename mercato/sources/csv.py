"""Headered CSV exports.

Fields are read as text and matched to declared columns by header name, never
by position. NULL tokens are those of the common data-frame readers (listed
below) plus any extra tokens of the table spec; a field equal in full to one
of them is NULL, anything else is kept exactly, white space included.
Quoted fields may hold the delimiter, doubled quotes and line breaks.
Compression follows the file name (``.gz``).
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.operators.conform import conform
from mercato.tables import TableSpec

# Field values read as NULL by default.
NULL_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
               "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

_BOM = "﻿"


def read_csv(spark: SparkSession, path: str | list[str], sep: str = ",",
             extra_na: list[str] | None = None, multiline: bool = True) -> DataFrame:
    """All columns as strings, NULL tokens replaced, header cleaned of a BOM.

    ``multiline`` allows line breaks inside quoted fields; such files are read
    whole by one task each, so large inputs should come as many files.
    Records are split at LF so that a CR LF inside a quoted value is kept as
    written; the CR of a CR LF record end is removed from the last field.
    """
    reader = (spark.read.option("header", True).option("sep", sep)
              .option("quote", '"').option("escape", '"')
              .option("multiLine", multiline).option("mode", "FAILFAST")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("inferSchema", False).option("encoding", "UTF-8")
              .option("lineSep", "\n"))
    df = reader.csv(path)
    tokens = NULL_TOKENS + [t for t in (extra_na or []) if t not in NULL_TOKENS]
    renamed = {c: c.lstrip(_BOM).rstrip("\r") for c in df.columns}
    last = df.columns[-1]

    def value(c: str):
        v = F.col(f"`{c}`")
        return F.regexp_replace(v, "\r$", "") if c == last else v

    return df.select(*[F.when(value(c).isin(tokens), F.lit(None).cast("string"))
                       .otherwise(value(c)).alias(renamed[c]) for c in df.columns])


def read_csv_table(spark: SparkSession, path: str | list[str], spec: TableSpec,
                   multiline: bool = True) -> DataFrame:
    """A CSV export read into the declared columns and types of ``spec``."""
    return conform(read_csv(spark, path, spec.separator, spec.na_values, multiline), spec)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Headered CSV without an index column; white space inside values is
    kept and values with quotes or line breaks are quoted. Zone-less times keep their fractions."""
    df = df.select(*(F.col(f"`{n}`").cast("string").alias(n) if kind == "timestamp_ntz" else
                     F.col(f"`{n}`") for n, kind in df.dtypes))
    (df.write.mode(mode).option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").option("emptyValue", '""')
     .csv(path))


# Closes a quoted value: the first quote that isn't doubled.
_CLOSING = re.compile('[^"]*+(?:""[^"]*+)*+"')


def ends_quoted(line: str, quoted: bool) -> bool:
    """Whether a quoted value is still open at the end of ``line``, and so goes on in the next one.

    ``quoted`` says the same of the line before. Only a quote at the start of a field opens a value.
    """
    if quoted:
        at = 0
    elif line.startswith('"'):
        at = 1
    else:
        at = line.find(',"') + 2
        if at == 1:
            return False
    while closing := _CLOSING.match(line, at):
        at = line.find(',"', closing.end()) + 2
        if at == 1:
            return False
    return True


def _records(lines: Iterable[str], quoted: bool) -> Iterator[tuple[str, bool]]:
    """The records that ``lines`` make up, each with whether it goes on after the last line.

    With ``quoted``, the first one is the rest of a record that began earlier.
    """
    record = []
    for line in lines:
        record.append(line)
        quoted = ends_quoted(line, quoted)
        if not quoted:
            yield "\n".join(record), False
            record = []
    if record:
        yield "\n".join(record), True


def read_csv_file(spark: SparkSession, path: str) -> DataFrame:
    """One headered CSV file with inferred types, read in parts by many tasks.

    Records end in LF or CR LF. Spark reads a file with line breaks inside quoted values in a single
    task. So where quotes occur, the lines of each part are put together to records first: a look at
    the quotes tells which parts begin inside a value, and the rest of such a record is handed to the
    part where it began.
    """
    typed = (spark.read.option("inferSchema", True).option("escape", '"')
             .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss"))
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select("value", F.col("_metadata.file_block_start").alias("part")))
    # Spark's reader of single lines would also skip those of white space only.
    special = F.col("value").rlike('["\r]|^[\\x00-\\x20]+$')
    parts = {r.part: r.special for r in
             lines.groupBy("part").agg(F.max(special).alias("special")).collect()}
    if not any(parts.values()):
        return typed.option("header", True).option("lineSep", "\n").csv(path)

    def quotes(rows):
        for part, group in groupby(rows, lambda r: r.part):
            after = [False, True]
            for r in group:
                after = [ends_quoted(r.value, q) for q in after]
            yield part, after

    after = dict(lines.where(F.col("value").contains('"')).rdd.mapPartitions(quotes).collect())
    order, inside, quoted = sorted(parts), set(), False
    for part in order:
        if quoted:
            inside.add(part)
        quoted = after.get(part, [False, True])[quoted]

    def first_record(rows):
        for part, group in groupby(rows, lambda r: r.part):
            yield part, next(_records((r.value for r in group), True))

    rests = dict(lines.where(F.col("part").isin(*inside)).rdd.mapPartitions(first_record).collect()
                 ) if inside else {}

    def whole_records(rows):
        for part, group in groupby(rows, lambda r: r.part):
            found = _records((r.value for r in group), part in inside)
            if part in inside:
                next(found)
            for i, (record, goes_on) in enumerate(found):
                for later in order[order.index(part) + 1:] if goes_on else ():
                    rest, goes_on = rests[later]
                    record += "\n" + rest
                    if not goes_on:
                        break
                if i or part != order[0]:  # the first record of the file is the header
                    record = record.removesuffix("\r") if crlf else record
                    yield f'"{record}"' if record and not record.strip() else record

    first = lines.where(F.col("part") == order[0]).rdd.mapPartitions(
        lambda rows: [next(_records((r.value for r in rows), False))[0]]).first()
    crlf = first.endswith("\r")
    names = (spark.read.option("header", True).option("escape", '"')
             .csv(spark.sparkContext.parallelize([first.removesuffix("\r")], 1)).columns)
    records = lines.rdd.mapPartitions(whole_records)
    # A record of empty values gives the columns their number and leaves their types open.
    blank = spark.sparkContext.parallelize([",".join(['""'] * len(names))], 1)
    types = typed.csv(blank.union(records)).schema
    schema = T.StructType([T.StructField(n, f.dataType) for n, f in zip(names, types)])
    return (spark.read.schema(schema).option("escape", '"')
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(records))


def scan_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Describe every ``*.csv`` file of ``folder`` read as its own table.

    One row per file and column: file name, column name, 1-based position,
    records in the file, non-NULL values of the column and the inferred Spark
    type. Files are listed from the file system; each is read by Spark in
    parts, whatever its size, and all descriptions are counted in one job.
    """
    from functools import reduce

    from mercato.store import TableStore
    fs = TableStore(spark, folder).fs
    names = sorted(n for n in fs.list_names(folder) if n.endswith(".csv"))
    frames = []
    for n in names:
        df = read_csv_file(spark, f"{folder.rstrip('/')}/{n}")
        fields = df.schema.fields
        counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                        *[F.count(F.col(f"`{f.name}`")).alias(f"__c{i}")
                          for i, f in enumerate(fields)])
        stack = F.explode(F.array(*[
            F.struct(F.lit(f.name.lstrip(_BOM)).alias("column_name"),
                     F.lit(i + 1).alias("position"),
                     F.col(f"__c{i}").alias("n_non_null"),
                     F.lit(f.dataType.simpleString()).alias("inferred_type"))
            for i, f in enumerate(fields)]))
        frames.append(counts.select(F.lit(n).alias("file_name"), F.col("__rows").alias("n_rows"),
                                    stack.alias("c"))
                      .select("file_name", "c.column_name", "c.position", "n_rows",
                              "c.n_non_null", "c.inferred_type"))
    return reduce(lambda a, b: a.unionByName(b), frames)
