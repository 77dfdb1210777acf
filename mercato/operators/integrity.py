"""Referential integrity: primary-key checks, orphan quarantine and repair.

Everything is a join or an aggregation: parent keys are de-duplicated and
joined to the child (broadcast when they turn out small at run time),
primary keys are counted with a partial aggregation. NULL key parts never
match a parent, as with SQL ``=``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.joins import all_not_null, flag_matches


@dataclass(frozen=True)
class KeyCheck:
    """A child key tuple that must exist among the parent's key tuples."""
    columns: tuple[str, ...]
    parent: DataFrame
    parent_columns: tuple[str, ...]

    @property
    def name(self) -> str:
        return ",".join(self.columns)


def check_keys(child: DataFrame, checks: list[KeyCheck]) -> DataFrame:
    """Add ``accepted`` and ``failed_key``: the first check (in list order)
    whose key is NULL or has no parent names the rejected row once."""
    out = child
    flags = []
    for i, chk in enumerate(checks):
        flag = f"__fk{i}"
        out = flag_matches(out, chk.parent, list(chk.columns), list(chk.parent_columns), flag,
                           check_size=False)
        flags.append((flag, chk.name))
    failed = F.lit(None).cast("string")
    for flag, name in reversed(flags):
        failed = F.when(~F.col(flag), F.lit(name)).otherwise(failed)
    return (out.withColumn("failed_key", failed)
            .withColumn("accepted", F.col("failed_key").isNull())
            .drop(*[f for f, _ in flags]))


def quarantine(child: DataFrame, checks: list[KeyCheck]) -> tuple[DataFrame, DataFrame]:
    """Split ``child`` into (accepted, rejected) rows, keeping its columns."""
    flagged = check_keys(child, checks)
    cols = child.columns
    return (flagged.where("accepted").select(*cols),
            flagged.where(~F.col("accepted")).select(*cols))


def nullify_orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
                    flag: str | None = None) -> DataFrame:
    """Keep every row; set ``column`` to NULL where it matches no parent key.

    With ``flag``, also add a boolean column telling which rows lost a value.
    """
    tmp = "__match"
    out = flag_matches(child, parent, [column], [parent_column], tmp, check_size=False)
    if flag:
        out = out.withColumn(flag, F.col(column).isNotNull() & ~F.col(tmp))
    return out.withColumn(column, F.when(F.col(tmp), F.col(column))).drop(tmp) \
        .select(*child.columns, *([flag] if flag else []))


def pk_violations(df: DataFrame, table_name: str, key: list[str]) -> DataFrame:
    """Key values held by two or more rows, or with a NULL part.

    One row per such key (NULLs grouped together): ``key_values`` as text in
    key order, ``n_rows`` and ``n_versions`` (distinct whole rows, so 1 means
    the rows are exact repeats). Rows are told apart by a digest of all columns
    and of which are NULL, so only keys and digests are shuffled.
    """
    digest = F.xxhash64(*df.columns, *(F.col(c).isNull() for c in df.columns))
    versions = (df.groupBy(*key, digest.alias("__digest")).agg(F.count(F.lit(1)).alias("__copies"))
                .groupBy(*key)
                .agg(F.sum("__copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")))
    has_null = ~all_not_null(key)
    return (versions.where((F.col("n_rows") > 1) | has_null)
            .select(F.lit(table_name).alias("table_name"),
                    F.array(*[F.col(k).cast("string") for k in key]).alias("key_values"),
                    F.col("n_rows").cast("bigint").alias("n_rows"),
                    F.col("n_versions").cast("bigint").alias("n_versions")))


def fk_violations(child: DataFrame, child_table: str, column: str, parent: DataFrame,
                  parent_column: str) -> DataFrame:
    """Non-NULL child values with no parent key: one row per value with the
    number of child rows holding it. Values are counted first (partial
    aggregation), then anti-joined to the distinct parent keys."""
    counts = (child.where(F.col(column).isNotNull())
              .groupBy(column).agg(F.count(F.lit(1)).alias("n_rows")))
    flagged = flag_matches(counts, parent, [column], [parent_column], "__match", check_size=False)
    return (flagged.where(~F.col("__match"))
            .select(F.lit(child_table).alias("child_table"),
                    F.lit(column).alias("child_column"),
                    F.col(column).cast("string").alias("value"),
                    F.col("n_rows").cast("bigint").alias("n_rows")))
