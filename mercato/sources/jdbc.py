"""Whole-table reads and appends over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.tables import TableSpec


def read_jdbc_table(spark: SparkSession, url: str, table: str, spec: TableSpec | None = None,
                    properties: dict | None = None, partition_column: str | None = None,
                    lower: int | None = None, upper: int | None = None,
                    partitions: int | None = None) -> DataFrame:
    """Read a whole table. With a numeric ``partition_column`` and bounds the
    read is split into ``partitions`` parallel range queries. With ``spec``,
    columns are selected by name and cast to their declared types; CHAR
    values lose the padding the database adds."""
    props = dict(properties or {})
    reader = spark.read.option("preferTimestampNTZ", True)
    if partition_column:
        df = reader.jdbc(url, table, column=partition_column, lowerBound=lower,
                         upperBound=upper, numPartitions=partitions, properties=props)
    else:
        df = reader.jdbc(url, table, properties=props)
    lower_names = {c.lower(): c for c in df.columns}
    if spec is None:
        return df
    cols = []
    for c in spec.columns:
        src = F.col(f"`{lower_names[c.name.lower()]}`")
        if c.declared.upper().startswith("CHAR"):
            src = F.rtrim(src)
        cols.append(src.cast(c.spark_type).alias(c.name))
    return df.select(*cols)


def append_jdbc_table(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    df.write.mode("append").jdbc(url, table, properties=dict(properties or {}))
