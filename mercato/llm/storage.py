"""Intermediate tables in the folder that every executor shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from mercato.session import work_dir


def shared_folder(spark: SparkSession) -> str:
    """A new folder name under the session's shared folder."""
    return kept_folder(spark, uuid.uuid4().hex)


def kept_folder(spark: SparkSession, name: str) -> str:
    """The folder of this name, the same one in every run that has the same shared folder."""
    return f"{work_dir(spark)}/llm-{name}"


def stored(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a frame as Parquet and read it back: later steps start from files, not from lineage."""
    spark = df.sparkSession
    folder = folder or shared_folder(spark)
    df.write.mode("error").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
