"""JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One JSON object per line; NULL fields are written as null, not dropped."""
    df.write.mode(mode).option("ignoreNullFields", False).json(path)
