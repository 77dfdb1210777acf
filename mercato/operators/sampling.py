"""Deterministic Bernoulli sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = float(2 ** 53)


def uniform_from_key(key: Column, seed: int) -> Column:
    """A value in [0, 1) fixed by ``key`` and ``seed``: 53 bits of a 64-bit
    hash. Unlike ``rand``, it does not depend on how rows are partitioned."""
    h = F.xxhash64(F.lit(seed), key)
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_SCALE)


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``; the same
    key and seed always give the same decision."""
    return df.where(uniform_from_key(F.col(key), seed) < F.lit(fraction))
