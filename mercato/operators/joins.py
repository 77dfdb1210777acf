"""Join helpers: a size-checked broadcast and key-match flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.session import written

# Largest number of key rows sent to every executor as a broadcast. Above it
# the join shuffles both sides and adaptive execution splits skewed keys.
BROADCAST_MAX_ROWS = 500_000


# Row counts known for DataFrame objects, such as published tables whose
# count was recorded when they were written.
_KNOWN_ROWS: dict[int, tuple[DataFrame, int]] = {}


def remember_rows(df: DataFrame, n: int) -> DataFrame:
    """Record that ``df`` holds ``n`` rows, for later size checks."""
    _KNOWN_ROWS[id(df)] = (df, n)
    return df


def known_rows(df: DataFrame) -> int | None:
    hit = _KNOWN_ROWS.get(id(df))
    return hit[1] if hit is not None and hit[0] is df else None


def all_not_null(cols: list[str]):
    """True when none of ``cols`` is NULL."""
    cond = None
    for c in cols:
        e = F.col(c).isNotNull()
        cond = e if cond is None else cond & e
    return cond


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
               known_rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` when it is proven to hold at most ``max_rows`` rows.

    ``known_rows`` is an upper bound already known (say, counted when the
    table was written); without it the rows are counted, so pass an already
    written or cheaply counted table. Beyond the bound the frame is returned
    unchanged and the optimizer plans a shuffled join, whose skewed keys
    adaptive execution splits.
    """
    n = known_rows if known_rows is not None else df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def flag_matches(child: DataFrame, parent: DataFrame, child_cols: list[str],
                 parent_cols: list[str], flag: str, broadcast_max_rows: int = BROADCAST_MAX_ROWS,
                 parent_rows: int | None = None, check_size: bool = True,
                 values: DataFrame | None = None) -> DataFrame:
    """Add boolean ``flag``: the child's key tuple equals some parent key tuple.

    A NULL in any child key part never matches (plain ``=``, not NULL-safe).
    Parent keys are de-duplicated first, so the join never multiplies child rows.
    With ``check_size`` off, no broadcast is forced and adaptive execution
    chooses the join from the measured sizes of both sides at run time.

    ``values`` is a cheaply read frame that has all keys of ``child``. With it, too many parents to
    broadcast are compared with the child's keys alone, and only the keys without a parent, which are
    few as a rule, are joined to the child. So its whole rows are not shuffled.
    """
    tmp = [f"__k{i}_{flag}" for i in range(len(child_cols))]
    keys = (parent.select(*[F.col(p).alias(t) for p, t in zip(parent_cols, tmp)])
            .where(all_not_null(tmp))
            .distinct()
            .withColumn(flag, F.lit(True)))
    orphans = None
    if values is not None and parent_rows is not None and parent_rows > broadcast_max_rows:
        used = (values.select(*[F.col(c).alias(t) for c, t in zip(child_cols, tmp)])
                .where(all_not_null(tmp)).distinct())
        orphans = written(used.join(keys, tmp, "left_anti").withColumn(flag, F.lit(False)))
        if orphans.count() > broadcast_max_rows:
            orphans = None
    if orphans is not None:
        keys = F.broadcast(orphans)
    elif check_size:
        keys = small_side(keys, broadcast_max_rows, parent_rows)
    cond = None
    for c, t in zip(child_cols, tmp):
        e = child[c] == keys[t]
        cond = e if cond is None else cond & e
    out = child.join(keys, cond, "left").drop(*tmp)
    unlisted = F.lit(False) if orphans is None else all_not_null(child_cols)
    return out.withColumn(flag, F.coalesce(F.col(flag), unlisted))
