"""Conform rows to declared columns: select by name, coerce, check widths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.tables import TableSpec

_INTEGRAL = (T.ShortType, T.IntegerType, T.LongType, T.ByteType)
_RANGES = {T.ShortType: (-32768, 32767), T.IntegerType: (-2**31, 2**31 - 1),
           T.LongType: (-2**63, 2**63 - 1), T.ByteType: (-128, 127)}

_WHOLE = r"^\s*[+-]?\d+(\.0*)?\s*$"
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _fail(name: str, declared: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"column {name}: value does not fit {declared}: "),
                                  value.cast("string")))


def _coerce(src: Column, src_type: T.DataType, name: str, declared: str,
            target: T.DataType) -> Column:
    """Cast ``src`` to ``target``; a non-NULL value that does not fit fails."""
    if src_type == target:
        return src
    if isinstance(target, _INTEGRAL):
        # Through a decimal, so "40.0" reads as 40 while "40.5" and "abc" fail.
        d = src.try_cast(T.DecimalType(38, 6)) if not isinstance(src_type, _INTEGRAL) \
            else src.cast(T.DecimalType(38, 0))
        lo, hi = _RANGES[type(target)]
        if isinstance(src_type, T.StringType):  # the decimal would round a small fraction away
            d = F.when(src.rlike(_WHOLE), d)
        elif not isinstance(src_type, _INTEGRAL):
            d = F.when(src == F.floor(src), d)
        ok = d.isNotNull() & (d == F.floor(d)) & (d >= F.lit(lo)) & (d <= F.lit(hi))
        return F.when(src.isNull(), F.lit(None).cast(target)) \
            .when(ok, d.cast(target)).otherwise(_fail(name, declared, src).cast(target))
    if isinstance(target, T.StringType):
        return src.cast(target)
    casted = src.try_cast(target)
    if isinstance(src_type, T.StringType) and isinstance(target, T.FractionalType):
        casted = F.when(src.rlike(_NUMBER), casted)  # a cast would take "12.5d"
    return F.when(src.isNull() | casted.isNotNull(), casted) \
        .otherwise(_fail(name, declared, src).cast(target))


def conform(df: DataFrame, spec: TableSpec, check_widths: bool = True) -> DataFrame:
    """Keep the declared columns in declared order with declared types.

    Columns are matched by name, never by position, and undeclared ones (an
    index column, say) are dropped. A missing column is an error at once; a
    value that cannot be read as its type, or text longer than its declared
    width, fails the job with a message naming the column.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = [c.name for c in spec.columns if c.name not in types]
    if missing:
        raise ValueError(f"table {spec.name}: missing declared column(s) {', '.join(missing)}")
    out = []
    for c in spec.columns:
        v = _coerce(F.col(c.name), types[c.name], c.name, c.declared, c.spark_type)
        if check_widths and c.width is not None:
            v = F.when(F.char_length(v) > F.lit(c.width),
                       _fail(c.name, c.declared, v).cast(c.spark_type)).otherwise(v)
        out.append(v.alias(c.name))
    return df.select(*out)
