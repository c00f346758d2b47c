"""Content hashing of rows, independent of column order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bookkeeping columns of a history table, never part of the content hash.
BOOKKEEPING_COLUMNS = ("snapshot_date", "effective_from", "effective_upto", "record_hash")


def plain_text(col: Column, data_type: T.DataType) -> Column:
    """A value as text; numbers in plain decimal notation."""
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        as_decimal = col.try_cast(T.DecimalType(38, 12)).cast("string")
        plain = F.regexp_replace(F.regexp_replace(as_decimal, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
        return F.when(F.isnan(col) | col.isin(float("inf"), float("-inf")), col.cast("string")).otherwise(plain)
    if isinstance(data_type, T.DecimalType):
        return col.cast("string")
    return col.cast("string")


def record_hash(df: DataFrame, exclude: tuple[str, ...] = BOOKKEEPING_COLUMNS) -> Column:
    """SHA-1 (lower-case hex) of the business columns of ``df``.

    Columns are taken in ascending name order; each value is written as
    ``<length>:<text>`` or ``N`` when null, and the pieces are concatenated.
    The length prefix keeps ``('ab','c')`` and ``('a','bc')`` apart, and the
    null marker keeps null and empty text apart.
    """
    fields = sorted((f for f in df.schema.fields if f.name not in exclude), key=lambda f: f.name)
    pieces = []
    for field in fields:
        text = plain_text(F.col(f"`{field.name}`"), field.dataType)
        pieces.append(
            F.when(text.isNull(), F.lit("N")).otherwise(F.concat(F.char_length(text).cast("string"), F.lit(":"), text))
        )
    return F.sha1(F.encode(F.concat(*pieces) if pieces else F.lit(""), "UTF-8"))
