"""Sparing rows a shuffle that no join partner awaits."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# A table of 2^26 bits, in rows of 64: at most 2^20 rows, whatever is put in.
_ROW_BITS = 20


def that_may_match(df: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """The rows of ``df`` whose value in a column may be among those that ``values`` has there.

    Hashes of these are entered in a bit table of fixed size, which every task
    gets. None that is there is missed. Others pass by chance, the more the fuller
    the table, so an exact join has to follow.
    """
    digest = F.xxhash64(column)
    row, bit = F.shiftrightunsigned(digest, 64 - _ROW_BITS), F.shiftrightunsigned(digest, 58 - _ROW_BITS).bitwiseAND(F.lit(63))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit.cast("int"))
    table = values.groupBy(row.alias("table_row")).agg(F.bit_or(mask).alias("table_bits"))
    found = df.join(F.broadcast(table), row == F.col("table_row"))
    return found.filter(F.col("table_bits").bitwiseAND(mask) != 0).select(*df.columns)
