"""Default values for missing or unusable measurements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T


def nan_to_null(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def number_or(c: Column | str, default: float) -> Column:
    """The value, or ``default`` when it is null or NaN."""
    return F.coalesce(nan_to_null(c), F.lit(float(default)))


def flag_or_false(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(False))


def safe_ratio(numerator: Column, denominator: Column, scale: float = 1.0) -> Column:
    """numerator / denominator * scale, null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double")) * F.lit(scale)


def coerce_defaults(df: DataFrame, schema: T.StructType, now: Column | None = None) -> DataFrame:
    """Casts each field of ``schema`` and replaces unusable values by type.

    Null, NaN or uncastable numbers become 0.0 or 0, booleans false, and
    timestamps ``now``; text columns, including timestamp text, keep null.
    """
    stamp = now if now is not None else F.current_timestamp()
    cols = {}
    for f in schema.fields:
        if f.name not in df.columns:
            continue
        c = F.col(f.name)
        t = f.dataType
        if isinstance(t, (T.DoubleType, T.FloatType)):
            cols[f.name] = number_or(c.try_cast(t), 0.0)
        elif isinstance(t, (T.IntegerType, T.LongType, T.ShortType)):
            cols[f.name] = F.coalesce(c.try_cast(t), F.lit(0).cast(t))
        elif isinstance(t, T.BooleanType):
            cols[f.name] = F.coalesce(c.try_cast(t), F.lit(False))
        elif isinstance(t, T.TimestampType):
            cols[f.name] = F.coalesce(c.try_cast(t), stamp)
    return df.withColumns(cols)


def stamp(df: DataFrame, source: str, now: Column | None = None,
          time_col: str = "processed_at") -> DataFrame:
    """Adds the processing time and a constant ``source`` to each row."""
    clock = now if now is not None else F.current_timestamp()
    return df.withColumns({time_col: clock, "source": F.lit(source)})
