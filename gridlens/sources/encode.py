"""Encoding of rows as topic messages (UTF-8 JSON text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T


def encode_events(df: DataFrame, topic: str) -> DataFrame:
    """``(topic, value)`` messages holding every column of each row.

    Null columns are written as JSON null. Non-finite doubles are written as
    the bare tokens NaN / Infinity, which JSON readers of the topic accept,
    so that parsing a message gives back the row's numbers.
    """
    doubles = [f.name for f in df.schema.fields
               if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    value = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    if doubles:
        names = "|".join(doubles)
        value = F.regexp_replace(value, r'([{,])"(' + names + r')":"(NaN|-?Infinity)"',
                                 r'$1"$2":$3')
    return df.select(F.lit(topic).alias("topic"), value.alias("value"))


def write_messages(messages: DataFrame, sink: dict) -> None:
    """Publishes ``(topic, value)`` rows to Kafka or appends them to a folder."""
    if sink.get("format") == "kafka":
        w = messages.write.format("kafka")
        for k, v in sink.get("options", {}).items():
            w = w.option(k, v)
        w.save()
    else:
        messages.write.mode("append").partitionBy("topic").parquet(sink["path"])
