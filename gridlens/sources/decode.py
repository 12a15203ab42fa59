"""Decoders of the topic payloads (UTF-8 JSON text) into typed rows.

Payloads are parsed with declared schemas. A key that is absent, null or of
another JSON type nulls only its own column; NaN stays NaN. Text is kept
exactly as sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from gridlens.functions.time import parse_event_time, parse_iso_time
from gridlens.schemas import (CONCENTRATOR_TOTAL, DISTRIBUTOR_TOTAL, METER_READING,
                              NEWS_ITEM, WEATHER_OBSERVATION)

_PARSE_OPTIONS = {"mode": "PERMISSIVE"}
# How the parser writes numbers, booleans, objects and arrays; text can look the same.
_LIKE_ANOTHER_TYPE = r'^(["\[{]|(true|false)$|[-+]?(INF|Infinity|NaN|[\d.][\d.eE+-]*+)$)'


def _payload(value: Column) -> Column:
    return value.cast("string")


def parse_json(value: Column, schema: T.StructType) -> Column:
    """``from_json`` with the declared schema; a struct column."""
    return F.from_json(_payload(value), schema, _PARSE_OPTIONS)


def _string_number_guard(value: Column, field: str, parsed: Column) -> Column:
    """Null a double that the parser read from a quoted 'NaN'/'Infinity' string.

    Only a JSON number token may give a number; the check runs only on the
    rare non-finite values, so it costs nothing on ordinary rows.
    """
    non_finite = F.isnan(parsed) | parsed.isin(float("inf"), float("-inf"))
    quoted = _payload(value).rlike(r'"' + field + r'"\s*:\s*"')
    return F.when(non_finite & quoted, F.lit(None).cast("double")).otherwise(parsed)


def is_flat(payload: Column) -> Column:
    """True when one pair of braces encloses the payload and no other brace occurs."""
    # Compares bytes, which is faster than to search for the position of a character.
    all_but_one = F.octet_length(payload) - 1
    return ((F.octet_length(F.substring_index(payload, "{", -1)) == all_but_one)
            & (F.octet_length(F.substring_index(payload, "}", 1)) == all_but_one))


def has_single_quotes(value: Column) -> Column:
    return _payload(value).contains("'")


def _like_another_type(parsed: Column) -> Column:
    """Whether a text looks like a number, boolean, object or array.

    Few texts begin as those do, which comparing bytes tells far faster than a pattern.
    """
    begins = ((parsed < ":") | parsed.startswith("[") | parsed.startswith("{")
              | parsed.isin("true", "false", "INF", "Infinity", "NaN"))
    return begins & parsed.rlike(_LIKE_ANOTHER_TYPE)


def text_field(value: Column, field: str, parsed: Column, single_quotes: Column | None = None) -> Column:
    """Null a text field that the parser filled from a non-string token.

    The parser hands a number, boolean, object or array over as its JSON
    text, so only values that look like one are traced back to the payload
    (and all values of payloads with single quotes, which the parser takes
    for text but JSON does not). In a payload without nested objects, a value is text when its key
    is followed by a quote: the two usual spellings are found by a plain byte
    search, and only other spellings go on to a pattern test. In any other
    payload the type of the top-level token decides. ``single_quotes`` may name
    a column with ``has_single_quotes`` of the payload, so that several fields
    search it once.
    """
    payload = _payload(value)
    usual = payload.contains(f'"{field}": "') | payload.contains(f'"{field}":"')
    quoted = usual | payload.rlike(r'"' + field + r'"\s*:\s*"')
    token = F.schema_of_variant(F.from_json(payload, f"{field} variant", _PARSE_OPTIONS)[field])
    is_text = F.when(is_flat(payload), quoted).otherwise(F.coalesce(token == "STRING", F.lit(False)))
    doubtful = (has_single_quotes(value) if single_quotes is None else single_quotes) | _like_another_type(parsed)
    return F.when(parsed.isNotNull() & doubtful, F.when(is_text, parsed)).otherwise(parsed)


def typed_fields(value: Column, schema: T.StructType, parsed: Column | None = None,
                 single_quotes: Column | None = None) -> list[Column]:
    """The payload's fields as columns, typed by ``schema``.

    ``parsed`` may name an already parsed struct column so that the payload
    is parsed once per row, and ``single_quotes`` is as for ``text_field``.
    """
    if parsed is None:
        parsed = parse_json(value, schema)
    cols = []
    for f in schema.fields:
        c = parsed[f.name]
        if isinstance(f.dataType, T.DoubleType):
            c = _string_number_guard(value, f.name, c)
        elif isinstance(f.dataType, T.StringType):
            c = text_field(value, f.name, c, single_quotes)
        cols.append(c.alias(f.name))
    return cols


def is_json_object(value: Column) -> Column:
    """True when the whole payload is one JSON object.

    The parser stops at the end of the first value. Read as the only element
    of an array, text after the object is an error or a second element.
    """
    payload = _payload(value)
    elements = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), "array<struct<_:string>>", _PARSE_OPTIONS)
    return F.coalesce((F.size(elements) == 1) & F.get(elements, F.lit(0)).isNotNull()
                      & payload.rlike(r"\}\s*$"), F.lit(False))


def _parsed(messages: DataFrame, schema: T.StructType, keep: list[str],
            keep_row=None) -> DataFrame:
    """Parses each payload once, then spreads the typed fields into columns.

    Only payloads with nested objects or trailing text are read again, to
    find out what their top level holds.

    The typed row is emitted through ``inline`` (zero or one row per
    message, ``keep_row`` deciding). Filters on decoded columns therefore
    stay above the parse and are never pushed below a repartition into the
    scan, which would parse every payload a second time.
    """
    whole = F.when(is_flat(_payload(F.col("value"))), F.lit(True)).otherwise(is_json_object(F.col("value")))
    staged = messages.select(*keep, "value", has_single_quotes(F.col("value")).alias("_quotes"),
                             F.when(whole, parse_json(F.col("value"), schema)).alias("_j"))
    fields = [*[F.col(k) for k in keep], *typed_fields(F.col("value"), schema, F.col("_j"), F.col("_quotes"))]
    staged = staged.select(F.struct(*fields).alias("_r"))
    rows = F.array(F.col("_r"))
    if keep_row is not None:
        rows = F.when(keep_row(F.col("_r")), rows)
    return staged.select(F.inline(rows))


def _with_payload(messages: DataFrame, schema: T.StructType) -> DataFrame:
    return _parsed(messages, schema, ["kafka_partition", "kafka_offset"])


def decode_meter_readings(messages: DataFrame,
                          broker_columns=("kafka_partition", "kafka_offset"), fields=None) -> DataFrame:
    """Typed meter readings: one row per message whose level is exactly 'meter'.

    Unparseable payloads and other levels are dropped; retries and replays
    are kept (each delivered message is a row). ``event_time`` is the reading
    time read as ISO-8601, null when unusable. ``broker_columns`` are the
    message columns carried along. ``fields`` limits the reading to the named
    payload fields, which spares reading the others.
    """
    schema = METER_READING if fields is None else T.StructType(
        [f for f in METER_READING.fields if f.name == "level" or f.name in fields])
    df = _parsed(messages, schema, list(broker_columns),
                 keep_row=lambda r: F.coalesce(r["level"] == "meter", F.lit(False)))
    return df.withColumn("event_time", parse_iso_time("timestamp")) if "timestamp" in schema.names else df


def decode_weather(messages: DataFrame, now: Column | None = None) -> DataFrame:
    """Typed weather observations, one row per message; unparseable ones empty."""
    stamp = now if now is not None else F.current_timestamp()
    return _with_payload(messages, WEATHER_OBSERVATION).withColumn("processed_at", stamp)


def decode_news(messages: DataFrame, now: Column | None = None) -> DataFrame:
    """Typed news items, one row per message; unparseable ones empty."""
    stamp = now if now is not None else F.current_timestamp()
    return _with_payload(messages, NEWS_ITEM).withColumn("processed_at", stamp)


def decode_distributor_totals(messages: DataFrame) -> DataFrame:
    """Distributor totals reported by the field devices, with broker columns."""
    return _parsed(messages, DISTRIBUTOR_TOTAL,
                   ["kafka_partition", "kafka_offset", "kafka_timestamp"])


def decode_concentrator_totals(messages: DataFrame) -> DataFrame:
    """Concentrator totals reported by the field devices, with broker columns."""
    return _parsed(messages, CONCENTRATOR_TOTAL,
                   ["kafka_partition", "kafka_offset", "kafka_timestamp"])


__all__ = ["decode_meter_readings", "decode_weather", "decode_news",
           "decode_distributor_totals", "decode_concentrator_totals",
           "is_flat", "is_json_object", "parse_json", "typed_fields", "parse_event_time"]
