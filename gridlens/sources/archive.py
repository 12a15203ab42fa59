"""Raw archive of the grid topics.

The archive is schemaless: the payload text is stored unchanged, next to a
few keys read out of it (cycle, level, district, concentrator) and a parsed
event time, so that cycle completion, audit and retention can work on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from gridlens.config import ARCHIVE_ROUTES
from gridlens.functions.time import parse_event_time
from gridlens.schemas import ARCHIVE_KEYS
from gridlens.sources.decode import has_single_quotes, is_flat, is_json_object, parse_json, text_field

ARCHIVE_COLUMNS = ["target", "topic", "kafka_partition", "kafka_offset", "cycle_id",
                   "level", "district", "concentrator_id", "event_time", "payload"]
# The parser fills the last field when a payload, or one of its values, is not as declared.
_KEYS_OR_ERROR = T.StructType([*ARCHIVE_KEYS.fields, T.StructField("_corrupt_record", T.StringType())])


def _target(topic: Column, routes) -> Column:
    expr = None
    for t, target in routes:
        expr = (F.when(topic == t, F.lit(target)) if expr is None
                else expr.when(topic == t, F.lit(target)))
    return expr


def route_grid_topics(messages: DataFrame, now: Column | None = None,
                      routes=ARCHIVE_ROUTES, extra=()) -> DataFrame:
    """Routes meter, distributor and concentrator messages to their archives.

    One row per message of a known topic whose payload is a JSON object;
    other topics, null and unparseable payloads are dropped. ``event_time``
    falls back to ``now`` (the run's clock) when the payload time is unusable.
    ``extra`` names message columns (such as ``kafka_timestamp``) to carry.
    """
    clock = now if now is not None else F.current_timestamp()
    staged = (messages
              .withColumn("target", _target(F.col("topic"), routes))
              .filter(F.col("target").isNotNull() & F.col("value").isNotNull())
              .select("target", "topic", "kafka_partition", "kafka_offset", "value", *extra,
                      has_single_quotes(F.col("value")).alias("_quotes"),
                      parse_json(F.col("value"), _KEYS_OR_ERROR).alias("_k")))
    # Only payloads that are nested or did not parse smoothly are read again as a whole.
    ok = (is_flat(F.col("value")) & F.col("_k._corrupt_record").isNull()) | is_json_object(F.col("value"))
    row = F.struct(
        F.col("_k.cycle_id").alias("cycle_id"),
        *[text_field(F.col("value"), k, F.col(f"_k.{k}"), F.col("_quotes")).alias(k)
          for k in ("level", "district", "concentrator_id")],
        parse_event_time(F.col("_k.timestamp"), clock).alias("event_time"))
    # Emitted through inline so that filters on parsed fields stay above the parse. Filters on
    # the broker columns go below it: one archive's rows are read without parsing the others'.
    broker = ["target", "topic", "kafka_partition", "kafka_offset"]
    parsed = staged.select(*broker, "value", *extra, F.inline(F.when(ok, F.array(row))))
    return parsed.select(*broker, "cycle_id", "level", "district", "concentrator_id", "event_time",
                         F.col("value").cast("string").alias("payload"), *extra)


def split_archives(routed: DataFrame) -> dict[str, DataFrame]:
    """One DataFrame per archive table."""
    return {target: routed.filter((F.col("topic") == topic) & (F.col("target") == target))
            for topic, target in ARCHIVE_ROUTES}
