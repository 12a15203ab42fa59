"""Topic messages as batch or streaming DataFrames.

Every source yields the broker columns ``topic, kafka_partition,
kafka_offset, kafka_timestamp, value`` with ``value`` as text. A Kafka
subscription and a folder of Parquet dumps give the same shape, so the
decoders and jobs do not care which one they are fed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlens.schemas import TOPIC_MESSAGE

BROKER_COLUMNS = [f.name for f in TOPIC_MESSAGE.fields]
PARSE_PARTITIONS = "spark.gridlens.parsePartitions"


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("topic"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("long").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_timestamp"),
        F.col("value").cast("string").alias("value"),
    )


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def spread(df: DataFrame) -> DataFrame:
    """Deals messages over more tasks before payloads are parsed, if the session asks for it.

    JSON parsing is the costly step of every job, and a dump written as a few
    big row groups scans in few tasks. Setting ``spark.gridlens.parsePartitions``
    deals the messages round-robin to that many partitions, at the price of a
    shuffle. It is unset by default: each scan task parses what it reads.
    """
    partitions = int(df.sparkSession.conf.get(PARSE_PARTITIONS, "0"))
    return df.repartition(partitions) if partitions > 0 else df


def read_topic_dump(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet dump of delivered messages, one row per message."""
    return spread(spark.read.schema(TOPIC_MESSAGE).parquet(path).select(*BROKER_COLUMNS))


def read_event_stream(spark: SparkSession, source: dict) -> DataFrame:
    """A streaming DataFrame of topic messages.

    ``source`` is ``{"format": "kafka", "topics": "...", "options": {...}}``
    for a broker subscription (latest offsets, tolerating data loss, as a
    monitoring job should), or ``{"format": "parquet", "path": ...,
    "max_files_per_trigger": n}`` for a folder of dumped messages (a list
    of paths reads several topics as one stream).
    """
    fmt = source.get("format", "parquet")
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("subscribe", source["topics"])
                  .option("startingOffsets", source.get("starting_offsets", "latest"))
                  .option("failOnDataLoss", "false"))
        for k, v in source.get("options", {}).items():
            reader = reader.option(k, v)
        return _from_kafka(reader.load())
    paths = source["path"] if isinstance(source["path"], (list, tuple)) else [source["path"]]
    streams = []
    for path in paths:
        reader = spark.readStream.schema(TOPIC_MESSAGE)
        if source.get("max_files_per_trigger"):
            reader = reader.option("maxFilesPerTrigger", str(source["max_files_per_trigger"]))
        if _is_file(spark, path):
            # A single dump file: watch its folder for that file name.
            folder, _, name = path.rstrip("/").rpartition("/")
            reader = reader.option("pathGlobFilter", name)
            path = folder
        streams.append(reader.parquet(path).select(*BROKER_COLUMNS))
    out = streams[0]
    for other in streams[1:]:
        out = out.unionByName(other)
    return out
