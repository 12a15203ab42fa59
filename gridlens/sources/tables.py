"""Stored tables on Parquet: keyed tables, log tables and their writes.

Keyed tables are partitioned (by ``cycle_id`` or by a hash bucket of the
key) and updated by rewriting only the touched partitions with dynamic
partition overwrite. Every rewritten partition carries one marker row
(``_tombstone = true``) so that a partition whose new content is empty is
still replaced; readers drop the markers. Log tables are appended per
batch into a ``batch_id`` partition, so a replayed batch replaces its own
rows instead of adding them again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

TOMBSTONE = "_tombstone"


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder that this run has made."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scans a stored table; a missing table gives an empty frame of ``schema``."""
    if not table_exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        # A table written from an empty frame has a folder but no data files.
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    if TOMBSTONE in df.columns:
        df = df.filter(~F.col(TOMBSTONE)).drop(TOMBSTONE)
    if "batch_id" in df.columns and (schema is None or "batch_id" not in schema.names):
        df = df.drop("batch_id")
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def null_safe_keys(left: DataFrame, right: DataFrame, keys) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def upsert_rows(current: DataFrame, updates: DataFrame, keys) -> DataFrame:
    """Rows of ``updates`` plus the rows of ``current`` whose key they lack.

    Keys compare null-safe, so a null key part equals a null key part.
    """
    kept = current.join(updates.select(*keys).distinct(),
                        on=null_safe_keys(current, updates, keys), how="left_anti")
    return updates.unionByName(kept.select(*updates.columns))


def write_partitions(df: DataFrame, path: str, partition_col: str,
                     touched: DataFrame | None = None) -> None:
    """Overwrites the partitions of ``touched`` (default: those in ``df``).

    Partitions not named are left alone; a touched partition without rows
    becomes empty (it keeps only its marker row).
    """
    if touched is None:
        touched = df.select(partition_col)
    marks = touched.select(partition_col).distinct()
    rows = df.withColumn(TOMBSTONE, F.lit(False))
    others = [c for c in rows.columns if c not in (partition_col, TOMBSTONE)]
    schema = dict((f.name, f.dataType) for f in rows.schema.fields)
    marker_rows = marks.select(
        *[F.lit(None).cast(schema[c]).alias(c) for c in others],
        F.col(partition_col), F.lit(True).alias(TOMBSTONE))
    out = rows.select(*others, partition_col, TOMBSTONE).unionByName(marker_rows)
    # Rebalance groups each partition's rows into few files; AQE splits a
    # partition that holds a large share of the rows over several tasks.
    (out.hint("rebalance", partition_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def write_keyed_table(spark: SparkSession, path: str, updates: DataFrame, keys,
                      partition_col: str, schema: T.StructType | None = None) -> None:
    """Upserts ``updates`` into the keyed table at ``path``.

    Only partitions that ``updates`` touches are read and rewritten. The
    merged partitions are staged in a folder of this run before they replace
    what was read, so the write never reads the files it overwrites.
    """
    touched = updates.select(partition_col).distinct()
    if not table_exists(spark, path):
        write_partitions(updates, path, partition_col, touched)
        return
    current = read_table(spark, path, schema or updates.schema)
    current = current.join(F.broadcast(touched), on=partition_col, how="left_semi")
    merged = upsert_rows(current, updates, keys)
    staging = f"{path.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    merged.write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    write_partitions(staged, path, partition_col, staged.select(partition_col))
    remove_folder(spark, staging)


def read_folders(spark: SparkSession, path: str, column: str, values) -> DataFrame:
    """All stored rows of the named partitions, markers included. Lists just
    those folders, so the cost follows the partitions read, not the size of the table."""
    folders = [f"{path.rstrip('/')}/{column}={v}" for v in values]
    return spark.read.option("basePath", path).parquet(*folders)


def read_partitions(spark: SparkSession, path: str, column: str, values) -> DataFrame:
    """Rows of the named partitions only."""
    df = read_folders(spark, path, column, values)
    if TOMBSTONE in df.columns:
        df = df.filter(~F.col(TOMBSTONE)).drop(TOMBSTONE)
    return df


def key_bucket(keys, buckets: int = 64) -> Column:
    """A stable partition bucket for tables without a natural partition column."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def batch_key(spark: SparkSession, batch_id: int) -> str:
    """Names a batch across runs.

    Batch numbers begin anew with each checkpoint. Inside a stream's batch the
    key therefore starts with the query id, which Spark keeps with the
    checkpoint, so that a new run never replaces an earlier run's rows.
    """
    run = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{run}-{int(batch_id)}" if run else str(int(batch_id))


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Appends a log batch; writing the same batch again replaces it."""
    (df.withColumn("batch_id", F.lit(batch_key(df.sparkSession, batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def append_cycle_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Appends what a batch adds to each cycle, one partition per cycle and
    batch; writing the same batch again replaces it."""
    (df.withColumn("batch_id", F.lit(batch_key(df.sparkSession, batch_id)))
     .hint("rebalance", "cycle_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("cycle_id", "batch_id").parquet(path))


def append_new(df: DataFrame, path: str, keys, block: Column, batch_id: int) -> None:
    """Appends the rows whose key the table does not have yet, one row per key.

    ``block`` puts keys that arrive together into one partition, so that only
    a few are searched for each batch. Writing the same batch again replaces it.
    """
    spark = df.sparkSession
    batch = batch_key(spark, batch_id)
    rows = df.dropDuplicates(list(keys)).withColumns({"block": block, "batch_id": F.lit(batch)}).persist()
    blocks = [r.block for r in rows.select("block").distinct().collect()]
    known = [b for b in blocks if table_exists(spark, f"{path}/block={b}")]
    new = rows
    if known:
        earlier = read_folders(spark, path, "block", known).filter(F.col("batch_id").cast("string") != batch).select(*keys)
        new = rows.join(earlier, list(keys), "left_anti").select(*rows.columns)
    if blocks:
        (new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("block", "batch_id").parquet(path))
    rows.unpersist()
