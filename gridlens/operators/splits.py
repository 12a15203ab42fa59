"""Seeded, exactly sized holdout splits without moving data through one task.

Every row gets a uniform number from a seeded hash of its key, and the test
side is the rows up to the k-th smallest number of their stratum. That number
is found by counting rows per range of numbers and ranking only the rows of
the range that holds it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

HASH_RANGE = 1 << 53


def seeded_hash(keys, seed: int) -> Column:
    """A number from 0 up to 2^53 determined by the key columns and the seed."""
    return F.pmod(F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in keys]), F.lit(HASH_RANGE))


def _test_rows(n: Column, share: float, stratified: bool) -> Column:
    """Rows of the test side: at least one, leaving at least one for training."""
    wanted = F.bround(n * F.lit(share)) if stratified else F.ceil(n * F.lit(share))
    return F.when(n >= 2, F.least(F.greatest(F.lit(1), wanted.cast("long")), n - 1)).otherwise(0)


def holdout_split(df: DataFrame, keys, share: float, seed: int,
                  stratum: str | None = None, buckets: int = 1 << 16) -> DataFrame:
    """Adds ``is_test``: a seeded split with the share taken in every stratum.

    Without a stratum the test side has ceil(share x n) rows. With one, each
    stratum contributes its own rounded share (at least one row on each side
    when it has two rows or more). Rows with equal keys stay on one side, so
    repeated keys can make the test side larger by the copies of one key.
    ``buckets`` is the number of ranges whose rows are counted; about
    n / ``buckets`` rows of a stratum are ranked together.
    """
    group = F.lit(0) if stratum is None else F.col(stratum)
    staged = df.withColumns({"_s": group, "_u": seeded_hash(keys, seed)})
    placed = staged.select("_s", "_u", F.floor(F.col("_u") / F.lit(HASH_RANGE // buckets)).alias("_b"))
    stratum_rows = Window.partitionBy("_s")
    counts = placed.groupBy("_s", "_b").agg(F.count(F.lit(1)).alias("_n")).select(
        "_s", "_b", "_n",
        _test_rows(F.sum("_n").over(stratum_rows), share, stratum is not None).alias("_k"),
        F.sum("_n").over(stratum_rows.orderBy("_b")).alias("_upto"))
    holding = counts.filter((F.col("_k") > F.col("_upto") - F.col("_n")) & (F.col("_k") <= F.col("_upto"))).select(
        F.col("_s").alias("_hs"), F.col("_b").alias("_hb"), (F.col("_k") - F.col("_upto") + F.col("_n")).alias("_rank"))
    inside = placed.join(holding, F.col("_s").eqNullSafe(F.col("_hs")) & (F.col("_b") == F.col("_hb")))
    cuts = inside.withColumn("_at", F.row_number().over(Window.partitionBy("_s").orderBy("_u"))).filter(
        "_at = _rank").select(F.col("_s").alias("_cs"), F.col("_u").alias("_cut"))
    return (staged.join(cuts, F.col("_s").eqNullSafe(F.col("_cs")), "left")
            .withColumn("is_test", F.coalesce(F.col("_u") <= F.col("_cut"), F.lit(False)))
            .drop("_s", "_u", "_cs", "_cut"))


def sized_partitions(df: DataFrame, rows: int, rows_per_partition: int = 50_000) -> DataFrame:
    """Repartitions a training set by its size before it is cached.

    Iterative learners run one Spark job per iteration; a small set spread
    over many partitions pays task overhead on every one of them, while a
    large set keeps one partition per ``rows_per_partition`` rows.
    """
    return df.repartition(max(1, math.ceil(rows / rows_per_partition)))
