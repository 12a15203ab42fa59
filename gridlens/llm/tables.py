"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.session import new_work_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to the session's shared checkpoint folder and reads it back.

    Later steps start from the files: a lost executor costs only its running
    tasks, and values drawn once (row numbers, partition ids) stay as they are.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name) + "/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
