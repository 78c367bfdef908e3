"""Reading the text tables, and tables written between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.workspace import run_folder


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back, so that later steps survive a lost executor."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bucket_of(column: str, buckets: int, wanted: int):
    """Whether crc32 of the id written as text, modulo ``buckets``, is ``wanted``."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % buckets == wanted, F.lit(False))
