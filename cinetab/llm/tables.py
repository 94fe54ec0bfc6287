"""Reading corpus tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetab.session import new_work_dir


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder.

    Later steps read the files, so a lost executor never causes the steps
    before them to run again, and joins see inputs of known size.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(*columns: str) -> Column:
    """16 bytes that tell rows apart by the values of ``columns`` (null counts as a value).

    Rows that agree in all of them share a key; they also share every result
    that depends on these columns only, so joining results back by this key
    is right for repeated rows and for null or repeated ids.
    """
    parts = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("-")) for c in columns]
    return F.unhex(F.md5(F.concat_ws("\n", *parts)))
