"""Readers for the typed catalogue tables stored as Parquet.

Tables are read with their declared schema, so a file with a missing or
differently typed column fails at once instead of deep inside a query. Only
the columns a query selects are read (Parquet column pruning), and filters on
them are pushed into the scan.
"""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetab.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (``<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    File readers mark every column nullable; the declared non-null columns
    are promised by the data, not re-checked here.
    """
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def read_table_in_file_order(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table with a ``file_order`` column giving each row's position.

    The position is (file path, row index within the file), taken from the
    Parquet reader's hidden metadata, so it is stable when a task is retried
    and needs no extra pass or shuffle.
    """
    df = read_table(spark, base_dir, name)
    return df.withColumn(
        "file_order",
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ),
    )


class Catalogue(NamedTuple):
    titles: DataFrame
    ratings: DataFrame
    crew: DataFrame
    people: DataFrame


def read_catalogue(spark: SparkSession, base_dir: str) -> Catalogue:
    """The four typed tables under ``base_dir``; nothing is read until used."""
    return Catalogue(
        titles=read_table(spark, base_dir, "title_basics"),
        ratings=read_table(spark, base_dir, "title_ratings"),
        crew=read_table(spark, base_dir, "title_crew"),
        people=read_table(spark, base_dir, "name_basics"),
    )
