"""Sources of raw dump lines.

Two layouts are supported:

* the line table (``dump_lines``): one row per line with its file, drop time,
  position and arrival order;
* headerless tab-separated text files, as published, read with
  ``spark.read.text`` so that quotes and backslashes stay ordinary characters.

Both give DataFrames with a ``line`` column that the validators in
``cinetab.operators.validation`` judge and parse.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetab.schemas import DUMP_LINES
from cinetab.sources.catalogue import table_path

# The first published drop; strict loaders read this drop unless told otherwise.
FIRST_DROP = dt.datetime(2026, 12, 1, 4, 0, tzinfo=dt.timezone.utc)


def read_dump_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``dump_lines`` table under ``base_dir``."""
    return spark.read.schema(DUMP_LINES).parquet(table_path(base_dir, "dump_lines"))


def dump_stream_path(base_dir: str) -> str:
    """A stream source path for the ``dump_lines`` table under ``base_dir``.

    The glob matches the table whether it is a single file or a folder of
    part files (the usual layout at scale, read file by file).
    """
    return table_path(base_dir, "dump_lines")[:-1] + "[t]"


def read_dump_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Dump lines as a stream from Parquet files landing under ``path``.

    Files are taken oldest first. A micro-batch takes all files there are, or
    ``max_files_per_trigger``. A file counts however old it is: by default
    Spark passes over files dated a week before the newest one it has seen.
    """
    reader = spark.readStream.schema(DUMP_LINES).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_tsv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of headerless tab-separated text files, one row per line.

    The reader splits at line feeds only and does not trim, so a carriage
    return before the line feed stays part of the line, as in the dump.
    """
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def drop_literal(drop: dt.datetime | str | None) -> Column:
    """A drop time as a timestamp literal; ``None`` means the first drop."""
    if drop is None:
        drop = FIRST_DROP
    if isinstance(drop, str):
        return F.to_timestamp(F.lit(drop))
    if drop.tzinfo is None:
        drop = drop.replace(tzinfo=dt.timezone.utc)
    return F.lit(drop).cast("timestamp")


def lines_of_drop(dump: DataFrame, file: str, drop: dt.datetime | str | None = None) -> DataFrame:
    """Lines of one file in one drop."""
    return dump.where((F.col("file") == file) & (F.col("drop_time") == drop_literal(drop)))


def lines_of_file(dump: DataFrame, file: str) -> DataFrame:
    """Lines of one file across all drops."""
    return dump.where(F.col("file") == file)
