"""Load one dump drop strictly, then produce the four catalogue reports.

The typed tables are written first: each write checks every line of its
file, so an invalid line fails the run before any report is produced. The
reports then read the written tables (not the text again) and are written
next to them.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetab.plans import catalogue
from cinetab.plans.ingest import load_drop_strict, load_tsv_strict, write_table
from cinetab.schemas import FILE_OF_TABLE
from cinetab.session import computed_once
from cinetab.sources.versions import read_current, replace_table

REPORTS = {
    "genre_runtime_stats": lambda t: catalogue.genre_runtime_stats(t["title_basics"]),
    "popular_top_rated_titles": lambda t: catalogue.popular_top_rated_titles(t["title_basics"], t["title_ratings"]),
    "best_title_by_decade_genre": lambda t: catalogue.best_title_by_decade_genre(t["title_basics"], t["title_ratings"]),
    "people_with_recent_titles": lambda t: catalogue.people_with_recent_titles(t["title_basics"], t["name_basics"]),
}


def load_drop_tables(dump: DataFrame, out_dir: str, drop: dt.datetime | str | None = None) -> dict[str, DataFrame]:
    """Strictly load all four files of ``drop`` into ``out_dir/tables``."""
    spark = dump.sparkSession
    tables = {}
    for table in FILE_OF_TABLE:
        path = os.path.join(out_dir, "tables", table)
        write_table(load_drop_strict(dump, table, drop), path)
        tables[table] = read_current(spark, path)
    return tables


def run_all_tasks(dump: DataFrame, out_dir: str, drop: dt.datetime | str | None = None) -> DataFrame:
    """Load a drop, write the four reports under ``out_dir/reports``, and
    return (report, rows, path) for each report written."""
    spark = dump.sparkSession
    tables = load_drop_tables(dump, out_dir, drop)
    summaries = []
    for name, build in REPORTS.items():
        path = os.path.join(out_dir, "reports", name)
        path = replace_table(build(tables), path)
        summaries.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("report"), "rows", F.lit(path).alias("path")
            )
        )
    return reduce(DataFrame.unionByName, summaries)


def reports_from_tsv_files(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the four reports from a folder holding title.basics.tsv,
    title.ratings.tsv, title.crew.tsv and name.basics.tsv (files or folders of
    part files, without headers).

    ``report`` names each row's report; columns that a report lacks are null.
    A missing file or an invalid line in any of the four fails the job before
    a report is made.
    """
    tables = {t: computed_once(load_tsv_strict(spark, f"{folder}/{f}", t), t) for t, f in FILE_OF_TABLE.items()}
    reports = [build(tables).withColumn("report", F.lit(name)) for name, build in REPORTS.items()]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), reports)
    columns = ("avg_runtime", "min_runtime", "max_runtime", "decade", "genre", "title", "name", "title_count")
    return rows.select("report", *columns)
