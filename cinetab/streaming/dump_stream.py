"""Structured Streaming jobs over dump lines.

Every job reads a stream of dump lines (see
``cinetab.sources.read_dump_stream``), keeps its
progress in a checkpoint folder, and writes each micro-batch's output into
a folder named after the batch id. A restarted query replays an unfinished
batch with the same id and the same lines, and overwriting that batch's
folder makes the replay idempotent: each line is counted and written
exactly once.

* ``start_ingest``: routes lines to the four typed tables and a quarantine,
  and records per-(file, drop) counts;
* ``start_rating_upsert``: logs each batch's newest rating per title;
  ``current_ratings`` resolves the table;
* ``start_genre_runtime_stats``: running per-genre runtime statistics.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinetab.operators.relational import explode_genres, filter_not_null, runtime_stats
from cinetab.operators.validation import field_index_of, judge_any_lines, reason_of, typed_columns
from cinetab.plans.ingest import LINE_COLUMNS, judge_drops, latest_updates, quarantined_rows, upsert, valid_rows
from cinetab.schemas import FIELD_SPECS, FILE_OF_TABLE
from cinetab.sources.versions import read_current, replace_table


def _batch_dir(root: str, name: str, batch_id: int) -> str:
    return os.path.join(root, name, f"batch_id={batch_id}")


def _run(query_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = query_writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# Routing into typed tables and a quarantine ----------------------------------------


def ingest_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Route one micro-batch: typed rows per table, invalid lines to the
    quarantine, and per-(file, drop) counts. Lines are split and judged
    once; the judged batch is persisted and each of the six writes reads it.
    """
    judged = judge_any_lines(batch, keep_fields=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        header = F.col("line_no") == 0
        valid = ~header & F.col("failure").isNull()
        for table, file in FILE_OF_TABLE.items():
            rows = judged.where((F.col("file") == file) & valid).select(
                *typed_columns(FIELD_SPECS[file], F.col("fields")), *LINE_COLUMNS
            )
            rows.write.mode("overwrite").parquet(_batch_dir(out_dir, table, batch_id))
        quarantine = judged.where(~header & F.col("failure").isNotNull()).select(
            "line_id",
            "file",
            "drop_time",
            "line_no",
            "line",
            reason_of("failure").alias("reason"),
            field_index_of("failure").alias("field_index"),
        )
        quarantine.write.mode("overwrite").parquet(_batch_dir(out_dir, "quarantine", batch_id))
        counts = judged.groupBy("file", "drop_time").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(header, 1)).alias("headers"),
            F.count(F.when(valid, 1)).alias("valid"),
            F.count(F.when(~header & F.col("failure").isNotNull(), 1)).alias("invalid"),
        )
        counts.write.mode("overwrite").parquet(_batch_dir(out_dir, "counts", batch_id))
    finally:
        judged.unpersist()


def start_ingest(lines: DataFrame, out_dir: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Start routing a dump-line stream into tables under ``out_dir``."""
    writer = lines.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, out_dir))
    return _run(writer, checkpoint, available_now)


def ingest_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """(file, drop_time, lines, headers, valid, invalid) over every batch."""
    counts = spark.read.parquet(os.path.join(out_dir, "counts"))
    return counts.groupBy("file", "drop_time").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("lines", "headers", "valid", "invalid")]
    )


def ingested_table(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """A typed table (or ``quarantine``) as written so far."""
    return spark.read.parquet(os.path.join(out_dir, table)).drop("batch_id")


# Rating upsert ---------------------------------------------------------------------------


def start_rating_upsert(lines: DataFrame, out_dir: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Log the newest rating per title while lines arrive.

    Each batch is parsed once and adds the rating of its latest drop (highest
    line number within it) per title to a change log, and its invalid lines to
    a quarantine. ``current_ratings`` takes the newest entry, whatever the
    order of arrival, so a late line of an older drop never wins.
    """

    def log(batch: DataFrame, batch_id: int) -> None:
        judged = judge_drops(batch, "title_ratings").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            order = F.struct("drop_time", "line_no", "averageRating", "numVotes")
            newest = valid_rows(judged, "title_ratings").groupBy("tconst").agg(F.max(order).alias("u"))
            newest = newest.select("tconst", "u.averageRating", "u.numVotes", "u.drop_time", "u.line_no")
            newest.write.mode("overwrite").parquet(_batch_dir(out_dir, "changes", batch_id))
            quarantined_rows(judged).write.mode("overwrite").parquet(_batch_dir(out_dir, "quarantine", batch_id))
        finally:
            judged.unpersist()

    return _run(lines.writeStream.foreachBatch(log), checkpoint, available_now)


def current_ratings(base: DataFrame, out_dir: str) -> DataFrame:
    """The ratings table: base rows of untouched titles plus the newest
    logged rating of every updated title (``updated_at`` its drop time)."""
    spark = base.sparkSession
    changes = spark.read.parquet(os.path.join(out_dir, "changes"))
    updates = latest_updates(changes, "tconst", ["averageRating", "numVotes"])
    return upsert(base.select("tconst", "averageRating", "numVotes"), updates, "tconst")


# Running genre runtime statistics -----------------------------------------------------------


def start_genre_runtime_stats(lines: DataFrame, out_dir: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Per-genre runtime statistics over valid title lines, every drop and
    every repeat counting; the state holds one small row per genre and each
    batch rewrites the (small) complete result."""
    titles = valid_rows(judge_drops(lines, "title_basics"), "title_basics")
    contributions = explode_genres(filter_not_null(titles, "runtimeMinutes", "genres"), keep=["runtimeMinutes"])
    stats = contributions.groupBy("genre").agg(*runtime_stats(["genre"]))

    def write_stats(df: DataFrame, batch_id: int) -> None:
        replace_table(df, os.path.join(out_dir, "stats"))

    writer = stats.writeStream.outputMode("complete").foreachBatch(write_stats)
    return _run(writer, checkpoint, available_now)


def genre_runtime_stats_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_current(spark, os.path.join(out_dir, "stats")).select(
        "avg_runtime", "min_runtime", "max_runtime", "genre"
    )
