"""Streaming jobs: final results equal the batch jobs, restarts neither lose
nor repeat lines, and late lines of an older drop never win."""

from __future__ import annotations

import datetime as dt
import os

from compare import assert_same_multiset, spark_rows

from cinetab import jobs
from cinetab.plans import catalogue, ingest
from cinetab.schemas import DUMP_LINES, TITLE_RATINGS
from cinetab.sources import read_dump_lines, read_dump_stream
from cinetab.streaming import dump_stream

UTC = dt.timezone.utc


def test_stream_ingest_counts_match_batch_summary(spark, sf001):
    got = spark_rows(jobs.stream_ingest_dump_lines(spark, sf001))
    summary = jobs.dump_drop_summary(spark, sf001).drop("distinct_lines")
    assert_same_multiset(got, spark_rows(summary))


def test_stream_merge_matches_batch_merge(spark, sf001):
    got = spark_rows(jobs.stream_merge_rating_drops(spark, sf001))
    assert_same_multiset(got, spark_rows(jobs.merge_rating_drops(spark, sf001)))


def test_stream_genre_stats_match_batch_report(spark, sf001):
    records = ingest.load_quarantined(read_dump_lines(spark, sf001), "title_basics")
    expected = spark_rows(catalogue.genre_runtime_stats(records))
    assert_same_multiset(spark_rows(jobs.stream_genre_runtime_stats(spark, sf001)), expected)


def _land(spark, rows, landing, name):
    spark.createDataFrame(rows, DUMP_LINES).coalesce(1).write.parquet(os.path.join(landing, name))


def test_restart_resumes_and_late_lines_lose(spark, scratch):
    """Three arrival files; the stream stops after the first two and is
    restarted from its checkpoint when the third lands. The third file holds
    a late line of the first drop that must not replace the second drop's
    rating. Ratings lines are made up for the test."""
    d1 = dt.datetime(2026, 12, 1, 4, tzinfo=UTC)
    d2 = dt.datetime(2026, 12, 2, 4, tzinfo=UTC)
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    _land(spark, [(0, "title.ratings.tsv", d1, 1, "tt1\t5.0\t10"), (1, "title.ratings.tsv", d1, 2, "tt2\t6.0\t10")], landing, "f1")
    _land(spark, [(2, "title.ratings.tsv", d2, 0, "tconst\taverageRating\tnumVotes"),
                  (3, "title.ratings.tsv", d2, 1, "tt1\t7.0\t20"), (4, "title.ratings.tsv", d2, 2, "bad line")], landing, "f2")
    base = spark.createDataFrame([("tt1", 1.0, 1), ("tt9", 2.0, 2), ("tt9", 2.0, 2)], TITLE_RATINGS)
    dump_stream.start_rating_upsert(read_dump_stream(spark, landing + "/*"), out, ckpt).awaitTermination()
    first = {r.tconst: r.averageRating for r in dump_stream.current_ratings(base, out).collect()}
    assert first == {"tt1": 7.0, "tt2": 6.0, "tt9": 2.0}
    _land(spark, [(5, "title.ratings.tsv", d1, 3, "tt1\t9.9\t99"), (6, "title.ratings.tsv", d2, 3, "tt3\t8.0\t5")], landing, "f3")
    dump_stream.start_rating_upsert(read_dump_stream(spark, landing + "/*"), out, ckpt).awaitTermination()
    final = spark_rows(dump_stream.current_ratings(base, out))
    assert_same_multiset(
        final,
        [("tt1", 7.0, 20, d2.replace(tzinfo=None)), ("tt2", 6.0, 10, d1.replace(tzinfo=None)),
         ("tt3", 8.0, 5, d2.replace(tzinfo=None)), ("tt9", 2.0, 2, None), ("tt9", 2.0, 2, None)],
    )
    quarantine = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert [(r.line_id, r.reason) for r in quarantine] == [(4, "field_count")]
    batch = ingest.merge_rating_drops(base, spark.read.parquet(os.path.join(landing, "*")))
    assert_same_multiset(final, spark_rows(batch))


def test_ingest_restart_counts_each_line_once(spark, scratch):
    # dump lines made up for the test; one crew line is short a field
    d1 = dt.datetime(2026, 12, 1, 4, tzinfo=UTC)
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    _land(spark, [(0, "title.crew.tsv", d1, 1, "tt1\tnm1\t\\N"), (1, "title.ratings.tsv", d1, 1, "tt1\t1\t1")], landing, "f1")
    dump_stream.start_ingest(read_dump_stream(spark, landing + "/*"), out, ckpt).awaitTermination()
    _land(spark, [(2, "title.crew.tsv", d1, 2, "tt2\tnm2"), (3, "name.basics.tsv", d1, 1, "nm1\tA\t\\N\t\\N\t\\N\ttt1")], landing, "f2")
    dump_stream.start_ingest(read_dump_stream(spark, landing + "/*"), out, ckpt).awaitTermination()
    counts = sorted(spark_rows(dump_stream.ingest_counts(spark, out).drop("drop_time")))
    assert counts == [("name.basics.tsv", 1, 0, 1, 0), ("title.crew.tsv", 2, 0, 1, 1), ("title.ratings.tsv", 1, 0, 1, 0)]
    crew = spark_rows(dump_stream.ingested_table(spark, out, "title_crew").select("tconst", "line_id"))
    assert crew == [("tt1", 0)]


def test_genre_stats_resume_after_restart(spark, scratch):
    # title lines made up for the test; one repeats, one is damaged
    d1 = dt.datetime(2026, 12, 1, 4, tzinfo=UTC)
    d2 = dt.datetime(2026, 12, 2, 4, tzinfo=UTC)
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    line_a = "tt1\tmovie\tA\tA\t0\t2000\t\\N\t90\tDrama,Comedy"
    line_b = "tt2\tshort\tB\tB\t0\t2001\t\\N\t10\tDrama"
    _land(spark, [(0, "title.basics.tsv", d1, 1, line_a), (1, "title.basics.tsv", d1, 2, line_b)], landing, "f1")
    dump_stream.start_genre_runtime_stats(read_dump_stream(spark, landing + "/*"), out, ckpt).awaitTermination()
    _land(
        spark,
        [(2, "title.basics.tsv", d2, 1, line_a), (3, "title.basics.tsv", d2, 2, "tt3\tmovie\tC\tC\tx\t2002\t\\N\t5\tDrama")],
        landing,
        "f2",
    )
    dump_stream.start_genre_runtime_stats(read_dump_stream(spark, landing + "/*"), out, ckpt).awaitTermination()
    got = spark_rows(dump_stream.genre_runtime_stats_result(spark, out))
    assert_same_multiset(got, [(float(190 / 3), 10, 90, "Drama"), (90.0, 90, 90, "Comedy")], digits=4)
    batch = catalogue.genre_runtime_stats(ingest.load_quarantined(spark.read.parquet(os.path.join(landing, "*")), "title_basics"))
    assert_same_multiset(got, spark_rows(batch))


def test_jobs_resume_and_take_files_of_any_age(spark, scratch):
    """Each job runs twice with one work folder. The file that lands in between
    is dated eight days before the first; its lines count, and none counts twice.
    The lines are made up for the test."""
    d1 = dt.datetime(2026, 12, 1, 4, tzinfo=UTC)
    data = os.path.join(scratch, "data")
    table = os.path.join(data, "dump_lines.parquet")
    title = "tt{0}\tmovie\tA\tA\t0\t2000\t\\N\t{1}\tDrama"
    new = [(0, "title.ratings.tsv", d1, 1, "tt1\t5.0\t10"), (1, "title.basics.tsv", d1, 1, title.format(1, 90))]
    old = [(2, "title.ratings.tsv", d1, 2, "tt2\t6.0\t10"), (3, "title.basics.tsv", d1, 2, title.format(2, 10))]
    spark.createDataFrame([("tt9", 2.0, 2)], TITLE_RATINGS).write.parquet(os.path.join(data, "title_ratings.parquet"))
    run = lambda name: getattr(jobs, name)(spark, data, work=os.path.join(scratch, name))
    names = ("stream_ingest_dump_lines", "stream_merge_rating_drops", "stream_genre_runtime_stats")
    spark.createDataFrame(new, DUMP_LINES).coalesce(1).write.parquet(table)
    for name in names:
        run(name).collect()
    before = set(os.listdir(table))
    spark.createDataFrame(old, DUMP_LINES).coalesce(1).write.mode("append").parquet(table)
    for file in set(os.listdir(table)) - before:
        path = os.path.join(table, file)
        os.utime(path, (os.path.getmtime(path) - 8 * 86400,) * 2)
    counts, ratings, stats = (run(name).collect() for name in names)
    assert sorted((r.file, r.lines) for r in counts) == [("title.basics.tsv", 2), ("title.ratings.tsv", 2)]
    assert sorted((r.tconst, r.averageRating) for r in ratings) == [("tt1", 5.0), ("tt2", 6.0), ("tt9", 2.0)]
    assert [(r.genre, r.avg_runtime, r.min_runtime, r.max_runtime) for r in stats] == [("Drama", 50.0, 10, 90)]
