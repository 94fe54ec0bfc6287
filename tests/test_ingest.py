"""Dump-line ingest: splitting, strict and quarantined loading, summaries,
exports and upserts, checked against the plain-Python line rules."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from compare import assert_same_multiset, duck, duck_rows, spark_rows
from line_rules import jvm_split
from line_rules import judge as py_judge
from line_rules import parse as py_parse

from cinetab import jobs
from cinetab.plans import exports, ingest
from cinetab.schemas import DUMP_LINES, FILE_OF_TABLE
from cinetab.sources.versions import current_path, read_current

UTC = dt.timezone.utc


def dump_rows(data_dir):
    return pq.read_table(os.path.join(data_dir, "dump_lines.parquet")).to_pylist()


def lines_df(spark, file, lines):
    """Hand-made lines of one file in the first drop."""
    drop = dt.datetime(2026, 12, 1, 4, tzinfo=UTC)
    return spark.createDataFrame(
        [(i, file, drop, i + 1, line) for i, line in enumerate(lines)], DUMP_LINES
    )


# Splitting -------------------------------------------------------------------------


def test_scan_tsv_edge_lines(spark):
    # lines made up for the test, including damaged ones
    lines = ["a\tb", "a\t\tb", "a\tb\t\t", "", "\t\t", '"q"\t \t\\N\r', "\ta"]
    got = sorted(spark_rows(ingest.scan_tsv(lines_df(spark, "x", lines))))
    assert got == [(i, jvm_split(line, "\t")) for i, line in enumerate(lines)]
    assert got[3][1] == [""] and got[4][1] == []


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_scan_tsv_whole_table(spark, sf001, odd_dir, which):
    data_dir = sf001 if which == "sf0.01" else odd_dir
    expected = [(r["line_id"], jvm_split(r["line"], "\t")) for r in dump_rows(data_dir)]
    got = spark_rows(jobs.scan_tsv(spark, data_dir))
    assert sorted(got) == sorted(expected)


# Line rules ---------------------------------------------------------------------------

# (file, line, expected reason or None). Lines are made up for the test.
EDGE_LINES = [
    ("title.ratings.tsv", "t1\t7.5", "field_count"),
    ("title.ratings.tsv", "t1\t7.5\t10\tx", "field_count"),
    ("title.ratings.tsv", "t1\t7.5\t10\t", None),
    ("title.ratings.tsv", "", "field_count"),
    ("title.ratings.tsv", "t1\t\\N\t10", "null_required"),
    ("title.ratings.tsv", "t1\t7.5\t 10", "bad_number"),
    ("title.ratings.tsv", "t1\t7.5\t2147483648", "bad_number"),
    ("title.ratings.tsv", "t1\t7.5\t-2147483648", None),
    ("title.ratings.tsv", "t1\t7.5\t10\r", "bad_number"),
    ("title.ratings.tsv", "t1\tNaN\t+10", None),
    ("title.ratings.tsv", "t1\t1e3\t10", None),
    ("title.ratings.tsv", "t1\t.5\t10", None),
    ("title.ratings.tsv", "t1\t7.\t10", None),
    ("title.ratings.tsv", "t1\t7.5f\t10", "bad_number"),
    ("title.ratings.tsv", "tconst\taverageRating\tnumVotes", "bad_number"),
    ("title.ratings.tsv", "\\N\tx\t10", "null_required"),
    ("title.crew.tsv", "t1\tn1\t", "field_count"),
    ("title.crew.tsv", "t1\t\tn1,n2,", None),
    ("title.crew.tsv", "t1\t,\tn1,,\\N", None),
    ("title.crew.tsv", "tconst\tdirectors\twriters", None),
    ("name.basics.tsv", 'n1\t"Al" Léon\t\\N\t\\N\t\\N\t\\N', None),
    ("name.basics.tsv", "n1\t\t\\N\t\\N\t\\N\t\\N", None),
    ("name.basics.tsv", "n1\tAl\t\t\\N\t\\N\t\\N", "bad_number"),
    ("title.basics.tsv", "t1\tmovie\tA\tA\t0\t2000\t\\N\t90\tDrama,Comedy\r", None),
    ("title.basics.tsv", "t1\tmovie\tA\tA\t\\N\t2000\t\\N\t90\tDrama", "null_required"),
    ("title.basics.tsv", "t1\tmovie\tA\tA\t0\t20x0\t\\N\t9x\tDrama", "bad_number"),
    ("title.basics.tsv", "t1\tmovie\tA\tA\t0\t2000\t\\N\t90\t,,", None),
]


def test_edge_lines_judged_like_python(spark):
    drop = dt.datetime(2026, 12, 1, 4, tzinfo=UTC)
    df = spark.createDataFrame([(i, f, drop, 1, line) for i, (f, line, _) in enumerate(EDGE_LINES)], DUMP_LINES)
    judged = {r.line_id: (r.reason, r.field_index) for r in ingest.invalid_dump_lines(df).collect()}
    for i, (f, line, expected) in enumerate(EDGE_LINES):
        assert py_judge(f, line)[0] == expected, (f, line)
        assert judged.get(i, (None, None)) == py_judge(f, line), (f, line, judged.get(i))


def test_edge_lines_parse_like_python(spark):
    for f, line, expected in EDGE_LINES:
        if expected is not None:
            continue
        table = {v: k for k, v in FILE_OF_TABLE.items()}[f]
        got = spark_rows(ingest.load_drop_strict(lines_df(spark, f, [line]), table))
        want = py_parse(f, line)
        assert len(got) == 1
        assert _same_values(got[0], want), (line, got, want)


def _same_values(a, b):
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float) and math.isnan(x) and math.isnan(y):
            continue
        if x != y:
            return False
    return True


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_invalid_dump_lines_whole_table(spark, sf001, odd_dir, which):
    data_dir = sf001 if which == "sf0.01" else odd_dir
    expected = []
    for r in dump_rows(data_dir):
        reason, index = py_judge(r["file"], r["line"])
        if reason is not None:
            expected.append((r["line_id"], r["file"], r["drop_time"], r["line_no"], reason, index))
    got = spark_rows(jobs.invalid_dump_lines(spark, data_dir))
    assert_same_multiset(got, expected)
    assert expected, "the dump holds damaged lines"


@pytest.mark.parametrize("table", sorted(FILE_OF_TABLE))
def test_quarantined_loaders_whole_table(spark, sf001, table):
    file = FILE_OF_TABLE[table]
    expected = []
    for r in dump_rows(sf001):
        if r["file"] != file or r["line_no"] == 0 or py_judge(file, r["line"])[0] is not None:
            continue
        expected.append(py_parse(file, r["line"]) + (r["drop_time"], r["line_no"], r["line_id"]))
    got = spark_rows(getattr(jobs, f"load_{table}_quarantined")(spark, sf001))
    assert_same_multiset(got, expected)


def test_dump_drop_summary_matches_python(spark, sf001):
    groups = defaultdict(lambda: [0, 0, 0, 0, set()])
    for r in dump_rows(sf001):
        g = groups[(r["file"], r["drop_time"])]
        g[0] += 1
        if r["line_no"] == 0:
            g[1] += 1
        elif py_judge(r["file"], r["line"])[0] is None:
            g[2] += 1
        else:
            g[3] += 1
        g[4].add(r["line"])
    expected = [(f, d, a, b, c, e, len(s)) for (f, d), (a, b, c, e, s) in groups.items()]
    assert_same_multiset(spark_rows(jobs.dump_drop_summary(spark, sf001)), expected)


def test_late_dump_lines_matches_duckdb(spark, sf001):
    got = spark_rows(jobs.late_dump_lines(spark, sf001))
    assert_same_multiset(got, duck_rows(duck(sf001), ingest.LATE_DUMP_LINES_SQL))
    assert any(r[3] > 0 for r in got), "some lines arrive late"


# Strict loading --------------------------------------------------------------------------


@pytest.mark.parametrize("table", sorted(FILE_OF_TABLE))
def test_strict_loader_first_drop(spark, sf001, table):
    file = FILE_OF_TABLE[table]
    first = dt.datetime(2026, 12, 1, 4, tzinfo=UTC)
    expected = [py_parse(file, r["line"]) for r in dump_rows(sf001) if r["file"] == file and r["drop_time"] == first]
    got = spark_rows(getattr(jobs, f"load_{table}")(spark, sf001))
    assert_same_multiset(got, expected)


def test_strict_loader_fails_on_bad_line(spark, sf001, scratch):
    dump = spark.read.parquet(os.path.join(sf001, "dump_lines.parquet"))
    later = dt.datetime(2026, 12, 2, 4, tzinfo=UTC)
    loaded = ingest.load_drop_strict(dump, "title_ratings", later)
    with pytest.raises(Exception, match="invalid title.ratings.tsv line"):
        loaded.collect()
    with pytest.raises(Exception, match="invalid"):
        loaded.count()
    with pytest.raises(Exception, match="invalid"):
        loaded.select("tconst").collect()
    out = os.path.join(scratch, "ratings")
    with pytest.raises(Exception):
        loaded.write.parquet(out)
    assert not os.path.exists(os.path.join(out, "_SUCCESS"))


def test_tsv_files_round_trip(spark, sf001, scratch):
    """Typed ratings written as text files and loaded strictly come back."""
    ratings = spark.read.parquet(os.path.join(sf001, "title_ratings.parquet"))
    path = os.path.join(scratch, "ratings_tsv")
    exports.write_lines(exports.title_ratings_lines(ratings), path)
    back = ingest.load_tsv_strict(spark, current_path(spark, path), "title_ratings")
    assert_same_multiset(spark_rows(back), spark_rows(ratings), digits=7)


def test_export_title_basics_round_trip(spark, odd_dir):
    titles = spark.read.parquet(os.path.join(odd_dir, "title_basics.parquet"))
    lines = exports.title_basics_lines(titles)
    wrapped = lines.selectExpr(
        "0L AS line_id", "'title.basics.tsv' AS file", "timestamp'2026-12-01 04:00:00' AS drop_time",
        "1L AS line_no", "line",
    )
    back = ingest.load_strict(wrapped, "title.basics.tsv")

    def round_trips(r):
        texts = [r[i] for i in (0, 1, 2, 3) if r[i] is not None]
        if any("\t" in t or "\n" in t or "\r" in t or t == "\\N" for t in texts):
            return False
        g = r[8]
        if g is not None and (len(g) == 0 or g[-1] == "" or any("," in x for x in g)):
            return False
        return True

    def key(r):
        return tuple(tuple(v) if isinstance(v, list) else v for v in r)

    kept = [key(r) for r in spark_rows(titles) if round_trips(r)]
    back_rows = [key(r) for r in spark_rows(back)]
    assert len(back_rows) == titles.count()
    assert Counter(kept) - Counter(back_rows) == Counter()


def test_export_rating_text(spark):
    df = spark.createDataFrame([("t", 7.5, 10), ("t", 8.0, -3), ("t", float("nan"), 0)], "tconst string, averageRating float, numVotes int")
    got = [r.line for r in exports.title_ratings_lines(df).collect()]
    assert got == ["t\t7.5\t10", "t\t8.0\t-3", "t\tNaN\t0"]


# Upserts and first appearances ------------------------------------------------------------


def _valid_records(data_dir, file):
    out = []
    for r in dump_rows(data_dir):
        if r["file"] == file and r["line_no"] != 0 and py_judge(file, r["line"])[0] is None:
            out.append((py_parse(file, r["line"]), r["drop_time"], r["line_no"]))
    return out


def test_merge_rating_drops_matches_python(spark, sf001):
    latest = {}
    for values, drop, line_no in _valid_records(sf001, "title.ratings.tsv"):
        key = values[0]
        if key not in latest or (drop, line_no) > latest[key][0]:
            latest[key] = ((drop, line_no), values)
    base = pq.read_table(os.path.join(sf001, "title_ratings.parquet")).to_pylist()
    expected = [(b["tconst"], b["averageRating"], b["numVotes"], None) for b in base if b["tconst"] not in latest]
    expected += [v + (k[0],) for k, v in latest.values()]
    assert_same_multiset(spark_rows(jobs.merge_rating_drops(spark, sf001)), expected, digits=6)


def test_merge_title_drops_matches_python(spark, sf001):
    latest = {}
    for values, drop, line_no in _valid_records(sf001, "title.basics.tsv"):
        key = values[0]
        if key not in latest or (drop, line_no) > latest[key][0]:
            latest[key] = ((drop, line_no), values)
    base = pq.read_table(os.path.join(sf001, "title_basics.parquet")).to_pylist()
    expected = [tuple(b.values()) + (None,) for b in base if b["tconst"] not in latest]
    expected += [v + (k[0],) for k, v in latest.values()]
    assert_same_multiset(spark_rows(jobs.merge_title_drops(spark, sf001)), expected)


def test_new_titles_per_drop_matches_python(spark, sf001):
    catalogue = {r["tconst"] for r in pq.read_table(os.path.join(sf001, "title_basics.parquet")).to_pylist()}
    first = {}
    records = Counter()
    for values, drop, _ in _valid_records(sf001, "title.basics.tsv"):
        records[drop] += 1
        first[values[0]] = min(first.get(values[0], drop), drop)
    new = Counter(d for k, d in first.items() if k not in catalogue)
    expected = [(d, new.get(d, 0), n) for d, n in records.items()]
    assert_same_multiset(spark_rows(jobs.new_titles_per_drop(spark, sf001)), expected)


def test_write_quarantined_splits_outcomes(spark, sf001, scratch):
    dump = spark.read.parquet(os.path.join(sf001, "dump_lines.parquet"))
    out = os.path.join(scratch, "ratings")
    current = lambda name: spark.read.parquet(os.path.join(current_path(spark, out), name))
    ingest.write_quarantined(dump, "title_ratings", out)
    valid = current("title_ratings").count()
    bad = current("title_ratings_quarantine")
    lines = dump.where("file = 'title.ratings.tsv' AND line_no <> 0").count()
    assert valid + bad.count() == lines
    assert set(bad.columns) >= {"reason", "field_index", "line"}
    ingest.write_quarantined(dump, "title_ratings", out)
    assert current("title_ratings").count() == valid


def test_an_empty_dump_gives_empty_tables(spark, scratch):
    version = ingest.write_quarantined(spark.createDataFrame([], DUMP_LINES), "title_ratings", scratch)
    tables = [spark.read.parquet(os.path.join(version, f"title_ratings{end}")) for end in ("", "_quarantine")]
    assert [t.count() for t in tables] == [0, 0] and "averageRating" in tables[0].columns


def test_stopped_load_leaves_table_and_quarantine_together(spark, sf001, scratch, monkeypatch):
    dump = spark.read.parquet(os.path.join(sf001, "dump_lines.parquet"))
    out = os.path.join(scratch, "ratings")
    first = ingest.write_quarantined(dump, "title_ratings", out)
    whole = ingest.valid_rows
    failing = lambda judged, table: whole(judged, table).where("raise_error('stopped') IS NULL")
    monkeypatch.setattr(ingest, "valid_rows", failing)
    with pytest.raises(Exception, match="stopped"):
        ingest.write_quarantined(dump.where("line_no < 50"), "title_ratings", out)
    assert os.path.isdir(os.path.join(out, "version-000002", "title_ratings_quarantine"))  # written, but not published
    assert current_path(spark, out) == first
    monkeypatch.undo()
    assert ingest.write_quarantined(dump, "title_ratings", out) == current_path(spark, out) != first


def test_failed_load_leaves_the_table(spark, sf001, scratch):
    dump = spark.read.parquet(os.path.join(sf001, "dump_lines.parquet"))
    out = os.path.join(scratch, "ratings")
    later = dt.datetime(2026, 12, 2, 4, tzinfo=UTC)
    expected = spark_rows(ingest.load_drop_strict(dump, "title_ratings"))
    ingest.write_drop_strict(dump, "title_ratings", out)
    with pytest.raises(Exception, match="invalid"):
        ingest.write_drop_strict(dump, "title_ratings", out, later)
    assert_same_multiset(spark_rows(read_current(spark, out)), expected)
    ingest.write_drop_strict(dump, "title_ratings", out)
    assert_same_multiset(spark_rows(read_current(spark, out)), expected)


@pytest.mark.parametrize(
    "job, table",
    [("load_title_crew", "title_crew"), ("load_title_ratings_quarantined", "title_ratings"), ("merge_rating_drops", "title_ratings")],
)
def test_jobs_write_the_table_they_return(spark, sf001, scratch, job, table):
    run = lambda: spark_rows(getattr(jobs, job)(spark, sf001, work=scratch))
    first = run()
    assert first
    assert_same_multiset(run(), first)
    if job.endswith("_quarantined"):
        version = current_path(spark, os.path.join(scratch, f"{table}_all_drops"))
        assert_same_multiset(spark_rows(spark.read.parquet(os.path.join(version, table))), first)
        assert spark.read.parquet(os.path.join(version, f"{table}_quarantine")).count() > 0
    else:
        assert_same_multiset(spark_rows(read_current(spark, os.path.join(scratch, table))), first)


def test_single_line_operators(spark, scratch):
    """Hand-written lines with the values that each operator must give."""
    drop = dt.datetime(2026, 12, 1, 4, tzinfo=UTC)
    lines = [
        ("title.basics.tsv", "tt1\tmovie\tA\t\\N\t0\t1999\t\\N\t90\tDrama,Comedy"),
        ("title.basics.tsv", "tt2\tmovie\tB\tB\t0\t\\N\t\\N\t\\N\t\\N"),
        ("title.ratings.tsv", "tt1\t7.5\t1200"),
    ]
    made = [(i, file, drop, i + 1, line) for i, (file, line) in enumerate(lines)]
    spark.createDataFrame(made, DUMP_LINES).write.parquet(os.path.join(scratch, "dump_lines.parquet"))
    run = lambda job: sorted(spark_rows(getattr(jobs, job)(spark, scratch)))
    assert run("validate_rows") == [(0, "title.basics.tsv", 9), (1, "title.basics.tsv", 9), (2, "title.ratings.tsv", 3)]
    decoded = {r[0]: list(r[-1]) for r in jobs.decode_null_marker(spark, scratch).collect()}
    assert decoded[0] == ["tt1", "movie", "A", None, "0", "1999", None, "90", "Drama,Comedy"]
    genres = {r[0]: r[-1] for r in jobs.split_list_column(spark, scratch).collect()}
    assert list(genres[0]) == ["Drama", "Comedy"] and genres[1] is None
    assert [tuple(r)[-2:] for r in jobs.cast_numeric_columns(spark, scratch).collect()] == [(7.5, 1200)]


def test_reports_from_tsv_files(spark, scratch):
    """Four small files; then one bad line in a file that no report needs fails the job."""
    files = {
        "title.basics.tsv": "tt1\tmovie\tFirst\tFirst\t0\t2011\t\\N\t90\tDrama\ntt2\tmovie\tSecond\tSecond\t0\t1995\t\\N\t\\N\tDrama\n",
        "title.ratings.tsv": "tt2\t8.5\t600000\n",
        "title.crew.tsv": "tt1\tnm1\t\\N\n",
        "name.basics.tsv": "nm1\tAda\t\\N\t\\N\t\\N\ttt1,tt1\n",
    }
    for name, text in files.items():
        with open(os.path.join(scratch, name), "w") as out:
            out.write(text)
    got = [(r.report, r.avg_runtime, r.decade, r.title, r.name, r.title_count) for r in jobs.reports_from_tsv_files(spark, scratch).collect()]
    assert sorted(got, key=str) == [
        ("best_title_by_decade_genre", None, 9, "Second", None, None),
        ("genre_runtime_stats", 90.0, None, None, None, None),
        ("people_with_recent_titles", None, None, None, "Ada", 2),
        ("popular_top_rated_titles", None, None, "Second", None, None),
    ]
    with open(os.path.join(scratch, "title.crew.tsv"), "a") as out:
        out.write("tt2\n")
    with pytest.raises(Exception, match="invalid"):
        jobs.reports_from_tsv_files(spark, scratch)


def test_run_all_tasks_writes_the_four_reports(spark, sf001, scratch):
    from cinetab.plans import catalogue, drop_reports

    dump = spark.read.parquet(os.path.join(sf001, "dump_lines.parquet"))
    out = os.path.join(scratch, "drop")
    summary = {r.report: (r.rows, r.path) for r in drop_reports.run_all_tasks(dump, out).collect()}
    assert set(summary) == set(drop_reports.REPORTS)
    titles = ingest.load_drop_strict(dump, "title_basics")
    ratings = ingest.load_drop_strict(dump, "title_ratings")
    people = ingest.load_drop_strict(dump, "name_basics")
    expected = {
        "genre_runtime_stats": catalogue.genre_runtime_stats(titles),
        "popular_top_rated_titles": catalogue.popular_top_rated_titles(titles, ratings),
        "best_title_by_decade_genre": catalogue.best_title_by_decade_genre(titles, ratings),
        "people_with_recent_titles": catalogue.people_with_recent_titles(titles, people),
    }
    for name, df in expected.items():
        rows, path = summary[name]
        written = spark_rows(spark.read.parquet(path))
        assert rows == len(written)
        assert_same_multiset(written, spark_rows(df))


def test_run_all_tasks_stops_on_a_bad_line(spark, sf001, scratch):
    from cinetab.plans import drop_reports

    dump = spark.read.parquet(os.path.join(sf001, "dump_lines.parquet"))
    out = os.path.join(scratch, "drop")
    with pytest.raises(Exception, match="invalid"):
        drop_reports.run_all_tasks(dump, out, dt.datetime(2026, 12, 3, 4, tzinfo=UTC))
    assert not os.path.exists(os.path.join(out, "reports"))


INGEST_SQL = [
    "scan_tsv",
    "invalid_dump_lines",
    "dump_drop_summary",
    "load_title_ratings_quarantined",
    "load_title_basics_quarantined",
    "merge_rating_drops",
    "new_titles_per_drop",
    "rating_changes_per_drop",
    "load_title_basics",
    "load_title_ratings",
    "load_title_crew",
    "load_name_basics",
    "load_title_crew_quarantined",
    "load_name_basics_quarantined",
    "merge_title_drops",
]


@pytest.mark.parametrize("name", INGEST_SQL)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_ingest_jobs_match_duckdb(spark, sf001, odd_dir, name, which):
    data_dir = sf001 if which == "sf0.01" else odd_dir
    expected = duck_rows(duck(data_dir), getattr(ingest, f"{name.upper()}_SQL"))
    assert_same_multiset(spark_rows(getattr(jobs, name)(spark, data_dir)), expected)


def test_tsv_files_keep_carriage_returns_and_blank_lines(spark, scratch):
    # lines made up for the test, written as raw bytes
    ok_path = os.path.join(scratch, "ok.tsv")
    with open(ok_path, "wb") as fh:
        fh.write(b"t1\t7.5\t10\t\nt2\tNaN\t+3\nt3\t8.0\t5\n")
    rows = sorted(spark_rows(ingest.load_tsv_strict(spark, ok_path, "title_ratings")), key=lambda r: r[0])
    assert [(r[0], r[2]) for r in rows] == [("t1", 10), ("t2", 3), ("t3", 5)]
    assert math.isnan(rows[1][1])

    crlf_path = os.path.join(scratch, "crlf.tsv")
    with open(crlf_path, "wb") as fh:
        fh.write(b"t1\t7.5\t10\r\n")
    with pytest.raises(Exception, match="bad_number at field 3"):
        ingest.load_tsv_strict(spark, crlf_path, "title_ratings").collect()

    blank_path = os.path.join(scratch, "blank.tsv")
    with open(blank_path, "wb") as fh:
        fh.write(b"t1\t7.5\t10\n\nt2\t7.5\t10\n")
    with pytest.raises(Exception, match="field_count"):
        ingest.load_tsv_strict(spark, blank_path, "title_ratings").count()

    names_path = os.path.join(scratch, "names.tsv")
    with open(names_path, "wb") as fh:
        fh.write('n1\t"Al" Léon\t\\N\t\\N\t\\N\tt1,t2\r\n'.encode("utf-8"))
    (row,) = spark_rows(ingest.load_tsv_strict(spark, names_path, "name_basics"))
    assert row == ("n1", '"Al" Léon', None, None, None, ["t1", "t2\r"])


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_export_title_basics_matches_duckdb(spark, sf001, odd_dir, which):
    data_dir = sf001 if which == "sf0.01" else odd_dir
    expected = duck_rows(duck(data_dir), exports.EXPORT_TITLE_BASICS_TSV_SQL)
    assert_same_multiset(spark_rows(jobs.export_title_basics_tsv(spark, data_dir)), expected)
