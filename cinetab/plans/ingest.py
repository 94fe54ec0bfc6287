"""Loading daily dump drops into the typed tables.

Two loading modes share one set of field rules
(``cinetab.operators.validation``):

* strict: one file of one drop; any invalid line fails the job and nothing
  is written (the check is a filter inside the writing job, so a failure
  aborts the job before commit);
* quarantined: one file across all drops; header lines (``line_no`` 0) are
  skipped, valid lines are typed and invalid lines set aside with a reason.

Summaries and lateness reports judge every line with the rules of its own
file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinetab.functions.text import split_fields
from cinetab.operators.validation import (
    field_index_of,
    judge_any_lines,
    judge_file_lines,
    reason_of,
    require_valid,
)
from cinetab.schemas import FIELD_SPECS, FILE_OF_TABLE
from cinetab.session import computed_once, new_work_dir
from cinetab.sources.dump import lines_of_drop, lines_of_file, read_tsv_lines
from cinetab.sources.versions import replace_table, replace_tables

LINE_COLUMNS = ["drop_time", "line_no", "line_id"]


def field_names(file: str) -> list[str]:
    return [spec.name for spec in FIELD_SPECS[file]]


def scan_tsv(lines: DataFrame) -> DataFrame:
    """(line_id, fields): every line split at tabs, trailing empties dropped."""
    return lines.select("line_id", split_fields("line").alias("fields"))


def load_strict(lines: DataFrame, file: str) -> DataFrame:
    """Typed rows of lines that all belong to ``file``; the job fails on the
    first invalid line it reads."""
    judged = judge_file_lines(lines, file, keep=[])
    return require_valid(judged, context=file).select(*field_names(file))


def load_tsv_strict(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Strict load of headerless tab-separated text files at ``path`` (a
    file, folder or glob) holding one table's lines, as published."""
    return load_strict(read_tsv_lines(spark, path), FILE_OF_TABLE[table])


def load_drop_strict(dump: DataFrame, table: str, drop: dt.datetime | str | None = None) -> DataFrame:
    """Strict load of one table's file from one drop (default: the first)."""
    file = FILE_OF_TABLE[table]
    return load_strict(lines_of_drop(dump, file, drop), file)


def write_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df`` in one commit.

    The new version counts only when it is complete: a job that fails (an
    invalid line in a strict load, a lost driver) leaves the table as it
    was. Read it with ``read_current``.
    """
    replace_table(df, path)


def write_drop_strict(dump: DataFrame, table: str, path: str, drop: dt.datetime | str | None = None) -> None:
    """Strictly load one table's file of a drop and write the typed table;
    any invalid line fails the job before anything is committed."""
    write_table(load_drop_strict(dump, table, drop), path)


def judge_drops(dump: DataFrame, table: str) -> DataFrame:
    """Non-header lines of one table's file across all drops, judged and
    parsed; ``failure`` is null for valid lines."""
    file = FILE_OF_TABLE[table]
    lines = lines_of_file(dump, file).where(F.col("line_no") != 0)
    return judge_file_lines(lines, file, keep=["line_id", "file", "drop_time", "line_no"])


def valid_rows(judged: DataFrame, table: str) -> DataFrame:
    """Typed columns plus drop_time, line_no and line_id of valid lines."""
    file = FILE_OF_TABLE[table]
    return judged.where(F.col("failure").isNull()).select(*field_names(file), *LINE_COLUMNS)


def quarantined_rows(judged: DataFrame) -> DataFrame:
    """Invalid lines with their reason and field index."""
    return judged.where(F.col("failure").isNotNull()).select(
        "line_id", "file", "drop_time", "line_no", "line",
        reason_of("failure").alias("reason"), field_index_of("failure").alias("field_index"),
    )


def load_quarantined(dump: DataFrame, table: str) -> DataFrame:
    """Valid rows of one table's file across all drops, headers skipped."""
    return valid_rows(judge_drops(dump, table), table)


def write_quarantined(dump: DataFrame, table: str, path: str) -> str:
    """Load one table's lines of every drop into a typed table and a
    quarantine, ``<table>`` and ``<table>_quarantine`` in one new version
    under ``path``; returns the version's folder.

    Lines are judged once and written once, to a staging table partitioned
    by outcome in a fresh folder under the session's checkpoint root; the
    typed table and the quarantine are then copies of its two partitions.
    The version counts once both are written, so a load that stops in between
    leaves the earlier pair in place, and a rerun adds one complete pair.
    """
    judged = judge_drops(dump, table).withColumn(
        "outcome", F.when(F.col("failure").isNull(), "valid").otherwise("invalid")
    )
    spark = dump.sparkSession
    staging = new_work_dir(spark, f"{table}-judged")
    judged.write.parquet(staging, partitionBy="outcome")
    staged = spark.read.schema(judged.schema).parquet(staging)
    outputs = {
        f"{table}_quarantine": quarantined_rows(staged.where(F.col("outcome") == "invalid")),
        table: valid_rows(staged.where(F.col("outcome") == "valid"), table),
    }
    return replace_tables(outputs, path)


def invalid_dump_lines(dump: DataFrame) -> DataFrame:
    """Every line the strict loader of its file would reject, headers
    included, with the first reason and its 1-based field index."""
    judged = judge_any_lines(dump)
    return judged.where(F.col("failure").isNotNull()).select(
        "line_id",
        "file",
        "drop_time",
        "line_no",
        reason_of("failure").alias("reason"),
        field_index_of("failure").alias("field_index"),
    )


def dump_drop_summary(dump: DataFrame) -> DataFrame:
    """Per (file, drop): lines, headers, valid, invalid, distinct line texts.

    Lines are first grouped by (file, drop, text) - that spreads the few,
    large (file, drop) groups over many tasks and counts distinct texts
    without a row expansion - then per (file, drop).
    """
    judged = judge_any_lines(dump)
    header = F.col("line_no") == 0
    valid = ~header & F.col("failure").isNull()
    invalid = ~header & F.col("failure").isNotNull()
    per_text = judged.groupBy("file", "drop_time", "line").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(header, 1)).alias("h"),
        F.count(F.when(valid, 1)).alias("v"),
        F.count(F.when(invalid, 1)).alias("i"),
    )
    return per_text.groupBy("file", "drop_time").agg(
        F.sum("n").cast("long").alias("lines"),
        F.sum("h").cast("long").alias("headers"),
        F.sum("v").cast("long").alias("valid"),
        F.sum("i").cast("long").alias("invalid"),
        F.count(F.lit(1)).alias("distinct_lines"),
    )


def late_dump_lines(dump: DataFrame) -> DataFrame:
    """Per (file, drop): lines, lines that arrived after a line of a later
    drop, and the largest number of later drops a line trails.

    A line's lag is the number of later drops whose first arrival (smallest
    line_id, any file) precedes it. A line is late if it follows the smallest
    of these first arrivals, and the last line of a group has its largest
    lag, so lists of drops are looked at once per group, not per line. The
    window holds one row per drop: its size follows the calendar.
    """
    firsts = dump.groupBy("drop_time").agg(F.min("line_id").alias("first_id"))
    later = Window.orderBy(F.col("drop_time").desc()).rowsBetween(Window.unboundedPreceding, -1)
    thresholds = firsts.select(
        "drop_time", F.min("first_id").over(later).alias("next_id"), F.collect_list("first_id").over(later).alias("firsts")
    )
    lines = dump.select("file", "drop_time", "line_id").join(thresholds.select("drop_time", "next_id"), "drop_time")
    groups = lines.groupBy("file", "drop_time").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("line_id") > F.col("next_id"), 1)).alias("late_lines"),
        F.max("line_id").alias("last_id"),
    )
    lag = F.size(F.filter("firsts", lambda x: x < F.col("last_id")))
    return groups.join(thresholds.select("drop_time", "firsts"), "drop_time").select(
        "file", "drop_time", "lines", "late_lines", lag.cast("int").alias("max_lag_drops")
    )


LATE_DUMP_LINES_SQL = """
WITH firsts AS (SELECT drop_time, min(line_id) AS first_id FROM dump_lines GROUP BY drop_time),
lagged AS (
  SELECT d.file, d.drop_time, d.line_id,
         (SELECT count(*) FROM firsts f WHERE f.drop_time > d.drop_time AND f.first_id < d.line_id) AS lag
  FROM dump_lines d)
SELECT file, drop_time, count(*) AS lines, count(*) FILTER (WHERE lag > 0) AS late_lines,
       CAST(max(lag) AS INTEGER) AS max_lag_drops
FROM lagged GROUP BY file, drop_time
"""


def new_titles_per_drop(titles: DataFrame, dump: DataFrame) -> DataFrame:
    """Per drop with title records: records, and keys first seen in it.

    A key is new in the earliest drop that has a record of it, provided no
    catalogue title row has it; arrival order does not matter.
    """
    records = load_quarantined(dump, "title_basics").select("tconst", "drop_time")
    per_drop = records.groupBy("tconst", "drop_time").agg(F.count(F.lit(1)).alias("n"))
    first = F.min("drop_time").over(Window.partitionBy("tconst")) == F.col("drop_time")
    known = titles.select("tconst", F.lit(True).alias("known")).distinct()
    marked = per_drop.withColumn("first", first).join(known, "tconst", "left")
    return marked.groupBy("drop_time").agg(
        F.count(F.when(F.col("first") & F.col("known").isNull(), 1)).alias("new_titles"), F.sum("n").alias("records")
    )


def rating_changes_per_drop(dump: DataFrame) -> DataFrame:
    """Per title and drop: the published rating and votes, the previous
    drop's values for that title, and the change in votes.

    Valid rating lines of every drop are reduced to one per (title, drop) -
    the highest line number - so a title's history holds at most one entry
    per drop however many lines repeat it; the history is then sorted by
    drop time per title and read back with the previous entry, using array
    functions (no window over an unbounded partition).
    """
    rows = load_quarantined(dump, "title_ratings")
    per_drop = rows.groupBy("tconst", "drop_time").agg(
        F.max_by(F.struct("averageRating", "numVotes"), "line_no").alias("v")
    )
    history = per_drop.groupBy("tconst").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    "drop_time",
                    F.col("v.averageRating").alias("averageRating"),
                    F.col("v.numVotes").alias("numVotes"),
                )
            )
        ).alias("h")
    )
    steps = history.select("tconst", "h", F.posexplode("h").alias("i", "e"))
    previous = F.get(F.col("h"), F.col("i") - 1)
    return steps.select(
        "tconst",
        F.col("e.drop_time").alias("drop_time"),
        F.col("e.averageRating").alias("averageRating"),
        F.col("e.numVotes").alias("numVotes"),
        previous["averageRating"].alias("previous_rating"),
        previous["numVotes"].alias("previous_votes"),
        (F.col("e.numVotes").cast("long") - previous["numVotes"].cast("long")).alias("vote_change"),
    )


# Upserts ------------------------------------------------------------------------


def latest_updates(rows: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """Per key, the update of the latest drop and, within it, the highest line number
    (then line id, where ``rows`` have one); ``updated_at`` is that drop time."""
    order = F.struct(*[c for c in ("drop_time", "line_no", "line_id") if c in rows.columns])
    packed = F.struct(*value_cols, F.col("drop_time").alias("updated_at"))
    return rows.groupBy(key).agg(F.max_by(packed, order).alias("_u")).select(
        key, *[F.col(f"_u.{c}").alias(c) for c in value_cols], F.col("_u.updated_at").alias("updated_at")
    )


def upsert(base: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Base rows of keys without an update, unchanged (repeats included),
    plus one row per updated key; ``updated_at`` is null for kept rows."""
    updates = computed_once(updates, "updates")
    kept = base.join(updates.select(key), key, "left_anti").withColumn(
        "updated_at", F.lit(None).cast("timestamp")
    )
    return kept.unionByName(updates)


def merge_rating_drops(ratings: DataFrame, dump: DataFrame) -> DataFrame:
    """The ratings table after applying the valid ratings lines of every drop."""
    cols = ["averageRating", "numVotes"]
    updates = latest_updates(load_quarantined(dump, "title_ratings"), "tconst", cols)
    return upsert(ratings.select("tconst", *cols), updates, "tconst")


def merge_title_drops(titles: DataFrame, dump: DataFrame) -> DataFrame:
    """The title table after applying the valid title lines of every drop."""
    cols = field_names("title.basics.tsv")[1:]
    updates = latest_updates(load_quarantined(dump, "title_basics"), "tconst", cols)
    return upsert(titles.select("tconst", *cols), updates, "tconst")


# DuckDB statements over the dump_lines table. The shared prefix splits each
# line (``f``, 1-based fields) and judges it by its file's rules (``failure``:
# null when valid, else the reason and the 1-based field index).
_INT_FIELD = r"(regexp_full_match({f}, '[+-]?[0-9]+') AND TRY_CAST({f} AS INTEGER) IS NOT NULL)"
_FLOAT_FIELD = r"regexp_full_match({f}, '[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)')"

DUMP_JUDGE_SQL_PREFIX = (
    r"""
WITH s AS (
  SELECT *, CASE WHEN line = '' THEN ['']
                 WHEN regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f
  FROM dump_lines),
j AS (
  SELECT *, CASE file
    WHEN 'title.ratings.tsv' THEN CASE
      WHEN len(f) <> 3 THEN 'field_count'
      WHEN f[1] = '\N' THEN 'null_required 1'
      WHEN f[2] = '\N' THEN 'null_required 2'
      WHEN NOT """
    + _FLOAT_FIELD.format(f="f[2]")
    + r""" THEN 'bad_number 2'
      WHEN f[3] = '\N' THEN 'null_required 3'
      WHEN NOT """
    + _INT_FIELD.format(f="f[3]")
    + r""" THEN 'bad_number 3'
    END
    WHEN 'title.basics.tsv' THEN CASE
      WHEN len(f) <> 9 THEN 'field_count'
      WHEN f[1] = '\N' THEN 'null_required 1'
      WHEN f[5] = '\N' THEN 'null_required 5'
      WHEN NOT """
    + _INT_FIELD.format(f="f[5]")
    + r""" THEN 'bad_number 5'
      WHEN f[6] <> '\N' AND NOT """
    + _INT_FIELD.format(f="f[6]")
    + r""" THEN 'bad_number 6'
      WHEN f[7] <> '\N' AND NOT """
    + _INT_FIELD.format(f="f[7]")
    + r""" THEN 'bad_number 7'
      WHEN f[8] <> '\N' AND NOT """
    + _INT_FIELD.format(f="f[8]")
    + r""" THEN 'bad_number 8'
    END
    WHEN 'title.crew.tsv' THEN CASE
      WHEN len(f) <> 3 THEN 'field_count'
      WHEN f[1] = '\N' THEN 'null_required 1'
    END
    WHEN 'name.basics.tsv' THEN CASE
      WHEN len(f) <> 6 THEN 'field_count'
      WHEN f[1] = '\N' THEN 'null_required 1'
      WHEN f[3] <> '\N' AND NOT """
    + _INT_FIELD.format(f="f[3]")
    + r""" THEN 'bad_number 3'
      WHEN f[4] <> '\N' AND NOT """
    + _INT_FIELD.format(f="f[4]")
    + r""" THEN 'bad_number 4'
    END
    ELSE 'unknown_file'
  END AS failure
  FROM s)"""
)

SCAN_TSV_SQL = DUMP_JUDGE_SQL_PREFIX + """
SELECT line_id, f AS fields FROM s
"""

INVALID_DUMP_LINES_SQL = DUMP_JUDGE_SQL_PREFIX + """
SELECT line_id, file, drop_time, line_no, split_part(failure, ' ', 1) AS reason,
       TRY_CAST(NULLIF(split_part(failure, ' ', 2), '') AS INTEGER) AS field_index
FROM j WHERE failure IS NOT NULL
"""

DUMP_DROP_SUMMARY_SQL = DUMP_JUDGE_SQL_PREFIX + """
SELECT file, drop_time, count(*) AS lines, count(*) FILTER (WHERE line_no = 0) AS headers,
       count(*) FILTER (WHERE line_no <> 0 AND failure IS NULL) AS valid,
       count(*) FILTER (WHERE line_no <> 0 AND failure IS NOT NULL) AS invalid,
       count(DISTINCT line) AS distinct_lines
FROM j GROUP BY file, drop_time
"""

LOAD_TITLE_RATINGS_QUARANTINED_SQL = DUMP_JUDGE_SQL_PREFIX + """
SELECT f[1] AS tconst, CAST(f[2] AS FLOAT) AS averageRating, CAST(f[3] AS INTEGER) AS numVotes,
       drop_time, line_no, line_id
FROM j WHERE file = 'title.ratings.tsv' AND line_no <> 0 AND failure IS NULL
"""

LOAD_TITLE_BASICS_QUARANTINED_SQL = DUMP_JUDGE_SQL_PREFIX + r"""
SELECT f[1] AS tconst, NULLIF(f[2], '\N') AS titleType, NULLIF(f[3], '\N') AS primaryTitle,
       NULLIF(f[4], '\N') AS originalTitle, CAST(f[5] AS INTEGER) AS isAdult,
       CAST(NULLIF(f[6], '\N') AS INTEGER) AS startYear, CAST(NULLIF(f[7], '\N') AS INTEGER) AS endYear,
       CAST(NULLIF(f[8], '\N') AS INTEGER) AS runtimeMinutes,
       CASE WHEN f[9] = '\N' THEN NULL
            WHEN f[9] = '' THEN ['']
            WHEN regexp_replace(f[9], ',+$', '') = '' THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(f[9], ',+$', ''), ',') END AS genres,
       drop_time, line_no, line_id
FROM j WHERE file = 'title.basics.tsv' AND line_no <> 0 AND failure IS NULL
"""

MERGE_RATING_DROPS_SQL = DUMP_JUDGE_SQL_PREFIX + """,
u AS (
  SELECT f[1] AS tconst, CAST(f[2] AS FLOAT) AS averageRating, CAST(f[3] AS INTEGER) AS numVotes, drop_time
  FROM j WHERE file = 'title.ratings.tsv' AND line_no <> 0 AND failure IS NULL
  QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY drop_time DESC, line_no DESC) = 1)
SELECT tconst, averageRating, numVotes, CAST(NULL AS TIMESTAMPTZ) AS updated_at
FROM title_ratings WHERE tconst NOT IN (SELECT tconst FROM u)
UNION ALL
SELECT tconst, averageRating, numVotes, drop_time FROM u
"""

NEW_TITLES_PER_DROP_SQL = DUMP_JUDGE_SQL_PREFIX + """,
r AS (SELECT f[1] AS tconst, drop_time FROM j
      WHERE file = 'title.basics.tsv' AND line_no <> 0 AND failure IS NULL),
firsts AS (SELECT tconst, min(drop_time) AS d FROM r GROUP BY tconst),
new AS (SELECT d, count(*) AS n FROM firsts
        WHERE tconst NOT IN (SELECT tconst FROM title_basics) GROUP BY d)
SELECT r.drop_time, coalesce(any_value(new.n), 0) AS new_titles, count(*) AS records
FROM r LEFT JOIN new ON r.drop_time = new.d
GROUP BY r.drop_time
"""

_LIST_FIELD = (
    r"CASE WHEN {f} = '\N' THEN NULL WHEN {f} = '' THEN [''] "
    r"WHEN regexp_replace({f}, ',+$', '') = '' THEN []::VARCHAR[] "
    r"ELSE string_split(regexp_replace({f}, ',+$', ''), ',') END"
)
_TEXT_FIELD = r"NULLIF({f}, '\N')"
_INT_VALUE = r"CAST(NULLIF({f}, '\N') AS INTEGER)"

_TITLE_BASICS_COLUMNS = ", ".join(
    [
        "f[1] AS tconst",
        _TEXT_FIELD.format(f="f[2]") + " AS titleType",
        _TEXT_FIELD.format(f="f[3]") + " AS primaryTitle",
        _TEXT_FIELD.format(f="f[4]") + " AS originalTitle",
        _INT_VALUE.format(f="f[5]") + " AS isAdult",
        _INT_VALUE.format(f="f[6]") + " AS startYear",
        _INT_VALUE.format(f="f[7]") + " AS endYear",
        _INT_VALUE.format(f="f[8]") + " AS runtimeMinutes",
        _LIST_FIELD.format(f="f[9]") + " AS genres",
    ]
)
_TITLE_RATINGS_COLUMNS = "f[1] AS tconst, CAST(f[2] AS FLOAT) AS averageRating, CAST(f[3] AS INTEGER) AS numVotes"
_TITLE_CREW_COLUMNS = ", ".join(
    ["f[1] AS tconst", _LIST_FIELD.format(f="f[2]") + " AS directors", _LIST_FIELD.format(f="f[3]") + " AS writers"]
)
_NAME_BASICS_COLUMNS = ", ".join(
    [
        "f[1] AS nconst",
        _TEXT_FIELD.format(f="f[2]") + " AS primaryName",
        _INT_VALUE.format(f="f[3]") + " AS birthYear",
        _INT_VALUE.format(f="f[4]") + " AS deathYear",
        _LIST_FIELD.format(f="f[5]") + " AS primaryProfession",
        _LIST_FIELD.format(f="f[6]") + " AS knownForTitles",
    ]
)
_FIRST_DROP = "TIMESTAMPTZ '2026-12-01 04:00:00+00'"

LOAD_TITLE_BASICS_SQL = DUMP_JUDGE_SQL_PREFIX + f"""
SELECT {_TITLE_BASICS_COLUMNS} FROM j WHERE file = 'title.basics.tsv' AND drop_time = {_FIRST_DROP}
"""

LOAD_TITLE_RATINGS_SQL = DUMP_JUDGE_SQL_PREFIX + f"""
SELECT {_TITLE_RATINGS_COLUMNS} FROM j WHERE file = 'title.ratings.tsv' AND drop_time = {_FIRST_DROP}
"""

LOAD_TITLE_CREW_SQL = DUMP_JUDGE_SQL_PREFIX + f"""
SELECT {_TITLE_CREW_COLUMNS} FROM j WHERE file = 'title.crew.tsv' AND drop_time = {_FIRST_DROP}
"""

LOAD_NAME_BASICS_SQL = DUMP_JUDGE_SQL_PREFIX + f"""
SELECT {_NAME_BASICS_COLUMNS} FROM j WHERE file = 'name.basics.tsv' AND drop_time = {_FIRST_DROP}
"""

LOAD_TITLE_CREW_QUARANTINED_SQL = DUMP_JUDGE_SQL_PREFIX + f"""
SELECT {_TITLE_CREW_COLUMNS}, drop_time, line_no, line_id
FROM j WHERE file = 'title.crew.tsv' AND line_no <> 0 AND failure IS NULL
"""

LOAD_NAME_BASICS_QUARANTINED_SQL = DUMP_JUDGE_SQL_PREFIX + f"""
SELECT {_NAME_BASICS_COLUMNS}, drop_time, line_no, line_id
FROM j WHERE file = 'name.basics.tsv' AND line_no <> 0 AND failure IS NULL
"""

MERGE_TITLE_DROPS_SQL = DUMP_JUDGE_SQL_PREFIX + f""",
u AS (
  SELECT {_TITLE_BASICS_COLUMNS}, drop_time AS updated_at
  FROM j WHERE file = 'title.basics.tsv' AND line_no <> 0 AND failure IS NULL
  QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY drop_time DESC, line_no DESC) = 1)
SELECT *, CAST(NULL AS TIMESTAMPTZ) AS updated_at
FROM title_basics WHERE tconst NOT IN (SELECT tconst FROM u)
UNION ALL
SELECT * FROM u
"""

RATING_CHANGES_PER_DROP_SQL = DUMP_JUDGE_SQL_PREFIX + """,
r AS (
  SELECT f[1] AS tconst, CAST(f[2] AS FLOAT) AS averageRating, CAST(f[3] AS INTEGER) AS numVotes, drop_time
  FROM j WHERE file = 'title.ratings.tsv' AND line_no <> 0 AND failure IS NULL
  QUALIFY row_number() OVER (PARTITION BY f[1], drop_time ORDER BY line_no DESC) = 1)
SELECT tconst, drop_time, averageRating, numVotes,
       lag(averageRating) OVER w AS previous_rating, lag(numVotes) OVER w AS previous_votes,
       CAST(numVotes AS BIGINT) - lag(numVotes) OVER w AS vote_change
FROM r WINDOW w AS (PARTITION BY tconst ORDER BY drop_time)
"""
