"""Keeping the catalogue current: one run that brings all four tables up to
date, and the history of every title record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetab.operators.relational import crew_credits
from cinetab.plans import ingest
from cinetab.plans.charts import title_pages
from cinetab.schemas import FILE_OF_TABLE, TABLE_KEYS
from cinetab.session import computed_once
from cinetab.sources.versions import current_path, replace_table, replace_tables

SUMMARY_SCHEMA = (
    "table_name string, base_rows long, new_keys long, updated_keys long, final_rows long, invalid_lines long"
)


def refresh_catalogue(base: dict[str, DataFrame], dump: DataFrame, path: str) -> DataFrame:
    """Apply the valid lines of every drop to the ``base`` tables.

    The four tables and one quarantine per table (``<table>_quarantine``, with
    the reason of each line) are written as one version under ``path``: a run
    that fails leaves the earlier version current, and a rerun gives the same
    tables. A key with updates ends as one row, the newest; other keys keep
    their rows. Returns what changed, one row per table.
    """
    spark = dump.sparkSession
    updates, outputs = {}, {}
    for table, key in TABLE_KEYS.items():
        columns = ingest.field_names(FILE_OF_TABLE[table])
        judged = computed_once(ingest.judge_drops(dump, table), f"{table}-judged")
        newest = ingest.latest_updates(ingest.valid_rows(judged, table), key, columns[1:])
        updates[table] = computed_once(newest.select(*columns), f"{table}-updates")
        kept = base[table].join(updates[table].select(key), key, "left_anti")
        outputs[table] = kept.select(*columns).unionByName(updates[table])
        outputs[f"{table}_quarantine"] = ingest.quarantined_rows(judged)
    version = replace_tables(outputs, path)

    summary = []
    for table, key in TABLE_KEYS.items():
        updated = updates[table].join(base[table].select(key), key, "left_semi").count()
        written, set_aside = (spark.read.parquet(f"{version}/{t}").count() for t in (table, f"{table}_quarantine"))
        summary.append((table, base[table].count(), updates[table].count() - updated, updated, written, set_aside))
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)


def title_page_updates(
    base: dict[str, DataFrame], principals: DataFrame, episodes: DataFrame, dump: DataFrame, path: str
) -> DataFrame:
    """The title pages that the drops create (``change`` is 'new') or change ('changed'), with their new content.

    The tables are brought up to date under ``path``/catalogue. Only titles
    that an update may touch get a new page: those whose own record, rating or
    crew was published, and those of published people. The pages of all titles
    are then written as a new version of ``path``/title_pages; both follow from
    the given tables alone, so a rerun after a stop gives the same.
    """
    spark = dump.sparkSession

    def pages(tables: dict[str, DataFrame], only: DataFrame | None = None) -> DataFrame:
        of = lambda df: df if only is None else df.join(only, "tconst", "left_semi")
        title, rating, crew = (of(tables[t]) for t in ("title_basics", "title_ratings", "title_crew"))
        own = episodes if only is None else episodes.join(only.withColumnRenamed("tconst", "parentTconst"), "parentTconst", "left_semi")
        return title_pages(title, rating, crew, of(principals), own, tables["name_basics"])

    refresh_catalogue(base, dump, f"{path}/catalogue")
    version = current_path(spark, f"{path}/catalogue")
    after = {t: spark.read.schema(base[t].schema).parquet(f"{version}/{t}") for t in TABLE_KEYS}
    published = {t: ingest.load_quarantined(dump, t).select(TABLE_KEYS[t]).distinct() for t in TABLE_KEYS}
    credits = [crew_credits(t["title_crew"]).select("tconst", "nconst") for t in (base, after)]
    of_people = credits[0].unionByName(credits[1]).unionByName(principals.select("tconst", "nconst"))
    touched = of_people.join(published["name_basics"], "nconst", "left_semi").select("tconst")
    for table in ("title_basics", "title_ratings", "title_crew"):
        touched = touched.unionByName(published[table])
    touched = computed_once(touched.distinct(), "touched-titles")
    new = pages(after, touched)

    # Marked while they are made, the pages of all other titles never move again.
    names = new.columns
    marked = pages(base).join(touched.withColumn("touched", F.lit(True)), "tconst", "left")
    marked = computed_once(marked.withColumn("touched", F.coalesce("touched", F.lit(False))), "pages-before")
    before, others = (marked.where(F.col("touched") == t).select(names) for t in (True, False))
    old = before.select(F.col("tconst").alias("_key"), F.struct(*names).alias("_page"))
    both = new.join(old, F.col("tconst") == F.col("_key"), "left").where(~F.struct(*names).eqNullSafe(F.col("_page")))
    change = F.when(F.col("_key").isNull(), "new").otherwise("changed").alias("change")
    updates = computed_once(both.select("tconst", change, *names[1:]), "page-updates")
    kept = before.join(updates.select("tconst"), "tconst", "left_anti")
    replace_table(others.unionByName(kept).unionByName(updates.drop("change")), f"{path}/title_pages")
    return updates


def _summary_sql(table: str, valid_lines: str) -> str:
    key = TABLE_KEYS[table]
    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS base_rows,
       count(*) FILTER (WHERE NOT known) AS new_keys, count(*) FILTER (WHERE known) AS updated_keys,
       count(*) + (SELECT count(*) FROM {table} WHERE {key} NOT IN (SELECT {key} FROM ({valid_lines}))) AS final_rows,
       (SELECT count(*) FROM dump_lines WHERE file = '{FILE_OF_TABLE[table]}' AND line_no <> 0)
         - (SELECT count(*) FROM ({valid_lines})) AS invalid_lines
FROM (SELECT DISTINCT {key}, {key} IN (SELECT {key} FROM {table}) AS known FROM ({valid_lines}))
"""


REFRESH_CATALOGUE_SQL = "UNION ALL".join(
    [
        _summary_sql("title_basics", ingest.LOAD_TITLE_BASICS_QUARANTINED_SQL),
        _summary_sql("title_ratings", ingest.LOAD_TITLE_RATINGS_QUARANTINED_SQL),
        _summary_sql("title_crew", ingest.LOAD_TITLE_CREW_QUARANTINED_SQL),
        _summary_sql("name_basics", ingest.LOAD_NAME_BASICS_QUARANTINED_SQL),
    ]
)


def title_record_history(dump: DataFrame) -> DataFrame:
    """Every published version of each title record, with the time from
    ``valid_from`` until ``valid_to`` in which it held (null: still current).

    A drop's record of a title is its line with the highest number. A record
    equal to the one before starts no new version, and a drop without the
    title changes nothing. The window holds one row per drop of a title.
    """
    record = F.struct(*ingest.field_names("title.basics.tsv"))
    per_drop = ingest.load_quarantined(dump, "title_basics").groupBy("tconst", "drop_time").agg(
        F.max_by(record, F.struct("line_no", "line_id")).alias("record")
    )
    in_time = Window.partitionBy("tconst").orderBy("drop_time")
    versions = per_drop.withColumn("before", F.lag("record").over(in_time)).where(
        ~F.col("record").eqNullSafe(F.col("before"))
    )
    until = F.lead("drop_time").over(in_time)
    return versions.withColumn("valid_to", until).select("record.*", F.col("drop_time").alias("valid_from"), "valid_to")


TITLE_RECORD_HISTORY_SQL = f"""
WITH v AS ({ingest.LOAD_TITLE_BASICS_QUARANTINED_SQL}),
r AS (
  SELECT * EXCLUDE (line_no, line_id),
         row(titleType, primaryTitle, originalTitle, isAdult, startYear, endYear, runtimeMinutes, genres) AS record
  FROM v QUALIFY row_number() OVER (PARTITION BY tconst, drop_time ORDER BY line_no DESC, line_id DESC) = 1),
c AS (SELECT *, lag(record) OVER (PARTITION BY tconst ORDER BY drop_time) AS before FROM r),
d AS (SELECT * EXCLUDE (record, before) FROM c WHERE record IS DISTINCT FROM before)
SELECT * EXCLUDE (drop_time), drop_time AS valid_from,
       lead(drop_time) OVER (PARTITION BY tconst ORDER BY drop_time) AS valid_to
FROM d
"""
