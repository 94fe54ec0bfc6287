"""Data-quality checks over the four typed tables: repeated keys and
references that point nowhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetab.operators.relational import crew_credits, filter_title_type


def repeated_keys_of(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """(table_name, key_value, rows, distinct_rows) for keys on 2+ rows.

    Two aggregations: by every column (exact repeats collapse map-side and a
    key with many different rows is spread over tasks by the hash of whole
    rows), then by key with partial counts, so even a key holding a large
    share of the table never lands whole in one task. Grouping treats nulls
    as equal, NaN as equal to NaN, and compares lists element by element.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    counted = per_row.groupBy(key).agg(
        F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return counted.where(F.col("rows") >= 2).select(
        F.lit(table_name).alias("table_name"), F.col(key).alias("key_value"), "rows", "distinct_rows"
    )


def repeated_keys(titles: DataFrame, ratings: DataFrame, crew: DataFrame, people: DataFrame) -> DataFrame:
    parts = [
        repeated_keys_of(titles, "title_basics", "tconst"),
        repeated_keys_of(ratings, "title_ratings", "tconst"),
        repeated_keys_of(crew, "title_crew", "tconst"),
        repeated_keys_of(people, "name_basics", "nconst"),
    ]
    return reduce(DataFrame.unionByName, parts)


REPEATED_KEYS_SQL = """
SELECT 'title_basics' AS table_name, tconst AS key_value, sum(n) AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM title_basics GROUP BY ALL) GROUP BY tconst HAVING sum(n) >= 2
UNION ALL
SELECT 'title_ratings', tconst, sum(n), count(*)
FROM (SELECT *, count(*) AS n FROM title_ratings GROUP BY ALL) GROUP BY tconst HAVING sum(n) >= 2
UNION ALL
SELECT 'title_crew', tconst, sum(n), count(*)
FROM (SELECT *, count(*) AS n FROM title_crew GROUP BY ALL) GROUP BY tconst HAVING sum(n) >= 2
UNION ALL
SELECT 'name_basics', nconst, sum(n), count(*)
FROM (SELECT *, count(*) AS n FROM name_basics GROUP BY ALL) GROUP BY nconst HAVING sum(n) >= 2
"""


def dangling_known_for_titles(people: DataFrame, titles: DataFrame) -> DataFrame:
    """Distinct (nconst, tconst) known-for references to keys with no title
    row. The anti-join takes raw rows on both sides (it never multiplies),
    so a hot title's partition can be split; pairs are made distinct after a
    shuffle of their own, without which the partition would stay whole."""
    elements = people.select("nconst", F.explode("knownForTitles").alias("tconst"))
    return elements.join(titles.select("tconst"), "tconst", "left_anti").select("nconst", "tconst").repartition("nconst").distinct()


DANGLING_KNOWN_FOR_TITLES_SQL = """
SELECT DISTINCT k.nconst, k.tconst
FROM (SELECT nconst, unnest(knownForTitles) AS tconst FROM name_basics) k
WHERE NOT EXISTS (SELECT 1 FROM title_basics t WHERE t.tconst = k.tconst)
"""


def dangling_crew_people(crew: DataFrame, people: DataFrame) -> DataFrame:
    """Distinct (tconst, nconst, role) crew credits naming nobody in the
    people table; role is 'director' or 'writer'. The anti-join runs on raw
    credits and raw people keys, so a prolific person's partition can be
    split; credits are made distinct after a shuffle of their own."""
    credits = crew_credits(crew).select(
        "tconst", "nconst", F.when(F.col("directed") == 1, "director").otherwise("writer").alias("role")
    )
    dangling = credits.join(people.select("nconst"), "nconst", "left_anti").select("tconst", "nconst", "role")
    return dangling.repartition("tconst").distinct()


DANGLING_CREW_PEOPLE_SQL = """
WITH c AS (
  SELECT tconst, unnest(directors) AS nconst, 'director' AS role FROM title_crew WHERE directors IS NOT NULL
  UNION ALL
  SELECT tconst, unnest(writers) AS nconst, 'writer' AS role FROM title_crew WHERE writers IS NOT NULL)
SELECT DISTINCT tconst, nconst, role FROM c
WHERE NOT EXISTS (SELECT 1 FROM name_basics n WHERE n.nconst = c.nconst)
"""


def ratings_without_titles(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Rating rows whose key matches no title row; repeats stay."""
    return ratings.join(titles.select("tconst").distinct(), "tconst", "left_anti")


RATINGS_WITHOUT_TITLES_SQL = """
SELECT * FROM title_ratings r
WHERE NOT EXISTS (SELECT 1 FROM title_basics t WHERE t.tconst = r.tconst)
"""


def unrated_movies(titles: DataFrame, ratings: DataFrame, *, title_type: str = "movie") -> DataFrame:
    """Distinct keys of movies with no rating row at all."""
    movies = filter_title_type(titles, title_type).select("tconst").distinct()
    return movies.join(ratings.select("tconst"), "tconst", "left_anti")


UNRATED_MOVIES_SQL = """
SELECT DISTINCT tconst FROM title_basics b
WHERE titleType = 'movie' AND NOT EXISTS (SELECT 1 FROM title_ratings r WHERE r.tconst = b.tconst)
"""
