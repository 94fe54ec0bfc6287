"""Profile reports over titles, crews and people.

Distinct counts are computed in two hash aggregations (first per group and
member, then per group) instead of ``count(DISTINCT ...)`` next to other
aggregates, which Spark would run by expanding every row once per distinct
aggregate. The first step also spreads a hot group (a prolific person, a
title named in a tenth of all known-for lists) over many tasks, because it is
keyed by the group and the member together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetab.functions.text import decade_start
from cinetab.operators.relational import (
    crew_credits,
    filter_title_type,
    filter_year_range,
    tasks_for,
)

RECENT_YEARS = (2010, 2021)
PEOPLE_PER_TASK = 100_000


def titles_per_crew_member(crew: DataFrame) -> DataFrame:
    """Per person string in any crew list: distinct titles directed, written,
    and either. Repeated rows and elements count once."""
    per_title = crew_credits(crew).groupBy("nconst", "tconst").agg(
        F.max("directed").alias("directed"), F.max("written").alias("written")
    )
    return per_title.groupBy("nconst").agg(
        F.sum("directed").cast("long").alias("directed"),
        F.sum("written").cast("long").alias("written"),
        F.count(F.lit(1)).alias("titles"),
    )


TITLES_PER_CREW_MEMBER_SQL = """
WITH c AS (
  SELECT tconst, unnest(directors) AS nconst, 1 AS d, 0 AS w FROM title_crew WHERE directors IS NOT NULL
  UNION ALL
  SELECT tconst, unnest(writers) AS nconst, 0 AS d, 1 AS w FROM title_crew WHERE writers IS NOT NULL)
SELECT nconst, count(DISTINCT CASE WHEN d = 1 THEN tconst END) AS directed,
       count(DISTINCT CASE WHEN w = 1 THEN tconst END) AS written,
       count(DISTINCT tconst) AS titles
FROM c GROUP BY nconst
"""


def crew_with_recent_movies(
    crew: DataFrame,
    titles: DataFrame,
    *,
    years: tuple[int, int] = RECENT_YEARS,
    min_titles: int = 2,
    title_type: str = "movie",
) -> DataFrame:
    """Directors and writers credited on at least ``min_titles`` distinct
    movies of the year range, with distinct counts per role.

    Crew rows are semi-joined with the qualifying keys before their lists are
    exploded, so only credits of qualifying titles are shuffled.
    """
    qualifying = filter_year_range(filter_title_type(titles, title_type), *years).select("tconst")
    credited = crew_credits(crew.join(qualifying, "tconst", "left_semi"))
    per_title = credited.groupBy("nconst", "tconst").agg(
        F.max("directed").alias("directed"), F.max("written").alias("written")
    )
    counts = per_title.groupBy("nconst").agg(
        F.count(F.lit(1)).alias("title_count"),
        F.sum("directed").cast("long").alias("directed"),
        F.sum("written").cast("long").alias("written"),
    )
    return counts.where(F.col("title_count") >= min_titles)


CREW_WITH_RECENT_MOVIES_SQL = """
WITH q AS (SELECT DISTINCT tconst FROM title_basics
           WHERE titleType = 'movie' AND startYear BETWEEN 2010 AND 2021),
c AS (
  SELECT tconst, unnest(directors) AS nconst, 1 AS d, 0 AS w FROM title_crew WHERE directors IS NOT NULL
  UNION ALL
  SELECT tconst, unnest(writers) AS nconst, 0 AS d, 1 AS w FROM title_crew WHERE writers IS NOT NULL)
SELECT nconst, count(DISTINCT c.tconst) AS title_count,
       count(DISTINCT CASE WHEN d = 1 THEN c.tconst END) AS directed,
       count(DISTINCT CASE WHEN w = 1 THEN c.tconst END) AS written
FROM c JOIN q ON c.tconst = q.tconst
GROUP BY nconst HAVING count(DISTINCT c.tconst) >= 2
"""


def known_for_links(people: DataFrame) -> DataFrame:
    """Distinct (nconst, tconst) pairs from the known-for lists."""
    return people.select("nconst", F.explode("knownForTitles").alias("tconst")).distinct()


def known_for_title_popularity(people: DataFrame, titles: DataFrame) -> DataFrame:
    """Per string named in any known-for list: distinct people listing it and
    whether some title row has exactly that key.

    The people count is unique per key before the catalogue lookup, so the
    lookup join is free of the hot key's skew.
    """
    popularity = known_for_links(people).groupBy("tconst").agg(F.count(F.lit(1)).alias("people"))
    catalogue = titles.select("tconst").distinct().withColumn("_present", F.lit(True))
    return popularity.join(catalogue, "tconst", "left").select(
        "tconst", "people", F.coalesce("_present", F.lit(False)).alias("in_catalogue")
    )


KNOWN_FOR_TITLE_POPULARITY_SQL = """
WITH k AS (SELECT DISTINCT nconst, unnest(knownForTitles) AS tconst FROM name_basics)
SELECT k.tconst, count(DISTINCT k.nconst) AS people,
       bool_or(t.tconst IS NOT NULL) AS in_catalogue
FROM k LEFT JOIN (SELECT DISTINCT tconst FROM title_basics) t ON k.tconst = t.tconst
GROUP BY k.tconst
"""


def title_type_year_counts(titles: DataFrame) -> DataFrame:
    """Per (titleType, startYear), nulls included: distinct keys and rows."""
    per_key = titles.groupBy("titleType", "startYear", "tconst").agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("titleType", "startYear").agg(
        F.count(F.lit(1)).alias("titles"), F.sum("n").cast("long").alias("rows")
    )


TITLE_TYPE_YEAR_COUNTS_SQL = """
SELECT titleType, startYear, count(DISTINCT tconst) AS titles, count(*) AS rows
FROM title_basics GROUP BY titleType, startYear
"""


def profession_counts(people: DataFrame) -> DataFrame:
    """Distinct people listing each profession string."""
    links = people.select("nconst", F.explode("primaryProfession").alias("profession")).distinct()
    return links.groupBy("profession").agg(F.count(F.lit(1)).alias("people"))


PROFESSION_COUNTS_SQL = """
SELECT profession, count(DISTINCT nconst) AS people
FROM (SELECT nconst, unnest(primaryProfession) AS profession FROM name_basics)
GROUP BY profession
"""


def people_known_for_by_decade(people: DataFrame, titles: DataFrame) -> DataFrame:
    """Per (person, decade): distinct known-for titles released that decade.

    A key whose title rows disagree on the year counts in each decade. Raw
    elements are joined with raw title rows (both plain shuffles, so a hot
    title's partition can be split). Repeats are folded after a shuffle of
    their own: folding within the join's partitions would keep them whole.
    That shuffle's tasks are as many as the people need, since these rows
    take many times their shuffled size in memory.
    """
    elements = people.select("nconst", F.explode("knownForTitles").alias("tconst"))
    decades = titles.where(F.col("startYear").isNotNull()).select(
        "tconst", decade_start("startYear").alias("decade")
    )
    linked = elements.join(decades, "tconst").select("nconst", "decade", "tconst")
    linked = linked.repartition(tasks_for(people, people.count(), PEOPLE_PER_TASK), "nconst", "decade").distinct()
    return linked.groupBy("nconst", "decade").agg(F.count(F.lit(1)).alias("titles"))


PEOPLE_KNOWN_FOR_BY_DECADE_SQL = """
WITH k AS (SELECT DISTINCT nconst, unnest(knownForTitles) AS tconst FROM name_basics),
d AS (SELECT DISTINCT tconst, CAST(startYear // 10 * 10 AS INTEGER) AS decade
      FROM title_basics WHERE startYear IS NOT NULL)
SELECT k.nconst, d.decade, count(DISTINCT k.tconst) AS titles
FROM k JOIN d ON k.tconst = d.tconst
GROUP BY k.nconst, d.decade
"""


def genre_pair_counts(titles: DataFrame) -> DataFrame:
    """Distinct titles carrying each unordered pair of different genres.

    A title's genre set is the union of the lists on all its rows, built
    with a set aggregate: partial aggregation dedupes genres map-side, so a
    title repeated on a large share of rows sends at most one set per task,
    bounded by the genre vocabulary, not by its row count. Pairs are formed
    inside each sorted set with array functions and counted with partial
    aggregation.
    """
    title_genres = titles.select("tconst", F.explode("genres").alias("genre"))
    sets = title_genres.groupBy("tconst").agg(F.array_sort(F.collect_set("genre")).alias("g"))
    pairs = sets.select(
        F.explode(
            F.flatten(
                F.transform(
                    "g",
                    lambda a, i: F.transform(
                        F.slice("g", i + 2, F.size("g")),
                        lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")),
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b")).agg(
        F.count(F.lit(1)).alias("titles")
    )


GENRE_PAIR_COUNTS_SQL = """
WITH g AS (SELECT DISTINCT tconst, unnest(genres) AS genre FROM title_basics WHERE genres IS NOT NULL)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS titles
FROM g a JOIN g b ON a.tconst = b.tconst AND a.genre < b.genre
GROUP BY a.genre, b.genre
"""
