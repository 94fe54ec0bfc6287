"""Titles offered while someone types into the catalogue's search box."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetab.functions.text import lower_spaced
from cinetab.operators.relational import tasks_for
from cinetab.session import computed_once

SUGGESTIONS = 10
TITLES_PER_TASK = 50_000


def search_suggestions(titles: DataFrame, ratings: DataFrame, *, places: int = SUGGESTIONS) -> DataFrame:
    """For each typed text the ``places`` most voted titles of which a name begins with it.

    Names are the display and the original title, in lower case with white
    space evened out. A text is left out if the one before its last character
    already shows everything it matches. The tables that say so hold only texts
    with more than ``places`` titles, and each task passes on at most ``places``
    rows of a text, so short texts that match much of the catalogue stay cheap.
    A name becomes as many rows as it has characters, so titles are dealt by
    their number and not by their size.
    """
    names = F.array_compact(F.array_distinct(F.flatten(F.collect_set(F.array(lower_spaced("primaryTitle"), lower_spaced("originalTitle"))))))
    votes = ratings.groupBy("tconst").agg(F.max("numVotes").alias("votes"))
    listed = titles.groupBy("tconst").agg(F.min("primaryTitle").alias("title"), names.alias("names")).join(votes, "tconst", "left")
    listed = computed_once(listed, "searched-titles")
    listed = listed.repartition(tasks_for(titles, listed.count(), TITLES_PER_TASK), "tconst")
    begun = F.transform(
        F.filter("names", lambda n: n != ""), lambda n: F.transform(F.sequence(F.lit(1), F.length(n)), lambda k: F.substring(n, F.lit(1), k))
    )
    typed = listed.select(F.explode(F.array_distinct(F.flatten(begun))).alias("typed"), "tconst", "title", F.coalesce("votes", F.lit(0)).alias("votes"))
    more = typed.groupBy("typed").count().where(F.col("count") > places).select(F.col("typed").alias("shorter"))
    before = F.expr("substring(typed, 1, length(typed) - 1)")
    offered = typed.withColumn("shorter", before).join(computed_once(more, "searches-with-more"), "shorter", "left_semi").drop("shorter")
    offered = typed.where(F.length("typed") == 1).unionByName(offered.select(typed.columns))
    order = Window.partitionBy("typed").orderBy(F.desc("votes"), "tconst")
    ranked = offered.withColumn("position", F.row_number().over(order)).where(F.col("position") <= places)
    return ranked.select("typed", "position", "tconst", "title", "votes")


SEARCH_SUGGESTIONS_SQL = r"""
WITH n AS (
  SELECT tconst, unnest([primaryTitle, originalTitle]) AS name FROM title_basics),
m AS (SELECT DISTINCT tconst, trim(regexp_replace(lower(name), '\s+', ' ', 'g')) AS name FROM n WHERE name IS NOT NULL),
k AS (SELECT tconst, name, unnest(range(1, length(name) + 1)) AS k FROM m),
p AS (SELECT DISTINCT tconst, substring(name, 1, k) AS typed FROM k),
c AS (SELECT typed, count(*) AS n FROM p GROUP BY typed),
t AS (SELECT tconst, min(primaryTitle) AS title FROM title_basics GROUP BY tconst),
v AS (SELECT tconst, max(numVotes) AS votes FROM title_ratings GROUP BY tconst)
SELECT typed, CAST(row_number() OVER (PARTITION BY typed ORDER BY coalesce(votes, 0) DESC, tconst) AS INTEGER) AS position,
       tconst, title, coalesce(votes, 0) AS votes
FROM p JOIN t USING (tconst) LEFT JOIN v USING (tconst)
WHERE length(typed) = 1 OR substring(typed, 1, length(typed) - 1) IN (SELECT typed FROM c WHERE n > 10)
QUALIFY position <= 10
"""
