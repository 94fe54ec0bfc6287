"""What each person made and how it was received, and one key for people who were entered twice.

People with very many credits are reduced in part before every shuffle, and a
filmography is numbered year by year, so none of them is one task's work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetab.operators.graph import connected_components
from cinetab.operators.relational import crew_credits, filter_title_type
from cinetab.plans.charts import CHART_MIN_VOTES, ONE_RATING_SQL, one_rating_per_title
from cinetab.plans.relations import likely_duplicate_people
from cinetab.session import computed_once
from cinetab.sources.versions import replace_tables


NO_YEAR = 2**40


def _present(items: Column) -> Column:
    """The elements of a list that are not null; none for a missing list."""
    return F.array_compact(F.coalesce(items, F.array().cast("array<string>")))


def _names(people: DataFrame) -> DataFrame:
    return people.groupBy("nconst").agg(F.min("primaryName").alias("name"))


def director_scores(
    crew: DataFrame, titles: DataFrame, ratings: DataFrame, people: DataFrame, *, pull_votes: int = CHART_MIN_VOTES
) -> DataFrame:
    """One row per director of a rated movie: how well the movies are received.

    The score is the mean rating of the person's movies weighted by votes,
    joined by ``pull_votes`` votes for the mean rating of all movies. The best
    movie has the highest rating, more votes on ties, then the smallest key.
    """
    movies = filter_title_type(titles).select("tconst").distinct()
    rated = computed_once(one_rating_per_title(ratings).join(movies, "tconst", "left_semi"), "rated-movies")
    overall = rated.agg(F.avg("rating")).scalar()
    years = titles.groupBy("tconst").agg(F.min("startYear").alias("first_year"), F.max("startYear").alias("last_year"))
    directed = crew_credits(crew).where("directed = 1 AND nconst IS NOT NULL").select("tconst", "nconst").distinct()
    rating, votes = F.col("rating").cast("double"), F.col("votes")
    each = directed.join(rated.join(years, "tconst", "left"), "tconst").groupBy("nconst").agg(
        F.sum(votes * rating).alias("points"),
        F.count(F.lit(1)).alias("movies"),
        F.sum(votes).alias("votes"),
        F.min(F.struct(-rating, -votes, F.col("tconst").alias("tconst")))["tconst"].alias("best_movie"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    )
    score = (F.col("points") + pull_votes * overall) / (F.col("votes") + pull_votes)
    return each.withColumn("score", score).join(_names(people), "nconst", "left").select(
        "nconst", "name", "score", "movies", "votes", "best_movie", "first_year", "last_year"
    )


DIRECTOR_SCORES_SQL = f"""
WITH {ONE_RATING_SQL},
m AS (SELECT * FROM rated WHERE tconst IN (SELECT tconst FROM title_basics WHERE titleType = 'movie')),
y AS (SELECT tconst, min(startYear) AS a, max(startYear) AS z FROM title_basics GROUP BY tconst),
d AS (SELECT DISTINCT tconst, unnest(directors) AS nconst FROM title_crew)
SELECT nconst, (SELECT min(primaryName) FROM name_basics n WHERE n.nconst = d.nconst) AS name,
       (sum(votes * CAST(rating AS DOUBLE)) + 25000 * (SELECT avg(CAST(rating AS DOUBLE)) FROM m)) / (sum(votes) + 25000) AS score,
       count(*) AS movies, CAST(sum(votes) AS BIGINT) AS votes,
       first(tconst ORDER BY rating DESC, votes DESC, tconst) AS best_movie, min(a) AS first_year, max(z) AS last_year
FROM d JOIN m USING (tconst) LEFT JOIN y USING (tconst) WHERE nconst IS NOT NULL GROUP BY nconst
"""


def filmographies(
    principals: DataFrame, crew: DataFrame, titles: DataFrame, ratings: DataFrame, people: DataFrame
) -> DataFrame:
    """Each title of each person once, newest first, with all roles and characters the person had in it.

    Titles without a year come last; within a year titles go by key.
    """
    none = F.array().cast("array<string>")
    cast = principals.select("tconst", "nconst", "category", "characters")
    role = F.when(F.col("directed") == 1, "director").otherwise("writer")
    credits = cast.unionByName(crew_credits(crew).select("tconst", "nconst", role.alias("category"), none.alias("characters")))
    # Most people have one credit in a title, so reducing before the shuffle would only sort all credits once more.
    # Dealt by title, the credits meet the titles where they are.
    worked = credits.where("nconst IS NOT NULL").repartition("tconst").groupBy("tconst", "nconst").agg(
        F.collect_set(F.struct("category", "characters")).alias("parts")
    )
    details = titles.groupBy("tconst").agg(F.min("primaryTitle").alias("title"), F.min("startYear").alias("year"))
    rating = one_rating_per_title(ratings).select("tconst", "rating")
    worked = worked.join(details.join(rating, "tconst", "full"), "tconst", "left").select(
        "nconst", "tconst", "title", "year", "rating",
        F.array_sort(F.array_compact(F.array_distinct("parts.category"))).alias("roles"),
        F.array_sort(F.array_distinct(F.flatten(F.transform("parts.characters", _present)))).alias("characters"),
        # Later years first, no year last; never null, so that it can be a join key.
        F.coalesce(-F.col("year").cast("long"), F.lit(NO_YEAR)).alias("age"),
    )
    worked = computed_once(worked, "filmography-titles")

    # A place is the number of titles in later years, and the place within the year.
    later = Window.partitionBy("nconst").orderBy("age").rowsBetween(Window.unboundedPreceding, -1)
    years = worked.select("nconst", "age").repartition("nconst").groupBy("nconst", "age").agg(F.count(F.lit(1)).alias("n"))
    years = years.select("nconst", "age", F.coalesce(F.sum("n").over(later), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("nconst", "age").orderBy("tconst"))
    placed = worked.withColumn("within", within).join(years.join(_names(people), "nconst", "left"), ["nconst", "age"])
    return placed.select(
        "nconst", (F.col("before") + F.col("within")).cast("int").alias("position"), "name", "tconst", "title", "year", "rating", "roles", "characters"
    )


FILMOGRAPHIES_SQL = f"""
WITH {ONE_RATING_SQL},
c AS (
  SELECT tconst, nconst, category, characters FROM title_principals
  UNION ALL SELECT tconst, unnest(directors), 'director', [] FROM title_crew
  UNION ALL SELECT tconst, unnest(writers), 'writer', [] FROM title_crew),
w AS (
  SELECT nconst, tconst, coalesce(list_sort(list(DISTINCT category) FILTER (WHERE category IS NOT NULL)), []) AS roles,
         list_sort(list_distinct(coalesce(flatten(list(characters) FILTER (WHERE characters IS NOT NULL)), []))) AS characters
  FROM c WHERE nconst IS NOT NULL GROUP BY ALL),
t AS (SELECT tconst, min(primaryTitle) AS title, min(startYear) AS year FROM title_basics GROUP BY tconst),
n AS (SELECT nconst, min(primaryName) AS name FROM name_basics GROUP BY nconst)
SELECT nconst, CAST(row_number() OVER (PARTITION BY nconst ORDER BY year DESC NULLS LAST, tconst) AS INTEGER) AS position,
       name, tconst, title, year, rating, roles, characters
FROM w LEFT JOIN t USING (tconst) LEFT JOIN rated USING (tconst) LEFT JOIN n USING (nconst)
"""


def retired_keys(people: DataFrame) -> DataFrame:
    """(nconst, kept_nconst): people entered under several keys, however long the chain that links these;
    the smallest key is kept."""
    groups = likely_duplicate_people(people).select(F.explode("people").alias("nconst"), F.col("people")[0].alias("entry"))
    found = connected_components(groups, "nconst", "entry")
    return found.where("nconst != component").select("nconst", F.col("component").alias("kept_nconst"))


def _with_kept_keys(lists: DataFrame, column: str, retired: DataFrame) -> DataFrame:
    """``lists`` with retired keys replaced in an array column; order, repeats and nulls stay.

    Only distinct lists that name a retired key are taken apart.
    """
    distinct = lists.select(F.col(column).alias("old")).distinct()
    named = distinct.select("old", F.explode("old").alias("nconst")).join(retired, "nconst", "left_semi").select("old").distinct()
    parts = named.select("old", F.posexplode("old").alias("at", "nconst")).join(retired, "nconst", "left")
    part = F.struct("at", F.coalesce("kept_nconst", "nconst").alias("key"))
    new = parts.groupBy("old").agg(F.transform(F.array_sort(F.collect_list(part)), lambda p: p["key"]).alias("new"))
    joined = lists.join(computed_once(new, f"{column}-kept"), F.col(column) == F.col("old"), "left")
    return joined.withColumn(column, F.coalesce("new", column)).select(lists.columns)


def merge_duplicate_people(people: DataFrame, crew: DataFrame, principals: DataFrame, path: str) -> DataFrame:
    """Puts one key in place of the others wherever people were entered twice.

    The updated ``name_basics``, ``title_crew`` and ``title_principals`` and
    the table ``retired_people`` are written as one version under ``path``: a
    run that fails leaves the earlier version current. No row or list element
    is dropped or moved. Returns the retired keys with the kept ones and the
    number of titles that named them.
    """
    retired = computed_once(retired_keys(people), "retired-people")

    def replaced(table: DataFrame) -> DataFrame:
        kept = table.join(retired, "nconst", "left").withColumn("nconst", F.coalesce("kept_nconst", "nconst"))
        return kept.select(table.columns)

    credits = crew_credits(crew).select("tconst", "nconst").unionByName(principals.select("tconst", "nconst"))
    titles = credits.join(retired, "nconst", "left_semi").distinct().groupBy("nconst").agg(F.count(F.lit(1)).alias("titles"))
    summary = retired.join(titles, "nconst", "left").select("nconst", "kept_nconst", F.coalesce("titles", F.lit(0)).cast("long").alias("titles"))
    tables = {
        "name_basics": replaced(people),
        "title_principals": replaced(principals),
        "title_crew": _with_kept_keys(_with_kept_keys(crew, "directors", retired), "writers", retired),
        "retired_people": summary,
    }
    return people.sparkSession.read.parquet(f"{replace_tables(tables, path)}/retired_people")
