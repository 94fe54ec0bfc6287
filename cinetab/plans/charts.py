"""Charts built on one rating per title: the best movies, the seasons of every
series, and the complete record behind a title's page.

Every table is reduced to one row per key before it is joined, with partial
aggregation, so repeated rows change nothing and a hot key costs one row per
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetab.operators.relational import crew_credits, filter_title_type

CHART_PLACES = 250
CHART_MIN_VOTES = 25_000
ACTING = ("actor", "actress")


def one_rating_per_title(ratings: DataFrame) -> DataFrame:
    """(tconst, rating, votes): the rating row with the most votes, the higher
    rating on ties; NaN and infinite ratings never count."""
    finite = ratings.where(F.abs("averageRating") < float("inf"))
    best = F.max(F.struct("numVotes", "averageRating")).alias("best")
    return finite.groupBy("tconst").agg(best).select(
        "tconst", F.col("best.averageRating").alias("rating"), F.col("best.numVotes").alias("votes")
    )


def top_250_movies(
    titles: DataFrame, ratings: DataFrame, *, places: int = CHART_PLACES, min_votes: int = CHART_MIN_VOTES
) -> DataFrame:
    """The ``places`` best movies by a score that few votes pull to the mean.

    With R the movie's rating, v its votes, m ``min_votes`` and C the mean
    rating of all rated movies, the score is (v*R + m*C) / (v + m). Movies
    with fewer than m votes count for C but get no place. Ties go to more
    votes, then to the smaller key. Only the chart itself, ``places`` rows, is
    broadcast.
    """
    movies = filter_title_type(titles).select("tconst").distinct()
    rated = one_rating_per_title(ratings).join(movies, "tconst", "left_semi")
    overall = rated.agg(F.avg("rating").alias("mean")).scalar()
    rating, votes = F.col("rating").cast("double"), F.col("votes").cast("double")
    chart = (
        rated.where(F.col("votes") >= min_votes)
        .withColumn("score", (votes * rating + min_votes * overall) / (votes + min_votes))
        .orderBy(F.desc("score"), F.desc("votes"), "tconst")
        .limit(places)
    )
    place = F.row_number().over(Window.orderBy(F.desc("score"), F.desc("votes"), "tconst"))
    named = titles.select("tconst", "primaryTitle").join(F.broadcast(chart.withColumn("position", place)), "tconst")
    return named.groupBy("position", "tconst").agg(
        F.min("primaryTitle").alias("title"), *[F.first(c).alias(c) for c in ("rating", "votes", "score")]
    )


ONE_RATING_SQL = """
rated AS (
  SELECT tconst, averageRating AS rating, numVotes AS votes FROM title_ratings
  WHERE isfinite(averageRating)
  QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY numVotes DESC, averageRating DESC) = 1)"""

TOP_250_MOVIES_SQL = f"""
WITH {ONE_RATING_SQL},
movies AS (SELECT * FROM rated WHERE tconst IN (SELECT tconst FROM title_basics WHERE titleType = 'movie')),
scored AS (
  SELECT *, (votes * CAST(rating AS DOUBLE) + 25000 * (SELECT avg(CAST(rating AS DOUBLE)) FROM movies))
            / (votes + 25000) AS score
  FROM movies WHERE votes >= 25000)
SELECT CAST(row_number() OVER (ORDER BY score DESC, votes DESC, tconst) AS INTEGER) AS position, tconst,
       (SELECT min(primaryTitle) FROM title_basics b WHERE b.tconst = s.tconst) AS title, rating, votes, score
FROM scored s ORDER BY position LIMIT 250
"""


def series_season_ratings(episodes: DataFrame, titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per series and season: episodes, rated episodes, their mean rating, the
    best episode, and the change from the nearest lower season with a mean.

    The best episode has the highest rating, the smallest key on ties. The
    title is null for a series that has no title row. The window holds one
    row per season of a series.
    """
    listed = episodes.where(F.col("seasonNumber").isNotNull()).select(
        F.col("parentTconst").alias("series"), F.col("seasonNumber").alias("season"), "tconst"
    )
    rated = listed.distinct().join(one_rating_per_title(ratings), "tconst", "left")
    best_first = F.when(F.col("rating").isNotNull(), F.struct(-F.col("rating"), F.col("tconst").alias("episode")))
    seasons = rated.groupBy("series", "season").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.count("rating").alias("rated_episodes"),
        F.avg("rating").alias("mean_rating"),
        F.min(best_first)["episode"].alias("best_episode"),
    )
    before = Window.partitionBy("series").orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    change = F.col("mean_rating") - F.last("mean_rating", ignorenulls=True).over(before)
    names = titles.groupBy(F.col("tconst").alias("series")).agg(F.min("primaryTitle").alias("title"))
    return seasons.withColumn("rating_change", change).join(names, "series", "left").select(
        "series", "season", "title", "episodes", "rated_episodes", "mean_rating", "best_episode", "rating_change"
    )


SERIES_SEASON_RATINGS_SQL = f"""
WITH {ONE_RATING_SQL},
e AS (SELECT DISTINCT parentTconst AS series, seasonNumber AS season, tconst
      FROM title_episode WHERE seasonNumber IS NOT NULL),
s AS (
  SELECT series, season, count(*) AS episodes, count(rating) AS rated_episodes,
         avg(CAST(rating AS DOUBLE)) AS mean_rating,
         first(tconst ORDER BY rating DESC, tconst) FILTER (WHERE rating IS NOT NULL) AS best_episode
  FROM e LEFT JOIN rated USING (tconst) GROUP BY series, season)
SELECT series, season, (SELECT min(primaryTitle) FROM title_basics b WHERE b.tconst = s.series) AS title,
       episodes, rated_episodes, mean_rating, best_episode,
       mean_rating - last_value(mean_rating IGNORE NULLS) OVER (
         PARTITION BY series ORDER BY season ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS rating_change
FROM s
"""


def acting_roles(principals: DataFrame) -> DataFrame:
    """(tconst, nconst) of every row of an actor or actress, repeats included."""
    return principals.where(F.col("category").isin(*ACTING)).select("tconst", "nconst")


def _people_of_titles(crew: DataFrame, principals: DataFrame, people: DataFrame) -> DataFrame:
    """(tconst, directors, writers, actors): lists of (nconst, name) by key.

    Credits meet the people table as it is, and repeats go afterwards: both
    inputs of the join are then plain shuffles, of which adaptive execution
    splits the partition of a very busy person.
    """
    no, yes = F.lit(0), F.lit(1)
    credits = crew_credits(crew).withColumn("acted", no).unionByName(
        acting_roles(principals).select(
            "tconst", "nconst", no.alias("directed"), no.alias("written"), yes.alias("acted")
        )
    )
    named = credits.join(people.select("nconst", F.col("primaryName").alias("name")), "nconst", "left")
    each = named.repartition("tconst").groupBy("tconst", "nconst").agg(
        F.min("name").alias("name"), *[F.max(c).alias(c) for c in ("directed", "written", "acted")]
    )

    def listed(role: str, name: str):
        return F.array_sort(F.collect_list(F.when(F.col(role) == 1, F.struct("nconst", "name")))).alias(name)

    return each.groupBy("tconst").agg(
        listed("directed", "directors"), listed("written", "writers"), listed("acted", "actors")
    )


def title_pages(
    titles: DataFrame, ratings: DataFrame, crew: DataFrame, principals: DataFrame, episodes: DataFrame, people: DataFrame
) -> DataFrame:
    """One complete record per title key.

    Repeated title rows give their smallest non-null values and all their
    genres. Lists are distinct and ascending, and empty where there is
    nothing to list; a person without a name has a null one.
    """
    details = titles.groupBy("tconst").agg(
        F.min("primaryTitle").alias("title"),
        *[F.min(c).alias(c) for c in ("titleType", "startYear", "runtimeMinutes")],
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("genres")))).alias("genres"),
    )
    counts = episodes.select(F.col("parentTconst").alias("series"), "tconst").distinct().groupBy(
        F.col("series").alias("tconst")
    ).agg(F.count(F.lit(1)).alias("episodes"))
    pages = (
        details.join(one_rating_per_title(ratings), "tconst", "left")
        .join(_people_of_titles(crew, principals, people), "tconst", "left")
        .join(counts, "tconst", "left")
    )
    people_lists = [F.coalesce(c, F.array().cast("array<struct<nconst:string,name:string>>")).alias(c)
                    for c in ("directors", "writers", "actors")]
    return pages.select(
        "tconst", "title", "titleType", "startYear", "runtimeMinutes", "genres", "rating", "votes",
        *people_lists, F.coalesce("episodes", F.lit(0)).cast("long").alias("episodes"),
    )
