"""The four catalogue reports and their variants.

* genre runtime statistics;
* popular, highly rated movies of a year range;
* the best movie of each decade and genre;
* people known for several recent titles.

Functions take typed DataFrames and return lazy DataFrames; parameters
default to the published report settings. Where a report can be stated in
SQL, a DuckDB statement over the four tables sits beside it (``*_SQL``) and
the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetab.functions.text import decade_digit, genres_or_empty
from cinetab.operators.relational import (
    best_per_group,
    explode_genres,
    explode_known_for,
    filter_min_count,
    filter_not_null,
    filter_rating_votes,
    filter_title_type,
    filter_year_range,
    grouped_runtime_stats,
    join_on_title,
    latest_per_key,
    rating_rank_order,
)

POPULAR_YEARS = (1990, 2018)
POPULAR_MIN_RATING = 7.5
POPULAR_MIN_VOTES = 500_000
CLASSIC_YEARS = (1900, 1999)
RECENT_YEARS = (2010, 2021)
RECENT_MIN_TITLES = 2


def _check_one_century(years: tuple[int, int]) -> None:
    lo, hi = years
    if lo // 100 != hi // 100:
        raise ValueError(f"decade digits repeat each century; {years} spans more than one")


# Genre runtime statistics ----------------------------------------------------------


def genre_runtime_stats(titles: DataFrame) -> DataFrame:
    """Mean, minimum and maximum runtime per genre, over titles of every type.

    A title contributes its runtime once per element of its genre list, so
    a repeated element counts twice; titles without runtime or genres drop
    out and a runtime of 0 counts. Genres compare exactly.
    """
    contributions = explode_genres(
        filter_not_null(titles, "runtimeMinutes", "genres"), keep=["runtimeMinutes"]
    )
    return grouped_runtime_stats(contributions, ["genre"]).select(
        "avg_runtime", "min_runtime", "max_runtime", "genre"
    )


GENRE_RUNTIME_STATS_SQL = """
SELECT CAST(avg(runtimeMinutes) AS FLOAT) AS avg_runtime, min(runtimeMinutes) AS min_runtime,
       max(runtimeMinutes) AS max_runtime, genre
FROM (SELECT runtimeMinutes, unnest(genres) AS genre FROM title_basics
      WHERE runtimeMinutes IS NOT NULL AND genres IS NOT NULL)
GROUP BY genre
"""


def genre_runtime_stats_by_title_type(titles: DataFrame) -> DataFrame:
    """The genre runtime report split by title type (null type is a group)."""
    contributions = explode_genres(
        filter_not_null(titles, "runtimeMinutes", "genres"), keep=["titleType", "runtimeMinutes"]
    )
    return grouped_runtime_stats(contributions, ["titleType", "genre"], with_count=True).select(
        "titleType", "genre", "avg_runtime", "min_runtime", "max_runtime", "contributions"
    )


GENRE_RUNTIME_STATS_BY_TITLE_TYPE_SQL = """
SELECT titleType, genre, CAST(avg(runtimeMinutes) AS FLOAT) AS avg_runtime,
       min(runtimeMinutes) AS min_runtime, max(runtimeMinutes) AS max_runtime,
       count(*) AS contributions
FROM (SELECT titleType, runtimeMinutes, unnest(genres) AS genre FROM title_basics
      WHERE runtimeMinutes IS NOT NULL AND genres IS NOT NULL)
GROUP BY titleType, genre
"""


# Popular, highly rated movies --------------------------------------------------------


def _popular_candidates(titles: DataFrame, years: tuple[int, int], title_type: str) -> DataFrame:
    return filter_not_null(
        filter_year_range(filter_title_type(titles, title_type), *years), "primaryTitle"
    ).select("tconst", "primaryTitle")


def popular_top_rated_titles(
    titles: DataFrame,
    ratings: DataFrame,
    *,
    years: tuple[int, int] = POPULAR_YEARS,
    min_rating: float = POPULAR_MIN_RATING,
    min_votes: int = POPULAR_MIN_VOTES,
    title_type: str = "movie",
) -> DataFrame:
    """Titles of movies in the year range with a passing rating.

    One row per pair of qualifying title row and qualifying rating row, so
    repeated rows on either side repeat the title. Both sides are filtered
    before the join; the rating side is tiny after the vote threshold and
    adaptive execution broadcasts it once measured.
    """
    movies = _popular_candidates(titles, years, title_type)
    passing = filter_rating_votes(ratings, min_rating, min_votes).select("tconst")
    return join_on_title(movies, passing).select(F.col("primaryTitle").alias("title"))


POPULAR_TOP_RATED_TITLES_SQL = """
SELECT b.primaryTitle AS title
FROM title_basics b JOIN title_ratings r ON b.tconst = r.tconst
WHERE b.titleType = 'movie' AND b.startYear BETWEEN 1990 AND 2018 AND b.primaryTitle IS NOT NULL
  AND r.averageRating >= CAST(7.5 AS FLOAT) AND NOT isnan(r.averageRating) AND r.numVotes >= 500000
"""


def popular_top_rated_titles_distinct_ids(
    titles: DataFrame,
    ratings: DataFrame,
    *,
    years: tuple[int, int] = POPULAR_YEARS,
    min_rating: float = POPULAR_MIN_RATING,
    min_votes: int = POPULAR_MIN_VOTES,
    title_type: str = "movie",
) -> DataFrame:
    """Like ``popular_top_rated_titles`` but each qualifying title row appears
    once, however many passing ratings its key has (a semi-join)."""
    movies = _popular_candidates(titles, years, title_type)
    passing = filter_rating_votes(ratings, min_rating, min_votes).select("tconst")
    return movies.join(passing, "tconst", "left_semi").select(F.col("primaryTitle").alias("title"))


POPULAR_TOP_RATED_TITLES_DISTINCT_IDS_SQL = """
SELECT b.primaryTitle AS title
FROM title_basics b
WHERE b.titleType = 'movie' AND b.startYear BETWEEN 1990 AND 2018 AND b.primaryTitle IS NOT NULL
  AND b.tconst IN (SELECT tconst FROM title_ratings
                   WHERE averageRating >= CAST(7.5 AS FLOAT) AND NOT isnan(averageRating)
                     AND numVotes >= 500000)
"""


def semi_join_rated(
    titles: DataFrame,
    ratings: DataFrame,
    *,
    min_rating: float = POPULAR_MIN_RATING,
    min_votes: int = POPULAR_MIN_VOTES,
) -> DataFrame:
    """Title rows of any type and year whose key has a passing rating."""
    passing = filter_rating_votes(ratings, min_rating, min_votes).select("tconst")
    return titles.join(passing, "tconst", "left_semi")


SEMI_JOIN_RATED_SQL = """
SELECT * FROM title_basics
WHERE tconst IN (SELECT tconst FROM title_ratings
                 WHERE averageRating >= CAST(7.5 AS FLOAT) AND NOT isnan(averageRating)
                   AND numVotes >= 500000)
"""


# Best movie per decade and genre -------------------------------------------------------


def _classic_movies(titles: DataFrame, years: tuple[int, int], title_type: str) -> DataFrame:
    _check_one_century(years)
    movies = filter_not_null(
        filter_year_range(filter_title_type(titles, title_type), *years), "primaryTitle", "genres"
    )
    return movies.select("tconst", "startYear", "primaryTitle", "genres")


def _best_of_candidates(candidates: DataFrame) -> DataFrame:
    """(decade, genre, title) of the best candidate per group, sorted.

    The join runs before the explode, so the shuffle carries one row per
    rated movie rather than one per genre element.
    """
    entries = candidates.select(
        decade_digit("startYear").alias("decade"),
        F.explode("genres").alias("genre"),
        F.col("primaryTitle").alias("title"),
        "averageRating",
    )
    best = best_per_group(entries, ["decade", "genre"], rating_rank_order("averageRating", "title"))
    return best.select("decade", "genre", "title").orderBy("decade", "genre")


def best_title_by_decade_genre(
    titles: DataFrame,
    ratings: DataFrame,
    *,
    years: tuple[int, int] = CLASSIC_YEARS,
    title_type: str = "movie",
) -> DataFrame:
    """Highest-rated movie per (decade digit, genre), sorted by decade, genre.

    Every rating row of a title competes; NaN ranks below every number and
    ties go to the smallest title in binary order.
    """
    movies = _classic_movies(titles, years, title_type)
    candidates = join_on_title(movies, ratings.select("tconst", "averageRating"))
    return _best_of_candidates(candidates)


BEST_TITLE_BY_DECADE_GENRE_SQL = """
SELECT decade, genre, title
FROM (SELECT CAST(b.startYear // 10 % 10 AS INTEGER) AS decade, unnest(b.genres) AS genre,
             b.primaryTitle AS title, r.averageRating AS rating
      FROM title_basics b JOIN title_ratings r ON b.tconst = r.tconst
      WHERE b.titleType = 'movie' AND b.startYear BETWEEN 1900 AND 1999
        AND b.primaryTitle IS NOT NULL AND b.genres IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY decade, genre ORDER BY isnan(rating), rating DESC, title) = 1
ORDER BY decade, genre
"""


def lookup_rating(titles: DataFrame, ratings_in_order: DataFrame) -> DataFrame:
    """Each rated title row with exactly one rating: its key's last rating
    row in file order.

    ``ratings_in_order`` carries a ``file_order`` column, unique per row (see
    ``read_table_in_file_order``). The pick is one aggregation keyed by
    tconst; titles without ratings drop out, repeated title rows stay.
    """
    last = latest_per_key(
        ratings_in_order, "tconst", F.col("file_order"), ["averageRating", "numVotes"]
    )
    return join_on_title(titles, last)


def best_title_by_decade_genre_last_rating(
    titles: DataFrame,
    ratings_in_order: DataFrame,
    *,
    years: tuple[int, int] = CLASSIC_YEARS,
    title_type: str = "movie",
) -> DataFrame:
    """The best-per-decade-and-genre report where a title's rating is its
    last rating row in file order rather than every rating row."""
    movies = _classic_movies(titles, years, title_type)
    candidates = lookup_rating(movies, ratings_in_order)
    return _best_of_candidates(candidates)


def rated_movie_stats_by_decade_genre(
    titles: DataFrame,
    ratings: DataFrame,
    *,
    years: tuple[int, int] = CLASSIC_YEARS,
    title_type: str = "movie",
) -> DataFrame:
    """Size, mean rating and votes of each best-title candidate pool.

    Aggregated in two hash steps, per (decade, genre, tconst) and then per
    (decade, genre), so the distinct title count needs no row expansion and
    every shuffle is pre-aggregated.
    """
    movies = _classic_movies(titles, years, title_type)
    candidates = join_on_title(movies, ratings.select("tconst", "averageRating", "numVotes"))
    entries = candidates.select(
        decade_digit("startYear").alias("decade"),
        F.explode("genres").alias("genre"),
        "tconst",
        "averageRating",
        "numVotes",
    )
    rated = F.when(~F.isnan("averageRating"), F.col("averageRating").cast("double"))
    per_title = entries.groupBy("decade", "genre", "tconst").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(rated).alias("rating_sum"),
        F.count(rated).alias("rating_n"),
        F.sum(F.col("numVotes").cast("long")).alias("votes"),
    )
    return per_title.groupBy("decade", "genre").agg(
        F.sum("n").alias("candidates"),
        F.count(F.lit(1)).alias("titles"),
        F.try_divide(F.sum("rating_sum"), F.sum("rating_n")).alias("mean_rating"),
        F.sum("votes").cast("long").alias("total_votes"),
    )


RATED_MOVIE_STATS_BY_DECADE_GENRE_SQL = """
SELECT decade, genre, count(*) AS candidates, count(DISTINCT tconst) AS titles,
       avg(CASE WHEN NOT isnan(rating) THEN CAST(rating AS DOUBLE) END) AS mean_rating,
       CAST(sum(votes) AS BIGINT) AS total_votes
FROM (SELECT CAST(b.startYear // 10 % 10 AS INTEGER) AS decade, unnest(b.genres) AS genre,
             b.tconst AS tconst, r.averageRating AS rating, r.numVotes AS votes
      FROM title_basics b JOIN title_ratings r ON b.tconst = r.tconst
      WHERE b.titleType = 'movie' AND b.startYear BETWEEN 1900 AND 1999
        AND b.primaryTitle IS NOT NULL AND b.genres IS NOT NULL)
GROUP BY decade, genre
"""


def genre_rating_summary(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre: rated titles, plain and vote-weighted mean rating, votes.

    Every pair of a title row with genres and a rating row of its key enters
    each genre element once. NaN ratings count toward votes only.
    """
    pairs = join_on_title(
        titles.where(F.col("genres").isNotNull()).select("tconst", "genres"),
        ratings.select("tconst", "averageRating", "numVotes"),
    )
    entries = pairs.select(F.explode("genres").alias("genre"), "tconst", "averageRating", "numVotes")
    numeric = ~F.isnan("averageRating")
    rating = F.col("averageRating").cast("double")
    votes = F.col("numVotes").cast("long")
    per_title = entries.groupBy("genre", "tconst").agg(
        F.sum(F.when(numeric, rating)).alias("rating_sum"),
        F.count(F.when(numeric, rating)).alias("rating_n"),
        F.sum(F.when(numeric, rating * votes)).alias("weighted_sum"),
        F.sum(F.when(numeric, votes)).alias("weight"),
        F.sum(votes).alias("votes"),
    )
    return per_title.groupBy("genre").agg(
        F.count(F.lit(1)).alias("rated_titles"),
        F.try_divide(F.sum("rating_sum"), F.sum("rating_n")).alias("mean_rating"),
        F.try_divide(F.sum("weighted_sum"), F.sum("weight")).alias("weighted_rating"),
        F.sum("votes").cast("long").alias("total_votes"),
    )


GENRE_RATING_SUMMARY_SQL = """
SELECT genre, count(DISTINCT tconst) AS rated_titles,
       avg(CASE WHEN NOT isnan(rating) THEN CAST(rating AS DOUBLE) END) AS mean_rating,
       sum(CASE WHEN NOT isnan(rating) THEN CAST(rating AS DOUBLE) * votes END)
         / sum(CASE WHEN NOT isnan(rating) THEN votes END) AS weighted_rating,
       CAST(sum(votes) AS BIGINT) AS total_votes
FROM (SELECT unnest(b.genres) AS genre, b.tconst AS tconst, r.averageRating AS rating,
             CAST(r.numVotes AS BIGINT) AS votes
      FROM title_basics b JOIN title_ratings r ON b.tconst = r.tconst
      WHERE b.genres IS NOT NULL)
GROUP BY genre
"""


def genre_trend_by_year(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per (genre, startYear): rated titles, their mean rating and votes.

    Entries pair every title row with genres and a start year with every
    rating row of its key, once per genre element; NaN ratings count toward
    votes only. Aggregated per (genre, year, title) first, then per
    (genre, year), so distinct titles need no row expansion.
    """
    pairs = join_on_title(
        titles.where(F.col("genres").isNotNull() & F.col("startYear").isNotNull()).select(
            "tconst", "startYear", "genres"
        ),
        ratings.select("tconst", "averageRating", "numVotes"),
    )
    entries = pairs.select(F.explode("genres").alias("genre"), "startYear", "tconst", "averageRating", "numVotes")
    rating = F.when(~F.isnan("averageRating"), F.col("averageRating").cast("double"))
    per_title = entries.groupBy("genre", "startYear", "tconst").agg(
        F.sum(rating).alias("rating_sum"),
        F.count(rating).alias("rating_n"),
        F.sum(F.col("numVotes").cast("long")).alias("votes"),
    )
    return per_title.groupBy("genre", "startYear").agg(
        F.count(F.lit(1)).alias("rated_titles"),
        F.try_divide(F.sum("rating_sum"), F.sum("rating_n")).alias("mean_rating"),
        F.sum("votes").cast("long").alias("total_votes"),
    )


GENRE_TREND_BY_YEAR_SQL = """
SELECT genre, startYear, count(DISTINCT tconst) AS rated_titles,
       avg(CASE WHEN NOT isnan(rating) THEN CAST(rating AS DOUBLE) END) AS mean_rating,
       CAST(sum(votes) AS BIGINT) AS total_votes
FROM (SELECT unnest(b.genres) AS genre, b.startYear, b.tconst, r.averageRating AS rating,
             CAST(r.numVotes AS BIGINT) AS votes
      FROM title_basics b JOIN title_ratings r ON b.tconst = r.tconst
      WHERE b.genres IS NOT NULL AND b.startYear IS NOT NULL)
GROUP BY genre, startYear
"""

# People known for recent titles ------------------------------------------------------------


def _recent_title_rows(titles: DataFrame, years: tuple[int, int]) -> DataFrame:
    """(tconst): one row per title row starting in the range."""
    return filter_year_range(titles, *years).select("tconst")


def count_per_person(
    titles: DataFrame, people: DataFrame, *, years: tuple[int, int] = RECENT_YEARS
) -> DataFrame:
    """(nconst, name, title_count) before any threshold: matches of known-for
    elements against title rows in the range, summed per (nconst, name).

    Both join inputs are plain shuffles of rows (no aggregate in between),
    so adaptive execution can split the partition of a title named in a
    large share of all lists; each match is one joined row, counted after.
    """
    named = filter_not_null(people, "primaryName", "knownForTitles")
    elements = explode_known_for(named, keep=["nconst", "primaryName"])
    matched = elements.join(_recent_title_rows(titles, years), "tconst")
    return matched.groupBy("nconst", "primaryName").agg(
        F.count(F.lit(1)).cast("int").alias("title_count")
    ).select("nconst", F.col("primaryName").alias("name"), "title_count")


def people_with_recent_titles(
    titles: DataFrame,
    people: DataFrame,
    *,
    years: tuple[int, int] = RECENT_YEARS,
    min_titles: int = RECENT_MIN_TITLES,
) -> DataFrame:
    """Named people whose known-for elements match at least ``min_titles``
    title rows starting in the range, with that count.

    Every match counts (repeated elements and repeated title rows again) and
    counts add up per (nconst, name), so namesakes stay apart.
    """
    counts = count_per_person(titles, people, years=years)
    return filter_min_count(counts, min_titles).select("name", "title_count")


PEOPLE_WITH_RECENT_TITLES_SQL = """
SELECT p.primaryName AS name, CAST(count(*) AS INTEGER) AS title_count
FROM (SELECT nconst, primaryName, unnest(knownForTitles) AS tconst FROM name_basics
      WHERE primaryName IS NOT NULL AND knownForTitles IS NOT NULL) p
JOIN title_basics b ON p.tconst = b.tconst
WHERE b.startYear BETWEEN 2010 AND 2021
GROUP BY p.nconst, p.primaryName
HAVING count(*) >= 2
"""


def recent_title_keys(titles: DataFrame, *, years: tuple[int, int] = RECENT_YEARS) -> DataFrame:
    """Distinct keys of titles starting in the range, any type."""
    return filter_year_range(titles, *years).select("tconst").distinct()


DISTINCT_TITLE_KEYS_SQL = """
SELECT DISTINCT tconst FROM title_basics WHERE startYear BETWEEN 2010 AND 2021
"""


def count_known_for_matches(
    titles: DataFrame, people: DataFrame, *, years: tuple[int, int] = RECENT_YEARS
) -> DataFrame:
    """Per person row: known-for elements that are recent title keys.

    Every row is kept (0 for null, empty or unmatched lists) and judged
    alone; a row identity taken at the scan keeps repeated rows apart.
    Elements are joined with the raw title rows in range (both inputs plain
    shuffles, so a hot title's partition can be split), a repeated title row
    is folded back per element position, and the flags are summed per row.
    Both aggregations run on the rows' own partitioning (one shuffle).
    """
    rows = people.select(
        F.monotonically_increasing_id().alias("_row"), "nconst", "primaryName", "knownForTitles"
    )
    elements = rows.select(
        "_row", "nconst", "primaryName", F.posexplode_outer("knownForTitles").alias("_pos", "tconst")
    )
    hits = _recent_title_rows(titles, years).withColumn("_hit", F.lit(1))
    matched = elements.join(hits, "tconst", "left").repartition("_row")
    per_element = matched.groupBy("_row", "nconst", "primaryName", "_pos").agg(F.max("_hit").alias("_hit"))
    return per_element.groupBy("_row", "nconst", "primaryName").agg(
        F.count("_hit").cast("int").alias("match_count")
    ).select("nconst", "primaryName", "match_count")


COUNT_KNOWN_FOR_MATCHES_SQL = """
WITH recent AS (SELECT DISTINCT tconst FROM title_basics WHERE startYear BETWEEN 2010 AND 2021),
p AS (SELECT row_number() OVER () AS rid, nconst, primaryName, knownForTitles FROM name_basics),
e AS (SELECT rid, unnest(knownForTitles) AS tconst FROM p),
m AS (SELECT rid, count(*) AS c FROM e JOIN recent ON e.tconst = recent.tconst GROUP BY rid)
SELECT p.nconst, p.primaryName, CAST(coalesce(m.c, 0) AS INTEGER) AS match_count
FROM p LEFT JOIN m ON p.rid = m.rid
"""


def people_with_recent_titles_per_row(
    titles: DataFrame,
    people: DataFrame,
    *,
    years: tuple[int, int] = RECENT_YEARS,
    min_titles: int = RECENT_MIN_TITLES,
) -> DataFrame:
    """Each named person row judged alone against the set of recent keys.

    Repeated title rows add nothing (the set is distinct); repeated person
    rows give repeated output rows and are never summed.
    """
    named = filter_not_null(people, "primaryName", "knownForTitles")
    counts = count_known_for_matches(titles, named, years=years)
    return counts.where(F.col("match_count") >= min_titles).select(
        F.col("primaryName").alias("name"), F.col("match_count").alias("title_count")
    )


PEOPLE_WITH_RECENT_TITLES_PER_ROW_SQL = """
WITH recent AS (SELECT DISTINCT tconst FROM title_basics WHERE startYear BETWEEN 2010 AND 2021),
p AS (SELECT row_number() OVER () AS rid, primaryName, knownForTitles FROM name_basics
      WHERE primaryName IS NOT NULL AND knownForTitles IS NOT NULL),
e AS (SELECT rid, primaryName, unnest(knownForTitles) AS tconst FROM p)
SELECT e.primaryName AS name, CAST(count(*) AS INTEGER) AS title_count
FROM e JOIN recent ON e.tconst = recent.tconst
GROUP BY e.rid, e.primaryName
HAVING count(*) >= 2
"""


def genres_or_empty_table(titles: DataFrame) -> DataFrame:
    """Every title row with its genre list, null lists made empty."""
    return titles.select("tconst", genres_or_empty("genres").alias("genres"))


GENRES_OR_EMPTY_SQL = """
SELECT tconst, coalesce(genres, CAST([] AS VARCHAR[])) AS genres FROM title_basics
"""
