"""Catalogue reports: a small catalogue, edge cases, and agreement
with DuckDB SQL over whole tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from compare import assert_same_multiset, assert_same_order, duck, duck_rows, spark_rows
from fixtures import edge_tables, harbour_tables

from cinetab import jobs
from cinetab.plans import catalogue, profiles, quality
from cinetab.schemas import NAME_BASICS, TITLE_RATINGS


def rows(df):
    return spark_rows(df)


# A small catalogue ------------------------------------------------------------------


def test_reports_on_a_small_catalogue(spark):
    titles, ratings, people = harbour_tables(spark)
    runtimes = [(108.5, 96, 121, "Drama"), (96.0, 96, 96, "Romance"), (121.0, 121, 121, "Adventure"), (14.0, 14, 14, "Comedy")]
    assert_same_multiset(rows(catalogue.genre_runtime_stats(titles)), runtimes)
    assert_same_multiset(rows(catalogue.popular_top_rated_titles(titles, ratings)), [("The Lantern Ferry",), ("Salt Road",)])
    best = [(9, "Adventure", "Salt Road"), (9, "Drama", "Salt Road"), (9, "Romance", "The Lantern Ferry")]
    assert rows(catalogue.best_title_by_decade_genre(titles, ratings)) == best
    assert_same_multiset(rows(catalogue.people_with_recent_titles(titles, people)), [("Ines Calder", 2), ("Pia Lund", 2)])


# Edge cases -----------------------------------------------------------------------


def test_edge_genre_runtime_stats(spark):
    titles, _, _ = edge_tables(spark)
    got = rows(catalogue.genre_runtime_stats(titles))
    assert_same_multiset(got, [(20.0, 0, 50, "A"), (float(np.float32(50 / 3)), 10, 20, "B")], digits=6)


def test_edge_popular_top_rated_titles(spark):
    titles, ratings, _ = edge_tables(spark)
    assert_same_multiset(rows(catalogue.popular_top_rated_titles(titles, ratings)), [("Twin",), ("Twin",)])


def test_edge_popular_repeated_rating_multiplies(spark):
    titles, ratings, _ = edge_tables(spark)
    extra = spark.createDataFrame([("e04", 7.5, 500000)], TITLE_RATINGS)
    got = rows(catalogue.popular_top_rated_titles(titles, ratings.unionByName(extra)))
    assert_same_multiset(got, [("Twin",)] * 3)
    got = rows(catalogue.popular_top_rated_titles_distinct_ids(titles, ratings.unionByName(extra)))
    assert_same_multiset(got, [("Twin",)] * 2)


def test_edge_best_title_by_decade_genre(spark):
    titles, ratings, _ = edge_tables(spark)
    got = rows(catalogue.best_title_by_decade_genre(titles, ratings))
    assert got == [(0, "A", "Zero"), (0, "B", "alpha"), (8, "A", "Before"), (9, "B", "Twin")]


def test_edge_people_with_recent_titles(spark):
    titles, _, people = edge_tables(spark)
    got = rows(catalogue.people_with_recent_titles(titles, people))
    assert_same_multiset(got, [("Repeat", 2), ("Sam", 2), ("Sam", 2)])
    repeated = people.unionByName(people.where(people.nconst == "p4"))
    got = rows(catalogue.people_with_recent_titles(titles, repeated))
    assert_same_multiset(got, [("Repeat", 2), ("Sam", 2), ("Sam", 2), ("One", 2)])
    got = rows(catalogue.people_with_recent_titles_per_row(titles, repeated))
    assert_same_multiset(got, [("Repeat", 2), ("Sam", 2), ("Sam", 2)])


def test_edge_count_known_for_matches_keeps_every_row(spark):
    titles, _, people = edge_tables(spark)
    got = dict((n, c) for n, _, c in rows(catalogue.count_known_for_matches(titles, people)))
    assert got == {"p1": 2, "p2": 2, "p3": 2, "p4": 1, "p5": 2, "p6": 0}


def test_nan_rating_ranks_last_and_never_passes(spark):
    titles, ratings, _ = edge_tables(spark)
    nan = spark.createDataFrame([("e02", float("nan"), 900000), ("e05", float("nan"), 900000)], TITLE_RATINGS)
    best = rows(catalogue.best_title_by_decade_genre(titles, ratings.unionByName(nan)))
    assert best == [(0, "A", "Zero"), (0, "B", "alpha"), (8, "A", "Before"), (9, "B", "Twin")]
    only_nan = ratings.where(ratings.tconst != "e04").unionByName(nan)
    popular = rows(catalogue.popular_top_rated_titles(titles, only_nan))
    assert popular == [("Twin",)]


def test_years_spanning_two_centuries_rejected(spark):
    titles, ratings, _ = edge_tables(spark)
    with pytest.raises(ValueError):
        catalogue.best_title_by_decade_genre(titles, ratings, years=(1990, 2010))


def test_empty_tables_give_empty_results(spark):
    titles, ratings, people = edge_tables(spark)
    none = titles.limit(0)
    assert rows(catalogue.genre_runtime_stats(none)) == []
    assert rows(catalogue.popular_top_rated_titles(none, ratings.limit(0))) == []
    assert rows(catalogue.best_title_by_decade_genre(none, ratings)) == []
    assert rows(catalogue.people_with_recent_titles(none, people.limit(0))) == []
    assert catalogue.genre_runtime_stats(none).columns == ["avg_runtime", "min_runtime", "max_runtime", "genre"]


def test_lookup_rating_takes_last_row_in_file_order(spark, scratch):
    # ratings made up for the test, written as one file in this row order
    path = f"{scratch}/title_ratings.parquet"
    spark.createDataFrame(
        [("e01", 3.0, 5), ("e02", 6.0, 5), ("e01", 9.5, 7), ("e01", 4.0, 9)], TITLE_RATINGS
    ).coalesce(1).write.parquet(path)
    titles, _, _ = edge_tables(spark)
    from cinetab.sources import read_table_in_file_order

    ordered = read_table_in_file_order(spark, scratch, "title_ratings")
    got = {r.tconst: (r.averageRating, r.numVotes) for r in catalogue.lookup_rating(titles, ordered).collect()}
    assert got == {"e01": (4.0, 9), "e02": (6.0, 5)}


def test_genre_pair_counts_union_of_rows(spark):
    titles, _, _ = edge_tables(spark)
    got = rows(profiles.genre_pair_counts(titles))
    assert_same_multiset(got, [("A", "B", 1)])


def test_repeated_keys_counts_distinct_rows_with_nan(spark):
    # keys and values made up for the test
    ratings = spark.createDataFrame(
        [("a", float("nan"), 1), ("a", float("nan"), 1), ("a", 2.0, 1), ("b", 1.0, 1)], TITLE_RATINGS
    )
    people = spark.createDataFrame(
        [("n", None, None, None, ["x", "y"], None), ("n", None, None, None, ["y", "x"], None)], NAME_BASICS
    )
    titles, _, _ = edge_tables(spark)
    crew = spark.createDataFrame([], "tconst string, directors array<string>, writers array<string>")
    got = rows(quality.repeated_keys(titles, ratings, crew, people))
    assert_same_multiset(got, [("title_ratings", "a", 3, 2), ("name_basics", "n", 2, 2)])


# Whole tables against DuckDB -------------------------------------------------------------


ORACLES = {
    "genre_runtime_stats": (jobs.genre_runtime_stats, catalogue.GENRE_RUNTIME_STATS_SQL),
    "genre_runtime_stats_by_title_type": (
        jobs.genre_runtime_stats_by_title_type,
        catalogue.GENRE_RUNTIME_STATS_BY_TITLE_TYPE_SQL,
    ),
    "popular_top_rated_titles": (jobs.popular_top_rated_titles, catalogue.POPULAR_TOP_RATED_TITLES_SQL),
    "popular_top_rated_titles_distinct_ids": (
        jobs.popular_top_rated_titles_distinct_ids,
        catalogue.POPULAR_TOP_RATED_TITLES_DISTINCT_IDS_SQL,
    ),
    "best_title_by_decade_genre": (jobs.best_title_by_decade_genre, catalogue.BEST_TITLE_BY_DECADE_GENRE_SQL),
    "rated_movie_stats_by_decade_genre": (
        jobs.rated_movie_stats_by_decade_genre,
        catalogue.RATED_MOVIE_STATS_BY_DECADE_GENRE_SQL,
    ),
    "genre_rating_summary": (jobs.genre_rating_summary, catalogue.GENRE_RATING_SUMMARY_SQL),
    "genre_trend_by_year": (jobs.genre_trend_by_year, catalogue.GENRE_TREND_BY_YEAR_SQL),
    "people_with_recent_titles": (jobs.people_with_recent_titles, catalogue.PEOPLE_WITH_RECENT_TITLES_SQL),
    "people_with_recent_titles_per_row": (
        jobs.people_with_recent_titles_per_row,
        catalogue.PEOPLE_WITH_RECENT_TITLES_PER_ROW_SQL,
    ),
    "count_known_for_matches": (jobs.count_known_for_matches, catalogue.COUNT_KNOWN_FOR_MATCHES_SQL),
    "semi_join_rated": (jobs.semi_join_rated, catalogue.SEMI_JOIN_RATED_SQL),
    "distinct_title_keys": (jobs.distinct_title_keys, catalogue.DISTINCT_TITLE_KEYS_SQL),
    "genres_or_empty": (jobs.genres_or_empty, catalogue.GENRES_OR_EMPTY_SQL),
    "crew_with_recent_movies": (jobs.crew_with_recent_movies, profiles.CREW_WITH_RECENT_MOVIES_SQL),
    "titles_per_crew_member": (jobs.titles_per_crew_member, profiles.TITLES_PER_CREW_MEMBER_SQL),
    "known_for_title_popularity": (jobs.known_for_title_popularity, profiles.KNOWN_FOR_TITLE_POPULARITY_SQL),
    "title_type_year_counts": (jobs.title_type_year_counts, profiles.TITLE_TYPE_YEAR_COUNTS_SQL),
    "profession_counts": (jobs.profession_counts, profiles.PROFESSION_COUNTS_SQL),
    "people_known_for_by_decade": (jobs.people_known_for_by_decade, profiles.PEOPLE_KNOWN_FOR_BY_DECADE_SQL),
    "genre_pair_counts": (jobs.genre_pair_counts, profiles.GENRE_PAIR_COUNTS_SQL),
    "repeated_keys": (jobs.repeated_keys, quality.REPEATED_KEYS_SQL),
    "dangling_known_for_titles": (jobs.dangling_known_for_titles, quality.DANGLING_KNOWN_FOR_TITLES_SQL),
    "dangling_crew_people": (jobs.dangling_crew_people, quality.DANGLING_CREW_PEOPLE_SQL),
    "ratings_without_titles": (jobs.ratings_without_titles, quality.RATINGS_WITHOUT_TITLES_SQL),
    "unrated_movies": (jobs.unrated_movies, quality.UNRATED_MOVIES_SQL),
}


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_duckdb(spark, sf001, odd_dir, name, which):
    data_dir = sf001 if which == "sf0.01" else odd_dir
    job, sql = ORACLES[name]
    expected = duck_rows(duck(data_dir), sql)
    assert_same_multiset(rows(job(spark, data_dir)), expected)


def test_best_title_order_matches_duckdb(spark, sf001):
    got = rows(jobs.best_title_by_decade_genre(spark, sf001))
    expected = duck_rows(duck(sf001), catalogue.BEST_TITLE_BY_DECADE_GENRE_SQL)
    assert_same_order(got, expected)
    keys = [(d, g) for d, g, _ in got]
    assert keys == sorted(keys)


def test_last_rating_variant_uses_one_rating_per_title(spark, sf001):
    """Brute force: take each key's last rating row by file position, then
    pick the best per group in Python."""
    import pyarrow.parquet as pq

    ratings = pq.read_table(f"{sf001}/title_ratings.parquet").to_pylist()
    last = {}
    for r in ratings:
        last[r["tconst"]] = r["averageRating"]
    best = {}
    for t in pq.read_table(f"{sf001}/title_basics.parquet").to_pylist():
        if not (t["titleType"] == "movie" and t["startYear"] is not None and 1900 <= t["startYear"] <= 1999):
            continue
        if t["primaryTitle"] is None or t["genres"] is None or t["tconst"] not in last:
            continue
        r = last[t["tconst"]]
        key_r = (1, 0.0) if math.isnan(r) else (0, -r)
        for g in t["genres"]:
            k = ((t["startYear"] // 10) % 10, g)
            cand = (key_r, t["primaryTitle"].encode("utf-8"), t["primaryTitle"])
            if k not in best or cand[:2] < best[k][:2]:
                best[k] = cand
    expected = [(d, g, best[(d, g)][2]) for (d, g) in sorted(best, key=lambda k: (k[0], k[1].encode("utf-8")))]
    assert rows(jobs.best_title_by_decade_genre_last_rating(spark, sf001)) == expected


OPERATOR_JOBS = [
    "filter_not_null",
    "filter_year_range",
    "filter_title_type",
    "filter_rating_votes",
    "project_columns",
    "explode_genres",
    "explode_known_for",
    "join_on_title",
    "count_per_person",
    "filter_min_count",
    "grouped_runtime_stats",
    "best_per_group",
    "sort_decade_genre",
    "decade_bucket",
]


@pytest.mark.parametrize("name", OPERATOR_JOBS)
def test_operator_jobs_match_duckdb(spark, sf001, name):
    expected = duck_rows(duck(sf001), getattr(jobs, f"{name.upper()}_SQL"))
    assert_same_multiset(rows(getattr(jobs, name)(spark, sf001)), expected)


def test_rating_threshold_compares_as_float(spark):
    # a made-up movie rated exactly 7.6 as a 32-bit float passes a 7.6 threshold
    from cinetab.schemas import TITLE_BASICS

    titles = spark.createDataFrame([("x1", "movie", "Edge", None, 0, 2000, None, 90, ["Drama"])], TITLE_BASICS)
    ratings = spark.createDataFrame([("x1", 7.6, 500000)], TITLE_RATINGS)
    got = rows(catalogue.popular_top_rated_titles(titles, ratings, min_rating=7.6))
    assert got == [("Edge",)]
    assert rows(catalogue.popular_top_rated_titles(titles, ratings, min_rating=7.61)) == []


def test_ties_use_code_point_order(spark):
    # made-up titles: U+E000 sorts before U+1F600 by code point (not by UTF-16 units)
    from cinetab.schemas import TITLE_BASICS

    titles = spark.createDataFrame(
        [
            ("x1", "movie", "\U0001F600", None, 0, 1950, None, 90, ["Drama"]),
            ("x2", "movie", "", None, 0, 1951, None, 90, ["Drama"]),
        ],
        TITLE_BASICS,
    )
    ratings = spark.createDataFrame([("x1", 8.0, 10), ("x2", 8.0, 10)], TITLE_RATINGS)
    assert rows(catalogue.best_title_by_decade_genre(titles, ratings)) == [(5, "Drama", "")]
