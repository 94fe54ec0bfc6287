"""Small tables built by the tests: a readable catalogue, and edge-case rows for ranges, ties, nulls, namesakes and
repeated keys. All titles and names are made up for the tests."""

from __future__ import annotations

from cinetab.schemas import NAME_BASICS, TITLE_BASICS, TITLE_RATINGS


def _titles(spark, rows):
    return spark.createDataFrame(rows, TITLE_BASICS)


def harbour_tables(spark):
    """A small catalogue: three films and a short, of which one film has no runtime."""
    films = [
        ("tt0000101", "movie", "The Lantern Ferry", 1994, 96, ["Drama", "Romance"]),
        ("tt0000102", "movie", "Salt Road", 1997, 121, ["Drama", "Adventure"]),
        ("tt0000103", "short", "Nine Umbrellas", 2012, 14, ["Comedy"]),
        ("tt0000104", "movie", "Harbour Lights", 2015, None, ["Comedy", "Drama"]),
    ]
    titles = _titles(spark, [(k, kind, name, name, 0, year, None, runtime, genres) for k, kind, name, year, runtime, genres in films])
    scores = [("tt0000101", 7.9, 650000), ("tt0000102", 8.3, 720000), ("tt0000104", 6.1, 1200)]
    known_for = {
        "Ines Calder": ["tt0000103", "tt0000104"],
        "Odo Marsh": ["tt0000101", "tt0000103"],
        "Pia Lund": ["tt0000104", "tt0000104", "tt0000102"],
    }
    people = [(f"nm{i}", name, None, None, None, keys) for i, (name, keys) in enumerate(known_for.items())]
    return titles, spark.createDataFrame(scores, TITLE_RATINGS), spark.createDataFrame(people, NAME_BASICS)


# (tconst, titleType, primaryTitle, startYear, runtimeMinutes, genres, rating, votes)
EDGE_TITLES = [
    ("e01", "movie", "Zero", 1900, 0, ["A"], 8.0, 10),
    ("e02", "movie", "alpha", 1909, 10, ["A", "B"], 8.0, 10),
    ("e03", "movie", "Early", 1899, None, ["A"], 9.0, 900000),
    ("e04", "movie", "Twin", 1990, 20, ["B", "B"], 7.5, 500000),
    ("e05", "movie", "Twin", 2018, 30, None, 9.0, 900000),
    ("e06", "movie", "Late", 2019, None, None, 9.0, 900000),
    ("e07", "tvSeries", "Series", 2010, 50, ["A"], 9.0, 900000),
    ("e08", "movie", None, 1995, None, ["B"], 9.0, 900000),
    ("e09", "movie", "Unrated", 1999, None, ["C"], None, None),
    ("e10", "movie", "LowVotes", 2000, None, ["A"], 9.0, 499999),
    ("e11", "movie", "LowScore", 1999, None, ["B"], 7.4, 900000),
    ("e12", None, "NoType", 2021, None, None, 9.0, 900000),
    ("e13", "movie", "Future", 2022, None, None, 9.0, 900000),
    ("e14", "movie", "NoYear", None, None, ["A"], 9.0, 900000),
    ("e15", "movie", "Before", 1989, None, ["A"], 9.0, 900000),
    ("e16", "Movie", "Case", 2009, None, None, 9.0, 900000),
]

EDGE_PEOPLE = [
    ("p1", "Sam", ["e05", "e07"]),
    ("p2", "Sam", ["e06", "e12"]),
    ("p3", "Repeat", ["e05", "e05"]),
    ("p4", "One", ["e05", "e13", "e16", "e14", "missing"]),
    ("p5", None, ["e05", "e06"]),
    ("p6", "Nobody", None),
]


def edge_tables(spark):
    titles = _titles(
        spark,
        [(t, ty, pt, None, 0, y, None, rt, g) for (t, ty, pt, y, rt, g, _, _) in EDGE_TITLES],
    )
    ratings = spark.createDataFrame(
        [(t, r, v) for (t, _, _, _, _, _, r, v) in EDGE_TITLES if r is not None], TITLE_RATINGS
    )
    people = spark.createDataFrame(
        [(n, name, None, None, None, kf) for (n, name, kf) in EDGE_PEOPLE], NAME_BASICS
    )
    return titles, ratings, people
