"""Charts, title pages, recommendations, actor networks and table upkeep,
against SQL over the same tables and direct solutions in plain Python."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from compare import assert_same_multiset, duck, duck_rows, spark_rows

from cinetab import jobs
from cinetab.plans import charts, people, refresh, relations, search
from cinetab.schemas import TABLE_SCHEMAS
from cinetab.sources.versions import current_path, read_current

WITH_SQL = {
    "top_250_movies": charts.TOP_250_MOVIES_SQL,
    "series_season_ratings": charts.SERIES_SEASON_RATINGS_SQL,
    "frequent_costars": relations.FREQUENT_COSTARS_SQL,
    "related_titles": relations.RELATED_TITLES_SQL,
    "likely_duplicate_people": relations.LIKELY_DUPLICATE_PEOPLE_SQL,
    "director_scores": people.DIRECTOR_SCORES_SQL,
    "filmographies": people.FILMOGRAPHIES_SQL,
    "search_suggestions": search.SEARCH_SUGGESTIONS_SQL,
    "refresh_catalogue": refresh.REFRESH_CATALOGUE_SQL,
    "title_record_history": refresh.TITLE_RECORD_HISTORY_SQL,
}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    expected = duck_rows(duck(data_dir), WITH_SQL[name])
    assert expected
    assert_same_multiset(spark_rows(getattr(jobs, name)(spark, data_dir)), expected, digits=9)


def exact_ranks(acts: set[tuple[str, str]]) -> dict[str, tuple[float, int]]:
    """Score and partners of everyone, by solving the linear system."""
    people = sorted({p for _, p in acts})
    at = {p: i for i, p in enumerate(people)}
    casts = defaultdict(set)
    for title, person in acts:
        casts[title].add(at[person])
    w = np.zeros((len(people), len(people)))
    for cast in casts.values():
        for a, b in combinations(cast, 2):
            w[a, b] += 1
            w[b, a] += 1
    degree = w.sum(axis=0)
    walk = np.where(degree > 0, w / np.where(degree > 0, degree, 1), 1 / len(people))
    score = np.linalg.solve(np.eye(len(people)) - 0.85 * walk, np.full(len(people), 0.15 / len(people)))
    return {p: (score[i], int((w[i] > 0).sum())) for p, i in at.items()}


def assert_ranks(spark, rows):
    principals = spark.createDataFrame(rows, "tconst string, nconst string, category string")
    got = {r.nconst: (r.score, r.partners) for r in relations.actor_network_rank(principals).collect()}
    expected = exact_ranks({(t, p) for t, p, category in rows if category in ("actor", "actress")})
    assert got.keys() == expected.keys()
    for person, (score, partners) in expected.items():
        assert got[person][0] == pytest.approx(score, rel=0.01)
        assert got[person][1] == partners


def test_ranks_solve_the_walk(spark, sf0001):
    rows = [tuple(r) for r in jobs._principals(spark, sf0001).select("tconst", "nconst", "category").collect()]
    assert_ranks(spark, rows)


@pytest.mark.parametrize(
    "rows",
    [
        [("t1", "a", "actor")],
        [("t1", "a", "actor"), ("t2", "b", "actress"), ("t2", "c", "director")],
        # a chain, a pair apart, somebody alone, a repeated row and a second role
        [(f"t{i}", f"p{j}", "actor") for i in range(30) for j in (i, i + 1)]
        + [("x", "a", "actor"), ("x", "b", "actress"), ("x", "b", "actress"), ("x", "b", "actor"), ("y", "c", "actor")],
    ],
)
def test_ranks_of_small_networks(spark, rows):
    assert_ranks(spark, rows)


def test_a_large_cast_is_not_saved_as_pairs(spark, monkeypatch):
    saved, save = [], relations.computed_once

    def noted(df, purpose):
        saved.append(save(df, purpose))
        return saved[-1]

    monkeypatch.setattr(relations, "computed_once", noted)
    assert_ranks(spark, [("t", f"p{i}", "actor") for i in range(40)] + [("u", "p1", "actor"), ("u", "q", "actor")])
    assert max(df.count() for df in saved) == 41


def test_related_titles_save_a_person_once(spark, monkeypatch):
    saved, save = {}, relations.computed_once

    def noted(df, purpose):
        saved[purpose] = save(df, purpose)
        return saved[purpose]

    monkeypatch.setattr(relations, "computed_once", noted)
    rows = [("p", ["t1", "t2", "t1"]), ("p", ["t2", "t3", None]), ("q", ["t2", "t1", "gone"]), ("r", ["t3"]), ("s", None)]
    people = spark.createDataFrame(rows, "nconst string, knownForTitles array<string>")
    titles = spark.createDataFrame([("t1",), ("t2",), ("t2",), ("t3",)], "tconst string")
    got = {(r.tconst, r.position, r.related_tconst, r.people, round(r.score, 9)) for r in relations.related_titles(people, titles).collect()}
    third = round(1 / 3, 9)
    assert got == {
        ("t1", 1, "t2", 2, 1.0), ("t1", 2, "t3", 1, third), ("t2", 1, "t1", 2, 1.0),
        ("t2", 2, "t3", 1, third), ("t3", 1, "t1", 1, third), ("t3", 2, "t2", 1, third),
    }
    assert saved["known-for"].count() == 3


@pytest.mark.parametrize("rows_per_batch", [1, 2, 3, 7, 50])
def test_title_pairs_across_batches(monkeypatch, rows_per_batch):
    monkeypatch.setattr(relations, "PAIRS_PER_BATCH", 4)
    known = {1: "a", 3: "abcdefgh", 4: "bc", 9: "acd"}
    rows = pa.RecordBatch.from_pylist([{"p": p, "tconst": t, "n": ord(t)} for p, ts in known.items() for t in ts])
    batches = [rows.slice(i, rows_per_batch) for i in range(0, len(rows), rows_per_batch)]
    got = [tuple(r.values()) for b in relations._pairs_per_person(iter(batches)) for r in b.to_pylist()]
    assert got == [(a, ord(a), b, ord(b)) for ts in known.values() for a, b in combinations(ts, 2)]


def test_nobody_acts(spark):
    nobody = spark.createDataFrame([("t", "p", None)], "tconst string, nconst string, category string")
    assert relations.actor_network_rank(nobody).collect() == []


def test_title_pages_match_a_plain_lookup(spark, odd_dir):
    con = duck(odd_dir)
    names = dict(duck_rows(con, "SELECT nconst, min(primaryName) FROM name_basics GROUP BY nconst"))
    people = {role: defaultdict(set) for role in ("directors", "writers", "actors")}
    for tconst, directors, writers in duck_rows(con, "SELECT tconst, directors, writers FROM title_crew"):
        people["directors"][tconst].update(directors or ())
        people["writers"][tconst].update(writers or ())
    acting = "SELECT tconst, nconst FROM title_principals WHERE category IN ('actor', 'actress')"
    for tconst, nconst in duck_rows(con, acting):
        people["actors"][tconst].add(nconst)
    episodes = dict(duck_rows(con, "SELECT parentTconst, count(DISTINCT tconst) FROM title_episode GROUP BY 1"))
    details = duck_rows(con, f"""
        WITH {charts.ONE_RATING_SQL}
        SELECT tconst, min(primaryTitle), min(titleType), min(startYear), min(runtimeMinutes),
               coalesce(list_sort(list_distinct(flatten(list(genres) FILTER (WHERE genres IS NOT NULL)))), []),
               min(rating), min(votes)
        FROM title_basics LEFT JOIN rated USING (tconst) GROUP BY tconst""")
    expected = [
        (*row, *([(p, names.get(p)) for p in sorted(people[role][row[0]])] for role in people), episodes.get(row[0], 0))
        for row in details
    ]
    assert_same_multiset(spark_rows(jobs.title_pages(spark, odd_dir)), expected)


def test_refresh_writes_all_tables_as_one_version(spark, sf0001, scratch):
    summary = {r.table_name: r for r in jobs.refresh_catalogue(spark, sf0001, work=scratch).collect()}
    first = current_path(spark, f"{scratch}/catalogue")
    ratings = spark.read.parquet(f"{first}/title_ratings")
    merged = jobs.merge_rating_drops(spark, sf0001).drop("updated_at")
    assert_same_multiset(spark_rows(ratings), spark_rows(merged))
    set_aside = spark.read.parquet(f"{first}/title_ratings_quarantine")
    assert set_aside.where("reason IS NOT NULL").count() == summary["title_ratings"].invalid_lines

    jobs.refresh_catalogue(spark, sf0001, work=scratch)
    second = current_path(spark, f"{scratch}/catalogue")
    assert second != first
    for table in summary:
        assert_same_multiset(
            spark_rows(spark.read.parquet(f"{second}/{table}")), spark_rows(spark.read.parquet(f"{first}/{table}"))
        )


def test_a_failed_refresh_leaves_the_earlier_tables(spark, sf0001, scratch):
    jobs.refresh_catalogue(spark, sf0001, work=scratch)
    before = current_path(spark, f"{scratch}/catalogue")
    tables = {t: spark.read.parquet(f"{before}/{t}") for t in ("title_basics", "title_ratings", "title_crew")}
    broken = spark.read.parquet(f"{before}/name_basics").selectExpr("raise_error('lost') AS nconst", "* EXCEPT (nconst)")
    with pytest.raises(Exception, match="lost"):
        refresh.refresh_catalogue({**tables, "name_basics": broken}, jobs.read_dump_lines(spark, sf0001), f"{scratch}/catalogue")
    assert current_path(spark, f"{scratch}/catalogue") == before


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_people_entered_twice_get_one_key(spark, request, folder, scratch):
    data_dir = request.getfixturevalue(folder)
    got = {r.nconst: (r.kept_nconst, r.titles) for r in jobs.merge_duplicate_people(spark, data_dir, scratch).collect()}
    kept = {}
    of = lambda p: p if kept.get(p, p) == p else of(kept[p])
    for row in jobs.likely_duplicate_people(spark, data_dir).collect():
        least = min(map(of, row.people))
        kept |= {of(p): least for p in row.people} | {least: least}
    tables = {t: [r.asDict() for r in jobs.read_table(spark, data_dir, t).collect()] for t in ("name_basics", "title_crew", "title_principals")}
    titles = defaultdict(set)
    for r in tables["title_crew"]:
        for p in [*(r["directors"] or ()), *(r["writers"] or ())]:
            titles[p].add(r["tconst"])
    for r in tables["title_principals"]:
        titles[r["nconst"]].add(r["tconst"])
    assert got and got == {p: (of(p), len(titles[p])) for p in kept if of(p) != p}
    version = current_path(spark, f"{scratch}/merged_people")
    for name, rows in tables.items():
        for r in rows:
            for column in {"nconst", "directors", "writers"} & r.keys():
                r[column] = [of(p) for p in r[column]] if isinstance(r[column], list) else r[column] and of(r[column])
        written = [r.asDict() for r in spark.read.parquet(f"{version}/{name}").collect()]
        assert sorted(map(str, written)) == sorted(map(str, rows))
    assert relations.likely_duplicate_people(spark.read.parquet(f"{version}/name_basics")).isEmpty()


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_updated_pages_replace_the_old_ones(spark, request, folder, scratch):
    data_dir = request.getfixturevalue(folder)
    updates = {r.tconst: r for r in jobs.title_page_updates(spark, data_dir, scratch).collect()}
    version = current_path(spark, f"{scratch}/catalogue")
    tables = [spark.read.parquet(f"{version}/{t}") for t in ("title_basics", "title_ratings", "title_crew")]
    rest = (jobs._principals(spark, data_dir), jobs._episodes(spark, data_dir), spark.read.parquet(f"{version}/name_basics"))
    after = {r.tconst: r for r in charts.title_pages(*tables, *rest).collect()}
    before = {r.tconst: r for r in jobs.title_pages(spark, data_dir).collect()}
    expected = {t: ("changed" if t in before else "new", *r[1:]) for t, r in after.items() if before.get(t) != r}
    assert {"new", "changed"} == {e[0] for e in expected.values()}
    assert {t: tuple(r[1:]) for t, r in updates.items()} == expected
    assert {r.tconst: r for r in read_current(spark, f"{scratch}/title_pages").collect()} == after


def test_texts_of_many_titles_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(search, "TITLES_PER_TASK", 20, raising=False)
    dealt, save = [], search.computed_once

    def noted(df, purpose):
        if purpose == "searches-with-more":
            dealt.append(df._jdf.queryExecution().optimizedPlan().toString())
        return save(df, purpose)

    monkeypatch.setattr(search, "computed_once", noted)
    titles = spark.range(1000).selectExpr("concat('tt', id) AS tconst", "concat('Name ', id) AS primaryTitle", "CAST(NULL AS string) AS originalTitle")
    ratings = spark.createDataFrame([], "tconst string, numVotes int")
    assert search.search_suggestions(titles, ratings).where("typed = 'name'").count() == 10
    assert "RepartitionByExpression [tconst" in dealt[0] and "], 50" in dealt[0]


def test_titles_move_once_to_be_numbered(spark):
    principals = spark.createDataFrame(
        [("tt1", "nm1", "actor", ["A", None]), ("tt1", "nm1", "actor", None), ("tt1", "nm1", None, ["B"]), ("tt2", "nm1", "self", None)],
        "tconst string, nconst string, category string, characters array<string>",
    )
    crew = spark.createDataFrame([("tt3", ["nm1", None], ["nm1"])], "tconst string, directors array<string>, writers array<string>")
    titles = spark.createDataFrame([("tt1", "One", 1990), ("tt3", "Three", 2000)], "tconst string, primaryTitle string, startYear int")
    ratings = spark.createDataFrame([("tt1", 7.5, 10)], "tconst string, averageRating float, numVotes int")
    names = spark.createDataFrame([("nm1", "Ann")], "nconst string, primaryName string")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        made = people.filmographies(principals, crew, titles, ratings, names)
        plan = made._jdf.queryExecution().executedPlan().toString()
        rows = [tuple(r) for r in made.orderBy("position").collect()]
    finally:
        spark.conf.set(threshold, usual)
    # One shuffle each for the titles and the names, two for the sizes of the years.
    assert plan.count("Exchange hashpartitioning") <= 4
    assert rows == [
        ("nm1", 1, "Ann", "tt3", "Three", 2000, None, ["director", "writer"], []),
        ("nm1", 2, "Ann", "tt1", "One", 1990, 7.5, ["actor"], ["A", "B"]),
        ("nm1", 3, "Ann", "tt2", None, None, None, ["self"], []),
    ]


def test_pages_of_untouched_titles_are_only_copied(spark, monkeypatch, scratch):
    rows = {
        "title_basics": [("tt1", "movie", "One", None, 0, 1990, None, 90, ["Drama"]), ("tt2", "movie", "Two", None, 0, 1991, None, 80, None)],
        "title_ratings": [("tt1", 7.5, 10)],
        "title_crew": [("tt1", ["nm1"], None)],
        "name_basics": [("nm1", "Ann", None, None, None, None)],
        "title_principals": [],
        "title_episode": [],
        "dump_lines": [(1, "title.ratings.tsv", datetime(2026, 12, 1), 1, "tt1\t8.5\t20")],
    }
    tables = {name: spark.createDataFrame(made, TABLE_SCHEMAS[name]) for name, made in rows.items()}
    dump, principals, episodes = (tables.pop(t) for t in ("dump_lines", "title_principals", "title_episode"))
    stored, save = [], refresh.replace_table

    def noted(df, path):
        stored.append(df._jdf.queryExecution().optimizedPlan())
        return save(df, path)

    monkeypatch.setattr(refresh, "replace_table", noted)
    updates = refresh.title_page_updates(tables, principals, episodes, dump, scratch)
    assert [(r.tconst, r.change, r.rating) for r in updates.collect()] == [("tt1", "changed", 8.5)]
    pages = {r.tconst: r.rating for r in read_current(spark, f"{scratch}/title_pages").collect()}
    assert pages == {"tt1": 8.5, "tt2": None}
    assert "Join" not in stored[0].children().apply(0).toString()
