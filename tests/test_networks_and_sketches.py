"""Graph, sketch and model jobs, checked against brute force in Python or
held-out accuracy."""

from __future__ import annotations

import math
import os
from collections import defaultdict, deque

import pyarrow.parquet as pq
import pytest
from compare import spark_rows

from cinetab import jobs
from cinetab.plans import network, prediction
from cinetab.schemas import NAME_BASICS, TITLE_CREW


def table(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def test_components_match_union_find(spark, sf001):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_title = defaultdict(set)
    for r in table(sf001, "title_crew"):
        for p in (r["directors"] or []) + (r["writers"] or []):
            by_title[r["tconst"]].add(p)
            find(p)
    for people in by_title.values():
        people = sorted(people)
        for p in people[1:]:
            a, b = find(people[0]), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for p in parent:
        members[find(p)].append(p)
    expected = {p: (min(ms), len(ms)) for ms in members.values() for p in ms}
    got = {n: (c, s) for n, c, s in spark_rows(jobs.crew_collaboration_components(spark, sf001))}
    assert got == expected


def test_components_long_chain(spark):
    # a chain p00 - p01 - ... - p39 through titles shared by neighbours, listed backwards
    rows = [(f"t{i:02d}", [f"p{i + 1:02d}"], [f"p{i:02d}"]) for i in range(39)][::-1]
    rows.append(("solo", ["q"], None))
    crew = spark.createDataFrame(rows, TITLE_CREW)
    got = {n: (c, s) for n, c, s in spark_rows(network.crew_collaboration_components(crew))}
    assert got["p39"] == ("p00", 40) and got["q"] == ("q", 1) and len(got) == 41


def test_separation_matches_bfs(spark, sf001):
    people_of = defaultdict(set)
    elems_of = defaultdict(set)
    rows = table(sf001, "name_basics")
    for r in rows:
        for e in r["knownForTitles"] or []:
            people_of[e].add(r["nconst"])
            elems_of[r["nconst"]].add(e)
    source = network.DEFAULT_SOURCE
    assert any(r["nconst"] == source for r in rows)
    dist = {source: 0}
    queue = deque([source])
    while queue:
        p = queue.popleft()
        for e in elems_of[p]:
            for q in people_of[e]:
                if q not in dist:
                    dist[q] = dist[p] + 1
                    queue.append(q)
    got = dict(spark_rows(jobs.separation_from_person(spark, sf001)))
    assert got == dist


def test_separation_source_without_list(spark):
    # people made up for the test
    people = spark.createDataFrame(
        [("a", "A", None, None, None, None), ("b", "B", None, None, None, ["x"])], NAME_BASICS
    )
    assert spark_rows(network.separation_from_person(people, "a")) == [("a", 0)]
    assert spark_rows(network.separation_from_person(people, "zz")) == []


@pytest.mark.parametrize("which", ["sf0.01", "sf0.1", "odd"])
def test_approx_quantiles_within_rank_tolerance(spark, sf001, sf01, odd_dir, which):
    data_dir = {"sf0.01": sf001, "sf0.1": sf01, "odd": odd_dir}[which]
    contrib = defaultdict(list)
    for r in table(data_dir, "title_basics"):
        if r["runtimeMinutes"] is not None and r["genres"] is not None:
            for g in r["genres"]:
                contrib[g].append(r["runtimeMinutes"])
    got = {g: (p50, p90, n) for g, p50, p90, n in spark_rows(jobs.approx_runtime_quantiles_per_genre(spark, data_dir))}
    assert set(got) == set(contrib)
    for g, values in contrib.items():
        values.sort()
        n = len(values)
        p50, p90, count = got[g]
        assert count == n
        for q, v in ((0.5, p50), (0.9, p90)):
            k = max(1, math.ceil(q * n))
            ok = [j for j in range(1, n + 1) if values[j - 1] == v and abs(j - k) <= 0.01 * n]
            assert ok, (g, q, v)


@pytest.mark.parametrize("which", ["sf0.01", "sf0.1"])
def test_approx_people_per_year_within_five_percent(spark, sf001, sf01, which):
    data_dir = sf001 if which == "sf0.01" else sf01
    years = defaultdict(set)
    for r in table(data_dir, "title_basics"):
        if r["startYear"] is not None:
            years[r["tconst"]].add(r["startYear"])
    exact = defaultdict(set)
    for r in table(data_dir, "name_basics"):
        for e in r["knownForTitles"] or []:
            for y in years.get(e, ()):
                exact[y].add(r["nconst"])
    got = dict(spark_rows(jobs.approx_people_per_start_year(spark, data_dir)))
    assert set(got) == set(exact)
    for y, people in exact.items():
        assert abs(got[y] - len(people)) <= 0.05 * len(people), (y, got[y], len(people))


def test_rating_prediction_beats_mean_on_held_out_titles(spark, sf001):
    titles = spark.read.parquet(os.path.join(sf001, "title_basics.parquet"))
    ratings = spark.read.parquet(os.path.join(sf001, "title_ratings.parquet"))
    rmse, baseline = prediction.holdout_rmse(titles, ratings)
    assert rmse < baseline


def test_rating_prediction_scores_every_title(spark, sf001):
    out = jobs.rating_prediction(spark, sf001)
    keys = {r["tconst"] for r in table(sf001, "title_basics")}
    got = spark_rows(out.select("tconst", "predicted_rating"))
    assert {k for k, _ in got} == keys and len(got) == len(keys)
    assert all(p is not None and not math.isnan(p) for _, p in got)


def test_components_by_decade_match_union_find(spark, sf001):
    decades = defaultdict(set)
    for r in table(sf001, "title_basics"):
        if r["startYear"] is not None:
            decades[r["tconst"]].add(r["startYear"] // 10 * 10)
    by_group = defaultdict(set)
    for r in table(sf001, "title_crew"):
        for d in decades.get(r["tconst"], ()):
            for p in (r["directors"] or []) + (r["writers"] or []):
                by_group[(d, r["tconst"])].add(p)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (d, _), people in by_group.items():
        people = sorted(people)
        for p in people:
            find((d, p))
        for p in people[1:]:
            a, b = find((d, people[0])), find((d, p))
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for node in parent:
        members[find(node)].append(node)
    expected = {node: (min(ms)[1], len(ms)) for ms in members.values() for node in ms}
    got = {(d, n): (c, s) for d, n, c, s in spark_rows(jobs.crew_components_by_decade(spark, sf001))}
    assert got == expected


def test_components_long_shuffled_chain(spark):
    # 300 made-up people in one chain, names shuffled so the smallest sits mid-chain
    import random

    names = [f"p{i:03d}" for i in range(300)]
    random.Random(7).shuffle(names)
    rows = [(f"t{i:03d}", [names[i]], [names[i + 1]]) for i in range(299)]
    crew = spark.createDataFrame(rows, TITLE_CREW)
    got = {n: (c, s) for n, c, s in spark_rows(network.crew_collaboration_components(crew))}
    assert got == {n: ("p000", 300) for n in names}


def test_component_rounds_save_numbers_and_shrink(spark, monkeypatch):
    """Made-up links: two chains whose keys alternate between high and low, one person alone, and missing keys."""
    from cinetab.operators import graph

    saved = []

    def recorded(df, purpose):
        table = computed_once(df, purpose)
        if purpose == "ties":
            saved.append((dict(table.dtypes), table.count()))
        return table

    computed_once = graph.computed_once
    monkeypatch.setattr(graph, "computed_once", recorded)
    chains = [["a", "x", "c", "w", "b", "v"], ["m", "z", "n"]]
    rows = [(p, f"{c[0]}{i}") for c in chains for i in range(len(c) - 1) for p in c[i : i + 2]]
    rows += [("solo", "s"), ("no group", None), ("other", None), (None, "s"), (None, "a0")]
    got = graph.connected_components(spark.createDataFrame(rows, "person string, title string"), "person", "title")
    expected = {(p, min(c), len(c)) for c in chains + [["solo"], ["no group"], ["other"]] for p in c}
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert all(types == {"a": "bigint", "b": "bigint"} for types, _ in saved)
    sizes = [n for _, n in saved]
    assert sizes[0] == 7 and sizes[-1] == 0 and all(b < a for a, b in zip(sizes, sizes[1:]))


def test_rating_prediction_takes_infinite_ratings_and_tied_rows(spark):
    """Made-up titles; one key has two rows that differ in type only, given in both orders."""
    from cinetab.plans import prediction
    from cinetab.schemas import TITLE_BASICS, TITLE_RATINGS

    titles = [(f"tt{i}", "movie", "A", "A", 0, 1990 + i, None, 80 + i, ["Drama"]) for i in range(12)]
    titles.append(("tt3", "short", "A", "A", 0, 1993, None, 83, ["Drama"]))
    scores = [(f"tt{i}", 5.0 + i / 10, 100) for i in range(10)] + [("tt10", float("inf"), 5), ("tt11", float("nan"), 5)]
    ratings = spark.createDataFrame(scores, TITLE_RATINGS)
    results = []
    for rows in (titles, titles[::-1]):
        found = prediction.rating_prediction(spark.createDataFrame(rows, TITLE_BASICS), ratings).collect()
        results.append({r.tconst: (r.rated, round(r.predicted_rating, 6)) for r in found})
    assert results[0] == results[1] and len(results[0]) == 12
    assert not results[0]["tt10"][0] and not results[0]["tt11"][0]
