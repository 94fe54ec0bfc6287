"""Plan shape: built-in expressions only, no pair-producing joins, filters
and column pruning reaching the scan, and results independent of how the
input is partitioned."""

from __future__ import annotations

import pytest
from compare import assert_same_multiset, spark_rows
from pyspark.sql import functions as F

from cinetab import jobs
from cinetab.plans import catalogue, profiles, quality
from cinetab.sources import read_catalogue

BATCH_JOBS = [
    "genre_runtime_stats",
    "popular_top_rated_titles",
    "best_title_by_decade_genre",
    "people_with_recent_titles",
    "people_with_recent_titles_per_row",
    "count_known_for_matches",
    "genre_rating_summary",
    "rated_movie_stats_by_decade_genre",
    "crew_with_recent_movies",
    "titles_per_crew_member",
    "known_for_title_popularity",
    "people_known_for_by_decade",
    "genre_pair_counts",
    "repeated_keys",
    "dangling_known_for_titles",
    "dangling_crew_people",
    "invalid_dump_lines",
    "dump_drop_summary",
    "late_dump_lines",
    "new_titles_per_drop",
    "merge_rating_drops",
    "merge_title_drops",
    "load_title_basics_quarantined",
    "approx_runtime_quantiles_per_genre",
    "approx_people_per_start_year",
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


def executed_plan(df) -> str:
    """The final adaptive plan, after running the DataFrame itself."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_python_or_pair_joins(spark, sf001, name):
    plan = executed_plan(getattr(jobs, name)(spark, sf001))
    for op in FORBIDDEN:
        assert op not in plan, (name, op)


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = jobs.popular_top_rated_titles(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(titleType), IsNotNull(startYear), EqualTo(titleType,movie)" in plan
    assert "ReadSchema: struct<tconst:string,titleType:string,primaryTitle:string,startYear:int>" in plan
    assert "GreaterThanOrEqual(averageRating,7.5)" in plan


def test_per_group_limit_runs_before_the_shuffle(spark, sf001):
    plan = executed_plan(jobs.best_title_by_decade_genre(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_aggregates_are_partial_before_the_shuffle(spark, sf001):
    plan = executed_plan(jobs.genre_runtime_stats(spark, sf001))
    assert "partial_avg" in plan and "partial_min" in plan


def test_results_do_not_depend_on_partitioning(spark, sf001):
    cat = read_catalogue(spark, sf001)
    spread_titles = cat.titles.repartition(37)
    spread_people = cat.people.repartition(23, "primaryName")
    for build in (
        lambda t, r, p: catalogue.genre_runtime_stats(t),
        lambda t, r, p: catalogue.popular_top_rated_titles(t, r),
        lambda t, r, p: catalogue.best_title_by_decade_genre(t, r),
        lambda t, r, p: catalogue.people_with_recent_titles(t, p),
        lambda t, r, p: catalogue.count_known_for_matches(t, p),
    ):
        a = spark_rows(build(cat.titles, cat.ratings, cat.people))
        b = spark_rows(build(spread_titles, cat.ratings.coalesce(1), spread_people))
        assert_same_multiset(a, b)


def test_hot_key_join_is_split_and_exact(spark):
    """One title is named by a third of all person rows (names made up for
    the test); with broadcasting off, the join's hot partition is split
    across tasks and the counts stay exact."""
    from cinetab.schemas import NAME_BASICS, TITLE_BASICS

    people_rows = []
    for i in range(6000):
        titles = ["tthot", f"tt{i}"] if i % 3 == 0 else [f"tt{i}", f"tt{i + 1}"]
        people_rows.append((f"nm{i}", f"Person {i % 500}", None, None, None, titles))
    title_rows = [(f"tt{i}", "movie", f"T{i}", None, 0, 2015, None, 90, ["Drama"]) for i in range(6001)]
    title_rows.append(("tthot", "movie", "Hot", None, 0, 2012, None, 90, ["Drama"]))
    people = spark.createDataFrame(people_rows, NAME_BASICS)
    titles = spark.createDataFrame(title_rows, TITLE_BASICS)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2048",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = catalogue.count_per_person(titles, people.repartition(8))
        got = {n: c for n, _, c in spark_rows(df)}
        plan = df._jdf.queryExecution().executedPlan().toString()
        crew = people.select(F.col("nconst").alias("tconst"), F.array(F.lit("nmhot"), "nconst").alias("directors"), F.lit(None).cast("array<string>").alias("writers"))
        others = {
            "decades": (profiles.people_known_for_by_decade(people.repartition(8), titles), 6000),
            "titles": (quality.dangling_known_for_titles(people.repartition(8), titles.where("tconst != 'tthot'")), 2000),
            "people": (quality.dangling_crew_people(crew.repartition(8), people), 6000),
        }
        counts = {name: len(spark_rows(job)) for name, (job, _) in others.items()}
        plans = {name: job._jdf.queryExecution().executedPlan().toString() for name, (job, _) in others.items()}
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "skew=true" in plan, plan
    assert len(got) == 6000 and all(c == 2 for c in got.values())
    assert counts == {name: expected for name, (_, expected) in others.items()}
    assert all("skew=true" in p for p in plans.values()), [name for name, p in plans.items() if "skew=true" not in p]


def test_people_are_spread_over_tasks_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(profiles, "PEOPLE_PER_TASK", 100, raising=False)
    people = spark.range(4000).selectExpr("concat('nm', id) AS nconst", "array('t1', 't2') AS knownForTitles")
    titles = spark.createDataFrame([("t1", 1990), ("t2", 1994)], "tconst string, startYear int")
    counted = profiles.people_known_for_by_decade(people, titles)
    assert counted.where("decade = 1990 AND titles = 2").count() == 4000
    assert counted.select(F.spark_partition_id()).distinct().count() == 40


def test_duplicate_people_travel_once_per_name(spark, sf001):
    """People are dealt by name and year before their titles become rows, and are not dealt again."""
    plan = executed_plan(jobs.likely_duplicate_people(spark, sf001)).split("== Initial Plan ==")[0]
    steps = [line for line in plan.splitlines() if "Exchange" in line or "Generate" in line]
    assert ["Generate" in line for line in steps] == [True, False], steps  # printed from the last step to the first
