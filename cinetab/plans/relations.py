"""Who belongs together: co-stars, central actors, related titles and people
entered twice.

Pairs are formed only within one title's cast or one person's known-for list,
which hold a few entries each, never within a title's audience: a title in a
tenth of all lists adds one entry per list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetab.functions.text import lower_spaced
from cinetab.operators.graph import cut_lineage
from cinetab.operators.relational import tasks_for
from cinetab.plans.charts import acting_roles
from cinetab.session import computed_once

MIN_SHARED_TITLES = 3
RECOMMENDATIONS = 10
FOLLOW_PARTNERS = 0.85
RELATIVE_ERROR = 0.001
ROLES_PER_TASK = 250_000
PAIRS_PER_BATCH = 500_000


def _pairs(df: DataFrame, items: str, first: str, second: str) -> DataFrame:
    """One row per pair of different elements of the list ``items``, the smaller one first."""
    return df.withColumn(first, F.explode(items)).withColumn(
        second, F.explode(F.filter(items, lambda x: x > F.col(first)))
    ).drop(items)


def frequent_costars(
    principals: DataFrame, titles: DataFrame, people: DataFrame, *, min_titles: int = MIN_SHARED_TITLES
) -> DataFrame:
    """Pairs of actors with at least ``min_titles`` common titles, their names,
    and the first and last start year of those titles."""
    casts = acting_roles(principals).groupBy("tconst").agg(F.collect_set("nconst").alias("cast"))
    years = titles.groupBy("tconst").agg(F.min("startYear").alias("lo"), F.max("startYear").alias("hi"))
    together = _pairs(casts.where(F.size("cast") > 1).join(years, "tconst", "left"), "cast", "person_a", "person_b")
    frequent = together.groupBy("person_a", "person_b").agg(
        F.count(F.lit(1)).alias("titles"), F.min("lo").alias("first_year"), F.max("hi").alias("last_year")
    ).where(F.col("titles") >= min_titles)
    names = computed_once(people.groupBy("nconst").agg(F.min("primaryName").alias("name")), "names")
    for side in "ab":
        named = names.select(F.col("nconst").alias(f"person_{side}"), F.col("name").alias(f"name_{side}"))
        frequent = frequent.join(named, f"person_{side}", "left")
    return frequent.select("person_a", "person_b", "name_a", "name_b", "titles", "first_year", "last_year")


FREQUENT_COSTARS_SQL = """
WITH a AS (SELECT DISTINCT tconst, nconst FROM title_principals WHERE category IN ('actor', 'actress')),
y AS (SELECT tconst, min(startYear) AS lo, max(startYear) AS hi FROM title_basics GROUP BY tconst),
n AS (SELECT nconst, min(primaryName) AS name FROM name_basics GROUP BY nconst),
p AS (
  SELECT a.nconst AS person_a, b.nconst AS person_b, count(*) AS titles, min(lo) AS first_year, max(hi) AS last_year
  FROM a JOIN a b ON a.tconst = b.tconst AND a.nconst < b.nconst LEFT JOIN y ON y.tconst = a.tconst
  GROUP BY ALL HAVING count(*) >= 3)
SELECT person_a, person_b, na.name AS name_a, nb.name AS name_b, titles, first_year, last_year
FROM p LEFT JOIN n na ON na.nconst = person_a LEFT JOIN n nb ON nb.nconst = person_b
"""


def actor_network_rank(principals: DataFrame, *, relative_error: float = RELATIVE_ERROR) -> DataFrame:
    """(nconst, score, partners): how central each actor is among those who act
    together; scores add up to 1.

    A walker moves to a partner with probability 0.85, in proportion to their
    common titles, and to anyone otherwise, as always from an actor without
    partners. The score is the share of time spent at a person.

    With W the sum of a person's common titles over all partners, the walk is
    solved for u = score / W. Common titles are mutual, so a Chebyshev
    iteration applies, which needs far fewer rounds than following the walk.
    The distance to the exact u is at most the largest residual / 0.15 for
    everyone; the loop ends once that is within ``relative_error`` of the
    smallest u.

    What partners pass on is summed per title, so a round moves two numbers
    per role and none per pair of partners. People and titles go by number,
    and the roles stay where they are, dealt by person and by title.
    """
    acts = acting_roles(principals)
    everyone = computed_once(acts.select("nconst").distinct().withColumn("p", F.monotonically_increasing_id()), "actors")
    casts = acts.join(everyone, "nconst").groupBy("tconst").agg(F.collect_set("p").alias("cast")).where(F.size("cast") > 1)
    casts = computed_once(casts.select(F.monotonically_increasing_id().alias("t"), "cast"), "casts")
    roles = casts.select("t", F.explode("cast").alias("p"), (F.size("cast") - 1).alias("others"))
    pairs = _pairs(casts.select("cast"), "cast", "a", "b").distinct()
    partners = pairs.select(F.explode(F.array("a", "b")).alias("p")).groupBy("p").agg(F.count(F.lit(1)).alias("partners"))
    sums = roles.groupBy("p").agg(F.sum("others").alias("W"), F.count(F.lit(1)).alias("titles"))
    members = computed_once(sums.join(partners, "p"), "partners")

    n = everyone.count()
    linked, total, n_roles = members.agg(F.count(F.lit(1)), F.sum("W"), F.sum("titles")).first()
    # Everyone gets ``base`` besides what partners pass on; it is the whole score of an actor without partners.
    base = (1 - FOLLOW_PARTNERS) / ((n - FOLLOW_PARTNERS * (n - linked)) or 1)
    alone = everyone.join(members, "p", "left_anti").select(
        "nconst", F.lit(base).alias("score"), F.lit(0).cast("long").alias("partners")
    )
    if not linked:
        return alone

    parts = tasks_for(principals, n_roles, ROLES_PER_TASK)
    by_person = roles.select("p", "t").repartition(parts, "p").persist()
    by_title = casts.repartition(parts, "t").persist()
    sizes = members.select("p", "W", "titles").repartition(parts, "p").persist()

    start = F.lit((1 - base * (n - linked)) / total)
    state = sizes.select("p", start.alias("u"), start.alias("before"))
    omega = 1.0
    while True:
        held = by_person.join(state, "p").select("t", "u").repartition(parts, "t").groupBy("t").agg(F.sum("u").alias("held"))
        passed = by_title.join(held, "t").select(F.explode("cast").alias("p"), "held")
        passed = passed.repartition(parts, "p").groupBy("p").agg(F.sum("held").alias("held"))
        # A title's sum holds the person's own share too.
        received = F.col("held") - F.col("titles") * F.col("u")
        state = cut_lineage(
            sizes.join(state, "p").join(passed, "p").withColumn("target", (FOLLOW_PARTNERS * received + base) / F.col("W")).select(
                "p",
                (omega * (F.col("target") - F.col("before")) + F.col("before")).alias("u"),
                F.col("u").alias("before"),
                F.abs(F.col("target") - F.col("u")).alias("residual"),
            )
        )
        # The residual belongs to the round's input, which is now ``before``.
        residual, smallest = state.agg(F.max("residual"), F.min("before")).first()
        if residual / (1 - FOLLOW_PARTNERS) <= relative_error * smallest:
            break
        omega = 1 / (1 - FOLLOW_PARTNERS**2 * (omega / 4 if omega > 1 else 1 / 2))
    for kept in (by_person, by_title, sizes):
        kept.unpersist()
    return state.join(members, "p").join(everyone, "p").select(
        "nconst", (F.col("before") * F.col("W")).alias("score"), "partners"
    ).unionByName(alone)


TITLE_PAIRS = "a string, a_n long, b string, b_n long"


def _pairs_of_rows(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Every pair of rows with the same ``p``, by which the rows are sorted."""
    p = rows.column("p").to_numpy()
    later = np.searchsorted(p, p, side="right") - np.arange(len(p)) - 1
    total = np.concatenate(([0], np.cumsum(later)))
    start = 0
    while start < len(p):
        stop = max(start + 1, int(np.searchsorted(total, total[start] + PAIRS_PER_BATCH, side="right")) - 1)
        first = np.repeat(np.arange(start, stop), later[start:stop])
        second = first + 1 + np.arange(len(first)) - (total[first] - total[start])
        a, b = rows.take(pa.array(first)), rows.take(pa.array(second))
        columns = [a.column("tconst"), a.column("n"), b.column("tconst"), b.column("n")]
        yield pa.RecordBatch.from_arrays(columns, ["a", "a_n", "b", "b_n"])
        start = stop


def _pairs_per_person(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(p, tconst, n) sorted by person and title to TITLE_PAIRS, the smaller title first."""
    held = []  # the last person's rows may go on in the next batch
    for batch in batches:
        p = batch.column("p").to_numpy()
        last = int(np.searchsorted(p, p[-1])) if len(p) else 0
        if last:
            yield from _pairs_of_rows(pa.concat_batches([*held, batch.slice(0, last)]))
            held = []
        held.append(batch.slice(last))
    if held:
        yield from _pairs_of_rows(pa.concat_batches(held))


def related_titles(people: DataFrame, titles: DataFrame, *, places: int = RECOMMENDATIONS) -> DataFrame:
    """For each title, up to ``places`` titles that share the most of its people.

    The score is the number of people known for both titles over the number
    known for at least one. Each link carries its title's number of people, so
    a pair is scored without looking either title up again, and each task
    passes on at most ``places`` rows of a title.

    Lists are merged once per person and travel whole; from then on people go
    by number, which is quicker to deal and sort by than their keys.
    """
    lists = people.where("knownForTitles IS NOT NULL").select("nconst", "knownForTitles").repartition("nconst")
    lists = lists.groupBy("nconst").agg(F.array_distinct(F.flatten(F.collect_list("knownForTitles"))).alias("known"))
    lists = computed_once(lists.select(F.monotonically_increasing_id().alias("p"), "known"), "known-for")
    sizes = lists.select(F.explode("known").alias("tconst")).groupBy("tconst").agg(F.count(F.lit(1)).alias("n"))
    sizes = computed_once(sizes.join(titles.select("tconst"), "tconst", "left_semi"), "title-people")
    # Looked up by hash, the links need no sorting by title.
    links = lists.where(F.size("known") > 1).select("p", F.explode("known").alias("tconst"))
    links = links.join(sizes.hint("shuffle_hash"), "tconst").select("p", "tconst", "n")
    pairs = links.repartition("p").sortWithinPartitions("p", "tconst").mapInArrow(_pairs_per_person, TITLE_PAIRS)
    shared = pairs.groupBy("a", "a_n", "b", "b_n").agg(F.count(F.lit(1)).alias("people"))
    score = F.col("people") / (F.col("a_n") + F.col("b_n") - F.col("people"))
    directions = F.array(
        F.struct(F.col("a").alias("tconst"), F.col("b").alias("related_tconst")),
        F.struct(F.col("b").alias("tconst"), F.col("a").alias("related_tconst")),
    )
    candidates = shared.select("people", score.alias("score"), F.inline(directions))
    order = Window.partitionBy("tconst").orderBy(F.desc("score"), F.desc("people"), "related_tconst")
    ranked = candidates.withColumn("position", F.row_number().over(order)).where(F.col("position") <= places)
    return ranked.select("tconst", "position", "related_tconst", "people", "score")


RELATED_TITLES_SQL = """
WITH k AS (SELECT DISTINCT nconst, unnest(knownForTitles) AS tconst FROM name_basics),
l AS (SELECT * FROM k WHERE tconst IN (SELECT tconst FROM title_basics)),
n AS (SELECT tconst, count(*) AS n FROM l GROUP BY tconst),
p AS (SELECT a.tconst, b.tconst AS related_tconst, count(*) AS people
      FROM l a JOIN l b ON a.nconst = b.nconst AND a.tconst <> b.tconst GROUP BY ALL),
s AS (SELECT p.*, people / (x.n + y.n - people) AS score
      FROM p JOIN n x ON x.tconst = p.tconst JOIN n y ON y.tconst = p.related_tconst)
SELECT tconst,
       CAST(row_number() OVER (PARTITION BY tconst ORDER BY score DESC, people DESC, related_tconst) AS INTEGER) AS position,
       related_tconst, people, score
FROM s QUALIFY position <= 10
"""


def likely_duplicate_people(people: DataFrame) -> DataFrame:
    """(name, birthYear, tconst, people): different keys with one name, one
    birth year and a common known-for title.

    Names are compared in lower case with white space evened out; people
    without a name are left out, and an unknown birth year matches only
    another unknown one.
    """
    named = people.select(lower_spaced("primaryName").alias("name"), "birthYear", "nconst", "knownForTitles")
    # Dealt by name and year, each name travels once and not once per title.
    named = named.where("name != '' AND knownForTitles IS NOT NULL").repartition("name", "birthYear")
    entries = named.select("name", "birthYear", F.explode("knownForTitles").alias("tconst"), "nconst")
    key = ["name", "birthYear", "tconst"]
    repeated = entries.withColumn("entries", F.count(F.lit(1)).over(Window.partitionBy(key))).where("entries > 1")
    return repeated.groupBy(key).agg(F.array_sort(F.collect_set("nconst")).alias("people")).where(F.size("people") > 1)


LIKELY_DUPLICATE_PEOPLE_SQL = r"""
WITH e AS (
  SELECT trim(regexp_replace(lower(primaryName), '\s+', ' ', 'g')) AS name, birthYear,
         unnest(knownForTitles) AS tconst, nconst
  FROM name_basics)
SELECT name, birthYear, tconst, list_sort(list(DISTINCT nconst)) AS people
FROM e WHERE name <> '' GROUP BY ALL HAVING count(DISTINCT nconst) > 1
"""
