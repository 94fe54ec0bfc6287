"""Graph traversal over membership links (person to title or list element).

Both algorithms work on the bipartite graph of members and the groups they
belong to, never on member pairs: a group with k members contributes k
links, not k^2 edges, so a title credited to thousands of people or a key
named in a tenth of all lists costs one link per member.

Each round is a few joins and aggregations. Its state is saved in the
session's checkpoint folder, as a table or as a reliable checkpoint; that
cuts the lineage, so a lost executor recomputes at most one round.
"""

from __future__ import annotations

import itertools

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetab.session import checkpoint_root, computed_once


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved as a reliable checkpoint."""
    checkpoint_root(df.sparkSession)
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    saved = df.checkpoint(eager=True)
    df.unpersist()
    return saved


def connected_components(links: DataFrame, member: str, group: str) -> DataFrame:
    """(member, component, size): each member's component under "shares a group".

    ``component`` is the smallest member of the component, ``size`` its number
    of members. Members go by number in their own order, and each is tied to
    the smallest one of every group it belongs to. A round:

    1. every member points to the smallest member it is tied to;
    2. pointers are followed to their ends, in steps that double;
    3. ties move to those ends. Ties within one end are settled and go, so
       each round works on what the last one left.

    Nothing but the first step, which finds the smallest member per group,
    moves the members' own keys, until these are put back at the end. Each
    round's tables are saved, which keeps the joins keyed by a large
    component's number eligible for skew splitting.
    """
    links = computed_once(links.select(F.col(member).alias("m"), F.col(group).alias("g")).where("m IS NOT NULL"), "links")
    members = links.select("m").distinct().orderBy("m").select("m", F.monotonically_increasing_id().alias("id"))
    members = computed_once(members, "members")
    smallest = F.min("id").over(Window.partitionBy("g"))
    ties = links.where("g IS NOT NULL").join(members, "m").select(F.col("id").alias("a"), smallest.alias("b")).where("a > b")
    labels = members.select("m", F.col("id").alias("label"))
    while True:
        ties = computed_once(ties, "ties")
        if ties.isEmpty():
            break
        ends = _followed(ties.groupBy("a").agg(F.min("b").alias("b")))
        labels = _moved(labels, "label", ends)
        between = _moved(_moved(ties, "a", ends), "b", ends).where("a != b")
        ties = between.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    labels = computed_once(labels, "labels")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    components = members.select(F.col("id").alias("label"), F.col("m").alias("component")).join(sizes, "label")
    return labels.join(computed_once(components, "components"), "label").select(F.col("m").alias(member), "component", "size")


def _moved(df: DataFrame, column: str, pointers: DataFrame) -> DataFrame:
    """``df`` with the numbers in ``column`` replaced by those that they point to, if any."""
    to = pointers.select(F.col("a").alias(column), F.col("b").alias("_to"))
    return df.join(to, column, "left").withColumn(column, F.coalesce("_to", column)).drop("_to")


def _followed(pointers: DataFrame) -> DataFrame:
    """Pointers (a, b) from numbers to smaller ones, each led on to where its chain ends."""
    pointers = computed_once(pointers, "pointers")
    while True:
        further = pointers.select(F.col("a").alias("b"), F.col("b").alias("_to"))
        led = pointers.select("a", "b").join(further, "b", "left")
        led = led.select("a", F.coalesce("_to", "b").alias("b"), F.col("_to").isNotNull().alias("led"))
        pointers = computed_once(led, "pointers")
        if pointers.where("led").isEmpty():
            return pointers.select("a", "b")


def bfs_distances(links: DataFrame, member: str, group: str, start: DataFrame) -> DataFrame:
    """(member, distance): fewest group-sharing steps from the ``start``
    members (a one-column DataFrame), which are at distance 0.

    Breadth-first by frontier: each round expands only the members reached
    in the previous round (their groups, then those groups' members) and
    keeps the members not reached before. A group is expanded at most twice
    (when first met, and once more from the members it brought in, which
    adds nothing), so no table of visited groups has to be kept. Each
    distance is its own saved table, so a round saves only its frontier.
    The round's groups are saved too: the join of all links with them is
    keyed by group (where a hot group sits), and a saved input keeps that
    join eligible for adaptive skew splitting.
    """
    links = cut_lineage(links.select(F.col(member).alias("m"), F.col(group).alias("g")).distinct())
    frontier = cut_lineage(start.select(F.col(start.columns[0]).alias("m")).distinct())
    layers = [frontier.withColumn("distance", F.lit(0))]
    reached = frontier
    for d in itertools.count(1):
        groups = cut_lineage(links.join(frontier, "m", "left_semi").select("g").distinct())
        new_members = links.join(groups, "g", "left_semi").select("m").distinct().join(reached, "m", "left_anti")
        frontier = cut_lineage(new_members)
        if frontier.isEmpty():
            result = layers[0]
            for layer in layers[1:]:
                result = result.unionByName(layer)
            return result.select(F.col("m").alias(member), "distance")
        layers.append(frontier.withColumn("distance", F.lit(d)))
        reached = reached.unionByName(frontier)
