"""Collaboration networks: crew components and degrees of separation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetab.operators.graph import bfs_distances, connected_components
from cinetab.functions.text import decade_start
from cinetab.operators.relational import crew_credits
from cinetab.plans.profiles import known_for_links

DEFAULT_SOURCE = "nm0000001"


def crew_collaboration_components(crew: DataFrame) -> DataFrame:
    """(nconst, component, size): directors and writers grouped into
    components of people credited on a common title (either list, any row
    of that title); component is the component's smallest person string."""
    credits = crew_credits(crew).select("nconst", "tconst")
    return connected_components(credits, "nconst", "tconst")


def separation_from_person(people: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """(nconst, distance): fewest steps from ``source`` where a step links
    two people sharing a known-for element (existing title or not). The
    source is at 0 when it has a people row; no row gives an empty result."""
    links = known_for_links(people)
    start = people.where(F.col("nconst") == source).select("nconst")
    return bfs_distances(links, "nconst", "tconst", start).select(
        "nconst", F.col("distance").cast("int").alias("distance")
    )


def crew_components_by_decade(crew: DataFrame, titles: DataFrame) -> DataFrame:
    """(decade, nconst, component, size): collaboration components built
    from the titles of one decade at a time.

    All decades are solved in one run: a person in a decade and a title in
    a decade are nodes of their own (keys prefixed with the zero-padded
    decade), so components never cross decades. A title whose rows disagree
    on the year belongs to each of its decades.
    """
    decades = titles.where(F.col("startYear").isNotNull()).select(
        "tconst", decade_start("startYear").alias("decade")
    ).distinct()
    credits = crew_credits(crew).select("nconst", "tconst").join(decades, "tconst")
    prefix = F.format_string("%05d|", F.col("decade"))
    links = credits.select(
        F.concat(prefix, F.col("nconst")).alias("person"), F.concat(prefix, F.col("tconst")).alias("title")
    )
    sized = connected_components(links, "person", "title")
    return sized.select(
        F.split("person", r"\|", 2)[0].cast("int").alias("decade"),
        F.split("person", r"\|", 2)[1].alias("nconst"),
        F.split("component", r"\|", 2)[1].alias("component"),
        "size",
    )
