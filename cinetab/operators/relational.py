"""Filters, projections, explodes, joins and aggregates used by the reports.

Each operator is a thin, named composition of built-in DataFrame operations,
so Catalyst can push filters into the Parquet scan, prune columns, pick the
join strategy at run time (adaptive execution broadcasts a side only after
measuring it) and split skewed join partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetab.functions.text import not_nan


# Filters and projections ---------------------------------------------------


def filter_not_null(df: DataFrame, *cols: str) -> DataFrame:
    """Rows where every listed column is present."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def filter_year_range(titles: DataFrame, lo: int, hi: int, col: str = "startYear") -> DataFrame:
    """Titles whose year lies in [lo, hi]; a null year never qualifies."""
    return titles.where(F.col(col).between(lo, hi))


def filter_title_type(titles: DataFrame, title_type: str = "movie") -> DataFrame:
    """Titles of exactly this type (case and spaces matter)."""
    return titles.where(F.col("titleType") == title_type)


def rating_passes(min_rating: float, min_votes: int) -> Column:
    """Rating at least ``min_rating`` compared as 32-bit float, votes at least
    ``min_votes``; NaN never passes (Spark orders NaN above every number)."""
    rating = F.col("averageRating")
    return (
        (rating >= F.lit(min_rating).cast("float"))
        & not_nan(rating)
        & (F.col("numVotes") >= min_votes)
    )


def filter_rating_votes(ratings: DataFrame, min_rating: float, min_votes: int) -> DataFrame:
    """Rating rows passing both thresholds."""
    return ratings.where(rating_passes(min_rating, min_votes))


def filter_min_count(counts: DataFrame, n: int, col: str = "title_count") -> DataFrame:
    """Post-aggregation threshold: keep groups whose count is at least n."""
    return counts.where(F.col(col) >= n)


def explode_list(df: DataFrame, list_col: str, alias: str, keep: Sequence[str]) -> DataFrame:
    """One row per list element with the kept columns; null or empty lists
    give no row, repeated elements give repeated rows."""
    return df.select(*keep, F.explode(list_col).alias(alias))


def explode_genres(titles: DataFrame, keep: Sequence[str] = ("tconst",)) -> DataFrame:
    return explode_list(titles, "genres", "genre", keep)


def explode_known_for(people: DataFrame, keep: Sequence[str] = ("nconst",)) -> DataFrame:
    return explode_list(people, "knownForTitles", "tconst", keep)


def crew_credits(crew: DataFrame) -> DataFrame:
    """(tconst, nconst, directed, written): one row per list element of the
    directors and writers lists; ``directed``/``written`` are 1 or 0."""
    empty = F.array().cast("array<string>")
    credit = "struct<nconst:string,directed:int,written:int>"
    directors = F.transform(
        F.coalesce("directors", empty),
        lambda x: F.struct(x.alias("nconst"), F.lit(1).alias("directed"), F.lit(0).alias("written")),
    )
    writers = F.transform(
        F.coalesce("writers", empty),
        lambda x: F.struct(x.alias("nconst"), F.lit(0).alias("directed"), F.lit(1).alias("written")),
    )
    return crew.select("tconst", F.inline(F.concat(directors, writers).cast(f"array<{credit}>")))


# Joins -----------------------------------------------------------------------


def join_on_title(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Equi-join on ``tconst``; repeated keys on either side multiply."""
    return left.join(right, "tconst", how)


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Column, values: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row with the greatest ``order``.

    ``order`` must be unique within a key for the result to be determined.
    """
    keys = [key] if isinstance(key, str) else list(key)
    packed = F.struct(*[F.col(v) for v in values])
    return df.groupBy(*keys).agg(F.max_by(packed, order).alias("_latest")).select(
        *keys, *[F.col(f"_latest.{v}").alias(v) for v in values]
    )


# Dealing -----------------------------------------------------------------------


def tasks_for(df: DataFrame, rows: int, rows_per_task: int) -> int:
    """Tasks that take about ``rows_per_task`` of ``rows`` each; at least one per core."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // rows_per_task))


# Aggregates --------------------------------------------------------------------


def runtime_stats(keys: Sequence[str], runtime: str = "runtimeMinutes", *, with_count: bool = False) -> list[Column]:
    """Mean (as 32-bit float), minimum and maximum runtime; one fused pass."""
    aggs = [
        F.avg(runtime).cast("float").alias("avg_runtime"),
        F.min(runtime).alias("min_runtime"),
        F.max(runtime).alias("max_runtime"),
    ]
    if with_count:
        aggs.append(F.count(runtime).alias("contributions"))
    return aggs


def grouped_runtime_stats(df: DataFrame, keys: Sequence[str], *, with_count: bool = False) -> DataFrame:
    """Runtime statistics per key; partial aggregation runs before the shuffle,
    so a hot key costs one row per map task."""
    return df.groupBy(*keys).agg(*runtime_stats(keys, with_count=with_count))


def rating_rank_order(rating: str = "averageRating", title: str = "title") -> list[Column]:
    """Best first: numbers descending with NaN after every number, then the
    title ascending in binary code-point order."""
    return [F.isnan(F.col(rating)).asc(), F.col(rating).desc(), F.col(title).asc()]


def best_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each group under ``order``.

    Planned as a per-partition group limit before the shuffle, so each map
    task sends at most one row per group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
