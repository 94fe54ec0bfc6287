"""Writing typed tables back out in the dump text format.

Lines are headerless, tab-separated and unquoted, with ``\\N`` for null and
comma-joined lists, so the strict loaders read them back (see each
function for the values that cannot round-trip).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetab.functions.text import float_text, int_text, join_fields, join_list
from cinetab.sources.versions import replace_table


def title_ratings_lines(ratings: DataFrame) -> DataFrame:
    """(line): one line per rating row, repeats kept.

    The rating is written as the shortest text that reads back as the same
    32-bit float, so loading the lines returns the rows, NaN included.
    """
    return ratings.select(
        join_fields(
            F.col("tconst"), float_text("averageRating"), int_text("numVotes")
        ).alias("line")
    )


def title_basics_lines(titles: DataFrame) -> DataFrame:
    """(line): one line per title row, repeats kept, nulls as ``\\N``.

    Rows cannot round-trip when their genre list is empty, ends with an
    empty element or has an element with a comma, or when text holds a tab,
    a line break or exactly ``\\N``.
    """
    return titles.select(
        join_fields(
            F.col("tconst"),
            F.col("titleType"),
            F.col("primaryTitle"),
            F.col("originalTitle"),
            int_text("isAdult"),
            int_text("startYear"),
            int_text("endYear"),
            int_text("runtimeMinutes"),
            join_list("genres"),
        ).alias("line")
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write lines as text files, the new version of the export at ``path``."""
    replace_table(lines, path, "text", lineSep="\n")


EXPORT_TITLE_BASICS_TSV_SQL = r"""
SELECT concat_ws(chr(9), tconst, coalesce(titleType, '\N'), coalesce(primaryTitle, '\N'),
       coalesce(originalTitle, '\N'), CAST(isAdult AS VARCHAR), coalesce(CAST(startYear AS VARCHAR), '\N'),
       coalesce(CAST(endYear AS VARCHAR), '\N'), coalesce(CAST(runtimeMinutes AS VARCHAR), '\N'),
       coalesce(array_to_string(genres, ','), '\N')) AS line
FROM title_basics
"""
