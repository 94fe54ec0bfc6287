"""Declared schemas of the catalogue tables and of the raw dump lines.

The four typed tables mirror the layout of the published tab-separated dump
files: one column per field, in file order. Each dump file also has a field
specification (`FIELD_SPECS`) that drives line validation and parsing, so the
schema and the parser cannot drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

STRING_LIST = T.ArrayType(T.StringType(), containsNull=True)

TITLE_BASICS = T.StructType(
    [
        T.StructField("tconst", T.StringType(), False),
        T.StructField("titleType", T.StringType(), True),
        T.StructField("primaryTitle", T.StringType(), True),
        T.StructField("originalTitle", T.StringType(), True),
        T.StructField("isAdult", T.IntegerType(), False),
        T.StructField("startYear", T.IntegerType(), True),
        T.StructField("endYear", T.IntegerType(), True),
        T.StructField("runtimeMinutes", T.IntegerType(), True),
        T.StructField("genres", STRING_LIST, True),
    ]
)

TITLE_RATINGS = T.StructType(
    [
        T.StructField("tconst", T.StringType(), False),
        T.StructField("averageRating", T.FloatType(), False),
        T.StructField("numVotes", T.IntegerType(), False),
    ]
)

TITLE_CREW = T.StructType(
    [
        T.StructField("tconst", T.StringType(), False),
        T.StructField("directors", STRING_LIST, True),
        T.StructField("writers", STRING_LIST, True),
    ]
)

NAME_BASICS = T.StructType(
    [
        T.StructField("nconst", T.StringType(), False),
        T.StructField("primaryName", T.StringType(), True),
        T.StructField("birthYear", T.IntegerType(), True),
        T.StructField("deathYear", T.IntegerType(), True),
        T.StructField("primaryProfession", STRING_LIST, True),
        T.StructField("knownForTitles", STRING_LIST, True),
    ]
)

DUMP_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("file", T.StringType(), False),
        T.StructField("drop_time", T.TimestampType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

TITLE_EPISODE = T.StructType(
    [
        T.StructField("tconst", T.StringType(), False),
        T.StructField("parentTconst", T.StringType(), False),
        T.StructField("seasonNumber", T.IntegerType()),
        T.StructField("episodeNumber", T.IntegerType()),
    ]
)

TITLE_PRINCIPALS = T.StructType(
    [
        T.StructField("tconst", T.StringType(), False),
        T.StructField("ordering", T.IntegerType(), False),
        T.StructField("nconst", T.StringType(), False),
        T.StructField("category", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("characters", T.ArrayType(T.StringType())),
    ]
)

TABLE_SCHEMAS = {
    "title_basics": TITLE_BASICS,
    "title_ratings": TITLE_RATINGS,
    "title_crew": TITLE_CREW,
    "name_basics": NAME_BASICS,
    "title_episode": TITLE_EPISODE,
    "title_principals": TITLE_PRINCIPALS,
    "dump_lines": DUMP_LINES,
}

# Key column of each typed table that the daily dumps update.
TABLE_KEYS = {
    "title_basics": "tconst",
    "title_ratings": "tconst",
    "title_crew": "tconst",
    "name_basics": "nconst",
}


@dataclass(frozen=True)
class FieldSpec:
    """How one tab-separated field is judged and typed.

    kind is one of ``text`` (kept as is), ``int`` (strict 32-bit integer),
    ``float`` (strict decimal, NaN or Infinity, stored as 32-bit float) and
    ``list`` (comma-separated strings).
    """

    name: str
    kind: str
    required: bool = False


# Field layout of each dump file, in file order. Required fields may not be
# the null marker; the number of specs is the exact field count of a line.
FIELD_SPECS: dict[str, tuple[FieldSpec, ...]] = {
    "title.basics.tsv": (
        FieldSpec("tconst", "text", True),
        FieldSpec("titleType", "text"),
        FieldSpec("primaryTitle", "text"),
        FieldSpec("originalTitle", "text"),
        FieldSpec("isAdult", "int", True),
        FieldSpec("startYear", "int"),
        FieldSpec("endYear", "int"),
        FieldSpec("runtimeMinutes", "int"),
        FieldSpec("genres", "list"),
    ),
    "title.ratings.tsv": (
        FieldSpec("tconst", "text", True),
        FieldSpec("averageRating", "float", True),
        FieldSpec("numVotes", "int", True),
    ),
    "title.crew.tsv": (
        FieldSpec("tconst", "text", True),
        FieldSpec("directors", "list"),
        FieldSpec("writers", "list"),
    ),
    "name.basics.tsv": (
        FieldSpec("nconst", "text", True),
        FieldSpec("primaryName", "text"),
        FieldSpec("birthYear", "int"),
        FieldSpec("deathYear", "int"),
        FieldSpec("primaryProfession", "list"),
        FieldSpec("knownForTitles", "list"),
    ),
}

# Dump file name of each typed table, and back.
FILE_OF_TABLE = {
    "title_basics": "title.basics.tsv",
    "title_ratings": "title.ratings.tsv",
    "title_crew": "title.crew.tsv",
    "name_basics": "name.basics.tsv",
}
TABLE_OF_FILE = {v: k for k, v in FILE_OF_TABLE.items()}
