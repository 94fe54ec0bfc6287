"""Runnable jobs: each takes a session and the folder holding the tables
(``<name>.parquet`` per table) and returns the lazy result DataFrame.

These are the named entry points of the library; ``python -m cinetab``
runs any of them and writes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetab.functions import text
from cinetab.operators import relational as rel
from cinetab.operators.validation import judge_any_lines, require_valid
from cinetab.plans import (
    approx,
    catalogue,
    charts,
    drop_reports,
    exports,
    ingest,
    network,
    people,
    prediction,
    profiles,
    quality,
    refresh,
    relations,
    search,
)
from cinetab.session import new_work_dir
from cinetab.sources import (
    drop_literal,
    dump_stream_path,
    read_catalogue,
    read_dump_lines,
    read_dump_stream,
    read_tsv_lines,
    read_table,
    read_table_in_file_order,
)
from cinetab.sources.versions import current_path, read_current
from cinetab.streaming import dump_stream


def _titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "title_basics")


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "title_ratings")


def _crew(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "title_crew")


def _people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "name_basics")


def _episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "title_episode")


def _principals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "title_principals")


# Catalogue reports ----------------------------------------------------------------


def genre_runtime_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runtime mean, minimum and maximum per genre over all titles."""
    return catalogue.genre_runtime_stats(_titles(spark, data_dir))


def genre_runtime_stats_by_title_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runtime mean, minimum, maximum and contributions per title type and genre."""
    return catalogue.genre_runtime_stats_by_title_type(_titles(spark, data_dir))


def popular_top_rated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles of 1990-2018 movies rated at least 7.5 from at least 500,000 votes."""
    return catalogue.popular_top_rated_titles(_titles(spark, data_dir), _ratings(spark, data_dir))


def popular_top_rated_titles_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The popular-titles report with each title row once, however many passing ratings."""
    return catalogue.popular_top_rated_titles_distinct_ids(
        _titles(spark, data_dir), _ratings(spark, data_dir)
    )


def best_title_by_decade_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-rated movie per decade digit and genre, 1900-1999, sorted."""
    return catalogue.best_title_by_decade_genre(_titles(spark, data_dir), _ratings(spark, data_dir))


def best_title_by_decade_genre_last_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best movie per decade and genre, using each title's last rating row in file order."""
    return catalogue.best_title_by_decade_genre_last_rating(
        _titles(spark, data_dir), read_table_in_file_order(spark, data_dir, "title_ratings")
    )


def lookup_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rated title row with its key's last rating row in file order."""
    return catalogue.lookup_rating(
        _titles(spark, data_dir), read_table_in_file_order(spark, data_dir, "title_ratings")
    )


def rated_movie_stats_by_decade_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, mean rating and votes of each best-movie candidate pool."""
    return catalogue.rated_movie_stats_by_decade_genre(_titles(spark, data_dir), _ratings(spark, data_dir))


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: rated titles, plain and vote-weighted mean rating, total votes."""
    return catalogue.genre_rating_summary(_titles(spark, data_dir), _ratings(spark, data_dir))


def genre_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre and start year: rated titles, mean rating and total votes."""
    return catalogue.genre_trend_by_year(_titles(spark, data_dir), _ratings(spark, data_dir))


def people_with_recent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named people known for at least two titles starting 2010-2021, with the count."""
    return catalogue.people_with_recent_titles(_titles(spark, data_dir), _people(spark, data_dir))


def people_with_recent_titles_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recent-titles report judging each person row alone against recent keys."""
    return catalogue.people_with_recent_titles_per_row(_titles(spark, data_dir), _people(spark, data_dir))


def count_known_for_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person row, known-for elements that are keys of titles starting 2010-2021."""
    return catalogue.count_known_for_matches(_titles(spark, data_dir), _people(spark, data_dir))


def semi_join_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title rows whose key has a rating of at least 7.5 from 500,000 votes."""
    return catalogue.semi_join_rated(_titles(spark, data_dir), _ratings(spark, data_dir))


def distinct_title_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct keys of titles starting 2010-2021."""
    return catalogue.recent_title_keys(_titles(spark, data_dir))


def genres_or_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every title row with its genre list, a missing list made empty."""
    return catalogue.genres_or_empty_table(_titles(spark, data_dir))


# Profiles ------------------------------------------------------------------------------


def crew_with_recent_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directors and writers credited on two or more 2010-2021 movies, by role."""
    return profiles.crew_with_recent_movies(_crew(spark, data_dir), _titles(spark, data_dir))


def titles_per_crew_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crew person: distinct titles directed, written and either."""
    return profiles.titles_per_crew_member(_crew(spark, data_dir))


def known_for_title_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known-for key: distinct people listing it and whether the title exists."""
    return profiles.known_for_title_popularity(_people(spark, data_dir), _titles(spark, data_dir))


def title_type_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct titles and rows per title type and start year."""
    return profiles.title_type_year_counts(_titles(spark, data_dir))


def profession_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct people listing each profession."""
    return profiles.profession_counts(_people(spark, data_dir))


def people_known_for_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person and decade: distinct known-for titles of that decade."""
    return profiles.people_known_for_by_decade(_people(spark, data_dir), _titles(spark, data_dir))


def genre_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct titles carrying each pair of genres."""
    return profiles.genre_pair_counts(_titles(spark, data_dir))


# Data quality ---------------------------------------------------------------------------


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys on more than one row of any typed table, with rows and distinct rows."""
    cat = read_catalogue(spark, data_dir)
    return quality.repeated_keys(cat.titles, cat.ratings, cat.crew, cat.people)


def dangling_known_for_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known-for references to title keys that do not exist."""
    return quality.dangling_known_for_titles(_people(spark, data_dir), _titles(spark, data_dir))


def dangling_crew_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crew credits naming people absent from the people table."""
    return quality.dangling_crew_people(_crew(spark, data_dir), _people(spark, data_dir))


def ratings_without_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows whose title key has no title row."""
    return quality.ratings_without_titles(_ratings(spark, data_dir), _titles(spark, data_dir))


def unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of movies without any rating row."""
    return quality.unrated_movies(_titles(spark, data_dir), _ratings(spark, data_dir))


# Dump ingest -------------------------------------------------------------------------------
# Loads, merges and exports write their table under ``work`` (by default a fresh folder under
# the checkpoint root) as its new version, and return what they wrote.


def _written(df: DataFrame, table: str, work: str | None) -> DataFrame:
    path = f"{work or new_work_dir(df.sparkSession, 'tables')}/{table}"
    ingest.write_table(df, path)
    return read_current(df.sparkSession, path)


def _load_quarantined(spark: SparkSession, data_dir: str, table: str, work: str | None) -> DataFrame:
    path = f"{work or new_work_dir(spark, 'tables')}/{table}_all_drops"
    version = ingest.write_quarantined(read_dump_lines(spark, data_dir), table, path)
    return spark.read.parquet(f"{version}/{table}")


def reports_from_tsv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four catalogue reports from a folder of published .tsv files."""
    return drop_reports.reports_from_tsv_files(spark, data_dir)


def scan_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dump line split into its tab-separated fields."""
    return ingest.scan_tsv(read_dump_lines(spark, data_dir))


def load_title_basics(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Strict load of the first drop's title file; fails on any invalid line."""
    return _written(ingest.load_drop_strict(read_dump_lines(spark, data_dir), "title_basics"), "title_basics", work)


def load_title_ratings(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Strict load of the first drop's ratings file; fails on any invalid line."""
    return _written(ingest.load_drop_strict(read_dump_lines(spark, data_dir), "title_ratings"), "title_ratings", work)


def load_title_crew(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Strict load of the first drop's crew file; fails on any invalid line."""
    return _written(ingest.load_drop_strict(read_dump_lines(spark, data_dir), "title_crew"), "title_crew", work)


def load_name_basics(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Strict load of the first drop's people file; fails on any invalid line."""
    return _written(ingest.load_drop_strict(read_dump_lines(spark, data_dir), "name_basics"), "name_basics", work)


def load_title_basics_quarantined(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Valid title lines of every drop, headers skipped, bad lines set aside."""
    return _load_quarantined(spark, data_dir, "title_basics", work)


def load_title_ratings_quarantined(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Valid ratings lines of every drop, headers skipped, bad lines set aside."""
    return _load_quarantined(spark, data_dir, "title_ratings", work)


def load_title_crew_quarantined(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Valid crew lines of every drop, headers skipped, bad lines set aside."""
    return _load_quarantined(spark, data_dir, "title_crew", work)


def load_name_basics_quarantined(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Valid people lines of every drop, headers skipped, bad lines set aside."""
    return _load_quarantined(spark, data_dir, "name_basics", work)


def invalid_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dump line the strict loaders would reject, with the first reason."""
    return ingest.invalid_dump_lines(read_dump_lines(spark, data_dir))


def dump_drop_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and drop: lines, headers, valid, invalid and distinct lines."""
    return ingest.dump_drop_summary(read_dump_lines(spark, data_dir))


def late_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and drop: lines arriving after lines of a later drop."""
    return ingest.late_dump_lines(read_dump_lines(spark, data_dir))


def new_titles_per_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drop: title records and titles seen there for the first time."""
    return ingest.new_titles_per_drop(_titles(spark, data_dir), read_dump_lines(spark, data_dir))


def rating_changes_per_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title and drop: rating and votes next to the previous drop's values."""
    return ingest.rating_changes_per_drop(read_dump_lines(spark, data_dir))


def merge_rating_drops(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The ratings table after applying every drop, newest drop winning per title."""
    merged = ingest.merge_rating_drops(_ratings(spark, data_dir), read_dump_lines(spark, data_dir))
    return _written(merged, "title_ratings", work)


def merge_title_drops(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The title table after applying every drop, newest drop winning per title."""
    merged = ingest.merge_title_drops(_titles(spark, data_dir), read_dump_lines(spark, data_dir))
    return _written(merged, "title_basics", work)


def _updated_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, data_dir, t) for t in ("title_basics", "title_ratings", "title_crew", "name_basics")}


def refresh_catalogue(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """All four tables brought up to date from every drop; returns what changed per table."""
    path = f"{work or new_work_dir(spark, 'tables')}/catalogue"
    return refresh.refresh_catalogue(_updated_tables(spark, data_dir), read_dump_lines(spark, data_dir), path)


def title_record_history(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Every published version of each title record with the time in which it held."""
    return _written(refresh.title_record_history(read_dump_lines(spark, data_dir)), "title_record_history", work)


def title_page_updates(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The title pages that the published drops create or change, with their new content."""
    return refresh.title_page_updates(
        _updated_tables(spark, data_dir),
        _principals(spark, data_dir),
        _episodes(spark, data_dir),
        read_dump_lines(spark, data_dir),
        work or new_work_dir(spark, "tables"),
    )


def merge_duplicate_people(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """One key for everyone who was entered twice, put in place of the others in all tables."""
    path = f"{work or new_work_dir(spark, 'tables')}/merged_people"
    return people.merge_duplicate_people(
        _people(spark, data_dir), _crew(spark, data_dir), _principals(spark, data_dir), path
    )


def export_title_ratings_tsv(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The ratings table as headerless dump-format lines."""
    path = f"{work or new_work_dir(spark, 'export')}/title_ratings_tsv"
    exports.write_lines(exports.title_ratings_lines(_ratings(spark, data_dir)), path)
    return read_tsv_lines(spark, current_path(spark, path))


def export_title_basics_tsv(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The title table as headerless dump-format lines."""
    path = f"{work or new_work_dir(spark, 'export')}/title_basics_tsv"
    exports.write_lines(exports.title_basics_lines(_titles(spark, data_dir)), path)
    return read_tsv_lines(spark, current_path(spark, path))


def run_all_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict load of the first drop, then the four reports, written to a
    fresh folder under the checkpoint root; returns (report, rows, path)."""
    return drop_reports.run_all_tasks(read_dump_lines(spark, data_dir), new_work_dir(spark, "drop-reports"))


# Charts, pages and recommendations --------------------------------------------------------


def top_250_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 250 best movies by a score that few votes pull to the mean."""
    return charts.top_250_movies(_titles(spark, data_dir), _ratings(spark, data_dir))


def series_season_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series season by season: episodes, mean rating, best episode and change."""
    return charts.series_season_ratings(
        _episodes(spark, data_dir), _titles(spark, data_dir), _ratings(spark, data_dir)
    )


def title_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One complete record per title: details, rating, people and number of episodes."""
    return charts.title_pages(
        _titles(spark, data_dir),
        _ratings(spark, data_dir),
        _crew(spark, data_dir),
        _principals(spark, data_dir),
        _episodes(spark, data_dir),
        _people(spark, data_dir),
    )


def director_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each director's movies are received, few votes pulling the score to the mean."""
    return people.director_scores(
        _crew(spark, data_dir), _titles(spark, data_dir), _ratings(spark, data_dir), _people(spark, data_dir)
    )


def filmographies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person's titles, newest first, with all roles and characters."""
    return people.filmographies(
        _principals(spark, data_dir),
        _crew(spark, data_dir),
        _titles(spark, data_dir),
        _ratings(spark, data_dir),
        _people(spark, data_dir),
    )


def search_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most voted titles for every text typed into the search box."""
    return search.search_suggestions(_titles(spark, data_dir), _ratings(spark, data_dir))


def related_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each title, the ten titles that share the most of its people."""
    return relations.related_titles(_people(spark, data_dir), _titles(spark, data_dir))


def frequent_costars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of actors with at least three common titles."""
    return relations.frequent_costars(
        _principals(spark, data_dir), _titles(spark, data_dir), _people(spark, data_dir)
    )


def actor_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """How central each actor is in the network of people who act together."""
    return relations.actor_network_rank(_principals(spark, data_dir))


def likely_duplicate_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """People probably entered twice: same name, birth year and a common known-for title."""
    return relations.likely_duplicate_people(_people(spark, data_dir))


# Networks, sketches and models ------------------------------------------------------------


def crew_collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of crew people who share a credited title."""
    return network.crew_collaboration_components(_crew(spark, data_dir))


def crew_components_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crew collaboration components within each decade's titles."""
    return network.crew_components_by_decade(_crew(spark, data_dir), _titles(spark, data_dir))


def separation_from_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degrees of separation from one person through shared known-for titles."""
    return network.separation_from_person(_people(spark, data_dir))


def approx_runtime_quantiles_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of runtime per genre."""
    return approx.approx_runtime_quantiles_per_genre(_titles(spark, data_dir))


def approx_people_per_start_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct people known for a title of each start year."""
    return approx.approx_people_per_start_year(_people(spark, data_dir), _titles(spark, data_dir))


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted rating for every title from a model trained on rated titles."""
    return prediction.rating_prediction(_titles(spark, data_dir), _ratings(spark, data_dir))


# Streaming -----------------------------------------------------------------------------------


def stream_ingest_dump_lines(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Stream the dump lines into typed tables and a quarantine under a
    fresh folder; returns the per-(file, drop) counts once all available
    lines are processed."""
    work = work or new_work_dir(spark, "stream-ingest")
    lines = read_dump_stream(spark, dump_stream_path(data_dir))
    dump_stream.start_ingest(lines, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return dump_stream.ingest_counts(spark, f"{work}/out")


def stream_merge_rating_drops(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Upsert streamed rating lines into the ratings table; returns the
    table once all available lines are processed."""
    work = work or new_work_dir(spark, "stream-ratings")
    lines = read_dump_stream(spark, dump_stream_path(data_dir))
    dump_stream.start_rating_upsert(lines, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return dump_stream.current_ratings(_ratings(spark, data_dir), f"{work}/out")


def stream_genre_runtime_stats(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Genre runtime statistics over title lines streamed from the dump."""
    work = work or new_work_dir(spark, "stream-genres")
    lines = read_dump_stream(spark, dump_stream_path(data_dir))
    dump_stream.start_genre_runtime_stats(lines, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return dump_stream.genre_runtime_stats_result(spark, f"{work}/out")


# Single operators over whole tables ----------------------------------------------------------


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the first drop judged by its file's strict rules; the
    job fails on an invalid line, else returns (line_id, file, fields)."""
    dump = read_dump_lines(spark, data_dir)
    first_drop = dump.where(F.col("drop_time") == drop_literal(None))
    judged = require_valid(judge_any_lines(first_drop), context="dump")
    return judged.select("line_id", "file", F.size(text.split_fields("line")).alias("fields"))


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title rows with runtime and genres present."""
    return rel.filter_not_null(_titles(spark, data_dir), "runtimeMinutes", "genres")


FILTER_NOT_NULL_SQL = """
SELECT * FROM title_basics WHERE runtimeMinutes IS NOT NULL AND genres IS NOT NULL
"""


def filter_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title rows starting 1990-2018."""
    return rel.filter_year_range(_titles(spark, data_dir), *catalogue.POPULAR_YEARS)


FILTER_YEAR_RANGE_SQL = """
SELECT * FROM title_basics WHERE startYear BETWEEN 1990 AND 2018
"""


def filter_title_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title rows of type exactly 'movie'."""
    return rel.filter_title_type(_titles(spark, data_dir), "movie")


FILTER_TITLE_TYPE_SQL = """
SELECT * FROM title_basics WHERE titleType = 'movie'
"""


def filter_rating_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows of at least 7.5 from at least 500,000 votes."""
    return rel.filter_rating_votes(
        _ratings(spark, data_dir), catalogue.POPULAR_MIN_RATING, catalogue.POPULAR_MIN_VOTES
    )


FILTER_RATING_VOTES_SQL = """
SELECT * FROM title_ratings
WHERE averageRating >= CAST(7.5 AS FLOAT) AND NOT isnan(averageRating) AND numVotes >= 500000
"""


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, title and start year of every title row."""
    titles = _titles(spark, data_dir)
    return titles.select("tconst", F.col("primaryTitle").alias("title"), "startYear")


PROJECT_COLUMNS_SQL = """
SELECT tconst, primaryTitle AS title, startYear FROM title_basics
"""


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One (title, genre) row per genre element."""
    return rel.explode_genres(_titles(spark, data_dir))


EXPLODE_GENRES_SQL = """
SELECT tconst, unnest(genres) AS genre FROM title_basics WHERE genres IS NOT NULL
"""


def explode_known_for(spark: SparkSession, data_dir: str) -> DataFrame:
    """One (person, title) row per known-for element."""
    return rel.explode_known_for(_people(spark, data_dir))


EXPLODE_KNOWN_FOR_SQL = """
SELECT nconst, unnest(knownForTitles) AS tconst FROM name_basics WHERE knownForTitles IS NOT NULL
"""


def join_on_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every title row joined with every rating row of its key."""
    return rel.join_on_title(_titles(spark, data_dir), _ratings(spark, data_dir))


JOIN_ON_TITLE_SQL = """
SELECT b.*, r.averageRating, r.numVotes FROM title_basics b JOIN title_ratings r ON b.tconst = r.tconst
"""


def count_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent-title matches per person key and name, before any threshold."""
    return catalogue.count_per_person(_titles(spark, data_dir), _people(spark, data_dir))


COUNT_PER_PERSON_SQL = """
SELECT p.nconst, p.primaryName AS name, CAST(count(*) AS INTEGER) AS title_count
FROM (SELECT nconst, primaryName, unnest(knownForTitles) AS tconst FROM name_basics
      WHERE primaryName IS NOT NULL AND knownForTitles IS NOT NULL) p
JOIN title_basics b ON p.tconst = b.tconst
WHERE b.startYear BETWEEN 2010 AND 2021
GROUP BY p.nconst, p.primaryName
"""


def filter_min_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """People with at least two recent-title matches, with the count."""
    counts = catalogue.count_per_person(_titles(spark, data_dir), _people(spark, data_dir))
    return rel.filter_min_count(counts, catalogue.RECENT_MIN_TITLES)


FILTER_MIN_COUNT_SQL = """
SELECT p.nconst, p.primaryName AS name, CAST(count(*) AS INTEGER) AS title_count
FROM (SELECT nconst, primaryName, unnest(knownForTitles) AS tconst FROM name_basics
      WHERE primaryName IS NOT NULL AND knownForTitles IS NOT NULL) p
JOIN title_basics b ON p.tconst = b.tconst
WHERE b.startYear BETWEEN 2010 AND 2021
GROUP BY p.nconst, p.primaryName HAVING count(*) >= 2
"""


def grouped_runtime_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runtime mean, minimum, maximum and count per title type."""
    titles = rel.filter_not_null(_titles(spark, data_dir), "runtimeMinutes")
    return rel.grouped_runtime_stats(titles, ["titleType"], with_count=True)


GROUPED_RUNTIME_STATS_SQL = """
SELECT titleType, CAST(avg(runtimeMinutes) AS FLOAT) AS avg_runtime, min(runtimeMinutes) AS min_runtime,
       max(runtimeMinutes) AS max_runtime, count(*) AS contributions
FROM title_basics WHERE runtimeMinutes IS NOT NULL GROUP BY titleType
"""


def best_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest-rated title per genre over every rated title row."""
    rated = rel.join_on_title(
        rel.filter_not_null(_titles(spark, data_dir), "primaryTitle", "genres"),
        _ratings(spark, data_dir).select("tconst", "averageRating"),
    )
    entries = rated.select(F.explode("genres").alias("genre"), F.col("primaryTitle").alias("title"), "averageRating")
    return rel.best_per_group(entries, ["genre"], rel.rating_rank_order()).select("genre", "title", "averageRating")


BEST_PER_GROUP_SQL = """
SELECT genre, title, averageRating
FROM (SELECT unnest(b.genres) AS genre, b.primaryTitle AS title, r.averageRating
      FROM title_basics b JOIN title_ratings r ON b.tconst = r.tconst
      WHERE b.primaryTitle IS NOT NULL AND b.genres IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY genre ORDER BY isnan(averageRating), averageRating DESC, title) = 1
"""


def sort_decade_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rated 1900-1999 movie entry as (decade, genre, title), sorted."""
    titles = rel.filter_not_null(
        rel.filter_year_range(rel.filter_title_type(_titles(spark, data_dir)), *catalogue.CLASSIC_YEARS),
        "primaryTitle",
        "genres",
    )
    rated = titles.join(_ratings(spark, data_dir).select("tconst"), "tconst", "left_semi")
    entries = rated.select(
        text.decade_digit("startYear").alias("decade"), F.explode("genres").alias("genre"), F.col("primaryTitle").alias("title")
    )
    return entries.orderBy("decade", "genre", "title")


SORT_DECADE_GENRE_SQL = """
SELECT CAST(startYear // 10 % 10 AS INTEGER) AS decade, unnest(genres) AS genre, primaryTitle AS title
FROM title_basics
WHERE titleType = 'movie' AND startYear BETWEEN 1900 AND 1999 AND primaryTitle IS NOT NULL AND genres IS NOT NULL
  AND tconst IN (SELECT tconst FROM title_ratings)
ORDER BY decade, genre, title
"""


def decode_null_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dump line split, with \\N fields as null."""
    lines = read_dump_lines(spark, data_dir)
    return lines.select("line_id", F.transform(text.split_fields("line"), text.decode_null_marker).alias("fields"))


def split_list_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genres field of every title line, split as a comma list."""
    lines = read_dump_lines(spark, data_dir).where(F.col("file") == "title.basics.tsv")
    return lines.select("line_id", text.split_list(text.decode_null_marker(F.get(text.split_fields("line"), 8))).alias("genres"))


def cast_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating and vote fields of every ratings line, strictly typed (null
    where the text is not a valid number)."""
    lines = read_dump_lines(spark, data_dir).where(F.col("file") == "title.ratings.tsv")
    fields = text.split_fields("line")
    return lines.select(
        "line_id",
        text.parse_float(F.get(fields, 1)).alias("averageRating"),
        text.parse_int(F.get(fields, 2)).alias("numVotes"),
    )


def decade_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decade digit of every title's start year."""
    titles = _titles(spark, data_dir)
    return titles.select("tconst", "startYear", text.decade_digit("startYear").alias("decade"))


DECADE_BUCKET_SQL = """
SELECT tconst, startYear, CAST(((startYear // 10) % 10 + 10) % 10 AS INTEGER) AS decade FROM title_basics
"""

