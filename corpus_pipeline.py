"""From raw documents to a training mixture, in five stages.

Each stage takes (spark, docs, base_dir) and returns a DataFrame. Its result
is written before the next stage reads it, so a failure costs one stage, and
every stage works on exactly what the one before it kept. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetab.llm import line_quality, line_runs, mixture, pattern_search, shingle_join
from cinetab.llm.tables import read_table, saved


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Without the documents that the quality rules or the line labeller reject."""
    field = line_quality.learn_field(docs, read_table(spark, base_dir, "labels"))
    return line_quality.judge(docs, field).where("kept").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Lines that ten or more documents share stay in the first of them only; ``n_chars`` follows the text.
    Documents of which fewer words are left than the quality rules demand go: others have what they lost."""
    kept = line_runs.drop_frequent_lines(docs, keep_first=True)
    words = F.size(F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0))
    kept = kept.where((F.col("n_dropped") == 0) | (words >= line_quality.MIN_WORDS))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return shingle_join.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Without the documents that hold a passage of a benchmark item."""
    marked = pattern_search.mark_passages(docs, read_table(spark, base_dir, "benchmark"))
    return marked.where(F.size("hits") == 0).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The training mixture: documents by domain, language and source, once per epoch."""
    return mixture.mix(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_shared_lines),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a corpus folder."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, base_dir), name)
    return STAGES[-1][1](spark, docs, base_dir)
