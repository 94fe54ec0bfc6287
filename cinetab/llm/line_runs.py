"""Removing lines that many documents share.

Menus, licence notes and other boilerplate repeat across a corpus line by
line. The index of lines is a set of sorted runs in levels, each holding line
keys with the number of documents that have them. A new batch of documents
first passes the keys already known as frequent, which need no more counting.
The others are looked up in the runs; those that are frequent by now are
settled, and the rest becomes one more small run. When a level holds
``fanout`` runs they are compacted into one run of the next level, without
what was settled meanwhile. So a batch never rewrites the whole index, and
what is frequent is known after every batch.

A line's key is the line without white space at both ends and with A-Z in
lower case. Nothing is collected per line: hot lines are counted in part
before each shuffle, and the lookup is a plain join that adaptive execution
splits where one line is very frequent.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetab.llm.tables import read_table, row_key, saved
from cinetab.llm.text_arrays import LOWER, SPACES

LOWER_TABLE = LOWER.tobytes()
MIN_DOCUMENTS = 10


def line_keys(text: str | None, min_chars: int) -> list[bytes | None]:
    """The 16-byte key of each line of a text; None for lines shorter than ``min_chars``."""
    keys = []
    for line in (text or "").encode().translate(LOWER_TABLE).split(b"\n"):
        line = line.strip(SPACES)
        short = len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode()) < min_chars
        keys.append(None if short else hashlib.blake2b(line, digest_size=16).digest())
    return keys


class LineRuns:
    """Levelled runs of line keys with the number of documents holding each, and the keys that
    at least ``min_documents`` have."""

    def __init__(self, spark: SparkSession, min_documents: int = MIN_DOCUMENTS, fanout: int = 4):
        self.min_documents, self.fanout = min_documents, fanout
        self.levels: list[list[DataFrame]] = []
        self.frequent = spark.createDataFrame([], "key binary")

    def add(self, keys: DataFrame) -> None:
        """Adds a batch: one row (key) per document and distinct line."""
        new = keys.groupBy("key").agg(F.count(F.lit(1)).alias("new")).join(self.frequent, "key", "left_anti")
        both = new.withColumn("documents", F.col("new"))
        for run in (r for level in self.levels for r in level):
            both = both.unionByName(run.withColumn("new", F.lit(0).cast("long")))
        both = both.groupBy("key").agg(F.sum("new").alias("new"), F.sum("documents").alias("documents")).where("new > 0")
        both = saved(both, "line-batch")
        self.frequent = self.frequent.unionByName(both.where(F.col("documents") >= self.min_documents).select("key"))
        self._put(0, both.where(F.col("documents") < self.min_documents).select("key", F.col("new").alias("documents")))

    def _put(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        runs = self.levels[level]
        runs.append(saved(run.sortWithinPartitions("key"), f"line-run-{level}"))
        if len(runs) == self.fanout:
            merged = reduce(DataFrame.unionByName, runs).groupBy("key").agg(F.sum("documents").alias("documents"))
            self.levels[level] = []
            self._put(level + 1, merged.join(self.frequent, "key", "left_anti"))


def keyed_lines(docs: DataFrame, min_chars: int = 1, *along: str) -> DataFrame:
    """(row, key): each document's distinct line keys, ``row`` being its row key.
    Rows that repeat a document give their lines again, as documents of their own.
    Columns named in ``along`` go with every line."""
    docs = docs.select(row_key("doc_id", "text").alias("row"), "text", *along)
    schema = docs.select("row", F.col("row").alias("key"), *along).schema

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, keys = [], []
            for i, text in enumerate(batch.column("text")):
                own = {k for k in line_keys(text.as_py(), min_chars) if k}
                of += [i] * len(own)
                keys += own
            row, *others = (batch.column(c).take(pa.array(of, pa.int64())) for c in ("row", *along))
            yield pa.RecordBatch.from_arrays([row, pa.array(keys, pa.binary()), *others], ["row", "key", *along])

    return docs.mapInArrow(lines, schema)


def after_first(found: DataFrame) -> DataFrame:
    """(row, key, doc_id) lines of documents, without those of each line's first document:
    the one with the smallest id, null ids last. Rows repeating that document are first too."""
    found = saved(found, "frequent-line-places")
    first = found.groupBy("key").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    first = saved(first.select("key", F.col("first.row").alias("first")), "first-documents")
    return found.join(first, "key").where("row != first")


def without_lines(docs: DataFrame, found: DataFrame, min_chars: int = 1) -> DataFrame:
    """``docs`` without the lines in ``found`` (row, key); adds n_lines and n_dropped.

    This is the anti-join of lines and index; only matching keys travel back
    to their documents.
    """
    found = found.select("row", "key").repartition("row")
    found = found.groupBy(F.col("row").alias("_found")).agg(F.collect_set("key").alias("_drop"))
    names = docs.columns
    joined = docs.withColumn("_row", row_key("doc_id", "text")).join(found, F.col("_row") == F.col("_found"), "left")
    schema = docs.select(*names, F.lit(0).cast("long").alias("_n_lines"), F.lit(0).cast("long").alias("_n_dropped")).schema

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, gone in zip(batch.column("text"), batch.column("_drop")):
                text, gone = text.as_py(), set(gone.as_py() or ())
                lines = (text or "").split("\n")
                kept = [x for x, k in zip(lines, line_keys(text, min_chars)) if k not in gone] if gone else lines
                texts.append("\n".join(kept) if len(kept) < len(lines) else text)
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
            columns = [pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], [*names, "_n_lines", "_n_dropped"]
            )

    out = joined.select(*names, "_drop").mapInArrow(drop, schema)
    return out.withColumnsRenamed({"_n_lines": "n_lines", "_n_dropped": "n_dropped"})


def drop_frequent_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = 1, batches: int = 5, keep_first: bool = False
) -> DataFrame:
    """``docs`` (doc_id, text, ...) without lines found in ``min_documents`` documents or more.

    All copies of such a line go, the first too; with ``keep_first`` the first
    document that has it (see :func:`after_first`) keeps it, so no text is lost
    from the corpus however often it was copied. ``n_lines`` (before) and
    ``n_dropped`` are added, replacing columns of these names. A null or
    empty text has one empty line; keys shorter than ``min_chars`` code
    points always stay; a null text of which nothing is dropped stays null.
    Every row counts as a document of its own, also if it repeats another.
    """
    docs = docs.drop("n_lines", "n_dropped")
    keys = saved(keyed_lines(docs, min_chars, *["doc_id"] * keep_first), "line-keys")
    runs = LineRuns(docs.sparkSession, min_documents)
    for i in range(batches):
        runs.add(keys.where(F.pmod(F.xxhash64("row"), F.lit(batches)) == i).select("key"))
    found = keys.join(saved(runs.frequent, "frequent-lines"), "key")
    return without_lines(docs, after_first(found) if keep_first else found, min_chars)


def shared_line_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its lines, how many of them at least ten documents share, and
    the SHA-256 of the text that is left without those."""
    kept = drop_frequent_lines(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return kept.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
