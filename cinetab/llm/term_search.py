"""Ranked search for many short queries, without an index of the documents.

Every query item asks for the documents that use its terms most, rare terms
weighing more and long documents less. The terms of all items make one
automaton, which finds each of them in one pass over a text. Terms have a
guard at both ends, so none is found within a longer word. What the automaton
reports is counted per document; these counts and corpus totals are all that
scoring needs, and each task keeps only its best documents of each item.

Items are dealt to blocks of bounded size, and the automaton of one block at a
time travels to the tasks. More items make more blocks, not larger ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinetab.llm.tables import read_table, saved
from cinetab.llm.text_arrays import slices

BEST = 50
BLOCK_TERMS = 200_000  # terms of items, each item's own
BLOCK_CELLS = 1 << 21
NO_ID = np.iinfo(np.int64).min
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# The same by bytes: digits, a-z and all non-ASCII bytes make terms, A-Z count as a-z.
TERM_BYTES = bytes(b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


def item_terms(items: DataFrame, id_column: str = "item_id") -> DataFrame:
    """(item, term): the distinct terms of each item. Rows that share an id (null ids too) are one item."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = F.explode(F.array_distinct(F.regexp_extract_all(lower, F.lit(TERM), 0)))
    return items.select(F.col(id_column).alias("item"), terms.alias("term")).distinct()


@dataclass
class ItemBlock:
    """Some items with the automaton of their terms; ``of[bounds[i]:bounds[i + 1]]`` are the terms of item i."""

    items: pa.Array
    bounds: np.ndarray
    of: np.ndarray
    n_terms: int
    automaton: ahocorasick.Automaton

    @staticmethod
    def build(pairs: pa.Table) -> ItemBlock:
        """From (item, term) rows sorted by item."""
        terms = pairs.column("term").combine_chunks().dictionary_encode()
        items = pairs.column("item").combine_chunks().dictionary_encode(null_encoding="encode")
        number = items.indices.to_numpy()
        bounds = np.flatnonzero(np.concatenate(([True], number[1:] != number[:-1], [True])))
        automaton = ahocorasick.Automaton()
        for i, term in enumerate(terms.dictionary.to_pylist()):
            automaton.add_word(f" {term} ", i)
        automaton.make_automaton()
        return ItemBlock(pairs.column("item").combine_chunks().take(pa.array(bounds[:-1])), bounds, terms.indices.to_numpy(), len(terms.dictionary), automaton)


COUNTED = "n_docs long, n_terms long, docs binary, lengths binary, found binary, terms binary, times binary"


def _counted(shared):
    """Slices of texts to packed counts: each document with terms, its number of terms, and how often it has each wanted one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        for batch in (s for b in batches for s in slices(b)):
            texts = [(t or "").encode().translate(TERM_BYTES) for t in batch.column("text").to_pylist()]
            lengths = np.array([len(t.split()) for t in texts], np.int64)
            texts = [t.decode() for t in texts]
            ends = np.cumsum([len(t) + 1 for t in texts])
            found = np.fromiter(chain.from_iterable(block.automaton.iter(f" {' '.join(texts)} ")), np.int64).reshape(-1, 2)
            # A match ends in the guard behind its term, which is the document's last place or before it.
            key = np.searchsorted(ends, found[:, 0]) * block.n_terms + found[:, 1]
            key, times = np.unique(key, return_counts=True)
            with_terms = lengths > 0
            sizes = np.bincount(key // max(block.n_terms, 1), minlength=len(texts))
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
            packed = (ids[with_terms], lengths[with_terms], sizes[with_terms], (key % max(block.n_terms, 1)).astype(np.int32), times.astype(np.int32))
            values = (int(with_terms.sum()), int(lengths.sum()), *(x.tobytes() for x in packed))
            types = (pa.int64(), pa.int64(), *[pa.binary()] * 5)
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], [f.split()[0] for f in COUNTED.split(", ")])

    return count


def _frequencies(n_terms: int):
    """In how many of a task's documents each term is."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for terms in (x for b in batches for x in b.column("terms")):
            total += np.bincount(np.frombuffer(terms.as_py(), np.int32), minlength=n_terms)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["term", "n"])

    return count


class BestDocuments:
    """The ``best`` highest scores of each item so far; equal scores go by id, null ids last."""

    def __init__(self, n_items: int, best: int):
        self.best = best
        self.least = np.ones(n_items, np.int64)  # scores below can't be among the best
        self.rows = np.empty((0, 3), np.int64)  # item, id, score

    def add(self, item: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        rows = np.concatenate((self.rows, np.stack((item, doc, score), axis=1)))
        rows = rows[np.lexsort((rows[:, 1], rows[:, 1] == NO_ID, -rows[:, 2], rows[:, 0]))]
        first = np.searchsorted(rows[:, 0], rows[:, 0])
        place = np.arange(len(rows)) - first
        self.rows = rows[place < self.best]
        last = rows[place == self.best - 1]
        self.least[last[:, 0]] = last[:, 2]


def _ranked(shared, weights: np.ndarray, n: int, total: int, best: int, names: list[str]):
    """Packed counts to a task's best documents of each item."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        top = BestDocuments(len(block.items), best)
        for row in (r for b in batches for r in b.to_pylist()):
            docs, lengths, sizes = (np.frombuffer(row[c], np.int64) for c in ("docs", "lengths", "found"))
            terms, times = (np.frombuffer(row[c], np.int32).astype(np.int64) for c in ("terms", "times"))
            owner = np.repeat(np.arange(len(docs)), sizes)
            usual = 50 + 50 * lengths * n // total
            value = weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * usual[owner]))
            width = max(1, BLOCK_CELLS // max(block.n_terms, 1))
            for a in range(0, len(docs), width):
                own = slice(*np.searchsorted(owner, (a, a + width)))
                values = np.zeros((block.n_terms, min(width, len(docs) - a)), np.int64)
                values[terms[own], owner[own] - a] = value[own]
                step = max(1, BLOCK_CELLS // values.shape[1])
                i = 0
                while i < len(block.items):  # as many items at once as have about ``step`` terms
                    z = max(i + 1, int(np.searchsorted(block.bounds, block.bounds[i] + step, side="right")) - 1)
                    scores = np.add.reduceat(values[block.of[block.bounds[i] : block.bounds[z]]], block.bounds[i:z] - block.bounds[i], axis=0)
                    item, doc = np.nonzero(scores >= top.least[i:z, None])
                    if len(item):
                        top.add(item + i, docs[doc + a], scores[item, doc])
                    i = z
        item, doc, score = top.rows.T
        yield pa.RecordBatch.from_arrays([block.items.take(pa.array(item)), pa.array(doc, mask=doc == NO_ID), pa.array(score)], names)

    return rank


def search(docs: DataFrame, items: DataFrame, best: int = BEST, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``best`` documents (doc_id, text, ...) of each item (item_id, text, ...).

    Equal scores go by ascending doc_id, null ids last. Rows that repeat a
    document count and are ranked on their own. Null texts have no terms; an
    item without terms, or whose terms are nowhere, has no rows.
    """
    spark = docs.sparkSession
    pairs = saved(item_terms(items), "item-terms")
    blocks = max(1, -(-pairs.count() // block_terms))
    found = spark.createDataFrame([], pairs.select("item", F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).schema)
    for i in range(blocks):
        own = pairs.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == i).orderBy("item", "term").toArrow()
        if not own.num_rows:
            continue
        block = ItemBlock.build(own)
        shared = spark.sparkContext.broadcast(block)
        counted = saved(docs.select("doc_id", "text").mapInArrow(_counted(shared), COUNTED), "term-counts")
        n, total = counted.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        weights = np.zeros(block.n_terms, np.int64)
        for term, n_docs in counted.select("terms").mapInArrow(_frequencies(block.n_terms), "term long, n long").groupBy("term").agg(F.sum("n")).collect():
            weights[term] = math.floor(1000 * math.log((2 * n + 2) / (2 * n_docs + 1)))
        ranked = counted.mapInArrow(_ranked(shared, weights, n, max(total, 1), best, found.columns), found.schema)
        found = found.unionByName(saved(ranked, "best-documents"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select(F.col("item").alias("item_id"), "rank", "doc_id", "score")


def search_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best."""
    return search(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
