"""Finding benchmark passages in training documents.

A model tested on text that it was trained on looks better than it is. Every
run of ten consecutive words of a benchmark item (or a shorter item as a
whole) is a pattern; a document word inside an occurrence of a pattern is hit.

All patterns of one length are searched at once in the manner of Wu and
Manber, with words for characters: a table says for each block of two words
how far the search may move on if that block ends the current position, a
block that ends some pattern leads to the bucket of those patterns, and
direct comparison confirms. Most of a text is never compared at all.

Documents are only mapped, never shuffled. Patterns travel to the tasks in
blocks of bounded size; a larger benchmark means more blocks, which follow
each other within the same pass over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetab.llm.tables import read_table

WINDOW = 10
BLOCK_BYTES = 1 << 20

# Digits, a-z and all non-ASCII bytes make words; A-Z count as a-z.
WORD_BYTES = bytes(
    b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20
    for b in range(256)
)


def search_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class PatternSearch:
    """Patterns of one length (in words) with their shift table and buckets."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.far = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = {}

    def add(self, pattern: tuple[bytes, ...], item: str | None) -> None:
        """A pattern of the item; several items may share it. An item without id is searched for, but not listed."""
        for end in range(self.block, self.length + 1):
            block = pattern[end - self.block : end]
            self.shift[block] = min(self.shift.get(block, self.far), self.length - end)
        items = self.buckets.setdefault(pattern[-self.block :], {}).setdefault(pattern, set())
        if item is not None:
            items.add(item)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """(start, items) of every occurrence, from left to right."""
        end, last, block, length, far, shift = self.length, len(words), self.block, self.length, self.far, self.shift.get
        while end <= last:
            ending = tuple(words[end - block : end])
            step = shift(ending, far)
            if step:
                end += step
                continue
            items = self.buckets[ending].get(tuple(words[end - length : end]))
            if items is not None:
                yield end - length, items
            end += 1


def searches(items: list[tuple[str | None, str | None]], window: int) -> list[PatternSearch]:
    """One search per pattern length over (item id, text) pairs."""
    by_length: dict[int, PatternSearch] = {}
    for item, text in items:
        words = search_words(text)
        n = min(window, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            by_length.setdefault(n, PatternSearch(n)).add(tuple(words[i : i + n]), item)
    return list(by_length.values())


def item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """Benchmark rows in lists of about ``block_bytes`` of text each, one list in memory at a time."""
    block, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        block.append((item, text))
        size += len(text or "")
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def mark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` ([start, end) word runs, sorted and disjoint) and
    ``items`` (sorted ids, as strings, of the benchmark items found).

    Null texts have no words. Items without words match nothing. Columns of
    the three names are replaced; other columns stay.
    """
    names = [c for c in docs.columns if c not in ("n_words", "hits", "items")]
    frame = docs.select(
        *names,
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<array<long>>").alias("hits"),
        F.array().cast("array<string>").alias("items"),
    )
    for block in item_blocks(benchmark, block_bytes):
        found = docs.sparkSession.sparkContext.broadcast(searches(block, window))
        frame = frame.mapInArrow(_marker(found), frame.schema)
    return frame


def _marker(found: Broadcast):
    """A map over batches that adds what one block of patterns finds."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, hits, items = [], [], []
            for text, old_hits, old_items in zip(*(batch.column(c) for c in ("text", "hits", "items"))):
                words = search_words(text.as_py())
                runs, ids = [], set()
                for search in found.value:
                    for start, of in search.find(words):
                        runs.append([start, start + search.length])
                        ids |= of
                n_words.append(len(words))
                hits.append(joined_runs(runs + old_hits.as_py()))
                items.append(sorted(ids.union(old_items.as_py())))
            new = {
                "n_words": pa.array(n_words, pa.int64()),
                "hits": pa.array(hits, pa.list_(pa.list_(pa.int64()))),
                "items": pa.array(items, pa.list_(pa.string())),
            }
            yield pa.RecordBatch.from_arrays([new.get(n, batch.column(n)) for n in batch.schema.names], batch.schema.names)

    return mark


def joined_runs(runs: list[list[int]]) -> list[list[int]]:
    """Sorted disjoint [start, end) runs covering the same positions; touching runs become one."""
    out: list[list[int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def contamination_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and a digest of the items found."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    marked = mark_passages(docs, read_table(spark, base_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, run: n + run[1] - run[0])
    return marked.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
