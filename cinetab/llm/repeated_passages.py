"""Removing long passages that occur more than once in a corpus.

A passage is repeated if a string of ``length`` bytes of it starts at another
place too, in the same document or another. In a suffix array, suffixes that
begin alike are neighbours. The previous and next smaller text positions in
that order give the longest earlier match of every position (its longest
previous factor); an earlier match of ``length`` bytes marks a later copy.

One suffix array of a whole corpus fits no machine, so it is built in parts
that cannot separate equal strings:

1. Every window of ``length`` bytes names as its anchor the substring of
   ``ANCHOR`` bytes in it with the smallest hash. Equal windows name equal
   anchors. Consecutive windows share one, so there are far fewer anchors
   than bytes.
2. Windows whose anchor, with all text around it, is the same elsewhere are
   repeated; those whose anchor occurs once are not. Neither needs its text.
3. For the rest, the different surroundings of an anchor travel to one task,
   where the longest previous factors of their windows tell which are repeated.

An anchor with very many different surroundings (a common phrase in texts that
share nothing else) is too much for one task. The windows that have it name a
longer anchor instead, which far fewer surroundings share; at last a window is
its own anchor and needs no more than a count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetab.llm.tables import read_table, saved
from cinetab.llm.text_arrays import BYTE_CODES, mixed, powers, slices, text_bytes

LENGTH = 400
ANCHOR = 200
CROWDED = 2000  # different surroundings of an anchor
BATCH_BYTES = 1 << 20


def substring_hashes(data: np.ndarray):
    """A function giving the hash of each data[a:z], for arrays of a and z."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(n), out=sums[1:])
    back = powers(n + 1, inverse=True)
    return lambda a, z: mixed((sums[z] - sums[a]) * back[a])


def first_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the leftmost smallest value in each run of ``width`` values."""
    least, place, have = values, np.arange(len(values)), 1
    while have < width:
        step = min(have, width - have)
        a, b = slice(None, len(least) - step), slice(step, None)
        left = least[a] <= least[b]
        least, place, have = np.where(left, least[a], least[b]), np.where(left, place[a], place[b]), have + step
    return place


ANCHOR_ROWS = "doc_id long, row long, anchor long, around long, first int, last int"


def _anchors(length: int, anchor: int):
    """For each anchor of each text: its hash, that of all its windows, and the first and last of these.
    Where texts come with ``wanted`` runs of windows, only those are looked at."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b)):
            data, offsets = text_bytes(batch.column("text"))
            of = substring_hashes(data)
            starts = np.arange(max(len(data) - anchor + 1, 0))
            hashes = of(starts, starts + anchor)
            wanted = batch.column("wanted").to_pylist() if "wanted" in batch.schema.names else None
            texts, columns = [], []
            for i, (a, z) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
                whole = [{"first": 0, "last": z - a - length}] if z - a >= length else []
                for run in wanted[i] if wanted else whole:
                    begin, end = a + run["first"], a + run["last"] + length
                    place = first_minima(hashes[begin : end - anchor + 1], length - anchor + 1)
                    first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
                    last = np.append(first[1:], len(place)) - 1
                    around = of(begin + first, begin + last + length) + (place[first] - first).astype(np.uint64)
                    ends = ((x + run["first"]).astype(np.int32) for x in (first, last))
                    columns.append((hashes[begin + place[first]].view(np.int64), around.view(np.int64), *ends))
                    texts.append(np.full(len(first), i))
            if texts:
                at = pa.array(np.concatenate(texts))
                values = [pa.array(np.concatenate(c)) for c in zip(*columns)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(at), batch.column("row").take(at), *values], [f.split()[0] for f in ANCHOR_ROWS.split(", ")]
                )

    return find


def smaller_neighbours(values: np.ndarray) -> np.ndarray:
    """For each value the place of the nearest smaller one before it, or -1. All values differ."""
    values = np.append(values, -1)  # place -1
    before = np.arange(-1, len(values) - 2)
    open_ = np.flatnonzero(values[before] > values[:-1])
    while len(open_):  # what lies between a value and its ``before`` is larger, so it can jump as that one does
        before[open_] = before[before[open_]]
        open_ = open_[values[before[open_]] > values[open_]]
    return before


def longest_previous_factors(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each start (ascending), how many of the ``length`` bytes from there match those from an earlier
    start, at the most, and which one that is (its place in ``starts``, -1 if nothing matches).

    The suffixes are ranked by their first 8, 16, 32 ... bytes and at last by ``length`` (at least 8), equal
    ones in text order. In that order the longest earlier match of a suffix is the nearest one with a smaller
    position, before or after it. The ranks also tell how far two suffixes agree.
    """
    wide = np.concatenate((data, np.zeros(8, np.uint8))).astype(np.uint64)
    key = np.zeros(len(data), np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | wide[i : i + len(data)]
    ranks, have = [np.unique(key, return_inverse=True)[1]], 8
    while 2 * have <= length:
        key = ranks[-1][:-have] * np.int64(len(data)) + ranks[-1][have:]
        ranks.append(np.unique(key, return_inverse=True)[1])
        have *= 2
    order = np.argsort(ranks[-1][starts] * np.int64(len(data)) + ranks[-1][starts + length - have], kind="stable")
    n = len(order)
    before = smaller_neighbours(order)
    after = n - 1 - smaller_neighbours(order[::-1])[::-1]

    def agree(other: np.ndarray) -> np.ndarray:
        """How many bytes each suffix in order has in common with that at place ``other``."""
        real = (other >= 0) & (other < n)
        a, b = starts[order], starts[order[np.where(real, other, 0)]]
        common = np.zeros(n, np.int64)
        for k in range(len(ranks) - 1, -4, -1):  # by 8 * 2**k bytes, then by 4, 2 and 1
            size = 8 << k if k >= 0 else 8 >> -k
            x, y = a + common, b + common
            fits = np.maximum(x, y) + size <= len(data)
            x, y = np.where(fits, x, 0), np.where(fits, y, 0)
            same = ranks[k][x] == ranks[k][y] if k >= 0 else np.logical_and.reduce([wide[x + i] == wide[y + i] for i in range(size)])
            common += size * (same & fits)
        return np.where(real, np.minimum(common, length), 0)

    left, right = agree(before), agree(after)
    lengths, sources = np.empty(n, np.int64), np.empty(n, np.int64)
    lengths[order] = np.maximum(left, right)
    chosen = np.where(left >= right, before, after)
    sources[order] = np.where(np.maximum(left, right) > 0, order[np.clip(chosen, 0, n - 1)], -1)
    return lengths, sources


MATCH_ROWS = "anchor long, around long, first int, last int"


def _matches(length: int, keep_first: bool):
    """Surroundings, sorted by anchor and place, to their repeated windows (``first`` to ``last``, from
    the surroundings' start)."""

    def settle(rows: list[tuple]) -> pa.RecordBatch:
        sizes = np.array([len(r[2]) for r in rows])
        data = np.frombuffer(b"".join(r[2] for r in rows), np.uint8)
        begins = np.cumsum(sizes) - sizes
        of = np.repeat(np.arange(len(rows)), sizes - length + 1)
        starts = np.arange(len(of)) + of * (length - 1)
        hashes = substring_hashes(data)(starts, starts + length)
        # Only surroundings with a window whose hash recurs are worth sorting.
        order = np.argsort(hashes)
        same = hashes[order][1:] == hashes[order][:-1]
        again = np.zeros(len(rows), bool)
        again[of[order[1:][same]]] = again[of[order[:-1][same]]] = True
        repeated = np.zeros(len(starts), bool)
        if again.any():
            new_begins = np.cumsum(sizes * again) - sizes * again
            own = np.flatnonzero(again[of])
            factors, sources = longest_previous_factors(data[np.repeat(again, sizes)], (starts - begins[of] + new_begins[of])[own], length)
            repeated[own[factors == length]] = True
            if not keep_first:
                repeated[own[sources[factors == length]]] = True
        place = starts - begins[of]
        cuts = np.flatnonzero(np.concatenate(([True], (repeated[1:] != repeated[:-1]) | (of[1:] != of[:-1]), [True])))
        a, z = cuts[:-1][repeated[cuts[:-1]]], cuts[1:][repeated[cuts[:-1]]] - 1
        column = lambda i: np.array([r[i] for r in rows], np.int64)[of[a]]
        values = (column(0), column(1), place[a].astype(np.int32), place[z].astype(np.int32))
        return pa.RecordBatch.from_arrays([*map(pa.array, values)], [f.split()[0] for f in MATCH_ROWS.split(", ")])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "around", "bytes"))):
                if size > BATCH_BYTES and row[0] != rows[-1][0]:
                    yield settle(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[2])
        if rows:
            yield settle(rows)

    return find


SURROUNDING_ROWS = "doc_id long, row long, first int, anchor long, around long, bytes binary"


def _surroundings(length: int):
    """Texts with their wanted windows to the bytes of these."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in SURROUNDING_ROWS.split(", ")]
        types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
        for batch in (s for b in batches for s in slices(b)):
            out = []
            for doc_id, row, text, wanted in zip(*(batch.column(c) for c in ("doc_id", "row", "text", "wanted"))):
                data, of = text.as_py().encode(), (doc_id.as_py(), row.as_py())
                for w in wanted.as_py():
                    piece = data[w["first"] : w["last"] + length]
                    out.append((*of, w["first"], w["anchor"], w["around"], piece))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    return cut


def row_hash() -> Column:
    """A hash that tells documents apart by id and text."""
    return F.xxhash64(F.coalesce(F.col("doc_id"), F.lit(-1)), F.coalesce("text", F.lit("")))


def repeated_spans(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR, keep_first: bool = True, crowded: int = CROWDED) -> DataFrame:
    """(row, spans): for documents with repeated passages, the (a, z) byte runs to remove.

    Runs may overlap. With ``keep_first`` the copy that comes first by
    (doc_id, row, place) stays; otherwise all copies go.
    """
    docs = docs.select("doc_id", row_hash().alias("row"), "text")
    places, kinds, wanted = [], [], docs
    while True:
        found = saved(wanted.mapInArrow(_anchors(length, anchor), ANCHOR_ROWS), "passage-anchors")
        around = found.groupBy("anchor", "around").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "row", "first", "last")).alias("at"))
        around = saved(around, "passage-surroundings")
        anchors = around.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.sum("n").alias("places")).where("places > 1")
        anchors = saved(anchors, "repeated-anchors")
        places.append(found)
        kinds.append(around.join(anchors.where(F.col("kinds") <= crowded), "anchor"))
        many = anchors.where(F.col("kinds") > crowded).select("anchor")
        if many.isEmpty():
            break
        # Their windows name a longer anchor, at last themselves.
        left = (length - anchor) // 5
        anchor = length - left if left > 3 else length
        runs = found.join(many, "anchor").groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("wanted"))
        wanted = docs.join(saved(runs, "crowded-windows"), "row").select("doc_id", "row", "text", "wanted")
    found = reduce(DataFrame.unionByName, places)
    kinds = saved(reduce(DataFrame.unionByName, kinds), "repeated-surroundings")

    # The texts around anchors that have several surroundings.
    wanted = kinds.where("kinds > 1").groupBy("at.row").agg(F.collect_list(F.struct("anchor", "around", "at.first", "at.last")).alias("wanted"))
    texts = docs.join(saved(wanted, "wanted-surroundings"), "row").dropDuplicates(["row"]).select("doc_id", "row", "text", "wanted")
    cut = texts.mapInArrow(_surroundings(length), SURROUNDING_ROWS).repartition("anchor")
    cut = cut.sortWithinPartitions("anchor", "doc_id", "row", "first")
    matches = saved(cut.mapInArrow(_matches(length, keep_first), MATCH_ROWS), "passage-matches")

    # Back to all places that have these surroundings.
    whole = kinds.where("n > 1").select("anchor", "around", F.lit(0).alias("a"), (F.col("at.last") - F.col("at.first")).alias("z"), F.lit(True).alias("whole"), "at")
    some = matches.withColumnsRenamed({"first": "a", "last": "z"}).join(kinds.select("anchor", "around", "at"), ["anchor", "around"])
    runs = saved(whole.unionByName(some.withColumn("whole", F.lit(False))), "passage-runs")
    spans = found.join(runs, ["anchor", "around"])
    if keep_first:
        is_first = F.struct("doc_id", "row", "first", "last").eqNullSafe(F.col("at"))
        spans = spans.where(F.col("whole") != is_first)
    spans = spans.select("row", (F.col("first") + F.col("a")).alias("a"), (F.col("first") + F.col("z") + length).alias("z"))
    return spans.groupBy("row").agg(F.collect_set(F.struct("a", "z")).alias("spans"))


def without_repeats(
    docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR, keep_first: bool = True, crowded: int = CROWDED
) -> DataFrame:
    """``docs`` with ``kept`` (the UTF-8 bytes left, null texts giving none), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (maximal removed runs), replacing columns of these names.

    Strings are compared on the input, not on what is left, and never across
    documents. A cut may fall within a character, so ``kept`` is binary. Rows
    that repeat a document count as copies of it, but share their result.
    """
    new = {"kept": "binary", "n_bytes": "long", "n_removed": "long", "n_spans": "long"}
    names = [c for c in docs.columns if c not in new]
    spans = saved(repeated_spans(docs, length, anchor, keep_first, crowded), "repeated-spans").withColumnsRenamed({"row": "_row", "spans": "_spans"})
    joined = docs.select(*names, row_hash().alias("_of")).join(spans, F.col("_of") == F.col("_row"), "left").select(*names, "_spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text"), batch.column("_spans")):
                data = (text.as_py() or "").encode()
                kept, at, runs = [], 0, 0
                for a, z in sorted((s["a"], s["z"]) for s in spans.as_py() or ()):
                    if a > at or not runs:
                        kept.append(data[at:a])
                        runs += 1
                    at = max(at, z)
                kept = b"".join([*kept, data[at:]])
                out.append((kept, len(data), len(data) - len(kept), runs))
            types = (pa.binary(), *[pa.int64()] * 3)
            columns = [pa.array(c, t) for c, t in zip(zip(*out), types)] if out else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *columns], [*names, *new])

    schema = docs.select(*names, *(F.lit(None).cast(t).alias(c) for c, t in new.items())).schema
    return joined.mapInArrow(remove, schema)


def repeated_passage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document the bytes in passages of 400 bytes or more that occur elsewhere too, and a digest of the rest."""
    kept = without_repeats(read_table(spark, base_dir, "documents").select("doc_id", "text"), keep_first=False)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
