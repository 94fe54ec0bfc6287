"""Compressing vectors to short codes by a codebook for each part.

Vectors are cut into equal parts. Each part position has a codebook of
typical parts, and a vector is kept as the number of the nearest entry at
every position: 16 bytes instead of 64 floats with the defaults. Codebooks are
fitted by rounds that assign every part to its nearest entry and move each
entry to the mean of its parts.

Assignment walks two trees at once, one over the parts of a batch and one over
the entries. Their nodes have bounding boxes. A pair of nodes goes no further
if another entry is nearer to everything in the first node than anything in
the second can be. Nodes for which a single entry is left are assigned whole,
with sums from running totals; in the leaves where several are left, distances
are computed. All numbers are integers, so results don't depend on how vectors
are dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetab.llm.tables import read_table, saved

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
LARGEST = 1 << 20  # after scaling; keeps sums of squares within 64 bits
LEAF = 8


def near_order(points: np.ndarray) -> np.ndarray:
    """An order in which near points tend to be neighbours: by their highest bits in all dimensions, then the next."""
    if not len(points):
        return np.empty(0, np.int64)
    dims = min(points.shape[1], 63)
    low = points[:, :dims].min(axis=0)
    bits = min(63 // dims, 21)
    cells = ((points[:, :dims] - low) << bits) // (points[:, :dims].max(axis=0) - low + 1)
    key = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for d in range(dims):
            key = key << 1 | cells[:, d] >> bit & 1
    return np.argsort(key, kind="stable")


@dataclass
class BoxTree:
    """Points in :func:`near_order`; ``boxes[0]`` has the bounds of each run of ``leaf`` points, ``boxes[k]``
    those of each pair below, the last those of all points."""

    order: np.ndarray
    points: np.ndarray
    boxes: list[tuple[np.ndarray, np.ndarray]]
    leaf: int

    @staticmethod
    def of(points: np.ndarray, leaf: int) -> BoxTree:
        order = near_order(points)
        points = points[order]
        at = np.arange(0, len(points), leaf)
        boxes = [(np.minimum.reduceat(points, at), np.maximum.reduceat(points, at))]
        while len(boxes[-1][0]) > 1:
            at = np.arange(0, len(boxes[-1][0]), 2)
            boxes.append((np.minimum.reduceat(boxes[-1][0], at), np.maximum.reduceat(boxes[-1][1], at)))
        return BoxTree(order, points, boxes, leaf)


def _descend(a: np.ndarray, b: np.ndarray, below: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (a, b) with each a replaced by its two children of the ``below`` nodes of the next level."""
    a, b = np.stack((2 * a, 2 * a + 1), axis=1).ravel(), np.repeat(b, 2)
    return a[a < below], b[a < below]


@dataclass
class Assigned:
    """Runs of points (in tree order) that share an entry, and single points with theirs."""

    starts: np.ndarray
    ends: np.ndarray
    run_entries: np.ndarray
    singles: np.ndarray
    single_entries: np.ndarray


def nearest(tree: BoxTree, entries: BoxTree) -> Assigned:
    """Assigns every point to its nearest entry, ties to the entry that comes first in its codebook."""
    level, depth = len(tree.boxes) - 1, len(entries.boxes) - 1
    node, of = np.zeros(1, np.int64), np.zeros(1, np.int64)
    starts, ends, whole = [], [], []
    while True:
        (low, high), (e_low, e_high) = tree.boxes[level], entries.boxes[depth]
        above, under = e_low[of] - high[node], low[node] - e_high[of]
        gap = np.maximum(np.maximum(above, under), 0)
        reach = np.maximum(e_high[of] - low[node], high[node] - e_low[of])
        first = np.flatnonzero(np.concatenate(([True], node[1:] != node[:-1])))
        size = np.diff(np.append(first, len(node)))
        bound = np.repeat(np.minimum.reduceat((reach**2).sum(axis=1), first), size)
        stays = (gap**2).sum(axis=1) <= bound
        node, of = node[stays], of[stays]
        if depth == 0:
            alone = np.concatenate(([True], node[1:] != node[:-1])) & np.concatenate((node[1:] != node[:-1], [True]))
            run = tree.leaf << level
            starts.append(node[alone] * run)
            ends.append(np.minimum(node[alone] * run + run, len(tree.points)))
            whole.append(of[alone])
            node, of = node[~alone], of[~alone]
        if not len(node) or level == depth == 0:
            break
        if depth:
            of, node = _descend(of, node, len(entries.boxes[depth - 1][0]))
            depth -= 1
        if level:
            node, of = _descend(node, of, len(tree.boxes[level - 1][0]))
            level -= 1
        at = np.argsort(node, kind="stable")
        node, of = node[at], of[at]

    singles, chosen = np.empty(0, np.int64), np.empty(0, np.int64)
    if len(node):
        first = np.flatnonzero(np.concatenate(([True], node[1:] != node[:-1])))
        point = node[:, None] * tree.leaf + np.arange(tree.leaf)
        away = tree.points[np.minimum(point, len(tree.points) - 1)] - entries.points[of][:, None]
        key = (away**2).sum(axis=2) * len(entries.points) + entries.order[of][:, None]
        key, point = np.minimum.reduceat(key, first), point[first]
        real = point < len(tree.points)
        singles, chosen = point[real], key[real] % len(entries.points)
    run_entries = entries.order[np.concatenate(whole)] if whole else np.empty(0, np.int64)
    joined = [np.concatenate(x) if x else np.empty(0, np.int64) for x in (starts, ends)]
    return Assigned(*joined, run_entries, singles, chosen)


def entry_sums(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many points each entry of a codebook is nearest to, and their sum."""
    tree = BoxTree.of(points, LEAF)
    found = nearest(tree, BoxTree.of(book, 1))
    totals = np.concatenate((np.zeros((1, points.shape[1]), np.int64), np.cumsum(tree.points, axis=0)))
    counts, sums = np.zeros(len(book), np.int64), np.zeros_like(book)
    np.add.at(counts, found.run_entries, found.ends - found.starts)
    np.add.at(sums, found.run_entries, totals[found.ends] - totals[found.starts])
    np.add.at(counts, found.single_entries, 1)
    np.add.at(sums, found.single_entries, tree.points[found.singles])
    return counts, sums


def codes(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    """The nearest entry of each point."""
    tree = BoxTree.of(points, LEAF)
    found = nearest(tree, BoxTree.of(book, 1))
    out = np.empty(len(points), np.int64)
    size = found.ends - found.starts
    runs = np.repeat(found.starts - (np.cumsum(size) - size), size) + np.arange(size.sum())
    out[tree.order[runs]] = np.repeat(found.run_entries, size)
    out[tree.order[found.singles]] = found.single_entries
    return out


def scaled(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors of one length as whole numbers: (part position, vector, place in part)."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    x = np.clip(np.floor(x * SCALE), -LARGEST, LARGEST).astype(np.int64)
    return np.ascontiguousarray(x.reshape(len(x), parts, -1).transpose(1, 0, 2))


def usable(vectors: DataFrame, column: str, parts: int) -> DataFrame:
    """Rows whose vector can be coded: all components finite, and of the length that most such vectors have
    (the larger of equally frequent ones), which must be a multiple of ``parts``."""
    real = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    kept = vectors.where((F.size(column) > 0) & (F.size(column) % parts == 0)).where(F.forall(column, real))
    length = kept.groupBy(F.size(column).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return kept.where(F.size(column) == (length["n"] if length else 0))


SUMS = "position int, entry int, n long, sums array<long>"


def fit(kept: DataFrame, id_column: str, column: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part position, entry, place in part) for :func:`usable` vectors.

    They begin as the parts of the vectors with the smallest ids (null ids
    last, equal ones by vector). An entry that is nearest to nothing stays.
    """
    first = kept.orderBy(F.col(id_column).asc_nulls_last(), column).limit(entries).select(column).toArrow().column(0)
    books = scaled(first.combine_chunks(), parts) if len(first) else np.empty((parts, 0, 0), np.int64)
    for _ in range(rounds if books.size else 0):

        def add(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros_like(books)
            for batch in (b for b in batches if b.num_rows):
                for p, points in enumerate(scaled(batch.column(0), parts)):
                    more = entry_sums(points, books[p])
                    counts[p] += more[0]
                    sums[p] += more[1]
            position, entry = np.nonzero(counts)
            columns = [position.astype(np.int32), entry.astype(np.int32), counts[position, entry]]
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, columns), pa.array(list(sums[position, entry]), pa.list_(pa.int64()))], [f.split()[0] for f in SUMS.split(", ")]
            )

        totals = [F.sum(F.col("sums")[i]) for i in range(books.shape[2])]
        moved = kept.select(column).mapInArrow(add, SUMS).groupBy("position", "entry").agg(F.sum("n"), *totals).collect()
        books = books.copy()
        for position, entry, n, *total in moved:
            books[position, entry] = [t // n for t in total]
    return books


def encode(kept: DataFrame, column: str, books: np.ndarray) -> DataFrame:
    """``kept`` (:func:`usable` vectors) with ``code``, two hexadecimal digits for each part (more where a codebook
    has over 256 entries), and ``error``, the squared distance to what the code stands for, in place of the vector."""
    names = [c for c in kept.columns if c not in (column, "code", "error")]
    digits = max(2, len(f"{max(books.shape[1] - 1, 0):x}"))
    hexadecimal = np.array([f"{i:0{digits}x}" for i in range(books.shape[1])], dtype=object)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            text, error = np.full(batch.num_rows, "", dtype=object), np.zeros(batch.num_rows, np.int64)
            for points, book in zip(scaled(batch.column(column), len(books)), books):
                code = codes(points, book)
                text += hexadecimal[code]
                error += ((points - book[code]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(text, pa.string()), pa.array(error)], [*names, "code", "error"])

    return kept.select(*names, column).mapInArrow(apply, kept.select(*names, F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).schema)


def compressed_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vector its code, its error, the error over all vectors of its label, and a digest of the codebooks."""
    kept = usable(read_table(spark, base_dir, "embeddings").select("vec_id", "embedding", "label"), "embedding", PARTS)
    books = fit(kept, "vec_id", "embedding")
    coded = saved(encode(kept, "embedding", books), "vector-codes")
    labels = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    joined = coded.join(saved(labels, "label-errors"), F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
