"""Packing documents into training sequences of a fixed number of tokens.

Every document becomes subword ids and an end mark. A longer one is cut into
full sequences, of which only the first piece may be shorter. Pieces are then
put together so that sequences have as little slack as possible.

Each sequence is filled by the minimum bin slack rule: it takes the longest
piece left and, of all sums that the other lengths can make, the fullest that
fits. The sums are one bitset, shifted and joined once per length.

Only lengths matter for that, so the plan is made from the number of pieces
of each length, which is a small table however large the corpus is. The same
combination is used for as many sequences as the pieces left allow. Pieces are
numbered within their length by counts per task, and each finds its place in
the plan by its number: neither texts nor tokens are shuffled.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinetab.llm.tables import read_table, saved
from cinetab.llm.text_arrays import slices

SEQUENCE_TOKENS = 1024
END_ID = 2
KNOWN_CHUNKS = 500_000
# White space as the vocabulary's splitting rule sees it, and all else.
SPACE, OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
# Texts may be cut before white space, and between a Latin word and punctuation, without changing their ids.
CHUNK = re.compile(rf"{SPACE}*[A-Za-zÀ-ÖØ-öø-ɏ]+(?=[\s!-/:-@\[-`{{-~]|\Z)|{SPACE}*{OTHER}+|{SPACE}+")
_encoders: dict[str, TextIds] = {}


class TextIds:
    """Packed 32-bit ids of texts by a byte-level vocabulary; frequent chunks are looked up."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # names of special tokens in a text are ordinary text
        self.known: dict[str, bytes] = {}

    @staticmethod
    def of(path: str) -> TextIds:
        """One per task process."""
        if path not in _encoders:
            _encoders[path] = TextIds(path)
        return _encoders[path]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, little-endian; none for a null or empty one."""
        chunks = [CHUNK.findall(t or "") for t in texts]
        new = list(set().union(*chunks).difference(self.known))
        for i in range(0, len(new), 10_000):
            part = new[i : i + 10_000]
            for c, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.known[c] = array("I", found.ids).tobytes()
        ids = [b"".join(map(self.known.__getitem__, c)) for c in chunks]
        if len(self.known) > KNOWN_CHUNKS:  # frequent ones came early and stay
            for c in new:
                del self.known[c]
        return ids


PIECES = {"piece": "int", "start": "long", "length": "long", "ids_crc32": "long", "_piece_task": "int", "_piece_place": "long"}


def _pieces(names: list[str], vocabulary: str, size: int, end: int, with_ids: bool):
    """Texts to their pieces. ``_piece_place`` counts the pieces of one length in a task."""
    last = np.array([end], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, task, seen = TextIds.of(vocabulary), TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in (s for b in batches for s in slices(b)):
            of, rows = [], []
            for i, ids in enumerate(ids_of.encode(batch.column("text").to_pylist())):
                ids += last
                n = len(ids) // 4
                cuts = [0, *range((n - 1) % size + 1, n + 1, size)]
                for number, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    piece = ids[4 * start : 4 * stop]
                    of.append(i)
                    rows.append((number, start, stop - start, zlib.crc32(piece), task, seen[stop - start], piece))
                    seen[stop - start] += 1
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64(), pa.binary()))]
            kept = [batch.column(n).take(pa.array(of, pa.int64())) for n in names]
            yield pa.RecordBatch.from_arrays([*kept, *columns[: 6 + with_ids]], [*names, *PIECES, *["ids"] * with_ids])

    return cut


def fullest_combination(counts: np.ndarray) -> dict[int, int]:
    """Of the sets of pieces that hold the longest one left and fit into a sequence, the fullest: each length
    with its number of pieces. ``counts[n]`` pieces of length n are left; the last length is that of a sequence."""
    lengths = np.flatnonzero(counts)[::-1].tolist()
    longest = lengths[0]
    room = len(counts) - 1 - longest
    sums, steps, all_ = 1, [], (1 << room + 1) - 1
    for n in lengths:
        left, some = min(int(counts[n]) - (n == longest), room // n), 1
        while left > 0 and not sums >> room & 1:
            some = min(some, left)
            steps.append((n, some, sums))
            sums |= sums << n * some & all_
            left, some = left - some, 2 * some
    total, chosen = sums.bit_length() - 1, {longest: 1}
    for n, some, before in reversed(steps):
        if not before >> total & 1:  # the sum needs these
            chosen[n] = chosen.get(n, 0) + some
            total -= n * some
    return chosen


@dataclass
class Plan:
    """Where pieces go: runs of pieces of one length, from number ``first`` on, fill the sequences from
    ``sequence`` on with ``times`` pieces each, the first at ``offset``."""

    keys: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    times: np.ndarray
    offset: np.ndarray
    sequences: int

    def places(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(sequence, offset) of each piece, by its length and its number among those of that length."""
        run = np.searchsorted(self.keys, (lengths << 48) + numbers, side="right") - 1
        at = numbers - self.first[run]
        return self.sequence[run] + at // self.times[run], self.offset[run] + at % self.times[run] * lengths


def plan(counts: np.ndarray) -> Plan:
    """Sequences for ``counts[n]`` pieces of each length n."""
    left, sequences, runs = counts.copy(), 0, []
    while left.any():
        chosen = fullest_combination(left)
        repeat = min(int(left[n]) // k for n, k in chosen.items())
        offset = 0
        for n, k in chosen.items():
            first = int(counts[n] - left[n])
            runs.append(((n << 48) + first, first, sequences, k, offset))
            offset += n * k
            left[n] -= k * repeat
        sequences += repeat
    return Plan(*np.array(sorted(runs), np.int64).reshape(-1, 5).T, sequences)


def pack(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS, end: int = END_ID, with_ids: bool = False) -> DataFrame:
    """The pieces of all documents (text, ...) with their places in sequences of at most ``size`` tokens.

    Other columns of ``docs`` come with each piece; those named like a new one
    are replaced. New are piece (from 0), start (ids of the document before
    it), length, ids_crc32, sequence_id and offset (place there, without
    gaps), and ``with_ids`` the ids themselves (packed 32 bits each). A null or
    empty text is its end mark alone; rows that repeat a document are packed
    again. ``vocabulary`` is a byte-level vocabulary file that all tasks can open.
    """
    names = [c for c in docs.columns if c not in {*PIECES, "text", "ids", "sequence_id", "offset"}]
    new = {**PIECES, **({"ids": "binary"} if with_ids else {})}
    schema = docs.select(*names, *(F.lit(None).cast(t).alias(c) for c, t in new.items())).schema
    pieces = saved(docs.select(*names, "text").mapInArrow(_pieces(names, vocabulary, size, end, with_ids), schema), "token-pieces")

    per_task = saved(pieces.groupBy("_piece_task", "length").agg(F.count(F.lit(1)).alias("_pieces")), "piece-lengths")
    counts = np.zeros(size + 1, np.int64)
    for length, n in per_task.groupBy("length").agg(F.sum("_pieces")).collect():
        counts[length] = n
    places = plan(counts)
    before = Window.partitionBy("length").orderBy("_piece_task").rowsBetween(Window.unboundedPreceding, -1)
    numbered = per_task.select("_piece_task", "length", F.coalesce(F.sum("_pieces").over(before), F.lit(0)).alias("_pieces_before"))
    numbered = pieces.join(numbered, ["_piece_task", "length"]).withColumn("_piece_place", F.col("_pieces_before") + F.col("_piece_place"))
    out = [*names, *(c for c in new if not c.startswith("_"))]
    numbered = numbered.select(*out, "_piece_place")

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = places.places(batch.column("length").to_numpy(), batch.column("_piece_place").to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, found)], [*out, "sequence_id", "offset"])

    return numbered.mapInArrow(put, numbered.select(*out, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema)


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the token sequences of a :func:`pack` ``with_ids``, ready for training."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(pieces, F.lit(b""), lambda ids, p: F.concat(ids, p["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def packing_report(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's pieces and their places in sequences of 1,024 tokens. ``vocabulary`` is by default
    byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(read_table(spark, base_dir, "documents").select("doc_id", "text"), vocabulary)
