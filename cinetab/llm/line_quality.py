"""Quality rules for documents, with a line labeller for what counts cannot tell.

Two plain rules reject a document at once: too few words, and too many words
in five-word runs that the text repeats. For the rest, a linear-chain
conditional random field labels every line as content or boilerplate: a
line's own looks (symbols, capitals, repetition, length) and the label of its
neighbours decide together, and Viterbi decoding finds the best labelling of
the whole document. Documents with enough characters in content lines stay.

The field is trained on a bounded sample of labelled documents, each line
taking its document's label. Documents themselves are only mapped; the
features of a slice of texts are computed together from their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetab.llm.tables import read_table
from cinetab.llm.text_arrays import gram_hashes, mixed, slices, words_of

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MIN_CONTENT_SHARE = 0.5
TRAINING_DOCUMENTS = 2000
CHUNK_LINES = 32

FEATURES = (
    "always", "symbols", "capitals", "digits", "sentence_end", "word_as_before", "repeated_runs",
    "length", "word_length", "odd_word_ends", "seen_line", "lone_characters",
)

_letters = np.zeros(256, bool)
_letters[[*range(65, 91), *range(97, 123), *range(0xC3, 0xF5)]] = True
_capitals = np.zeros(256, bool)
_capitals[65:91] = True
_digits = np.zeros(256, bool)
_digits[48:58] = True
_symbols = np.zeros(256, bool)
_symbols[list(b"#*$%&|<>")] = True
_first_bytes = (np.arange(256) & 0xC0) != 0x80  # one for each code point
_word_ends = _letters | _digits | ~_first_bytes
_word_ends[list(b".,;:'\")")] = True


@dataclass
class LineBatch:
    """Counts per text, and per line with a word its features, characters and text."""

    counts: dict[str, np.ndarray]
    features: np.ndarray
    chars: np.ndarray
    bounds: np.ndarray


def _sums(flags: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))


def repeated_runs(hashes: np.ndarray, text_of: np.ndarray, n: int = 5) -> np.ndarray:
    """For each word, whether it lies in a run of ``n`` words that its text has twice or more."""
    covered = np.zeros(len(hashes) + 1, dtype=np.int64)
    grams = gram_hashes(hashes, n)
    at = np.flatnonzero(text_of[: len(grams)] == text_of[n - 1 :]) if len(grams) else np.empty(0, np.int64)
    keys = mixed(grams[at] + text_of[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = at[order[np.concatenate((same, [False])) | np.concatenate(([False], same))]] if len(at) else at
    np.add.at(covered, again, 1)
    np.add.at(covered, again + n, -1)
    return np.cumsum(covered)[:-1] > 0


def describe(texts: pa.Array) -> LineBatch:
    """Counts and line features of some texts (null: empty)."""
    words, lines = words_of(texts, lower=False), words_of(texts, separators=b"\n", lower=False)
    data, starts, ends = words.data, words.starts, words.ends
    hashes, text_of = words.hashes(), words.text_of()
    points = _sums(_first_bytes[data])
    repeated = repeated_runs(hashes, text_of)

    first, last = np.searchsorted(starts, lines.starts), np.searchsorted(starts, lines.ends)
    real = last > first  # lines with a word
    line_hashes, line_text = lines.hashes()[real], lines.text_of()[real]
    a, z, first, last = lines.starts[real], lines.ends[real], first[real], last[real]
    keys = mixed(line_hashes + line_text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    seen = np.zeros(len(keys), bool)
    seen[order[1:]] = keys[order][1:] == keys[order][:-1]

    per_word = lambda flags: _sums(flags)[last] - _sums(flags)[first]
    per_byte = lambda table: _sums(table[data])[z] - _sums(table[data])[a]
    before = np.concatenate(([False], hashes[1:] == hashes[:-1]))[: len(hashes)]
    n, size = last - first, points[z] - points[a]
    letters = np.maximum(per_byte(_letters), 1)
    word_points = points[ends] - points[starts]
    columns = {
        "always": np.ones(len(n)),
        "symbols": np.minimum(1, 5 * per_byte(_symbols) / size),
        "capitals": per_byte(_capitals) / letters,
        "digits": np.minimum(1, 3 * per_byte(_digits) / size),
        "sentence_end": np.isin(data[ends[last - 1] - 1], list(b".!?")),
        "word_as_before": per_word(before) / n,
        "repeated_runs": per_word(repeated) / n,
        "length": np.minimum(1, np.log1p(n) / 6),
        "word_length": np.minimum(1, (_sums(word_points)[last] - _sums(word_points)[first]) / n / 12),
        "odd_word_ends": per_word(~_word_ends[data[ends - 1]]) / n,
        "seen_line": seen,
        "lone_characters": per_word(word_points == 1) / n,
    }
    per_text = lambda sums: sums[words.bounds[1:]] - sums[words.bounds[:-1]]
    offsets = np.searchsorted(line_text, np.arange(len(texts) + 1))
    symbol_of = np.searchsorted(starts, np.flatnonzero(_symbols[data]), side="right") - 1  # symbols lie in words
    counts = {
        "n_words": np.diff(words.bounds),
        "word_chars": per_text(_sums(word_points)),
        "n_symbols": np.bincount(text_of[symbol_of], minlength=len(texts)),
        "n_dup_lines": np.bincount(line_text[seen], minlength=len(texts)),
        "n_repeat_words": per_text(_sums(repeated)),
    }
    features = np.stack([np.asarray(columns[f], dtype=np.float64) for f in FEATURES], axis=1)
    return LineBatch(counts, features, size, offsets)


@dataclass
class LineField:
    """A linear-chain conditional random field with labels 0 (boilerplate) and 1 (content)."""

    weights: np.ndarray  # features x 2
    moves: np.ndarray  # score of a label (column) after another (row)

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The best label of each line, text by text (Viterbi)."""
        scores = (features @ self.weights).tolist()
        (m00, m01), (m10, m11) = self.moves.tolist()
        labels = np.zeros(len(scores), dtype=np.int64)
        for a, z in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if a == z:
                continue
            s0, s1 = scores[a]
            back = []
            for e0, e1 in scores[a + 1 : z]:
                from0, from1 = s1 + m10 > s0 + m00, s1 + m11 >= s0 + m01
                back.append((from0, from1))
                s0, s1 = e0 + (s1 + m10 if from0 else s0 + m00), e1 + (s1 + m11 if from1 else s0 + m01)
            label = int(s1 >= s0)
            labels[z - 1] = label
            for i in range(z - a - 2, -1, -1):
                label = int(back[i][label])
                labels[a + i] = label
        return labels


def train_field(texts: list[tuple[np.ndarray, int]], steps: int = 120, rate: float = 0.1, decay: float = 1e-3) -> LineField:
    """Fits the field by gradient ascent on the likelihood of (line features, label of all lines) pairs."""
    chunks = [(x[i : i + CHUNK_LINES], y) for x, y in texts for i in range(0, len(x), CHUNK_LINES)]
    n, t = len(chunks), max(len(x) for x, _ in chunks)
    xs, real = np.zeros((n, t, len(FEATURES))), np.zeros((n, t, 1), dtype=bool)
    for i, (x, _) in enumerate(chunks):
        xs[i, : len(x)], real[i, : len(x)] = x, True
    y = np.array([y for _, y in chunks])
    weight = (0.5 / np.maximum(np.bincount(y, minlength=2), 1))[y] / real.sum(axis=(1, 2))  # both labels count alike
    gold = np.eye(2)[y][:, None, :] * real
    both = real[:, 1:] & real[:, :-1]
    gold_moves = np.eye(4)[3 * y].reshape(n, 2, 2) * both.sum(axis=(1, 2))[:, None, None]
    values = np.zeros((len(FEATURES) + 2, 2))
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        w, moves = values[:-2], values[-2:]
        e = xs @ w
        ahead, behind = np.zeros_like(e), np.zeros_like(e)  # log sums over labellings of the lines before and after
        total = lambda s: np.logaddexp(s[..., 0], s[..., 1])
        for i in range(1, t):
            s = (ahead[:, i - 1] + e[:, i - 1])[:, None, :] + moves.T
            ahead[:, i] = np.where(real[:, i], total(s), ahead[:, i - 1])
        for i in range(t - 2, -1, -1):
            s = (behind[:, i + 1] + e[:, i + 1])[:, None, :] + moves
            behind[:, i] = np.where(real[:, i + 1], total(s), 0)
        norm = total(ahead[:, 0] + e[:, 0] + behind[:, 0])[:, None, None]
        p = np.exp(ahead + e + behind - norm) * real
        pairs = (ahead + e)[:, :-1, :, None] + moves + (e + behind)[:, 1:, None, :] - norm[..., None]
        p_moves = (np.exp(np.where(both[..., None], pairs, -np.inf))).sum(axis=1)
        up = np.concatenate((
            np.einsum("ntf,ntk,n->fk", xs, gold - p, weight, optimize=True),
            np.einsum("njk,n->jk", gold_moves - p_moves, weight),
        )) - decay * values
        mean, square = 0.9 * mean + 0.1 * up, 0.99 * square + 0.01 * up**2
        values = values + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineField(values[:-2], values[-2:])


def learn_field(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> LineField | None:
    """A field learnt from about ``max_documents`` labelled documents, spread evenly by id.

    None if the labelled documents with words are not of both qualities.
    """
    labels = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = max_documents / max(labels.count(), max_documents)
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b)):
            d = describe(batch.column("text"))
            rows = [d.features[a:z].ravel() for a, z in zip(d.bounds, d.bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(rows, pa.list_(pa.float64()))], ["quality", "x"])

    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("quality").cast("int"), "text")
        .mapInArrow(lines, "quality int, x array<double>").orderBy("quality", "x").collect()
    )
    texts = [(np.array(x).reshape(-1, len(FEATURES)), y) for y, x in rows if x]
    return train_field(texts) if len({y for _, y in texts}) == 2 else None


def judge(
    docs: DataFrame,
    field: LineField | None,
    min_words: int = MIN_WORDS,
    max_repeat_percent: float = MAX_REPEAT_PERCENT,
    min_content_share: float = MIN_CONTENT_SHARE,
) -> DataFrame:
    """``docs`` with counts (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words),
    ``base_failed``, ``content_share`` and ``kept``; columns of these names are replaced.

    Null and empty texts have no words and fail. Without a field all lines
    are content. Every row is judged by its own text alone.
    """
    longs = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    new = {**dict.fromkeys(longs, "long"), "base_failed": "boolean", "content_share": "double", "kept": "boolean"}
    names = [c for c in docs.columns if c not in new]
    schema = docs.select(*names, *(F.lit(None).cast(t).alias(c) for c, t in new.items())).schema
    model = docs.sparkSession.sparkContext.broadcast(field)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b)):
            d = describe(batch.column("text"))
            n, again = d.counts["n_words"], d.counts["n_repeat_words"]
            failed = (n < min_words) | (100 * again > max_repeat_percent * n)
            labels = model.value.decode(d.features, d.bounds) if model.value else np.ones(len(d.chars), np.int64)
            content, chars = (_sums(x)[d.bounds] for x in (labels * d.chars, d.chars))
            share = np.diff(content) / np.maximum(np.diff(chars), 1)
            values = [d.counts[c].astype(np.int64) for c in longs] + [failed, share, ~failed & (share >= min_content_share)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *map(pa.array, values)], [*names, *new])

    return docs.select(*names).mapInArrow(decide, schema)


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's counts and whether it is kept."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return judge(docs, learn_field(docs, read_table(spark, base_dir, "labels"))).drop("text")
