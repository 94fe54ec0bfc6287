"""Scoring documents for toxicity.

A few dense features describe each text: how many of its words come from a
lexicon of toxic words, how strong those are and how close to a second-person
word they stand, capitals, punctuation, and words that are disguised by
symbols or stretched. Gradient-boosted trees turn them into a score, which
isotonic regression maps to a probability.

Lexicon, trees and calibration are each learnt from their own part of a
bounded sample of labelled documents. Scoring then maps over all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetab.llm.tables import read_table, saved

TRAINING_DOCUMENTS = 16_000
LEXICON_WORDS = 500
THRESHOLD = 0.3
NEAR = 5

# Second-person words of English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted ustedes".encode().split()
)
# Letters (ASCII in lower case, and all non-ASCII bytes) make words.
LETTERS = bytes(b if b >= 0x80 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
CAPITALS = bytes(range(65, 91))
ALL_LETTERS = CAPITALS + bytes(range(97, 123))
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
SHOUTED = re.compile(rb"\b[A-Z]{3,}\b")
DISGUISED = re.compile(rb"[A-Za-z][0-9@$*!]+[A-Za-z]")
STRETCHED = re.compile(rb"([a-z])\1\1")

FEATURES = (
    "lexicon_density", "lexicon_words", "lexicon_weight", "strongest_word", "near_second_person",
    "second_person", "capitals", "shouted", "exclamations", "punctuation", "disguised", "stretched",
)


def letter_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(LETTERS).split()


def features(text: str | None, lexicon: dict[bytes, float]) -> list[float]:
    """The values of ``FEATURES`` for a text (null: empty)."""
    data = (text or "").encode()
    words = letter_words(text)
    n, size = max(len(words), 1), max(len(data), 1)
    hits = [i for i, w in enumerate(words) if w in lexicon]
    weights = [lexicon[words[i]] for i in hits]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in hits)
    count = lambda chars: len(data) - len(data.translate(None, chars))
    return [
        len(hits) / n,
        len(hits),
        sum(weights) / n,
        max(weights, default=0.0),
        near / n,
        sum(w in SECOND_PERSON for w in words) / n,
        count(CAPITALS) / max(count(ALL_LETTERS), 1),
        len(SHOUTED.findall(data)) / n,
        data.count(b"!") / size,
        count(PUNCTUATION) / size,
        len(DISGUISED.findall(data)) / n,
        len(STRETCHED.findall(data.lower())) / n,
    ]


@dataclass
class BoostedTrees:
    """Trees of fixed depth over binned features, with an isotonic calibration of their sum."""

    cuts: np.ndarray  # features x (bins - 1)
    splits: np.ndarray  # trees x inner nodes x (feature, last bin that goes left)
    leaves: np.ndarray  # trees x leaves
    start: float
    steps: tuple[np.ndarray, np.ndarray] | None = None  # raw scores and their probabilities

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, x[:, i]) for i, c in enumerate(self.cuts)], axis=1)

    def raw(self, x: np.ndarray) -> np.ndarray:
        b, rows = self.bins(x), np.arange(len(x))
        total = np.full(len(x), self.start)
        for split, leaf in zip(self.splits, self.leaves):
            node = np.zeros(len(x), dtype=np.int64)
            while len(x) and node[0] < len(split):
                node = 2 * node + 1 + (b[rows, split[node, 0]] > split[node, 1])
            total += leaf[node - len(split)]
        return total

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probabilities of label 1."""
        raw = self.raw(x)
        return 1 / (1 + np.exp(-raw)) if self.steps is None else np.interp(raw, *self.steps)


def boost(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 3, rate: float = 0.15, bins: int = 32) -> BoostedTrees:
    """Fits trees to 0/1 labels by second-order boosting of the logistic loss."""
    cuts = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    share = (y.sum() + 1) / (len(y) + 2)
    model = BoostedTrees(cuts, np.zeros((0, 2**depth - 1, 2), np.int64), np.zeros((0, 2**depth)), float(np.log(share / (1 - share))))
    b, raw = model.bins(x), np.full(len(y), model.start)
    splits, leaves = [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-raw))
        slope, curve = y - p, p * (1 - p)
        node, split = np.zeros(len(y), np.int64), np.zeros((2**depth - 1, 2), np.int64)
        for level in range(depth):
            first, n = 2**level - 1, 2**level
            at = (node - first) * bins
            best = np.full(n, -np.inf)
            for f in range(x.shape[1]):
                g, h = (np.bincount(at + b[:, f], v, n * bins).reshape(n, bins).cumsum(axis=1) for v in (slope, curve))
                gain = g**2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1)
                cut = gain.argmax(axis=1)
                better = gain[np.arange(n), cut] > best + 1e-12
                best = np.where(better, gain[np.arange(n), cut], best)
                split[first : first + n][better] = np.stack((np.full(n, f), cut), axis=1)[better]
            node = 2 * node + 1 + (b[np.arange(len(y)), split[node, 0]] > split[node, 1])
        node -= 2**depth - 1
        leaf = rate * np.bincount(node, slope, 2**depth) / (np.bincount(node, curve, 2**depth) + 1)
        raw += leaf[node]
        splits.append(split)
        leaves.append(leaf)
    model.splits, model.leaves = np.array(splits), np.array(leaves)
    return model


def isotonic(raw: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Raw scores and the rising probabilities that fit the labels best, as points to interpolate between."""
    order = np.argsort(raw, kind="stable")
    blocks: list[list[float]] = []  # sum of labels, rows, lowest and highest score
    for r, label in zip(raw[order].tolist(), y[order].tolist()):
        blocks.append([label, 1, r, r])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            label_, n, _, high = blocks.pop()
            blocks[-1] = [blocks[-1][0] + label_, blocks[-1][1] + n, blocks[-1][2], high]
    points = [(r, (s + 0.5) / (n + 1)) for s, n, low, high in blocks for r in (low, high)]
    xs, ys = np.array(points).T
    return xs, np.maximum.accumulate(ys)


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the ids, never learnt from. Null ids are not in it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _mapped_features(docs: DataFrame, lexicon: dict[bytes, float], *keep: str) -> DataFrame:
    words = docs.sparkSession.sparkContext.broadcast(lexicon)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [features(t.as_py(), words.value) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(x, pa.list_(pa.float64()))], [*keep, "x"])

    return docs.select(*keep, "text").mapInArrow(describe, docs.select(*keep, F.array().cast("array<double>").alias("x")).schema)


def learn_lexicon(texts: DataFrame, size: int = LEXICON_WORDS) -> dict[bytes, float]:
    """Words that stand out in texts with ``toxic`` 1, with their log odds; at most ``size``."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic, text in zip(batch.column("toxic"), batch.column("text")):
                words = list(set(letter_words(text.as_py())))
                yield pa.RecordBatch.from_arrays([pa.array([toxic.as_py()] * len(words), pa.int32()), pa.array(words, pa.binary())], ["toxic", "word"])

    total = texts.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1))).first()
    words = texts.select("toxic", "text").mapInArrow(distinct, "toxic int, word binary")
    words = words.groupBy("word").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n"))
    odds = F.log((F.col("bad") + 0.5) / (total[0] + 1)) - F.log((F.col("n") - F.col("bad") + 0.5) / (total[1] - total[0] + 1))
    chosen = words.where("bad >= 3").withColumn("odds", odds).where("odds > 1.5")
    return {bytes(r["word"]): r["odds"] for r in chosen.orderBy(F.desc("odds"), "word").limit(size).collect()}


def learn(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> tuple[dict[bytes, float], BoostedTrees] | None:
    """Lexicon and trees from about ``max_documents`` labelled documents, spread evenly by id.

    None if there are no documents of both labels to learn from.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").where(~held_out())
    labels = labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = max_documents / max(labels.count(), max_documents)
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    # Copies of a text count once, or a much copied text would fill the lexicon.
    part = F.pmod(F.xxhash64("text"), F.lit(10))
    texts = saved(texts.dropDuplicates(["text"]).select(part.cast("int").alias("part"), "toxic", "text"), "toxicity-sample")
    lexicon = learn_lexicon(texts.where("part < 4"))
    rows = _mapped_features(texts.where("part >= 4"), lexicon, "part", "toxic").orderBy("part", "toxic", "x").collect()
    part, y = (np.array([r[i] for r in rows], dtype=np.int64) for i in (0, 1))
    x = np.array([r[2] for r in rows]).reshape(-1, len(FEATURES))
    fit = part < 8
    if len(set(y[fit])) < 2:
        return None
    model = boost(x[fit], y[fit])
    if len(set(y[~fit])) == 2:
        model.steps = isotonic(model.raw(x[~fit]), y[~fit])
    return lexicon, model


def score(docs: DataFrame, learnt: tuple[dict[bytes, float], BoostedTrees] | None, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row; the score depends on the text
    alone (null: empty). Without a model every score is 0."""
    lexicon, model = learnt or ({}, None)
    trees = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column("x").to_pylist(), dtype=float).reshape(-1, len(FEATURES))
            p = trees.value.score(x) if trees.value else np.zeros(len(x))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(p)], ["doc_id", "score"])

    schema = docs.select("doc_id", F.lit(0.0).cast("double").alias("score")).schema
    scored = _mapped_features(docs, lexicon, "doc_id").mapInArrow(apply, schema)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    docs = read_table(spark, base_dir, "documents")
    return score(docs, learn(docs, read_table(spark, base_dir, "labels")))
