"""Scoring documents by a small language model.

Two scores tell how usual a text is: one from word counts over the whole
corpus, one from a causal self-attention model over subwords that sees the
words before each word. Both learn from every document that may be learnt from.

Attention works on overlapping windows: each token is scored once, with 16 to
31 tokens before it in view. Every subword has an embedding of its own. The
most frequent ones are predicted directly, all others in two levels: a class
of subwords of similar frequency, then the subword within it. Both levels
depend on the words before.

Training goes in rounds. In each, the documents of that round are dealt to
lessons of bounded size; every lesson starts from the same weights, and the
mean of what the lessons changed is added to them. More documents make more
lessons, not longer ones. What they changed is added up in stages of a few
lessons each, and only sums as large as the model reach the driver.

Texts are split into subwords once. Only those that occur in training have
weights of their own; all others count as one and share its probability.

Word counts never travel as single rows. Tasks pack the words of a slice of
documents by hash, each part of the hash space is counted in one task, and
what returns is one partial sum per document and part, packed in the same way.
"""

from __future__ import annotations

import base64
import contextlib
import ctypes
import os
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetab.llm.tables import read_table, saved
from cinetab.llm.text_arrays import LOWER, slices, words_of

DIRECT = 32  # subwords predicted directly
CLASSES = 32  # of all others
ROUNDS = 4
LESSON_TOKENS = 500_000
LEAST_TOKENS = 500_000  # a smaller corpus is gone through several times
CHUNK_TOKENS = 100_000
BLOCK_ROWS = 4096
FAN_IN = 16
RATE = 0.015
WIDTH = 16
STEP = 16  # tokens scored per window, and tokens before them
LOWER_TABLE = LOWER.tobytes()
WHOLE = r"(?s:.+)"  # words are split before
M_TRIM_THRESHOLD, M_MMAP_THRESHOLD = -1, -3  # of the C library
_encoders: dict[str, Subwords] = {}


class Subwords:
    """Subword ids of texts by a byte-pair vocabulary in a rank file; the id after the last ends a text."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("subwords", pat_str=WHOLE, mergeable_ranks=ranks, special_tokens={})
        self.end = max(ranks.values()) + 1
        self.kind = np.min_scalar_type(self.end + 1)
        self.known: dict[bytes, bytes] = {}

    @staticmethod
    def of(path: str) -> Subwords:
        """One per task process."""
        if path not in _encoders:
            _encoders[path] = Subwords(path)
        return _encoders[path]

    def ids(self, text: str | None) -> np.ndarray:
        """Ids of the words between white space, A-Z in lower case, then the end."""
        words = (text or "").encode().translate(LOWER_TABLE).split()
        if len(self.known) > 400_000:
            self.known.clear()
        for word in set(words).difference(self.known):
            # Pieces of bounded size keep very long words linear.
            spaced = " " + word.decode()
            ids = [x for i in range(0, len(spaced), 1000) for x in self.encoding.encode_ordinary(spaced[i : i + 1000])]
            self.known[word] = np.array(ids, self.kind).tobytes()
        return np.append(np.frombuffer(b"".join(map(self.known.__getitem__, words)), self.kind), self.kind.type(self.end))


def windows(texts: list[np.ndarray], start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs (windows x 2 STEP), targets (windows x STEP, -1 beyond the end) and each window's text."""
    lengths = np.array([len(t) for t in texts])
    n = -(-lengths // STEP)
    padded = 2 * STEP + n * STEP
    begins = np.cumsum(padded) - padded
    tokens = np.full(padded.sum(), -1, np.int64)
    for t, a in zip(texts, begins.tolist()):
        tokens[a : a + 2 * STEP] = start
        tokens[a + 2 * STEP : a + 2 * STEP + len(t)] = t
    of = np.repeat(np.arange(len(texts)), n)
    first = begins[of] + STEP * (np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n))
    inputs = tokens[first[:, None] + np.arange(STEP - 1, 3 * STEP - 1)]
    return np.where(inputs < 0, start, inputs), tokens[first[:, None] + np.arange(2 * STEP, 3 * STEP)], of


VISIBLE = (np.arange(2 * STEP) <= np.arange(STEP)[:, None] + STEP).astype(np.float32)
ONES = np.ones(2 * STEP, np.float32)


def flat(x: np.ndarray) -> np.ndarray:
    """One row per token."""
    return x.reshape(-1, x.shape[-1])


def bounded_exp(scores: np.ndarray, largest: float = 60) -> np.ndarray:
    """exp() in place, scores beyond ``largest`` counting as that: sums stay finite
    without a search for each row's largest score."""
    return np.exp(np.clip(scores, -largest, largest, out=scores), out=scores)


@dataclass
class AttentionModel:
    """One layer of causal self-attention. Subwords are numbered by frequency, so a class is a range of ranks."""

    ranks: np.ndarray  # of each subword id, the start last; ids that never occurred share the last but one
    unseen: int  # number of those
    edges: np.ndarray  # first rank of each class, and the end
    within: np.ndarray  # share of each rank in its class, by counts
    weights: dict[str, np.ndarray]

    def __post_init__(self):
        self.classes = np.repeat(np.arange(len(self.edges) - 1, dtype=np.uint8), np.diff(self.edges))

    def by_class(self, ranks: np.ndarray) -> Iterator[tuple[np.ndarray, slice]]:
        """Positions in ``ranks`` by class, for classes of several subwords, with the range of the class."""
        classes = self.classes[ranks]
        order = np.argsort(classes, kind="stable")
        cuts = np.searchsorted(classes[order], np.arange(len(self.edges)))
        for k in np.flatnonzero((np.diff(cuts) > 0) & (np.diff(self.edges) > 1)).tolist():
            members = slice(int(self.edges[k]), int(self.edges[k + 1]))
            most = max(1, (1 << 20) // (members.stop - members.start))
            for i in range(cuts[k], cuts[k + 1], most):
                yield order[i : min(i + most, cuts[k + 1])], members

    def forward(self, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        """All layers; the last says how much likelier than usual each class is."""
        w = self.weights
        x = w["tokens"].take(inputs, axis=0)
        x += w["places"]
        last = np.ascontiguousarray(x[:, STEP:])
        q, k, v = flat(last) @ w["query"], flat(x) @ w["key"], flat(x) @ w["value"]
        q, k, v = q.reshape(last.shape), k.reshape(x.shape), v.reshape(x.shape)
        a = bounded_exp(q @ k.transpose(0, 2, 1))
        a *= VISIBLE
        a /= (flat(a) @ ONES).reshape(*a.shape[:2], 1)
        h = a @ v
        h += last
        g = flat(h) @ w["hidden"]
        np.maximum(g, 0, out=g)
        return x, last, q, k, v, a, h, g, bounded_exp(g @ w["output"])

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """The log10 probability of each text (ids)."""
        inputs, targets, of = windows(texts, len(self.ranks) - 1)
        total = np.zeros(len(of))
        usual = np.exp(self.weights["usual"])
        rare = []
        for i in range(0, len(of), 64):  # so few that all arrays stay in the processor's cache
            real = targets[i : i + 64].ravel() >= 0
            target = self.ranks[np.maximum(targets[i : i + 64].ravel(), 0)]
            *_, g, p = self.forward(self.ranks[inputs[i : i + 64]])
            classes = self.classes[target]
            chosen = p[np.arange(len(p)), classes] * usual[classes] / (p @ usual)
            total[i : i + 64] = (np.log10(chosen) * real).reshape(-1, STEP).sum(axis=1)
            at = np.flatnonzero(real & (classes >= DIRECT))
            rare.append((at // STEP + i, target[at], g[at]))
            if len(rare) == 64 or i + 64 >= len(of):
                window, target, g = map(np.concatenate, zip(*rare))
                total += np.bincount(window, self.score_within(target, g), len(total))
                rare = []
        return np.bincount(of, total, len(texts))

    def score_within(self, targets: np.ndarray, g: np.ndarray) -> np.ndarray:
        """The log10 probability of each target (rank) within its class."""
        out = np.where(targets == len(self.within) - 1, 1 / max(self.unseen, 1), 1.0)
        for at, members in self.by_class(targets):
            p = bounded_exp(g[at] @ self.weights["members"][members].T)
            out[at] *= p[np.arange(len(at)), targets[at] - members.start] * self.within[targets[at]] / (p @ self.within[members])
        return np.log10(out)

    def gradients(self, inputs: np.ndarray, targets: np.ndarray, real: np.ndarray) -> list[tuple[str, slice | np.ndarray, np.ndarray]]:
        """Of the mean log-likelihood of the targets (ranks): weights, which of their rows, and gradient."""
        w = self.weights
        x, last, q, k, v, a, h, g, d = self.forward(inputs)
        usual, targets, share = np.exp(w["usual"]), targets.ravel(), real.ravel() / real.sum()
        classes = self.classes[targets]
        d *= (-share / (d @ usual))[:, None]
        d *= usual
        d[np.arange(len(d)), classes] += share
        up = {"output": g.T @ d, "usual": d.sum(axis=0)}
        dg = d @ w["output"].T
        rare = np.flatnonzero((share > 0) & (classes >= DIRECT))
        target, seen, weight = targets[rare], g[rare], share[rare]
        back, of_members = np.zeros_like(seen), []
        for at, members in self.by_class(target):
            within, rows, own = self.within[members], w["members"][members], seen[at]
            p = bounded_exp(own @ rows.T)
            p *= (-weight[at] / (p @ within))[:, None]
            p *= within
            p[np.arange(len(at)), target[at] - members.start] += weight[at]
            back[at] = p @ rows
            of_members.append(("members", members, p.T @ own))
        dg[rare] += back
        dg *= g > 0
        up["hidden"] = flat(h).T @ dg
        dh = (dg @ w["hidden"].T).reshape(h.shape)
        ds, dv = dh @ v.transpose(0, 2, 1), a.transpose(0, 2, 1) @ dh
        ds -= np.einsum("bij,bij->bi", ds, a)[..., None]
        ds *= a
        dq, dk, dv = flat(ds @ k), flat(ds.transpose(0, 2, 1) @ q), flat(dv)
        up |= {"query": flat(last).T @ dq, "key": flat(x).T @ dk, "value": flat(x).T @ dv}
        dx = (dk @ w["key"].T + dv @ w["value"].T).reshape(x.shape)
        dh += (dq @ w["query"].T).reshape(dh.shape)
        dx[:, STEP:] += dh
        up["places"] = dx.sum(axis=0)
        order = np.argsort(inputs, axis=None, kind="stable")
        ordered = inputs.ravel()[order]
        first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
        return [*((k, slice(None), v) for k, v in up.items()), ("tokens", ordered[first], np.add.reduceat(flat(dx)[order], first)), *of_members]


def untrained(counts: np.ndarray, seed: int = 1) -> AttentionModel:
    """A model that knows how often each subword id occurs, but nothing of what comes before it."""
    order = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    n = len(order) + 1  # the last stands for all that never occurred
    ranks = np.full(len(counts) + 1, n - 1, np.min_scalar_type(n))
    ranks[order], ranks[-1] = np.arange(n - 1), n  # the start is an input only
    edges = np.arange(min(DIRECT, n) + 1)
    if n > DIRECT:
        edges = np.union1d(edges, np.geomspace(DIRECT, n, CLASSES + 1).round().astype(np.int64))
    times = np.append(counts[order], 1.0)
    usual = np.add.reduceat(times, edges[:-1])
    rng = np.random.default_rng(seed)
    shapes = {
        "tokens": (n + 1, WIDTH), "places": (2 * STEP, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
        "value": (WIDTH, WIDTH), "hidden": (WIDTH, 2 * WIDTH),
    }
    weights = {k: (rng.standard_normal(s) / np.sqrt(WIDTH)).astype(np.float32) for k, s in shapes.items()}
    weights["output"] = np.zeros((2 * WIDTH, len(usual)), np.float32)
    weights["members"] = np.zeros((n, 2 * WIDTH), np.float32)
    weights["usual"] = np.log(usual / usual.sum()).astype(np.float32)
    within = (times / np.repeat(usual, np.diff(edges))).astype(np.float32)
    return AttentionModel(ranks, len(counts) - n + 1, edges, within, weights)


class Practice:
    """Steps that fit a model's weights in place; rows of weights that a batch doesn't use cost nothing."""

    def __init__(self, model: AttentionModel):
        self.model = model
        self.steps = 0
        self.mean, self.square = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))

    def step(self, inputs: np.ndarray, targets: np.ndarray, rate: float) -> None:
        """One step on some windows (ids)."""
        self.steps += 1
        ranks, real = self.model.ranks, (targets >= 0).astype(np.float32)
        pace = rate * np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        for k, rows, up in self.model.gradients(ranks[inputs], ranks[np.maximum(targets, 0)], real):
            mean = self.mean[k][rows] = 0.9 * self.mean[k][rows] + 0.1 * up
            square = self.square[k][rows] = 0.99 * self.square[k][rows] + 0.01 * up**2
            self.model.weights[k][rows] += (pace * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)


def train(texts: list[np.ndarray], n_ids: int, steps: int = 500, batch: int = 128, rate: float = 0.01, seed: int = 1) -> AttentionModel:
    """Fits a model to texts of subword ids below ``n_ids``; without texts all ids are equally likely."""
    model = untrained(np.bincount(np.concatenate([*texts, np.empty(0, np.int64)]).astype(np.int64), minlength=n_ids), seed)
    if texts:
        inputs, targets, _ = windows(texts, n_ids)
        rng, practice = np.random.default_rng(seed), Practice(model)
        for step in range(1, steps + 1):
            at = rng.integers(0, len(inputs), batch)
            practice.step(inputs[at], targets[at], rate * (1 - step / (steps + 1)))
    return model


def held_out(doc_id: str = "doc_id") -> Column:
    """A seventh of the ids, never learnt from. Null ids are not in it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 7 == 2, F.lit(False))


def keep_freed_memory() -> None:
    """Lets this process reuse the memory of freed arrays. By default the C library hands that of
    larger ones back, and fetching it again for every step takes longer than the arithmetic."""
    with contextlib.suppress(AttributeError, OSError):  # other systems have no such setting
        library = ctypes.CDLL(None)
        library.mallopt(M_MMAP_THRESHOLD, 32 << 20)
        library.mallopt(M_TRIM_THRESHOLD, 256 << 20)


ENCODED = "doc_id long, row long, held_out boolean, n_tokens long, ids binary"


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Every row's id, key, number of tokens and packed subword ids, split once for learning and scoring."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords.of(vocabulary)
        for batch in (s for b in batches for s in slices(b)):
            n = np.diff(words_of(batch.column("text")).bounds) + 1
            ids = pa.array([subwords.ids(t.as_py()).tobytes() for t in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(n.astype(np.int64)), ids], [f.split()[0] for f in ENCODED.split(", ")])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), document_key().alias("row"), held_out().alias("held_out"), "text")
    return saved(docs.mapInArrow(split, ENCODED), "subword-ids")


def document_key() -> Column:
    """Equal for rows that repeat a document."""
    return F.xxhash64(F.coalesce("doc_id", F.lit(-1)), F.coalesce("text", F.lit("")))


def _id_counts(n_ids: int, kind: str):
    """How often a task's texts have each subword id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_ids, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                np.add.at(counts, np.frombuffer(ids.as_py(), kind), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])

    return count


def _chunks(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[list[np.ndarray]]:
    """Texts in runs of about CHUNK_TOKENS; longer texts are cut."""
    chunk, size = [], 0
    for ids in (x for b in batches for x in b.column("ids")):
        ids = np.frombuffer(ids.as_py(), kind)
        for i in range(0, len(ids), CHUNK_TOKENS):
            chunk.append(ids[i : i + CHUNK_TOKENS])
            size += len(chunk[-1])
            if size >= CHUNK_TOKENS:
                yield chunk
                chunk, size = [], 0
    if chunk:
        yield chunk


CHANGES = "name string, block int, part int, rows binary, lessons binary, changes binary"


def _changed(name: str, block: int, part: int, rows: np.ndarray, lessons: np.ndarray, changes: np.ndarray) -> pa.RecordBatch:
    values = (name, block, part, rows.astype(np.int32).tobytes(), lessons.astype(np.int32).tobytes(), changes.astype(np.float32).tobytes())
    types = (pa.string(), pa.int32(), pa.int32(), *[pa.binary()] * 3)
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], [f.split()[0] for f in CHANGES.split(", ")])


def _lesson(shared, kind: str, passes: int, rate: float, batch: int = 512):
    """A task's texts to what they change in the weights, in blocks of rows."""

    def practise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep_freed_memory()
        start = shared.value
        model = replace(start, weights={k: v.copy() for k, v in start.weights.items()})
        practice, rng = Practice(model), np.random.default_rng(1)
        for texts in _chunks(batches, kind):
            inputs, targets, _ = windows(texts, len(model.ranks) - 1)
            for _ in range(passes):
                order = rng.permutation(len(inputs))
                for i in range(0, len(order), batch):
                    practice.step(inputs[order[i : i + batch]], targets[order[i : i + batch]], rate)
        for name, weights in model.weights.items():
            change = (weights - start.weights[name]).reshape(len(weights), -1)
            rows = np.flatnonzero(change.any(axis=1))
            for block in np.unique(rows // BLOCK_ROWS).tolist():
                here = rows[rows // BLOCK_ROWS == block]
                yield _changed(name, block, TaskContext.get().partitionId(), here % BLOCK_ROWS, np.ones(len(here)), change[here])

    return practise


def _added_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The changes of some lessons to one row for each block and part: sums, and how many lessons changed a row."""
    sums: dict[tuple[str, int, int], tuple[np.ndarray, np.ndarray]] = {}
    for x in (x for b in batches for x in b.to_pylist()):
        rows, lessons = (np.frombuffer(x[c], np.int32) for c in ("rows", "lessons"))
        changes = np.frombuffer(x["changes"], np.float32).reshape(len(rows), -1)
        total, n = sums.setdefault((x["name"], x["block"], x["part"]), (np.zeros((BLOCK_ROWS, changes.shape[1])), np.zeros(BLOCK_ROWS, np.int32)))
        total[rows] += changes
        n[rows] += lessons
    for key, (total, n) in sums.items():
        rows = np.flatnonzero(n)
        yield _changed(*key, rows, n[rows], total[rows])


def added_in_stages(changes: DataFrame, lessons: int) -> DataFrame:
    """One row for each block of weights. A task adds up what ``FAN_IN`` lessons, or sums of lessons, changed in a
    block, so none of them has more to read when there are more lessons."""
    while lessons > 1:
        lessons = -(-lessons // FAN_IN)
        changes = changes.withColumn("part", (F.col("part") / FAN_IN).cast("int")).repartition("name", "block", "part").mapInArrow(_added_changes, CHANGES)
    return changes


def learn(encoded: DataFrame, vocabulary: str) -> AttentionModel:
    """A model from all :func:`encode` documents that are not held out."""
    subwords = Subwords.of(vocabulary)
    n_ids, kind = subwords.end + 1, subwords.kind.str
    texts = encoded.where("NOT held_out").select("row", "ids")
    counts = np.zeros(n_ids, np.int64)
    for r in texts.select("ids").mapInArrow(_id_counts(n_ids, kind), "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[r["id"]] = r["n"]
    model, tokens = untrained(counts), int(counts.sum())
    if not tokens:
        return model
    lessons = -(-tokens // (ROUNDS * LESSON_TOKENS))
    place = F.pmod("row", F.lit(ROUNDS * lessons))
    for i in range(ROUNDS):
        shared = encoded.sparkSession.sparkContext.broadcast(model)
        dealt = texts.where(place % ROUNDS == i).repartitionById(lessons, F.floor(place / ROUNDS).cast("int")).sortWithinPartitions("row")
        changes = dealt.mapInArrow(_lesson(shared, kind, -(-LEAST_TOKENS // tokens), RATE * (1 - i / ROUNDS)), CHANGES)
        for r in added_in_stages(changes, lessons).collect():
            weights = model.weights[r["name"]]
            rows, n = (np.frombuffer(r[c], np.int32) for c in ("rows", "lessons"))
            # The mean over the lessons that changed a row: rare subwords learn as fast as others.
            mean = np.frombuffer(r["changes"], np.float32).reshape(len(rows), -1) / n[:, None]
            weights[rows + r["block"] * BLOCK_ROWS] += mean.reshape(len(rows), *weights.shape[1:]).astype(np.float32)
        shared.destroy()
    return model


PACKED = "part int, docs binary, learnt binary, sizes binary, words binary, times binary"


def _packed_words(parts: int):
    """Slices of documents to their distinct words with counts, one row per part of the hash space."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, limit=8 << 20)):
            entries = []
            base = 0
            for piece in slices(batch):
                words = words_of(piece.column("text"))
                hashes = words.hashes()
                for i, (a, z) in enumerate(zip(words.bounds.tolist(), words.bounds[1:].tolist()), base):
                    distinct, times = np.unique(hashes[a:z], return_counts=True)
                    entries.append((np.full(len(distinct), i), distinct, times))
                base += piece.num_rows
            owner, word, times = map(np.concatenate, zip(*entries))
            part = (word % np.uint64(parts)).astype(np.int16)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            rows, learnt = batch.column("row").to_numpy(), ~batch.column("held_out").to_numpy(zero_copy_only=False)
            out = []
            for p in range(parts):
                at = order[cuts[p] : cuts[p + 1]]
                sizes = np.bincount(owner[at], minlength=len(rows)).astype(np.uint32)
                here = sizes > 0
                if len(at):
                    out.append((p, *(x.tobytes() for x in (rows[here], learnt[here], sizes[here], word[at], times[at].astype(np.uint32)))))
            types = [pa.int32(), *[pa.binary()] * 5]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], [f.split()[0] for f in PACKED.split(", ")])

    return pack


def _unpacked(batches: Iterator[pa.RecordBatch], types: dict[str, type]) -> list[np.ndarray]:
    """Each column's packed arrays in a row."""
    columns = {n: [np.empty(0, t)] for n, t in types.items()}
    for batch in batches:
        for n, arrays in columns.items():
            arrays += [np.frombuffer(x.as_py(), types[n]) for x in batch.column(n)]
    return [np.concatenate(columns.pop(n)) for n in types]


SUMS = "home int, docs binary, logs binary, known binary, tokens long, distinct long"


def _counted(parts: int):
    """One part of the hash space to its documents' sums of log10(count + 1) over words, packed by the
    documents' home. The first row has the part's totals."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"docs": np.int64, "learnt": bool, "sizes": np.uint32, "words": np.uint64, "times": np.uint32}
        docs, learnt, sizes, words, times = _unpacked(batches, types)
        if not len(docs):
            return
        distinct, word = np.unique(words, return_inverse=True)
        counts = np.bincount(word, times * np.repeat(learnt, sizes), len(distinct))
        docs, of = np.unique(docs, return_inverse=True)  # rows that repeat a document add up
        of = np.repeat(of, sizes)
        logs = np.bincount(of, times * np.log10(counts + 1)[word], len(docs))
        known = np.bincount(of, times * (counts > 0)[word], len(docs)).astype(np.int64)
        home = docs % parts
        totals = (int(counts.sum()), int((counts > 0).sum()))
        rows = []
        for p in np.unique(home).tolist():
            rows.append((p, *(x[home == p].tobytes() for x in (docs, logs, known)), *(totals if not rows else (0, 0))))
        types = [pa.int32(), *[pa.binary()] * 3, *[pa.int64()] * 2]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], [f.split()[0] for f in SUMS.split(", ")])

    return count


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of one home with their sums over all parts."""
    docs, logs, known = _unpacked(batches, {"docs": np.int64, "logs": np.float64, "known": np.int64})
    docs, of = np.unique(docs, return_inverse=True)
    columns = (docs, np.bincount(of, logs, len(docs)), np.bincount(of, known, len(docs)).astype(np.int64))
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "logs", "known"])


def score(docs: DataFrame, encoded: DataFrame, model: AttentionModel, vocabulary: str) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``,
    of which ``encoded`` are the subword ids.

    Tokens are words and one end per text; null texts have the end only.
    ``base_score`` is the text's log10 probability by smoothed word counts of
    the documents that are not held out, ``score`` that of the model. Rows
    that repeat a document are learnt from again, and have equal scores.
    """
    parts = max(4, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 3)
    docs = docs.select(document_key().alias("row"), held_out().alias("held_out"), "text")
    packed = docs.mapInArrow(_packed_words(parts), PACKED).repartitionById(parts, F.col("part"))
    sums = saved(packed.mapInArrow(_counted(parts), SUMS), "word-sums")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    kind = Subwords.of(vocabulary).kind.str

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep_freed_memory()
        for batch in (s for b in batches for s in slices(b, "ids")):
            scores = shared.value.score([np.frombuffer(x.as_py(), kind) for x in batch.column("ids")])
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(scores)], ["doc_id", "row", "held_out", "n_tokens", "score"])

    scored = saved(encoded.mapInArrow(apply, "doc_id long, row long, held_out boolean, n_tokens long, score double"), "model-scores")
    ends = scored.where("NOT held_out").count()
    totals = sums.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    n, distinct = totals[0] + ends, totals[1] + (ends > 0)
    copies = scored.groupBy("row").agg(F.count(F.lit(1)).alias("copies"))
    per_row = sums.select("home", "docs", "logs", "known").repartitionById(parts, F.col("home"))
    per_row = per_row.mapInArrow(_added, "row long, logs double, known long")
    per_row = per_row.join(copies, "row").select("row", (F.col("logs") / F.col("copies")).alias("logs"), (F.col("known") / F.col("copies")).alias("known"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    base = zero("logs") + float(np.log10(ends + 1)) - F.col("n_tokens") * float(np.log10(n + distinct + 1))
    return scored.join(per_row, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (zero("known").cast("long") + int(ends > 0)).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        "score",
    )


def language_report(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Scores of every document. ``vocabulary`` is a rank file that all tasks can open, by
    default byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    encoded = encode(docs, vocabulary)
    return score(docs, encoded, learn(encoded, vocabulary), vocabulary)
