"""Groups of documents that share nearly all their word sequences.

A document counts as the set of its five-word shingles. Two documents are
linked when their sets have a Jaccard similarity of 80 % or more (both are
parameters), and a group is everything that links connect.

Similar sets must share a token among the first few of each set, whatever
order all tokens are put in. The main order is by frequency, rare tokens
first, so a document with many words of its own has no token in common with
anything within its prefix and is never compared. Two further orders go by
ascending and by descending hash; each candidate's first tokens under these
are kept in a slim table. Only pairs that share a token under all three orders
have their texts fetched and are verified on their whole sets.

Steps:

1. Documents are mapped once to packed token arrays, dealt to tasks by token.
   There, tokens of a single set drop out; the others go back to their sets
   with their frequency. Equal sets count as one from here on.
2. Each set is compared with one leader that its prefix shares a token with,
   the one closest to the common core. This links large groups of near
   copies through a star, never by comparing them with each other.
3. Within each prefix token, sets not yet in one group are paired, and the
   pairs of sufficient size and position are verified as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetab.llm.tables import read_table, saved
from cinetab.llm.text_arrays import GRAM_FACTORS, gram_hashes, mixed, slices, words_of
from cinetab.operators.graph import connected_components

SHINGLE_WORDS = 5
MIN_PERCENT = 80
BROADCAST_ROWS = 500_000
NO_ID = np.iinfo(np.int64).min


def shingle_sets(texts: pa.Array, n: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one none."""
    words = words_of(texts)
    hashes = words.hashes()
    grams = gram_hashes(hashes, n)
    out = []
    for a, z in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
        if z - a >= n:
            out.append(np.unique(grams[a : z - n + 1]))
        else:
            out.append(gram_hashes(hashes[a:z], z - a) + GRAM_FACTORS[z - a] if z > a else grams[:0])
    return out


def prefix_length(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many first tokens of a set hold one in common with any similar set, whatever the order."""
    return size - -(-percent * size // 100) + 1


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets reach the similarity."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


TOKEN_ROWS = "part int, sets binary, counts binary, tokens binary, ids binary, rows binary, id_sets binary, sizes binary"


def _token_parts(parts: int, n: int):
    """Texts to packed arrays, one row per slice and part of the token space."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, limit=8 << 20)):
            found = [s for b in slices(batch) for s in shingle_sets(b.column("text"), n)]
            sizes = np.array([len(s) for s in found], dtype=np.int64)
            tokens = np.concatenate(found)
            owner = np.repeat(np.arange(len(found)), sizes)
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(tokens))))
            ends = np.cumsum(sizes)
            sets = mixed(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64))
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
            rows = batch.column("row").to_numpy()
            part = ((tokens & np.uint64(0xFFFFFFFF)) % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            home = (sets % np.uint64(parts)).astype(np.int32)
            out = []
            for p in range(parts):
                at = order[cuts[p] : cuts[p + 1]]
                own = home == p
                if len(at) or own.any():
                    counts = np.bincount(owner[at], minlength=len(found))
                    here = counts > 0
                    arrays = (
                        sets[here], counts[here].astype(np.uint32), (tokens[at] >> np.uint64(32)).astype(np.uint32),
                        ids[own], rows[own], sets[own], sizes[own],
                    )
                    out.append((p, *(x.tobytes() for x in arrays)))
            names = [f.split()[0] for f in TOKEN_ROWS.split(", ")]
            types = [pa.int32(), *[pa.binary()] * 7]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    return split


SHARED_ROWS = "doc_id long, row long, set long, size long, home int, part int, sets binary, counts binary, tokens binary, freqs binary"


def _shared_tokens(parts: int):
    """One part of the token space: documents pass through (with row), and tokens that several
    sets have go back with their frequencies, packed by the part that is the sets' home."""
    names = [f.split()[0] for f in SHARED_ROWS.split(", ")]
    types = [pa.int64()] * 4 + [pa.int32()] * 2 + [pa.binary()] * 4

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, counts, tokens, part = [], [], [], None
        for batch in batches:
            for row in batch.to_pylist():
                part = row["part"]
                ids = np.frombuffer(row["ids"], np.int64)
                if len(ids):
                    documents = [pa.array(np.frombuffer(row[c], np.int64)) for c in ("rows", "id_sets", "sizes")]
                    packed = [*[pa.array(np.full(len(ids), row["part"], np.int32))] * 2, *[pa.nulls(len(ids), pa.binary())] * 4]
                    yield pa.RecordBatch.from_arrays([pa.array(ids, mask=ids == NO_ID), *documents, *packed], names)
                sets.append(np.frombuffer(row["sets"], np.uint64))
                counts.append(np.frombuffer(row["counts"], np.uint32))
                tokens.append(np.frombuffer(row["tokens"], np.uint32))
        if not sets:
            return
        sets, counts, tokens = map(np.concatenate, (sets, counts, tokens))
        keep = np.zeros(len(sets), bool)
        keep[np.unique(sets, return_index=True)[1]] = True  # equal sets have equal tokens: once is enough
        tokens, sets, counts = tokens[np.repeat(keep, counts)], sets[keep], counts[keep]
        order = np.argsort(tokens)
        starts = np.flatnonzero(np.concatenate(([True], tokens[order][1:] != tokens[order][:-1]))[: len(tokens)])
        lengths = np.diff(np.append(starts, len(tokens)))
        freqs = np.empty(len(tokens), np.uint32)
        freqs[order] = np.repeat(lengths, lengths)
        of = np.repeat(np.arange(len(sets)), counts)
        home = (sets % np.uint64(parts)).astype(np.int64)
        shared = np.flatnonzero(freqs > 1)
        shared = shared[np.argsort(home[of[shared]], kind="stable")]
        cuts = np.searchsorted(home[of[shared]], np.arange(parts + 1))
        for p in np.flatnonzero(np.diff(cuts)).tolist():
            at = shared[cuts[p] : cuts[p + 1]]
            own, n = np.unique(of[at], return_counts=True)
            packed = [x.tobytes() for x in (sets[own], n.astype(np.uint32), tokens[at], freqs[at])]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((None, None, None, None, p, part, *packed), types)], names)

    return count


PREFIX_ROWS = "token long, set long, size long, own long, rest long"


def _prefixes(percent: int):
    """The sets of one home (their sizes, and their shared tokens from all parts) to prefix tokens in
    order of frequency: ``own`` tokens come before all others, ``rest`` tokens are left from this one on."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = {n: [] for n in ("sets", "counts", "tokens", "freqs", "set", "size")}
        for batch in batches:
            known = batch.filter(batch.column("size").is_valid())
            columns["set"].append(known.column("set").to_numpy().view(np.uint64))
            columns["size"].append(known.column("size").to_numpy())
            packed = batch.filter(batch.column("tokens").is_valid())
            for name, kind in (("sets", np.uint64), ("counts", np.uint32), ("tokens", np.uint32), ("freqs", np.uint32)):
                columns[name] += [np.frombuffer(x.as_py(), kind) for x in packed.column(name)]
            # A token is known by its part of the token space and its bits in there.
            new, parts = columns["tokens"], packed.column("part").to_pylist()
            new[len(new) - len(parts) :] = [t | np.int64(p << 32) for t, p in zip(new[len(new) - len(parts) :], parts)]
        if not columns["tokens"]:
            return
        sets, counts, tokens, freqs, known, sizes = map(np.concatenate, columns.values())
        order = np.argsort(known)
        at = order[np.searchsorted(known, np.repeat(sets, counts), sorter=order)]  # each token's set
        order = np.lexsort((tokens, freqs, at))
        at, tokens = at[order], tokens[order]
        first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
        n = np.diff(np.append(first, len(at)))
        own = np.repeat(sizes[at[first]] - n, n)
        place = own + np.arange(len(at)) - np.repeat(first, n)
        size = sizes[at]
        near = place < prefix_length(size, percent)  # a first common token further on comes too late
        values = (tokens, known[at].view(np.int64), size, own, size - place)
        yield pa.RecordBatch.from_arrays([pa.array(v[near]) for v in values], [f.split()[0] for f in PREFIX_ROWS.split(", ")])

    return cut


def hash_ends(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """(set, low, high): the packed first tokens of each set by ascending and by descending hash, 32 bits of each."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b)):
            found = [(s.astype(np.uint32), prefix_length(len(s), percent)) for s in shingle_sets(batch.column("text"), n)]
            ends = ([s[:k].tobytes() for s, k in found], [s[-k:].tobytes() for s, k in found])
            yield pa.RecordBatch.from_arrays([batch.column("set"), *(pa.array(e, pa.binary()) for e in ends)], ["set", "low", "high"])

    return texts.select("set", "text").mapInArrow(cut, "set long, low binary, high binary")


def sharing_pairs(pairs: DataFrame, ends: DataFrame) -> DataFrame:
    """The (a, b) pairs of sets that share one of the first tokens under both hash orders."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[np.frombuffer(x, np.uint32) for x in batch.column(c).to_pylist()] for c in ("low_a", "low_b", "high_a", "high_b")]
            shares = [bool(np.isin(a, b).any() and np.isin(c, d).any()) for a, b, c, d in zip(*columns)]
            yield batch.select(["a", "b"]).filter(pa.array(shares, pa.bool_()))

    side = lambda x: ends.select(F.col("set").alias(x), F.col("low").alias(f"low_{x}"), F.col("high").alias(f"high_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(check, "a long, b long")


def _verified(pairs: DataFrame, ends: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The (a, b) pairs of sets that reach the similarity. Texts are joined to those only that the hash orders leave."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "text_a")):
            a, b = (shingle_sets(batch.column(c), n) for c in ("text_a", "text_b"))
            yield batch.select(["a", "b"]).filter(pa.array([similar(x, y, percent) for x, y in zip(a, b)], pa.bool_()))

    left = saved(sharing_pairs(pairs, ends), "sharing-pairs")
    side = lambda x: texts.select(F.col("set").alias(x), F.col("text").alias(f"text_{x}"))
    return left.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def _groups(links: DataFrame) -> DataFrame:
    """(set, label) of all sets in links (a, b): sets with one label are connected."""
    ends = links.select(F.col("a").alias("set"), F.col("b").alias("star")).unionByName(links.select(F.col("b").alias("set"), F.col("b").alias("star")))
    return connected_components(ends, "set", "star").select("set", F.col("component").alias("label"))


def similar_groups(docs: DataFrame, n: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """(doc_id, row, n_shingles, component_id, first): one row per row of ``docs``.

    ``component_id`` is the smallest doc_id of the row's group; ``row`` is
    :func:`row_hash` of the document, and ``first`` marks the group's first
    document (smallest id, then row; rows repeating it are marked too).
    Rows without words are alone. A null id is never the smallest, unless
    the group has no other.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", row_hash().alias("row"), "text")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = docs.mapInArrow(_token_parts(parts, n), TOKEN_ROWS).repartitionById(parts, F.col("part"))
    table = saved(dealt.mapInArrow(_shared_tokens(parts), SHARED_ROWS), "shared-shingles")

    members = table.where("tokens IS NULL").select("doc_id", "row", "set", "size")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    sets = saved(members.where("size > 0").groupBy("set").agg(F.min(order).alias("least"), F.first("size").alias("size")), "shingle-sets")
    shared = table.select("home", "part", "set", "size", "sets", "counts", "tokens", "freqs").repartitionById(parts, F.col("home"))
    prefixes = saved(shared.mapInArrow(_prefixes(percent), PREFIX_ROWS), "shingle-prefixes")

    # Prefix tokens of several sets, each with the set that has the fewest tokens of its own.
    rank = F.struct("own", (-F.col("size")).alias("smaller"), "set")
    leaders = prefixes.groupBy("token").agg(F.min(rank).alias("leader"), F.count_distinct("set").alias("n")).where("n > 1").drop("n")
    prefixes = saved(prefixes.join(saved(leaders, "shingle-leaders"), "token"), "shingle-candidates")

    chosen = prefixes.select("set").distinct().join(sets, "set").select("set", "least.doc_id", "least.row")
    same_id = docs["doc_id"].eqNullSafe(F.col("c.doc_id"))
    chosen = saved(chosen, "shingle-chosen")
    if chosen.count() <= BROADCAST_ROWS:  # then the texts needn't be shuffled
        chosen = F.broadcast(chosen)
    texts = docs.join(chosen.alias("c"), (docs["row"] == F.col("c.row")) & same_id)
    texts = saved(texts.groupBy("set").agg(F.first("text").alias("text")), "shingle-texts")
    ends = saved(hash_ends(texts, n, percent), "shingle-ends")

    near = 100 * F.least("size", -F.col("leader.smaller")) >= percent * F.greatest("size", -F.col("leader.smaller"))
    stars = prefixes.where("set != leader.set").where(near).groupBy("set").agg(F.min("leader.set").alias("b"))
    links = saved(_verified(stars.withColumnRenamed("set", "a"), ends, texts, n, percent), "shingle-links")
    label = _groups(links)

    # Within a token, sets outside the leader's group are paired with all sets of other groups.
    grouped = prefixes.join(label, "set", "left").withColumn("label", F.coalesce("label", "set"))
    leading = label.select(F.col("set").alias("_leader"), F.col("label").alias("main"))
    grouped = grouped.join(leading, F.col("leader.set") == F.col("_leader"), "left")
    grouped = saved(grouped.select("token", "set", "size", "rest", "label", F.coalesce("main", "leader.set").alias("main")), "shingle-groups")
    x, y = grouped.where("label != main").alias("x"), grouped.alias("y")
    enough = (100 + percent) * F.least("x.rest", "y.rest") >= percent * (F.col("x.size") + F.col("y.size"))
    pairs = x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.label") != F.col("y.label")) & enough)
    pairs = pairs.select(F.least("x.set", "y.set").alias("a"), F.greatest("x.set", "y.set").alias("b")).distinct()
    links = links.unionByName(saved(_verified(saved(pairs, "shingle-pairs"), ends, texts, n, percent), "shingle-more-links"))

    # Sets to their groups, groups to their first document.
    label = _groups(links)
    first = sets.join(label, "set", "left").withColumn("label", F.coalesce("label", "set"))
    least = first.groupBy("label").agg(F.min("least").alias("least"))
    first = saved(first.join(least.withColumnRenamed("least", "of_group"), "label").select("set", "of_group"), "shingle-first")
    out = members.join(first, "set", "left")
    alone = F.col("of_group").isNull()
    return out.select(
        "doc_id",
        "row",
        F.col("size").alias("n_shingles"),
        F.when(alone, F.col("doc_id")).otherwise(F.col("of_group.doc_id")).alias("component_id"),
        (alone | (F.col("doc_id").eqNullSafe(F.col("of_group.doc_id")) & (F.col("row") == F.col("of_group.row")))).alias("first"),
    )


def one_of_each_group(docs: DataFrame, n: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """``docs`` with only the first document of each group; of repeated rows one stays."""
    first = similar_groups(docs, n, percent).where("first").select(F.col("doc_id").alias("_id"), F.col("row").alias("_row")).distinct()
    kept = docs.withColumn("_of", row_hash()).join(first, (F.col("_of") == F.col("_row")) & F.col("doc_id").eqNullSafe(F.col("_id")))
    return kept.dropDuplicates(["_row", "_id"]).select(*docs.columns)


def similarity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document its number of distinct four-word shingles and the smallest id of
    its group at a similarity of 85 %."""
    return similar_groups(read_table(spark, base_dir, "documents"), 4, 85).select("doc_id", "n_shingles", "component_id")


def row_hash() -> Column:
    """A hash that tells documents apart by id and text."""
    return F.xxhash64(F.coalesce(F.col("doc_id"), F.lit(-1)), F.coalesce("text", F.lit("")))
