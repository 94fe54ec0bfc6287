"""Mixing documents to target weights in a tree of domains, languages and sources.

A training run has a budget of tokens and wishes for how to divide it: so
much for each domain, within it for each language, within that for each
source. Small sources cannot fill their share even when repeated, so what
they lack goes to their siblings first, and only what a whole branch lacks
goes to the branches beside it. Each source then gives its documents in a
seeded random order, epoch after epoch, until its tokens are reached.

Budgets are computed with window functions over one row per tree node.
Documents take part as (source, key, tokens) rows; their texts are joined
back once, for the chosen ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinetab.llm.tables import read_table, row_key, saved

TREE = ("domain", "lang", "source")
BULK_SHARE = 0.1
MAX_EPOCHS = 4
BUCKET_ROWS = 1000


def token_count(text: str = "text"):
    """Words between white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def with_domains(leaves: DataFrame, bulk_share: float = BULK_SHARE) -> DataFrame:
    """(lang, source, tokens, ...) with ``domain``: sources holding at least ``bulk_share``
    of all tokens are "bulk", the others "curated"."""
    total = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    of_source = F.sum("tokens").over(Window.partitionBy("source"))
    return leaves.withColumn("domain", F.when(of_source >= bulk_share * total, "bulk").otherwise("curated"))


def budgets(leaves: DataFrame, tokens: float, weights: dict[str, float], max_epochs: int) -> DataFrame:
    """``leaves`` (domain, lang, source, tokens, ...) with ``budget``, the tokens each is to give.

    ``weights`` names nodes by path ("bulk", "bulk/en", "bulk/en/news"); others
    weigh 1. At each level, siblings whose capacity (``max_epochs`` times their
    tokens) is below their share give all they have, and the others divide the
    rest by weight. A node's capacity is that of all leaves below it.
    """
    path = lambda n: F.concat_ws("/", *TREE[:n])
    given = F.create_map(*[F.lit(x) for kv in weights.items() for x in kv]) if weights else None
    above = leaves.sparkSession.createDataFrame([("", float(tokens))], "parent string, allowed double")
    for level in range(1, len(TREE) + 1):
        node = leaves.select(
            (path(level - 1) if level > 1 else F.lit("")).alias("parent"), path(level).alias("node"), "tokens"
        )
        node = node.groupBy("parent", "node").agg((F.sum("tokens") * max_epochs).cast("double").alias("capacity"))
        weight = F.coalesce(given[F.col("node")], F.lit(1.0)) if given is not None else F.lit(1.0)
        node = node.withColumn("weight", weight).withColumn("capacity", F.when(F.col("weight") > 0, F.col("capacity")).otherwise(0.0))
        siblings = Window.partitionBy("parent")
        by_need = siblings.orderBy(F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(0.0), "node")
        before, after = (by_need.rowsBetween(*r) for r in ((Window.unboundedPreceding, -1), (0, Window.unboundedFollowing)))
        rest = F.col("allowed") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
        node = node.join(above, "parent").withColumn(
            "full", F.col("capacity") * F.sum("weight").over(after) <= F.col("weight") * rest
        )
        left = F.col("allowed") - F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0.0)).over(siblings)
        open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(siblings)
        share = F.when(F.col("full"), F.col("capacity")).otherwise(F.col("weight") * left / F.nullif(open_weight, F.lit(0.0)))
        above = node.select(F.col("node").alias("parent"), share.alias("allowed"))
    return leaves.join(above.withColumnsRenamed({"parent": "_path", "allowed": "budget"}), path(3) == F.col("_path")).drop("_path")


def mix(
    docs: DataFrame,
    tokens: float | None = None,
    weights: dict[str, float] | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 1,
) -> DataFrame:
    """Documents in the proportions wished for: ``docs`` with ``domain`` and ``epoch`` (from 1).

    ``tokens`` is the budget, by default as many as there are. A document is
    in the result once for each epoch that reaches it. The last epoch of a
    source is a prefix of its seeded order, up to the last document that
    still fits. Null languages and sources count as "(none)" in the tree;
    documents without tokens fit whenever their place is reached. Columns
    named domain or epoch are replaced. Rows that repeat go together.
    """
    docs = docs.drop("domain", "epoch")
    name = lambda c: F.coalesce(F.col(c), F.lit("(none)"))
    keyed = docs.withColumn("_row", row_key("doc_id", "lang", "source", "text"))
    slim = keyed.select("_row", name("lang").alias("lang"), name("source").alias("source"), token_count().alias("tokens"))
    slim = saved(slim.groupBy("_row", "lang", "source").agg(F.sum("tokens").alias("tokens")), "mixture-tokens")
    leaves = slim.groupBy("lang", "source").agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows"))
    leaves = saved(with_domains(saved(leaves, "mixture-sources")), "mixture-leaves")
    if tokens is None:
        tokens = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    plan = budgets(leaves, tokens, weights or {}, max_epochs)
    whole = F.coalesce(F.floor(F.col("budget") / F.nullif("tokens", F.lit(0)) + 1e-9), F.lit(0))
    plan = plan.withColumn("whole", whole).withColumn("rest", F.col("budget") - F.col("tokens") * F.col("whole"))
    plan = saved(plan.select("domain", "lang", "source", "rows", "whole", "rest"), "mixture-plan")

    # The last epoch's prefix: running sums over buckets of the order, then within buckets.
    place = F.xxhash64(F.lit(seed), "whole", "_row")
    dealt = slim.join(plan, ["lang", "source"]).withColumn("place", place)
    dealt = dealt.withColumn("bucket", F.floor((F.col("place") / 2.0**64 + 0.5) * F.ceil(F.col("rows") / BUCKET_ROWS)))
    sums = dealt.groupBy("lang", "source", "bucket").agg(F.sum("tokens").alias("here"))
    earlier = Window.partitionBy("lang", "source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("lang", "source", "bucket", F.coalesce(F.sum("here").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("lang", "source", "bucket").orderBy("place", "_row").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.col("before") + F.sum("tokens").over(within) <= F.col("rest")
    chosen = dealt.join(saved(sums, "mixture-buckets"), ["lang", "source", "bucket"]).select(
        "_row", "domain", (F.col("whole") + reached.cast("long")).alias("_copies")
    )
    chosen = chosen.where("_copies > 0")
    return keyed.join(chosen, "_row").drop("_row").withColumn("epoch", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).drop("_copies")


def mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents mixed with equal weights for domains, their languages and their sources."""
    return mix(read_table(spark, base_dir, "documents"))
