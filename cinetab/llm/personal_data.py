"""Finding personal data by its form and by the words that announce it.

E-mail and IP addresses, card numbers and phone numbers are recognised by
their form. They also serve as seeds: the one, two and three words in front of
them ("phone:", "account no. =", "call me at") are patterns. Patterns and the identifiers after them make a graph. In each round a pattern
is as good as the identifiers it announces, and an identifier as good as its
best pattern; good patterns so find identifiers of forms that no rule knows.

Everything is DataFrame functions. The graph has one row per distinct pair of
pattern and identifier, made from distinct contexts, and both sides are aggregated before they are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetab.llm.spans import listed, pieces, positions
from cinetab.llm.tables import read_table, row_key, saved

KINDS = ("email", "ip", "card", "phone")
# A match may only begin where a run of its characters begins or the match before ended: elsewhere it would
# have begun earlier. This and possessive repetition keep the search linear on texts without spaces.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Several groups of digits, or a word with a digit or an at sign.
GROUP = r"[(]?[0-9][0-9().-]*+(?![^\s,;:!?])"
MENTION = rf"(?<!\S)(?:[+]?{GROUP}(?:\x20{GROUP})++\S*+|[^\s0-9@]*+[0-9@]\S*+)"
CONTEXT_WORDS = 3
CONTEXT_CHARS = 120

ROUNDS = 3
MIN_SEEDS = 3
MIN_CONFIDENCE = 0.8


def digits(value: str = "value") -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """The check of card numbers: from the right, every second digit is doubled."""
    ds = F.transform(F.split(F.reverse(number), ""), lambda d, i: F.when(i % 2 == 0, d.try_cast("int")).otherwise(2 * d.try_cast("int") - F.when(d >= "5", 9).otherwise(0)))
    return F.aggregate(ds, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def is_valid() -> Column:
    """Whether a match of a form is the real thing."""
    parts = F.transform(F.split("value", r"\."), lambda p: F.ltrim(p, F.lit("0")))
    n = F.length(digits())
    return (
        F.when(F.col("kind") == "ip", F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255"))))
        .when(F.col("kind") == "card", F.when(n.between(16, 19), passes_luhn(digits())).otherwise(False))
        .when(F.col("kind") == "phone", n.between(8, 15))
        .otherwise(True)
    )


def context(gap: Column) -> Column:
    """The last words of a text, in lower case with single blanks between them."""
    words = F.split(F.trim(F.regexp_replace(F.lower(F.right(gap, F.lit(CONTEXT_CHARS))), r"\s+", " ")), " ")
    return F.array_join(F.slice(words, F.greatest(F.size(words) - CONTEXT_WORDS + 1, F.lit(1)), F.lit(CONTEXT_WORDS)), " ")


def patterns_of(context: str) -> Column:
    """The last word of a context, its last two, and so on."""
    return F.array_distinct(F.array(*(F.substring_index(context, " ", -n) for n in range(1, CONTEXT_WORDS + 1))))


def discovered(
    mentions: DataFrame, rounds: int = ROUNDS, min_seeds: int = MIN_SEEDS, min_confidence: float = MIN_CONFIDENCE
) -> tuple[DataFrame, DataFrame]:
    """Identifiers (name) that good patterns announce, and these patterns (pattern), from (pattern, name, seed) mentions.

    A pattern needs ``min_seeds`` different seeds at first; its confidence is
    the mean score of the identifiers it announces. Ties need no order:
    scores depend on the graph only.
    """
    edges = saved(mentions.groupBy("pattern", "name").agg(F.max("seed").alias("seed")), "identifier-graph")
    names = edges.groupBy("name").agg(F.max(F.col("seed").cast("double")).alias("score"))
    for _ in range(rounds):
        names = saved(names, "identifier-scores")
        patterns = edges.join(names, "name").groupBy("pattern").agg(
            F.avg("score").alias("confidence"), F.sum((F.col("score") >= min_confidence).cast("long")).alias("good")
        )
        # An unseen identifier doesn't count against its pattern as much as a seed counts for it.
        trust = F.when(F.col("good") >= min_seeds, F.sqrt("confidence")).otherwise(0.0)
        patterns = saved(patterns.select("pattern", trust.alias("trust")), "pattern-scores")
        better = edges.join(patterns, "pattern").groupBy("name").agg(F.max("seed").alias("seed"), F.max("trust").alias("trust"))
        names = better.select("name", F.when(F.col("seed"), 1.0).otherwise(F.col("trust")).alias("score"))
    return names.where(F.col("score") >= min_confidence).select("name"), patterns.where(F.col("trust") >= min_confidence).select("pattern")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` without its text, with ``base`` and ``context``: arrays of (rank, start, kind, end).

    ``base`` has the spans found by form, by kind and start; ``context``
    those found by patterns, of kind "context". Null texts are empty. Rows
    that repeat a document have the same spans.
    """
    text = F.coalesce("text", F.lit(""))
    rules = {"email": (EMAIL, "@"), "ip": (IP, "[0-9][.][0-9]"), "card": (CARD, "[0-9]"), "phone": (PHONE, "[+][0-9]"), "mention": (MENTION, "[0-9@]")}
    none = F.array().cast("array<struct<kind: string, place: int, gap: string, value: string>>")
    raw = F.concat(*(F.coalesce(pieces(text, kind, *rule), none) for kind, rule in rules.items()))
    slim = F.transform(
        raw,
        lambda p: F.struct(
            p["kind"].alias("kind"),
            p["place"].alias("place"),
            F.length(p["gap"]).alias("gap_chars"),
            p["value"].alias("value"),
            F.when(p["kind"] == "mention", context(p["gap"])).alias("words"),
        ),
    )
    rows = docs.withColumn("_row", row_key("doc_id", "text"))
    found = saved(rows.select("_row", F.inline(slim)), "personal-matches").dropDuplicates(["_row", "kind", "place"])
    checked = (F.col("kind") == "ip") | (F.col("kind") == "card") & F.length(digits()).between(16, 19)
    found = positions(found, "_row").withColumn("valid", (F.col("kind") == "mention") | is_valid())
    found = saved(found.where(F.col("valid") | checked), "personal-spans")
    base = found.where("kind != 'mention' AND valid")

    # A mention is a seed if a span found by form overlaps it, and doubtful if one does that fails the check of its form.
    announced = found.where("kind = 'mention' AND words != ''")
    known = found.where("kind != 'mention'").groupBy("_row").agg(F.collect_list(F.struct("start", "end", "valid")).alias("known"))
    touched = lambda valid: F.coalesce(
        F.exists("known", lambda s: (s["start"] < F.col("end")) & (s["end"] > F.col("start")) & (s["valid"] == valid)), F.lit(False)
    )
    announced = announced.drop("valid").join(known, "_row", "left").withColumns({"seed": touched(True), "doubtful": touched(False)})
    name = F.lower(F.regexp_replace("value", r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", ""))
    announced = saved(announced.select("_row", "start", "end", "words", name.alias("name"), "seed", "doubtful"), "announced-identifiers")
    distinct = announced.groupBy("words", "name").agg(F.max("seed").alias("seed"))
    names, patterns = discovered(distinct.select(F.explode(patterns_of("words")).alias("pattern"), "name", "seed"))

    # An identifier counts after a good pattern, and after anything that ends like an announcement; a doubtful one only there.
    contexts = announced.where("NOT seed").select("words").distinct()
    good = contexts.select("words", F.explode(patterns_of("words")).alias("pattern")).join(patterns, "pattern").select("words")
    good = good.unionByName(contexts.where(F.col("words").rlike("[:=#]$"))).distinct()
    new = announced.where("NOT seed").join(saved(names, "identifiers"), "name").join(saved(good, "good-contexts"), "words")
    new = new.where(~F.col("doubtful") | F.col("words").rlike("[:=#]$"))
    new = new.select("_row", F.lit("context").alias("kind"), "start", "end")

    spans = base.select("_row", "kind", "start", "end").unionByName(new)
    rank = F.coalesce(F.nullif(F.array_position(F.lit(list(KINDS)), F.col("kind")), F.lit(0)), F.lit(len(KINDS) + 1)).cast("int")
    spans = spans.groupBy("_row").agg(F.array_sort(F.collect_set(F.struct(rank.alias("rank"), "start", "kind", "end"))).alias("_spans"))
    none = F.array().cast("array<struct<rank: int, start: bigint, kind: string, end: bigint>>")
    out = rows.drop("text", "base", "context").join(spans, "_row", "left").withColumn("_spans", F.coalesce("_spans", none))
    part = lambda of_context: F.filter("_spans", lambda s: (s["kind"] == "context") == of_context)
    return out.withColumn("base", part(False)).withColumn("context", part(True)).drop("_row", "_spans")


def personal_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document the number of personal data of each kind and their places."""
    found = find_personal_data(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed(F.concat("base", "context")).alias("spans")
    )
