"""Scanning the history of a corpus for secrets, each content once.

A version of a document is addressed by the SHA-256 of its text (a blob). The
ledger holds one row for every blob scanned under a version of the rules,
with what was found. A scan looks only at blobs that the ledger does not have
under the current rules, so copies, renamed documents and unchanged versions
cost nothing, and findings are joined back to every path that ever held the
blob.

Everything is DataFrame functions: patterns run inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetab.llm.spans import listed, pieces, positions
from cinetab.llm.tables import read_table, saved
from cinetab.session import new_work_dir

RULES_VERSION = "1"
# Assigned passwords, tokens and keys; access key ids; long runs of hexadecimal digits.
KINDS = ("assign", "access", "hex")
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
MIN_ASSIGNED = 12

LEDGER = "blob binary, rules string, spans array<struct<start: bigint, rank: int, kind: string, end: bigint>>"


class SecretLedger:
    """Findings by blob and rules version, in one Parquet folder that only grows.

    The folder may hold what earlier runs scanned. A change of the rules goes
    with a new ``rules`` version, under which every blob is unseen again.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: str = RULES_VERSION):
        self.spark, self.folder, self.rules = spark, folder, rules
        spark.createDataFrame([], LEDGER).write.mode("append").parquet(folder)

    def scanned(self) -> DataFrame:
        """Rows under the current rules."""
        return self.spark.read.schema(LEDGER).parquet(self.folder).where(F.col("rules") == self.rules)

    def scan(self, versions: DataFrame) -> int:
        """Adds the unseen blobs of ``versions`` (text, ...); gives their number.

        The new rows are committed together, so a failed scan leaves the
        ledger as it was. Null texts count as empty.
        """
        text = F.coalesce("text", F.lit(""))
        blobs = versions.select(F.unhex(F.sha2(text, 256)).alias("blob"), text.alias("text"))
        unseen = blobs.join(self.scanned(), "blob", "left_anti").dropDuplicates(["blob"])
        none = F.array().cast("array<struct<kind: string, place: int, gap: string, value: string>>")
        rules = {"assign": (ASSIGN, "[:=]"), "access": (ACCESS, "AKIA"), "hex": (HEX, "[0-9a-f]{16}")}
        raw = F.concat(*(F.coalesce(pieces(F.col("text"), kind, *rules[kind]), none) for kind in KINDS))
        short = F.transform(raw, lambda p: F.struct(p["kind"].alias("kind"), p["place"].alias("place"), F.length(p["gap"]).alias("gap_chars"), p["value"].alias("value")))
        unseen = saved(unseen.select("blob", short.alias("found")), "unseen-blobs")

        found = positions(unseen.select("blob", F.inline("found")), "blob")
        real = (F.col("kind") != "assign") | (F.length(F.regexp_extract("value", ASSIGN, 2)) >= MIN_ASSIGNED)
        rank = F.array_position(F.lit(list(KINDS)), F.col("kind")).cast("int")
        span = F.struct(F.col("start"), rank.alias("rank"), F.col("kind"), F.col("end"))
        found = found.where(real).groupBy("blob").agg(F.array_sort(F.collect_list(span)).alias("spans"))
        rows = unseen.select("blob").join(found, "blob", "left")
        none = F.array().cast("array<struct<start: bigint, rank: int, kind: string, end: bigint>>")
        rows = rows.select("blob", F.lit(self.rules).alias("rules"), F.coalesce("spans", none).alias("spans"))
        rows.write.mode("append").parquet(self.folder)
        return unseen.count()

    def findings(self, versions: DataFrame) -> DataFrame:
        """``versions`` without its text, with ``spans`` (start, rank, kind, end) by start for every row."""
        keyed = versions.withColumn("_blob", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))).drop("text", "spans")
        known = self.scanned().select(F.col("blob").alias("_blob"), "spans")
        return keyed.join(known, "_blob").drop("_blob")


def secret_report(spark: SparkSession, base_dir: str, ledger: str | None = None) -> DataFrame:
    """Per document the number of secrets of each kind and their places. With the folder of a
    ``ledger`` that is kept from run to run, only texts that no earlier run had are scanned."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    scans = SecretLedger(spark, ledger or new_work_dir(spark, "secret-ledger"))
    scans.scan(docs)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    found = scans.findings(docs)
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed("spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))
