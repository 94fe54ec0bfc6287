"""Positions of pattern matches, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pieces(text: Column, kind: str, pattern: str, needs: str) -> Column:
    """Leftmost non-overlapping matches of a pattern as an array of
    (kind, place, gap, value): what the pattern matched, and the text between
    the match before and this one. A pattern must not match the empty string.

    ``needs`` is a cheap pattern that occurs in every text with a match; other
    texts are passed over quickly."""
    pairs = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("value"))
    numbered = F.transform(
        pairs, lambda p, i: F.struct(F.lit(kind).alias("kind"), i.alias("place"), p["gap"].alias("gap"), p["value"].alias("value"))
    )
    return F.when(text.rlike(needs), F.filter(numbered, lambda p: p["value"].isNotNull()))


def positions(found: DataFrame, *key: str) -> DataFrame:
    """Rows of (key, kind, place, gap_chars, value, ...) with ``start`` and ``end`` in code points.

    A running sum over a text's own matches; a text with very many of them
    is sorted and spilled like any other group.
    """
    order = Window.partitionBy(*key, "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap_chars") + F.length("value")).over(order)
    return found.withColumn("end", end).withColumn("start", F.col("end") - F.length("value"))


def listed(spans: str) -> Column:
    """An array of (..., kind, start, end) as ``kind:start:end`` joined by commas, in its order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
