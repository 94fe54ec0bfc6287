"""Plain-Python statement of the dump line rules, used to check the Spark
judge line by line on whole tables and on hand-made lines."""

from __future__ import annotations

import re
import struct

SPECS = {
    "title.basics.tsv": [
        ("tconst", "text", True), ("titleType", "text", False), ("primaryTitle", "text", False),
        ("originalTitle", "text", False), ("isAdult", "int", True), ("startYear", "int", False),
        ("endYear", "int", False), ("runtimeMinutes", "int", False), ("genres", "list", False),
    ],
    "title.ratings.tsv": [("tconst", "text", True), ("averageRating", "float", True), ("numVotes", "int", True)],
    "title.crew.tsv": [("tconst", "text", True), ("directors", "list", False), ("writers", "list", False)],
    "name.basics.tsv": [
        ("nconst", "text", True), ("primaryName", "text", False), ("birthYear", "int", False),
        ("deathYear", "int", False), ("primaryProfession", "list", False), ("knownForTitles", "list", False),
    ],
}

_INT = re.compile(r"[+-]?[0-9]+")
_FLOAT = re.compile(r"[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)")


def jvm_split(text: str, sep: str) -> list[str]:
    """String.split(sep) of the JVM: trailing empty strings removed, and an
    input without any separator gives itself."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def is_int(s: str) -> bool:
    return bool(_INT.fullmatch(s)) and -(2**31) <= int(s) <= 2**31 - 1


def is_float(s: str) -> bool:
    return bool(_FLOAT.fullmatch(s))


def to_float32(s: str) -> float:
    body = s.lstrip("+-")
    if body == "NaN":
        return float("nan")
    v = float(s)
    try:
        return struct.unpack("f", struct.pack("f", v))[0]
    except OverflowError:
        return float("inf") if v > 0 else float("-inf")


def judge(file: str, line: str) -> tuple[str | None, int | None]:
    """(reason, 1-based field index) of the first failing check, or (None, None)."""
    specs = SPECS[file]
    fields = jvm_split(line, "\t")
    if len(fields) != len(specs):
        return "field_count", None
    for i, (_, kind, required) in enumerate(specs):
        f = fields[i]
        if required and f == "\\N":
            return "null_required", i + 1
        if kind == "int" and f != "\\N" and not is_int(f):
            return "bad_number", i + 1
        if kind == "float" and f != "\\N" and not is_float(f):
            return "bad_number", i + 1
    return None, None


def parse(file: str, line: str) -> tuple:
    """Typed values of a valid line, in column order."""
    out = []
    for (_, kind, _), f in zip(SPECS[file], jvm_split(line, "\t")):
        if f == "\\N":
            out.append(None)
        elif kind == "int":
            out.append(int(f))
        elif kind == "float":
            out.append(to_float32(f))
        elif kind == "list":
            out.append(jvm_split(f, ","))
        else:
            out.append(f)
    return tuple(out)
