"""Randomised lines judged and parsed by Spark and by the plain-Python rules.

The lines are made up for the test: pieces such as tabs, commas, signs,
digits, exponents, \\N, NaN, carriage returns and spaces, glued at random.
"""

from __future__ import annotations

import datetime as dt
import math
import random

from line_rules import SPECS, judge, parse

from cinetab.plans import ingest
from cinetab.schemas import DUMP_LINES, TABLE_OF_FILE

PIECES = [
    "\t", "\t", "\t", ",", ",", "\\N", "NaN", "Infinity", "-", "+", "0", "7", "12", "2147483647",
    "2147483648", "-2147483648", "1e3", ".5", "7.", "e", " ", "\r", "tt1", "Drama", "x", "", '"q"',
]


INT_TEXT = ["0", "7", "12", "-3", "+5", "2147483647", "-2147483648", "\\N", "\\N"]
BAD_INT_TEXT = ["2147483648", " 5", "1e3", "", "12\r", "x", "+"]
FLOAT_TEXT = ["7.5", "NaN", "Infinity", "-2.0", ".5", "7.", "1e3", "1e50", "8"]
BAD_FLOAT_TEXT = ["x", "", "7.5f", "1e", "\\N", " 7"]


def random_field(rng: random.Random, kind: str) -> str:
    if kind == "int":
        return rng.choice(INT_TEXT if rng.random() < 0.9 else BAD_INT_TEXT)
    if kind == "float":
        return rng.choice(FLOAT_TEXT if rng.random() < 0.9 else BAD_FLOAT_TEXT)
    return "".join(rng.choice(PIECES[3:]) for _ in range(rng.randint(0, 3)))


def random_line(rng: random.Random, file: str) -> str:
    if rng.random() < 0.6:
        # a line with the right number of fields, each drawn by its kind
        fields = [random_field(rng, kind) for _, kind, _ in SPECS[file]]
        return "\t".join(fields) + ("\t" if rng.random() < 0.1 else "")
    return "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 12)))


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


def test_random_lines_judged_and_parsed_like_python(spark):
    rng = random.Random(20270109)
    drop = dt.datetime(2026, 12, 1, 4, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(2000):
        file = rng.choice(sorted(SPECS))
        rows.append((i, file, drop, 1, random_line(rng, file)))
    dump = spark.createDataFrame(rows, DUMP_LINES)

    judged = {r.line_id: (r.reason, r.field_index) for r in ingest.invalid_dump_lines(dump).collect()}
    for line_id, file, _, _, line in rows:
        assert judged.get(line_id, (None, None)) == judge(file, line), (file, repr(line))

    for file, table in TABLE_OF_FILE.items():
        valid = [r for r in rows if r[1] == file and judge(file, r[4])[0] is None]
        got = {
            r.line_id: tuple(r)[: len(SPECS[file])]
            for r in ingest.load_quarantined(dump, table).collect()
        }
        assert set(got) == {r[0] for r in valid}
        for line_id, _, _, _, line in valid:
            assert same(got[line_id], parse(file, line)), (file, repr(line), got[line_id])
