"""Judging and parsing dump lines against the field layout of their file.

A line is valid when it has exactly the expected number of fields, no
required field is the null marker, and every numeric field holds strict
number text. When a line is invalid, the first failing check decides the
reason:

* ``field_count``: wrong number of fields (``field_index`` is null);
* ``null_required``: ``\\N`` in a required field;
* ``bad_number``: a malformed or out-of-range number.

Checks run left to right, so ``field_index`` (1-based) is the leftmost failing
field.

Judging is built so that each line is split once and each check runs once:
the split is produced by a one-row generator (filters on its output cannot
be pushed below it and re-inlined), and all checks fold into one integer
``failure`` column (null when valid). Consumers filter on ``failure`` and
derive ``reason``/``field_index`` from it only for the rows they report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetab.functions.text import (
    NULL_MARKER,
    decode_null_marker,
    is_float_text,
    is_int_text,
    split_fields,
    split_list,
)
from cinetab.schemas import FIELD_SPECS, FieldSpec

FIELD_COUNT = "field_count"
NULL_REQUIRED = "null_required"
BAD_NUMBER = "bad_number"
UNKNOWN_FILE = "unknown_file"

# failure codes: -2 unknown file, -1 wrong field count, otherwise
# 4 * (0-based field position) + 1 for null_required or + 2 for bad_number.
_UNKNOWN, _WRONG_COUNT, _NULL_REQUIRED, _BAD_NUMBER = -2, -1, 1, 2


def _failure_chain(specs: tuple[FieldSpec, ...], fields: Column) -> Column:
    """First failing check of one file's rules as a failure code, or null."""
    chain = F.when(F.size(fields) != len(specs), F.lit(_WRONG_COUNT))
    for i, spec in enumerate(specs):
        raw = F.get(fields, i)
        if spec.required:
            chain = chain.when(raw == NULL_MARKER, F.lit(4 * i + _NULL_REQUIRED))
        if spec.kind in ("int", "float"):
            good = is_int_text(raw) if spec.kind == "int" else is_float_text(raw)
            chain = chain.when((raw != NULL_MARKER) & ~good, F.lit(4 * i + _BAD_NUMBER))
    return chain


def failure_code(files: dict[str, tuple[FieldSpec, ...]], fields: Column, file_col: Column | None) -> Column:
    """Failure code of a split line under its file's rules (null if valid)."""
    if file_col is None:
        (specs,) = files.values()
        return _failure_chain(specs, fields)
    code = None
    for file, specs in files.items():
        cond = file_col == file
        chain = _failure_chain(specs, fields)
        code = F.when(cond, chain) if code is None else code.when(cond, chain)
    return code.otherwise(F.lit(_UNKNOWN))


def reason_of(failure: Column | str = "failure") -> Column:
    """The reason text of a failure code; null for a valid line."""
    f = F.col(failure) if isinstance(failure, str) else failure
    return (
        F.when(f == _UNKNOWN, F.lit(UNKNOWN_FILE))
        .when(f == _WRONG_COUNT, F.lit(FIELD_COUNT))
        .when(F.pmod(f, F.lit(4)) == _NULL_REQUIRED, F.lit(NULL_REQUIRED))
        .when(F.pmod(f, F.lit(4)) == _BAD_NUMBER, F.lit(BAD_NUMBER))
    )


def field_index_of(failure: Column | str = "failure") -> Column:
    """1-based position of the failing field; null for count or file errors."""
    f = F.col(failure) if isinstance(failure, str) else failure
    return F.when(f >= 0, (F.floor(f / 4) + 1).cast("int"))


def _split_once(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Kept columns plus ``_fields``, produced by a one-row generator."""
    return lines.select(*keep, F.explode(F.array(split_fields("line"))).alias("_fields"))


def typed_columns(specs: tuple[FieldSpec, ...], fields: Column) -> list[Column]:
    """One typed column per field, named after the spec.

    Meant for valid lines, whose numbers already passed the strict checks,
    so a plain safe cast gives the value (``NaN`` and ``Infinity`` included).
    """
    out = []
    for i, spec in enumerate(specs):
        value = decode_null_marker(F.get(fields, i))
        if spec.kind == "int":
            value = value.try_cast("int")
        elif spec.kind == "float":
            value = value.try_cast("float")
        elif spec.kind == "list":
            value = split_list(value)
        out.append(value.alias(spec.name))
    return out


def judge_file_lines(lines: DataFrame, file: str, *, keep: list[str] | None = None) -> DataFrame:
    """Judge lines that all belong to ``file`` and parse them.

    Returns the kept input columns, ``line``, the typed field columns and
    ``failure``. Typed columns are meaningful only where ``failure`` is null.
    """
    specs = FIELD_SPECS[file]
    keep = list(keep if keep is not None else [c for c in lines.columns if c != "line"])
    split = _split_once(lines, keep + ["line"])
    fields = F.col("_fields")
    return split.select(
        *keep, "line", *typed_columns(specs, fields), failure_code({file: specs}, fields, None).alias("failure")
    )


def judge_any_lines(lines: DataFrame, *, file_col: str = "file", keep_fields: bool = False) -> DataFrame:
    """Judge lines of mixed files by the rules of each line's own file.

    Adds ``failure`` (an unknown file name counts as a failure) and, with
    ``keep_fields``, the split ``fields`` for typing valid lines later with
    ``typed_columns``.
    """
    keep = list(lines.columns)
    split = _split_once(lines, keep)
    fields = [F.col("_fields").alias("fields")] if keep_fields else []
    return split.select(*keep, *fields, failure_code(FIELD_SPECS, F.col("_fields"), F.col(file_col)).alias("failure"))


def require_valid(judged: DataFrame, *, context: str) -> DataFrame:
    """Fail the job on the first invalid row; otherwise pass rows through.

    The check is a filter, so it stays in the plan even when a later step
    needs none of the parsed columns (a projection could be pruned away).
    Every row the job reads is checked, which is how a strict load covers the
    whole input.
    """
    message = F.concat(
        F.lit(f"invalid {context} line: "),
        F.coalesce(reason_of("failure"), F.lit("")),
        F.lit(" at field "),
        F.coalesce(field_index_of("failure").cast("string"), F.lit("-")),
        F.lit(": "),
        F.substring(F.col("line"), 1, 200),
    )
    return judged.where(F.assert_true(F.col("failure").isNull(), message).isNull())
